"""UTF-8 decoding, regex matching and strict integer parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD. Nulls are preserved."""
    return F.make_valid_utf8(payload.cast("string"))


def is_utf8(payload: Column) -> Column:
    """Check whether the bytes are valid UTF-8; null for null input."""
    return F.is_valid_utf8(payload.cast("string"))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optional sign followed by ASCII digits; null on invalid input or overflow.

    A plain cast would also accept surrounding whitespace.
    """
    return F.when(full_match(text, "[+-]?[0-9]+"), text.try_cast(data_type))
