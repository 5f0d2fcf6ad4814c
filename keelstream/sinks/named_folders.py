"""Parquet output partitioned by a string column, such as a topic or an app id.

Not every string is a safe partition value: an empty one is read back as null, and a long one
exceeds the folder name limit. Such values are partitioned by their hash, and the original is
preserved in a second column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelstream.functions.text import full_match
from keelstream.schemas import STRING, build_schema

_EXACT_NAME_COLUMN = "exact_name"


def to_storage_schema(schema: StructType) -> StructType:
    """Return the read schema for rows of ``schema`` after :func:`encode_partition_values`."""
    return build_schema(schema, **{_EXACT_NAME_COLUMN: STRING})


def has_encoded_partition_values(df: DataFrame) -> bool:
    """Return whether the stored rows were encoded with :func:`encode_partition_values`."""
    return _EXACT_NAME_COLUMN in df.columns


def encode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Make ``column`` safe to partition by, replacing unsafe values with their hash."""
    value = F.col(column)
    is_unsafe = ~full_match(value, "[A-Za-z0-9][A-Za-z0-9._-]{0,199}")
    encoded_value = F.when(
        is_unsafe, F.concat(F.lit("~"), F.sha2(value, 256))
    ).otherwise(value)
    return df.withColumns(
        {column: encoded_value, _EXACT_NAME_COLUMN: F.when(is_unsafe, value)}
    )


def decode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Restore the original values of ``column``, reversing :func:`encode_partition_values`."""
    return df.withColumn(column, F.coalesce(_EXACT_NAME_COLUMN, column)).drop(
        _EXACT_NAME_COLUMN
    )
