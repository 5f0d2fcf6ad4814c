"""Tests for column functions, checked against Python's decoders, parsers and exact arithmetic."""

import json as python_json
import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from keelstream.functions import times
from keelstream.functions.regression import least_squares_slope
from keelstream.functions.text import decode_utf8, is_utf8, parse_integer
from keelstream.functions.times import parse_utc
from keelstream.operators.postbacks import with_alpha2_country_code
from keelstream.sources.countries import iso_country_codes
from tests.support import make_df, collect_tuples


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("n", column_fn(F.col("value"))))
        )
    ]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, list(cases), data_type))) == cases


def test_decode_utf8_replaces_invalid_sequences_like_python(spark):
    rng = random.Random(1)
    boundary_bytes = bytes.fromhex("41 80 8f 90 9f a0 bf c0 c2 e0 e2 ed ef f0 f4 f5 ff")
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(3000)
    ]
    expected_texts = [payload.decode(errors="replace") for payload in payloads]
    expected_validity = [
        text.encode() == payload for text, payload in zip(expected_texts, payloads)
    ]
    assert apply(spark, decode_utf8, [*payloads, None], "binary") == [
        *expected_texts,
        None,
    ]
    assert apply(spark, is_utf8, [*payloads, None], "binary") == [
        *expected_validity,
        None,
    ]


def test_parse_integer_accepts_only_sign_and_ascii_digits(spark):
    valid = {"7": 7, "+7": 7, "-007": -7, "2147483647": 2147483647}
    invalid = ["2147483648", " 7", "7\n", "7.0", "1e3", "٧", "-", "", None]
    assert_maps(
        spark, lambda text: parse_integer(text, "int"), valid | dict.fromkeys(invalid)
    )


def classify_status(payload):
    """Parse a status with Python's JSON parser and return (id, count) or the rejection reason."""

    def is_long(value):
        return type(value) is int and -(2**63) <= value < 2**63

    if not payload:
        return "empty"
    try:
        document = python_json.loads(
            payload.decode(errors="replace"), parse_constant=int
        )
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    user = document.get("user")
    if not isinstance(user, dict) or user.get("id") is None:
        return "no_id"
    if not is_long(user["id"]):
        return "bad_id"
    count = user.get("followers_count")
    return (user["id"], count) if count is None or is_long(count) else "bad_count"


def test_parse_iso_preserves_instant_to_millisecond_precision(spark):
    noon = parse_utc("2024-01-15 12:00")
    valid = {
        "2024-01-15T12:00:00Z": noon,
        "2024-01-15T12:00:00": noon,
        "2024-01-15T17:30:00+05:30": noon,
        "2024-01-15T04:00:00-0800": noon,
        "2024-01-15T12:00:00.999999999Z": noon + timedelta(milliseconds=999),
        "1969-12-31T23:59:59.9999Z": parse_utc("1969-12-31 23:59:59.999"),
        "2024-01-15": parse_utc("2024-01-15"),
    }
    invalid = [
        "2024-1-15",
        "2024-01-15T12:00",
        "2024-02-30",
        "2024-01-15T12:00:00+19:00",
        "",
    ]
    assert_maps(spark, times.parse_iso, valid | dict.fromkeys(invalid))


def test_parse_local_applies_time_zone_and_dst_rules(spark):
    cases = {
        "2024-01-15 07:00:00.250": parse_utc("2024-01-15 12:00:00.250"),
        "2024-07-15 08:00:00.000": parse_utc("2024-07-15 12:00"),
        "2024-03-10 02:30:00.000": None,
        "2024-11-03 01:30:00.000": parse_utc("2024-11-03 05:30"),
    }
    assert_maps(spark, lambda text: times.parse_local(text, "America/New_York"), cases)


def test_seconds_between_counts_second_boundaries(spark):
    end_ts = F.lit(parse_utc("2024-01-01 00:00:02.100"))
    cases = {
        parse_utc("2024-01-01 00:00:00.900"): 2,
        parse_utc("2024-01-01 00:00:03.000"): -1,
    }
    assert_maps(
        spark,
        lambda start_ts: times.seconds_between(start_ts, end_ts),
        cases,
        "timestamp",
    )


def test_timestamp_ntz_round_trips_in_dst_gap(spark):
    def round_trip(ts):
        return times.from_utc_ntz(times.to_utc_ntz(ts))

    timestamps = [
        parse_utc("2024-03-10 02:30:00.000001"),
        parse_utc("1969-12-31 23:59:59.5"),
        None,
    ]
    assert apply(spark, round_trip, timestamps, "timestamp") == timestamps


@pytest.mark.parametrize(
    "points",
    [
        [(1_706_745_600_000_000 + x, 2**60 + y) for x, y in [(0, 1), (7, 9), (14, 1)]],
        [(1_706_745_600_000_000 + x, 2**60 + y) for x, y in [(0, 0), (1, 1), (5, 2)]],
        [(-(2**62), 2**62), (0, 5), (2**62, -(2**61))] * 4,
    ],
    ids=["flat", "tiny-spread", "overflowing"],
)
def test_slope_matches_exact_arithmetic(spark, points):
    mean_x, mean_y = (Fraction(sum(values), len(points)) for values in zip(*points))
    numerator = sum((x - mean_x) * (y - mean_y) for x, y in points)
    expected = numerator / sum((x - mean_x) ** 2 for x, _ in points)
    slope_df = make_df(spark, "x long, y long", points).agg(
        least_squares_slope(F.col("y"), F.col("x"))
    )
    assert slope_df.first()[0] == pytest.approx(float(expected), rel=1e-12, abs=0)


def test_converts_known_alpha3_country_codes_to_alpha2(spark):
    df = make_df(spark, "country string", [("usa",), ("DEU",), ("zzz",), (None,)])
    assert set(
        collect_tuples(with_alpha2_country_code(df, iso_country_codes(spark)))
    ) == {
        ("usa", "US", True),
        ("DEU", "DE", True),
        ("zzz", "zzz", False),
        (None, None, False),
    }
