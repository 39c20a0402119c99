import datetime as dt

import pytest
from pyspark.sql import functions as F

from inkwell.functions import (
    hours_between,
    is_truthy,
    iso_text,
    json_kind,
    json_text,
    mean_of_hundredths,
    parse_iso_timestamp,
    percent_1dp,
    round_half_even_2dp,
)

T = dt.datetime

TIMESTAMP_CASES = [
    ("2024-03-01T10:00:00-03:00", T(2024, 3, 1, 10)),  # offset dropped, not applied
    ("2024-03-01T10:00:00.9999999Z", T(2024, 3, 1, 10, 0, 0, 999999)),  # fraction truncated
    ("2024-03-01T10:00Z", T(2024, 3, 1, 10)),
    ("20240301T100000", T(2024, 3, 1, 10)),
    ("2024-03-01", T(2024, 3, 1)),
    ("2024-03-01T10", T(2024, 3, 1, 10)),
    ("2024-03-01 10:00:00+00:00", T(2024, 3, 1, 10)),
    ("0001-01-01T00:00:00", T(1, 1, 1)),
    ("2025-12-03T19:54:16.8038649Z", T(2025, 12, 3, 19, 54, 16, 803864)),
    (None, None),
    ("", None),
    ("junk", None),
    ("N/A", None),
    ("2024", None),
    ("2024-3-1", None),
    ("2024-02-30T00:00:00Z", None),
    ("2024-13-01", None),
    (" 2024-03-01", None),
    ("2024-03-01 ", None),
    ("2024-03-01T24:00:00", None),
    ("0000-01-01", None),
]


def test_parse_iso_timestamp(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIMESTAMP_CASES], "s string")
    got = [r.t for r in df.select(parse_iso_timestamp("s").alias("t")).collect()]
    assert got == [want for _, want in TIMESTAMP_CASES]


@pytest.mark.parametrize(
    "seconds,hours",
    [(0, 0.0), (18, 0.01), (54, 0.01), (450, 0.12), (9630, 2.67), (-450, -0.12), (88200, 24.5), (1, 0.0), (-1, 0.0)],
)
def test_hours_between_rounds_half_even_on_exact_value(spark, seconds, hours):
    start = T(2024, 1, 15, 10)
    end = start + dt.timedelta(seconds=seconds)
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    value = df.select(hours_between("a", "b")).first()[0]
    assert value == hours
    assert str(value) != "-0.0"


def test_round_half_even_matches_python_on_exact_doubles(spark):
    # Every multiple of 18 seconds up to ten days: half of them are decimal ties.
    values = [s / 3600 for s in range(-864000, 864000, 18 * 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_2dp(F.col("x"))).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]


def test_hours_between_null_when_either_end_missing(spark):
    df = spark.createDataFrame([(None, T(2024, 1, 1)), (T(2024, 1, 1), None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(hours_between("a", "b")).collect()] == [None, None]


def _mean_1dp(hundredths):
    """Brute-force mean of 2-decimal values, half away from zero to 1 decimal, with fractions."""
    from fractions import Fraction

    if not hundredths:
        return None
    mean = Fraction(sum(hundredths), 100 * len(hundredths))
    tenths = abs(mean) * 10
    rounded = int(tenths + Fraction(1, 2))
    return float((1 if mean >= 0 else -1) * Fraction(rounded, 10)) + 0.0


@pytest.mark.parametrize(
    "values",
    [[1225, 1275], [5, 10], [-5, -10], [25, 0], [-25, 0], [1, 2, 3], [], [99999999999, 1], [-15, -16, 0]],
)
def test_mean_of_hundredths(spark, values):
    total = sum(values) if values else None
    df = spark.createDataFrame([(total, len(values))], "s bigint, n bigint")
    got = df.select(mean_of_hundredths(F.col("s"), F.col("n"))).first()[0]
    assert got == _mean_1dp(values)


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 0), (3, 6)], "p bigint, w bigint")
    got = [r[0] for r in df.select(percent_1dp(F.col("p"), F.col("w"))).collect()]
    assert got == [33.3, 66.7, 12.5, None, 50.0]


def test_iso_text_shows_fraction_only_when_present(spark):
    df = spark.createDataFrame([(T(2026, 6, 20, 6, 0, 3, 512345),), (T(2026, 6, 20, 6, 0, 3),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_text("t")).collect()] == ["2026-06-20T06:00:03.512345", "2026-06-20T06:00:03"]


JSON_CASES = [
    # (document member text, kind, truthy, text)
    (None, "absent", False, None),
    ("null", "null", False, None),
    ('"x"', "string", True, "x"),
    ('""', "string", False, ""),
    ("0", "number", False, "0"),
    ("1.9", "number", True, "1.9"),
    ("true", "boolean", True, "true"),
    ("false", "boolean", False, "false"),
    ("[]", "array", False, "[]"),
    ("[1]", "array", True, "[1]"),
    ("{}", "object", False, "{}"),
    ('{"signers": []}', "object", True, '{"signers":[]}'),
]


def test_json_kind_truthiness_and_text(spark):
    docs = [("{}" if v is None else '{"a": %s}' % v,) for v, *_ in JSON_CASES]
    df = spark.createDataFrame(docs, "doc string").select(
        F.variant_get(F.parse_json("doc"), "$.a", "variant").alias("v")
    )
    got = [(r.k, r.t, r.x) for r in df.select(json_kind("v").alias("k"), is_truthy("v").alias("t"), json_text("v").alias("x")).collect()]
    assert got == [(k, t, x) for _, k, t, x in JSON_CASES]
