"""Exact rounding for durations and report means.

Durations are rounded to 2 decimals from the exact binary value of the
double quotient, ties to even; ``round``/``bround`` go through a decimal
string form and disagree on thousands of values, while ``format_number``
(Java's DecimalFormat, HALF_EVEN on the exact value) matches.

Report means are taken exactly on the stored 2-decimal values and rounded
half away from zero to 1 decimal, in integer arithmetic so the answer does
not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_2dp(x: Column) -> Column:
    """Round a double to 2 decimals, ties to even on its exact binary value; -0.0 becomes 0.0."""
    text = F.regexp_replace(F.format_number(x, 2), ",", "")
    return text.cast("double") + F.lit(0.0)


def round_half_even_2dp_sql(x: str) -> str:
    return f"(CAST(regexp_replace(format_number({x}, 2), ',', '') AS DOUBLE) + 0.0D)"


def hours_between_sql(start: str, end: str) -> str:
    """SQL for signed hours from ``start`` to ``end``, rounded to 2 decimals (ties to even)."""
    return round_half_even_2dp_sql(f"CAST(timestampdiff(MICROSECOND, {start}, {end}) AS DOUBLE) / 3600000000.0D")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed hours from ``start`` to ``end``, rounded to 2 decimals; NULL if either is NULL.

    String arguments are column names or SQL expressions."""
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(hours_between_sql(start, end))
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return round_half_even_2dp(micros.cast("double") / F.lit(3600.0 * 1e6))


def hundredths(hours: Column | str) -> Column:
    """A stored 2-decimal value as an exact integer count of hundredths."""
    h = F.col(hours) if isinstance(hours, str) else hours
    return F.round(h * F.lit(100.0)).cast("bigint")


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Mean of values given as a sum of hundredths, half away from zero to 1 decimal; NULL for no values."""
    n = F.nullif(count.cast("bigint"), F.lit(0))
    tenths = _int_div(F.lit(2) * F.abs(total.cast("bigint")) + F.lit(10) * n, F.lit(20) * n)
    return F.signum(total) * tenths.cast("double") / F.lit(10.0) + F.lit(0.0)


def percent_1dp(part: Column, whole: Column) -> Column:
    """100 × part / whole, half away from zero to 1 decimal (non-negative inputs); NULL when whole is 0."""
    w = F.nullif(whole.cast("bigint"), F.lit(0))
    tenths = _int_div(F.lit(2000) * part.cast("bigint") + w, F.lit(2) * w)
    return tenths.cast("double") / F.lit(10.0)


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative bigints (the remainder is removed before dividing)."""
    return F.round((a - F.pmod(a, b)) / b).cast("bigint")
