"""Column expressions: JSON value typing, ISO-8601 parsing, exact rounding, report flags."""

from inkwell.functions.json_values import json_kind, json_text, is_truthy, member
from inkwell.functions.timestamps import parse_iso_timestamp, iso_text, truncate_to_second
from inkwell.functions.rounding import (
    round_half_even_2dp,
    hours_between,
    hundredths,
    mean_of_hundredths,
    percent_1dp,
)
from inkwell.functions.flags import (
    is_completed,
    is_voided,
    is_declined,
    is_pending,
    year_month,
)

__all__ = [
    "json_kind",
    "json_text",
    "is_truthy",
    "member",
    "parse_iso_timestamp",
    "iso_text",
    "truncate_to_second",
    "round_half_even_2dp",
    "hours_between",
    "hundredths",
    "mean_of_hundredths",
    "percent_1dp",
    "is_completed",
    "is_voided",
    "is_declined",
    "is_pending",
    "year_month",
]
