"""ISO-8601 text to zone-less timestamps, following the feed's grammar.

Accepted: a date ``YYYY-MM-DD`` or ``YYYYMMDD``, optionally followed by one
separator character and a time ``hh``, ``hh:mm``, ``hh:mm:ss`` or ``hhmmss``;
seconds may carry a fraction of 1 to 9 digits (digits past six are dropped);
then optionally ``Z`` or an offset ``±hh:mm``.  The offset is dropped, not
applied, so ``10:00-03:00`` is stored as ``10:00``.  A date alone is midnight.
Anything else, including impossible dates and surrounding spaces, is NULL.

Spark's own cast accepts forms the feed must reject (``2024``, ``2024-3-1``,
leading spaces) and rejects forms it must accept (basic ``hhmmss``), so the
shape is checked by one regular expression, rewritten to a canonical
``yyyy-MM-dd HH:mm:ss.SSSSSS`` text, and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = r"(?:[01]\d|2[0-3])"
_MIN = r"[0-5]\d"
# Groups: 1-3 extended date, 4-6 basic date, 7-10 extended time (hh, mm, ss, fraction),
# 11-14 basic time (hh, mm, ss, fraction).  Year 0000 does not exist.
ISO_PATTERN = (
    r"^(?:(?!0000)(\d{4})-(\d{2})-(\d{2})|(?!0000)(\d{4})(\d{2})(\d{2}))"
    r"(?:(?s:.)"
    rf"(?:({_HOUR})(?::({_MIN})(?::({_MIN})(?:[.,](\d{{1,9}}))?)?)?"
    rf"|({_HOUR})({_MIN})({_MIN})(?:[.,](\d{{1,9}}))?)"
    rf"(?:Z|[+-]{_HOUR}:{_MIN})?"
    r")?\z"
)
# Canonical form with empty slots for absent parts: "yyyy-MM-dd hh:mm:ss.f".
_CANONICAL = "$1$4-$2$5-$3$6 $7$11:$8$12:$9$13.$10$14"
# Fill absent parts in order (hour, minute, second, fraction), then keep 6 fraction digits.
_FILLS = [
    (r" :", " 00:"),
    (r"::", ":00:"),
    (r":\.", ":00."),
    (r"\.$", ".0"),
    (r"(\.\d{6})\d+$", "$1"),
]


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def iso_timestamp_sql(s: str) -> str:
    """SQL parsing the text expression ``s`` to ``timestamp_ntz`` (NULL outside the grammar).

    One chain of rewrites, each reading the previous one once, so the
    expression stays linear in size however often it is used.
    """
    canonical = f"regexp_replace({s}, {sql_string(ISO_PATTERN)}, {sql_string(_CANONICAL)})"
    for pattern, replacement in _FILLS:
        canonical = f"regexp_replace({canonical}, {sql_string(pattern)}, {sql_string(replacement)})"
    return f"(CASE WHEN {s} RLIKE {sql_string(ISO_PATTERN)} THEN try_cast({canonical} AS timestamp_ntz) END)"


def parse_iso_timestamp(text: str) -> Column:
    """Parse ISO-8601 text (a column name or SQL text expression) to ``timestamp_ntz``; NULL for NULL
    or text outside the grammar."""
    return F.expr(iso_timestamp_sql(text))


def iso_text(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` with ``.ffffff`` only when the microseconds are not zero."""
    t = F.col(ts) if isinstance(ts, str) else ts
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(
        F.date_format(t, "SSSSSS") == F.lit("000000"), base
    ).otherwise(F.concat(base, F.lit("."), F.date_format(t, "SSSSSS")))


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second, keeping the zone-less type."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, "yyyy-MM-dd HH:mm:ss").try_cast("timestamp_ntz")
