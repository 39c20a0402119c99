"""Report flags and month labels.

Status matching is exact: ``Completed`` or ``SENT`` set no flag, and NULL or
unknown statuses set none either, while still counting in totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values the reports recognise, exactly as the e-signature service spells them.
COMPLETED = "completed"
VOIDED = "voided"
DECLINED = "declined"
PENDING = ("sent", "delivered")
FINAL_STATUSES = ("completed", "declined", "voided")
OPEN_STATUSES = ("created", "sent", "delivered")


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def is_completed(status: str | Column = "status") -> Column:
    return _flag(_c(status) == F.lit(COMPLETED))


def is_voided(status: str | Column = "status") -> Column:
    return _flag(_c(status) == F.lit(VOIDED))


def is_declined(status: str | Column = "status") -> Column:
    return _flag(_c(status) == F.lit(DECLINED))


def is_pending(status: str | Column = "status") -> Column:
    return _flag(_c(status).isin(*PENDING))


def year_month(ts: str | Column = "created_at") -> Column:
    """``yyyy-MM`` of a zone-less timestamp, NULL for NULL."""
    return F.date_format(_c(ts), "yyyy-MM")


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x
