"""The sync cursor stored as ISO text under key ``last_sync_at`` in ``sync_state``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions import iso_text, parse_iso_timestamp

CURSOR_KEY = "last_sync_at"
DEFAULT_LOOKBACK_DAYS = 90


def read_cursor(sync_state: DataFrame, as_of, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """One row: ``from_ts`` (the stored cursor, or ``as_of`` minus the lookback on a first run) and ``first_run``."""
    rows = sync_state.where(F.col("key") == F.lit(CURSOR_KEY))
    agg = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(parse_iso_timestamp("value")).alias("_stored"),
    )
    start = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(lookback_days))
    return agg.select(
        F.coalesce(F.col("_stored"), start).alias("from_ts"),
        (F.col("_n") == 0).alias("first_run"),
    )


def advance_cursor(sync_state: DataFrame, as_of) -> DataFrame:
    """``sync_state`` with ``last_sync_at`` set to ``as_of`` as ISO text; other rows unchanged.

    The cursor row keeps its id, or gets one above every stored id when missing.
    """
    others = sync_state.where(F.col("key").isNull() | (F.col("key") != F.lit(CURSOR_KEY)))
    ids = sync_state.agg(
        F.min(F.when(F.col("key") == F.lit(CURSOR_KEY), F.col("id"))).alias("_existing"),
        F.max("id").alias("_max"),
    )
    cursor = ids.select(
        F.coalesce(F.col("_existing"), F.coalesce(F.col("_max"), F.lit(0).cast("bigint")) + 1).alias("id"),
        F.lit(CURSOR_KEY).alias("key"),
        iso_text(F.lit(as_of).cast("timestamp_ntz")).alias("value"),
    )
    return others.select("id", "key", "value").unionByName(cursor)


# Cross-check SQL (DuckDB dialect) over tables named sync_state and envelope_pages, with the run time
# taken as the latest landed fetch time, as the runnable jobs do.
_RUN_TIME_SQL = "(SELECT max(fetched_at) FROM envelope_pages)"
_STORED_CURSOR_SQL = (
    f"(SELECT max(CAST(value AS TIMESTAMP)) FROM sync_state WHERE key = '{CURSOR_KEY}')"
)

READ_CURSOR_SQL = f"""
SELECT coalesce({_STORED_CURSOR_SQL}, {_RUN_TIME_SQL} - INTERVAL {DEFAULT_LOOKBACK_DAYS} DAY) AS from_ts,
       (SELECT count(*) FROM sync_state WHERE key = '{CURSOR_KEY}') = 0 AS first_run
"""

ADVANCE_CURSOR_SQL = f"""
WITH run AS (SELECT {_RUN_TIME_SQL} AS as_of),
ids AS (SELECT min(CASE WHEN key = '{CURSOR_KEY}' THEN id END) AS existing, max(id) AS top FROM sync_state)
SELECT id, key, value FROM sync_state WHERE key IS NULL OR key <> '{CURSOR_KEY}'
UNION ALL
SELECT coalesce(existing, coalesce(top, 0) + 1) AS id, '{CURSOR_KEY}' AS key,
       strftime(as_of, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(as_of) % 1000000 = 0 THEN '' ELSE printf('.%06d', epoch_us(as_of) % 1000000) END AS value
FROM ids, run
"""

CHANGED_SINCE_SQL = f"""
SELECT fetched_at, start_position, body FROM envelope_pages
WHERE fetched_at >= date_trunc('second',
        coalesce({_STORED_CURSOR_SQL}, {_RUN_TIME_SQL} - INTERVAL {DEFAULT_LOOKBACK_DAYS} DAY))
"""
