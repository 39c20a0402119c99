"""Keyed merges with last-arrival-wins and surrogate ids.

The batch is reduced to one row per key with ``max(struct(order..., payload))``,
an aggregate that combines map-side, so a key repeated across a third of the
batch never lands whole in one task.  The merge is

    stored LEFT ANTI batch_keys  UNION ALL  batch rows (with ids)

Stored rows keep their id; new keys get dense ids above every stored id, in order
of first arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.sources.schemas import ENVELOPE_COLUMNS, ENVELOPE_PAYLOAD, RECIPIENT_COLUMNS, RECIPIENT_PAYLOAD

ENVELOPE_KEYS = ["envelope_id"]
RECIPIENT_KEYS = ["envelope_id", "recipient_id"]
ENVELOPE_ORDER = ["fetched_at", "start_position", "position"]
RECIPIENT_ORDER = ["fetched_at", "start_position", "position", "array_rank", "array_position"]
# Envelope columns compared by the change log, in report order.
COMPARED_COLUMNS = [
    "status",
    "subject",
    "sender_name",
    "sender_email",
    "created_at",
    "sent_at",
    "delivered_at",
    "completed_at",
    "voided_at",
    "void_reason",
    "hours_to_sign",
]


def last_per_key(batch: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key (NULL keys equal) with the payload of its last row and its first arrival ``first``."""
    last = F.max(F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in payload]).alias("p")))
    first = F.min(F.struct(*[F.col(c) for c in order]))
    grouped = batch.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        last.alias("_last"), first.alias("first")
    )
    # Keys come from the grouping, so a reader that needs only keys moves no payload.
    return grouped.select(*[F.col(f"_k_{c}" if c in keys else f"_last.p.{c}").alias(c) for c in payload], "first")


def key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool = True) -> DataFrame:
    """Join on ``keys`` (NULL matching NULL when ``null_safe``), keeping only the left copy of the keys."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"]) if null_safe else (left[k] == renamed[f"_r_{k}"])
        cond = c if cond is None else (cond & c)
    out = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def _max_id(stored: DataFrame) -> Column:
    """Largest stored surrogate id, 0 for an empty table, as a value that the query using it looks up."""
    return F.coalesce(stored.agg(F.max("id")).scalar(), F.lit(0).cast("bigint"))


def dense_ids(rows: DataFrame, order: Column, start: int) -> DataFrame:
    """Number ``rows`` start+1, start+2, ... in ``order`` without a single-task window.

    The rows are range-partitioned and sorted; within a partition the position is
    ``monotonically_increasing_id`` minus the partition's base, and partition offsets
    come from one count per partition.  The tagged rows are checkpointed so both
    passes see the same partitions even if an executor is lost.
    """
    return missing_ids(rows.withColumn("id", F.lit(None).cast("bigint")), order, start)


def missing_ids(rows: DataFrame, order: Column, start: int | Column) -> DataFrame:
    """Number those ``rows`` whose ``id`` is NULL as ``dense_ids`` does; the others keep theirs.

    Rows to number are sorted before the others, so their positions have no gaps.  All rows come out of
    the one checkpoint, and what leads to them is not computed again.
    """
    tagged = (
        rows.orderBy(F.col("id").isNotNull(), order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count_if(F.col("id").isNull()).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    number = F.lit(start) + 1 + F.col("_offset") + local_index
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn("id", F.coalesce("id", number))
    return numbered.drop("_part", "_mono", "_offset")


def changed_rows(
    stored: DataFrame, batch: DataFrame, keys: list[str], order: list[str], payload: list[str], columns: list[str]
) -> DataFrame:
    """The rows that a merge of ``batch`` inserts or overwrites, with their ids.

    Stored and arriving rows meet in groupings, not in joins: NULL keys are equal there, and no table is
    collected to be broadcast.  Ids are looked up and given on rows of keys alone.
    """
    first = F.struct(*order)
    arrived = batch.select(*keys, F.lit(None).cast("bigint").alias("id"), first.alias("first"))
    known = stored.select(*keys, "id", F.lit(None).cast(arrived.schema["first"].dataType).alias("first"))
    # A key stored more than once (possible only for NULL recipient ids) keeps its smallest id.
    found = arrived.unionByName(known).groupBy(*keys).agg(F.min("id").alias("id"), F.min("first").alias("first"))
    ids = missing_ids(found.where("first IS NOT NULL"), F.col("first").asc(), _max_id(stored))
    last = F.struct(*order, F.struct(*payload).alias("p"))
    rows = batch.select(*keys, F.lit(None).cast("bigint").alias("id"), last.alias("last"))
    ids = ids.select(*keys, "id", F.lit(None).cast(rows.schema["last"].dataType).alias("last"))
    merged = rows.unionByName(ids).groupBy(*keys).agg(F.max("id").alias("id"), F.max("last").alias("last"))
    return merged.select(*[c if c in [*keys, "id"] else F.col(f"last.p.{c}").alias(c) for c in columns])


def changed_envelopes(stored: DataFrame, envelope_rows: DataFrame) -> DataFrame:
    """The envelopes that mapped envelope rows (with arrival order) insert or overwrite."""
    return changed_rows(stored, envelope_rows, ENVELOPE_KEYS, ENVELOPE_ORDER, ENVELOPE_PAYLOAD, ENVELOPE_COLUMNS)


def changed_recipients(stored: DataFrame, recipient_rows: DataFrame) -> DataFrame:
    """The recipients that flattened recipient rows insert or overwrite."""
    return changed_rows(stored, recipient_rows, RECIPIENT_KEYS, RECIPIENT_ORDER, RECIPIENT_PAYLOAD, RECIPIENT_COLUMNS)


def upsert_envelopes(stored: DataFrame, envelope_rows: DataFrame) -> DataFrame:
    """The envelopes table after merging mapped envelope rows into it."""
    touched = envelope_rows.select(*ENVELOPE_KEYS).distinct()
    untouched = key_join(stored, touched, ENVELOPE_KEYS, "left_anti", null_safe=False).select(*ENVELOPE_COLUMNS)
    return untouched.unionByName(changed_envelopes(stored, envelope_rows))


def upsert_recipients(stored: DataFrame, recipient_rows: DataFrame) -> DataFrame:
    """The recipients table after merging flattened recipient rows into it; nothing is deleted."""
    touched = recipient_rows.select(*RECIPIENT_KEYS).distinct()
    untouched = key_join(stored, touched, RECIPIENT_KEYS, "left_anti").select(*RECIPIENT_COLUMNS)
    return untouched.unionByName(changed_recipients(stored, recipient_rows))


def overlay(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` with the rows of ``changes`` in place of those that have the same key.

    ``changes`` has the table's columns and ``version``; of several rows of a key the one with the
    highest version counts.  A reader of few columns moves only these.  The keys are not broadcast: a
    store is read several times in each run, and each time they would pass through the driver.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col("version").desc())
    latest = changes.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select(*table.columns)
    untouched = key_join(table, changes.select(*keys).distinct().hint("merge"), keys, "left_anti")
    return untouched.unionByName(latest)


def assigned_ids(merged_envelopes: DataFrame, merged_recipients: DataFrame) -> DataFrame:
    """The ids of both merged tables, one row per row: table_name, envelope_id, recipient_id, id."""
    env = merged_envelopes.select(
        F.lit("envelopes").alias("table_name"),
        "envelope_id",
        F.lit(None).cast("string").alias("recipient_id"),
        "id",
    )
    rec = merged_recipients.select(F.lit("recipients").alias("table_name"), "envelope_id", "recipient_id", "id")
    return env.unionByName(rec)


def change_log(stored: DataFrame, envelope_rows: DataFrame) -> DataFrame:
    """Per envelope id of the batch: insert, update or unchanged, with the changed columns in order."""
    last = last_per_key(envelope_rows, ENVELOPE_KEYS, ENVELOPE_ORDER, ENVELOPE_PAYLOAD).drop("first")
    old = stored.select("envelope_id", F.lit(True).alias("_stored"), *[F.col(c).alias(f"_old_{c}") for c in COMPARED_COLUMNS])
    joined = last.join(old, "envelope_id", "left")
    diffs = F.array(
        *[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in COMPARED_COLUMNS]
    )
    changed = F.filter(diffs, lambda x: x.isNotNull())
    inserted = F.col("_stored").isNull()
    return joined.select(
        "envelope_id",
        F.when(inserted, F.lit("insert"))
        .when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
        .alias("action"),
        F.when(inserted, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
