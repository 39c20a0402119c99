"""The feed as a history: how envelopes arrived, changed status and regressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import json_kind, json_text, member
from inkwell.functions.json_values import member_sql
from inkwell.functions.flags import FINAL_STATUSES, OPEN_STATUSES
from inkwell.operators.feed import ARRIVAL
from inkwell.operators.merge import COMPARED_COLUMNS
from inkwell.operators.sequence import with_last_matching_before, with_previous


def envelope_version_counts(documents: DataFrame) -> DataFrame:
    """Per envelopeId (string ids of object documents, rejected or not): copies, listings, first and
    last fetch, and the status of the last copy in arrival order."""
    objects = documents.where(json_kind("v") == "object")
    ids = objects.select(*ARRIVAL, member("v", "envelopeId").alias("_id"), member("v", "status").alias("_st"))
    stringy = ids.where(json_kind("_id") == "string").select(
        *ARRIVAL,
        F.variant_get("_id", "$", "string").alias("envelope_id"),
        json_text("_st").alias("status"),
    )
    per_listing = stringy.groupBy("envelope_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("start_position", "position", "status")).alias("last_in_listing"),
    )
    out = per_listing.groupBy("envelope_id").agg(
        F.sum("n").cast("bigint").alias("documents"),
        F.count(F.lit(1)).alias("listings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.struct("fetched_at", "last_in_listing")).alias("_last"),
    )
    return out.select(
        "envelope_id",
        "documents",
        "listings",
        "first_fetched_at",
        "last_fetched_at",
        F.col("_last.last_in_listing.status").alias("last_status"),
    )


def _arrival_struct():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def status_transitions(mapped: DataFrame) -> DataFrame:
    """Counts of (previous status, next status) over consecutive arrivals of each envelope."""
    rows = mapped.select(_arrival_struct().alias("arrival"), "envelope_id", "status")
    paired = with_previous(rows, "envelope_id", ["arrival"], "status", "from_status")
    pairs = paired.where("has_prev").select("envelope_id", "from_status", F.col("status").alias("to_status"))
    per_env = pairs.groupBy("from_status", "to_status", "envelope_id").agg(F.count(F.lit(1)).alias("n"))
    return per_env.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("envelopes")
    )


def status_regressions(mapped: DataFrame) -> DataFrame:
    """Documents with an open status that arrive after an earlier document of the same envelope
    had a final status; final_status is the latest such earlier status."""
    rows = mapped.select(_arrival_struct().alias("arrival"), "envelope_id", "status")
    tagged = with_last_matching_before(
        rows, "envelope_id", ["arrival"], "status", F.col("status").isin(*FINAL_STATUSES), "final_status"
    )
    late = tagged.where(F.col("status").isin(*OPEN_STATUSES) & F.col("final_status").isNotNull())
    return late.select(
        F.col("arrival.fetched_at").alias("fetched_at"),
        F.col("arrival.start_position").alias("start_position"),
        F.col("arrival.position").alias("position"),
        "envelope_id",
        "status",
        "final_status",
    )


def envelope_history(mapped: DataFrame) -> DataFrame:
    """Every state that an envelope was in, as versions with the time for which each was current.

    An envelope's state after a listing is its last document there; consecutive equal states are one
    version.  ``valid_to`` is NULL for the last version.  The rows valid at a time are the envelopes that
    syncing all listings up to that time gives.  Documents are first reduced to one per envelope and
    listing, so an envelope has at most as many rows as there are listings.
    """
    state = F.struct(*COMPARED_COLUMNS)
    per_listing = mapped.groupBy("envelope_id", "fetched_at").agg(
        F.max(F.struct("start_position", "position", state.alias("state"))).alias("last")
    )
    in_time = Window.partitionBy("envelope_id").orderBy("fetched_at")
    states = per_listing.select("envelope_id", "fetched_at", F.col("last.state").alias("state"))
    changes = states.withColumns(
        {"before": F.lag("state").over(in_time), "place": F.row_number().over(in_time)}
    ).where((F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        "envelope_id",
        F.row_number().over(in_time).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        "state.*",
    )


def state_as_of(lookups: DataFrame, mapped: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per request: the state that its envelope had when it was asked for.

    Known states are the mapped documents, dated by their fetch time, and the stored envelopes, dated by
    their ``synced_at``; at equal times the stored row counts.  Requests and states are put in one order
    of time for each envelope, in which every request takes the last state before it.  An envelope with
    very many states or requests is spread over tasks.
    """
    asked = lookups.select("envelope_id").distinct()
    state = F.struct(*COMPARED_COLUMNS)
    fetched = mapped.select(
        "envelope_id", F.col("fetched_at").alias("at"), F.lit(False).alias("stored"), "start_position", "position",
        state.alias("state"),
    )
    stored = envelopes.select(
        "envelope_id", F.col("synced_at").alias("at"), F.lit(True).alias("stored"),
        F.lit(0).alias("start_position"), F.lit(0).alias("position"), state.alias("state"),
    )
    # Of several states at one time only the last can be an answer.
    known = (
        fetched.unionByName(stored)
        .join(asked, "envelope_id", "left_semi")
        .groupBy("envelope_id", "at")
        .agg(F.max(F.struct("stored", "start_position", "position", "state")).alias("last"))
        .select("envelope_id", "at", F.struct("at", "last.state.*").alias("state"))
    )
    requests = lookups.select("envelope_id", F.col("requested_at").alias("at"), "request_id")
    in_time = known.unionByName(requests, allowMissingColumns=True).withColumn("asks", F.col("state").isNull())
    answered = with_last_matching_before(
        in_time, "envelope_id", ["at", "asks"], "state", F.col("state").isNotNull(), "answer"
    )
    return answered.where("asks").select(
        "request_id",
        "envelope_id",
        F.col("at").alias("requested_at"),
        F.col("answer").isNotNull().alias("found"),
        F.col("answer.at").alias("known_at"),
        *[F.col(f"answer.{c}").alias(c) for c in COMPARED_COLUMNS],
    )


def lookup_documents(lookups: DataFrame, documents: DataFrame) -> DataFrame:
    """Per request: the latest landed document whose envelopeId equals the asked id exactly."""
    asked = lookups.where(F.col("envelope_id").isNotNull())
    wanted = asked.select("envelope_id").distinct()
    objects = documents.where(json_kind("v") == "object").select(
        *ARRIVAL, "doc", json_text(member_sql("v", "envelopeId")).alias("envelope_id")
    )
    matching = objects.join(wanted, "envelope_id", "left_semi")
    latest = matching.groupBy("envelope_id").agg(F.max(F.struct(*ARRIVAL, "doc")).alias("d"))
    return asked.join(latest, "envelope_id").select(
        "request_id",
        "envelope_id",
        F.col("d.fetched_at").alias("fetched_at"),
        F.col("d.start_position").alias("start_position"),
        F.col("d.position").alias("position"),
        F.col("d.doc").alias("doc"),
    )


def lookup_envelope_state(lookups: DataFrame, envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Per request: whether the id is stored, its stored row's key columns and its recipient count."""
    stored = envelopes.select(
        "envelope_id", "status", "sender_email", "created_at", "completed_at", "synced_at",
        F.lit(True).alias("_found"),
    )
    counts = recipients.join(lookups.select("envelope_id").distinct(), "envelope_id", "left_semi").groupBy(
        "envelope_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = lookups.join(stored, "envelope_id", "left").join(counts, "envelope_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "request_id",
        "envelope_id",
        found.alias("found"),
        "status",
        "sender_email",
        "created_at",
        "completed_at",
        "synced_at",
        F.when(found, F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint")).alias("recipients"),
    )


# Cross-check SQL (DuckDB dialect) for the lookup answer, used to cross-check the DataFrame version.
LOOKUP_STATE_SQL = """
SELECT l.request_id, l.envelope_id, e.envelope_id IS NOT NULL AS found, e.status, e.sender_email,
       e.created_at, e.completed_at, e.synced_at,
       (CASE WHEN e.envelope_id IS NULL THEN 0
             ELSE (SELECT count(*) FROM recipients r WHERE r.envelope_id = l.envelope_id) END)::BIGINT AS recipients
FROM envelope_lookups l LEFT JOIN envelopes e ON e.envelope_id = l.envelope_id
"""
