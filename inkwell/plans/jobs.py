"""Runnable jobs: each takes a SparkSession and the folder holding the landed and stored tables
(``<name>.parquet`` datasets) and returns a DataFrame.

Jobs that write state (sync runs, exports, published reports) write into a
fresh folder under the cluster's shared checkpoint folder and never touch their
input folder.  Run-time parameters that a scheduler would pass (the run time
``as_of``, bounds, thresholds) default to values derived from the data, so a
rerun on the same data gives the same answer:

* ``as_of`` for a sync is the latest landed fetch time (the run follows the last landing);
* ``as_of`` for a report on stored tables is the latest ``synced_at`` (the time the data reflects);
* bounds default to the stored cursor.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import hours_between
from inkwell.operators import audits, history, identities
from inkwell.operators.cursor import advance_cursor as _advance_cursor
from inkwell.operators.cursor import read_cursor as _read_cursor
from inkwell.operators.documents import parse_feed_timestamps as _parse_feed_timestamps
from inkwell.operators.feed import (
    ARRIVAL,
    changed_since as _changed_since,
    explode_documents,
    page_completeness,
    parse_pages,
    scan_envelope_pages as _scan_envelope_pages,
)
from inkwell.operators.merge import (
    assigned_ids,
    change_log,
    upsert_envelopes as _upsert_envelopes,
    upsert_recipients as _upsert_recipients,
)
from inkwell.operators.recipients import choose_collections, lookup_latest_response
from inkwell.plans import patterns, prediction, publish, reports
from inkwell.plans import sync as sync_plan
from inkwell.sources.store import StoredTables, SyncStore
from inkwell.sources.tables import empty_table, read_table, shared_dir, spread, table_path

EPOCH = dt.datetime(1970, 1, 1)
# Functions below that derive run-time parameters rather than return a result table.
PARAMETER_HELPERS = ("feed_as_of", "stored_as_of", "stored_cursor")


def _session(spark: SparkSession) -> SparkSession:
    """Zone-less timestamps are formatted and truncated in UTC so no daylight-saving rule applies."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(_session(spark), folder, name)


def feed_as_of(spark: SparkSession, folder: str):
    """The latest landed fetch time: the default run time of a sync over this feed."""
    value = _t(spark, folder, "envelope_pages").agg(F.max("fetched_at")).first()[0]
    return value or EPOCH


def stored_as_of(spark: SparkSession, folder: str):
    """The latest synced_at of the stored envelopes: the time the stored data reflects."""
    value = _t(spark, folder, "envelopes").agg(F.max("synced_at")).first()[0]
    return value or EPOCH


def stored_cursor(spark: SparkSession, folder: str, as_of):
    return _read_cursor(_t(spark, folder, "sync_state"), as_of).first()["from_ts"]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return explode_documents(parse_pages(spread(_t(spark, folder, "envelope_pages"))))


def _stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table, or an empty one with its declared schema if it does not exist yet."""
    try:
        return _t(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, name)


def _stored(spark: SparkSession, folder: str) -> StoredTables:
    return StoredTables(*(_stored_table(spark, folder, name) for name in ("envelopes", "recipients", "sync_state")))


def _new_store(spark: SparkSession, base: StoredTables | None) -> SyncStore:
    return SyncStore(spark, shared_dir(spark), base)


# ------------------------------------------------------------------ reports on stored tables


def vw_envelopes(spark, folder):
    """Envelope detail with 0/1 status flags and creation month, without the surrogate id or raw document."""
    return reports.vw_envelopes(_t(spark, folder, "envelopes"))


def vw_recipients(spark, folder):
    """Every recipient joined to its envelope's subject, sender, status and creation time."""
    return reports.vw_recipients(_t(spark, folder, "recipients"), _t(spark, folder, "envelopes"))


def vw_kpis(spark, folder):
    """One row of headline figures: totals per status, completion rate and mean hours to sign."""
    return reports.vw_kpis(_t(spark, folder, "envelopes"))


def vw_monthly_volume(spark, folder):
    """Envelopes created and completed and mean hours to sign per creation month, NULL month first."""
    return reports.vw_monthly_volume(_t(spark, folder, "envelopes"))


def vw_sender_ranking(spark, folder):
    """Envelopes sent and completed and mean hours to sign per exact sender, busiest first."""
    return reports.vw_sender_ranking(_t(spark, folder, "envelopes"))


def status_counts(spark, folder):
    """Envelopes per exact status value, and whether the report flags recognise it."""
    return reports.status_counts(_t(spark, folder, "envelopes"))


def top_senders(spark, folder):
    """The ten busiest senders with a rank and deterministic tie-breaking."""
    return reports.top_senders(_t(spark, folder, "envelopes"))


def sender_monthly_volume(spark, folder):
    """Sender ranking measures per sender and creation month."""
    return reports.sender_monthly_volume(_t(spark, folder, "envelopes"))


def daily_envelope_volume(spark, folder):
    """Envelopes created per calendar day, split by status flag."""
    return reports.daily_envelope_volume(_t(spark, folder, "envelopes"))


def daily_open_backlog(spark, folder):
    """Envelopes sent, ended and still open per day."""
    return reports.daily_open_backlog(_t(spark, folder, "envelopes"), _t(spark, folder, "recipients"))


def signing_survival(spark, folder):
    """Share of envelopes still unsigned so many hours after sending, open ones included."""
    return patterns.signing_survival(
        _t(spark, folder, "envelopes"), _t(spark, folder, "recipients"), stored_as_of(spark, folder)
    )


def common_signing_paths(spark, folder):
    """Orders in which the roles of an envelope sign or decline, with how often each occurs."""
    return patterns.common_signing_paths(_t(spark, folder, "envelopes"), _t(spark, folder, "recipients"))


def unusual_days(spark, folder):
    """Days on which far more or fewer envelopes were sent than is usual for the weekday."""
    return patterns.unusual_days(_t(spark, folder, "envelopes"))


def completion_funnel(spark, folder):
    """How many envelopes reached each lifecycle timestamp, plus declines."""
    return reports.completion_funnel(_t(spark, folder, "envelopes"))


def void_reasons(spark, folder):
    """Voided envelopes per void reason with first and last void time."""
    return reports.void_reasons(_t(spark, folder, "envelopes"))


def pending_envelope_age(spark, folder):
    """Envelopes still out for signature with hours since sending."""
    return reports.pending_envelope_age(_t(spark, folder, "envelopes"), stored_as_of(spark, folder))


def slow_signings(spark, folder):
    """Envelopes whose hours to sign exceed a threshold (168 hours by default)."""
    return reports.slow_signings(_t(spark, folder, "envelopes"), reports.SLOW_SIGNING_HOURS)


def send_time_heatmap(spark, folder):
    """Envelopes sent per ISO weekday and hour, with completions."""
    return reports.send_time_heatmap(_t(spark, folder, "envelopes"))


def sender_domain_volume(spark, folder):
    """Envelopes sent and completed per sender email domain."""
    return reports.sender_domain_volume(_t(spark, folder, "envelopes"))


def sender_identity_conflicts(spark, folder):
    """Sender addresses spelled more than one way, which split the sender ranking."""
    return reports.sender_identity_conflicts(_t(spark, folder, "envelopes"))


def sender_identity_groups(spark, folder):
    """Senders that are one person behind typing errors, with the envelopes of the whole group."""
    return identities.sender_identity_groups(_t(spark, folder, "envelopes"))


def monthly_completion_lag(spark, folder):
    """Completed envelopes per creation month and completion month, with the lag in months."""
    return reports.monthly_completion_lag(_t(spark, folder, "envelopes"))


def approx_hours_percentiles(spark, folder):
    """Approximate median, p90 and p99 of hours to sign per creation month."""
    return reports.approx_hours_percentiles(_t(spark, folder, "envelopes"))


def sign_time_by_role(spark, folder):
    """Recipients, signatures, declines and mean hours to sign per recipient role."""
    return reports.sign_time_by_role(_t(spark, folder, "recipients"))


def sign_time_by_routing_order(spark, folder):
    """Recipients, signatures, open recipients and mean hours to sign per routing step."""
    return reports.sign_time_by_routing_order(_t(spark, folder, "recipients"))


def decline_reasons(spark, folder):
    """Recipient declines per stated reason, with the envelopes involved."""
    return reports.decline_reasons(_t(spark, folder, "recipients"))


def recipient_activity(spark, folder):
    """Per recipient address: rows, envelopes, signatures and declines."""
    return reports.recipient_activity(_t(spark, folder, "recipients"))


def envelope_recipient_counts(spark, folder):
    """Per envelope: recipients, signatures and declines."""
    return reports.envelope_recipient_counts(_t(spark, folder, "envelopes"), _t(spark, folder, "recipients"))


def waiting_recipients(spark, folder):
    """For each pending envelope, the unfinished recipients at the lowest open routing step."""
    return reports.waiting_recipients(_t(spark, folder, "envelopes"), _t(spark, folder, "recipients"))


def recipient_response_time(spark, folder):
    """Per recipient address: signatures, declines, mean and approximate p90 hours to sign."""
    return reports.recipient_response_time(_t(spark, folder, "recipients"))


def sender_completion_trend(spark, folder):
    """Per sender and month: completion rate and its change since the sender's previous month."""
    return reports.sender_completion_trend(_t(spark, folder, "envelopes"))


def recipient_status_by_envelope_status(spark, folder):
    """Recipient status cross-counted against envelope status."""
    return reports.recipient_status_by_envelope_status(_t(spark, folder, "recipients"), _t(spark, folder, "envelopes"))


def approx_distinct_recipients(spark, folder):
    """Approximate distinct recipient addresses per envelope creation month (HLL sketch)."""
    return reports.approx_distinct_recipients(_t(spark, folder, "recipients"), _t(spark, folder, "envelopes"))


# ------------------------------------------------------------------ audits


def check_keys(spark, folder):
    """Audit of the unique and not-null key rules of the stored tables."""
    return audits.check_keys(
        _t(spark, folder, "envelopes"), _t(spark, folder, "recipients"), _t(spark, folder, "sync_state")
    )


def orphan_recipients(spark, folder):
    """Recipient rows whose envelope is not stored."""
    return audits.orphan_recipients(_t(spark, folder, "recipients"), _t(spark, folder, "envelopes"))


def audit_hours_to_sign(spark, folder):
    """Stored hours to sign that disagree with their own timestamps."""
    return audits.audit_hours_to_sign(_t(spark, folder, "envelopes"), _t(spark, folder, "recipients"))


def column_quality_profile(spark, folder):
    """Rows, NULLs and exact distinct values of every stored column."""
    return audits.column_quality_profile(_t(spark, folder, "envelopes"), _t(spark, folder, "recipients"))


def reconcile_state(spark, folder):
    """Stored rows that were lost or damaged since the landed pages were merged."""
    return sync_plan.reconcile(
        _stored(spark, folder),
        _t(spark, folder, "envelope_pages"),
        _t(spark, folder, "recipient_responses"),
        shared_dir(spark),
    )


def custom_field_values(spark, folder):
    """Text custom fields pulled out of the stored raw documents."""
    return audits.custom_field_values(_t(spark, folder, "envelopes"))


def unmapped_raw_fields(spark, folder):
    """Top-level document fields that no column maps, with how many documents carry them."""
    return audits.unmapped_raw_fields(_t(spark, folder, "envelopes"))


def dropped_recipients(spark, folder):
    """Stored recipients that the envelope's latest document no longer lists."""
    return audits.dropped_recipients(_t(spark, folder, "recipients"), _t(spark, folder, "envelopes"))


def lookup_envelope_state(spark, folder):
    """Each requested id answered with its stored row and recipient count."""
    return history.lookup_envelope_state(
        _t(spark, folder, "envelope_lookups"), _t(spark, folder, "envelopes"), _t(spark, folder, "recipients")
    )


# ------------------------------------------------------------------ the feed


def scan_envelope_pages(spark, folder):
    """Every envelope document of every landed page, in arrival order."""
    return _scan_envelope_pages(spread(_t(spark, folder, "envelope_pages")))


def check_page_completeness(spark, folder):
    """Each listing checked for missing or unreadable pages against its announced total."""
    return page_completeness(spread(_t(spark, folder, "envelope_pages")))


def parse_feed_timestamps(spark, folder):
    """Every envelope timestamp of the feed parsed, with non-text values flagged."""
    return _parse_feed_timestamps(_documents(spark, folder))


def _batch(spark, folder, pages: DataFrame | None = None, as_of=None, write: bool = False) -> sync_plan.SyncBatch:
    """The parsed and validated feed.  ``write`` when the returned DataFrame reads the parsed
    documents through more than one branch (fallback split, reject union), so each page is
    parsed once."""
    if pages is None:
        pages = _t(spark, folder, "envelope_pages")
    if as_of is None:
        as_of = feed_as_of(spark, folder)
    responses = _t(spark, folder, "recipient_responses")
    return sync_plan.prepare_batch(pages, responses, as_of, shared_dir(spark) if write else None)


def map_envelopes(spark, folder):
    """Every accepted document mapped to the typed envelope columns, repeats kept."""
    return _batch(spark, folder).envelope_rows


def flatten_recipients(spark, folder):
    """Every recipient of every accepted document as a typed row."""
    return _batch(spark, folder, write=True).recipient_rows


def recipients_fallback(spark, folder):
    """Each accepted document's recipient collection: embedded, fetched or missing."""
    page_rows = sync_plan.parse_documents(_t(spark, folder, "envelope_pages"), shared_dir(spark))
    chosen = choose_collections(sync_plan.accepted_documents(page_rows), _t(spark, folder, "recipient_responses"))
    return chosen.select(*ARRIVAL, "envelope_id", "source", "collection")


def quarantine_records(spark, folder):
    """Rejected pages and documents with stage and reason."""
    return _batch(spark, folder, write=True).rejects


def rejects_summary(spark, folder):
    """Rejections per stage and reason over the whole feed."""
    rejects = _batch(spark, folder, write=True).rejects
    per_env = rejects.groupBy("stage", "reason", "envelope_id").agg(F.count(F.lit(1)).alias("n"))
    return per_env.groupBy("stage", "reason").agg(
        F.sum("n").cast("bigint").alias("rejects"), F.count("envelope_id").alias("envelopes")
    )


def filter_status(spark, folder, status: str = "any"):
    """Accepted documents of one status (all for 'any')."""
    rows = map_envelopes(spark, folder).select(*ARRIVAL, "envelope_id", "status")
    if status == "any":
        return rows
    return rows.where(F.col("status") == F.lit(status))


def changed_since(spark, folder):
    """Landed pages at or after the stored cursor."""
    pages = _t(spark, folder, "envelope_pages")
    return _changed_since(pages, stored_cursor(spark, folder, feed_as_of(spark, folder)))


def lookup_envelopes(spark, folder):
    """The latest landed document for each requested id."""
    return history.lookup_documents(_t(spark, folder, "envelope_lookups"), _documents(spark, folder))


def lookup_recipients(spark, folder):
    """The latest separately fetched recipient collection for each requested id."""
    return lookup_latest_response(_t(spark, folder, "envelope_lookups"), _t(spark, folder, "recipient_responses"))


def envelope_state_as_of(spark, folder):
    """Each requested id answered with the state its envelope had at the time of the request."""
    _ensure_checkpoint_dir(spark)
    return history.state_as_of(
        _t(spark, folder, "envelope_lookups"), map_envelopes(spark, folder), _t(spark, folder, "envelopes")
    )


def envelope_version_counts(spark, folder):
    """How often each envelope arrived, across how many listings, and its last status."""
    return history.envelope_version_counts(_documents(spark, folder))


def envelope_history(spark, folder):
    """Every state of every envelope with the time for which it was current."""
    return history.envelope_history(map_envelopes(spark, folder))


def status_transitions(spark, folder):
    """Status changes between consecutive arrivals of each envelope."""
    _ensure_checkpoint_dir(spark)
    return history.status_transitions(map_envelopes(spark, folder))


def status_regressions(spark, folder):
    """Late arrivals that move an envelope from a final status back to an open one."""
    _ensure_checkpoint_dir(spark)
    return history.status_regressions(map_envelopes(spark, folder))


def sync_freshness(spark, folder):
    """How far the stored tables lag the feed: cursor age and waiting pages and documents."""
    as_of = feed_as_of(spark, folder)
    cursor = stored_cursor(spark, folder, as_of)
    pages = _changed_since(_t(spark, folder, "envelope_pages"), cursor)
    docs = explode_documents(parse_pages(spread(pages)))
    page_stats = pages.agg(
        F.count(F.lit(1)).alias("waiting_pages"),
        F.min("fetched_at").alias("oldest_waiting"),
        F.max("fetched_at").alias("newest_waiting"),
    ).first()
    waiting_documents = docs.count()
    row = (
        cursor,
        int(page_stats["waiting_pages"]),
        int(waiting_documents),
        page_stats["oldest_waiting"],
        page_stats["newest_waiting"],
    )
    out = spark.createDataFrame(
        [row],
        "cursor timestamp_ntz, waiting_pages bigint, waiting_documents bigint, "
        "oldest_waiting timestamp_ntz, newest_waiting timestamp_ntz",
    )
    return out.select(
        "cursor",
        hours_between(F.col("cursor"), F.lit(as_of).cast("timestamp_ntz")).alias("cursor_age_hours"),
        "waiting_pages",
        "waiting_documents",
        "oldest_waiting",
        "newest_waiting",
    )


# ------------------------------------------------------------------ cursor and merges


def read_cursor(spark, folder):
    """The stored sync cursor, or the lookback start on a first run."""
    return _read_cursor(_t(spark, folder, "sync_state"), feed_as_of(spark, folder))


def advance_cursor(spark, folder):
    """sync_state with the cursor set to the run time."""
    return _advance_cursor(_t(spark, folder, "sync_state"), feed_as_of(spark, folder))


def _cursor_batch(spark, folder, write: bool = False) -> tuple[sync_plan.SyncBatch, object]:
    as_of = feed_as_of(spark, folder)
    pages = _changed_since(_t(spark, folder, "envelope_pages"), stored_cursor(spark, folder, as_of))
    return _batch(spark, folder, pages, as_of, write), as_of


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark)


def upsert_envelopes(spark, folder):
    """The envelopes table after merging the pages since the cursor."""
    _ensure_checkpoint_dir(spark)
    # The batch feeds the id lookup, the new-id numbering and the anti join, so it is written once.
    batch, _ = _cursor_batch(spark, folder, write=True)
    return _upsert_envelopes(_t(spark, folder, "envelopes"), batch.envelope_rows)


def upsert_recipients(spark, folder):
    """The recipients table after merging the pages since the cursor."""
    _ensure_checkpoint_dir(spark)
    # The batch feeds the id lookup, the new-id numbering and the anti join, so it is written once.
    batch, _ = _cursor_batch(spark, folder, write=True)
    return _upsert_recipients(_t(spark, folder, "recipients"), batch.recipient_rows)


def assign_ids(spark, folder):
    """Surrogate ids of both merged tables."""
    _ensure_checkpoint_dir(spark)
    # The batch feeds the id lookup, the new-id numbering and the anti join, so it is written once.
    batch, _ = _cursor_batch(spark, folder, write=True)
    env = _upsert_envelopes(_t(spark, folder, "envelopes"), batch.envelope_rows)
    rec = _upsert_recipients(_t(spark, folder, "recipients"), batch.recipient_rows)
    return assigned_ids(env, rec)


def sync_change_log(spark, folder):
    """Per envelope of the batch: insert, update (with changed columns) or unchanged."""
    batch, _ = _cursor_batch(spark, folder)
    return change_log(_t(spark, folder, "envelopes"), batch.envelope_rows)


def sync_run_summary(spark, folder):
    """Documents found, synced and failed by a sync run, and unreadable pages."""
    batch, _ = _cursor_batch(spark, folder, write=True)
    counts = batch.counts()
    return spark.createDataFrame([counts], sync_plan.SUMMARY_SCHEMA)


# ------------------------------------------------------------------ runs that write state


def incremental_sync(spark, folder):
    """One sync run over the pages since the cursor; returns the envelopes table."""
    store = _new_store(spark, _stored(spark, folder))
    return sync_plan.incremental_sync(
        store, _t(spark, folder, "envelope_pages"), _t(spark, folder, "recipient_responses"), feed_as_of(spark, folder)
    )


def initial_load(spark, folder, lookback_days: int = 90):
    """A first run on an empty store over the last 90 days of pages."""
    store = _new_store(spark, None)
    return sync_plan.incremental_sync(
        store,
        _t(spark, folder, "envelope_pages"),
        _t(spark, folder, "recipient_responses"),
        feed_as_of(spark, folder),
        lookback_days,
    )


def backfill_since(spark, folder):
    """Re-applies every page from a chosen time, leaving the cursor alone."""
    pages = _t(spark, folder, "envelope_pages")
    from_ts = pages.agg(F.min("fetched_at")).first()[0] or EPOCH
    store = _new_store(spark, _stored(spark, folder))
    return sync_plan.backfill_since(
        store, pages, _t(spark, folder, "recipient_responses"), from_ts, feed_as_of(spark, folder)
    )


def rebuild_from_history(spark, folder):
    """Rebuilds the tables from an empty store as a replay of every listing."""
    store = _new_store(spark, None)
    return sync_plan.rebuild_from_history(
        store, _t(spark, folder, "envelope_pages"), _t(spark, folder, "recipient_responses")
    )


def reject_replay(spark, folder):
    """Stores the recipients of rejected documents whose response has landed since; returns the outcomes."""
    return sync_plan.replay_rejects(
        _new_store(spark, _stored(spark, folder)),
        _t(spark, folder, "envelope_rejects"),
        _t(spark, folder, "recipient_responses"),
    )


def compact_state(spark, folder):
    """One sync run for each waiting day, then a compaction; returns the envelopes table."""
    store = _new_store(spark, _stored(spark, folder))
    sync_plan.sync_by_day(store, _t(spark, folder, "envelope_pages"), _t(spark, folder, "recipient_responses"))
    store.compact()
    store.remove_outdated()
    return store.current().envelopes


def register_views(spark, folder):
    """Publishes the five reports as SQL views; returns their column lists."""
    return publish.register_views(_session(spark), table_path(folder, "envelopes"), table_path(folder, "recipients"))


def refresh_reports(spark, folder):
    """Recomputes, writes and publishes the five reports; returns their row counts."""
    return publish.refresh_reports(
        _session(spark), _t(spark, folder, "envelopes"), _t(spark, folder, "recipients"), shared_dir(spark)
    )


def pseudonymised_export(spark, folder, secret: str | None = None):
    """Writes copies of both tables for analysts who must not see personal data; returns the recipients.

    Without a secret a random one is used, so that no later export has the same tokens."""
    return publish.pseudonymised_export(
        _t(spark, folder, "envelopes"),
        _t(spark, folder, "recipients"),
        secret or secrets.token_hex(32),
        shared_dir(spark),
    )["recipients"]


def table_round_trip(spark, folder):
    """Writes the stored tables and reads them back with declared types."""
    tables = {name: _stored_table(spark, folder, name) for name in ("envelopes", "recipients", "sync_state")}
    return publish.table_round_trip(spark, shared_dir(spark), tables)["envelopes"]


# ------------------------------------------------------------------ predictions


def completion_prediction(spark, folder):
    """Probability that each pending envelope completes (logistic regression)."""
    return prediction.completion_prediction(_t(spark, folder, "envelopes"), _t(spark, folder, "recipients"))


def time_to_sign_prediction(spark, folder):
    """Predicted hours to sign for each pending envelope (regularised regression)."""
    return prediction.time_to_sign_prediction(_t(spark, folder, "envelopes"), _t(spark, folder, "recipients"))
