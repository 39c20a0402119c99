"""One sync run, as Spark jobs.

    pages --changed_since--> parse + explode documents --> classify (envelope stage)
          --> choose collections (embedded or fetched) --> classify (recipient stage)
          --> envelope rows / recipient rows / rejects / counters
          --> last-arrival merge with the stored tables --> write changed rows --> cursor --> commit

The parsed documents feed four outputs, so they are written once, to the run's
own attempt folder.  Only the cursor, the largest stored ids and the counters
reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.audits import differing_rows
from inkwell.operators.cursor import DEFAULT_LOOKBACK_DAYS, advance_cursor, read_cursor
from inkwell.operators.documents import classify_documents, map_envelopes
from inkwell.operators.feed import ARRIVAL, changed_since, explode_documents, page_rejects, parse_pages
from inkwell.operators.merge import (
    ENVELOPE_KEYS,
    ENVELOPE_ORDER,
    RECIPIENT_KEYS,
    RECIPIENT_ORDER,
    changed_envelopes,
    changed_recipients,
    last_per_key,
)
from inkwell.operators.recipients import choose_collections, classify_recipients, flatten_recipients, judge_missing
from inkwell.sources.schemas import ENVELOPE_PAYLOAD, RECIPIENT_PAYLOAD
from inkwell.sources.store import StoredTables, SyncStore
from inkwell.sources.tables import empty_table, spread


@dataclass
class SyncBatch:
    """Everything one batch of pages yields before it is merged."""

    page_rows: DataFrame  # documents plus one row per document-less page (position NULL)
    collections: DataFrame  # accepted documents with source, elements, recipient_reason
    envelope_rows: DataFrame
    recipient_rows: DataFrame
    rejects: DataFrame

    @property
    def documents(self) -> DataFrame:
        """Every document with its envelope_id and envelope_reason."""
        return self.page_rows.where(F.col("position").isNotNull())

    def counts(self) -> dict[str, int]:
        """found, synced, errors and bad_pages of this batch, counted before de-duplication."""
        is_doc = F.col("position").isNotNull()
        docs = self.page_rows.agg(
            F.count_if(is_doc).alias("found"),
            F.count_if(is_doc & F.col("envelope_reason").isNotNull()).alias("envelope_errors"),
            F.count_if(~is_doc & ~F.col("page_ok")).alias("bad_pages"),
        ).first()
        rec = self.collections.agg(F.count_if(F.col("recipient_reason").isNotNull())).first()[0]
        bad_pages = docs["bad_pages"]
        errors = int(docs["envelope_errors"]) + int(rec)
        return {
            "found": int(docs["found"]),
            "synced": int(docs["found"]) - errors,
            "errors": errors,
            "bad_pages": int(bad_pages),
        }


SUMMARY_SCHEMA = "found bigint, synced bigint, errors bigint, bad_pages bigint"

log = logging.getLogger(__name__)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[[Callable[[], object]], Future]]:
    """A function that starts a step beside those already running; all have ended when the block is left."""
    with ThreadPoolExecutor(8) as pool:
        yield lambda step: pool.submit(inheritable_thread_target(spark)(step))


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Results of steps that run at the same time; all have ended when this returns or raises."""
    with side_by_side(spark) as start:
        started = [start(step) for step in steps]
    return [step.result() for step in started]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parse_documents(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Every document of a set of landed pages, judged at the envelope stage, and one row for each page."""
    page_rows = classify_documents(explode_documents(parse_pages(spread(pages)), keep_pages=True))
    return _written(page_rows, f"{folder}/page_rows") if folder else page_rows


def accepted_documents(page_rows: DataFrame) -> DataFrame:
    return page_rows.where(F.col("position").isNotNull() & F.col("envelope_reason").isNull())


def prepare_batch(pages: DataFrame, responses: DataFrame, as_of, folder: str | None = None) -> SyncBatch:
    """Parse, validate and map a set of landed pages.

    A run that reads the parsed documents for several outputs passes a new
    ``folder``, where they are written once, with what the outputs read and no
    more.  Nothing is cached: a cached plan would answer later runs in the session
    with the pages of this one.
    """
    return judge_batch(parse_documents(pages, folder), responses, as_of, folder)


def judge_batch(page_rows: DataFrame, responses: DataFrame, as_of, folder: str | None = None) -> SyncBatch:
    """What a run makes of parsed documents; ``folder`` is that of ``prepare_batch``."""
    refused = F.col("recipient_reason").isNotNull()
    collections = classify_recipients(choose_collections(accepted_documents(page_rows), responses)).select(
        *ARRIVAL, "envelope_id", "source", "recipient_reason",
        F.when(refused, F.col("doc")).alias("doc"),
        F.when(~refused, F.col("elements")).alias("elements"),
    )
    if folder:
        collections = _written(collections, f"{folder}/collections")
    envelope_rows = map_envelopes(accepted_documents(page_rows), as_of)
    recipient_rows = flatten_recipients(collections)
    rejects = quarantine(page_rows, collections)
    return SyncBatch(page_rows, collections, envelope_rows, recipient_rows, rejects)


def quarantine(page_rows: DataFrame, collections: DataFrame) -> DataFrame:
    """One row per rejected page or document, with stage, reason and the rejected JSON."""
    documents = page_rows.where(F.col("position").isNotNull())
    env = documents.where(F.col("envelope_reason").isNotNull()).select(
        *ARRIVAL,
        "envelope_id",
        F.lit("envelope").alias("stage"),
        F.col("envelope_reason").alias("reason"),
        F.col("doc").alias("raw_json"),
    )
    rec = collections.where(F.col("recipient_reason").isNotNull()).select(
        *ARRIVAL,
        "envelope_id",
        F.lit("recipients").alias("stage"),
        F.col("recipient_reason").alias("reason"),
        F.col("doc").alias("raw_json"),
    )
    return page_rejects(page_rows).unionByName(env).unionByName(rec)


def cursor_bound(sync_state: DataFrame, as_of, lookback_days: int = DEFAULT_LOOKBACK_DAYS):
    """The stored cursor (or the lookback start) as a Python value, so the page filter is pushed down."""
    return read_cursor(sync_state, as_of, lookback_days).first()["from_ts"]


def _merge_run(
    store: SyncStore,
    select: Callable[[StoredTables], DataFrame],
    responses: DataFrame,
    as_of,
    new_state: Callable[[DataFrame], DataFrame],
    before_commit=None,
    committed_as=None,
    **commit,
) -> dict[str, int]:
    """Merge the documents of the pages ``select(state)`` into the latest state as a new version.

    Recipients, envelopes and rejects are written at the same time, and once the envelopes are there, any
    extra tables that ``before_commit(version, previous_state, batch)`` writes.  Then follow sync_state (which
    ``new_state`` derives from the stored one) and the commit row.  Returns the run's counters.
    """

    def write(version: int, state: StoredTables) -> dict[str, int]:
        folder = store.batch_folder(version)
        page_rows = parse_documents(select(state), folder)
        envelope_rows = map_envelopes(accepted_documents(page_rows), as_of)
        # These need little of each other, and none keeps a cluster busy.
        with side_by_side(store.spark) as start:
            envelopes = start(lambda: store.write_envelopes(version, changed_envelopes(state.envelopes, envelope_rows)))
            sync_state = start(lambda: new_state(state.sync_state))
            batch = judge_batch(page_rows, responses, as_of, folder)
            others = [
                start(lambda: store.write_recipients(version, changed_recipients(state.recipients, batch.recipient_rows))),
                start(lambda: store.write_rejects(version, batch.rejects)),
                start(batch.counts),
            ]
            envelopes.result()
            if before_commit is not None:
                before_commit(version, state, batch)
        *_, counts = [step.result() for step in others]
        store.write_sync_state(version, sync_state.result())
        log.info(
            "sync version %d as of %s: %d documents found, %d synced, %d errors, %d unreadable pages",
            version, as_of, counts["found"], counts["synced"], counts["errors"], counts["bad_pages"],
        )
        return counts

    return store.run(write, as_of if committed_as is None else committed_as, **commit)


def _cursor_at(as_of) -> Callable[[DataFrame], DataFrame]:
    """Sets the stored cursor to ``as_of``, unless it is later already."""

    def moved(sync_state: DataFrame) -> DataFrame:
        stored = read_cursor(sync_state, as_of, lookback_days=0).first()["from_ts"]
        return advance_cursor(sync_state, max(as_of, stored))

    return moved


def apply_batch(
    store: SyncStore,
    pages: DataFrame,
    responses: DataFrame,
    as_of,
    batch_id: int | None = None,
    before_commit=None,
    stream_id: str | None = None,
) -> DataFrame:
    """Merge the documents of ``pages`` into the store's latest state and commit a new version.

    What is written are the rows that the run inserts or changes, however large the tables are.  The
    cursor becomes ``as_of``, unless the stored one is later already.  Returns this run's counters as a
    one-row DataFrame.
    """
    counts = _merge_run(
        store, lambda state: pages, responses, as_of, _cursor_at(as_of), before_commit,
        batch_id=batch_id, stream_id=stream_id,
    )
    return store.spark.createDataFrame([counts], SUMMARY_SCHEMA)


def incremental_sync(
    store: SyncStore,
    pages: DataFrame,
    responses: DataFrame,
    as_of,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    before_commit=None,
) -> DataFrame:
    """One sync run: pages at or after the cursor (inclusive, whole seconds) are merged and the cursor
    becomes ``as_of``.  Returns the envelopes table after the run.

    A run that stops before its commit leaves the previous version readable;
    running it again with the same input and ``as_of`` gives the same tables.
    """

    def waiting(state: StoredTables) -> DataFrame:
        return changed_since(pages, cursor_bound(state.sync_state, as_of, lookback_days))

    _merge_run(store, waiting, responses, as_of, _cursor_at(as_of), before_commit)
    return store.current().envelopes


def backfill_since(store: SyncStore, pages: DataFrame, responses: DataFrame, from_ts, as_of) -> DataFrame:
    """Re-apply every page fetched at or after ``from_ts`` whatever the cursor says; the cursor is kept."""
    _merge_run(store, lambda state: changed_since(pages, from_ts), responses, as_of, lambda sync_state: sync_state)
    return store.current().envelopes


def replay_rejects(store: SyncStore, rejects: DataFrame, responses: DataFrame) -> DataFrame:
    """Store the recipients of documents that were set aside before their response landed.

    Returns one row per reject that has a response now: ``id``, ``envelope_id``, ``response_at``,
    ``outcome`` and ``recipients``.  Envelopes and the cursor stay as they are, and replaying again before
    anything new lands changes no stored recipient.
    """

    def write(version: int, state: StoredTables) -> DataFrame:
        judged = _written(judge_missing(rejects, responses, state.envelopes), f"{store.batch_folder(version)}/judged")
        outcomes = judged.select("id", "envelope_id", "response_at", "outcome", "recipients")
        store.write_table(version, "replayed", outcomes)
        store.write_recipients(version, changed_recipients(state.recipients, flatten_recipients(judged)))
        store.write_envelopes(version, empty_table(store.spark, "envelopes"))
        store.write_sync_state(version, state.sync_state)
        return store.read_table(version, "replayed", outcomes.schema)

    return store.run(write)


def reconcile(state: StoredTables, pages: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """Stored rows that disagree with the pages they came from, and rows that were lost.

    Every page fetched before the stored cursor is merged anew, by the rules of a sync run into empty
    tables; without a cursor there is nothing to compare.  Surrogate ids, raw documents and ``synced_at``
    may differ.  Nothing is changed; ``folder`` is a new one, for the parsed documents.
    """
    cursor = read_cursor(state.sync_state, None).select(F.date_trunc("second", "from_ts").cast("timestamp_ntz")).first()[0]
    synced = pages.where(F.lit(False) if cursor is None else F.col("fetched_at") < F.lit(cursor))
    batch = prepare_batch(synced, responses, cursor, folder)
    unlike = ("id", "raw_json", "synced_at")
    envelopes = last_per_key(
        batch.envelope_rows, ENVELOPE_KEYS, ENVELOPE_ORDER, [c for c in ENVELOPE_PAYLOAD if c not in unlike]
    )
    recipients = last_per_key(batch.recipient_rows, RECIPIENT_KEYS, RECIPIENT_ORDER, RECIPIENT_PAYLOAD)
    return differing_rows("envelopes", envelopes.drop("first"), state.envelopes, ENVELOPE_KEYS).unionByName(
        differing_rows("recipients", recipients.drop("first"), state.recipients, RECIPIENT_KEYS)
    )


def sync_by_day(store: SyncStore, pages: DataFrame, responses: DataFrame) -> None:
    """Apply the pages since the cursor in one run for each day on which some were fetched, in order."""
    last = pages.agg(F.max("fetched_at")).first()[0]
    if last is None:
        return
    waiting = changed_since(pages, cursor_bound(store.current().sync_state, last))
    day = F.to_date("fetched_at")
    for date, as_of in waiting.groupBy(day).agg(F.max("fetched_at")).orderBy(day).collect():
        apply_batch(store, waiting.where(day == F.lit(date)), responses, as_of)


def rebuild_from_history(store: SyncStore, pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Rebuild the tables from an empty store as if every listing had been applied in fetch order,
    one run per listing with ``as_of`` = its fetched_at.

    Replaying N listings as N runs rewrites both tables N times.  Because each run
    is a last-arrival-wins merge, the replay has a closed form: one merge of all
    documents in arrival order, where each row's ``synced_at`` is the fetch time of
    the listing that last wrote it, ids follow first arrival, and the cursor ends
    at the last listing.  That single pass is what runs here.
    """
    last_listing = pages.agg(F.max("fetched_at")).first()[0]

    def new_state(sync_state: DataFrame) -> DataFrame:
        return sync_state if last_listing is None else advance_cursor(sync_state, last_listing)

    _merge_run(store, lambda state: pages, responses, None, new_state, committed_as=last_listing)
    return store.current().envelopes


def replay_listings(store: SyncStore, pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply every listing as its own run, in fetch order (one merge and one cursor write each).

    Gives the same tables as ``rebuild_from_history``; useful to audit a short
    history run by run.  The loop is over listings, not rows.
    """
    listings = [r[0] for r in pages.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    for fetched_at in listings:
        apply_batch(store, pages.where(F.col("fetched_at") == F.lit(fetched_at)), responses, fetched_at)
    return store.current().envelopes
