"""An event for every change of an envelope's status, while response pages keep landing.

The only state is the last status of each envelope.  Events are appended to a table of their own by
the file sink, which records the files of each micro-batch, so a stream that is stopped and started
again with the same checkpoint emits every event once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from inkwell.operators.documents import classify_documents, map_envelopes
from inkwell.operators.feed import ARRIVAL, explode_documents, parse_pages
from inkwell.streaming.keyed import landing_pages, start_keyed

EVENTS = (
    "fetched_at timestamp_ntz, start_position int, position int, envelope_id string, "
    "first_seen boolean, from_status string, to_status string"
)


def status_changes(key: tuple, documents: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Events of one envelope's new documents, which may come in any order within a micro-batch."""
    rows = pd.concat(documents)
    if len(rows) > 1:
        rows = rows.sort_values(ARRIVAL)
    now = [None if pd.isna(status) else status for status in rows["status"]]
    before = [state.get[0] if state.exists else None, *now[:-1]]
    first = [not state.exists, *[False] * (len(now) - 1)]
    state.update((now[-1],))
    kept = [i for i, (new, old, status) in enumerate(zip(first, before, now)) if new or old != status]
    # Most envelopes have one document and often no event, so tables are made only for events.
    if kept:
        yield pd.DataFrame(
            {c: rows[c].array[kept] for c in ARRIVAL}
            | {"envelope_id": key[0]}
            | {c: [v[i] for i in kept] for c, v in (("first_seen", first), ("from_status", before), ("to_status", now))}
        )


def status_events(pages: DataFrame) -> DataFrame:
    """Status events of a stream of pages: one for an envelope's first document and for each later one
    whose status differs from the document before it.  NULL is a status of its own."""
    documents = map_envelopes(classify_documents(explode_documents(parse_pages(pages))), None)
    return (
        documents.select(*ARRIVAL, "envelope_id", "status")
        .groupBy("envelope_id")
        .applyInPandasWithState(status_changes, EVENTS, "status string", "append", GroupStateTimeout.NoTimeout)
    )


def start_status_events(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Append the events of all pages that have landed in ``landing_dir`` to the table at ``out_dir``, then stop."""
    out = status_events(landing_pages(spark, landing_dir, files_per_batch)).writeStream.format("parquet")
    out = out.option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True)
    return start_keyed(spark, lambda: out.start(out_dir))
