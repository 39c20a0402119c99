"""Status events of a stream that is stopped and started again."""

import tempfile

from inkwell.streaming.status_events import EVENTS, start_status_events
from tests.feed_builders import T, page, pages_df


def test_status_events(spark):
    root = tempfile.mkdtemp(prefix="events-")

    def land(day, *documents):
        # Made-up envelopes for the test.
        rows = [{"envelopeId": e, **({"status": s} if s else {})} for e, s in documents]
        pages_df(spark, [page(T(2024, 3, day), rows)]).write.mode("append").parquet(f"{root}/pages")

    def stream():
        start_status_events(spark, f"{root}/pages", f"{root}/events", f"{root}/checkpoint").awaitTermination()
        rows = spark.read.schema(EVENTS).parquet(f"{root}/events").collect()
        return sorted((r.fetched_at.day, r.position, r.envelope_id, r.first_seen, r.from_status, r.to_status) for r in rows)

    land(1, ("A", "sent"), ("B", None), ("A", "sent"), ("A", "delivered"))
    first = [(1, 0, "A", True, None, "sent"), (1, 1, "B", True, None, None), (1, 3, "A", False, "sent", "delivered")]
    assert stream() == first
    land(2, ("A", "delivered"), ("B", "Sent"))
    land(3, ("B", None), ("A", "sent"))
    later = [(2, 1, "B", False, None, "Sent"), (3, 0, "B", False, "Sent", None), (3, 1, "A", False, "delivered", "sent")]
    assert stream() == first + later
    assert stream() == first + later
