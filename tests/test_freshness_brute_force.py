"""How far the stored tables lag the feed, against brute force over the same rows."""

import datetime as dt
import json
import os

import pytest

from inkwell.plans import jobs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sync_freshness(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    pages = spark.read.parquet(f"{folder}/envelope_pages.parquet").collect()
    state = spark.read.parquet(f"{folder}/sync_state.parquet").collect()
    as_of = max(p.fetched_at for p in pages)
    stored = [r.value for r in state if r.key == "last_sync_at"]
    cursor = dt.datetime.fromisoformat(max(stored)) if stored else as_of - dt.timedelta(days=90)
    bound = cursor.replace(microsecond=0)
    waiting = [p for p in pages if p.fetched_at >= bound]
    docs = 0
    for p in waiting:
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("envelopes"), list):
            docs += len(body["envelopes"])
    row = jobs.sync_freshness(spark, folder).first()
    assert row.cursor == cursor
    assert row.cursor_age_hours == round((as_of - cursor) / dt.timedelta(hours=1), 2)
    assert (row.waiting_pages, row.waiting_documents) == (len(waiting), docs)
    assert row.oldest_waiting == (min(p.fetched_at for p in waiting) if waiting else None)
    assert row.newest_waiting == (max(p.fetched_at for p in waiting) if waiting else None)
