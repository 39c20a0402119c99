"""Versions that hold only changed rows: readers see whole tables before and after compaction."""

import os
import tempfile

from inkwell.operators.merge import overlay
from inkwell.sources.tables import read_table
from tests.feed_builders import T, page


def _tables(store):
    state = store.current()
    return [sorted(map(tuple, t.collect()), key=repr) for t in (state.envelopes, state.recipients, state.sync_state)]


def _parquet_rows(spark, folder):
    return spark.read.parquet(folder).count()


def test_reading_changed_rows_broadcasts_no_keys(spark):
    table = spark.createDataFrame([(1, "a", "old"), (2, "b", "old"), (3, None, "old")], "id int, k string, v string")
    changes = spark.createDataFrame(
        [(1, "a", "new", 1), (1, "a", "newer", 2), (3, None, None, 1)], "id int, k string, v string, version bigint"
    )
    current = overlay(table, changes, ["k"])
    assert {tuple(r) for r in current.collect()} == {(1, "a", "newer"), (2, "b", "old"), (3, None, None)}
    assert "Broadcast" not in current._jdf.queryExecution().executedPlan().toString()
