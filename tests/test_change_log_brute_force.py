"""Insert / update / unchanged per envelope of a batch, against brute force over the same rows."""

import datetime as dt
import os

import pytest

from inkwell.operators.merge import COMPARED_COLUMNS, change_log
from inkwell.plans.sync import prepare_batch
from inkwell.sources.tables import read_table


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_change_log(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    stored = read_table(spark, folder, "envelopes")
    batch = prepare_batch(read_table(spark, folder, "envelope_pages"),
                          read_table(spark, folder, "recipient_responses"), dt.datetime(2026, 7, 1))
    last = {}
    for r in sorted(batch.envelope_rows.collect(), key=lambda r: (r.fetched_at, r.start_position, r.position)):
        last[r.envelope_id] = r
    old = {r.envelope_id: r for r in stored.collect()}
    expected = {}
    for eid, row in last.items():
        if eid not in old:
            expected[eid] = ("insert", [])
            continue
        changed = [c for c in COMPARED_COLUMNS if row[c] != old[eid][c]]
        expected[eid] = ("update" if changed else "unchanged", changed)
    got = {r.envelope_id: (r.action, list(r.changed_columns)) for r in change_log(stored, batch.envelope_rows).collect()}
    assert got == expected
