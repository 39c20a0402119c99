"""Keyed merges of the real feed into the stored tables against a Python dictionary merge."""

import datetime as dt
import os

import pytest

from inkwell.operators.merge import upsert_envelopes, upsert_recipients
from inkwell.plans.sync import prepare_batch
from inkwell.sources.schemas import ENVELOPE_COLUMNS, RECIPIENT_COLUMNS
from inkwell.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def merged(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    envelopes = read_table(spark, folder, "envelopes")
    recipients = read_table(spark, folder, "recipients")
    batch = prepare_batch(read_table(spark, folder, "envelope_pages"),
                          read_table(spark, folder, "recipient_responses"), AS_OF)
    out = (
        envelopes.collect(), recipients.collect(), batch.envelope_rows.collect(), batch.recipient_rows.collect(),
        upsert_envelopes(envelopes, batch.envelope_rows).collect(),
        upsert_recipients(recipients, batch.recipient_rows).collect(),
    )
    return out


def _merge(stored, batch, key, order, columns):
    """Last arrival wins per key; stored rows keep their id; new keys have no id yet."""
    table = {}
    for r in stored:
        table.setdefault(key(r), r["id"])
    result = {key(r): tuple(r[c] for c in columns if c != "id") for r in stored}
    ids = dict(table)
    for r in sorted(batch, key=order):
        result[key(r)] = tuple(r[c] for c in columns if c != "id")
        ids.setdefault(key(r), None)
    return result, ids


def test_upsert_envelopes(merged):
    stored, _, batch, _, got, _ = merged
    want, ids = _merge(stored, batch, lambda r: r.envelope_id,
                       lambda r: (r.fetched_at, r.start_position, r.position), ENVELOPE_COLUMNS)
    got_rows = {r.envelope_id: tuple(r[c] for c in ENVELOPE_COLUMNS if c != "id") for r in got}
    assert got_rows == want
    top = max((r.id for r in stored), default=0)
    for r in got:
        if ids[r.envelope_id] is None:
            assert r.id > top
        else:
            assert r.id == ids[r.envelope_id]


def test_upsert_recipients(merged):
    _, stored, _, batch, _, got = merged
    key = lambda r: (r.envelope_id, r.recipient_id)  # NULL recipient ids compare equal as None
    want, ids = _merge(stored, batch, key,
                       lambda r: (r.fetched_at, r.start_position, r.position, r.array_rank, r.array_position),
                       RECIPIENT_COLUMNS)
    got_rows = {key(r): tuple(r[c] for c in RECIPIENT_COLUMNS if c != "id") for r in got}
    assert len(got) == len(got_rows)
    assert got_rows == want
    top = max((r.id for r in stored), default=0)
    for r in got:
        if ids[key(r)] is None:
            assert r.id > top
