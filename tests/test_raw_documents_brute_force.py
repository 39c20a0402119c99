"""Queries over raw JSON documents against brute force with Python's json module."""

import json
import os

import pytest

from inkwell.operators import history
from inkwell.operators.documents import classify_documents, map_envelopes
from inkwell.operators.feed import explode_documents, parse_pages
from inkwell.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def test_lookup_documents(spark, folder):
    pages = read_table(spark, folder, "envelope_pages")
    lookups = read_table(spark, folder, "envelope_lookups")
    latest = {}
    for p in sorted(pages.collect(), key=lambda r: (r.fetched_at, r.start_position)):
        body = _obj(p.body)
        if body is None or not isinstance(body.get("envelopes"), list):
            continue
        for i, doc in enumerate(body["envelopes"]):
            if isinstance(doc, dict) and doc.get("envelopeId") is not None:
                latest[_text(doc["envelopeId"])] = ((p.fetched_at, p.start_position, i), doc)
    expected = {r.request_id: latest[r.envelope_id] for r in lookups.collect() if r.envelope_id in latest}
    got = {r.request_id: ((r.fetched_at, r.start_position, r.position), json.loads(r.doc))
           for r in history.lookup_documents(lookups, explode_documents(parse_pages(pages))).collect()}
    assert got == expected


def test_status_regressions(spark, folder):
    pages = read_table(spark, folder, "envelope_pages")
    mapped = map_envelopes(classify_documents(explode_documents(parse_pages(pages))), None)
    rows = sorted(mapped.select("fetched_at", "start_position", "position", "envelope_id", "status").collect(),
                  key=lambda r: (r.envelope_id, r.fetched_at, r.start_position, r.position))
    expected, last_final = {}, {}
    for r in rows:
        if r.status in ("created", "sent", "delivered") and last_final.get(r.envelope_id):
            expected[(r.fetched_at, r.start_position, r.position)] = (r.envelope_id, r.status, last_final[r.envelope_id])
        if r.status in ("completed", "declined", "voided"):
            last_final[r.envelope_id] = r.status
    got = {(r.fetched_at, r.start_position, r.position): (r.envelope_id, r.status, r.final_status)
           for r in history.status_regressions(mapped).collect()}
    assert got == expected
