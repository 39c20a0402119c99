"""Feed queries against a brute-force reading of the same landed pages with Python's json module."""

import json
import os
from collections import defaultdict

import pytest

from inkwell.operators.documents import classify_documents, map_envelopes
from inkwell.operators.feed import explode_documents, page_completeness, parse_pages, scan_envelope_pages
from inkwell.operators.history import envelope_version_counts, status_transitions
from inkwell.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(request, spark, data_dir):
    return read_table(spark, os.path.join(data_dir, request.param), "envelope_pages")


def _load(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _documents(rows):
    out = []
    for r in rows:
        body = _load(r.body)
        if body is None or not isinstance(body.get("envelopes"), list):
            continue
        for i, doc in enumerate(body["envelopes"]):
            out.append(((r.fetched_at, r.start_position, i), doc))
    return out


def test_scan_matches_json_module(pages):
    expected = {k: doc for k, doc in _documents(pages.collect())}
    got = {(r.fetched_at, r.start_position, r.position): json.loads(r.doc) for r in scan_envelope_pages(pages).collect()}
    assert got == expected


def test_page_completeness_matches_brute_force(pages):
    listings = defaultdict(list)
    for r in pages.collect():
        listings[r.fetched_at].append(r)
    expected = {}
    for at, rows in listings.items():
        bodies = [_load(r.body) for r in rows]
        docs = sum(len(b["envelopes"]) for b in bodies if b is not None and isinstance(b.get("envelopes"), list))
        totals = []
        for b in bodies:
            if b is None or "totalSetSize" not in b:
                continue
            t = b["totalSetSize"]
            if isinstance(t, str) and t.strip().lstrip("+-").isdigit():
                totals.append(int(t))
            elif isinstance(t, int) and not isinstance(t, bool):
                totals.append(t)
        declared = max(totals) if totals else None
        bad = sum(b is None for b in bodies)
        if declared is None:
            missing = None
        else:
            offsets = {r.start_position for r in rows}
            missing = sum(1 for o in range(0, declared, 100) if o not in offsets)
        complete = declared is not None and bad == 0 and missing == 0 and docs == declared
        expected[at] = (len(rows), bad, docs, declared, missing, complete)
    got = {r.fetched_at: (r.pages, r.bad_pages, r.documents, r.declared_total, r.missing_pages, r.complete)
           for r in page_completeness(pages).collect()}
    assert got == expected


def test_version_counts_match_brute_force(pages):
    groups = defaultdict(list)
    for key, doc in sorted(_documents(pages.collect()), key=lambda x: x[0]):
        if isinstance(doc, dict) and isinstance(doc.get("envelopeId"), str):
            groups[doc["envelopeId"]].append((key, doc))
    expected = {}
    for eid, items in groups.items():
        status = items[-1][1].get("status")
        last = None if status is None else (status if isinstance(status, str) else json.dumps(status))
        fetched = [k[0] for k, _ in items]
        expected[eid] = (len(items), len(set(fetched)), min(fetched), max(fetched), last)
    docs = explode_documents(parse_pages(pages))
    got = {r.envelope_id: (r.documents, r.listings, r.first_fetched_at, r.last_fetched_at, r.last_status)
           for r in envelope_version_counts(docs).collect()}
    assert got == expected


def test_status_transitions_match_brute_force(pages):
    mapped = map_envelopes(classify_documents(explode_documents(parse_pages(pages))), None)
    rows = sorted(mapped.select("fetched_at", "start_position", "position", "envelope_id", "status").collect(),
                  key=lambda r: (r.envelope_id, r.fetched_at, r.start_position, r.position))
    pairs = defaultdict(int)
    envs = defaultdict(set)
    for a, b in zip(rows, rows[1:]):
        if a.envelope_id == b.envelope_id:
            pairs[(a.status, b.status)] += 1
            envs[(a.status, b.status)].add(a.envelope_id)
    expected = {k: (n, len(envs[k])) for k, n in pairs.items()}
    got = {(r.from_status, r.to_status): (r.transitions, r.envelopes) for r in status_transitions(mapped).collect()}
    assert got == expected
