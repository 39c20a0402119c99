"""Mapping, flattening and quarantine of the real feed against an independent Python reading of
the same rules (json module, datetime, Python rounding)."""

import datetime as dt
import json
import os
import re

import pytest

from inkwell.plans.sync import prepare_batch
from inkwell.sources.tables import read_table

ENV_TS = ["createdDateTime", "sentDateTime", "deliveredDateTime", "completedDateTime", "voidedDateTime"]
REC_TS = ["sentDateTime", "deliveredDateTime", "signedDateTime", "declinedDateTime"]
ARRAYS = ["signers", "carbonCopies", "certifiedDeliveries", "agents"]
DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2})")
TIME = re.compile(r"(\d{2})(?::(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?)?|(\d{2})(\d{2})(\d{2})(?:[.,](\d{1,9}))?")


def parse_ts(s):
    """The feed's ISO-8601 grammar read with Python: date, optional separator + time, optional zone."""
    if not isinstance(s, str):
        return None
    d = DATE.match(s)
    if not d:
        return None
    y, mo, da = [int(x) for x in (d.group(1, 2, 3) if d.group(1) else d.group(4, 5, 6))]
    hh = mm = ss = us = 0
    rest = s[d.end():]
    if rest:
        body = rest[1:]
        t = None
        for zone in _zones(body):
            t = TIME.fullmatch(body[: len(body) - len(zone)])
            if t:
                break
        if t is None:
            return None
        g = t.groups()
        if g[0] is not None:
            hh, mm, ss, frac = int(g[0]), int(g[1] or 0), int(g[2] or 0), g[3]
        else:
            hh, mm, ss, frac = int(g[4]), int(g[5]), int(g[6]), g[7]
        if hh > 23 or mm > 59 or ss > 59:
            return None
        us = int((frac or "0")[:6].ljust(6, "0"))
    try:
        return dt.datetime(y, mo, da, hh, mm, ss, us)
    except ValueError:
        return None


def _zones(text):
    """Possible zone suffixes of ``text`` that are valid (longest first), including none."""
    out = []
    if text.endswith("Z"):
        out.append("Z")
    m = re.search(r"[+-](\d{2}):(\d{2})$", text)
    if m and int(m.group(1)) <= 23 and int(m.group(2)) <= 59:
        out.append(m.group(0))
    out.append("")
    return out


def truthy(v):
    return bool(v)


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def hours(a, b):
    if a is None or b is None:
        return None
    return round((b - a) / dt.timedelta(hours=1), 2) + 0.0


def routing(r, present):
    if not present:
        return 0
    if isinstance(r, bool):
        return int(r)
    if isinstance(r, (int, float)):
        return int(r) if abs(r) < 2**31 else None
    if isinstance(r, str) and re.fullmatch(r"\s*[+-]?\d+\s*", r):
        v = int(r)
        return v if -(2**31) <= v < 2**31 else None
    return None


def expected(pages, responses):
    latest = {}
    for r in sorted(responses, key=lambda r: r.fetched_at):
        latest[r.envelope_id] = r.body
    env_rows, rec_rows, rejects, sources = {}, {}, {}, {}
    for p in pages:
        try:
            body = json.loads(p.body)
        except ValueError:
            body = None
        envs = body.get("envelopes") if isinstance(body, dict) else None
        if not isinstance(body, dict) or ("envelopes" in body and envs is not None and not isinstance(envs, list)):
            rejects[(p.fetched_at, p.start_position, None)] = ("page", "unreadable_page", None)
            continue
        for i, doc in enumerate(envs or []):
            key = (p.fetched_at, p.start_position, i)
            if not isinstance(doc, dict):
                rejects[key] = ("envelope", "not_object", None)
                continue
            eid = text(doc.get("envelopeId"))
            sender = doc.get("sender", {})
            reason = None
            if doc.get("envelopeId") is None:
                reason = "missing_id"
            elif "sender" in doc and not isinstance(doc["sender"], dict):
                reason = "bad_sender"
            elif any(not isinstance(doc.get(f), str) and truthy(doc.get(f)) for f in ENV_TS):
                reason = "bad_timestamp"
            if reason:
                rejects[key] = ("envelope", reason, eid)
                continue
            ts = [parse_ts(doc.get(f)) for f in ENV_TS]
            env_rows[key] = (eid, text(doc.get("status")), text(doc.get("emailSubject")),
                             text(sender.get("userName")), text(sender.get("email")), *ts,
                             text(doc.get("voidedReason")), hours(ts[1], ts[3]))
            coll = doc.get("recipients")
            sources[key] = "embedded"
            if not truthy(coll):
                body_text = latest.get(eid)
                sources[key] = "missing" if body_text is None else "fetched"
                if body_text is None:
                    rejects[key] = ("recipients", "missing_recipients", eid)
                    continue
                try:
                    coll = json.loads(body_text)
                except ValueError:
                    coll = None
            rreason = None
            elements = []
            if not isinstance(coll, dict) or any(n in coll and not isinstance(coll[n], list) for n in ARRAYS):
                rreason = "bad_recipients"
            else:
                elements = [(rank, j, e) for rank, n in enumerate(ARRAYS) for j, e in enumerate(coll.get(n, []))]
                if any(not isinstance(e, dict) for _, _, e in elements):
                    rreason = "bad_recipients"
                elif any(not isinstance(e.get(f), str) and truthy(e.get(f)) for _, _, e in elements for f in REC_TS):
                    rreason = "bad_timestamp"
                elif any(routing(e.get("routingOrder"), "routingOrder" in e) is None for _, _, e in elements):
                    rreason = "bad_routing_order"
            if rreason:
                rejects[key] = ("recipients", rreason, eid)
                continue
            for rank, j, e in elements:
                rts = [parse_ts(e.get(f)) for f in REC_TS]
                rec_rows[key + (rank, j)] = (
                    eid, text(e.get("recipientId")), text(e.get("name")), text(e.get("email")),
                    text(e.get("roleName")), text(e.get("status")),
                    routing(e.get("routingOrder"), "routingOrder" in e), *rts,
                    text(e.get("declinedReason")), hours(rts[0], rts[2]),
                )
    return env_rows, rec_rows, rejects, sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    pages = read_table(spark, folder, "envelope_pages")
    responses = read_table(spark, folder, "recipient_responses")
    batch = prepare_batch(pages, responses, dt.datetime(2026, 7, 1))
    want = expected(pages.collect(), responses.collect())
    yield batch, want


def test_map_envelopes(both):
    batch, (env, _, _, _) = both
    cols = ["envelope_id", "status", "subject", "sender_name", "sender_email", "created_at", "sent_at",
            "delivered_at", "completed_at", "voided_at", "void_reason", "hours_to_sign"]
    got = {(r.fetched_at, r.start_position, r.position): tuple(r[c] for c in cols)
           for r in batch.envelope_rows.collect()}
    assert got == env


def test_flatten_recipients(both):
    batch, (_, rec, _, _) = both
    cols = ["envelope_id", "recipient_id", "name", "email", "role_name", "status", "routing_order", "sent_at",
            "delivered_at", "signed_at", "declined_at", "decline_reason", "hours_to_sign"]
    got = {(r.fetched_at, r.start_position, r.position, r.array_rank, r.array_position): tuple(r[c] for c in cols)
           for r in batch.recipient_rows.collect()}
    assert got == rec


def test_quarantine(both):
    batch, (_, _, rejects, _) = both
    got = {(r.fetched_at, r.start_position, r.position): (r.stage, r.reason, r.envelope_id)
           for r in batch.rejects.collect()}
    assert got == rejects


def test_recipient_sources(both):
    batch, (_, _, _, sources) = both
    got = {(r.fetched_at, r.start_position, r.position): r.source for r in batch.collections.collect()}
    assert got == sources
