"""Validation, fallback and flattening rules on hand-built documents (all made up for the test)."""

import json

from pyspark.sql import functions as F

from inkwell.operators.feed import scan_envelope_pages
from inkwell.plans.sync import prepare_batch
from tests.feed_builders import T, page, pages_df, responses_df, signer

AT = T(2024, 3, 10, 12)
S = {"userName": "Ann", "email": "ann@example.com"}


def _doc(eid, **extra):
    out = {"envelopeId": eid, "status": "sent", "sender": S}
    out.update(extra)
    return out


def _batch(spark, docs, responses=()):
    return prepare_batch(pages_df(spark, [page(AT, docs)]), responses_df(spark, list(responses)), AT)


def _reasons(batch):
    return {(r.envelope_id, r.stage): r.reason for r in batch.rejects.collect() if r.stage != "page"}


def test_envelope_stage_rules(spark):
    docs = [
        _doc("ok-absent-sender", sender=None) | {"sender": {}},
        {k: v for k, v in _doc("no-sender").items() if k != "sender"},
        _doc("null-sender", sender=None),
        _doc("string-sender", sender="x"),
        _doc("ts-number", sentDateTime=5),
        _doc("ts-zero", sentDateTime=0),
        {"status": "sent"},
        _doc(None),
        "not an object",
    ]
    b = _batch(spark, docs)
    reasons = _reasons(b)
    assert reasons[("null-sender", "envelope")] == "bad_sender"
    assert reasons[("string-sender", "envelope")] == "bad_sender"
    assert reasons[("ts-number", "envelope")] == "bad_timestamp"
    rows = {r.envelope_id: r for r in b.envelope_rows.collect()}
    assert set(rows) == {"ok-absent-sender", "no-sender", "ts-zero"}
    assert rows["ok-absent-sender"].sender_name is None and rows["ts-zero"].sent_at is None
    stage = sorted(r.reason for r in b.rejects.collect() if r.envelope_id is None)
    assert stage == ["missing_id", "missing_id", "not_object"]


def test_recipient_stage_rules_and_fallback(spark):
    docs = [
        _doc("orders", recipients={"signers": [
            signer("1", "a"), signer("2", "b", routingOrder="2"), signer("3", "c", routingOrder=1.9),
            signer("4", "d", routingOrder=" 3 ")]}),
        _doc("ro-null", recipients={"signers": [signer("1", "a", routingOrder=None)]}),
        _doc("ro-empty", recipients={"signers": [signer("1", "a", routingOrder="")]}),
        _doc("ro-decimal-text", recipients={"signers": [signer("1", "a", routingOrder="1.5")]}),
        _doc("signers-null", recipients={"signers": None}),
        _doc("element-not-object", recipients={"signers": ["x"]}),
        _doc("recipient-ts-number", recipients={"signers": [signer("1", "a", signedDateTime=7)]}),
        _doc("fallback-absent"),
        _doc("fallback-null", recipients=None),
        _doc("fallback-empty", recipients={}),
        _doc("no-fallback", recipients={"signers": []}),
        _doc("missing", recipients=None),
        _doc("twice", recipients={"signers": [signer("1", "as-signer")], "agents": [signer("1", "as-agent")]}),
    ]
    fetched = {"signers": [signer("7", "fetched")]}
    responses = [
        ("fallback-absent", T(2024, 3, 10, 13), fetched),
        ("fallback-null", T(2024, 3, 9), {"signers": [signer("6", "older")]}),
        ("fallback-null", T(2024, 3, 11), fetched),
        ("fallback-empty", T(2024, 3, 11), fetched),
        ("fallback-empty", T(2024, 3, 11), fetched),
        ("no-fallback", T(2024, 3, 11), fetched),
    ]
    b = _batch(spark, docs, responses)
    reasons = _reasons(b)
    assert reasons[("ro-null", "recipients")] == "bad_routing_order"
    assert reasons[("ro-empty", "recipients")] == "bad_routing_order"
    assert reasons[("ro-decimal-text", "recipients")] == "bad_routing_order"
    assert reasons[("signers-null", "recipients")] == "bad_recipients"
    assert reasons[("element-not-object", "recipients")] == "bad_recipients"
    assert reasons[("recipient-ts-number", "recipients")] == "bad_timestamp"
    assert reasons[("missing", "recipients")] == "missing_recipients"
    # Recipient-stage rejections still write the envelope.
    assert b.envelope_rows.where("envelope_id = 'ro-null'").count() == 1

    sources = {r.envelope_id: r.source for r in b.collections.collect()}
    assert sources["fallback-absent"] == sources["fallback-null"] == sources["fallback-empty"] == "fetched"
    assert sources["no-fallback"] == "embedded" and sources["missing"] == "missing"

    rec = b.recipient_rows
    orders = {r.recipient_id: r.routing_order for r in rec.where("envelope_id = 'orders'").collect()}
    assert orders == {"1": 0, "2": 2, "3": 1, "4": 3}
    assert [r.name for r in rec.where("envelope_id = 'fallback-null'").collect()] == ["fetched"]
    assert rec.where("envelope_id = 'no-fallback'").count() == 0
    twice = rec.where("envelope_id = 'twice'").orderBy("array_rank").collect()
    assert [(r.array_rank, r.name) for r in twice] == [(0, "as-signer"), (3, "as-agent")]


def test_scan_pages(spark):
    docs = [_doc(f"E{i}") for i in range(250)]
    rows = [
        page(AT, docs[:100], 0, total=250),
        page(AT, docs[100:200], 100, total=250),
        page(AT, docs[200:], 200, total=250),
        (T(2024, 3, 10, 13), 0, json.dumps({"totalSetSize": "0"})),
        (T(2024, 3, 10, 14), 0, '{"envelopes": [{"envelopeId": "cut'),  # made-up truncated body
        (T(2024, 3, 10, 15), 0, json.dumps({"envelopes": {"envelopeId": "x"}})),
    ]
    scanned = scan_envelope_pages(pages_df(spark, rows))
    assert scanned.count() == 250
    got = [json.loads(r.doc)["envelopeId"] for r in scanned.orderBy("fetched_at", "start_position", "position").collect()]
    assert got == [f"E{i}" for i in range(250)]
    b = prepare_batch(pages_df(spark, rows), responses_df(spark, []), AT)
    assert b.counts()["bad_pages"] == 2
    assert b.rejects.where(F.col("stage") == "page").count() == 2


def test_readable_pages_hold_one_object(spark):
    # Made-up bodies: text behind the object, two objects, a repeated key, white space around.
    documents = '{"envelopes": [{"envelopeId": "A", "status": "sent", "status": "voided"}, {"envelopeId": "B"}]}'
    bodies = [f"{documents} garbage", f"{documents} {documents}", documents, f" \n{documents}\n ", "[]", '{"a": 1}]', None]
    pages = spark.createDataFrame([(AT, i, b) for i, b in enumerate(bodies)], "fetched_at timestamp_ntz, start_position int, body string")
    batch = prepare_batch(pages, responses_df(spark, []), AT)
    assert sorted(r.start_position for r in batch.rejects.where("stage = 'page'").collect()) == [0, 1, 4, 5, 6]
    statuses = [(r.envelope_id, r.status) for r in batch.envelope_rows.orderBy("start_position", "position").collect()]
    assert statuses == [("A", "voided"), ("B", None)] * 2


def test_a_line_break_ends_no_timestamp(spark):
    from inkwell.functions import parse_iso_timestamp

    texts = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01\n10:00",), ("2024-01-01",)], "t string")
    assert [r[0] is None for r in texts.select(parse_iso_timestamp("t")).collect()] == [True, False, False]


def test_an_empty_address_counts(spark):
    from inkwell.plans.reports import approx_distinct_recipients

    recipients = spark.createDataFrame([("E", e) for e in ("", "a", "b", None)], "envelope_id string, email string")
    envelopes = spark.createDataFrame([("E", AT)], "envelope_id string, created_at timestamp_ntz")
    assert approx_distinct_recipients(recipients, envelopes).first().distinct_emails == 3
