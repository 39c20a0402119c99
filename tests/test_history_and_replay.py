"""Envelope history, replayed rejects and the pseudonymised export against plain Python."""

import tempfile
from itertools import groupby

import pytest

from inkwell.operators.history import envelope_history
from inkwell.operators.merge import COMPARED_COLUMNS
from inkwell.plans import jobs, publish
from inkwell.plans.sync import replay_rejects
from inkwell.sources.tables import read_table
from tests.feed_builders import T


def test_envelope_history(spark, data_dir):
    mapped = jobs.map_envelopes(spark, f"{data_dir}/sf0.001")
    rows = sorted(mapped.collect(), key=lambda r: (r.envelope_id, r.fetched_at, r.start_position, r.position))
    expected = []
    for envelope, documents in groupby(rows, key=lambda r: r.envelope_id):
        states = {r.fetched_at: tuple(r[c] for c in COMPARED_COLUMNS) for r in documents}
        versions = []
        for at, state in states.items():
            if not versions or versions[-1][1] != state:
                versions.append((at, state))
        ends = [at for at, _ in versions[1:]] + [None]
        expected += [(envelope, i + 1, at, end, *s) for i, ((at, s), end) in enumerate(zip(versions, ends))]
    assert sorted(map(tuple, envelope_history(mapped).collect()), key=lambda r: r[:2]) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_as_of(spark, data_dir, folder):
    lookups, envelopes = (read_table(spark, f"{data_dir}/{folder}", n) for n in ("envelope_lookups", "envelopes"))
    state = lambda r: tuple(r[c] for c in COMPARED_COLUMNS)
    known = [(r.envelope_id, (r.synced_at, 1, 0, 0), state(r)) for r in envelopes.collect()]
    for r in jobs.map_envelopes(spark, f"{data_dir}/{folder}").collect():
        known.append((r.envelope_id, (r.fetched_at, 0, r.start_position, r.position), state(r)))
    expected = []
    for request, envelope, at in lookups.collect():
        then = [(when, s) for e, when, s in known if e == envelope and when[0] <= at]
        when, answer = max(then, key=lambda x: x[0]) if then else ((None,), (None,) * len(COMPARED_COLUMNS))
        expected.append((request, envelope, at, bool(then), when[0], *answer))
    got = jobs.envelope_state_as_of(spark, f"{data_dir}/{folder}").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert {r.found for r in got} == {True, False}


# Made-up responses for the test: body, then the outcome and recipients expected.
BODIES = {
    "good": ('{"signers": [{"recipientId": "1", "name": "N"}, {"recipientId": "1"}], "agents": []}', "passed", 2),
    "none": ("{}", "passed", 0),
    "order": ('{"signers": [{"recipientId": "1", "routingOrder": "x"}]}', "bad_routing_order", 0),
    "time": ('{"signers": [{"recipientId": "1", "sentDateTime": 5}]}', "bad_timestamp", 0),
    "null": ('{"signers": null}', "bad_recipients", 0),
    "cut": ('{"signers": [', "bad_recipients", 0),
    "trailing": ('{"signers": []} more', "bad_recipients", 0),
    "newer": ('{"signers": [{"recipientId": "1"}]}', "superseded", 0),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pseudonymised_export(spark, data_dir, folder):
    envelopes, recipients = (read_table(spark, f"{data_dir}/{folder}", n) for n in ("envelopes", "recipients"))
    export = lambda secret: publish.pseudonymised_export(envelopes, recipients, secret, tempfile.mkdtemp(prefix="export-"))
    copies = export("made up for the test")
    emails = {r.id: r.email for r in recipients.collect()} | {-r.id: r.sender_email for r in envelopes.collect()}
    tokens = {r.id: r.recipient_token for r in copies["recipients"].collect()}
    tokens |= {-r.id: r.sender_token for r in copies["envelopes"].collect()}
    pairs = {(emails[i], tokens[i]) for i in emails}
    assert len(pairs) == len({e for e, _ in pairs}) == len({t for _, t in pairs})
    assert all((e is None) == (t is None) for e, t in pairs)
    others = {r.recipient_token for r in export("another")["recipients"].collect()} - {None}
    assert not others & set(tokens.values())
    assert not {"name", "email", "decline_reason"} & set(copies["recipients"].columns)
    assert not {"sender_name", "sender_email", "subject", "void_reason", "raw_json"} & set(copies["envelopes"].columns)
