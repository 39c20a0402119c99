"""Reports without cross-check SQL, checked against brute force over the same rows."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from inkwell.plans import reports
from inkwell.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return read_table(spark, folder, "envelopes"), read_table(spark, folder, "recipients")


def _month(ts):
    return None if ts is None else f"{ts.year:04d}-{ts.month:02d}"


def test_approx_distinct_recipients_within_bounds(stored):
    envelopes, recipients = stored
    months = {r.envelope_id: _month(r.created_at) for r in envelopes.select("envelope_id", "created_at").collect()}
    emails, rows = defaultdict(set), defaultdict(int)
    for r in recipients.select("envelope_id", "email").collect():
        if r.envelope_id in months:
            m = months[r.envelope_id]
            rows[m] += 1
            if r.email is not None:
                emails[m].add(r.email)
    got = {r.year_month: r for r in reports.approx_distinct_recipients(recipients, envelopes).collect()}
    assert set(got) == set(rows)
    for m, n in rows.items():
        exact = len(emails[m])
        assert got[m].rows == n
        if exact < 100:
            assert got[m].distinct_emails == exact
        else:
            assert abs(got[m].distinct_emails - exact) <= 0.05 * exact


def test_approx_percentiles_have_valid_ranks(stored):
    envelopes, _ = stored
    values = defaultdict(list)
    for r in envelopes.select("created_at", "hours_to_sign").collect():
        values[_month(r.created_at)]
        if r.hours_to_sign is not None:
            values[_month(r.created_at)].append(r.hours_to_sign)
    got = {r.year_month: r for r in reports.approx_hours_percentiles(envelopes).collect()}
    assert set(got) == set(values)
    for m, vs in values.items():
        row = got[m]
        assert row.n == len(vs)
        if not vs:
            assert row.p50 is None and row.p90 is None and row.p99 is None
            continue
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert p in vs
            below = sum(v <= p for v in vs)
            above = sum(v >= p for v in vs)
            assert below >= (q - 0.01) * len(vs) - 1e-9 and above >= (1 - q - 0.01) * len(vs) - 1e-9


def test_sender_identity_conflicts_matches_brute_force(stored):
    envelopes, _ = stored
    pairs, counts = defaultdict(set), defaultdict(int)
    for r in envelopes.select("sender_name", "sender_email").collect():
        if r.sender_email is None:
            continue
        key = r.sender_email.strip(" \t\n\x0b\x0c\r").translate(
            str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        pairs[key].add((r.sender_name, r.sender_email))
        counts[key] += 1
    expected = {k: (len(p), counts[k]) for k, p in pairs.items() if len(p) > 1}
    got = {r.email_key: (r.spellings, r.envelopes) for r in reports.sender_identity_conflicts(envelopes).collect()}
    assert got == expected


def _mean_1dp(hundredths):
    from fractions import Fraction

    if not hundredths:
        return None
    mean = Fraction(sum(hundredths), 100 * len(hundredths))
    rounded = int(abs(mean) * 10 + Fraction(1, 2))
    return float((1 if mean >= 0 else -1) * Fraction(rounded, 10)) + 0.0


def test_recipient_response_time_matches_brute_force(stored):
    _, recipients = stored
    groups = defaultdict(list)
    for r in recipients.collect():
        if r.email is not None:
            groups[r.email].append(r)
    got = {r.email: r for r in reports.recipient_response_time(recipients).collect()}
    assert set(got) == set(groups)
    for email, rows in groups.items():
        hours = sorted(r.hours_to_sign for r in rows if r.hours_to_sign is not None)
        g = got[email]
        assert g.rows == len(rows)
        assert g.signed == sum(r.signed_at is not None for r in rows)
        assert g.declined == sum(r.status == "declined" for r in rows)
        assert g.avg_hours_to_sign == _mean_1dp([round(h * 100) for h in hours])
        if hours:
            assert g.p90_hours_to_sign in hours
        else:
            assert g.p90_hours_to_sign is None


def test_sender_completion_trend_matches_brute_force(stored):
    envelopes, _ = stored
    groups = defaultdict(list)
    for r in envelopes.select("sender_email", "created_at", "status").collect():
        groups[(r.sender_email, _month(r.created_at))].append(r.status)
    rate = {k: round(100 * sum(s == "completed" for s in v) / len(v) + 1e-9, 1) for k, v in groups.items()}
    got = {(r.sender_email, r.year_month): r for r in reports.sender_completion_trend(envelopes).collect()}
    assert set(got) == set(groups)
    by_sender = defaultdict(list)
    for sender, month in groups:
        by_sender[sender].append(month)
    for sender, months in by_sender.items():
        ordered = sorted(months, key=lambda m: (m is not None, m or ""))
        for i, month in enumerate(ordered):
            row = got[(sender, month)]
            assert row.total_sent == len(groups[(sender, month)])
            assert abs(row.completion_rate_pct - rate[(sender, month)]) < 1e-9
            if month is None or i == 0:
                assert row.rate_change_pct is None
            else:
                prev = rate[(sender, ordered[i - 1])]
                assert abs(row.rate_change_pct - round(rate[(sender, month)] - prev, 1)) < 1e-6
