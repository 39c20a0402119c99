"""Each report against its cross-check SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from inkwell.operators import history
from inkwell.plans import reports
from inkwell.sources.tables import read_table


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9) + 0.0
    return value


def _bag(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for name in ("envelopes", "recipients", "sync_state", "envelope_lookups"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con, read_table(spark, folder, "envelopes"), read_table(spark, folder, "recipients")


def test_monthly_and_sender_order(tables):
    _, envelopes, _ = tables
    months = [r.year_month for r in reports.vw_monthly_volume(envelopes).collect()]
    assert months[0] is None or None not in months
    assert [m for m in months if m is not None] == sorted(m for m in months if m is not None)
    sent = [r.total_sent for r in reports.vw_sender_ranking(envelopes).collect()]
    assert sent == sorted(sent, reverse=True)


def test_lookup_state_matches_sql(tables, spark):
    con, envelopes, recipients = tables
    lookups = spark.read.parquet(envelopes.inputFiles()[0].replace("envelopes.parquet", "envelope_lookups.parquet"))
    got = [tuple(r) for r in history.lookup_envelope_state(lookups, envelopes, recipients).collect()]
    assert _bag(got) == _bag(con.execute(history.LOOKUP_STATE_SQL).fetchall())


def test_lookup_recipients_matches_sql(spark, data_dir):
    from inkwell.operators.recipients import LOOKUP_RECIPIENTS_SQL, lookup_latest_response

    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for name in ("envelope_lookups", "recipient_responses"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    got = lookup_latest_response(read_table(spark, folder, "envelope_lookups"), read_table(spark, folder, "recipient_responses"))
    assert _bag([tuple(r) for r in got.collect()]) == _bag(con.execute(LOOKUP_RECIPIENTS_SQL).fetchall())
