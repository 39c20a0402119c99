"""Jobs see what has landed since an earlier run in the same session, and published reports stay current."""

import json
import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql.types import StructType

from inkwell.plans import jobs, reports
from inkwell.sources.jdbc import COLUMN_TYPES
from inkwell.sources.tables import read_table
from tests.feed_builders import T, page

TABLES = ("envelope_pages", "recipient_responses", "envelopes", "recipients", "sync_state")


@pytest.fixture()
def folder(data_dir):
    """A copy of the tables, each a folder that more files can land in."""
    copy = tempfile.mkdtemp(prefix="landing-")
    for name in TABLES:
        os.mkdir(f"{copy}/{name}.parquet")
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", f"{copy}/{name}.parquet/part-0.parquet")
    return copy


def _land(folder, *bodies):
    """Land pages as another process would: this session's caches are not told."""
    rows = ", ".join(f"(TIMESTAMP '2026-06-30 23:00:00', {i}::INTEGER, $${body}$$)" for i, body in enumerate(bodies))
    target = f"{folder}/envelope_pages.parquet/part-1.parquet"
    duckdb.connect().execute(f"COPY (SELECT * FROM (VALUES {rows}) t(fetched_at, start_position, body)) TO '{target}'")


def test_pages_that_land_between_runs_are_seen(spark, folder):
    before = {name: getattr(jobs, name)(spark, folder).count() for name in ("quarantine_records", "flatten_recipients")}
    jobs.upsert_envelopes(spark, folder).count()
    # Made up: one new envelope and one page cut off.
    document = {"envelopeId": "landed-later", "status": "sent", "recipients": {"signers": [{"recipientId": "1"}]}}
    _land(folder, json.dumps({"envelopes": [document]}), '{"envelopes": [')
    assert jobs.quarantine_records(spark, folder).count() == before["quarantine_records"] + 1
    assert jobs.flatten_recipients(spark, folder).count() == before["flatten_recipients"] + 1
    assert jobs.incremental_sync(spark, folder).where("envelope_id = 'landed-later'").count() == 1


def test_missing_tables_are_created(spark, folder):
    os.rename(f"{folder}/sync_state.parquet", f"{folder}/elsewhere")
    stored = read_table(spark, folder, "envelopes").count()
    assert jobs.table_round_trip(spark, folder).count() == stored
    assert jobs.incremental_sync(spark, folder).count() >= stored


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_views_answer_from_current_tables(spark, folder):
    jobs.register_views(spark, folder)
    for name in ("envelopes", "recipients"):
        table = f"{folder}/{name}.parquet"
        duckdb.connect().execute(
            f"COPY (SELECT * REPLACE (envelope_id || 'x' AS envelope_id) FROM '{table}/part-0.parquet' LIMIT 50) "
            f"TO '{table}/part-1.parquet'"
        )
    envelopes, recipients = read_table(spark, folder, "envelopes"), read_table(spark, folder, "recipients")
    for name, report in {
        "vw_envelopes": reports.vw_envelopes(envelopes),
        "vw_recipients": reports.vw_recipients(recipients, envelopes),
        "vw_kpis": reports.vw_kpis(envelopes),
        "vw_monthly_volume": reports.vw_monthly_volume(envelopes),
        "vw_sender_ranking": reports.vw_sender_ranking(envelopes),
    }.items():
        got, expected = spark.table(name), _rows(report)
        assert got.columns == report.columns
        ordered = name in ("vw_monthly_volume", "vw_sender_ranking")
        assert _rows(got) == expected if ordered else sorted(_rows(got), key=repr) == sorted(expected, key=repr), name


def test_published_reports_keep_their_order(spark, folder):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        jobs.refresh_reports(spark, folder).collect()
        envelopes = read_table(spark, folder, "envelopes")
        assert _rows(spark.table("vw_monthly_volume")) == _rows(reports.vw_monthly_volume(envelopes))
        assert _rows(spark.table("vw_sender_ranking")) == _rows(reports.vw_sender_ranking(envelopes))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_types_are_spark_types():
    for types in COLUMN_TYPES.values():
        assert StructType.fromDDL(types).fieldNames()
