"""Publishing reports by name for SQL and BI tools, and storing tables with declared types."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.plans import reports
from inkwell.sources.schemas import DECLARED
from inkwell.sources.tables import empty_table


def report_frames(envelopes: DataFrame, recipients: DataFrame) -> dict[str, DataFrame]:
    """The five reports, by their published names."""
    return {
        "vw_envelopes": reports.vw_envelopes(envelopes),
        "vw_recipients": reports.vw_recipients(recipients, envelopes),
        "vw_kpis": reports.vw_kpis(envelopes),
        "vw_monthly_volume": reports.vw_monthly_volume(envelopes),
        "vw_sender_ranking": reports.vw_sender_ranking(envelopes),
    }


#: Reports whose rows have an order, which several files would not keep.
ORDERS = {"vw_monthly_volume": reports.order_months, "vw_sender_ranking": reports.order_senders}

_FLAGS = """
    CAST(status <=> 'completed' AS INT) AS is_completed, CAST(status <=> 'voided' AS INT) AS is_voided,
    CAST(status <=> 'declined' AS INT) AS is_declined,
    CAST(coalesce(status IN ('sent', 'delivered'), false) AS INT) AS is_pending,
    date_format(created_at, 'yyyy-MM') AS year_month"""
_HUNDREDTHS = "sum(CAST(round(hours_to_sign * 100) AS BIGINT))"
# The mean of hundredths of an hour with one decimal, halves away from zero.
_MEAN = f"""
    CAST(sign({_HUNDREDTHS}) AS INT) * ((2 * abs({_HUNDREDTHS}) + 10 * count(hours_to_sign))
        DIV nullif(20 * count(hours_to_sign), 0)) / 10 AS avg_hours_to_sign"""
_VOLUME = f"count(*) AS total_sent, count_if(status = 'completed') AS total_completed, {_MEAN}"

#: Definitions of the reports for SQL, over the table locations {envelopes} and {recipients}.
VIEWS = {
    "vw_envelopes": f"""
        SELECT envelope_id, subject, status, sender_name, sender_email, created_at, sent_at, delivered_at,
               completed_at, voided_at, void_reason, hours_to_sign, {_FLAGS}, synced_at
        FROM {{envelopes}}""",
    "vw_recipients": """
        SELECT r.envelope_id, r.name AS recipient_name, r.email AS recipient_email, r.role_name,
               r.status AS recipient_status, r.routing_order, r.sent_at, r.delivered_at, r.signed_at,
               r.declined_at, r.decline_reason, r.hours_to_sign, e.subject, e.sender_name,
               e.status AS envelope_status, e.created_at AS envelope_created_at
        FROM {recipients} r JOIN {envelopes} e ON e.envelope_id = r.envelope_id""",
    "vw_kpis": f"""
        SELECT count(*) AS total_envelopes, sum(is_completed) AS total_completed, sum(is_voided) AS total_voided,
               sum(is_declined) AS total_declined, sum(is_pending) AS total_pending,
               (2000 * sum(is_completed) + count(*)) DIV nullif(2 * count(*), 0) / 10 AS completion_rate_pct, {_MEAN}
        FROM (SELECT hours_to_sign, {_FLAGS} FROM {{envelopes}})""",
    "vw_monthly_volume": f"""
        SELECT date_format(created_at, 'yyyy-MM') AS year_month, {_VOLUME}
        FROM {{envelopes}} GROUP BY 1 ORDER BY year_month NULLS FIRST""",
    "vw_sender_ranking": f"""
        SELECT sender_name, sender_email, {_VOLUME}
        FROM {{envelopes}} GROUP BY 1, 2 ORDER BY total_sent DESC, sender_name NULLS LAST, sender_email NULLS LAST""",
}


def register_views(spark: SparkSession, envelopes: str, recipients: str) -> DataFrame:
    """Register the five reports as temporary views over the tables at two locations.

    A view is kept as SQL text over the location, so every query lists the table's files anew and sees
    what has been written since.  Registering again replaces the views.  Returns one row per view with
    its published column names in order.
    """
    places = {"envelopes": f"parquet.`{envelopes}`", "recipients": f"parquet.`{recipients}`"}
    for name, definition in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition.format(**places)}")
    rows = [(name, spark.table(name).columns) for name in VIEWS]
    return spark.createDataFrame(rows, "view_name string, columns array<string>")


def refresh_reports(spark: SparkSession, envelopes: DataFrame, recipients: DataFrame, out_dir: str) -> DataFrame:
    """Recompute the five reports, write each to ``out_dir/<name>``, publish each by name,
    and return each report's row count."""
    frames = report_frames(envelopes, recipients)
    counts = []
    for name, df in frames.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.schema(df.schema).parquet(path)
        ORDERS.get(name, lambda report: report)(written).createOrReplaceTempView(name)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def table_round_trip(
    spark: SparkSession,
    folder: str,
    tables: dict[str, DataFrame | None],
) -> dict[str, DataFrame]:
    """Write the given tables to ``folder`` (a missing one is created empty with its declared schema)
    and read every table back with its declared schema."""
    out = {}
    for name in ("envelopes", "recipients", "sync_state"):
        df = tables.get(name)
        if df is None:
            df = empty_table(spark, name)
        path = f"{folder.rstrip('/')}/{name}"
        df.select(*DECLARED[name].fieldNames()).write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(DECLARED[name]).parquet(path)
    return out



def _keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under a secret, in hexadecimal; NULL stays NULL."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def pseudonymised_export(envelopes: DataFrame, recipients: DataFrame, secret: str, out_dir: str) -> dict[str, DataFrame]:
    """Copies of both tables without personal data, in which people can still be counted and joined.

    Addresses become tokens: equal ones have equal tokens in both copies, and under the same secret in
    every export.  Whoever lacks the secret cannot find the token of a known address.  Names, subjects,
    reasons and raw documents are left out.  The secret is in neither copy, but query plans show a key
    derived from it, so keep the event logs of this job as private as the tables.
    """
    copies = {
        "envelopes": envelopes.withColumn("sender_name", _keyed_token(F.col("sender_email"), secret))
        .withColumnRenamed("sender_name", "sender_token")
        .drop("sender_email", "subject", "void_reason", "raw_json"),
        "recipients": recipients.withColumn("name", _keyed_token(F.col("email"), secret))
        .withColumnRenamed("name", "recipient_token")
        .drop("email", "decline_reason"),
    }
    out = {}
    for name, copy in copies.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        copy.write.mode("errorifexists").parquet(path)
        out[name] = copy.sparkSession.read.schema(copy.schema).parquet(path)
    return out
