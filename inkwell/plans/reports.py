"""Reports over the stored envelopes and recipients tables.

All measures share one definition: counts are ``count(*)`` and conditional
sums of exact status flags, and means are exact means of the stored 2-decimal
hours, rounded half away from zero to 1 decimal from integer hundredths.
Every report is a plain aggregate or join that Catalyst plans with partial
(map-side) aggregation; none reads ``raw_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import (
    hours_between,
    hundredths,
    is_completed,
    is_declined,
    is_pending,
    is_voided,
    mean_of_hundredths,
    percent_1dp,
    year_month,
)

VW_ENVELOPES_COLUMNS = [
    "envelope_id", "subject", "status", "sender_name", "sender_email", "created_at", "sent_at",
    "delivered_at", "completed_at", "voided_at", "void_reason", "hours_to_sign", "is_completed",
    "is_voided", "is_declined", "is_pending", "year_month", "synced_at",
]
VW_RECIPIENTS_COLUMNS = [
    "envelope_id", "recipient_name", "recipient_email", "role_name", "recipient_status", "routing_order",
    "sent_at", "delivered_at", "signed_at", "declined_at", "decline_reason", "hours_to_sign", "subject",
    "sender_name", "envelope_status", "envelope_created_at",
]
VW_KPIS_COLUMNS = [
    "total_envelopes", "total_completed", "total_voided", "total_declined", "total_pending",
    "completion_rate_pct", "avg_hours_to_sign",
]
VW_MONTHLY_VOLUME_COLUMNS = ["year_month", "total_sent", "total_completed", "avg_hours_to_sign"]
VW_SENDER_RANKING_COLUMNS = ["sender_name", "sender_email", "total_sent", "total_completed", "avg_hours_to_sign"]
REPORT_COLUMNS = {
    "vw_envelopes": VW_ENVELOPES_COLUMNS,
    "vw_recipients": VW_RECIPIENTS_COLUMNS,
    "vw_kpis": VW_KPIS_COLUMNS,
    "vw_monthly_volume": VW_MONTHLY_VOLUME_COLUMNS,
    "vw_sender_ranking": VW_SENDER_RANKING_COLUMNS,
}


def _count() -> Column:
    return F.count(F.lit(1))


def _sum_flag(flag: Column) -> Column:
    return F.sum(flag).cast("bigint")


def _mean_hours(col: str = "hours_to_sign") -> Column:
    """Exact mean of the non-NULL stored hours, 1 decimal, half away from zero."""
    return mean_of_hundredths(F.sum(hundredths(col)), F.count(col))


def _volume_measures() -> list[Column]:
    return [
        _count().alias("total_sent"),
        _sum_flag(is_completed()).alias("total_completed"),
        _mean_hours().alias("avg_hours_to_sign"),
    ]


def _coded(col: str) -> Column:
    """Sort key ordering text by code point with NULL last."""
    return F.col(col).cast("binary").asc_nulls_last()


# ---------------------------------------------------------------- the five views


def vw_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelope detail with 0/1 status flags and creation month; hides id and raw_json."""
    return envelopes.select(
        "envelope_id", "subject", "status", "sender_name", "sender_email", "created_at", "sent_at",
        "delivered_at", "completed_at", "voided_at", "void_reason", "hours_to_sign",
        is_completed().alias("is_completed"),
        is_voided().alias("is_voided"),
        is_declined().alias("is_declined"),
        is_pending().alias("is_pending"),
        year_month("created_at").alias("year_month"),
        "synced_at",
    )


def vw_recipients(recipients: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Each recipient joined to its envelope (inner join: orphans and recipient-less envelopes drop)."""
    r = recipients.select(
        "envelope_id",
        F.col("name").alias("recipient_name"),
        F.col("email").alias("recipient_email"),
        "role_name",
        F.col("status").alias("recipient_status"),
        "routing_order", "sent_at", "delivered_at", "signed_at", "declined_at", "decline_reason",
        "hours_to_sign",
    )
    e = envelopes.select(
        "envelope_id",
        "subject",
        "sender_name",
        F.col("status").alias("envelope_status"),
        F.col("created_at").alias("envelope_created_at"),
    )
    return r.join(e, "envelope_id", "inner").select(*VW_RECIPIENTS_COLUMNS)


def vw_kpis(envelopes: DataFrame) -> DataFrame:
    """One row of headline figures; on an empty table total 0 and every other figure NULL."""
    return envelopes.agg(
        _count().alias("total_envelopes"),
        _sum_flag(is_completed()).alias("total_completed"),
        _sum_flag(is_voided()).alias("total_voided"),
        _sum_flag(is_declined()).alias("total_declined"),
        _sum_flag(is_pending()).alias("total_pending"),
        percent_1dp(F.sum(is_completed()), _count()).alias("completion_rate_pct"),
        _mean_hours().alias("avg_hours_to_sign"),
    )


def vw_monthly_volume(envelopes: DataFrame) -> DataFrame:
    """Volume per creation month, NULL month first, then ascending."""
    return order_months(envelopes.groupBy(year_month("created_at").alias("year_month")).agg(*_volume_measures()))


def order_months(volumes: DataFrame) -> DataFrame:
    return volumes.orderBy(F.col("year_month").asc_nulls_first())


def vw_sender_ranking(envelopes: DataFrame) -> DataFrame:
    """Volume per exact (sender_name, sender_email), busiest first; ties by name then email."""
    return order_senders(envelopes.groupBy("sender_name", "sender_email").agg(*_volume_measures()))


def order_senders(ranking: DataFrame) -> DataFrame:
    return ranking.orderBy(F.col("total_sent").desc(), _coded("sender_name"), _coded("sender_email"))


# ---------------------------------------------------------------- volume reports


def status_counts(envelopes: DataFrame) -> DataFrame:
    """Envelopes per exact status value (NULL its own row) and whether a report flag recognises it."""
    flagged = F.col("status").isin("completed", "voided", "declined", "sent", "delivered")
    return envelopes.groupBy("status").agg(_count().alias("envelopes")).select(
        "status", "envelopes", F.when(flagged, 1).otherwise(0).alias("flagged")
    )


def top_senders(envelopes: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest senders with a rank; ties by email then name, code point order, NULL last.

    The ranking is a global top-k: each partition keeps its own k best before the
    final merge, so no task ever sorts all groups.
    """
    ranked = envelopes.groupBy("sender_name", "sender_email").agg(*_volume_measures())
    top = ranked.orderBy(F.col("total_sent").desc(), _coded("sender_email"), _coded("sender_name")).limit(k)
    # A window over at most k rows.
    w = Window.orderBy(F.col("total_sent").desc(), _coded("sender_email"), _coded("sender_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *VW_SENDER_RANKING_COLUMNS)


def sender_monthly_volume(envelopes: DataFrame) -> DataFrame:
    """Volume per exact sender and creation month."""
    return envelopes.groupBy(
        "sender_name", "sender_email", year_month("created_at").alias("year_month")
    ).agg(*_volume_measures())


def daily_envelope_volume(envelopes: DataFrame) -> DataFrame:
    """Envelopes created per calendar day, split by status flag."""
    return envelopes.groupBy(F.to_date("created_at").alias("day")).agg(
        _count().alias("total"),
        _sum_flag(is_completed()).alias("completed"),
        _sum_flag(is_voided()).alias("voided"),
        _sum_flag(is_declined()).alias("declined"),
        _sum_flag(is_pending()).alias("pending"),
    )


def open_spans(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """How long each sent envelope was open: ``status``, ``sent_at``, ``is_open`` and ``end`` (NULL if open).

    A completed or voided envelope ends at that time, a declined one when its first recipient declined.
    Envelopes that were never sent, have another status, or have ended at no known time are left out.
    """
    declined = (
        recipients.where(F.col("declined_at").isNotNull())
        .groupBy("envelope_id")
        .agg(F.min("declined_at").alias("declined_at"))
    )
    known = envelopes.where(F.col("sent_at").isNotNull()).select(
        "envelope_id", "status", "sent_at", "completed_at", "voided_at"
    )
    is_open = F.col("status").isin("sent", "delivered")
    end = (
        F.when(F.col("status") == "completed", F.col("completed_at"))
        .when(F.col("status") == "voided", F.col("voided_at"))
        .when(F.col("status") == "declined", F.col("declined_at"))
    )
    spans = known.join(declined, "envelope_id", "left").select("status", "sent_at", is_open.alias("is_open"), end.alias("end"))
    return spans.where(F.col("is_open") | F.col("end").isNotNull())


def daily_open_backlog(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Envelopes sent, ended and still open per day on which any was sent or ended (see ``open_spans``)."""
    events = F.array(
        F.struct(F.to_date("sent_at").alias("day"), F.lit(1).alias("sent"), F.lit(0).alias("ended")),
        F.struct(F.to_date(F.greatest("end", "sent_at")).alias("day"), F.lit(0).alias("sent"), F.lit(1).alias("ended")),
    )
    days = (
        open_spans(envelopes, recipients)
        .select(F.inline(F.when(F.col("is_open"), F.slice(events, 1, 1)).otherwise(events)))
        .groupBy("day")
        .agg(F.sum("sent").alias("sent"), F.sum("ended").alias("ended"))
    )
    # One row per day is left, so a window over all of them is small.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("open", F.sum(F.col("sent") - F.col("ended")).over(so_far))


def completion_funnel(envelopes: DataFrame) -> DataFrame:
    """How many envelopes reached each lifecycle step; an empty table gives zeros."""
    def reached(c: str) -> Column:
        return F.count(c).cast("bigint")

    return envelopes.agg(
        _count().alias("total"),
        reached("created_at").alias("with_created"),
        reached("sent_at").alias("with_sent"),
        reached("delivered_at").alias("with_delivered"),
        reached("completed_at").alias("with_completed"),
        reached("voided_at").alias("with_voided"),
        F.count_if(F.col("status") == "declined").alias("declined"),
    )


def void_reasons(envelopes: DataFrame) -> DataFrame:
    """Voided envelopes per exact void reason, with first and last void time."""
    return (
        envelopes.where(F.col("status") == "voided")
        .groupBy("void_reason")
        .agg(
            _count().alias("envelopes"),
            F.min("voided_at").alias("first_voided_at"),
            F.max("voided_at").alias("last_voided_at"),
        )
    )


def pending_envelope_age(envelopes: DataFrame, as_of) -> DataFrame:
    """Envelopes still out for signature (sent or delivered) with hours since sending."""
    return envelopes.where(F.col("status").isin("sent", "delivered")).select(
        "envelope_id",
        "status",
        "sender_name",
        "sender_email",
        "sent_at",
        hours_between(F.col("sent_at"), F.lit(as_of).cast("timestamp_ntz")).alias("age_hours"),
    )


# Default threshold of the slow-signing report: one week.
SLOW_SIGNING_HOURS = 168.0


def slow_signings(envelopes: DataFrame, threshold_hours: float = SLOW_SIGNING_HOURS) -> DataFrame:
    """Envelopes whose hours_to_sign exceeds the threshold, whatever their status."""
    return envelopes.where(F.col("hours_to_sign") > F.lit(float(threshold_hours))).select(
        "envelope_id", "sender_name", "sender_email", "sent_at", "completed_at", "hours_to_sign"
    )


def send_time_heatmap(envelopes: DataFrame) -> DataFrame:
    """Envelopes sent per ISO weekday (1 = Monday) and hour, with completions."""
    sent = envelopes.where(F.col("sent_at").isNotNull())
    weekday = (F.pmod(F.dayofweek("sent_at") + 5, F.lit(7)) + 1).cast("int")
    return sent.groupBy(weekday.alias("weekday"), F.hour("sent_at").cast("int").alias("hour")).agg(
        _count().alias("envelopes"), _sum_flag(is_completed()).alias("completed")
    )


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def sender_domain_volume(envelopes: DataFrame) -> DataFrame:
    """Envelopes sent and completed per sender email domain (text after the last @)."""
    email = F.col("sender_email")
    after_at = F.substring_index(email, "@", -1)
    domain = F.when(email.contains("@"), _ascii_lower(_strip(after_at)))
    return envelopes.groupBy(domain.alias("domain")).agg(
        _count().alias("total_sent"),
        _sum_flag(is_completed()).alias("total_completed"),
        F.countDistinct("sender_email").alias("senders"),
    )


def sender_identity_conflicts(envelopes: DataFrame) -> DataFrame:
    """Sender addresses that appear under more than one exact (name, email) spelling."""
    keyed = envelopes.where(F.col("sender_email").isNotNull()).withColumn(
        "email_key", _ascii_lower(_strip(F.col("sender_email")))
    )
    spellings = keyed.groupBy("email_key", "sender_name", "sender_email").agg(_count().alias("n"))
    return (
        spellings.groupBy("email_key")
        .agg(_count().alias("spellings"), F.sum("n").cast("bigint").alias("envelopes"))
        .where(F.col("spellings") > 1)
    )


def monthly_completion_lag(envelopes: DataFrame) -> DataFrame:
    """Completed envelopes per (creation month, completion month) with the lag in months."""
    done = envelopes.where(F.col("completed_at").isNotNull())
    lag = (
        (F.year("completed_at") - F.year("created_at")) * 12 + F.month("completed_at") - F.month("created_at")
    ).cast("int")
    return done.groupBy(
        year_month("created_at").alias("created_month"),
        year_month("completed_at").alias("completed_month"),
        lag.alias("lag_months"),
    ).agg(_count().alias("envelopes"))


def approx_hours_percentiles(envelopes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of hours_to_sign per creation month (rank error 1/accuracy)."""
    pct = F.percentile_approx("hours_to_sign", [0.5, 0.9, 0.99], accuracy)
    out = envelopes.groupBy(year_month("created_at").alias("year_month")).agg(
        F.count("hours_to_sign").alias("n"), pct.alias("p")
    )
    return out.select(
        "year_month",
        "n",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )


# ---------------------------------------------------------------- recipient reports


def sign_time_by_role(recipients: DataFrame) -> DataFrame:
    """Recipients, signatures, declines and mean hours per exact role (orphans included)."""
    return recipients.groupBy("role_name").agg(
        _count().alias("recipients"),
        F.count("signed_at").alias("signed"),
        F.count_if(F.col("status") == "declined").alias("declined"),
        _mean_hours().alias("avg_hours_to_sign"),
    )


def sign_time_by_routing_order(recipients: DataFrame) -> DataFrame:
    """Recipients, signatures, open recipients and mean hours per routing step."""
    return recipients.groupBy("routing_order").agg(
        _count().alias("recipients"),
        F.count("signed_at").alias("signed"),
        F.count_if(F.col("status").isin("sent", "delivered", "created")).alias("pending"),
        _mean_hours().alias("avg_hours_to_sign"),
    )


def decline_reasons(recipients: DataFrame) -> DataFrame:
    """Recipient declines per exact reason, with the envelopes involved."""
    return (
        recipients.where(F.col("status") == "declined")
        .groupBy("decline_reason")
        .agg(_count().alias("declines"), F.countDistinct("envelope_id").alias("envelopes"))
    )


def recipient_activity(recipients: DataFrame) -> DataFrame:
    """Per exact recipient email: rows, envelopes, signatures and declines.

    The distinct-envelope count first groups by (email, envelope_id), so one very
    busy address is spread over many tasks instead of one.
    """
    per_pair = recipients.where(F.col("email").isNotNull()).groupBy("email", "envelope_id").agg(
        _count().alias("rows"),
        F.count("signed_at").alias("signed"),
        F.count_if(F.col("status") == "declined").alias("declined"),
    )
    return per_pair.groupBy("email").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        _count().alias("envelopes"),
        F.sum("signed").cast("bigint").alias("signed"),
        F.sum("declined").cast("bigint").alias("declined"),
    )


def envelope_recipient_counts(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Per stored envelope: its recipients, how many signed and how many declined (0 when none)."""
    per_env = recipients.groupBy("envelope_id").agg(
        _count().alias("recipients"),
        F.count("signed_at").alias("signed"),
        F.count_if(F.col("status") == "declined").alias("declined"),
    )
    joined = envelopes.select("envelope_id", "status").join(per_env, "envelope_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "envelope_id",
        "status",
        F.coalesce("recipients", zero).alias("recipients"),
        F.coalesce("signed", zero).alias("signed"),
        F.coalesce("declined", zero).alias("declined"),
    )


def waiting_recipients(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """For each pending envelope, its unfinished recipients at the lowest unfinished routing order."""
    pending = envelopes.where(F.col("status").isin("sent", "delivered")).select("envelope_id").distinct()
    finished = F.coalesce(F.col("status").isin("completed", "declined", "signed"), F.lit(False))
    unfinished = recipients.where(~finished).join(pending, "envelope_id", "left_semi")
    lowest = unfinished.groupBy("envelope_id").agg(F.min("routing_order").alias("routing_order"))
    return unfinished.join(lowest, ["envelope_id", "routing_order"], "left_semi").select(
        "envelope_id", "recipient_id", "name", "email", "status", "routing_order", "sent_at"
    )


def recipient_status_by_envelope_status(recipients: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Cross-count of recipient status against envelope status over vw_recipients rows."""
    rows = vw_recipients(recipients, envelopes)
    per_pair = rows.groupBy("envelope_status", "recipient_status", "envelope_id").agg(_count().alias("n"))
    return per_pair.groupBy("envelope_status", "recipient_status").agg(
        F.sum("n").cast("bigint").alias("recipients"), _count().alias("envelopes")
    )


def approx_distinct_recipients(recipients: DataFrame, envelopes: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct recipient emails per envelope creation month, with exact row counts.

    Uses an HLL sketch (exact coupon lists while a group is small), which merges
    across partitions without moving the emails themselves.
    """
    rows = recipients.select("envelope_id", "email").join(
        envelopes.select("envelope_id", year_month("created_at").alias("year_month")), "envelope_id"
    )
    # The sketch passes over empty text, so every address gets a first character.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "email"), lg_config_k)
    out = rows.groupBy("year_month").agg(_count().alias("rows"), sketch.alias("s"))
    return out.select(
        "year_month",
        "rows",
        F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("bigint").alias("distinct_emails"),
    )



def recipient_response_time(recipients: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per exact recipient email: rows, signatures, declines, exact mean hours to sign and an
    approximate 90th percentile (a partial-aggregating sketch, so one very busy address is
    combined map-side instead of gathered in one task)."""
    return recipients.where(F.col("email").isNotNull()).groupBy("email").agg(
        _count().alias("rows"),
        F.count("signed_at").alias("signed"),
        F.count_if(F.col("status") == "declined").alias("declined"),
        _mean_hours().alias("avg_hours_to_sign"),
        F.percentile_approx("hours_to_sign", 0.9, accuracy).alias("p90_hours_to_sign"),
    )


def sender_completion_trend(envelopes: DataFrame) -> DataFrame:
    """Per exact sender email and creation month: volume, completion rate and mean hours to sign,
    with the change in completion rate since the sender's previous month with envelopes.

    The window runs over the monthly aggregate (at most one row per sender and month),
    never over envelope rows.
    """
    monthly = envelopes.groupBy("sender_email", year_month("created_at").alias("year_month")).agg(
        _count().alias("total_sent"),
        _sum_flag(is_completed()).alias("total_completed"),
        _mean_hours().alias("avg_hours_to_sign"),
    )
    rated = monthly.withColumn("completion_rate_pct", percent_1dp(F.col("total_completed"), F.col("total_sent")))
    w = Window.partitionBy("sender_email").orderBy(F.col("year_month").asc_nulls_first())
    previous = F.lag("completion_rate_pct").over(w)
    return rated.select(
        "sender_email",
        "year_month",
        "total_sent",
        "total_completed",
        "completion_rate_pct",
        "avg_hours_to_sign",
        F.when(F.col("year_month").isNotNull(), F.round(F.col("completion_rate_pct") - previous, 1)).alias(
            "rate_change_pct"
        ),
    )


# ---------------------------------------------------------------- cross-check SQL
#
# The same reports written as plain SQL over tables named envelopes and
# recipients (DuckDB dialect), used to cross-check the DataFrame versions.
# Means and rates use the same integer arithmetic as the DataFrame code.

_FLAG_SUMS_SQL = """
    sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END)::BIGINT"""
_MEAN_SQL = """
    CASE WHEN count(hours_to_sign) = 0 THEN NULL ELSE
      sign(sum(round(hours_to_sign * 100)::BIGINT))
      * ((2 * abs(sum(round(hours_to_sign * 100)::BIGINT)) + 10 * count(hours_to_sign))
         // (20 * count(hours_to_sign)))::DOUBLE / 10.0 + 0.0 END"""

ENVELOPE_DETAIL_SQL = """
SELECT envelope_id, subject, status, sender_name, sender_email, created_at, sent_at, delivered_at,
       completed_at, voided_at, void_reason, hours_to_sign,
       CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS is_completed,
       CASE WHEN status = 'voided' THEN 1 ELSE 0 END AS is_voided,
       CASE WHEN status = 'declined' THEN 1 ELSE 0 END AS is_declined,
       CASE WHEN status IN ('sent', 'delivered') THEN 1 ELSE 0 END AS is_pending,
       strftime(created_at, '%Y-%m') AS year_month,
       synced_at
FROM envelopes
"""

RECIPIENT_DETAIL_SQL = """
SELECT r.envelope_id, r.name AS recipient_name, r.email AS recipient_email, r.role_name,
       r.status AS recipient_status, r.routing_order, r.sent_at, r.delivered_at, r.signed_at,
       r.declined_at, r.decline_reason, r.hours_to_sign, e.subject, e.sender_name,
       e.status AS envelope_status, e.created_at AS envelope_created_at
FROM recipients r JOIN envelopes e ON e.envelope_id = r.envelope_id
"""

HEADLINE_FIGURES_SQL = f"""
SELECT count(*)::BIGINT AS total_envelopes,
       {_FLAG_SUMS_SQL} AS total_completed,
       sum(CASE WHEN status = 'voided' THEN 1 ELSE 0 END)::BIGINT AS total_voided,
       sum(CASE WHEN status = 'declined' THEN 1 ELSE 0 END)::BIGINT AS total_declined,
       sum(CASE WHEN status IN ('sent', 'delivered') THEN 1 ELSE 0 END)::BIGINT AS total_pending,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         ((2000 * sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*)))::DOUBLE / 10.0
       END AS completion_rate_pct,
       {_MEAN_SQL} AS avg_hours_to_sign
FROM envelopes
"""

MONTHLY_VOLUME_SQL = f"""
SELECT strftime(created_at, '%Y-%m') AS year_month, count(*)::BIGINT AS total_sent,
       {_FLAG_SUMS_SQL} AS total_completed, {_MEAN_SQL} AS avg_hours_to_sign
FROM envelopes GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SENDER_RANKING_SQL = f"""
SELECT sender_name, sender_email, count(*)::BIGINT AS total_sent,
       {_FLAG_SUMS_SQL} AS total_completed, {_MEAN_SQL} AS avg_hours_to_sign
FROM envelopes GROUP BY 1, 2 ORDER BY total_sent DESC
"""

SENDER_MONTHLY_VOLUME_SQL = f"""
SELECT sender_name, sender_email, strftime(created_at, '%Y-%m') AS year_month, count(*)::BIGINT AS total_sent,
       {_FLAG_SUMS_SQL} AS total_completed, {_MEAN_SQL} AS avg_hours_to_sign
FROM envelopes GROUP BY 1, 2, 3
"""

STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS envelopes,
       CASE WHEN status IN ('completed', 'voided', 'declined', 'sent', 'delivered') THEN 1 ELSE 0 END AS flagged
FROM envelopes GROUP BY status
"""

DAILY_VOLUME_SQL = """
SELECT created_at::DATE AS day, count(*)::BIGINT AS total,
       sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END)::BIGINT AS completed,
       sum(CASE WHEN status = 'voided' THEN 1 ELSE 0 END)::BIGINT AS voided,
       sum(CASE WHEN status = 'declined' THEN 1 ELSE 0 END)::BIGINT AS declined,
       sum(CASE WHEN status IN ('sent', 'delivered') THEN 1 ELSE 0 END)::BIGINT AS pending
FROM envelopes GROUP BY 1
"""

DAILY_OPEN_BACKLOG_SQL = """
WITH declines AS (SELECT envelope_id, min(declined_at) AS declined_at FROM recipients GROUP BY envelope_id),
     spans AS (
       SELECT e.sent_at, CASE e.status WHEN 'completed' THEN e.completed_at WHEN 'voided' THEN e.voided_at
                                       WHEN 'declined' THEN d.declined_at END AS ended_at
       FROM envelopes e LEFT JOIN declines d ON d.envelope_id = e.envelope_id
       WHERE e.sent_at IS NOT NULL
         AND (e.status IN ('sent', 'delivered') OR CASE e.status WHEN 'completed' THEN e.completed_at
              WHEN 'voided' THEN e.voided_at WHEN 'declined' THEN d.declined_at END IS NOT NULL)),
     days AS (SELECT CAST(sent_at AS DATE) AS day FROM spans
              UNION SELECT CAST(greatest(ended_at, sent_at) AS DATE) FROM spans WHERE ended_at IS NOT NULL),
     sent AS (SELECT CAST(sent_at AS DATE) AS day, count(*) AS n FROM spans GROUP BY 1),
     ended AS (SELECT CAST(greatest(ended_at, sent_at) AS DATE) AS day, count(*) AS n
               FROM spans WHERE ended_at IS NOT NULL GROUP BY 1)
SELECT d.day, coalesce(s.n, 0) AS sent, coalesce(x.n, 0) AS ended,
       CAST(sum(coalesce(s.n, 0) - coalesce(x.n, 0)) OVER (ORDER BY d.day) AS BIGINT) AS open
FROM days d LEFT JOIN sent s ON s.day = d.day LEFT JOIN ended x ON x.day = d.day
"""
COMPLETION_FUNNEL_SQL = """
SELECT count(*)::BIGINT AS total, count(created_at)::BIGINT AS with_created, count(sent_at)::BIGINT AS with_sent,
       count(delivered_at)::BIGINT AS with_delivered, count(completed_at)::BIGINT AS with_completed,
       count(voided_at)::BIGINT AS with_voided, count(*) FILTER (WHERE status = 'declined')::BIGINT AS declined
FROM envelopes
"""

VOID_REASONS_SQL = """
SELECT void_reason, count(*)::BIGINT AS envelopes, min(voided_at) AS first_voided_at, max(voided_at) AS last_voided_at
FROM envelopes WHERE status = 'voided' GROUP BY void_reason
"""

SEND_TIME_HEATMAP_SQL = """
SELECT isodow(sent_at)::INTEGER AS weekday, hour(sent_at)::INTEGER AS hour, count(*)::BIGINT AS envelopes,
       sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END)::BIGINT AS completed
FROM envelopes WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_COMPLETION_LAG_SQL = """
SELECT strftime(created_at, '%Y-%m') AS created_month, strftime(completed_at, '%Y-%m') AS completed_month,
       ((year(completed_at) - year(created_at)) * 12 + month(completed_at) - month(created_at))::INTEGER AS lag_months,
       count(*)::BIGINT AS envelopes
FROM envelopes WHERE completed_at IS NOT NULL GROUP BY 1, 2, 3
"""

SIGN_TIME_BY_ROLE_SQL = f"""
SELECT role_name, count(*)::BIGINT AS recipients, count(signed_at)::BIGINT AS signed,
       count(*) FILTER (WHERE status = 'declined')::BIGINT AS declined, {_MEAN_SQL} AS avg_hours_to_sign
FROM recipients GROUP BY role_name
"""

SIGN_TIME_BY_ROUTING_ORDER_SQL = f"""
SELECT routing_order, count(*)::BIGINT AS recipients, count(signed_at)::BIGINT AS signed,
       count(*) FILTER (WHERE status IN ('sent', 'delivered', 'created'))::BIGINT AS pending,
       {_MEAN_SQL} AS avg_hours_to_sign
FROM recipients GROUP BY routing_order
"""

DECLINE_REASONS_SQL = """
SELECT decline_reason, count(*)::BIGINT AS declines, count(DISTINCT envelope_id)::BIGINT AS envelopes
FROM recipients WHERE status = 'declined' GROUP BY decline_reason
"""

RECIPIENT_ACTIVITY_SQL = """
SELECT email, count(*)::BIGINT AS rows, count(DISTINCT envelope_id)::BIGINT AS envelopes,
       count(signed_at)::BIGINT AS signed, count(*) FILTER (WHERE status = 'declined')::BIGINT AS declined
FROM recipients WHERE email IS NOT NULL GROUP BY email
"""

ENVELOPE_RECIPIENT_COUNTS_SQL = """
SELECT e.envelope_id, e.status, count(r.envelope_id)::BIGINT AS recipients,
       count(r.signed_at)::BIGINT AS signed, count(*) FILTER (WHERE r.status = 'declined')::BIGINT AS declined
FROM envelopes e LEFT JOIN recipients r ON r.envelope_id = e.envelope_id
GROUP BY e.envelope_id, e.status
"""

RECIPIENT_STATUS_CROSS_SQL = """
SELECT e.status AS envelope_status, r.status AS recipient_status, count(*)::BIGINT AS recipients,
       count(DISTINCT r.envelope_id)::BIGINT AS envelopes
FROM recipients r JOIN envelopes e ON e.envelope_id = r.envelope_id GROUP BY 1, 2
"""

WAITING_RECIPIENTS_SQL = """
WITH unfinished AS (
  SELECT r.* FROM recipients r
  WHERE r.envelope_id IN (SELECT envelope_id FROM envelopes WHERE status IN ('sent', 'delivered'))
    AND NOT coalesce(r.status IN ('completed', 'declined', 'signed'), false)
), lowest AS (SELECT envelope_id, min(routing_order) AS routing_order FROM unfinished GROUP BY envelope_id)
SELECT u.envelope_id, u.recipient_id, u.name, u.email, u.status, u.routing_order, u.sent_at
FROM unfinished u JOIN lowest l ON l.envelope_id = u.envelope_id AND l.routing_order = u.routing_order
"""

SENDER_DOMAIN_VOLUME_SQL = """
SELECT CASE WHEN sender_email LIKE '%@%' THEN
         translate(trim(regexp_replace(sender_email, '^.*@', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS domain,
       count(*)::BIGINT AS total_sent,
       sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END)::BIGINT AS total_completed,
       count(DISTINCT sender_email)::BIGINT AS senders
FROM envelopes GROUP BY 1
"""

TOP_SENDERS_SQL = f"""
WITH ranked AS (
  SELECT sender_name, sender_email, count(*)::BIGINT AS total_sent,
         {_FLAG_SUMS_SQL} AS total_completed, {_MEAN_SQL} AS avg_hours_to_sign
  FROM envelopes GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY total_sent DESC, sender_email ASC NULLS LAST,
                                    sender_name ASC NULLS LAST))::INTEGER AS rank, *
FROM ranked QUALIFY rank <= 10
"""

SLOW_SIGNINGS_SQL = f"""
SELECT envelope_id, sender_name, sender_email, sent_at, completed_at, hours_to_sign
FROM envelopes WHERE hours_to_sign > {SLOW_SIGNING_HOURS}
"""

# Age is measured at the latest synced_at of the stored envelopes (the time the data reflects).
PENDING_AGE_SQL = """
SELECT envelope_id, status, sender_name, sender_email, sent_at,
       CAST(printf('%.2f', (epoch_us((SELECT max(synced_at) FROM envelopes)) - epoch_us(sent_at)) / 3600000000.0)
            AS DOUBLE) + 0.0 AS age_hours
FROM envelopes WHERE status IN ('sent', 'delivered')
"""

SENDER_IDENTITY_CONFLICTS_SQL = """
WITH keyed AS (
  SELECT translate(trim(sender_email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
         sender_name, sender_email
  FROM envelopes WHERE sender_email IS NOT NULL
)
SELECT email_key, count(DISTINCT (sender_name, sender_email))::BIGINT AS spellings, count(*)::BIGINT AS envelopes
FROM keyed GROUP BY email_key HAVING count(DISTINCT (sender_name, sender_email)) > 1
"""

SENDER_COMPLETION_TREND_SQL = f"""
WITH monthly AS (
  SELECT sender_email, strftime(created_at, '%Y-%m') AS year_month, count(*)::BIGINT AS total_sent,
         {_FLAG_SUMS_SQL} AS total_completed, {_MEAN_SQL} AS avg_hours_to_sign
  FROM envelopes GROUP BY 1, 2
), rated AS (
  SELECT *, ((2000 * total_completed + total_sent) // (2 * total_sent))::DOUBLE / 10.0 AS completion_rate_pct
  FROM monthly
)
SELECT sender_email, year_month, total_sent, total_completed, completion_rate_pct, avg_hours_to_sign,
       CASE WHEN year_month IS NOT NULL THEN round(completion_rate_pct - lag(completion_rate_pct)
            OVER (PARTITION BY sender_email ORDER BY year_month ASC NULLS FIRST), 1) END AS rate_change_pct
FROM rated
"""
