"""Reports on how envelopes behave over time: how long they stay unsigned, in which order their
recipients act, and on which days sending departs from its habit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import hundredths, is_completed, mean_of_hundredths
from inkwell.plans.reports import open_spans

#: Earlier dates of the same weekday that a day is compared with.
WEEKS_BACK = 8
#: How many times the usual spread a day may depart from what is usual.
UNUSUAL = 5


def signing_survival(envelopes: DataFrame, recipients: DataFrame, as_of) -> DataFrame:
    """Share of envelopes still unsigned so many hours after sending, by the Kaplan-Meier estimate.

    One row per number of whole hours after which an envelope was completed.  Envelopes that are still
    open count as unsigned up to ``as_of``, voided and declined ones up to their end; mean signing times
    leave all of these out, which makes signing look faster than it is.
    """
    until = F.when(F.col("is_open"), F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("end"))
    hours = F.greatest(F.timestamp_diff("HOUR", F.col("sent_at"), until), F.lit(0)).cast("bigint")
    by_hours = (
        open_spans(envelopes, recipients)
        .groupBy(hours.alias("hours"))
        .agg(F.count("*").alias("ended"), F.sum(is_completed()).cast("bigint").alias("signed"))
    )
    # One row per number of hours is left, so windows over all of them are small.
    longer = Window.orderBy(F.desc("hours")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_hours.withColumn("at_risk", F.sum("ended").over(longer)).where("signed > 0")
    return at_risk.select(
        "hours", "at_risk", "signed", F.product(1 - F.col("signed") / F.col("at_risk")).over(so_far).alias("share_unsigned")
    )


def common_signing_paths(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Orders in which the roles of an envelope signed or declined, with how often each occurs, how many
    of its envelopes were completed and their mean hours to sign.

    Envelopes on which nobody has acted have an empty path.
    """
    def acted(at: str, what: str) -> Column:
        role = F.coalesce("role_name", F.lit(""))
        return F.struct(F.col(at).alias("at"), F.concat(role, F.lit(f": {what}")).alias("event"))

    acts = recipients.select(
        "envelope_id", F.inline(F.array(acted("signed_at", "signed"), acted("declined_at", "declined")))
    ).where(F.col("at").isNotNull())
    paths = acts.groupBy("envelope_id").agg(F.array_sort(F.collect_list(F.struct("at", "event"))).alias("acts"))
    return (
        envelopes.select("envelope_id", "status", "hours_to_sign")
        .join(paths, "envelope_id", "left")
        .groupBy(F.coalesce(F.col("acts.event"), F.array().cast("array<string>")).alias("path"))
        .agg(
            F.count("*").alias("envelopes"),
            F.sum(is_completed()).cast("bigint").alias("completed"),
            mean_of_hundredths(F.sum(hundredths("hours_to_sign")), F.count("hours_to_sign")).alias("avg_hours_to_sign"),
        )
    )


def _median(values: Column) -> Column:
    """Median of an array with an even number of values."""
    ordered = F.array_sort(values)
    return (ordered[WEEKS_BACK // 2 - 1] + ordered[WEEKS_BACK // 2]) / 2


def unusual_days(envelopes: DataFrame, threshold: float = UNUSUAL) -> DataFrame:
    """Days on which far more or fewer envelopes were sent than on the same weekday of the weeks before.

    ``usual`` is the median of the last eight such days and ``spread`` their median distance from it, at
    least 1, so a single odd day among them does not hide the next.  Days without envelopes count as 0.
    """
    per_day = envelopes.where(F.col("sent_at").isNotNull()).groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count("*").alias("sent")
    )
    # Each day's number is passed on to the later days that are compared with it.
    weeks = F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BACK))).alias("week")
    passed = per_day.select("day", "sent", weeks).select(
        F.date_add("day", F.col("week") * 7).alias("day"), "week", "sent"
    )
    before = F.collect_list(F.when(F.col("week") > 0, F.col("sent")))
    compared = passed.groupBy("day").agg(
        F.coalesce(F.sum(F.when(F.col("week") == 0, F.col("sent"))), F.lit(0)).cast("bigint").alias("sent"),
        F.concat(before, F.array_repeat(F.lit(0).cast("bigint"), F.lit(WEEKS_BACK) - F.size(before))).alias("before"),
    )
    usual = compared.withColumn("usual", _median(F.col("before")))
    distance = _median(F.transform("before", lambda sent: F.abs(sent - F.col("usual"))))
    judged = usual.withColumn("spread", F.greatest(distance, F.lit(1.0)))
    judged = judged.withColumn("deviation", (F.col("sent") - F.col("usual")) / F.col("spread"))
    last = per_day.agg(F.max("day").alias("last"))
    return (
        judged.join(F.broadcast(last), F.col("day") <= F.col("last"))
        .where((F.col("usual") > 0) & (F.abs(F.col("sent") - F.col("usual")) > threshold * F.col("spread")))
        .select("day", "sent", "usual", "spread", "deviation")
    )


# Cross-check SQL (DuckDB dialect) for the reports above.

SIGNING_SURVIVAL_SQL = """
WITH declines AS (SELECT envelope_id, min(declined_at) AS declined_at FROM recipients GROUP BY envelope_id),
     ends AS (
       SELECT e.status, e.sent_at,
              CASE WHEN e.status IN ('sent', 'delivered') THEN (SELECT max(synced_at) FROM envelopes)
                   WHEN e.status = 'completed' THEN e.completed_at WHEN e.status = 'voided' THEN e.voided_at
                   WHEN e.status = 'declined' THEN d.declined_at END AS until
       FROM envelopes e LEFT JOIN declines d ON d.envelope_id = e.envelope_id WHERE e.sent_at IS NOT NULL),
     spans AS (SELECT status, greatest((epoch_us(until) - epoch_us(sent_at)) // 3600000000, 0) AS hours
               FROM ends WHERE until IS NOT NULL),
     steps AS (
       SELECT s.hours, count(*) FILTER (WHERE s.status = 'completed') AS signed,
              (SELECT count(*) FROM spans l WHERE l.hours >= s.hours) AS at_risk
       FROM spans s GROUP BY s.hours HAVING count(*) FILTER (WHERE s.status = 'completed') > 0)
SELECT hours::BIGINT AS hours, at_risk::BIGINT AS at_risk, signed::BIGINT AS signed,
       product(1 - signed / at_risk) OVER (ORDER BY hours) AS share_unsigned
FROM steps
"""

COMMON_SIGNING_PATHS_SQL = """
WITH acts AS (
       SELECT envelope_id, signed_at AS acted_at, coalesce(role_name, '') || ': signed' AS event
       FROM recipients WHERE signed_at IS NOT NULL
       UNION ALL
       SELECT envelope_id, declined_at, coalesce(role_name, '') || ': declined'
       FROM recipients WHERE declined_at IS NOT NULL),
     paths AS (SELECT envelope_id, list(event ORDER BY acted_at, event) AS path FROM acts GROUP BY envelope_id)
SELECT coalesce(p.path, []) AS path, count(*) AS envelopes, count(*) FILTER (WHERE e.status = 'completed') AS completed,
       sign(sum(round(e.hours_to_sign * 100)))
         * ((2 * abs(sum(round(e.hours_to_sign * 100))::BIGINT) + 10 * count(e.hours_to_sign))
            // nullif(20 * count(e.hours_to_sign), 0)) / 10 AS avg_hours_to_sign
FROM envelopes e LEFT JOIN paths p ON p.envelope_id = e.envelope_id GROUP BY 1
"""

UNUSUAL_DAYS_SQL = """
WITH per_day AS (SELECT CAST(sent_at AS DATE) AS day, count(*) AS sent FROM envelopes WHERE sent_at IS NOT NULL GROUP BY 1),
     days AS (SELECT DISTINCT CAST(day + INTERVAL 1 WEEK * w AS DATE) AS day
              FROM per_day, range(0, 9) weeks(w) WHERE day + INTERVAL 1 WEEK * w <= (SELECT max(day) FROM per_day)),
     before AS (SELECT d.day, coalesce(p.sent, 0) AS sent
                FROM days d CROSS JOIN range(1, 9) weeks(w) LEFT JOIN per_day p ON p.day = d.day - INTERVAL 1 WEEK * w),
     usual AS (SELECT day, median(sent) AS usual FROM before GROUP BY day),
     spread AS (SELECT b.day, u.usual, greatest(median(abs(b.sent - u.usual)), 1.0) AS spread
                FROM before b JOIN usual u ON u.day = b.day GROUP BY b.day, u.usual)
SELECT s.day, coalesce(p.sent, 0) AS sent, s.usual, s.spread, (coalesce(p.sent, 0) - s.usual) / s.spread AS deviation
FROM spread s LEFT JOIN per_day p ON p.day = s.day
WHERE s.usual > 0 AND abs(coalesce(p.sent, 0) - s.usual) > 5 * s.spread
"""
