"""Predictions learned from the stored tables with Spark ML.

Features say only what is known while an envelope is pending: recipient count and
routing depth, the sender's volume and completion rate over earlier months,
creation hour and weekday, subject length.  Signatures are left out, because
finished envelopes have those that pending ones still wait for.

* ``completion_model`` learns, from envelopes that reached a final status
  (completed, declined, voided), the chance that an envelope completes, and
  scores every pending envelope (sent or delivered).
* ``time_to_sign_model`` learns hours to sign from completed envelopes with a
  regularised linear model on a log scale (durations are long-tailed; the
  penalty keeps predictions near the typical duration when features say little)
  and predicts it for pending ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.flags import FINAL_STATUSES, PENDING

FEATURES = [
    "recipients",
    "max_routing_order",
    "sender_envelopes",
    "sender_completion_rate",
    "created_hour",
    "created_weekday",
    "subject_length",
    "has_sender",
]


def envelope_features(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """One row per envelope with numeric features (no NULLs) and its status and hours."""
    per_env = recipients.groupBy("envelope_id").agg(
        F.count(F.lit(1)).alias("recipients"),
        F.max("routing_order").alias("max_routing_order"),
    )
    month = F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(""))
    earlier = Window.partitionBy("sender_email").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    final = F.coalesce(F.sum("final").over(earlier), F.lit(0))
    done = F.coalesce(F.sum("done").over(earlier), F.lit(0))
    overall = envelopes.where(F.col("status").isin(*FINAL_STATUSES)).agg(
        F.coalesce(F.avg((F.col("status") == "completed").cast("double")), F.lit(0.5)).alias("overall")
    )
    # One row per sender and month; a sender with few finished envelopes is close to the overall rate.
    per_sender = (
        envelopes.groupBy("sender_email", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status").isin(*FINAL_STATUSES)).alias("final"),
            F.count_if(F.col("status") == "completed").alias("done"),
        )
        .crossJoin(overall)
        .select(
            F.col("sender_email").alias("_sender"),
            F.col("month").alias("_month"),
            F.log1p(F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("sender_envelopes"),
            ((done + 10 * F.col("overall")) / (final + 10)).alias("sender_completion_rate"),
        )
    )
    base = envelopes.select(
        "envelope_id", "status", "sender_email", "sent_at", "hours_to_sign", month.alias("month"),
        F.coalesce(F.hour("created_at"), F.lit(-1)).alias("created_hour"),
        F.coalesce(F.dayofweek("created_at"), F.lit(0)).alias("created_weekday"),
        F.coalesce(F.length("subject"), F.lit(0)).alias("subject_length"),
        F.when(F.col("sender_email").isNotNull(), 1).otherwise(0).alias("has_sender"),
    )
    joined = base.join(per_env, "envelope_id", "left").join(
        per_sender, F.expr("sender_email <=> _sender AND month = _month"), "left"
    )
    return joined.select(
        "envelope_id", "status", "sent_at", "hours_to_sign",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES],
    )


def _assembler() -> list:
    return [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
    ]


def completion_training_set(features: DataFrame) -> DataFrame:
    labelled = features.where(F.col("status").isin(*FINAL_STATUSES))
    return labelled.withColumn("label", F.when(F.col("status") == "completed", 1.0).otherwise(0.0))


def completion_model(features: DataFrame):
    """Fit the completion classifier on envelopes with a final status."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*_assembler(), lr]).fit(completion_training_set(features))


def completion_prediction(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Score each pending envelope with its probability of completing."""
    features = envelope_features(envelopes, recipients)
    model = completion_model(features)
    pending = features.where(F.col("status").isin(*PENDING))
    scored = model.transform(pending)
    p = vector_to_array("probability")[1]
    return scored.select(
        "envelope_id",
        "status",
        p.alias("completion_probability"),
        (p >= 0.5).alias("likely_to_complete"),
    )


def time_to_sign_training_set(features: DataFrame) -> DataFrame:
    done = features.where((F.col("status") == "completed") & (F.col("hours_to_sign") >= 0))
    return done.withColumn("label", F.log1p("hours_to_sign"))


def time_to_sign_model(features: DataFrame):
    """Fit the hours-to-sign regressor on completed envelopes (log scale)."""
    lr = LinearRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1, elasticNetParam=0.5)
    return Pipeline(stages=[*_assembler(), lr]).fit(time_to_sign_training_set(features))


def time_to_sign_prediction(envelopes: DataFrame, recipients: DataFrame) -> DataFrame:
    """Predict hours to sign for every pending envelope."""
    features = envelope_features(envelopes, recipients)
    model = time_to_sign_model(features)
    pending = features.where(F.col("status").isin(*PENDING))
    return model.transform(pending).select(
        "envelope_id",
        "status",
        "sent_at",
        F.round(F.expm1("prediction"), 2).alias("predicted_hours_to_sign"),
    )
