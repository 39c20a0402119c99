"""Quality of the prediction models on envelopes created after those they learned from."""

import os

import pytest
from pyspark.sql import functions as F

from inkwell.plans import prediction
from inkwell.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return read_table(spark, folder, "envelopes"), read_table(spark, folder, "recipients")


@pytest.fixture(scope="module")
def by_time(tables):
    """Features of the first three quarters of the envelopes, and of the rest."""
    envelopes, recipients = tables
    cut = envelopes.select(F.percentile_approx(F.unix_micros(F.col("created_at").cast("timestamp")), 0.75)).first()[0]
    later = envelopes.where(F.unix_micros(F.col("created_at").cast("timestamp")) >= cut).select("envelope_id")
    features = prediction.envelope_features(envelopes, recipients).cache()
    yield features.join(later, "envelope_id", "left_anti"), features.join(later, "envelope_id", "left_semi")
    features.unpersist()


def _brier(scored, guess):
    return scored.agg(F.avg((guess - F.col("label")) ** 2)).first()[0]


def test_later_completions_are_predicted_no_worse_than_by_the_rate(by_time):
    before, after = by_time
    rate = prediction.completion_training_set(before).agg(F.avg("label")).first()[0]
    scored = prediction.completion_model(before).transform(prediction.completion_training_set(after))
    chance = prediction.vector_to_array("probability")[1]
    assert _brier(scored, chance) <= _brier(scored, F.lit(rate)) * 1.01


def test_later_signing_times_are_predicted_no_worse_than_by_the_mean(by_time):
    before, after = by_time
    mean = prediction.time_to_sign_training_set(before).agg(F.avg("label")).first()[0]
    scored = prediction.time_to_sign_model(before).transform(prediction.time_to_sign_training_set(after))
    assert _brier(scored, F.col("prediction")) <= _brier(scored, F.lit(mean)) * 1.02


def test_pending_envelopes_get_plausible_chances(tables):
    envelopes, recipients = tables
    scored = prediction.completion_prediction(envelopes, recipients)
    pending = envelopes.where(F.col("status").isin("sent", "delivered")).count()
    found = scored.agg(F.count("*"), F.avg("completion_probability"), F.min("completion_probability")).first()
    finished = envelopes.where(F.col("status").isin("completed", "declined", "voided"))
    rate = finished.agg(F.avg((F.col("status") == "completed").cast("double"))).first()[0]
    assert found[0] == pending and 0 <= found[2]
    assert found[1] == pytest.approx(rate, abs=0.1)
    assert prediction.time_to_sign_prediction(envelopes, recipients).count() == pending
