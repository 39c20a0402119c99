"""Steps of a sync run that do not need each other run at the same time."""

import threading

import pytest

from inkwell.plans.sync import at_once


def test_steps_run_together(spark):
    met = threading.Barrier(2, timeout=30)
    assert at_once(spark, lambda: met.wait() >= 0, lambda: met.wait() >= 0, lambda: 3) == [True, True, 3]


def test_others_end_before_an_error_is_raised(spark):
    ended = []

    def fail():
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        at_once(spark, fail, lambda: ended.append(spark.range(10).count()))
    assert ended == [10]
