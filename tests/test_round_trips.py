"""Values that are easily lost on the way, and estimates that must meet exact ones."""

from __future__ import annotations
from math import factorial

import numpy as np
from strainscope.streaming.upsert import WeeklyStressStore


def test_increments_without_usable_answers_are_merged(spark, tmp_path):
    schema = "source_file string, resp_time string, level string, location string, `null` string"
    junk = spark.createDataFrame([("Stress_u1.json", "x", "2", None, "1")], schema)  # made up: no readable time
    good = spark.createDataFrame([("Stress_u1.json", "1760000000", "2", None, None)], schema)
    store = WeeklyStressStore(spark, str(tmp_path / "store"))
    assert store.merge(junk, "a") and store.table().count() == 0
    assert store.merge(good, "b") and store.merge(junk, "c") and not store.merge(good, "b")
    assert store.table().count() == 1
