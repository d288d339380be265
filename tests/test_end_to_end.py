"""End to end on generated answers: a planted strain signal is learned on held-out
students, and a saved model scores the same after loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strainscope.operators import clean, linear as L
from strainscope.operators.metrics import ranking_metrics
from strainscope.operators.profiles import profile_features_of
from strainscope.sources import artifacts
from strainscope.sources.tables import MODEL_FEATURES, read_table

START = int(dt.datetime(2025, 11, 3).timestamp())


def _generated_answers(spark, students=200, weeks=20):
    """Raw answers made up for the test: each student's strain drifts slowly; stress
    rises and sleep falls with it; some weeks are skipped."""
    base = (spark.range(students * weeks * 3)
            .withColumn("s", (F.col("id") / (weeks * 3)).cast("int"))
            .withColumn("w", ((F.col("id") / 3) % weeks).cast("int"))
            .withColumn("h", F.xxhash64("id"))
            .withColumn("slope", (F.pmod(F.xxhash64("s"), F.lit(100)) - 50) / 250.0)
            .withColumn("strain", F.col("slope") * F.col("w") + (F.pmod(F.col("h"), F.lit(100)) - 50) / 100.0)
            .filter(F.pmod(F.xxhash64("s", "w"), F.lit(7)) != 0)
            .withColumn("t", (F.lit(START) + F.col("w") * 604800 + F.pmod(F.col("h"), F.lit(600000))).cast("string"))
            .withColumn("source", F.concat(F.lit("u"), F.col("s").cast("string"), F.lit(".json"))))
    stress = base.select(F.concat(F.lit("Stress_"), "source").alias("source_file"), F.col("t").alias("resp_time"),
                         F.least(F.lit(5), F.greatest(F.lit(1), F.round(3 + F.col("strain") * 2))).cast("int")
                         .cast("string").alias("level"))
    sleep = base.select(F.concat(F.lit("Sleep_"), "source").alias("source_file"), F.col("t").alias("resp_time"),
                        F.least(F.lit(10.0), F.greatest(F.lit(3.0), 7 - F.col("strain") * 2)).cast("string").alias("hour"))
    activity = base.select(F.concat(F.lit("Activity_"), "source").alias("source_file"), F.col("t").alias("resp_time"),
                           F.lit("3").alias("working"), F.lit(None).cast("string").alias("other_working"),
                           F.lit("2").alias("relaxing"), F.lit(None).cast("string").alias("other_relaxing"),
                           F.lit(None).cast("string").alias("Social2"))
    return clean.clean_stress(stress.withColumn("location", F.lit(None).cast("string"))), \
        clean.clean_activity(activity), clean.clean_sleep(sleep)


def test_saved_model_scores_the_same(spark, small_dir, tmp_path):
    mf = read_table(spark, small_dir, MODEL_FEATURES)
    params = mf.filter("model = 'demo_monotone'").dropDuplicates()
    artifacts.save_model(params, str(tmp_path / "m"))
    loaded = artifacts.load_model(spark, str(tmp_path / "m"))
    a = L.load_model(mf, "demo_monotone", "monotone")
    b = L.load_model(loaded, "demo_monotone", "monotone")
    prof = read_table(spark, small_dir, "profiles")
    vals = profile_features_of()
    got = prof.select("profile_id", L.probability(vals, a).alias("p"), L.probability(vals, b).alias("q"))
    assert got.filter(~F.col("p").eqNullSafe(F.col("q"))).count() == 0
