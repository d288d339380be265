"""Habit changes against trying every answer, and what a backtest may learn from."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from strainscope.plans import app, features, monitoring


def test_habit_changes_equal_trying_every_answer(spark, small_dir, tmp_path):
    given = spark.read.parquet(f"{small_dir}/profiles.parquet").orderBy("profile_id").limit(12).collect()
    rows = []
    for r in given:
        rows.append((len(rows), r["profile_id"], None, None, *[r[h] for h in monitoring.HABITS]))
        for habit, values in monitoring.HABITS.items():
            for value in values:
                rows.append((len(rows), r["profile_id"], habit, str(value), *[value if h == habit else r[h] for h in monitoring.HABITS]))
    kinds = {"stress_level": "string", "academic_workload": "string", "social_interaction": "string"}
    tried = spark.createDataFrame(rows, "profile_id long, of long, habit string, value string, "
                                  + ", ".join(f"{h} {kinds.get(h, 'double')}" for h in monitoring.HABITS))
    tried = tried.withColumn("profile_name", F.lit("custom"))
    tried.coalesce(1).write.parquet(str(tmp_path / "profiles.parquet"))
    shutil.copy(f"{small_dir}/model_features.parquet", tmp_path / "model_features.parquet")
    scores = {r["profile_id"]: (r["probability"], r["risk_band"]) for r in app.score_profiles(spark, str(tmp_path)).collect()}
    bands, want, own = ["Low", "Moderate", "High"], {}, {}
    for i, of, habit, value, *_ in rows:
        p, band = scores[i]
        if habit is None:
            own[of] = band
        elif bands.index(band) < bands.index(own[of]) and p > want.get((of, habit), (-1,))[0]:
            want[of, habit] = (p, value, band)
    got = {(r["profile_id"], r["habit"]): (r["new_probability"], r["new_level"] or str(r["new_number"]), r["new_band"])
           for r in monitoring.habit_changes(spark, small_dir).collect()}
    assert want and {k: v for k, v in got.items() if k[0] in own} == {k: (pytest.approx(p), v, b) for k, (p, v, b) in want.items()}


def test_backtest_learns_from_known_outcomes_only(spark, small_dir):
    out = {r["month"]: r for r in monitoring.backtest_by_month(spark, small_dir).collect()}
    weeks = features.weekly_panel(spark, small_dir).select("student_id", "week_start").toPandas().sort_values(["student_id", "week_start"])
    weeks["outcome"] = weeks.groupby("student_id")["week_start"].shift(-2)
    labels = features.burnout_label(spark, small_dir).toPandas().merge(weeks, on=["student_id", "week_start"])
    labels["month"] = [d.replace(day=1) for d in labels["week_start"]]
    assert set(out) == set(labels["month"])
    for month, r in out.items():
        test, train = labels[labels["month"] == month], labels[[o + dt.timedelta(6) < month for o in labels["outcome"]]]
        assert (r["test_rows"], r["test_positives"], r["train_rows"]) == (len(test), test["burnout_risk"].sum(), len(train))
        enough = min(train["burnout_risk"].sum(), (1 - train["burnout_risk"]).sum()) >= 2
        assert (r["auc"] is not None) == (enough and test["burnout_risk"].nunique() == 2)
