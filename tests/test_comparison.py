"""Comparing models against drawing students one by one, and alert thresholds on a worked example."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from strainscope.operators import comparison, metrics
from strainscope.plans import evaluation
from strainscope.sources.tables import read_table

SCHEMA = "student_id string, week int, week_start date, model string, feature_set string, split string, y_true int, y_pred int, probability double"


def log(student, week, model, y, p, split="test"):
    return (student, week, dt.date(2026, 1, 5) + dt.timedelta(7 * week), model, "baseline", split, y, 0, p)


def auc(y, p, weight):
    one, zero = y == 1, y == 0
    won = (p[one][:, None] > p[zero]) + 0.5 * (p[one][:, None] == p[zero])
    total = weight[one].sum() * weight[zero].sum()
    return weight[one] @ won @ weight[zero] / total if total else np.nan


def test_sums_go_on_from_one_chunk_to_the_next():
    rng = np.random.default_rng(2)
    p, y, times = np.sort(rng.integers(0, 9, 100) / 10), rng.random(100) < 0.4, comparison.times_drawn(rng.integers(0, 2**63, 100))
    sums = comparison.RankSums()
    for start in range(0, 100, 7):
        sums.add(p[start:start + 7], y[start:start + 7], times[start:start + 7])
    sums.close()
    for draw in range(5):
        assert sums.won[draw] / (sums.pos[draw] * sums.neg[draw]) == pytest.approx(auc(y, p, times[:, draw].astype(float)))
    assert times[:, 1:].mean() == pytest.approx(1, abs=0.01) and times[:, 1:].var() == pytest.approx(1, abs=0.02)


def test_gains_and_bounds_equal_drawing_students(spark, small_dir):
    got = evaluation.compare_models(spark, small_dir).toPandas()
    pred = read_table(spark, small_dir, "predictions").toPandas().drop_duplicates()
    pred = pred[(pred["split"] == "test") & pred["y_true"].notna() & pred["probability"].notna()]
    models = {k: g.set_index(["student_id", "week_start"])[["y_true", "probability"]] for k, g in pred.groupby(["feature_set", "model"])}
    assert len(got) == len(models) * (len(models) - 1) // 2
    rng = np.random.default_rng(5)
    for r in got.itertuples():
        both = models[r.feature_set_a, r.model_a].join(models[r.feature_set_b, r.model_b], how="inner", rsuffix="_b")
        both = both[both["y_true"] == both["y_true_b"]]
        y, a, b = (both[c].to_numpy(float) for c in ("y_true", "probability", "probability_b"))
        students, place = np.unique(both.index.get_level_values(0), return_inverse=True)
        assert (r.rows, r.students) == (len(both), len(students))
        ones = np.ones(len(both))
        assert (r.auc_a, r.auc_b) == (pytest.approx(auc(y, a, ones)), pytest.approx(auc(y, b, ones)))
        assert r.gain == pytest.approx(r.auc_b - r.auc_a)
        draws = rng.multinomial(len(students), np.full(len(students), 1 / len(students)), 4000)[:, place].astype(float)
        gains = np.array([auc(y, b, w) - auc(y, a, w) for w in draws])
        low, high = np.nanquantile(gains, [[0.01, 0.04], [0.96, 0.99]])
        assert low[0] - 1e-9 <= r.gain_low <= low[1] + 1e-9 and high[0] - 1e-9 <= r.gain_high <= high[1] + 1e-9


def test_comparison_without_both_classes_or_rows(spark):
    rows = [log("s", 1, "a", 1, 0.5), log("s", 1, "b", 1, 0.6), log("s", 2, "a", 0, 0.5), log("s", 2, "b", 1, 0.5),
            log("s", 3, "b", 0, 0.2), log("s", 3, "a", 0, None)]
    found = comparison.compare(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("baseline", "a", "baseline", "b", 1, 1, *[None] * 5)]
    assert comparison.compare(spark.createDataFrame([], SCHEMA)).count() == 0


def test_thresholds_catch_onsets_by_the_weeks_before(spark):
    rows = [log("s", i, "a", y, p) for i, (y, p) in enumerate(zip((0, 0, 1, 1, 0, 1), (0.2, 0.6, 0.4, 0.3, 0.1, 0.7)))]
    found = {r["threshold"]: (r["alerts"], r["onsets"], r["caught"]) for r in metrics.threshold_table(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0.1: (6, 2, 2), 0.2: (5, 2, 2), 0.3: (4, 2, 2), 0.4: (3, 2, 2), 0.6: (2, 2, 1), 0.7: (1, 2, 0)}
