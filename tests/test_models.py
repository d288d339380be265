"""Model-level laws on the small tables: SMOTE, the bounded demo model, SHAP additivity,
split and fold invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from strainscope.plans import training as TR


def _written(spark, work) -> list[str]:
    """Kinds of the tables that are left in the scratch folder by ``work``."""
    from pathlib import Path
    from strainscope.session import shared_scratch
    root = Path(shared_scratch(spark))
    before = set(root.iterdir())
    work()
    return sorted(p.name.rsplit("-", 1)[0] for p in set(root.iterdir()) - before if p.is_dir())


def test_learning_matrix_writes_no_row_of_the_panel_again(spark):
    rng = np.random.default_rng(3)
    rows = [(f"s{i}", i, int(i % 3 == 0), "test" if i % 5 == 0 else None, *rng.normal(size=2).tolist()) for i in range(90)]
    panel = spark.createDataFrame(rows, "student_id string, week_start int, burnout_risk int, held string, a double, b double")
    assert _written(spark, lambda: TR.learning_matrix(panel, ["a", "b"], "m")[0].count()) == ["synthetic"]


def test_monotone_model_respects_lower_bounds(spark, small_dir):
    m = TR.fit_monotone(spark, small_dir).toPandas()
    assert (m["weight"] >= m["lower_bound"] - 1e-9).all()
    assert list(m["feature"]) == ["sleep_deficit", "stress_score", "workload_score",
                                  "activity_deficit", "social_deficit"]


def test_splits_and_folds_never_share_students(spark, small_dir):
    panel = TR.labelled_with_splits(spark, small_dir)
    per_student = panel.groupBy("student_id").agg(F.countDistinct("split").alias("n")).toPandas()
    assert (per_student["n"] == 1).all()
    folds = TR.group_kfold(spark, small_dir).toPandas()
    assert folds["student_id"].is_unique and set(folds["fold"]) <= {0, 1, 2}


def test_split_counts_and_fold_totals_follow_the_rules(spark, small_dir):
    import math
    from strainscope.plans import features
    lab = features.burnout_label(spark, small_dir).toPandas()
    sp = TR.group_split(spark, small_dir).toPandas()
    n = lab["student_id"].nunique()
    n_test = math.ceil(0.2 * n)
    n_val = math.ceil(0.25 * (n - n_test))
    counts = sp["split"].value_counts().to_dict()
    assert counts.get("test") == n_test and counts.get("validation", 0) == n_val
    assert set(sp["student_id"]) == set(lab["student_id"])
    folds = TR.group_kfold(spark, small_dir).toPandas()
    train = set(sp.loc[sp["split"] == "train", "student_id"])
    sizes = sorted(lab[lab["student_id"].isin(train)].groupby("student_id").size().tolist(), reverse=True)
    totals = [0, 0, 0]
    for s in sizes:
        f = min(range(3), key=lambda i: (totals[i], i))
        totals[f] += s
    assert sorted(folds.groupby("fold")["rows"].sum().tolist()) == sorted(t for t in totals if t > 0)
    assert set(folds["student_id"]) == train


def test_preparation_in_one_pass_equals_imputing_then_scaling(spark):
    from strainscope.operators import prepare as R
    df = spark.createDataFrame([(1.0, None, None, 2.0), (4.0, 3.0, None, 2.0), (None, 5.0, None, 2.0), (2.0, 5.5, None, 2.0)],
                               "a double, b double, gone double, same double")
    means, scaler = R.fit_preparation(df, df.columns)
    assert means == pytest.approx(R.fit_means(df, df.columns)) and means["gone"] is None
    filled, _ = R.mean_impute(df, ["a", "b", "same"], means)
    want = R.fit_scaler(filled, ["a", "b", "same"])
    assert set(scaler) == set(want) and all(scaler[c] == pytest.approx(want[c]) for c in want)


def test_panel_for_training_holds_only_the_features_that_are_learned(spark, small_dir):
    whole, narrow = TR.labelled_with_splits(spark, small_dir), TR.labelled_with_splits(spark, small_dir, feature_sets=("baseline",))
    names = TR.feature_set_names(spark, small_dir, "baseline")
    assert sorted(narrow.columns) == sorted(["student_id", "week_start", "week", *names, "burnout_risk", "split"])
    assert sorted(narrow.collect()) == sorted(whole.select(*narrow.columns).collect())
