"""Laws stated for whole jobs, checked on the small tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strainscope.operators import linear as L
from strainscope.operators import profiles as P
from strainscope.plans import app, features
from strainscope.sources.tables import MODEL_FEATURES, read_table


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    fv = features.future_values(spark, small_dir).toPandas()
    approx = features.approx_future_quantiles(spark, small_dir).first().asDict()
    for col, sig, qs in (("future_stress_2w", "stress", (0.55, 0.60, 0.65, 0.70)),
                         ("future_sleep_2w", "sleep", (0.45, 0.40, 0.35, 0.30))):
        v = np.sort(fv[col].to_numpy())
        for q in qs:
            lo = np.quantile(v, max(0.0, q - 0.01))
            hi = np.quantile(v, min(1.0, q + 0.01))
            got = approx[f"{sig}_q{int(round(q * 100))}"]
            assert lo - 1e-9 <= got <= hi + 1e-9


def test_label_share_equals_chosen_rate(spark, small_dir):
    info = features.label_info(spark, small_dir).collect()
    assert len(info) == 1
    lab = features.burnout_label(spark, small_dir).agg(F.avg("burnout_risk")).first()[0]
    assert abs(lab - info[0]["positive_rate"]) < 1e-12


def test_demo_score_is_monotone_in_worse_inputs(spark, small_dir):
    m = L.load_model(read_table(spark, small_dir, MODEL_FEATURES), "demo_monotone", "monotone")
    grid = [(s, h, a, w, o) for s in ("Low", "Medium", "High") for h in (3.0, 6.0, 9.0)
            for a in (0.0, 30.0, 90.0) for w in ("Low", "High") for o in ("Low", "High")]
    df = spark.createDataFrame(grid, "stress_level string, sleep_hours double, physical_activity_min double, "
                                     "academic_workload string, social_interaction string")
    p = df.select("*", L.probability(P.profile_features_of(), m).alias("p")).toPandas()
    order = {"Low": 0, "Medium": 1, "High": 2}
    idx = {(r.stress_level, r.sleep_hours, r.physical_activity_min, r.academic_workload,
            r.social_interaction): r.p for r in p.itertuples()}
    for (s, h, a, w, o), v in idx.items():
        for s2 in order:
            if order[s2] > order[s]:
                assert idx[(s2, h, a, w, o)] >= v - 1e-12
        for h2 in (3.0, 6.0, 9.0):
            if h2 < h:
                assert idx[(s, h2, a, w, o)] >= v - 1e-12


def test_linear_shap_adds_up_to_log_odds(spark, small_dir):
    shap = app.linear_shap(spark, small_dir)
    tot = shap.groupBy("profile_id").agg((F.sum("impact") + F.first("base_value")).alias("t"))
    score = app.score_risk(spark, small_dir)
    j = tot.join(score, "profile_id").toPandas()
    assert np.allclose(j["t"], np.log(j["probability"] / (1 - j["probability"])), atol=1e-9)


def test_weekly_panel_rows_of_a_student_ignore_other_students(spark, small_dir):
    full = features.weekly_panel(spark, small_dir)
    some = full.select("student_id").distinct().limit(3)
    one = [r[0] for r in some.collect()]
    from strainscope.operators import clean, weekly
    from strainscope.sources.tables import raw_answers
    parts = [raw_answers(spark, small_dir, m) for m in ("Stress", "Activity", "Sleep")]
    keep = F.col("student_id").isin(one)
    sub = weekly.weekly_panel(clean.clean_stress(parts[0]).filter(keep),
                              clean.clean_activity(parts[1]).filter(keep),
                              clean.clean_sleep(parts[2]).filter(keep)).toPandas()
    ref = full.filter(keep).toPandas()
    key = ["student_id", "week_start"]
    a = sub.sort_values(key).reset_index(drop=True)
    b = ref.sort_values(key).reset_index(drop=True)
    num = a.select_dtypes("number").columns
    assert np.allclose(a[num].to_numpy(dtype=float), b[num].to_numpy(dtype=float), equal_nan=True)


def test_approx_quantiles_are_monotone_in_q(spark, small_dir):
    r = features.approx_future_quantiles(spark, small_dir).first()
    assert r["stress_q55"] <= r["stress_q60"] <= r["stress_q65"] <= r["stress_q70"]
    assert r["sleep_q30"] <= r["sleep_q35"] <= r["sleep_q40"] <= r["sleep_q45"]


def test_dropped_rows_equal_the_quarantine(spark, small_dir):
    from strainscope.sources.tables import raw_answers
    rej = {r["modality"]: r["n"] for r in features.rejected_responses(spark, small_dir)
           .groupBy("modality").agg(F.count(F.lit(1)).alias("n")).collect()}
    for m, fn in (("Stress", features.clean_stress), ("Activity", features.clean_activity),
                  ("Sleep", features.clean_sleep)):
        raw = raw_answers(spark, small_dir, m).count()
        assert raw - fn(spark, small_dir).count() == rej.get(m, 0)


def test_student_ids_agree_across_modalities(spark, small_dir):
    ids = features.entity_id(spark, small_dir).toPandas()
    ids["file_student"] = ids["source_file"].str.split("_", n=1).str[1].str.replace(".json", "", regex=False)
    assert (ids["student_id"] == ids["file_student"]).all()
    per = ids.groupby("student_id")["modality"].nunique()
    assert per.max() <= 3


def test_exact_quantiles_are_selected_from_their_brackets(spark, monkeypatch):
    import numpy as np
    from strainscope.operators import target
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=3000), rng.integers(0, 9, 3000).astype(float)
    rows = spark.createDataFrame([(float(x), float(y), None) for x, y in zip(a, b)] + [(None, 1.0, None)], "a double, b double, c double")
    wanted = [(c, q) for c in "abc" for q in (0.0, 0.3, 0.55, 0.999, 1.0)]
    for accuracy in (10_000, 50):
        monkeypatch.setattr(target, "SKETCH_ACCURACY", accuracy)
        got = target.exact_quantiles(rows, wanted)
        assert np.allclose(got[:5], np.quantile(a, [q for _, q in wanted[:5]]))
        assert np.allclose(got[5:10], np.quantile([*b, 1.0], [q for _, q in wanted[:5]])) and got[10:] == [None] * 5
    few = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 8.0)], "a double")
    assert np.allclose(target.exact_quantiles(few, [("a", 0.55), ("a", 0.30)]), [3.3, 1.9])
