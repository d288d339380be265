"""Hand-worked cases and laws of the operators, on small tables built here."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strainscope.functions.parsing import coerce_numeric, epoch_to_timestamp, iso_week, week_start
from strainscope.operators import metrics as M
from strainscope.operators import prepare as R
from strainscope.operators import target, temporal, weekly, zscore
from strainscope.operators.clean import ACTIVITY_INPUTS, clean_activity
from strainscope.operators.profiles import profile_features_of, risk_drivers


def _ts(day: int, sec: int = 0):
    return dt.datetime(2026, 3, 2) + dt.timedelta(days=day, seconds=sec)


def test_cleaning_activity_stays_short_enough_for_java_to_compile(spark, capsys):
    columns = ["source_file", "resp_time", *ACTIVITY_INPUTS]
    raw = spark.createDataFrame([("Activity_u1.json", "1400000000", "1", "2", None, "x", " 3")], ", ".join(f"{c} string" for c in columns))
    clean = clean_activity(raw)
    assert tuple(clean.first())[2:] == (2.0, 3.0, 1.0)
    clean.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java leaves methods of more than 8,000 bytes to its interpreter
    assert sizes and max(sizes) <= 8000, sizes


def test_coerce_numeric_examples(spark):
    raw = [" 3", "+2", "1e0", "3.0", "2d", "four", "３", "nan", "", "0", "9", "24", "-2", "NaN",
           "inf", "1e400", ".5", "3.", "3\n"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = dict(df.select("raw", coerce_numeric("raw").alias("v")).collect())
    assert got[" 3"] == 3 and got["+2"] == 2 and got["1e0"] == 1 and got["3.0"] == 3
    for bad in ("2d", "four", "３", "nan", "", "NaN", "inf", "1e400", "3\n"):
        assert got[bad] is None, bad
    assert got["0"] == 0 and got["9"] == 9 and got["24"] == 24 and got["-2"] == -2
    assert got[".5"] == 0.5 and got["3."] == 3


def test_epoch_rules(spark):
    raw = ["1756081075", " 1756081075 ", "", "NaN", "-5", "1.5", "0x10", "1e9", "4102444799",
           "4102444800", "0001756081075", "99999999999999999999999"]
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    got = dict(df.select("r", epoch_to_timestamp("r").alias("t")).collect())
    assert got["1756081075"] == dt.datetime(2025, 8, 25, 0, 17, 55)
    assert got[" 1756081075 "] == got["1756081075"] == got["0001756081075"]
    for bad in ("", "NaN", "-5", "1.5", "0x10", "1e9", "4102444800", "99999999999999999999999"):
        assert got[bad] is None, bad
    assert got["4102444799"] is not None


def test_iso_week_across_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 31, 12),), (dt.datetime(2026, 1, 1, 1),)], "t timestamp")
    rows = df.select(iso_week("t").alias("w"), week_start("t").alias("s")).collect()
    assert all(r["w"] == 1 and r["s"] == dt.date(2025, 12, 29) for r in rows)


def _long(spark, rows):
    return spark.createDataFrame(rows, "student_id string, signal string, timestamp timestamp, x double")


def test_expanding_zscore_hand_worked(spark):
    rows = [("a", "stress", _ts(i), v) for i, v in enumerate([2.0, 2.0, 4.0, 1.0])]
    z = zscore.expanding_zscore_long(_long(spark, rows)).orderBy("timestamp").collect()
    assert [round(r["z"], 6) for r in z] == [0.0, 0.0, 1.154701, -0.993399]


def _brute_z(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (s, g), part in pdf.groupby(["student_id", "signal"]):
        part = part.sort_values(["timestamp", "x"])
        xs = part["x"].to_numpy()
        for i in range(len(xs)):
            h = xs[: i + 1]
            m = h.mean()
            sd = h.std(ddof=1) if len(h) > 1 else float("nan")
            sd = 1.0 if (not np.isfinite(sd) or sd == 0) else sd
            out.append((s, g, part["timestamp"].iloc[i], xs[i], (xs[i] - m) / sd))
    return pd.DataFrame(out, columns=["student_id", "signal", "timestamp", "x", "z"])


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_zscore_repeat_blocks_match_brute_force(spark, monkeypatch, block):
    """Copies are evaluated in blocks; any block size gives the row-by-row answer."""
    monkeypatch.setattr(zscore, "REPEAT_BLOCK", block)
    rnd = random.Random(7)
    rows = []
    for s in ("hot", "b", "c"):
        for k in range(40 if s == "hot" else 8):
            t = _ts(rnd.randrange(0, 30), rnd.randrange(0, 3))
            v = float(rnd.choice([1, 2, 3, 3.5, 5]))
            for _ in range(rnd.choice([1, 1, 2, 7]) if s == "hot" else 1):
                rows.append((s, "stress", t, v))
    got = zscore.expanding_zscore_long(_long(spark, rows).repartition(5)).toPandas()
    want = _brute_z(pd.DataFrame(rows, columns=["student_id", "signal", "timestamp", "x"]))
    key = ["student_id", "signal", "timestamp", "x", "z"]
    got["z"], want["z"] = got["z"].round(9), want["z"].round(9)
    pd.testing.assert_frame_equal(got[key].sort_values(key).reset_index(drop=True),
                                  want[key].sort_values(key).reset_index(drop=True), check_dtype=False)


def test_weekly_stats_do_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    rows = [(f"s{rnd.randrange(5)}", "stress", _ts(rnd.randrange(60), rnd.randrange(5)),
             float(rnd.randrange(1, 6))) for _ in range(400)]
    a = zscore.weekly_stats_long(_long(spark, rows).coalesce(1)).toPandas()
    b = zscore.weekly_stats_long(_long(spark, rows).repartition(9)).toPandas()
    key = ["signal", "student_id", "week_start"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a.round(9), b.round(9))


def test_later_answers_never_change_earlier_weeks(spark):
    rows = [("a", "stress", _ts(d), float(1 + d % 5)) for d in range(0, 40, 2)]
    late = rows + [("a", "stress", _ts(50), 5.0)]
    a = zscore.weekly_stats_long(_long(spark, rows)).toPandas().set_index("week_start").sort_index()
    b = zscore.weekly_stats_long(_long(spark, late)).toPandas().set_index("week_start").sort_index()
    pd.testing.assert_frame_equal(a.round(9), b.loc[a.index].round(9))


def test_single_answer_week_zero_fill_and_strain(spark):
    stress = spark.createDataFrame([("a", _ts(0), 3.0)], "student_id string, timestamp timestamp, stress_level double")
    act = spark.createDataFrame([], "student_id string, timestamp timestamp, workload_score double, "
                                    "recovery_score double, social_score double")
    sleep = spark.createDataFrame([], "student_id string, timestamp timestamp, sleep_hours double")
    r = weekly.weekly_panel(stress, act, sleep).first()
    assert r["stress_std"] is None and r["sleep_std"] == 0 and r["sleep_missing"] == 1
    assert r["workload_score"] == 0 and r["sleep_deficit"] == 8 and r["activity_deficit"] == 3
    assert r["social_deficit"] == 3 and r["isolation_flag"] == 1 and r["strain_index"] == 3


def _panel(spark, weeks, means):
    cols = {b: means for b in temporal.TEMPORAL_BASES}
    data = [("a", dt.date.fromisocalendar(2026, w, 1), *[cols[b][i] for b in temporal.TEMPORAL_BASES])
            for i, w in enumerate(weeks)]
    schema = "student_id string, week_start date, " + ", ".join(f"{b} double" for b in temporal.TEMPORAL_BASES)
    return spark.createDataFrame(data, schema).withColumn("week", F.weekofyear("week_start"))


def test_lags_rolling_and_future_rows_not_weeks(spark):
    p = _panel(spark, [13, 14, 17, 18, 19], [1.0, 2.0, 4.0, 4.0, 5.0])
    lag = temporal.lag_diffs(p).orderBy("week_start").collect()
    assert [r["stress_mean_diff1"] for r in lag] == [None, 1, 2, 0, 1]
    assert [r["stress_mean_diff2"] for r in lag] == [None, None, 3, 2, 1]
    roll = temporal.rolling_stats(p).orderBy("week_start").collect()
    assert [round(r["stress_mean_roll4_mean"], 6) for r in roll] == [1, 1.5, 2.333333, 2.75, 3.75]
    stds = [r["stress_mean_roll4_std"] for r in roll]
    assert stds[0] is None and [round(s, 6) for s in stds[1:]] == [0.707107, 1.527525, 1.5, 1.258306]
    fut = temporal.future_values(p).orderBy("week_start").collect()
    assert [r["future_stress_2w"] for r in fut] == [4, 4, 5]


def test_quantiles_interpolate_linearly(spark):
    fv = spark.createDataFrame([(v, v) for v in (1.0, 2.0, 4.0, 8.0)],
                               "future_stress_2w double, future_sleep_2w double")
    q = target.future_quantiles(fv).first()
    assert round(q["stress_q55"], 9) == 3.3 and round(q["sleep_q30"], 9) == 1.9


def test_threshold_search_ties_go_to_first_pair(spark):
    fv = spark.createDataFrame([(float(i % 5), float(i % 7)) for i in range(100)],
                               "future_stress_2w double, future_sleep_2w double")
    rows, n = target.search_thresholds(fv)
    assert n == 100 and sum(r["chosen"] for r in rows) == 1
    best = min(r["score"] for r in rows)
    assert next(r for r in rows if r["score"] == best)["chosen"] == 1


def _preds(spark, rows):
    return spark.createDataFrame(rows, "model string, feature_set string, split string, student_id string, "
                                       "week int, week_start date, y_true int, y_pred int, probability double")


def test_ranking_and_classification_metrics(spark):
    scores, labels = [0.9, 0.8, 0.7, 0.1], [1, 0, 1, 0]
    rows = [("m", "f", "test", f"s{i}", 1, dt.date(2026, 1, 5), y, int(p >= 0.5), p)
            for i, (p, y) in enumerate(zip(scores, labels))]
    r = M.evaluate(_preds(spark, rows + rows[:1])).first()
    assert r["rows"] == 4 and round(r["auc"], 6) == 0.75 and round(r["ap"], 6) == 0.833333
    assert round(r["f1"], 6) == 0.8 and r["accuracy"] == 0.75 and round(r["brier"], 6) == 0.1875


def test_auc_without_both_classes_is_null(spark):
    rows = [("m", "f", "test", "s", 1, dt.date(2026, 1, 5), 1, 1, 0.3)]
    r = M.evaluate(_preds(spark, rows)).first()
    assert r["auc"] is None and r["ap"] == 1.0


def test_onsets_and_early_detection(spark):
    d0 = dt.date(2026, 1, 5)
    rows = [("m", "f", "test", "a", i, d0 + dt.timedelta(weeks=i), y, p, 0.5)
            for i, (y, p) in enumerate(zip([0, 0, 1, 1, 0, 1], [0, 1, 0, 0, 0, 1]))]
    rows.append(("m", "f", "test", "b", 0, d0, 1, 0, 0.5))
    r = M.early_detection(_preds(spark, rows)).first()
    assert (r["onsets"], r["caught"]) == (3, 1)


def test_risk_bands(spark):
    df = spark.createDataFrame([(p,) for p in (0.399, 0.40, 0.699, 0.70)], "p double")
    got = [r[0] for r in df.select(M.risk_band("p")["risk_band"]).collect()]
    assert got == ["Low", "Moderate", "Moderate", "High"]


PROFILE_CASES = [
    ((8, "Low", 60, "Low", "High"), (0, 1.5, 1.5, 0, 0), 0.25, 0),
    ((6.5, "Medium", 30, "Medium", "Medium"), (1.5, 3, 3, 1.5, 1.5), 0.666667, 0),
    ((4.5, "High", 10, "High", "Low"), (3.5, 4.5, 4.5, 2.5, 3), 1.636364, 5),
    ((4, "High", 0, "High", "Low"), (4, 4.5, 4.5, 3, 3), 1.8, 5),
    ((10, "Low", 120, "Low", "High"), (0, 1.5, 1.5, 0, 0), 0.214286, 0),
    ((3, "High", 120, "High", "Low"), (5, 4.5, 4.5, 0, 3), 2.25, 4),
    ((4, "High", 5, "High", "Low"), (4, 4.5, 4.5, 2.75, 3), 1.8, 5),
]


@pytest.mark.parametrize("inputs,feats,strain,fired", PROFILE_CASES)
def test_profile_features_and_drivers(spark, inputs, feats, strain, fired):
    df = spark.createDataFrame([tuple(float(v) if isinstance(v, int) else v for v in inputs)],
                               "sleep_hours double, stress_level string, physical_activity_min double, "
                               "academic_workload string, social_interaction string")
    ex = profile_features_of()
    names = ["sleep_deficit", "stress_score", "workload_score", "activity_deficit", "social_deficit"]
    r = df.select(*[ex[n].alias(n) for n in names], ex["strain_index"].alias("si"),
                  F.size(risk_drivers()).alias("k")).first()
    assert tuple(round(r[n], 6) for n in names) == tuple(float(v) for v in feats)
    assert round(r["si"], 6) == strain and r["k"] == fired


def test_off_list_categories_use_defaults(spark):
    df = spark.createDataFrame([(7.0, " High", 30.0, "high", None)],
                               "sleep_hours double, stress_level string, physical_activity_min double, "
                               "academic_workload string, social_interaction string")
    ex = profile_features_of()
    r = df.select(ex["stress_mean"].alias("s"), ex["workload_mean"].alias("w"),
                  ex["social_mean"].alias("o")).first()
    assert (r["s"], r["w"], r["o"]) == (3.0, 3.0, 2.5)


def _naive_quotas(sizes, n_folds=3):
    totals, q = [0] * n_folds, {}
    for s in sorted(sizes, reverse=True):
        f = min(range(n_folds), key=lambda i: (totals[i], i))
        totals[f] += s
        q.setdefault(s, [0] * n_folds)[f] += 1
    return q


def test_greedy_fold_quotas_equal_item_by_item_rule():
    rnd = random.Random(11)
    for _ in range(200):
        sizes = [rnd.randrange(1, 12) for _ in range(rnd.randrange(1, 300))]
        counts = pd.Series(sizes).value_counts().to_dict()
        assert R.greedy_fold_quotas(counts) == _naive_quotas(sizes)


def test_group_split_exact_counts_and_stable(spark):
    ids = spark.createDataFrame([(f"u{i:05d}",) for i in range(97)], "student_id string")
    a = R.group_split(ids.coalesce(1)).toPandas()
    b = R.group_split(ids.repartition(7)).toPandas()
    counts = a["split"].value_counts().to_dict()
    assert counts == {"test": 20, "validation": 20, "train": 57}
    m = a.merge(b, on="student_id")
    assert (m["split_x"] == m["split_y"]).all()


def test_hash_rank_is_a_permutation(spark):
    df = spark.createDataFrame([(i % 3, f"k{i}") for i in range(300)], "g int, k string")
    r = R.hash_rank(df, ["k"], 5, group_cols=["g"]).toPandas()
    for _, part in r.groupby("g"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))


def test_background_sample_size_and_determinism(spark):
    df = spark.createDataFrame([(f"s{i % 50}", dt.date(2026, 1, 5) + dt.timedelta(weeks=i // 50))
                                for i in range(450)], "student_id string, week_start date")
    a = R.background_sample(df.repartition(3), ["student_id", "week_start"]).toPandas()
    b = R.background_sample(df.coalesce(1), ["student_id", "week_start"]).toPandas()
    assert len(a) == 200 and a.sort_values(["student_id", "week_start"]).equals(
        b.sort_values(["student_id", "week_start"]))


def test_platt_matches_plain_newton_fit(spark):
    rnd = np.random.default_rng(5)
    f = rnd.uniform(0, 1, 300).round(3)
    y = (rnd.uniform(0, 1, 300) < f).astype(int)
    rows = spark.createDataFrame([("m", "f", float(a), int(b)) for a, b in zip(f, y)],
                                 "model string, feature_set string, probability double, y_true int")
    (a, b, n), = M.fit_platt(rows).values()
    n1, n0 = y.sum(), (1 - y).sum()
    t = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    aa, bb = 0.0, math.log((n0 + 1) / (n1 + 1))
    for _ in range(50):
        q = 1 / (1 + np.exp(aa * f + bb))
        g = np.array([((t - q) * f).sum(), (t - q).sum()])
        h = q * (1 - q)
        H = np.array([[(h * f * f).sum(), (h * f).sum()], [(h * f).sum(), h.sum()]])
        da, db = np.linalg.solve(H, -g)
        aa, bb = aa + da, bb + db
    assert n == 300 and abs(a - aa) < 1e-6 and abs(b - bb) < 1e-6


def test_terms_without_weight_give_null_impacts_ranked_last(spark):
    from strainscope.operators import linear as L
    m = L.LinearModel("m", "s", -1.0, (
        L.LinearTerm(1, "a", None, 0.0, 0.0, 1.0),
        L.LinearTerm(2, "b", 2.0, 0.0, 0.0, 1.0),
        L.LinearTerm(3, "c", -3.0, None, 0.0, 1.0)))
    df = spark.createDataFrame([(1.0, 1.0, None)], "a double, b double, c double")
    vals = {n: F.col(n) for n in "abc"}
    r = df.select(L.log_odds(vals, m).alias("lo"),
                  L.sort_by_abs_impact(L.contribution_array(vals, m)).alias("s")).first()
    assert r["lo"] is None  # missing c without a fill value leaves the score undefined
    assert [e["position"] for e in r["s"]] == [2, 1, 3]
    assert r["s"][1]["impact"] is None


def test_ranking_metrics_on_concentrated_scores_match_brute_force(spark):
    rnd = np.random.default_rng(9)
    s = np.round(0.5 + rnd.uniform(0, 1e-4, 3000), 9)
    s[:50] = 0.5          # ties
    s[50:60] = 1.7        # out of the usual range
    y = (rnd.uniform(size=3000) < 0.3).astype(int)
    df = spark.createDataFrame([("m", float(a), int(b)) for a, b in zip(s, y)],
                               "g string, probability double, y_true int")
    r = M.ranking_metrics(df, group=["g"]).first()
    pos, neg = s[y == 1], s[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    ap = 0.0
    for t in np.unique(s)[::-1]:
        sel = s >= t
        ap += ((y[s == t] == 1).sum() / len(pos)) * (y[sel].sum() / sel.sum())
    assert abs(r["auc"] - auc) < 1e-12 and abs(r["ap"] - ap) < 1e-12
