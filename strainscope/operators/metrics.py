"""Quality figures of logged predictions: ROC AUC, average precision, F1, accuracy, Brier,
onsets and early detection, and Platt calibration.

Ranking metrics never sort a whole model's rows in one task: rows are first reduced
to (group, score) -> positive and negative counts (map-side combine), which are dealt out
by ranges of scores; the totals of the ranges below complete the running counts within one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainscope.session import reliable_checkpoint

GROUP = ["model", "feature_set", "split"]
MODEL = ["model", "feature_set"]
FAMILY_ORDER = ("LogReg", "RandomForest", "GradientBoosting", "SVM")


def deduplicated(pred: DataFrame) -> DataFrame:
    """Exact repeated log rows describe one prediction; collapse them."""
    return pred.distinct()


def scored(pred: DataFrame) -> DataFrame:
    """Deduplicated rows with both an observed label and a probability."""
    return deduplicated(pred).filter(F.col("y_true").isNotNull() & F.col("probability").isNotNull())


def running_counts(counts: DataFrame, group: list[str], score: str, names: list[str]) -> DataFrame:
    """``counts`` (one row per group and score) with, for each count in ``names``, its sum over the
    group's lower scores (``<name>_below``) and over the whole group (``<name>_all``). A null
    score is below all others.

    Counts are dealt out by ranges of scores and written once. A short table of the ranges' totals
    then tells each range what lies below it, so no task sees all scores of a group.
    """
    placed = reliable_checkpoint(counts.repartitionByRange(*group, score).withColumn("part", F.spark_partition_id()), "scores")
    own, lower = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*group, "part").agg(*[F.sum(n).alias(n) for n in names])
    ranges = sums.select(*group, "part", *[F.sum(n).over(own).alias(f"{n}_all") for n in names],
                         *[F.coalesce(F.sum(n).over(lower), F.lit(0)).alias(f"{n}_off") for n in names])
    before = Window.partitionBy(*group, "part").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.select("*", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_in") for n in names])
    return inside.join(ranges, [*group, "part"]).select(
        *group, score, *names, *[(F.col(f"{n}_off") + F.col(f"{n}_in")).alias(f"{n}_below") for n in names],
        *[f"{n}_all" for n in names])


def score_counts(rows: DataFrame, group: list[str], score: str = "probability",
                 label: str = "y_true") -> DataFrame:
    """Per (group, distinct score): pos, neg, pos_below / neg_below (strictly lower), and the group's
    totals P and N."""
    counts = (rows.groupBy(*group, score)
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    return running_counts(counts, group, score, ["pos", "neg"]).withColumnsRenamed({"pos_all": "P", "neg_all": "N"})


def ranking_metrics(rows: DataFrame, group: list[str] = GROUP, score: str = "probability",
                    label: str = "y_true") -> DataFrame:
    """Per group: auc (pairs with ties at half credit) and ap (step-wise sum)."""
    sc = score_counts(rows, group, score, label)
    tp_ge = F.col("P") - F.col("pos_below")
    n_ge = F.col("P") + F.col("N") - F.col("pos_below") - F.col("neg_below")
    return (sc.groupBy(*group)
            .agg(F.first("P").alias("P"), F.first("N").alias("N"),
                 F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("auc_num"),
                 F.sum(F.when(F.col("pos") > 0, F.col("pos") * tp_ge / n_ge)).alias("ap_num"))
            .select(*group,
                    F.when((F.col("P") > 0) & (F.col("N") > 0),
                           F.col("auc_num") / (F.col("P") * F.col("N"))).alias("auc"),
                    F.when(F.col("P") > 0, F.col("ap_num") / F.col("P")).alias("ap")))


def classification_metrics(rows: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Per group: rows, positives, f1 (0 when undefined), accuracy and Brier score."""
    y, p, s = F.col("y_true"), F.col("y_pred"), F.col("probability")
    g = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("positives"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if(p == y).alias("correct"),
        F.avg((s - y) * (s - y)).alias("brier"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return g.select(*group, "rows", "positives",
                    F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)).alias("f1"),
                    (F.col("correct") / F.col("rows")).alias("accuracy"), "brier")


def evaluate(pred: DataFrame) -> DataFrame:
    """Rows, positives, AUC, AP, F1, accuracy and Brier per model and split."""
    rows = scored(pred)
    cm = classification_metrics(rows)
    rm = ranking_metrics(rows)
    return (cm.join(rm, GROUP)
            .select(*GROUP, "rows", "positives", "auc", "ap", "f1", "accuracy", "brier"))


def family_rank(col: str = "model"):
    """Position of a model family in the fixed tie-break order (unknown families last)."""
    order = F.array(*[F.lit(f) for f in FAMILY_ORDER])
    pos = F.array_position(order, F.col(col))
    return F.when(pos == 0, F.lit(len(FAMILY_ORDER) + 1)).otherwise(pos)


def onsets(pred: DataFrame) -> DataFrame:
    """Per model and student in week order: prev_y (0 for the first row) and onset flag."""
    w = Window.partitionBy(*MODEL, "student_id").orderBy("week_start")
    return (scored(pred)
            .withColumn("prev_y", F.lag("y_true", 1, 0).over(w))
            .withColumn("onset", ((F.col("y_true") == 1) & (F.col("prev_y") == 0)).cast("int"))
            .withColumn("flagged_before", F.max("y_pred").over(w.rowsBetween(-3, -1))))


def threshold_table(pred: DataFrame) -> DataFrame:
    """Per model, split and distinct probability: what alerts from that probability up would cost and
    catch. An onset is caught if one of the student's three rows before it raises an alert."""
    w = Window.partitionBy(*MODEL, "student_id").orderBy("week_start").rowsBetween(-3, -1)
    rows = onsets(pred).withColumn("warned", F.max("probability").over(w))
    # an onset counts at the highest probability that came before it, or at null
    places = F.array(F.struct("probability", (F.col("y_true") == 1).cast("int").alias("pos"), F.lit(1).alias("row"), F.lit(0).alias("onset")),
                     F.struct(F.col("warned").alias("probability"), F.lit(0).alias("pos"), F.lit(0).alias("row"), "onset"))
    counts = (rows.select(*GROUP, F.inline(places)).where("row + onset > 0").groupBy(*GROUP, "probability")
              .agg(*[F.sum(n).alias(n) for n in ("pos", "row", "onset")]))
    up = {n: F.col(f"{n}_all") - F.col(f"{n}_below") for n in ("pos", "row", "onset")}
    return (running_counts(counts, GROUP, "probability", list(up)).where("row > 0")
            .select(*GROUP, F.col("probability").alias("threshold"), up["row"].alias("alerts"), (up["pos"] / up["row"]).alias("precision"),
                    F.try_divide(up["pos"], F.col("pos_all")).alias("recall"), F.col("onset_all").alias("onsets"),
                    up["onset"].alias("caught"), F.try_divide(up["onset"], F.col("onset_all")).alias("detection_rate")))


def early_detection(pred: DataFrame) -> DataFrame:
    """Onsets, caught onsets and their rate per model and split."""
    o = onsets(pred).filter(F.col("onset") == 1)
    caught = F.coalesce(F.col("flagged_before"), F.lit(0)) == 1
    base = scored(pred).select(*GROUP).distinct()
    agg = o.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("onsets"),
                                F.count_if(caught).alias("caught"))
    return (base.join(agg, GROUP, "left")
            .select(*GROUP, F.coalesce("onsets", F.lit(0)).alias("onsets"),
                    F.coalesce("caught", F.lit(0)).alias("caught"))
            .withColumn("rate", F.try_divide(F.col("caught").cast("double"), F.col("onsets"))))


def risk_band(p) -> dict:
    """App band and colour, plus the three-level diagnostic band."""
    p = F.col(p) if isinstance(p, str) else p
    return {
        "risk_band": F.when(p < 0.40, "Low").when(p < 0.70, "Moderate").when(p.isNotNull(), "High"),
        "risk_color": F.when(p < 0.40, "#2ecc71").when(p < 0.70, "#f39c12").when(p.isNotNull(), "#e74c3c"),
        "diagnostic_band": F.when(p < 0.33, "LOW").when(p > 0.66, "HIGH").when(p.isNotNull(), "MEDIUM"),
    }


# ---------------------------------------------------------------- Platt scaling

def _softplus(u):
    return F.log1p(F.exp(-F.abs(u))) + F.greatest(u, F.lit(0.0))


def fit_platt(rows: DataFrame, group: list[str] = MODEL, score: str = "probability",
              label: str = "y_true", max_iter: int = 100, tol: float = 1e-10) -> dict:
    """Fit q = 1 / (1 + exp(a f + b)) per group by Newton's method on Platt's targets.

    Rows are reduced to (group, score) counts once; each iteration is one grouped
    aggregation of the loss, gradient and Hessian, so only two numbers per group
    travel to the driver. Returns {group tuple: (a, b, n_rows)} for groups with both
    classes.
    """
    counts = (rows.groupBy(*group, score)
              .agg(F.count_if(F.col(label) == 1).alias("pos"),
                   F.count_if(F.col(label) == 0).alias("neg"))
              .persist())
    try:
        totals = {tuple(r[g] for g in group): (r["n1"], r["n0"])
                  for r in counts.groupBy(*group).agg(F.sum("pos").alias("n1"),
                                                       F.sum("neg").alias("n0")).collect()}
        params = {}
        for k, (n1, n0) in totals.items():
            if n1 > 0 and n0 > 0:
                params[k] = [0.0, math.log((n0 + 1.0) / (n1 + 1.0))]
        if not params:
            return {}
        state = {k: {"step": 1.0, "loss": None, "prev": None, "done": False} for k in params}
        keycol = F.concat_ws("\u0001", *[F.col(g).cast("string") for g in group])
        for _ in range(max_iter):
            active = [k for k in params if not state[k]["done"]]
            if not active:
                break
            amap = F.create_map(*[x for k in active for x in (F.lit("\u0001".join(map(str, k))),
                                                              F.lit(params[k][0]))])
            bmap = F.create_map(*[x for k in active for x in (F.lit("\u0001".join(map(str, k))),
                                                              F.lit(params[k][1]))])
            tpos = {k: (totals[k][0] + 1.0) / (totals[k][0] + 2.0) for k in active}
            tneg = {k: 1.0 / (totals[k][1] + 2.0) for k in active}
            tpmap = F.create_map(*[x for k in active for x in (F.lit("\u0001".join(map(str, k))), F.lit(tpos[k]))])
            tnmap = F.create_map(*[x for k in active for x in (F.lit("\u0001".join(map(str, k))), F.lit(tneg[k]))])
            d = counts.withColumn("_k", keycol).filter(F.col("_k").isin(
                ["\u0001".join(map(str, k)) for k in active]))
            a, b = F.element_at(amap, F.col("_k")), F.element_at(bmap, F.col("_k"))
            tp, tn = F.element_at(tpmap, F.col("_k")), F.element_at(tnmap, F.col("_k"))
            f = F.col(score)
            u = a * f + b
            q = 1.0 / (1.0 + F.exp(u))
            sp = _softplus(u)
            pos, neg = F.col("pos"), F.col("neg")
            # loss = sum w * (softplus(u) - (1 - t) u); dL/du = t - q; d2L/du2 = q (1 - q)
            loss = pos * (sp - (1 - tp) * u) + neg * (sp - (1 - tn) * u)
            g = pos * (tp - q) + neg * (tn - q)
            h = (pos + neg) * q * (1 - q)
            agg = (d.groupBy("_k").agg(F.sum(loss).alias("L"), F.sum(g * f).alias("ga"),
                                       F.sum(g).alias("gb"), F.sum(h * f * f).alias("haa"),
                                       F.sum(h * f).alias("hab"), F.sum(h).alias("hbb"))
                   .collect())
            byk = {r["_k"]: r for r in agg}
            for k in active:
                r = byk["\u0001".join(map(str, k))]
                st = state[k]
                if st["loss"] is not None and r["L"] > st["loss"] + 1e-12 * abs(st["loss"]):
                    # overshoot: go back and take half the previous step
                    st["step"] /= 2.0
                    pa, pb, da, db = st["prev"]
                    params[k] = [pa + st["step"] * da, pb + st["step"] * db]
                    if st["step"] < 1e-10:
                        params[k] = [pa, pb]
                        st["done"] = True
                    continue
                ga, gb = r["ga"], r["gb"]
                haa, hab, hbb = r["haa"] + 1e-12, r["hab"], r["hbb"] + 1e-12
                det = haa * hbb - hab * hab
                if abs(ga) < tol and abs(gb) < tol or det <= 0:
                    st["done"] = True
                    continue
                da = -(hbb * ga - hab * gb) / det
                db = -(-hab * ga + haa * gb) / det
                st["loss"] = r["L"]
                st["prev"] = (params[k][0], params[k][1], da, db)
                st["step"] = 1.0
                params[k] = [params[k][0] + da, params[k][1] + db]
                if abs(da) < 1e-12 and abs(db) < 1e-12:
                    st["done"] = True
        return {k: (params[k][0], params[k][1], totals[k][0] + totals[k][1]) for k in params}
    finally:
        counts.unpersist()


def apply_platt(rows: DataFrame, fits: dict, group: list[str] = MODEL,
                score: str = "probability") -> DataFrame:
    """calibrated = 1 / (1 + exp(a f + b)) for rows of fitted groups (others dropped)."""
    if not fits:
        return rows.withColumn("calibrated", F.lit(None).cast("double")).limit(0)
    cond_a = cond_b = None
    match = F.lit(False)
    for k, (a, b, _) in fits.items():
        m = F.lit(True)
        for g, v in zip(group, k):
            m = m & (F.col(g) == F.lit(v))
        match = match | m
        cond_a = (F.when(m, F.lit(a)) if cond_a is None else cond_a.when(m, F.lit(a)))
        cond_b = (F.when(m, F.lit(b)) if cond_b is None else cond_b.when(m, F.lit(b)))
    return (rows.filter(match)
            .withColumn("calibrated", 1.0 / (1.0 + F.exp(cond_a * F.col(score) + cond_b))))
