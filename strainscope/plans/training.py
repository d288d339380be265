"""Training jobs: labelled panel -> splits and folds -> imputed, scaled, balanced
matrices -> model fits, grid search, calibration and the monotone demo model.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strainscope.operators import linear as L
from strainscope.operators import prepare as R
from strainscope.operators.metrics import classification_metrics, fit_platt, ranking_metrics
from strainscope.operators.models import FAMILIES, GRIDS, fit_bounded_logistic
from strainscope.operators.search import as_matrix, candidate_scores, fit_models, state_of
from strainscope.operators.smote import smote as oversample
from strainscope.operators.weekly import DEMO_FEATURES
from strainscope.plans import features
from strainscope.session import new_scratch_path, reliable_checkpoint
from strainscope.sources import artifacts, trained
from strainscope.sources.tables import MODEL_FEATURES, read_table
from strainscope.sources.trained import Preparation, TrainedModel

KEYS = ["student_id", "week_start"]
IMPUTE_COLUMNS = ["stress_mean", "stress_std", "stress_z_mean", "stress_z_std"]


def model_feature_names(spark: SparkSession, base: str, model: str = "demo_monotone",
                        feature_set: str = "monotone") -> list[str]:
    """A saved model's feature names in model order."""
    return L.load_model(read_table(spark, base, MODEL_FEATURES), model, feature_set).features


def _labelled(spark, base, names: list[str] | None = None) -> DataFrame:
    """Labelled panel; temporal columns are computed only when a wanted name needs them."""
    from strainscope.operators.weekly import PANEL_COLUMNS
    need_temporal = names is None or any(n not in PANEL_COLUMNS for n in names)
    return features.labelled_panel(spark, base, with_temporal=need_temporal)[0]


def feature_matrix(labelled: DataFrame, names: list[str]) -> DataFrame:
    """student_id, week, week_start, burnout_risk and the named features as one array."""
    present = [n for n in names if n in labelled.columns]
    arr = F.array(*[F.col(n).cast("double") for n in present])
    return labelled.select("student_id", "week", "week_start", "burnout_risk", arr.alias("features"))


def feature_sets(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows with the demo model's features as one array, in model order."""
    names = model_feature_names(spark, base)
    return feature_matrix(_labelled(spark, base, names), names)


def prepare_matrix(df: DataFrame, names: list[str], fit_rows: DataFrame | None = None,
                   keep: list[str] | None = None):
    """Impute with means and standardise with population spreads fitted on ``fit_rows``
    (default: all rows); returns (frame with a ``features`` array, used names, params)."""
    keep = keep if keep is not None else ["student_id", "week_start", "burnout_risk"]
    fit_rows = fit_rows if fit_rows is not None else df
    means, scaler = R.fit_preparation(fit_rows, names)
    used = [n for n in names if means.get(n) is not None]
    imputed, _ = R.mean_impute(df, used, means, keep=keep)
    scaled, _ = R.standard_scale(imputed, used, scaler, keep=keep)
    out = scaled.select(*keep, F.array(*[F.col(n) for n in used]).alias("features"))
    return out, used, {"means": means, "scaler": scaler}


def smote(spark: SparkSession, base: str, seed: int = R.DEFAULT_SEED) -> DataFrame:
    """Demo-model training matrix (imputed, standardised) balanced with synthetic rows."""
    names = model_feature_names(spark, base)
    labelled = _labelled(spark, base, names)
    matrix, _, _ = prepare_matrix(labelled, names)
    return oversample(matrix, ["student_id", "week_start"], seed=seed)


def group_split(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled student assigned to train, validation or test, with exact counts."""
    return R.group_split(features.burnout_label(spark, base))


def group_kfold(spark: SparkSession, base: str) -> DataFrame:
    """Training students assigned to three folds balanced by labelled rows."""
    labelled = features.burnout_label(spark, base)
    split = R.group_split(labelled)
    return R.group_kfold(labelled, split)


def mean_impute(spark: SparkSession, base: str) -> DataFrame:
    """Weekly stress statistics with missing values replaced by column means."""
    ws = features.weekly_stress(spark, base)
    out, _ = R.mean_impute(ws, IMPUTE_COLUMNS, keep=KEYS)
    return out


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Imputed weekly stress statistics standardised with population spreads."""
    imputed = mean_impute(spark, base)
    cols = [c for c in IMPUTE_COLUMNS if c in imputed.columns]
    out, _ = R.standard_scale(imputed, cols, keep=KEYS)
    return out


def background_sample(spark: SparkSession, base: str, n: int = 200, seed: int = R.DEFAULT_SEED) -> DataFrame:
    """The capped, seeded sample of panel rows that explanations are measured against."""
    panel = features.weekly_panel(spark, base).select(*KEYS, *DEMO_FEATURES)
    return R.background_sample(panel, KEYS, n, seed)


# ---------------------------------------------------------------- DuckDB checks

MEAN_IMPUTE_SQL = f"""
SELECT student_id, week_start,
       {", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in IMPUTE_COLUMNS)}
FROM ({features.WEEKLY_STRESS_SQL}) w
"""

STANDARD_SCALE_SQL = f"""
SELECT student_id, week_start,
       {", ".join(f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1) AS {c}"
                  for c in IMPUTE_COLUMNS)}
FROM ({MEAN_IMPUTE_SQL}) m
"""

FEATURE_SETS_SQL = f"""
SELECT p.student_id, p.week, p.week_start, l.burnout_risk,
       [{", ".join(f"p.{c}" for c in DEMO_FEATURES)}] AS features
FROM ({features.WEEKLY_PANEL_SQL}) p JOIN ({features.BURNOUT_LABEL_SQL}) l USING (student_id, week_start)
"""


# ---------------------------------------------------------------- model fitting

FEATURE_SETS = {"baseline": ("LogReg", "baseline"), "multimodal": ("LogReg", "multimodal")}
DEMO_LOWER_BOUNDS = (0.1, 0.1, 0.1, 0.1, 0.3)
BACKGROUND_ROWS = 200
# matrices prepared at the same time; each is a chain of small jobs
PREPARED_TOGETHER = 8


def feature_set_names(spark: SparkSession, base: str, feature_set: str) -> list[str]:
    """Feature names of the baseline or multimodal set, in model order."""
    return model_feature_names(spark, base, *FEATURE_SETS[feature_set])


def labelled_with_splits(spark: SparkSession, base: str, seed: int = R.DEFAULT_SEED, feature_sets=tuple(FEATURE_SETS)) -> DataFrame:
    """Labelled rows with the features of the given sets and each student's split, materialised once."""
    names = list(dict.fromkeys(n for fs in feature_sets for n in feature_set_names(spark, base, fs)))
    labelled = features.labelled_panel(spark, base, names=names)[0]
    split = R.group_split(labelled, seed=seed)
    return reliable_checkpoint(labelled.join(split, "student_id"))


def learning_matrix(rows: DataFrame, names: list[str], name: str, seed: int = R.DEFAULT_SEED) -> tuple[DataFrame, Preparation]:
    """Rows of a written panel as a matrix; ``held`` names the held-out part of a row, or is null.

    Imputation, scaling and SMOTE are fitted on rows that aren't held, and no synthetic row is held. Only
    the synthetic rows are written: the others are the panel's own, filled and scaled as they are read.
    """
    matrix, _, prep = prepare_matrix(rows, names, rows.where("held is null"), [*KEYS, "burnout_risk", "held"])
    train = oversample(matrix.where("held is null").drop("held"), KEYS, seed=seed)
    scale = [prep["scaler"].get(n, (0.0, 1.0)) for n in names]
    preparation = Preparation(names, [prep["means"][n] for n in names], [c for c, _ in scale], [s for _, s in scale])
    return as_matrix(train, name).unionByName(as_matrix(matrix.where("held is not null"), name)), preparation


def in_parallel(work, items: list) -> list:
    with ThreadPoolExecutor(max_workers=PREPARED_TOGETHER) as pool:
        return list(pool.map(work, items))


FIT_SCHEMA = ("feature_set string, model string, params string, train_rows long, synthetic_rows long, "
              "validation_auc double, test_auc double")


def fit_family(spark: SparkSession, base: str, family: str, feature_set: str = "multimodal",
               grid: list[dict] | None = None) -> DataFrame:
    """Fit every candidate of a family on the training students; report held-out AUCs, which are
    null where a split or the training students hold one class only."""
    grid = grid or GRIDS[family]
    panel = labelled_with_splits(spark, base, feature_sets=(feature_set,))
    held = F.when(F.col("split") != "train", F.col("split"))
    matrix, _ = learning_matrix(panel.withColumn("held", held), feature_set_names(spark, base, feature_set), feature_set)
    n, synthetic = matrix.where("held is null").agg(F.count(F.lit(1)), F.coalesce(F.sum("synthetic"), F.lit(0))).first()
    scores = reliable_checkpoint(candidate_scores(matrix, {family: grid}), "scores")
    auc = {(r["params"], r["held"]): r["auc"] for r in ranking_metrics(scores, ["params", "held"]).collect()}
    return spark.createDataFrame(
        [(feature_set, family, key, n, synthetic, auc.get((key, "validation")), auc.get((key, "test")))
         for key in (json.dumps(p, sort_keys=True) for p in grid)], FIT_SCHEMA)


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """L2 logistic regression over its C grid on balanced training students."""
    return fit_family(spark, base, "LogReg")


def fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Random forests over their grid on balanced training students."""
    return fit_family(spark, base, "RandomForest")


def fit_gradient_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted trees over their grid on balanced training students."""
    return fit_family(spark, base, "GradientBoosting")


def fit_rbf_svm(spark: SparkSession, base: str) -> DataFrame:
    """Approximate RBF-kernel SVMs over their C grid on balanced training students."""
    return fit_family(spark, base, "SVM")


# ---------------------------------------------------------------- grid search

GRID_COLUMNS = ["feature_set", "model", "params", "cv_auc", "validation_auc", "test_auc", "winner"]
SEARCH_SCHEMA = ("feature_set string, model string, params string, cv_auc double, validation_auc double, test_auc double, "
                 "winner int, test_ap double, test_f1 double, platt_a double, platt_b double, calibrated_test_brier double, "
                 "artifact string")


def fit_and_save(spark: SparkSession, panel: DataFrame, matrices: dict[str, tuple[DataFrame, Preparation]],
                 wanted: list[tuple[str, str, dict]], root: str) -> tuple[dict[tuple[str, str], tuple], DataFrame]:
    """Fit (feature set, family, params) each on the training students, calibrate it on the validation
    students and save it with its background. Returns folder and sigmoid by feature set and family,
    and the scores of validation and test students before and after calibration."""
    fitted = reliable_checkpoint(fit_models(reduce(DataFrame.unionByName, [m for m, _ in matrices.values()]), wanted), "fitted")
    held = reliable_checkpoint(panel.where("split <> 'train'"), "held")

    def finish(item):
        fs, family, params = item
        preparation, path = matrices[fs][1], f"{root}/{fs}/{family}"
        state = fitted.where((F.col("matrix") == fs) & (F.col("family") == family))
        background = R.background_sample(panel.where("split = 'train'").select(*KEYS, *preparation.names), KEYS, BACKGROUND_ROWS)
        model = TrainedModel(family, params, preparation, None, state_of(state), np.zeros((0, 0)))
        scores = reliable_checkpoint(
            model.score(held.withColumn("y_true", F.col("burnout_risk")), [*KEYS, "split", "y_true"])
            .select(F.lit(fs).alias("feature_set"), F.lit(family).alias("model"), "split", "y_true",
                    F.col("raw_probability").alias("probability")), "scores")
        sigmoids = fit_platt(scores.where("split = 'validation'"))
        a, b = next(iter(sigmoids.values()))[:2] if sigmoids else (None, None)
        trained.save(spark, path, family, params, preparation, (a, b) if sigmoids else None, state, background)
        calibrated = 1 / (1 + F.exp(a * F.col("probability") + b)) if sigmoids else F.col("probability")
        return (fs, family), (path, a, b), scores.withColumn("calibrated", calibrated)

    done = in_parallel(finish, wanted)
    return {key: saved for key, saved, _ in done}, reduce(DataFrame.unionByName, [scores for _, _, scores in done])


def run_grid_search(spark: SparkSession, base: str, grids: dict | None = None, feature_sets=("baseline", "multimodal"),
                    n_folds: int = 3, seed: int = R.DEFAULT_SEED, save_root: str | None = None) -> DataFrame:
    """Grouped k-fold search per feature set and family. The best candidate (mean fold AUC) is refitted
    on all training students, scored on validation and test students, calibrated and saved.

    The folds of all feature sets are prepared side by side and written once; then all candidates
    learn in one job, and all refits in another.
    """
    grids = grids or GRIDS
    panel = labelled_with_splits(spark, base, seed, feature_sets)
    folds = R.group_kfold(panel, panel.select("student_id", "split").distinct(), n_folds=n_folds, seed=seed)
    train = reliable_checkpoint(panel.where("split = 'train'").join(folds.select("student_id", "fold"), "student_id"))
    names = {fs: feature_set_names(spark, base, fs) for fs in feature_sets}

    def prepare(item):
        fs, fold = item
        rows = train.withColumn("held", F.when(F.col("fold") == fold, F.lit("fold")) if fold is not None else F.lit(None).cast("string"))
        return learning_matrix(rows, names[fs], fs if fold is None else f"{fs}/{fold}", seed)

    items = [(fs, fold) for fs in feature_sets for fold in (*range(n_folds), None)]
    prepared = dict(zip(items, in_parallel(prepare, items)))
    scores = reliable_checkpoint(candidate_scores(
        reduce(DataFrame.unionByName, [m for (_, fold), (m, _) in prepared.items() if fold is not None]), grids), "scores")
    aucs: dict[tuple, list[float]] = {}
    for r in ranking_metrics(scores, ["matrix", "family", "params"]).where("auc is not null").collect():
        aucs.setdefault((r["matrix"].rsplit("/", 1)[0], r["family"], r["params"]), []).append(r["auc"])
    best = {}
    for fs in feature_sets:
        for family in (f for f in FAMILIES if f in grids):
            mean = lambda p: float(np.mean(aucs.get((fs, family, json.dumps(p, sort_keys=True)), [-1.0])))
            best[fs, family] = max(grids[family], key=mean), max(map(mean, grids[family]))
    root = save_root or new_scratch_path(spark, "models")
    saved, held = fit_and_save(spark, panel, {fs: prepared[fs, None] for fs in feature_sets},
                               [(fs, family, params) for (fs, family), (params, _) in best.items()], root)
    group = ["feature_set", "model", "split"]
    scored = held.withColumn("y_pred", (F.col("probability") >= 0.5).cast("int"))
    brier = held.groupBy(*group).agg(F.avg((F.col("calibrated") - F.col("y_true")) ** 2).alias("calibrated_brier"))
    found = {tuple(r[c] for c in group): r for r in ranking_metrics(scored, group)
             .join(classification_metrics(scored, group), group).join(brier, group).collect()}
    # a split without any student has no figures
    figure = lambda key, split, name: found[*key, split][name] if (*key, split) in found else None
    ranks = {key: figure(key, "validation", "auc") or -1.0 for key in best}
    winners = {max((key for key in best if key[0] == fs), key=ranks.get) for fs in feature_sets}
    return spark.createDataFrame([
        (*key, json.dumps(params, sort_keys=True), cv if cv >= 0 else None, figure(key, "validation", "auc"),
         figure(key, "test", "auc"), int(key in winners), figure(key, "test", "ap"), figure(key, "test", "f1"),
         saved[key][1], saved[key][2], figure(key, "test", "calibrated_brier"), saved[key][0])
        for key, (params, cv) in best.items()], SEARCH_SCHEMA)


def grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Full search over the four families' grids on both feature sets."""
    return run_grid_search(spark, base).select(*GRID_COLUMNS)


# ---------------------------------------------------------------- monotone demo model

MONOTONE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("feature_set", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("weight", T.DoubleType()), T.StructField("intercept", T.DoubleType()),
    T.StructField("fill_value", T.DoubleType()), T.StructField("center", T.DoubleType()),
    T.StructField("spread", T.DoubleType()), T.StructField("lower_bound", T.DoubleType()),
])


def fit_monotone(spark: SparkSession, base: str, seed: int = R.DEFAULT_SEED,
                 lower_bounds=DEMO_LOWER_BOUNDS, reg: float = 0.01) -> DataFrame:
    """Five-feature demo model on all labelled rows (impute, scale, SMOTE, bounded L2
    logistic regression). Returned in the saved-model parameter layout, so it scores with
    the same expressions as a loaded model."""
    names = list(DEMO_FEATURES)
    labelled = _labelled(spark, base, names)
    matrix, used, prep = prepare_matrix(labelled, names)
    balanced = oversample(matrix, ["student_id", "week_start"], seed=seed)
    fm = fit_bounded_logistic(balanced, [lower_bounds[names.index(n)] for n in used], reg)
    w = fm.coefficients.toArray()
    b0 = float(fm.intercept)
    rows = []
    for i, n in enumerate(used):
        mean, spread = prep["scaler"][n]
        rows.append(("demo_monotone", "monotone", i + 1, n, float(w[i]), b0,
                     float(prep["means"][n]), float(mean), float(spread),
                     float(lower_bounds[names.index(n)])))
    return spark.createDataFrame(rows, MONOTONE_SCHEMA)


def fit_monotone_logistic(spark: SparkSession, base: str) -> DataFrame:
    """The five-feature demo model with lower weight bounds, fitted on all labelled rows."""
    return fit_monotone(spark, base)


# ---------------------------------------------------------------- whole training job

def train_burnout_models(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Answers -> labelled panel -> grid search on both feature sets, with calibrated and saved models
    of every family -> monotone demo model.

    Returns and saves the training report: one row per feature set and family, with the folder of
    each model, and one for the demo model.
    """
    out = out_root or new_scratch_path(spark, "burnout-models")
    results = run_grid_search(spark, base, save_root=f"{out}/models").withColumn("kind", F.lit("family"))
    demo = fit_monotone(spark, base)
    artifacts.save_model(demo.drop("lower_bound"), f"{out}/demo_monotone", family="LogReg")
    (results.where("winner = 1").select("feature_set", "model", "validation_auc", "test_auc")
     .coalesce(1).write.mode("overwrite").json(f"{out}/models/summary"))
    weights = {r["feature"]: r["weight"] for r in demo.collect()}
    demo_row = spark.createDataFrame([("demo", "monotone", "demo_monotone", json.dumps(weights, sort_keys=True), f"{out}/demo_monotone")],
                                     "kind string, feature_set string, model string, params string, artifact string")
    report = results.unionByName(demo_row, allowMissingColumns=True)
    report.coalesce(1).write.mode("overwrite").json(f"{out}/report")
    return report.select("kind", *results.drop("kind").columns)
