"""Model artifacts: a saved model is a folder holding its parameter table (one row per
feature, in model order) and a one-row metadata record (name, family, feature set,
ordered feature names). Both are written with Spark's writers, so the store works on any
shared file system the cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

PARAMS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("fill_value", T.DoubleType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
])
META_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
])


def save_model(params: DataFrame, path: str, family: str | None = None) -> None:
    """Write a model's parameter rows and metadata under ``path`` (overwrite). Without a
    ``family``, the model is named after it."""
    params = params.select(*[F.col(f.name).cast(f.dataType) for f in PARAMS_SCHEMA.fields])
    meta = (params.groupBy("model", "feature_set")
            .agg(F.sort_array(F.collect_list(F.struct("position", "feature"))).alias("p"))
            .select("model", F.coalesce(F.lit(family), "model").alias("family"), "feature_set",
                    F.transform("p", lambda s: s["feature"]).alias("feature_names")))
    params.orderBy("position").write.mode("overwrite").parquet(f"{path}/params")
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The metadata record of a saved model; no row when nothing is saved there."""
    try:
        return spark.read.schema(META_SCHEMA).json(f"{path}/metadata")
    except AnalysisException:
        return spark.createDataFrame([], META_SCHEMA)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Parameter rows of a saved model; no rows (not an error) when nothing is saved there."""
    try:
        params = spark.read.schema(PARAMS_SCHEMA).parquet(f"{path}/params")
    except AnalysisException:
        return spark.createDataFrame([], PARAMS_SCHEMA)
    # keep only the parameters of the model the metadata names
    return params.join(read_metadata(spark, path).select("model", "feature_set"), ["model", "feature_set"], "left_semi")
