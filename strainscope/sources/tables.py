"""Table access: the raw answer tables, profiles, prediction logs and saved model parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STRESS = "stress_responses"
ACTIVITY = "activity_responses"
SLEEP = "sleep_responses"
PROFILES = "profiles"
PREDICTIONS = "predictions"
MODEL_FEATURES = "model_features"

# Raw answers keep every JSON value as a string; the column literally named
# `null` is a stray key present in the source records.
STRESS_SCHEMA = T.StructType([
    T.StructField("resp_time", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("null", T.StringType()),
])
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("resp_time", T.StringType()),
    T.StructField("Social2", T.StringType()),
    T.StructField("working", T.StringType()),
    T.StructField("other_working", T.StringType()),
    T.StructField("relaxing", T.StringType()),
    T.StructField("other_relaxing", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("null", T.StringType()),
])
SLEEP_SCHEMA = T.StructType([
    T.StructField("resp_time", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("rate", T.StringType()),
    T.StructField("social", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("null", T.StringType()),
])
MODALITY_SCHEMAS = {"Stress": STRESS_SCHEMA, "Activity": ACTIVITY_SCHEMA, "Sleep": SLEEP_SCHEMA}
MODALITY_TABLES = {"Stress": STRESS, "Activity": ACTIVITY, "Sleep": SLEEP}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def raw_answers(spark: SparkSession, base: str, modality: str) -> DataFrame:
    """Raw answers of one modality with every schema column present (absent keys -> NULL)."""
    df = read_table(spark, base, MODALITY_TABLES[modality])
    cols = ["source_file"] + [f.name for f in MODALITY_SCHEMAS[modality].fields]
    from pyspark.sql import functions as F
    return df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in cols])
