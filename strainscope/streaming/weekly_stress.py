"""Weekly stress statistics kept current while answer files keep arriving.

Source: a folder into which raw stress answer files (all-string records with their
``source_file``) keep landing. The query cleans them, groups by student-week and keeps
count, mean, sample standard deviation and maximum in the state store. There is no
watermark: an answer for an old week is never dropped, it updates its own week.

Sink: each micro-batch's updated rows are written to ``<table>/batch_id=<n>``
(overwriting that folder, so a replayed batch rewrites the same files). The table's
current content is, per key, the row of the highest batch id. Offsets and state live in
the checkpoint folder, so a restart neither loses nor double-counts records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strainscope.functions.parsing import iso_week, week_start
from strainscope.operators.clean import clean_stress
from strainscope.session import ensure_utc

SOURCE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("resp_time", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("null", T.StringType()),
])
KEYS = ["student_id", "week_start"]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OUTPUT = ["student_id", "week_start", "week", "stress_mean", "stress_std", "stress_max", "stress_count"]


def weekly_stress_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregation of clean, timed stress answers per student-week."""
    c = clean_stress(stream).filter(F.col("timestamp").isNotNull())
    return (c.withColumn("week_start", week_start("timestamp"))
            .groupBy("student_id", "week_start")
            .agg(F.avg("stress_level").alias("stress_mean"),
                 F.stddev_samp("stress_level").alias("stress_std"),
                 F.max("stress_level").alias("stress_max"),
                 F.count("stress_level").cast("double").alias("stress_count"))
            .withColumn("week", iso_week("week_start")))


def _writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*OUTPUT)
         .write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))
    return write


def start(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
          source_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the query; ``available_now`` processes what has arrived and stops."""
    ensure_utc(spark)
    # state grows with the number of student-weeks (no watermark): keep it in RocksDB
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = (spark.readStream.schema(SOURCE_SCHEMA).format(source_format)
              .option("maxFilesPerTrigger", 64).load(source_dir))
    w = (weekly_stress_stream(stream).writeStream
         .outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_writer(table_path)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current table: per student-week the row written by the latest micro-batch."""
    df = spark.read.parquet(table_path)
    latest = (df.groupBy(*KEYS)
              .agg(F.max_by(F.struct(*[c for c in OUTPUT if c not in KEYS]), F.col("batch_id")).alias("r")))
    return latest.select(*KEYS, "r.*").select(*OUTPUT)
