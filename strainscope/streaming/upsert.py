"""Incremental maintenance of the stored weekly stress table (with causal z statistics).

A late answer changes the z-scores of every later answer of its student, so a merge
recomputes *whole students*, and only the students the increment touches:

* every increment's clean answers are appended to an answer history partitioned by
  ``increment`` and ``bucket`` (a hash of the student id), so the recompute reads only
  the buckets of the touched students, and only committed increments;
* the touched students' weekly rows are rebuilt from their full history with the same
  scalable z-score operator as the batch job; other students' rows are copied as they
  were;
* the table is stored in the same student-hash buckets; a merge writes new versions of
  the touched buckets only, and then a commit record naming every bucket's current
  folder and the increment merged with it. Readers follow the newest complete commit, so a
  merge that fails half-way leaves the table as it was, a restart resumes after the last
  committed increment, and re-merging a committed increment is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strainscope.operators.clean import clean_stress
from strainscope.operators.weekly import stat_columns, weekly_stress

HISTORY_BUCKETS = 64
# stands before increment ids in folder names, so they are never read back as numbers
PREFIX = "i"
KEYS = ["student_id", "week_start"]
TABLE_COLUMNS = ["student_id", "week_start", "week", *stat_columns("stress")]
COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("increment", T.StringType()),
    T.StructField("buckets", T.ArrayType(T.StructType([
        T.StructField("bucket", T.IntegerType()), T.StructField("path", T.StringType())]))),
])


class WeeklyStressStore:
    """Weekly stress table under ``root`` that always equals a rebuild over all merged answers."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = HISTORY_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    # -- commits -------------------------------------------------------------------
    def _commits(self) -> DataFrame:
        """All commit records, one per merged increment."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _head(self):
        """The newest commit, or None; older ones stay on the executors."""
        return self._commits().orderBy(F.desc("version")).first()

    def merged_increments(self) -> set[str]:
        """Ids of all merged increments; merges themselves never gather them."""
        return {r["increment"] for r in self._commits().select("increment").collect()}

    @staticmethod
    def _bucket_map(head) -> dict[int, str]:
        return {e["bucket"]: e["path"] for e in head["buckets"]} if head and head["buckets"] else {}

    def _bucket_paths(self, head, buckets=None) -> list[str]:
        return [p for b, p in sorted(self._bucket_map(head).items()) if buckets is None or b in buckets]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], weekly_table_schema())
        return self.spark.read.schema(weekly_table_schema()).parquet(*paths).select(*TABLE_COLUMNS)

    def table(self) -> DataFrame:
        """The table as of the newest complete commit."""
        return self._read(self._bucket_paths(self._head()))

    # -- merge ---------------------------------------------------------------------
    def _bucket(self):
        return F.pmod(F.xxhash64("student_id"), F.lit(self.buckets)).cast("int")

    def merge(self, raw_increment: DataFrame, increment_id: str) -> bool:
        """Merge one increment of raw stress answers; returns False if already merged."""
        if not self._commits().where(F.col("increment") == increment_id).isEmpty():
            return False
        head = self._head()
        version = (head["version"] + 1) if head else 1
        clean = (clean_stress(raw_increment).filter(F.col("timestamp").isNotNull())
                 .select("student_id", "timestamp", "stress_level")
                 .withColumn("bucket", self._bucket()))
        hist = f"{self.root}/history/increment={PREFIX}{increment_id}"
        clean.write.mode("overwrite").partitionBy("bucket").parquet(hist)

        # schemas are given, as an increment without usable answers writes no files
        stored_inc = self.spark.read.schema(clean.schema).parquet(hist)
        touched = stored_inc.select("student_id").distinct()
        buckets = [r["bucket"] for r in stored_inc.select("bucket").distinct().collect()]
        # answers of an increment whose merge failed half-way are there too, but don't count yet
        merged = (self._commits().select("increment").union(self.spark.createDataFrame([(increment_id,)], "increment string"))
                  .select(F.concat(F.lit(PREFIX), "increment").alias("increment")))
        history_schema = T.StructType([*clean.schema.fields, T.StructField("increment", T.StringType())])
        history = (self.spark.read.schema(history_schema).parquet(f"{self.root}/history")
                   .filter(F.col("bucket").isin(buckets))
                   .join(merged, "increment", "left_semi").join(touched, "student_id", "left_semi"))
        rebuilt = weekly_stress(history).select(*TABLE_COLUMNS)
        # only the touched buckets get a new version: their untouched students are copied
        old = self._read(self._bucket_paths(head, set(buckets)))
        kept = old.join(touched, "student_id", "left_anti")
        version_dir = f"{self.root}/table/v={version}"
        (kept.unionByName(rebuilt).withColumn("bucket", self._bucket())
         .write.mode("overwrite").partitionBy("bucket").parquet(version_dir))
        current = self._bucket_map(head)
        for b in buckets:
            current[b] = f"{version_dir}/bucket={b}"
        # a touched bucket may end up empty (no timed answers); keep only written folders
        written = {r["bucket"] for r in self.spark.read.schema("student_id string, bucket int").parquet(version_dir).select("bucket").distinct().collect()} \
            if buckets else set()
        current = {b: p for b, p in current.items() if b not in buckets or b in written}
        entries = [(b, p) for b, p in sorted(current.items())]
        commit = self.spark.createDataFrame([(version, increment_id, entries)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/v={version}")
        return True


def weekly_table_schema() -> T.StructType:
    """Schema of the stored weekly stress table."""
    fields = [T.StructField("student_id", T.StringType()), T.StructField("week_start", T.DateType()),
              T.StructField("week", T.IntegerType())]
    fields += [T.StructField(c, T.DoubleType()) for c in stat_columns("stress")]
    return T.StructType(fields)
