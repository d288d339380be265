"""Spark session and shared-scratch helpers."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for epoch conversion, AQE for
# runtime coalescing and skew handling, Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # noting the calling line of every column expression takes longer than planning a wide query
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "strainscope", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Epoch seconds are read as UTC wall-clock times; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_scratch(spark: SparkSession) -> str:
    """Root folder for checkpoints and job-written tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private temporary folder, which is then
    registered as the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared scratch root for one job's output."""
    return f"{shared_scratch(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df, name: str = "stage"):
    """Cut lineage by writing ``df`` as a parquet table in the shared folder and reading it
    back (computed once; an RDD checkpoint would compute the plan twice). Survives the
    loss of any executor, unlike a local checkpoint."""
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession):
    """Gives a ``reliable_checkpoint`` whose tables are removed at the end of the block, for steps on the
    way to a result that has been written by then."""
    made = []

    def keep(df, name: str = "stage"):
        made.append(new_scratch_path(spark, name))
        df.write.parquet(made[-1])
        return spark.read.parquet(made[-1])

    try:
        yield keep
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Python tasks that call library functions need the package on the executors. When
    the shared scratch folder is a local path (single machine, tests) this zips the
    package there and registers it with ``addPyFile``; on a cluster with a distributed
    scratch folder the package is expected to be installed on the executors.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    scratch = shared_scratch(spark)
    if "://" in scratch and not scratch.startswith("file:"):
        _SHIPPED.add(id(sc))
        return
    target = f"{scratch}/strainscope-{uuid.uuid4().hex[:8]}.zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(d, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
