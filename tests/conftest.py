"""Shared fixtures: one local Spark session, the table folders and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from strainscope.session import get_session

TABLES = ("stress_responses", "activity_responses", "sleep_responses", "profiles",
          "predictions", "model_features")


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    s = get_session("strainscope-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": scratch,
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].round(6)
        elif c in ("week_start", "timestamp") or pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c])
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None else
                              str([round(x, 6) if isinstance(x, float) else x for x in v])
                              if hasattr(v, "__len__") and not isinstance(v, str) else str(v))
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(spark_df, base: str, sql: str) -> None:
    """Spark result equals the DuckDB statement's result as a multiset of rows."""
    a = spark_df.toPandas()
    b = duck(base, sql)
    assert sorted(a.columns) == sorted(b.columns), (list(a.columns), list(b.columns))
    b = b[list(a.columns)]
    assert len(a) == len(b), (len(a), len(b))
    pd.testing.assert_frame_equal(_norm(a), _norm(b), check_dtype=False, atol=1e-6)
