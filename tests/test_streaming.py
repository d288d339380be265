"""Streaming aggregation and the incremental weekly store, on small answer sets built here."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from strainscope.operators.clean import clean_stress
from strainscope.operators.weekly import weekly_stress
from strainscope.streaming import upsert
from strainscope.streaming import weekly_stress as stream

SCHEMA = "source_file string, resp_time string, level string, location string, `null` string"


def _answers(spark, n, seed, first_day=0):
    """Raw stress records made up for the test (random times, levels and repeats)."""
    rnd = random.Random(seed)
    base = 1767225600 + first_day * 86400
    rows = []
    for _ in range(n):
        t = str(base + rnd.randrange(0, 60 * 86400))
        lvl = rnd.choice(["1", "2", "3", " 4", "5", "x", None])
        rows.append((f"Stress_u{rnd.randrange(4)}.json", t, lvl, None, None))
        if rnd.random() < 0.2:
            rows.append(rows[-1])          # an exact repeat
    return spark.createDataFrame(rows, SCHEMA)


def _sorted(df, cols):
    return df.toPandas()[cols].sort_values(["student_id", "week_start"]).reset_index(drop=True).round(9)


def test_stream_restarts_and_late_answers_equal_batch(spark, tmp_path):
    parts = [_answers(spark, 80, s, first_day=30 - 10 * s) for s in range(3)]  # later parts are older
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for k, p in enumerate(parts):
        p.write.mode("overwrite").parquet(f"{src}/arrival={k}")
        stream.start(spark, src, table, ckpt).awaitTermination()
    # one more run with nothing new changes nothing
    stream.start(spark, src, table, ckpt).awaitTermination()
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = weekly_stress(clean_stress(allp))
    cols = stream.OUTPUT
    pd.testing.assert_frame_equal(_sorted(stream.read_table(spark, table), cols), _sorted(want, cols),
                                  check_dtype=False)


def test_upsert_equals_rebuild_and_is_idempotent(spark, tmp_path):
    parts = [_answers(spark, 60, s, first_day=20 - 10 * s) for s in range(3)]
    store = upsert.WeeklyStressStore(spark, str(tmp_path / "store"), buckets=4)
    for k, p in enumerate(parts):
        assert store.merge(p, str(k))
    assert not store.merge(parts[1], "1")
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = weekly_stress(clean_stress(allp))
    cols = upsert.TABLE_COLUMNS
    pd.testing.assert_frame_equal(_sorted(store.table(), cols), _sorted(want, cols), check_dtype=False)


def test_failed_merge_leaves_table_as_before(spark, tmp_path, monkeypatch):
    store = upsert.WeeklyStressStore(spark, str(tmp_path / "store"), buckets=4)
    store.merge(_answers(spark, 40, 1), "a")
    before = _sorted(store.table(), upsert.TABLE_COLUMNS)

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure while rebuilding")
    monkeypatch.setattr(upsert, "weekly_stress", broken)
    with pytest.raises(RuntimeError):
        store.merge(_answers(spark, 40, 2), "b")
    monkeypatch.undo()
    pd.testing.assert_frame_equal(_sorted(store.table(), upsert.TABLE_COLUMNS), before)
    assert store.merged_increments() == {"a"}
    assert store.merge(_answers(spark, 40, 2), "b")   # retry after the failure succeeds
    assert store.merged_increments() == {"a", "b"}


@pytest.mark.parametrize("junk_at", [0, 1, 2])
def test_increments_without_usable_answers_change_nothing(spark, tmp_path, junk_at):
    junk = spark.createDataFrame([("Stress_u1.json", None, "3", None, None), (None, "x", None, "0,0", "7")], SCHEMA)
    parts = [_answers(spark, 40, s) for s in range(2)]
    store = upsert.WeeklyStressStore(spark, str(tmp_path / "store"), buckets=4)
    for k, part in enumerate([*parts[:junk_at], junk, *parts[junk_at:]]):
        assert store.merge(part, str(k))
    assert store.merged_increments() == {"0", "1", "2"}
    assert not store.merge(junk, str(junk_at))
    want = weekly_stress(clean_stress(parts[0].unionByName(parts[1])))
    cols = upsert.TABLE_COLUMNS
    pd.testing.assert_frame_equal(_sorted(store.table(), cols), _sorted(want, cols), check_dtype=False)
