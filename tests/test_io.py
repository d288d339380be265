"""Sources and sinks: answer folders, CSV round trip, model artifacts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from strainscope.plans import evaluation
from strainscope.sources import artifacts


def _write(folder, name, records):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(json.dumps(records))


def test_summary_is_written_beside_the_models(spark, small_dir, tmp_path):
    found = evaluation.model_summary(spark, small_dir, str(tmp_path)).collect()
    stored = [json.loads(line) for f in (tmp_path / "summary").glob("part-*") for line in f.read_text().splitlines()]
    assert found and {(r["feature_set"], r["model"]) for r in found} == {(r["feature_set"], r["model"]) for r in stored}
