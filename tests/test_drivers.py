"""Moves between segments, and the working conditions that matter for productivity."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from salescope.operators.models import ModelSettings
from salescope.plans import workforce
from salescope.sources.tables import WORKER_SCHEMA

QUICK = ModelSettings(forest_trees=10, forest_depth=6)


def _worker_table(spark, folder, case):
    """Made-up records whose productivity follows overtime and department alone."""
    draw = random.Random(5)
    rows = []
    for i in range(600):
        department, over_time = draw.choice(["sewing", "finishing"]), draw.choice([None, 0, 10, 20])
        label = 0.5 + (0.2 if department == "sewing" else 0.0) + (0.1 if over_time is None else over_time / 100)
        text = f" {department.upper()} " if case and i % 2 else department
        rows.append((i, None, text, draw.choice(["monday", "sunday", None]), i % 7, 0.7, float(i % 5), None, over_time, i % 3, 30.0, label if i % 50 else None))
    spark.createDataFrame(rows, WORKER_SCHEMA).write.parquet(os.path.join(folder, "worker_days.parquet"))


def test_conditions_that_matter_are_found(spark, tmp_path):
    found = []
    for case in (False, True):
        folder = str(tmp_path / str(case))
        _worker_table(spark, folder, case)
        found.append({r.input: r for r in workforce.productivity_drivers(spark, folder, QUICK).collect()})
    plain, padded = found
    assert list(plain) == workforce.CONDITIONS
    for c in plain:
        assert list(padded[c])[1:] == pytest.approx(list(plain[c])[1:], abs=1e-12)
    worse = {c: r.mse_without - r.mse_all for c, r in plain.items()}
    assert min(worse["department"], worse["over_time"]) > 0.001
    assert max(abs(v) for c, v in worse.items() if c not in {"department", "over_time"}) < 0.0005
    assert plain["team"].mse_mean > 10 * plain["team"].mse_all


def test_no_drivers_without_a_label(spark, small_dir, tmp_path):
    workers = spark.read.parquet(os.path.join(small_dir, "worker_days.parquet")).drop("actual_productivity")
    workers.withColumn("note", F.lit("")).write.parquet(str(tmp_path / "worker_days.parquet"))
    with pytest.warns(UserWarning):
        assert workforce.productivity_drivers(spark, str(tmp_path), QUICK).count() == 0
