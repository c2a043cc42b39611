"""Penalised boosting against hand-computed leaves and a plain version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors

from salescope.operators.boosting import BoostedTrees


def table(spark, x, y):
    return spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"])


def predictions(model, rows) -> list[float]:
    return [r.prediction for r in model.transform(rows).collect()]


@pytest.mark.parametrize("penalty, expected", [(0.0, [0.0, 0.0, 6.0]), (1.0, [4 / 6, 4 / 6, 4.0])])
def test_leaf_weights(spark, penalty, expected):
    # Mean 2; leaves {0, 0} and {6} have the residual sums -4 and 4.
    rows = table(spark, [[1.0], [2.0], [3.0]], [0.0, 0.0, 6.0])
    model = BoostedTrees(rounds=1, rate=1.0, depth=1, penalty=penalty).fit(rows)
    assert predictions(model, rows) == pytest.approx(expected)


def plain_boosting(x: np.ndarray, y: np.ndarray, rounds: int, rate: float, depth: int, penalty: float) -> np.ndarray:
    fitted = np.full(len(y), y.mean())

    def split(rows: np.ndarray, residual: np.ndarray, left: int) -> None:
        score = lambda part: residual[part].sum() ** 2 / (len(part) + penalty)
        best = (1e-9, None)
        for f in range(x.shape[1]) if left else []:
            for cut in np.unique(x[rows, f])[:-1]:
                sides = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                gain = score(sides[0]) + score(sides[1]) - score(rows)
                if gain > best[0] + 1e-9:
                    best = (gain, sides)
        if best[1] is None:
            fitted[rows] += rate * residual[rows].sum() / (len(rows) + penalty)
        else:
            for side in best[1]:
                split(side, residual, left - 1)

    for _ in range(rounds):
        split(np.arange(len(y)), y - fitted, depth)
    return fitted


@pytest.mark.parametrize("values_in_a_task, bins_in_a_task", [(10**6, 0), (10, 0), (10, 10**6)])
def test_fits_like_a_plain_version_in_one_task_and_in_many(spark, values_in_a_task, bins_in_a_task):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (300, 3)).astype(float)
    y = x[:, 0] * x[:, 1] + rng.normal(size=300)
    rows = table(spark, x, y).repartition(3).cache()
    order = [(tuple(r.features), r.label) for r in rows.collect()]
    model = BoostedTrees(6, 0.3, 3, 1.0, values_in_a_task=values_in_a_task, bins_in_a_task=bins_in_a_task).fit(rows)
    expected = plain_boosting(np.array([f for f, _ in order]), np.array([v for _, v in order]), 6, 0.3, 3, 1.0)
    assert predictions(model, rows) == pytest.approx(list(expected), rel=1e-9)
    staged = np.array([r.p for r in rows.select(model.after_rounds([0, 6]).alias("p")).collect()])
    assert staged[:, 0] == pytest.approx(np.full(300, y.mean())) and staged[:, 1] == pytest.approx(expected)


def test_constant_labels_and_no_rows(spark):
    rows = table(spark, [[1.0], [2.0]], [5.0, 5.0])
    assert predictions(BoostedTrees(3, 0.1, 2).fit(rows), rows) == [5.0, 5.0]
    with pytest.raises(ValueError):
        BoostedTrees(3, 0.1, 2).fit(rows.limit(0))


@pytest.mark.parametrize("values_in_a_task", [600, 10])
def test_wide_codes_are_held_by_their_values(spark, monkeypatch, values_in_a_task):
    # 240 rows of 121 features, of which two are not 0.
    rng = np.random.default_rng(2)
    level, month = np.repeat(np.arange(120), 2), rng.integers(1, 13, 240)
    y = 5.0 * (level % 7) + month + rng.normal(size=240)
    rows = spark.createDataFrame([(int(a), float(b), float(c)) for a, b, c in zip(level, month, y)], "level int, month double, label double")
    coded = OneHotEncoder(inputCols=["level"], outputCols=["code"], dropLast=False).fit(rows).transform(rows)
    rows = VectorAssembler(inputCols=["code", "month"], outputCol="features").transform(coded).repartition(3).cache()
    if values_in_a_task == 600:
        monkeypatch.setattr(BoostedTrees, "_fit_dealt", None)
    model = BoostedTrees(6, 0.3, 3, 1.0, values_in_a_task=values_in_a_task).fit(rows)
    known = rows.collect()
    expected = plain_boosting(np.array([r.features.toArray() for r in known]), np.array([r.label for r in known]), 6, 0.3, 3, 1.0)
    assert predictions(model, rows) == pytest.approx(list(expected), rel=1e-9)
