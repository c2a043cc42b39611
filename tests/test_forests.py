"""Forests over dealt rows: samples, quality, one-hot codes and kept models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors

from salescope.operators import forests
from salescope.operators.boosting import TreesModel
from salescope.operators.forests import Forest


@pytest.fixture(scope="module")
def steps(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 20, (2000, 3)).astype(float)
    y = 10.0 * (x[:, 0] > 9) + 3.0 * (x[:, 1] > 4) + rng.normal(scale=0.1, size=2000)
    return spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"]).repartition(4).cache()


def test_follows_the_features_that_matter(steps, tmp_path):
    model = Forest(20, 4).fit(steps)
    scored = model.transform(steps).toPandas()
    assert np.mean((scored.label - scored.prediction) ** 2) < 0.02
    shares = model.featureImportances.toArray()
    assert shares.sum() == pytest.approx(1.0) and shares[0] > shares[1] > 10 * shares[2]
    model.save(str(tmp_path / "model"))
    kept = TreesModel.load(str(tmp_path / "model")).transform(steps).toPandas()
    assert list(kept.prediction) == list(scored.prediction)


def test_trees_differ_by_their_samples_and_reruns_agree(steps, monkeypatch):
    model = Forest(5, 3).fit(steps)
    assert len({tuple(t.weight) for t in model.trees}) == 5
    monkeypatch.setattr(forests, "SUMS_AT_ONCE", 1)
    again = Forest(5, 3, bins_in_a_task=0).fit(steps)
    assert all(np.allclose(a.weight, b.weight) for a, b in zip(model.trees, again.trees))


def test_many_products_are_held_by_their_codes(spark):
    # Dense rows of 3000 codes would take 12,000 x 3000 numbers.
    rows = spark.range(12_000).selectExpr("int(id % 3000) AS level", "double(id % 4) AS month", "double(id % 3000 < 3) * 100 AS label")
    coded = OneHotEncoder(inputCols=["level"], outputCols=["code"], dropLast=False).fit(rows).transform(rows)
    rows = VectorAssembler(inputCols=["code", "month"], outputCol="features").transform(coded)
    found = Forest(10, 5).fit(rows).transform(rows).groupBy("label").avg("prediction").collect()
    means = {r[0]: r[1] for r in found}
    assert means[100.0] > 80 and means[0.0] < 1


def test_few_rows_need_no_exchange_for_each_level(steps, monkeypatch):
    expected = Forest(5, 3, bins_in_a_task=0).fit(steps)
    monkeypatch.setattr(Forest, "_grow", None)
    found = Forest(5, 3).fit(steps)
    assert all(np.array_equal(a.cut, b.cut) and np.allclose(a.weight, b.weight) for a, b in zip(expected.trees, found.trees))
