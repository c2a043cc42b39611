"""The grid search on grouped rows against plain fits on all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.operators import models, sampling
from salescope.operators.boosting import BoostedTrees
from salescope.plans import products


@pytest.mark.parametrize("values_in_a_task", [products.VALUES_IN_A_TASK, 0])
def test_grid_scores_equal_fits_on_single_rows(spark, monkeypatch, values_in_a_task):
    monkeypatch.setattr(products, "VALUES_IN_A_TASK", values_in_a_task)
    if values_in_a_task:
        # Few rows need no Spark fit of their own for each point of the grid.
        monkeypatch.setattr(products, "_missed_by_job", None)
    rng = np.random.default_rng(5)
    rows = [(i, int(m), float(m % 5), float(s)) for i, (m, s) in enumerate(zip(rng.integers(1, 13, 240), rng.normal(50, 9, 240)))]
    rows = [(i, m, c, s + 8 * c + (m > 6) * 20) for i, m, c, s in rows]
    train = spark.createDataFrame(rows, "product_id long, order_month int, category_id double, TotalSales double").cache()
    found = products.grid_search(train, ["category_id", "order_month"], folds=2, rounds=(2, 5), rates=(0.2,), depths=(2,))
    assert [f[:4] for f in found] == [(f, r, 0.2, 2) for f in ("boosting", "deep_boosting") for r in (2, 5)]
    assert all(plain[4] != penalised[4] for plain, penalised in zip(found[:2], found[2:]))

    ranked = sampling.rank_by_draw(train, products.PRODUCT_KEY, 42).withColumn("fold", F.col("_rank") % 2)
    data = models.assemble(ranked, ["category_id", "order_month"]).cache()
    for family, rounds, _, _, score in found:
        each = []
        for k in (0, 1):
            model = BoostedTrees(rounds, 0.2, 2, models.LEAF_PENALTY[family]).setLabelCol("TotalSales").fit(data.where(F.col("fold") != k))
            held = models.predict(model, data.where(F.col("fold") == k)).select("TotalSales", "prediction").toPandas()
            y, p = held["TotalSales"], held["prediction"]
            each.append(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
        assert abs(score - np.mean(each)) < 1e-6
