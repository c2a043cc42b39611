"""Metrics kept current from changes against a full run."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from salescope.plans import metric_store, sales
from salescope.sources.tables import CATEGORY_SCHEMA, CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA, SalesTables
from tests.conftest import assert_frames_match


def rounded(df, like):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" and c != "category_id" else F.col(c) for c, t in like.dtypes]).toPandas()


@pytest.mark.parametrize("since", [dt.datetime(2021, 7, 15), dt.datetime(2030, 1, 1)])
def test_stored_metrics_equal_a_full_run(spark, odd_dir, since):
    path = tempfile.mkdtemp(prefix="metrics-")
    changed = metric_store.refresh_sales_metrics(spark, odd_dir, since, path).toPandas()
    store = metric_store.MetricStore(path, SalesTables.read(spark, odd_dir))
    sums = store.stored_sums(spark)
    for stored, full in ((metric_store.customer_metrics(sums), sales.customer_metrics), (metric_store.product_month_metrics(sums), sales.product_month_metrics)):
        expected = full(spark, odd_dir)
        assert_frames_match(rounded(stored, expected), rounded(expected, expected), rtol=1e-6, atol=1e-5)
    before = store.update(store.tables.orders)
    assert metric_store.changed_since(store.stored_sums(spark), before).count() == 0
    assert (len(changed) > 0) == (since.year < 2030) and not changed.duplicated(["metrics", "id", "order_month"]).any()


def test_changes_of_a_correction(spark):
    # Made-up sheets: the first line is corrected in December, the third is new.
    day = dt.datetime
    rows = [(1, 5, 10.0, 2, 2), (2, 5, 4.0, 1, 2), (1, 5, 15.0, 3, 12), (3, 6, None, 1, 12)]
    orders = spark.createDataFrame([(o, 7, p, day(2023, 1, 2), s, q, "f", 100 * o + m, day(2023, m, 1)) for o, p, s, q, m in rows], ORDER_SCHEMA)
    sheets = [
        spark.createDataFrame([(7, "n", "s", "c", None, 0.0)], CUSTOMER_SCHEMA),
        spark.createDataFrame([(5, "a", 1.1, 1.0), (6, "b", 1.1, 1.0)], PRODUCT_SCHEMA),
        spark.createDataFrame([(1.1, "c", "g")], CATEGORY_SCHEMA),
    ]
    store = metric_store.MetricStore(tempfile.mkdtemp(prefix="metrics-"), SalesTables(orders, *sheets))
    store.update(orders.where("month(loaded_at) < 12"))
    before = store.update(orders.where("month(loaded_at) = 12"))
    changed = metric_store.changed_since(store.stored_sums(spark), before)
    assert sorted(map(tuple, changed.collect()), key=str) == [
        ("customer", 7, None, 14.0, 19.0, 3, 5, 2, 2),
        ("product_month", 5, 1, 14.0, 19.0, 3, 4, 2, 2),
        ("product_month", 6, 1, None, 0.0, None, 1, None, 1),
    ]
