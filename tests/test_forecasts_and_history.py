"""Spend forecasts, own regressors, kept models and the published sales history."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from salescope.operators.models import ModelSettings
from salescope.sources.monthly import MonthlyTable
from salescope.plans import customers, history, products, sales

QUICK = ModelSettings(forest_trees=3, forest_depth=4, boosting_rounds=2, deep_rounds=2)


def test_behaviour_splits_lines_at_the_day(spark):
    # Made-up order lines around 2022-01-01.
    lines = [
        (1, 7, dt.datetime(2020, 12, 31), 1000.0, 1),
        (1, 7, dt.datetime(2021, 1, 1), 10.0, 2),
        (1, 8, dt.datetime(2021, 12, 30, 9), 5.0, None),
        (1, 8, dt.datetime(2022, 1, 1), 40.0, 1),
        (1, 8, dt.datetime(2023, 1, 1), 80.0, 1),
        (2, 7, dt.datetime(2019, 1, 1), 3.0, 1),
        (3, 7, dt.datetime(2022, 5, 1), 3.0, 1),
        (4, 7, None, 3.0, 1),
    ]
    fact = spark.createDataFrame(lines, "customer_id long, product_id long, order_date timestamp_ntz, sales double, quantity long")
    found = customers.yearly_behaviour(fact, F.lit(dt.date(2022, 1, 1))).orderBy("customer_id").collect()
    assert [tuple(r) for r in found] == [(1, 15.0, 2, 2, 2.0, 2, 40.0), (2, 0.0, 0, 0, 0.0, 1096, 0.0)]


def test_spend_forecast_covers_every_earlier_customer(spark, small_dir):
    rows = customers.next_year_customer_spend(spark, small_dir, settings=QUICK).toPandas()
    known = sales.sales_fact(spark, small_dir).where("order_date < '2024-01-01'").select("customer_id").distinct().count()
    assert len(rows) == rows["customer_id"].nunique() == known
    assert (rows["spent_last_year"].notna() & rows["predicted_spend"].notna()).all()


def test_own_regressors_are_scored_and_ranked(spark, small_dir):
    two = products.compare_own_regressors(spark, small_dir).toPandas()
    assert (two.groupby("target")["best"].sum() == 1).all()
    assert (two.loc[two["model"] == "mean", "r2"] <= 1e-9).all()
    own = {"flat slope": LinearRegression(regParam=1e9), "linear": LinearRegression()}
    more = products.compare_own_regressors(spark, small_dir, own).toPandas()
    assert set(more["model"]) == set(own)
    linear = [t.loc[t["model"] == "linear"].sort_values("target")["mse"].to_list() for t in (two, more)]
    assert linear[0] == pytest.approx(linear[1], rel=1e-6)


def test_product_sales_points_match_the_regression(spark, small_dir):
    points = products.actual_vs_predicted_product_sales(spark, small_dir).toPandas()
    scores = products.product_sales_regression(spark, small_dir).first()
    assert len(points) == scores["n_test"]
    assert ((points["actual"] - points["predicted"]) ** 2).mean() == pytest.approx(scores["mse"], rel=1e-6, abs=1e-6)


def test_kept_forests_forecast_like_fresh_ones(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="models-"), "demand")
    products.lagged_demand_models(spark, small_dir, QUICK, model_path=path)
    kept = products.forecast_next_month(spark, small_dir, QUICK, model_path=path).orderBy("category_id").toPandas()
    fresh = products.forecast_next_month(spark, small_dir, QUICK).orderBy("category_id").toPandas()
    assert len(kept) and list(kept["category_id"]) == list(fresh["category_id"])
    assert kept["predicted_sales"].to_numpy() == pytest.approx(fresh["predicted_sales"].to_numpy(), rel=1e-9)


def test_history_rewrites_only_changed_months(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="history-")
    path, keys = f"file://{root}/sales", ["year", "month"]
    first = history.publish_sales_history(spark, odd_dir, path).orderBy(*keys).collect()
    table = MonthlyTable(path, history.history_lines(spark, odd_dir).schema)
    held = table.months(spark)
    assert len(held) == len(first)
    assert sum(r["landed_lines"] for r in first) == sales.sales_fact(spark, odd_dir).count()
    assert history.publish_sales_history(spark, odd_dir, path).orderBy(*keys).collect() == first
    assert table.months(spark) == held
    # The same tables without the lines that one file landed.
    for name in ("order_sheet_text", "shop_customers", "shop_products", "shop_categories"):
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    orders = spark.read.parquet(os.path.join(odd_dir, "shop_orders.parquet"))
    one = orders.where("order_date is not null").agg(F.min("order_date")).first()[0]
    orders.where(F.coalesce(F.col("order_date") != one, F.lit(True))).write.parquet(f"{root}/shop_orders.parquet")
    again = history.publish_sales_history(spark, root, path)
    renewed = {m for m, at in table.months(spark).items() if held[m] != at}
    assert renewed <= {one.year * 12 + one.month - 1} and len(held) - len(table.months(spark)) + len(renewed) <= 1
    fresh = history.publish_sales_history(spark, root)
    assert again.exceptAll(fresh).count() == 0 and fresh.exceptAll(again).count() == 0
