"""Workforce, profile, split and feature jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope.plans import products, sales


def test_split_does_not_depend_on_partitioning(spark, odd_dir):
    from salescope.operators import sampling
    from salescope.sources.tables import read_workers
    from salescope.operators.workforce import clean_worker_records

    clean = clean_worker_records(read_workers(spark, odd_dir))
    a = sampling.stratified_split(clean, "target_met", "record_id", 0.3)
    b = sampling.stratified_split(clean.repartition(7, "team"), "target_met", "record_id", 0.3)
    assert a.select("record_id", "is_test").exceptAll(b.select("record_id", "is_test")).count() == 0
    counts = a.groupBy("target_met").agg(F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t"))
    import math

    for r in counts.collect():
        assert r["t"] == math.ceil(0.3 * r["n"])


def test_profile_hand_case(spark):
    from salescope.operators.profile import numeric_profile

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = numeric_profile(df, ["x"]).first()
    assert r["count"] == 4 and r["mean"] == 4.0
    assert abs(r["std"] - 4.08248290463863) < 1e-9
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)


def test_profile_many_ranges_matches_sort(spark):
    from salescope.operators.profile import exact_quantiles, to_long

    import numpy as np

    rng = np.random.default_rng(7)
    vals = [float(v) for v in rng.integers(0, 500, 3000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r["q"]: r["value"] for r in exact_quantiles(to_long(df, ["x"]), buckets=16).collect()}
    for q in (0.25, 0.5, 0.75):
        assert abs(got[q] - float(np.quantile(vals, q))) < 1e-9


def test_standardize_hand_case(spark):
    from salescope.operators.features import standardize

    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    rows = standardize(df, ["x", "c"]).orderBy("x").collect()
    assert [round(r["x"], 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_lag_and_forecast_hand_case(spark):
    from salescope.operators.features import forecast_inputs, lag_features

    rows = [(10 + i, 1.4, i + 1, 10.0 * (i + 1), 1.0, i + 1, 1) for i in range(6)]
    schema = (
        "product_id long, category_id double, order_month int, TotalSales double, "
        "AvgSales double, TotalQuantity long, OrderCount long"
    )
    metrics = spark.createDataFrame(rows, schema)
    lagged = lag_features(metrics).orderBy("order_month").collect()
    assert len(lagged) == 3
    assert (lagged[0]["TotalSales_lag1"], lagged[0]["TotalSales_lag2"], lagged[0]["TotalSales_lag3"]) == (30.0, 20.0, 10.0)
    fc = forecast_inputs(lag_features(metrics)).first()
    assert (fc["TotalSales_lag1"], fc["TotalSales_lag2"], fc["TotalSales_lag3"]) == (60.0, 50.0, 40.0)
    assert fc["next_month"] == 7
    five = spark.createDataFrame(rows[:5], schema)
    assert forecast_inputs(lag_features(five)).count() == 0


def test_cleaning_hand_case(spark):
    from salescope.functions.cleaning import department_code

    df = spark.createDataFrame([("Sweing",), ("finishing ",), ("\tfinishing",), ("sewing",)], "d string")
    assert [r[0] for r in df.select(department_code(F.col("d"))).collect()] == [2, 1, 1, None]


def test_rank_by_draw_is_a_total_order(spark, small_dir):
    from salescope.functions.hashing import hash_draw
    from salescope.operators import sampling

    metrics = sales.product_month_metrics(spark, small_dir)
    ranked = sampling.rank_by_draw(metrics, ["product_id", "order_month"], 42).withColumn(
        "_h", hash_draw(42, "product_id", "order_month")
    )
    rows = ranked.select("_rank", "_class_n", "_h", "product_id", "order_month").collect()
    n = len(rows)
    assert sorted(r["_rank"] for r in rows) == list(range(n))
    assert all(r["_class_n"] == n for r in rows)
    by_rank = sorted(rows, key=lambda r: r["_rank"])
    keys = [(r["_h"], r["product_id"], r["order_month"]) for r in by_rank]
    assert keys == sorted(keys)
