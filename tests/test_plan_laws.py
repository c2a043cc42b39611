"""Laws the modelling jobs must satisfy, checked on the small tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salescope.functions.hashing import below_fraction, hash_draw
from salescope.plans import customers, products, reports, sales, workforce
from salescope.sources.tables import SalesTables


def test_ensemble_sums(spark, small_dir):
    per = products.predicted_sales_by_product(spark, small_dir).collect()
    metrics = sales.product_month_metrics(spark, small_dir).where(F.col("category_id") == 1.4)
    assert {r["product_id"] for r in per} == {r[0] for r in metrics.select("product_id").distinct().collect()}
    for r in per:
        assert abs(r["total"] - (r["forest"] + r["boosting"] + r["deep_boosting"] + r["linear"])) < 1e-9 * max(1, abs(r["total"]))
    linear_sum = sum(r["linear"] for r in per)
    actual = metrics.agg(F.sum("TotalSales")).first()[0]
    assert abs(linear_sum - actual) < 1e-6 * max(1.0, abs(actual))
    top = products.ensemble_top_product(spark, small_dir).first()
    best = max(per, key=lambda r: (r["total"], -r["product_id"]))
    assert top["product_id"] == best["product_id"]


def test_linear_demand_matches_numpy(spark, small_dir):
    got = {r["term"]: r["coefficient"] for r in products.linear_demand_coefficients(spark, small_dir).collect()}
    lagged = sales.lag_features(spark, small_dir)
    train = lagged.where(~below_fraction(hash_draw(42, "product_id", "order_month"), 0.2)).toPandas()
    cols = products.LAG_FEATURES
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in cols])
    coef = np.linalg.lstsq(x, train["TotalSales"].astype(float), rcond=None)[0]
    fitted_ours = x @ np.array([got["intercept"]] + [got[c] for c in cols])
    assert np.allclose(fitted_ours, x @ coef, rtol=1e-6, atol=1e-6)


def test_forecast_inside_training_range(spark, small_dir):
    fc = products.forecast_next_month(spark, small_dir).collect()
    inputs = sales.forecast_inputs(spark, small_dir).count()
    assert len(fc) == inputs
    lagged = sales.lag_features(spark, small_dir)
    train = lagged.where(~below_fraction(hash_draw(42, "product_id", "order_month"), 0.2))
    lo, hi = train.agg(F.min("TotalSales"), F.max("TotalSales")).first()
    assert all(lo - 1e-9 <= r["predicted_sales"] <= hi + 1e-9 for r in fc)


def test_outlook_floor_and_linear_line(spark, small_dir):
    rows = products.category_outlook(spark, small_dir).collect()
    assert {r["model"] for r in rows} == {"forest", "boosting", "deep_boosting", "linear"}
    assert all(r["predicted_sales"] >= 0 and r["predicted_quantity"] >= 0 for r in rows)


def test_spend_linear_is_least_squares_line(spark, small_dir):
    rows = {r["model"]: r for r in customers.spend_from_orders(spark, small_dir).collect()}
    metrics = sales.customer_metrics(spark, small_dir)
    train = metrics.where(~below_fraction(hash_draw(42, "customer_id"), 0.2)).toPandas()
    slope, intercept = np.polyfit(train["OrderCount"].astype(float), train["TotalSpent"].astype(float), 1)
    assert abs(rows["linear"]["predicted_total_spent"] - (intercept + slope * 14)) < 1e-6 * max(1, abs(intercept))
    lo, hi = train["TotalSpent"].min(), train["TotalSpent"].max()
    assert lo - 1e-9 <= rows["forest"]["predicted_total_spent"] <= hi + 1e-9


def test_attainment_report_supports(spark, small_dir):
    rows = workforce.target_attainment_models(spark, small_dir).collect()
    split = workforce.worker_stratified_split(spark, small_dir)
    n_test = split.where("is_test").count()
    for r in rows:
        assert 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1 and 0 <= r["f1"] <= 1
        if r["label"] in ("accuracy", "macro avg", "weighted avg"):
            assert r["support"] == n_test
    cv = workforce.attainment_cross_validation(spark, small_dir).collect()
    assert sum(r["n_test"] for r in cv) == workforce.clean_worker_records(spark, small_dir).count()


def test_productivity_error_equals_points(spark, small_dir):
    err = workforce.productivity_regression(spark, small_dir).first()
    pts = workforce.actual_vs_predicted_productivity(spark, small_dir)
    mse = pts.agg(F.avg((F.col("actual") - F.col("predicted")) ** 2)).first()[0]
    assert pts.count() == err["n_test"] and abs(mse - err["mse"]) < 1e-12


def test_report_bundles_have_their_sections(spark, small_dir):
    sections = {r[0] for r in reports.customer_report(spark, small_dir).select("section").distinct().collect()}
    assert sections == set(reports.CUSTOMER_ORDER)
    top = [r for r in reports.customer_report(spark, small_dir).where("section = 'top_customers'").orderBy("position").collect()]
    assert len(top) == min(10, SalesTables.read(spark, small_dir).customers.count())
