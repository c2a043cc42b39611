"""Sales jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from salescope.operators import order_lines
from salescope.plans import sales
from salescope.plans import sales_sql as q
from salescope.sources.tables import read_orders
from tests.conftest import check_against_sql

CASES = [
    (sales.current_order_lines, q.CURRENT_ORDER_LINES_SQL),
    (sales.late_order_lines, q.LATE_ORDER_LINES_SQL),
    (sales.order_file_quality, q.ORDER_FILE_QUALITY_SQL),
    (sales.orphan_order_lines, q.ORPHAN_ORDER_LINES_SQL),
    (sales.sales_fact, q.SALES_FACT_SQL),
    (sales.customer_orders, q.CUSTOMER_ORDERS_SQL),
    (sales.product_catalog, q.PRODUCT_CATALOG_SQL),
    (sales.product_orders, q.PRODUCT_ORDERS_SQL),
    (sales.customer_metrics, q.CUSTOMER_METRICS_SQL),
    (sales.product_month_metrics, q.PRODUCT_MONTH_METRICS_SQL),
    (sales.sales_by_customer, q.SALES_BY_CUSTOMER_SQL),
    (sales.sales_by_product_name, q.SALES_BY_PRODUCT_NAME_SQL),
    (sales.avg_sales_by_product_name, q.AVG_SALES_BY_PRODUCT_NAME_SQL),
    (sales.top_customers, q.TOP_CUSTOMERS_SQL),
    (sales.top_products, q.TOP_PRODUCTS_SQL),
    (sales.best_seller_by_sales, q.BEST_SELLER_BY_SALES_SQL),
    (sales.best_seller_by_quantity, q.BEST_SELLER_BY_QUANTITY_SQL),
    (sales.monthly_category_sales, q.MONTHLY_CATEGORY_SALES_SQL),
    (sales.monthly_lag_features, q.MONTHLY_LAG_FEATURES_SQL),
    (sales.segment_summary, q.SEGMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    check_against_sql(job(spark, folder), sql, folder)


def test_orphans_and_fact_partition_current_lines(spark, odd_dir):
    lines = sales.current_order_lines(spark, odd_dir).select("source_file", "sheet_row")
    fact = sales.sales_fact(spark, odd_dir).select("source_file", "sheet_row")
    orphans = sales.orphan_order_lines(spark, odd_dir).select("source_file", "sheet_row")
    assert fact.intersect(orphans).count() == 0
    assert fact.union(orphans).exceptAll(lines).count() == 0
    assert lines.exceptAll(fact.union(orphans)).count() == 0


def test_customer_totals_equal_fact_total(spark, odd_dir):
    from pyspark.sql import functions as F

    fact_total = sales.sales_fact(spark, odd_dir).agg(F.sum("sales")).first()[0]
    metric_total = sales.customer_metrics(spark, odd_dir).agg(F.sum("TotalSpent")).first()[0]
    assert abs(fact_total - metric_total) < 1e-6 * max(1.0, abs(fact_total))


def test_approx_distinct_customers_bounds(spark, odd_dir):
    from pyspark.sql import functions as F

    fact = sales.sales_fact(spark, odd_dir).where(F.col("order_date").isNotNull())
    exact = fact.groupBy(
        "category_id",
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
    ).agg(F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    approx = sales.approx_customers_per_category_month(spark, odd_dir)
    rows = approx.join(exact, ["category_id", "year", "month"]).collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r["lines"] == r["n"]
        if r["exact"] < 100:
            assert r["customers"] == r["exact"]
        else:
            assert abs(r["customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quantiles_rank_bounds(spark, odd_dir):
    from pyspark.sql import functions as F

    fact = sales.sales_fact(spark, odd_dir).where(F.col("sales").isNotNull())
    values = {}
    for r in fact.select("category_id", "sales").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in sales.approx_sales_quantiles(spark, odd_dir).collect():
        vs = sorted(values[r["category_id"]])
        n = len(vs)
        assert r["n"] == n and r["min"] == vs[0] and r["max"] == vs[-1]
        assert r["min"] <= r["p25"] <= r["p50"] <= r["p75"] <= r["p99"] <= r["max"]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = r[name]
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            # some rank of v must lie within 0.01 n of q n
            assert lo - 0.01 * n - 1e-9 <= q * n + 1e-9 and hi + 0.01 * n + 1e-9 >= q * n - 1e-9


def test_customer_metrics_with_one_customer_holding_a_third(spark):
    import pandas as pd

    from salescope.operators.aggregates import customer_metrics

    # made-up lines: customer 1 holds a third of them, some sales and quantities missing
    rows = []
    for i in range(3000):
        cust = 1 if i % 3 == 0 else 2 + i % 97
        sales = None if i % 11 == 0 else float((i * 37) % 500) - 50.0
        qty = None if i % 13 == 0 else i % 7
        rows.append((cust, 10 + i % 23, sales, qty))
    df = spark.createDataFrame(rows, "customer_id long, product_id long, sales double, quantity long")
    got = customer_metrics(df.repartition(16)).toPandas().set_index("customer_id").sort_index()
    pdf = pd.DataFrame(rows, columns=["customer_id", "product_id", "sales", "quantity"])
    g = pdf.groupby("customer_id")
    assert (got["OrderCount"] == g["sales"].count()).all()
    assert (got["UniqueProducts"] == g["product_id"].nunique()).all()
    assert (got["TotalQuantity"] == g["quantity"].sum().astype("int64")).all()
    assert ((got["TotalSpent"] - g["sales"].sum()).abs() < 1e-6).all()


def test_more_order_lines_are_compared_by_more_tasks(spark, small_dir, monkeypatch):
    orders = read_orders(spark, small_dir)
    monkeypatch.setattr(order_lines, "ROWS_PER_TASK", orders.count() // 50)
    lines = order_lines.current_order_lines(orders)
    assert lines.rdd.getNumPartitions() > 50
    monkeypatch.undo()
    assert sorted(lines.collect(), key=str) == sorted(order_lines.current_order_lines(orders).collect(), key=str)
