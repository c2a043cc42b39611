"""Sales jobs: order-line hygiene, the star join, customer and product metrics, rankings.

Each job takes ``(spark, folder)``, reads the landed tables from ``folder`` and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import aggregates as agg
from salescope.operators import features, joins, order_lines, profile, sampling
from salescope.session import work_path, write_table
from salescope.sources.order_sheets import TYPED_COLUMNS, land_order_sheets
from salescope.sources.tables import SalesTables, read_order_text
from salescope.streaming.order_lines import OrderLinesSink, read_order_lines


def _lines(t: SalesTables) -> DataFrame:
    return order_lines.current_order_lines(t.orders)


def fact_of(t: SalesTables) -> DataFrame:
    """The four-table sales fact over current lines."""
    return joins.sales_fact(_lines(t), t.customers, t.products, t.categories)


def customer_metrics_of(t: SalesTables) -> DataFrame:
    return agg.customer_metrics(fact_of(t))


def product_metrics_of(t: SalesTables) -> DataFrame:
    return agg.product_month_metrics(fact_of(t))


def current_order_lines(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Order lines with exact repeats dropped and later corrections applied.

    The landed rows are merged into the order-lines table at ``table_path``, which a stream may
    feed too; without a path, into a new one in the work folder.  The whole table comes back.
    """
    sink = OrderLinesSink(table_path or work_path(spark, "order_lines"))
    sink.merge(SalesTables.read(spark, folder).orders)
    return read_order_lines(spark, sink.table_path)


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that arrived more than thirty days after their order date."""
    return order_lines.late_order_lines(SalesTables.read(spark, folder).orders)


def order_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: repeats, missing and unknown keys, null sales and late rows."""
    t = SalesTables.read(spark, folder)
    return order_lines.order_file_quality(t.orders, t.customers, t.products)


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines the four-table join drops, with the reason."""
    t = SalesTables.read(spark, folder)
    return order_lines.orphan_order_lines(_lines(t), t.customers, t.products, t.categories)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines joined to customer, product and category."""
    return fact_of(SalesTables.read(spark, folder))


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines of known customers with name and segment."""
    t = SalesTables.read(spark, folder)
    return joins.customer_orders(_lines(t), t.customers)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their category."""
    t = SalesTables.read(spark, folder)
    return joins.product_catalog(t.products, t.categories)


def product_orders_of(t: SalesTables) -> DataFrame:
    return joins.product_orders(_lines(t), joins.product_catalog(t.products, t.categories))


def product_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines of catalogued products; customers unchecked."""
    return product_orders_of(SalesTables.read(spark, folder))


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer spend metrics, written to the customer metrics table."""
    return write_table(customer_metrics_of(SalesTables.read(spark, folder)), "customer_metrics")


def product_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per product-month metrics, written to the product metrics table."""
    return write_table(product_metrics_of(SalesTables.read(spark, folder)), "product_metrics")


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per customer over lines joined to the Customer sheet only."""
    t = SalesTables.read(spark, folder)
    return agg.sales_by_key(joins.customer_orders(_lines(t), t.customers), "customer_id")


def sales_by_product_name(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per product name."""
    return agg.sales_by_key(product_orders_of(SalesTables.read(spark, folder)), "product_name")


def avg_sales_by_product_name(spark: SparkSession, folder: str) -> DataFrame:
    """Mean line sales per product name."""
    return agg.avg_sales_by_key(product_orders_of(SalesTables.read(spark, folder)), "product_name")


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest sales."""
    return agg.top_by_sales(sales_by_customer(spark, folder), "customer_id", k)


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest sales."""
    return agg.top_by_sales(sales_by_product_name(spark, folder), "product_name", k)


def best_seller_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and month number, the product with the highest sales."""
    return agg.best_seller(product_metrics_of(SalesTables.read(spark, folder)), "TotalSales")


def best_seller_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and month number, the product with the most units."""
    return agg.best_seller(product_metrics_of(SalesTables.read(spark, folder)), "TotalQuantity")


def monthly_category_sales_of(t: SalesTables) -> DataFrame:
    return agg.monthly_category_sales(fact_of(t), t.categories)


def monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Category sales per calendar month, empty months as zero."""
    return monthly_category_sales_of(SalesTables.read(spark, folder))


def monthly_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Category months with the previous three months' totals."""
    return agg.monthly_lag_features(monthly_category_sales(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and activity per recorded customer segment."""
    t = SalesTables.read(spark, folder)
    return agg.segment_summary(customer_metrics_of(t), t.customers)


def approx_customers_per_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per category and calendar month."""
    return agg.approx_customers_per_category_month(fact_of(SalesTables.read(spark, folder)))


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate sales quartiles and 99th percentile per category."""
    return agg.approx_sales_quantiles(fact_of(SalesTables.read(spark, folder)))


def profile_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of sales and quantity of current lines."""
    return profile.numeric_profile(
        _lines(SalesTables.read(spark, folder)), ["sales", "quantity"]
    )


def profile_customer_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric profile of the Customer sheet."""
    return profile.numeric_profile(
        SalesTables.read(spark, folder).customers, ["customer_id", "balance"]
    )


def profile_customer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct values, most frequent value and its count per Customer text column."""
    return profile.text_profile(
        SalesTables.read(spark, folder).customers, ["customer_name", "segment", "city"]
    )


CUSTOMER_METRIC_COLUMNS = ["TotalSpent", "AvgSpent", "OrderCount", "UniqueProducts", "TotalQuantity"]


def standardized_metrics_of(t: SalesTables) -> DataFrame:
    metrics = customer_metrics_of(t)
    return features.standardize(metrics, CUSTOMER_METRIC_COLUMNS).select(
        "customer_id", *CUSTOMER_METRIC_COLUMNS
    )


def standardize_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The five customer metrics scaled to zero mean and unit population spread."""
    return standardized_metrics_of(SalesTables.read(spark, folder))


def customer_holdout_split(
    spark: SparkSession, folder: str, fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Repeatable hash hold-out split of customers."""
    metrics = customer_metrics_of(SalesTables.read(spark, folder))
    return sampling.hash_split(metrics, ["customer_id"], fraction, seed).select(
        "customer_id", "is_test"
    )


def lag_features_of(t: SalesTables) -> DataFrame:
    return features.lag_features(product_metrics_of(t))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Product metrics with the previous three rows' sales and units per category."""
    return lag_features_of(SalesTables.read(spark, folder))


def forecast_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: next month number and the last three rows' sales and units."""
    return features.forecast_inputs(lag_features(spark, folder))


def product_one_hot(spark: SparkSession, folder: str, category_id: float = 1.4) -> DataFrame:
    """One-hot product levels for the rows of one category."""
    return features.product_one_hot(product_metrics_of(SalesTables.read(spark, folder)), category_id)


def _land_sheets(spark: SparkSession, folder: str, landed_path: str | None) -> str:
    root = landed_path or work_path(spark, "order_sheets")
    land_order_sheets(read_order_text(spark, folder), f"{root}/lines", f"{root}/quarantine")
    return root


def ingest_order_sheets(spark: SparkSession, folder: str, landed_path: str | None = None) -> DataFrame:
    """Land text Orders-sheet rows as typed order lines; returns the landed table.

    ``landed_path`` names the tables to add to; rows that they hold already are skipped.
    """
    root = _land_sheets(spark, folder, landed_path)
    return spark.read.parquet(f"{root}/lines").select(*TYPED_COLUMNS)


def order_sheet_rejects(spark: SparkSession, folder: str, landed_path: str | None = None) -> DataFrame:
    """The quarantined sheet rows with the first failing column and its raw cell."""
    root = _land_sheets(spark, folder, landed_path)
    return spark.read.parquet(f"{root}/quarantine").select("file_name", "row_num", "reason", "raw_value")
