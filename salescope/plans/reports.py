"""Report pages as bundles of tables.

A page is a dict of named DataFrames.  ``bundle`` folds it into one long table
(section, position, row_json) so a page can be stored or shipped as a single result;
previews keep their order in ``position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import aggregates, joins, profile
from salescope.operators.order_lines import current_order_lines
from salescope.operators.workforce import WORKER_NUMERIC_COLUMNS, numeric_worker_view
from salescope.plans import workforce
from salescope.sources.tables import SalesTables, read_workers

PREVIEW_ROWS = 5


def preview(df: DataFrame, order_by: list[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def bundle(tables: dict[str, DataFrame], order: dict[str, list[str]]) -> DataFrame:
    """One long table of every section's rows as JSON.

    ``position`` increases with the section's sort order; sections are sorted with a
    distributed range sort, so positions are ordered but not consecutive.
    """
    parts = []
    for name, df in tables.items():
        keys = order.get(name) or df.columns[:1]
        parts.append(
            df.orderBy(*keys).select(
                F.lit(name).alias("section"),
                F.monotonically_increasing_id().alias("position"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_page(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Customer sheet preview, numeric and text profiles, joined-lines preview, top ten."""
    t = SalesTables.read(spark, folder)
    lines = current_order_lines(t.orders)
    joined = joins.customer_orders(lines, t.customers)
    return {
        "customer_preview": preview(t.customers, ["customer_id"]),
        "customer_numbers": profile.numeric_profile(t.customers, ["customer_id", "balance"]),
        "customer_text": profile.text_profile(t.customers, ["customer_name", "segment", "city"]),
        "joined_lines_preview": preview(joined, ["source_file", "sheet_row"]),
        "top_customers": aggregates.top_by_sales(aggregates.sales_by_key(joined, "customer_id"), "customer_id"),
    }


CUSTOMER_ORDER = {
    "customer_preview": ["customer_id"],
    "customer_numbers": ["column_name"],
    "customer_text": ["column_name"],
    "joined_lines_preview": ["source_file", "sheet_row"],
    "top_customers": ["rank"],
}


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """The customer page as one bundle."""
    return bundle(customer_page(spark, folder), CUSTOMER_ORDER)


def product_page(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Catalogue preview and profile, joined-lines preview, sales by name, top ten names."""
    t = SalesTables.read(spark, folder)
    catalog = joins.product_catalog(t.products, t.categories)
    lines = joins.product_orders(current_order_lines(t.orders), catalog)
    totals = aggregates.sales_by_key(lines, "product_name")
    return {
        "catalog_preview": preview(catalog, ["product_id"]),
        "product_numbers": profile.numeric_profile(t.products, ["product_id", "category_id", "list_price"]),
        "joined_lines_preview": preview(lines, ["source_file", "sheet_row"]),
        "sales_by_product_name": totals,
        "avg_sales_by_product_name": aggregates.avg_sales_by_key(lines, "product_name"),
        "top_products": aggregates.top_by_sales(totals, "product_name"),
    }


PRODUCT_ORDER = {
    "catalog_preview": ["product_id"],
    "product_numbers": ["column_name"],
    "joined_lines_preview": ["source_file", "sheet_row"],
    "sales_by_product_name": ["product_name"],
    "avg_sales_by_product_name": ["product_name"],
    "top_products": ["rank"],
}


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """The product page as one bundle."""
    return bundle(product_page(spark, folder), PRODUCT_ORDER)


def workforce_page(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Export preview and profile, productivity model error, actual against predicted."""
    workers = read_workers(spark, folder)
    page = {
        "export_preview": preview(workers, ["record_id"]),
        "export_numbers": profile.numeric_profile(numeric_worker_view(workers), WORKER_NUMERIC_COLUMNS),
    }
    fitted = workforce.productivity_model(spark, folder)
    if fitted is not None:
        page["model_error"] = workforce.productivity_error(*fitted)
        page["actual_vs_predicted"] = workforce.productivity_points(fitted[0])
    return page


WORKFORCE_ORDER = {
    "export_preview": ["record_id"],
    "export_numbers": ["column_name"],
    "model_error": ["n_train"],
    "actual_vs_predicted": ["record_id"],
}


def workforce_report(spark: SparkSession, folder: str) -> DataFrame:
    """The workforce page as one bundle."""
    return bundle(workforce_page(spark, folder), WORKFORCE_ORDER)
