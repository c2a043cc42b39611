"""Star joins of order lines with the Customer, Product and Category sheets.

All joins are inner equi-joins on one key; null keys never match.  The Category sheet is
broadcast after its row count is checked; the Customer and Product sheets grow with the
business, so they are left to the planner and AQE, which broadcasts them at run time only
when their measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and
otherwise sort-merge joins them, splitting skewed customer partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast on an explicit check.
BROADCAST_ROW_LIMIT = 100_000

LINE_OUT = [
    "source_file",
    "sheet_row",
    "order_id_number",
    "customer_id",
    "product_id",
    "order_date",
    "sales",
    "quantity",
]


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows, else leave it.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a large table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category's name and group; products of unknown categories drop."""
    cats = bounded_broadcast(categories.select("category_id", "category_name", "category_group"))
    return products.join(cats, "category_id", "inner").select(
        "product_id", "product_name", "category_id", "list_price", "category_name", "category_group"
    )


def customer_orders(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines of known customers, with the customer's name and segment."""
    cust = customers.select("customer_id", "customer_name", "segment")
    return lines.join(cust, "customer_id", "inner").select(*LINE_OUT, "customer_name", "segment")


def product_orders(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of catalogued products; customers are not checked."""
    cat = catalog.select("product_id", "product_name", "category_id")
    return lines.join(cat, "product_id", "inner").select(
        "source_file",
        "sheet_row",
        "order_id_number",
        "customer_id",
        "product_id",
        "product_name",
        "category_id",
        "order_date",
        "sales",
        "quantity",
    )


def sales_fact(
    lines: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Lines that match a customer, a product and that product's category.

    Products are joined to categories first, so the large line table meets two
    dimensions instead of three.  ``keep`` names further line columns to carry along.
    """
    catalog = product_catalog(products, categories).select(
        "product_id", "product_name", "category_id", "category_name"
    )
    known_customers = customers.select("customer_id")
    return (
        lines.join(catalog, "product_id", "inner")
        .join(known_customers, "customer_id", "inner")
        .select(*LINE_OUT, *keep, "product_name", "category_id", "category_name")
    )
