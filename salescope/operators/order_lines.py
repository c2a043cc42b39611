"""Order lines as landed: repeats, corrections, lateness and orphans.

Landed drops repeat rows (the same file row read twice) and re-send corrected lines in
later files.  A *line* is identified by its line key (order, customer, product, order
date, null equal to null); among its versions the latest ``loaded_at`` wins.  Lines
without a product are all kept, as they cannot be matched to a correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.joins import bounded_broadcast

LINE_KEY = ["order_id_number", "customer_id", "product_id", "order_date"]
ORDER_COLUMNS = [
    "order_id_number",
    "customer_id",
    "product_id",
    "order_date",
    "sales",
    "quantity",
    "source_file",
    "sheet_row",
    "loaded_at",
]
#: Most landed rows, on average, that one task compares.
ROWS_PER_TASK = 400_000
LATE_AFTER_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000


def dealt_by_order(rows: DataFrame, most: int | None = None) -> DataFrame:
    """``rows`` dealt by order, over more tasks the more there are; there are at most ``most``, if given."""
    tasks = (rows.count() if most is None else most) // ROWS_PER_TASK
    few = tasks < rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition("order_id_number") if few else rows.repartition(tasks + 1, "order_id_number")


def current_order_lines(orders: DataFrame) -> DataFrame:
    """Distinct order rows with later corrections applied (the upserted Orders sheet).

    The rows are dealt once by order, which has few lines, so repeats and versions of a
    line meet without a second exchange.
    """
    distinct = dealt_by_order(orders.select(*ORDER_COLUMNS)).dropDuplicates()
    latest = F.max("loaded_at").over(Window.partitionBy(*LINE_KEY))
    keep = F.col("product_id").isNull() | (F.col("loaded_at") == F.col("_latest"))
    return distinct.withColumn("_latest", latest).where(keep).select(*ORDER_COLUMNS)


def merge_order_lines(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Current lines after ``landed`` rows meet the ``stored`` current lines, with what changed.

    ``change`` is 0 for a line that stays, 1 for a new one and -1 for a stored one that a
    correction replaces.  Equal to ``current_order_lines`` of all rows that ever landed.
    """
    rows = stored.select(*ORDER_COLUMNS, F.lit(True).alias("_was")).unionByName(landed.select(*ORDER_COLUMNS, F.lit(False).alias("_was")))
    distinct = dealt_by_order(rows).groupBy(*ORDER_COLUMNS).agg(F.max("_was").alias("_was"))
    latest = F.max("loaded_at").over(Window.partitionBy(*LINE_KEY))
    counts = F.col("product_id").isNull() | (F.col("loaded_at") == F.col("_latest"))
    change = F.when(counts, F.when(F.col("_was"), 0).otherwise(1)).when(F.col("_was"), -1)
    return distinct.withColumn("_latest", latest).select(*ORDER_COLUMNS, change.alias("change")).where(F.col("change").isNotNull())


def lateness_micros() -> Column:
    """Microseconds from order date to landing."""
    return F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("loaded_at"))


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """Landed more than ``days`` whole days (of 86400 s) after the order date."""
    return F.col("order_date").isNotNull() & (lateness_micros() > F.lit(days * _MICROS_PER_DAY))


def late_order_lines(orders: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Distinct landed rows that arrived more than ``days`` days after their order date."""
    distinct = orders.select(*ORDER_COLUMNS).dropDuplicates()
    return distinct.where(is_late(days)).select(
        "source_file",
        "sheet_row",
        "order_id_number",
        "order_date",
        "loaded_at",
        F.floor(lateness_micros() / F.lit(_MICROS_PER_DAY)).cast("long").alias("days_late"),
    )


def _known_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(F.col(key), F.lit(True).alias(flag)).where(F.col(key).isNotNull())


def order_file_quality(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per landed file: stored rows, repeats, missing and unknown keys, null sales, late rows.

    One aggregation turns rows into distinct rows with their copy count, so the table is
    scanned once; the key checks are left joins against the key columns of the sheets.
    """
    distinct = orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = distinct.join(
        _known_keys(customers, "customer_id", "_cust_known"), "customer_id", "left"
    ).join(_known_keys(products, "product_id", "_prod_known"), "product_id", "left")

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return flagged.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        count_if(F.col("customer_id").isNull()).alias("null_customer"),
        count_if(F.col("customer_id").isNotNull() & F.col("_cust_known").isNull()).alias(
            "unknown_customer"
        ),
        count_if(F.col("product_id").isNull()).alias("null_product"),
        count_if(F.col("product_id").isNotNull() & F.col("_prod_known").isNull()).alias(
            "unknown_product"
        ),
        count_if(F.col("sales").isNull()).alias("null_sales"),
        count_if(is_late()).alias("late_rows"),
    )


# Reasons an order line drops out of the four-table join, in the order they are tested.
ORPHAN_REASONS = [
    "null_customer",
    "unknown_customer",
    "null_product",
    "unknown_product",
    "null_category",
    "unknown_category",
]


def orphan_order_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Lines the inner four-table join drops, each with the first reason that applies."""
    prods = products.select(
        "product_id", F.col("category_id").alias("_prod_category"), F.lit(True).alias("_prod_known")
    ).where(F.col("product_id").isNotNull())
    cats = categories.select(
        F.col("category_id").alias("_cat_id"), F.lit(True).alias("_cat_known")
    ).where(F.col("category_id").isNotNull())
    flagged = (
        lines.join(_known_keys(customers, "customer_id", "_cust_known"), "customer_id", "left")
        .join(prods, "product_id", "left")
        .join(bounded_broadcast(cats), F.col("_prod_category") == F.col("_cat_id"), "left")
    )
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("_cust_known").isNull(), F.lit("unknown_customer"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_prod_known").isNull(), F.lit("unknown_product"))
        .when(F.col("_prod_category").isNull(), F.lit("null_category"))
        .when(F.col("_cat_known").isNull(), F.lit("unknown_category"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("source_file", "sheet_row", "order_id_number", "customer_id", "product_id", "reason")
    )
