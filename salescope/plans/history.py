"""The published sales history: landed order lines and text sheets in one table by month.

A run replaces only the months whose lines changed since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import joins, order_lines
from salescope.plans.sales import ingest_order_sheets
from salescope.session import work_path
from salescope.sources.monthly import MonthlyTable, digests_by_month, month_of
from salescope.sources.tables import SalesTables


def history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current landed lines and typed sheet lines, joined to customer, product and category.

    ``from_sheet`` tells the two sources apart; neither replaces lines of the other.
    """
    t = SalesTables.read(spark, folder)
    landed = order_lines.current_order_lines(t.orders).select(*joins.LINE_OUT, F.lit(False).alias("from_sheet"))
    typed = ingest_order_sheets(spark, folder).withColumnsRenamed({"file_name": "source_file", "row_num": "sheet_row"})
    typed = typed.withColumn("order_date", F.col("order_date").cast("timestamp_ntz")).select(*joins.LINE_OUT, F.lit(True).alias("from_sheet"))
    return joins.sales_fact(landed.unionByName(typed), t.customers, t.products, t.categories, keep=("from_sheet",))


def publish_sales_history(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Store the joined lines of both sources by calendar month; returns what each month holds.

    Lines without a date have a month of their own.  ``history_path`` names the history to bring
    up to date; without it a new one is made in the work folder.
    """
    lines = history_lines(spark, folder)
    table = MonthlyTable(history_path or work_path(spark, "sales_history"), lines.schema)
    month = month_of(F.col("order_date"))
    found = digests_by_month(lines, month)
    stored = table.months(spark)
    changed = {m: d for m, d in found.items() if m not in stored or stored[m][1] != d}
    if changed or stored.keys() - found.keys():
        table.replace(lines.where(month.isin(list(changed))), month, changed, stored.keys() - found.keys())
    dated = table.read(spark).withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    return dated.groupBy("year", "month").agg(
        F.count(F.when(~F.col("from_sheet"), 1)).alias("landed_lines"),
        F.count(F.when(F.col("from_sheet"), 1)).alias("sheet_lines"),
        F.countDistinct("order_id_number").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
    )
