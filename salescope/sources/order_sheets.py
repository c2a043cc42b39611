"""Landing of Orders-sheet rows that arrive as text cells.

Newer workbook drops reach the platform as text: ids typed with ``.0`` or padding,
dates as ISO text, spreadsheet serials or day-first text, junk such as ``#REF!``.  The
ingest keeps rows whose every cell parses, types them, and quarantines the rest with the
first failing column and its raw cell.  Landing is idempotent: rows already in the
order-lines table (by file and sheet row) are not added again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.cleaning import strip_whitespace
from salescope.session import read_if_written

TEXT_CELLS = ["order_id_number", "customer_id", "product_id", "order_date", "sales", "quantity"]
ROW_KEY = ["file_name", "row_num"]
TYPED_COLUMNS = ROW_KEY + TEXT_CELLS

# Accepted cell patterns.
ID_PATTERN = r"^[0-9]+(\.0)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
SALES_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
QUANTITY_PATTERN = r"^[0-9]+(\.0)?$"


def _cell(name: str) -> Column:
    return strip_whitespace(F.col(name))


def _parsed_id(name: str) -> Column:
    c = _cell(name)
    return F.when(c.rlike(ID_PATTERN), F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("long"))


def _parsed_date() -> Column:
    c = _cell("order_date")
    day = F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd"))
    return F.when(c.rlike(DATE_PATTERN), day.cast("timestamp_ntz"))


def _parsed_sales() -> Column:
    c = _cell("sales")
    return F.when(c.rlike(SALES_PATTERN), c.try_cast("double"))


def _parsed_quantity() -> Column:
    c = _cell("quantity")
    return F.when(c.rlike(QUANTITY_PATTERN), F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("long"))


def _is_header() -> Column:
    cond = F.lit(True)
    for c in TEXT_CELLS:
        cond = cond & (F.col(c) == F.lit(c))
    return cond


def parse_order_sheet(text: DataFrame) -> DataFrame:
    """Distinct non-header rows with typed values and ``reason`` (null when the row is valid).

    Empty sales or quantity cells are valid and give null; any other empty or unparsable
    cell makes the row invalid, and ``reason`` names the first such column.
    """
    rows = text.select(*TYPED_COLUMNS).dropDuplicates().where(~_is_header())
    typed = rows.select(
        *ROW_KEY,
        *[F.col(c).alias(f"raw_{c}") for c in TEXT_CELLS],
        _parsed_id("order_id_number").alias("order_id_number"),
        _parsed_id("customer_id").alias("customer_id"),
        _parsed_id("product_id").alias("product_id"),
        _parsed_date().alias("order_date"),
        _parsed_sales().alias("sales"),
        _parsed_quantity().alias("quantity"),
    )

    def empty(c: str) -> Column:
        return _cell(f"raw_{c}") == F.lit("")

    bad = {
        "order_id_number": F.col("order_id_number").isNull(),
        "customer_id": F.col("customer_id").isNull(),
        "product_id": F.col("product_id").isNull(),
        "order_date": F.col("order_date").isNull(),
        "sales": F.col("sales").isNull() & ~empty("sales"),
        "quantity": F.col("quantity").isNull() & ~empty("quantity"),
    }
    reason = F.lit(None).cast("string")
    raw = F.lit(None).cast("string")
    for c in reversed(TEXT_CELLS):
        reason = F.when(bad[c], F.lit(c)).otherwise(reason)
        raw = F.when(bad[c], F.col(f"raw_{c}")).otherwise(raw)
    return typed.withColumn("reason", reason).withColumn("raw_value", raw)


def valid_order_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid sheet rows."""
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def rejected_order_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined sheet rows with the first failing column and its raw cell."""
    return parsed.where(F.col("reason").isNotNull()).select(*ROW_KEY, "reason", "raw_value")


def land_order_sheets(text: DataFrame, table_path: str, quarantine_path: str) -> tuple[int, int]:
    """Append new valid rows to the order-lines table and new rejects to the quarantine.

    Rows whose (file, sheet row) is already in either table are skipped, so landing the
    same files again adds nothing.  Returns the numbers of rows added to each table.
    """
    spark = text.sparkSession
    parsed = parse_order_sheet(text)
    valid = valid_order_rows(parsed)
    rejects = rejected_order_rows(parsed)
    added = []
    for df, path in ((valid, table_path), (rejects, quarantine_path)):
        old = read_if_written(spark, path, df.schema)
        new = df if old is None else df.join(old.select(*ROW_KEY), ROW_KEY, "left_anti")
        before = 0 if old is None else old.count()
        new.write.mode("append").parquet(path)
        added.append(spark.read.schema(df.schema).parquet(path).count() - before)
    return added[0], added[1]
