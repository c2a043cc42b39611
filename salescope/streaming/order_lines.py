"""Order lines kept current while drops land, in batches or as a stream.

The table holds each line once, in its newest version, by the month of its order date.  A merge
reads and rewrites only the months that the landed rows belong to, and marks the rows that it
added or withdrew, so that sums over the lines are kept current from the changes alone.  Merging
rows again changes nothing: a replayed batch does no harm, and neither does the order of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from salescope.operators.joins import sales_fact
from salescope.operators.order_lines import ORDER_COLUMNS, merge_order_lines
from salescope.session import read_if_written
from salescope.sources.monthly import MonthlyTable, month_of
from salescope.sources.tables import ORDER_SCHEMA

#: Order lines with ``change``: 1 for a line that its version added, -1 for one that it withdrew.
STORED_SCHEMA = StructType([*ORDER_SCHEMA.fields]).add("change", IntegerType())


@dataclass
class OrderLinesSink:
    """``foreachBatch`` target that merges batches into the table at ``table_path``."""

    table_path: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.merge(batch)

    @property
    def table(self) -> MonthlyTable:
        return MonthlyTable(self.table_path, STORED_SCHEMA)

    def merge(self, rows: DataFrame) -> None:
        """Bring the table up to date with landed ``rows``."""
        month = month_of(F.col("order_date"))
        touched = {r[0] for r in rows.select(month).distinct().collect()}
        if touched:
            stored = self.table.read(rows.sparkSession, touched).where("change >= 0")
            self.table.replace(merge_order_lines(stored, rows), month, dict.fromkeys(touched))


def read_order_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The current order lines held by the table."""
    return OrderLinesSink(table_path).table.read(spark).where("change >= 0").select(*ORDER_COLUMNS)


def compact(spark: SparkSession, table_path: str, new_path: str) -> OrderLinesSink:
    """Write the current lines to a new table without the months' earlier versions."""
    sink = OrderLinesSink(new_path)
    sink.merge(read_order_lines(spark, table_path))
    return sink


@dataclass
class ChangeSums:
    """Sums over the order lines, kept current from each merge's changes.

    ``summarise`` turns changed lines into sums per key, counting a withdrawn line (``change`` -1)
    negative.  The sums of every merge are stored on their own, under its version; adding them up
    gives the sums over all lines.  An update that stopped halfway is made up for by the next.
    """

    path: str
    lines: OrderLinesSink
    summarise: Callable[[DataFrame], DataFrame]

    def update(self, spark: SparkSession) -> None:
        applied = read_if_written(spark, f"{self.path}/applied", StructType().add("version", "long"))
        done = set() if applied is None else {r[0] for r in applied.collect()}
        for version in self.lines.table.versions(spark):
            if version not in done:
                changed = self.lines.table.written_by(spark, version).where("change <> 0")
                self.summarise(changed).write.mode("overwrite").parquet(f"{self.path}/sums/version={version}")
                spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").parquet(f"{self.path}/applied")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The stored sums with the ``version`` of their merge."""
        schema = StructType([*schema.fields]).add("version", "long")
        stored = read_if_written(spark, f"{self.path}/sums", schema)
        return spark.createDataFrame([], schema) if stored is None else stored


def run_order_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    sink: Callable[[DataFrame, int], None],
    files_per_batch: int = 12,
    every: str | None = None,
):
    """Stream landed drop files into ``sink``.

    By default every file not yet in the checkpoint is processed and the call returns
    (``availableNow``), which suits scheduled runs.  With ``every`` (for example
    ``"5 minutes"``) the query keeps running on that processing-time trigger and its
    handle is returned.
    """
    stream = (
        spark.readStream.schema(ORDER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _signed_customer_sums(changed: DataFrame) -> DataFrame:
    return (
        changed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(F.col("change") * F.col("sales")), F.lit(0.0)).alias("sales"),
            F.sum("change").alias("lines"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


CUSTOMER_SUMS = StructType().add("customer_id", "long").add("sales", "double").add("lines", "long").add("last_loaded_at", "timestamp_ntz")


@dataclass
class CustomerTotalsSink:
    """``foreachBatch`` target that keeps the order lines and every customer's totals current.

    A correction lands later than the line it replaces, so the latest landing never goes back.
    """

    table_path: str
    totals_path: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        lines = OrderLinesSink(self.table_path)
        lines.merge(batch)
        ChangeSums(self.totals_path, lines, _signed_customer_sums).update(batch.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Sales, current lines and latest landing per customer."""
        sums = ChangeSums(self.totals_path, OrderLinesSink(self.table_path), _signed_customer_sums).read(spark, CUSTOMER_SUMS)
        return sums.groupBy("customer_id").agg(
            F.sum("sales").alias("sales"), F.sum("lines").alias("lines"), F.max("last_loaded_at").alias("last_loaded_at")
        )


def daily_category_sales(lines: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Daily sales, units and lines per category, over lines that match all three sheets."""
    return (
        sales_fact(lines, customers, products, categories)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"), "category_id")
        .agg(
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
