"""Customer and product metrics kept current as drops and corrections land.

The store holds the order lines and, for every merge, the sums per customer, product, category
and month of the lines that it added, less those that it withdrew.  Both metrics tables are these
sums added up, so an update reads the landed rows and the months that they touch, never the whole
history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.operators.joins import sales_fact
from salescope.session import work_path
from salescope.sources.tables import SalesTables
from salescope.streaming.order_lines import ChangeSums, OrderLinesSink

SUMS = StructType()
for _name, _type in [("customer_id", "long"), ("product_id", "long"), ("category_id", "double"), ("order_month", "integer"), ("sales", "double"), ("priced", "long"), ("quantity", "long"), ("lines", "long")]:
    SUMS = SUMS.add(_name, _type)
PRODUCT_MONTH = ["product_id", "category_id", "order_month"]


@dataclass
class MetricStore:
    """Metrics under ``path``; the sheets in ``tables`` say which lines count."""

    path: str
    tables: SalesTables

    def __post_init__(self):
        self.lines = OrderLinesSink(f"{self.path}/lines")
        self.sums = ChangeSums(f"{self.path}/sums", self.lines, self._summarise)

    def _summarise(self, changed: DataFrame) -> DataFrame:
        t = self.tables
        signed = lambda c: F.coalesce(F.sum(F.col("change") * F.col(c)), F.lit(0))
        fact = sales_fact(changed, t.customers, t.products, t.categories, keep=("change",))
        return fact.groupBy("customer_id", "product_id", "category_id", F.month("order_date").alias("order_month")).agg(
            signed("sales").cast("double").alias("sales"),
            F.coalesce(F.sum(F.when(F.col("sales").isNotNull(), F.col("change"))), F.lit(0)).alias("priced"),
            signed("quantity").alias("quantity"),
            F.sum("change").alias("lines"),
        )

    def update(self, orders: DataFrame) -> int:
        """Merge landed rows; returns the newest version before, for ``changed_since``."""
        spark = orders.sparkSession
        before = max(self.lines.table.versions(spark), default=0)
        self.lines.merge(orders)
        self.sums.update(spark)
        return before

    def stored_sums(self, spark: SparkSession) -> DataFrame:
        return self.sums.read(spark, SUMS)


def _mean() -> Column:
    return F.sum("sales") / F.nullif(F.sum("priced"), F.lit(0))


def customer_metrics(sums: DataFrame) -> DataFrame:
    """The customer metrics that stored sums add up to."""
    products = sums.groupBy("customer_id", "product_id").agg(*[F.sum(c).alias(c) for c in ("sales", "priced", "quantity", "lines")])
    return products.where("lines > 0").groupBy("customer_id").agg(
        F.sum("sales").alias("TotalSpent"),
        _mean().alias("AvgSpent"),
        F.sum("priced").alias("OrderCount"),
        F.count("*").alias("UniqueProducts"),
        F.sum("quantity").alias("TotalQuantity"),
    )


def product_month_metrics(sums: DataFrame) -> DataFrame:
    """The product metrics that stored sums add up to."""
    made = sums.where("order_month IS NOT NULL").groupBy(*PRODUCT_MONTH).agg(
        F.sum("sales").alias("TotalSales"), _mean().alias("AvgSales"), F.sum("quantity").alias("TotalQuantity"), F.sum("lines").alias("OrderCount")
    )
    return made.where("OrderCount > 0")


def changed_since(sums: DataFrame, version: int) -> DataFrame:
    """Totals of every entry that gained or lost a line after ``version``, before and after."""
    parts = []
    for name, key, month, metrics, total in (
        ("customer", "customer_id", F.lit(None), customer_metrics, "TotalSpent"),
        ("product_month", "product_id", F.col("order_month"), product_month_metrics, "TotalSales"),
    ):
        keys = [key] if name == "customer" else PRODUCT_MONTH
        touched = sums.where(F.col("version") > version).dropna(subset=keys).select(*keys).distinct()
        of_touched = sums.join(touched, keys, "left_semi")
        figures = lambda rows, when: metrics(rows).select(
            *keys, F.col(total).alias(f"sales_{when}"), F.col("TotalQuantity").alias(f"quantity_{when}"), F.col("OrderCount").alias(f"lines_{when}")
        )
        before, after = figures(of_touched.where(F.col("version") <= version), "before"), figures(of_touched, "after")
        columns = [f"{c}_{when}" for c in ("sales", "quantity", "lines") for when in ("before", "after")]
        parts.append(after.join(before, keys, "left").select(F.lit(name).alias("metrics"), F.col(key).alias("id"), month.cast("int").alias("order_month"), *columns))
    return parts[0].unionByName(parts[1])


def refresh_sales_metrics(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2023, 12, 1), store_path: str | None = None) -> DataFrame:
    """Bring stored metrics up to date with the rows landed from ``since`` on; what changed.

    The store at ``store_path``, by default a new one in the work folder, first takes the rows
    landed before.
    """
    tables = SalesTables.read(spark, folder)
    store = MetricStore(store_path or work_path(spark, "metric_store"), tables)
    new = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    store.update(tables.orders.where(~new))
    before = store.update(tables.orders.where(new))
    return changed_since(store.stored_sums(spark), before)
