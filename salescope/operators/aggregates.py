"""Aggregations over the sales fact: customer and product metrics, rankings, monthly grids.

Sums skip nulls and are 0 when every value is null; means are null when there is no
value.  Every aggregate here is decomposable, so Spark combines map-side before the
shuffle and a customer holding a large share of the lines does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.cleaning import lower_trim


def zero_sum(col: str, cast: str = "double") -> Column:
    """Sum that skips nulls and is 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(cast)


def customer_metrics(fact: DataFrame, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Per customer: total and mean spend, lines with a sale, distinct products, units."""
    return fact.groupBy(*keys).agg(
        zero_sum("sales").alias("TotalSpent"),
        F.avg("sales").alias("AvgSpent"),
        F.count("sales").alias("OrderCount"),
        F.count_distinct("product_id").alias("UniqueProducts"),
        zero_sum("quantity", "long").alias("TotalQuantity"),
    )


def product_month_metrics(fact: DataFrame) -> DataFrame:
    """Per product, category and month number (years merged): sales, mean, units, lines."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn(
        "order_month", F.month("order_date").cast("int")
    )
    return dated.groupBy("product_id", "category_id", "order_month").agg(
        zero_sum("sales").alias("TotalSales"),
        F.avg("sales").alias("AvgSales"),
        zero_sum("quantity", "long").alias("TotalQuantity"),
        F.count("order_id_number").alias("OrderCount"),
    )


def sales_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Total sales per ``key``."""
    return rows.groupBy(key).agg(zero_sum("sales").alias("sales"))


def avg_sales_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Mean line sales per ``key``."""
    return rows.groupBy(key).agg(F.avg("sales").alias("sales"))


def top_by_sales(totals: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the highest sales, ties by key; ``rank`` is the position.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject), so only
    ``k`` rows per partition reach the final merge.
    """
    order = [F.col("sales").desc_nulls_last(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "sales"
    )


def best_seller(metrics: DataFrame, measure: str) -> DataFrame:
    """Per (category, month): the product with the greatest ``measure``, ties to lowest id."""
    best = metrics.groupBy("category_id", "order_month").agg(
        F.min(F.struct(F.negative(F.col(measure)).alias("neg"), F.col("product_id"))).alias("_b")
    )
    return best.select(
        "category_id",
        "order_month",
        F.col("_b.product_id").alias("product_id"),
        F.negative(F.col("_b.neg")).alias(measure),
    )


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return year * 12 + (month - 1)


def monthly_category_sales(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, units and lines per category and calendar month, empty months as zero.

    The month range spans the earliest to the latest month with a dated line.  Each
    category row is exploded into that range (a few dozen months), then the actual
    totals are left-joined on (category, month index).
    """
    dated = fact.where(F.col("order_date").isNotNull()).withColumn(
        "_m", month_index(F.year("order_date"), F.month("order_date"))
    )
    actual = dated.groupBy("category_id", "_m").agg(
        zero_sum("sales").alias("total_sales"),
        zero_sum("quantity", "long").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"),
    )
    bounds = dated.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return actual.sparkSession.createDataFrame(
            [],
            "category_id double, year int, month int, total_sales double, "
            "total_quantity bigint, lines bigint",
        )
    grid = categories.select(
        "category_id", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("_m")
    )
    return grid.join(actual, ["category_id", "_m"], "left").select(
        "category_id",
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


def monthly_lag_features(monthly: DataFrame, lags: int = 3) -> DataFrame:
    """Each category month with the totals of the previous ``lags`` calendar months.

    The grid has every month, so the k-th previous month is found by an equi-join on
    (category, month index + k); no window has to hold a whole category.
    """
    base = monthly.withColumn("_m", month_index(F.col("year"), F.col("month")))
    out = base
    for k in range(1, lags + 1):
        prev = base.select(
            "category_id",
            (F.col("_m") + k).alias("_m"),
            F.col("total_sales").alias(f"sales_lag{k}"),
            F.col("total_quantity").alias(f"quantity_lag{k}"),
        )
        out = out.join(prev, ["category_id", "_m"], "inner")
    return out.select(
        "category_id",
        "year",
        "month",
        "total_sales",
        "total_quantity",
        *[f"sales_lag{k}" for k in range(1, lags + 1)],
        *[f"quantity_lag{k}" for k in range(1, lags + 1)],
    )


def segment_summary(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend and activity per recorded customer segment (lower-cased and stripped)."""
    seg = customers.select("customer_id", lower_trim(F.col("segment")).alias("segment"))
    return (
        metrics.join(seg, "customer_id", "inner")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            zero_sum("TotalSpent").alias("total_spent"),
            F.avg("TotalSpent").alias("avg_spent"),
            zero_sum("OrderCount", "long").alias("lines"),
            zero_sum("TotalQuantity", "long").alias("quantity"),
        )
    )


def approx_customers_per_category_month(fact: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimated distinct buyers per category and calendar month, with exact line counts.

    HLL sketches (``hll_sketch_agg``) merge map-side and stay a few kilobytes per group
    however many lines it has; in their small-cardinality list mode they count exactly.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    return (
        dated.groupBy(
            "category_id",
            F.year("order_date").cast("int").alias("year"),
            F.month("order_date").cast("int").alias("month"),
        )
        .agg(
            F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select(
            "category_id",
            "year",
            "month",
            F.hll_sketch_estimate("_sketch").cast("long").alias("customers"),
            "lines",
        )
    )


def approx_sales_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of line sales per category.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group and returns
    observed values whose rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = (
        fact.where(F.col("sales").isNotNull())
        .groupBy("category_id")
        .agg(
            F.count("sales").alias("n"),
            F.min("sales").alias("min"),
            q.alias("_q"),
            F.max("sales").alias("max"),
        )
    )
    return agg.select(
        "category_id",
        "n",
        "min",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
        "max",
    )
