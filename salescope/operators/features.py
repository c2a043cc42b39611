"""Feature preparation: scaling, lagged demand, forecast inputs and categorical encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.sampling import rank_in_ranges

PRODUCT_METRIC_COLUMNS = [
    "product_id",
    "category_id",
    "order_month",
    "TotalSales",
    "AvgSales",
    "TotalQuantity",
    "OrderCount",
]


def scaling_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column (nulls skipped)."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace ``cols`` by (x - mean) / population std, fitted on ``fit_on`` (default ``df``).

    A constant column becomes 0 and nulls stay null.  Only the 2 x len(cols) statistics
    reach the driver.
    """
    stats = scaling_stats(fit_on if fit_on is not None else df, cols)
    out = df
    for c in cols:
        mean, sd = stats[c]
        x = F.col(c).cast("double")
        if mean is None:
            scaled = F.lit(None).cast("double")
        elif not sd:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(c, scaled)
    return out


def lag_features(metrics: DataFrame, lags: int = 3) -> DataFrame:
    """Previous rows' sales and units within each category, ordered by (month, product).

    Lags are the rows 1..``lags`` places earlier in that order (usually other products,
    not earlier months).  Rows with any null, the first rows of a category included,
    are dropped.  Positions come from ``rank_in_ranges`` with one range per month, and the
    k-th previous row is found by an equi-join on (category, position - k).
    """
    ranked = rank_in_ranges(
        metrics.select(*PRODUCT_METRIC_COLUMNS),
        ["category_id"],
        [F.col("order_month")],
        [F.col("order_month"), F.col("product_id")],
    ).drop("_group_n")
    out = ranked
    for k in range(1, lags + 1):
        prev = ranked.select(
            "category_id",
            (F.col("_pos") + k).alias("_pos"),
            F.col("TotalSales").alias(f"TotalSales_lag{k}"),
            F.col("TotalQuantity").alias(f"TotalQuantity_lag{k}"),
        )
        out = out.join(prev, ["category_id", "_pos"], "inner")
    cols = (
        PRODUCT_METRIC_COLUMNS
        + [f"TotalSales_lag{k}" for k in range(1, lags + 1)]
        + [f"TotalQuantity_lag{k}" for k in range(1, lags + 1)]
    )
    return out.select(*cols).dropna(how="any")


def forecast_inputs(lagged: DataFrame, lags: int = 3) -> DataFrame:
    """Per category: the month after the latest month, and the last rows' sales and units.

    Categories with fewer than ``lags`` rows get no row.
    """
    latest = lagged.agg(F.max("order_month")).first()[0]
    spark = lagged.sparkSession
    lag_cols = [f"TotalSales_lag{k}" for k in range(1, lags + 1)] + [
        f"TotalQuantity_lag{k}" for k in range(1, lags + 1)
    ]
    if latest is None:
        return spark.createDataFrame(
            [],
            "category_id double, next_month int, "
            + ", ".join(
                f"{c} {'double' if c.startswith('TotalSales') else 'bigint'}" for c in lag_cols
            ),
        )
    ranked = rank_in_ranges(
        lagged.select("category_id", "order_month", "product_id", "TotalSales", "TotalQuantity"),
        ["category_id"],
        [F.col("order_month")],
        [F.col("order_month"), F.col("product_id")],
    )
    back = F.col("_group_n") - 1 - F.col("_pos")
    tail = ranked.where((F.col("_group_n") >= lags) & (back < lags))
    return tail.groupBy("category_id").agg(
        F.lit(int(latest) % 12 + 1).cast("int").alias("next_month"),
        *[
            F.max(F.when(back == k - 1, F.col("TotalSales"))).alias(f"TotalSales_lag{k}")
            for k in range(1, lags + 1)
        ],
        *[
            F.max(F.when(back == k - 1, F.col("TotalQuantity"))).alias(f"TotalQuantity_lag{k}")
            for k in range(1, lags + 1)
        ],
    )


def product_levels(rows: DataFrame) -> DataFrame:
    """Distinct product_id of ``rows`` with ``level`` (0-based ascending) and ``levels``."""
    distinct = rows.select("product_id").distinct()
    ranked = rank_in_ranges(
        distinct, [], [F.shiftright(F.col("product_id"), 12)], [F.col("product_id")]
    )
    return ranked.select(
        "product_id", F.col("_pos").cast("int").alias("level"), F.col("_group_n").cast("int").alias("levels")
    )


def product_one_hot(metrics: DataFrame, category_id: float = 1.4) -> DataFrame:
    """Rows of one category with their product's one-hot level and the number of levels."""
    rows = metrics.where(F.col("category_id") == F.lit(float(category_id)))
    levels = product_levels(rows)
    return rows.join(levels, "product_id").select(
        "product_id", "order_month", "level", "levels", "TotalSales"
    )


def department_dummies(workers: DataFrame) -> DataFrame:
    """Dummy coding of the raw department text, first level (binary order) dropped.

    ``dummy_level`` names the level whose dummy is 1; null when the department is null or
    is the first level.  ``dummies`` is the number of dummy columns.
    """
    row = workers.agg(
        F.min("department").alias("first"), F.count_distinct("department").alias("levels")
    ).first()
    first, levels = row["first"], row["levels"]
    dept = F.col("department")
    level = F.when(dept.isNull() | (dept == F.lit(first)), F.lit(None).cast("string")).otherwise(dept)
    return workers.select(
        "record_id",
        "department",
        level.alias("dummy_level"),
        F.lit(max(int(levels) - 1, 0)).cast("int").alias("dummies"),
    )
