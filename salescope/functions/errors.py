"""Error measures of a prediction, as one aggregate over (actual, predicted) rows.

mae, mse, rmse and r2 use every row.  The percentage measures skip rows whose actual is
zero, which would make them infinite, and ``zero_actuals`` counts those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def r2_expr(sse: Column, sst: Column, constant: Column) -> Column:
    """1 - SSE/SST; when the actuals are constant, 1 for a perfect fit and 0 otherwise."""
    return F.when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - sse / sst
    )


def error_aggregates(actual: str, predicted: str, percentage: bool = False) -> list[Column]:
    """Aggregate expressions for the error measures of ``predicted`` against ``actual``."""
    y = F.col(actual).cast("double")
    e = y - F.col(predicted).cast("double")
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    constant = F.min(y) == F.max(y)
    out = [
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        r2_expr(sse, sst, constant).alias("r2"),
    ]
    if percentage:
        ratio = F.when(y != 0, e / y)
        out += [
            (F.lit(100.0) * F.avg(F.abs(ratio))).alias("mape"),
            (F.lit(100.0) * F.avg(ratio)).alias("mpe"),
            (F.lit(100.0) * F.sqrt(F.avg(ratio * ratio))).alias("rmspe"),
            F.count(F.when(y == 0, F.lit(1))).alias("zero_actuals"),
        ]
    return out


def regression_errors(
    scored: DataFrame,
    actual: str,
    predicted: str,
    group_by: list[str] | None = None,
    percentage: bool = False,
) -> DataFrame:
    """One row per group with n and the error measures of ``predicted``."""
    aggs = [F.count(F.lit(1)).alias("n")] + error_aggregates(actual, predicted, percentage)
    if group_by:
        return scored.groupBy(*group_by).agg(*aggs)
    return scored.agg(*aggs)


# Rating bands of a test R2, highest first.
R2_RATINGS = [
    (0.8, "Excellent (80-100%)"),
    (0.6, "Good (60-80%)"),
    (0.3, "Moderate (30-60%)"),
]
R2_RATING_FLOOR = "Poor (0-30%)"


def rate_r2(col: Column) -> Column:
    """Verbal rating of an R2 value; NaN and negatives are rated poor."""
    expr = F.when(col.isNull() | F.isnan(col), F.lit(R2_RATING_FLOOR))
    for bound, label in R2_RATINGS:
        expr = expr.when(col >= bound, F.lit(label))
    return expr.otherwise(F.lit(R2_RATING_FLOOR))
