"""Customer analyses: value models and spend/line-count scenarios."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import evaluation, models, sampling
from salescope.plans.modeling import compare_regressors
from salescope.plans.sales import customer_metrics_of, fact_of
from salescope.session import write_table
from salescope.sources.tables import SalesTables

log = logging.getLogger(__name__)

BEHAVIOUR = ["spent_last_year", "lines", "products", "units", "days_since_last"]
VALUE_FEATURES = ["AvgSpent", "UniqueProducts", "TotalQuantity"]


def _split_metrics(spark: SparkSession, folder: str, fraction: float = 0.2) -> DataFrame:
    metrics = customer_metrics_of(SalesTables.read(spark, folder))
    return sampling.hash_split(metrics, ["customer_id"], fraction, 42)


def customer_value_models(
    spark: SparkSession, folder: str, settings: models.ModelSettings = models.DEFAULT_SETTINGS
) -> DataFrame:
    """Four regressors predicting total spend and line count from mean spend, products, units.

    Scores are inflated by construction: total spend is mean spend times line count.
    """
    rows = _split_metrics(spark, folder).dropna(how="any")
    cmp = compare_regressors(rows, VALUE_FEATURES, ["TotalSpent", "OrderCount"], settings=settings)
    return cmp.scores.select("model", "target", "n_train", "n_test", "mae", "mse", "rmse", "r2")


def _scenario_models(
    spark: SparkSession,
    folder: str,
    feature: str,
    target: str,
    scenarios: DataFrame,
    out_feature: str,
    out_prediction: str,
    settings: models.ModelSettings,
) -> DataFrame:
    rows = _split_metrics(spark, folder)
    cmp = compare_regressors(rows, [feature], [target], settings=settings)
    scen = models.assemble(scenarios.withColumnRenamed(out_feature, feature), [feature])
    parts = []
    for (name, _), model in cmp.fitted.items():
        parts.append(
            models.predict(model, scen).select(
                F.lit(name).alias("model"),
                F.col(feature).alias(out_feature),
                F.col("prediction").alias(out_prediction),
            )
        )
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    errors = cmp.scores.select("model", F.col("mse").alias("test_mse"), F.col("r2").alias("test_r2"))
    return preds.join(errors, "model")


def orders_from_spend(
    spark: SparkSession,
    folder: str,
    scenarios: DataFrame | None = None,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
) -> DataFrame:
    """Predicted line count of a customer with each scenario total spend (default 10000)."""
    if scenarios is None:
        scenarios = spark.createDataFrame([(10000.0,)], "total_spent double")
    out = _scenario_models(
        spark, folder, "TotalSpent", "OrderCount", scenarios, "total_spent", "predicted_order_count", settings
    )
    return out.select(
        "model", F.col("total_spent").cast("double").alias("total_spent"), "predicted_order_count", "test_mse", "test_r2"
    )


def spend_from_orders(
    spark: SparkSession,
    folder: str,
    scenarios: DataFrame | None = None,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
) -> DataFrame:
    """Predicted total spend of a customer with each scenario line count (default 14)."""
    if scenarios is None:
        scenarios = spark.createDataFrame([(14,)], "order_count bigint")
    out = _scenario_models(
        spark, folder, "OrderCount", "TotalSpent", scenarios, "order_count", "predicted_total_spent", settings
    )
    return out.select(
        "model", F.col("order_count").cast("long").alias("order_count"), "predicted_total_spent", "test_mse", "test_r2"
    )


def yearly_behaviour(fact: DataFrame, day: Column) -> DataFrame:
    """Per customer with a line before ``day``: the last year's activity and the next year's spend.

    The ``BEHAVIOUR`` columns use only lines before ``day``; ``next_spend`` only later ones.
    """
    at, ordered = day.cast("timestamp_ntz"), F.col("order_date")
    earlier = ordered < at
    last_year = earlier & (ordered >= F.add_months(day, -12).cast("timestamp_ntz"))
    next_year = ~earlier & (ordered < F.add_months(day, 12).cast("timestamp_ntz"))

    def total(when, column: str):
        return F.coalesce(F.sum(F.when(when, F.col(column).cast("double"))), F.lit(0.0))

    return (
        fact.where(ordered.isNotNull())
        .groupBy("customer_id")
        .agg(
            total(last_year, "sales").alias("spent_last_year"),
            F.count(F.when(last_year, 1)).alias("lines"),
            F.countDistinct(F.when(last_year, F.col("product_id"))).alias("products"),
            total(last_year, "quantity").alias("units"),
            F.date_diff(day, F.max(F.when(earlier, ordered))).alias("days_since_last"),
            total(next_year, "sales").alias("next_spend"),
        )
        .where("days_since_last is not null")
    )


def next_year_customer_spend(
    spark: SparkSession,
    folder: str,
    day: dt.date = dt.date(2024, 1, 1),
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
) -> DataFrame:
    """Each customer's expected spend in the year from ``day`` on, from behaviour before it.

    A forest learns from the year that began two years before ``day`` and is tested on the one
    after.  Its test errors, and those of repeating last year's spend, are written to a table in
    the work folder and logged.
    """
    fact = write_table(fact_of(SalesTables.read(spark, folder)).select("customer_id", "product_id", "order_date", "sales", "quantity"), "spend_lines")

    def rows(years_back: int) -> DataFrame:
        return models.assemble(yearly_behaviour(fact, F.add_months(F.lit(day), -12 * years_back)), BEHAVIOUR)

    forest = models.regressor("forest", settings).setLabelCol("next_spend").fit(rows(2))
    tested = models.predict(forest, rows(1))
    errors = [
        evaluation.score_regression(tested, "next_spend", column).select(F.lit(name).alias("model"), "n", "mae", "rmse", "r2")
        for name, column in (("forest", "prediction"), ("last_year", "spent_last_year"))
    ]
    for r in write_table(errors[0].unionByName(errors[1]), "spend_forecast_errors").collect():
        log.info("next year's spend by %s: %s customers, mae %s, rmse %s, r2 %s", *r)
    return models.predict(forest, rows(0), "predicted_spend").select("customer_id", "spent_last_year", "predicted_spend")
