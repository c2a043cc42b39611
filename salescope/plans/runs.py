"""Batch runs: every analysis of a script-sized job, top to bottom, with a run log.

Each step's result is written as a table in the work folder, and the run returns one
row per step with the table's location, its row count and the seconds it took.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salescope.plans import customers, products, sales, segments, workforce
from salescope.session import work_path, write_table

Step = tuple[str, Callable[[SparkSession, str], DataFrame]]

SALES_MODEL_STEPS: list[Step] = [
    ("clean_worker_records", workforce.clean_worker_records),
    ("distinct_departments", workforce.distinct_departments),
    ("department_count", workforce.department_count),
    ("customer_metrics", sales.customer_metrics),
    ("standardize_customer_metrics", sales.standardize_customer_metrics),
    ("kmeans_customer_segments", segments.kmeans_customer_segments),
    ("ward_customer_segments", segments.ward_customer_segments),
    ("ward_linkage_tree", segments.ward_linkage_tree),
    ("segment_label_agreement", segments.segment_label_agreement),
    ("customer_value_models", customers.customer_value_models),
    ("orders_from_spend", customers.orders_from_spend),
    ("spend_from_orders", customers.spend_from_orders),
    ("product_month_metrics", sales.product_month_metrics),
    ("product_sales_regression", products.product_sales_regression),
    ("category_outlook", products.category_outlook),
    ("lagged_demand_models", products.lagged_demand_models),
    ("forecast_next_month", products.forecast_next_month),
    ("target_attainment_models", workforce.target_attainment_models),
    ("attainment_cross_validation", workforce.attainment_cross_validation),
    ("target_attainment_probability", workforce.target_attainment_probability),
]


def run_steps(spark: SparkSession, folder: str, steps: list[Step], done: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run ``steps`` in order, writing each result; returns the run log.

    ``done`` receives the written tables by name, for later steps to read.
    """
    log = []
    for name, job in steps:
        start = time.time()
        table = write_table(job(spark, folder), f"run_{name}")
        if done is not None:
            done[name] = table
        rows = table.count()
        path = table.inputFiles()[0].rsplit("/", 1)[0] if rows else ""
        log.append((len(log) + 1, name, path, rows, round(time.time() - start, 3)))
    return spark.createDataFrame(log, "step int, name string, table_path string, rows bigint, seconds double")


def sales_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """The main batch run: cleaning, customer metrics and segments, value and demand models,
    lagged forecast and worker classifiers.

    The forecast and the attainment probability use the models that the steps before them kept.
    """
    forests, logistic = work_path(spark, "demand_forests"), work_path(spark, "attainment_model")
    kept = {
        "lagged_demand_models": forests,
        "forecast_next_month": forests,
        "target_attainment_models": logistic,
        "target_attainment_probability": logistic,
    }
    steps = [(name, partial(job, model_path=kept[name]) if name in kept else job) for name, job in SALES_MODEL_STEPS]
    return run_steps(spark, folder, steps)


def product_model_selection_run(spark: SparkSession, folder: str) -> DataFrame:
    """The product batch run: metrics, baseline, best model, best sellers, ensemble, tuning.

    Every step takes what it can from the tables of those before it: all models the metrics, the
    top product the ensemble's totals, the grid search and the tuned models the selected features.
    """
    done: dict[str, DataFrame] = {}

    def after(job: Callable[..., DataFrame], **sources: str) -> Callable[[SparkSession, str], DataFrame]:
        return lambda spark, folder: job(spark, folder, **{k: done[step] for k, step in sources.items()})

    metrics, selection = "product_month_metrics", "sales_feature_selection"
    steps = [
        (metrics, sales.product_month_metrics),
        ("product_sales_regression", after(products.product_sales_regression, metrics=metrics)),
        ("seasonal_demand", after(products.seasonal_demand, metrics=metrics)),
        ("best_seller_by_sales", sales.best_seller_by_sales),
        ("best_seller_by_quantity", sales.best_seller_by_quantity),
        ("predicted_sales_by_product", after(products.predicted_sales_by_product, metrics=metrics)),
        ("ensemble_top_product", after(products.ensemble_top_product, totals="predicted_sales_by_product")),
        (selection, after(products.sales_feature_selection, metrics=metrics)),
        ("ridge_sales_coefficients", after(products.ridge_sales_coefficients, metrics=metrics)),
        ("boosted_grid_search", after(products.boosted_grid_search, metrics=metrics, selection=selection)),
        ("tuned_sales_models", after(products.tuned_sales_models, grid="boosted_grid_search", metrics=metrics, selection=selection)),
    ]
    return run_steps(spark, folder, steps, done)
