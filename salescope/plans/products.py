"""Product demand analyses: regressions, outlooks, lagged forecasts, rankings and tuning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.errors import error_aggregates, rate_r2
from salescope.operators import evaluation, features, models, sampling
from salescope.operators.boosting import VALUES_IN_A_TASK, BoostedTrees, TreesModel, boosted_predictions
from salescope.plans.modeling import compare_regressors
from salescope.plans.sales import (
    lag_features_of,
    monthly_category_sales_of,
    product_metrics_of,
)
from salescope.session import cut_lineage, work_path
from salescope.sources.tables import SalesTables
from salescope.operators.aggregates import monthly_lag_features

PRODUCT_KEY = ["product_id", "order_month"]
LAG_FEATURES = [
    "category_id",
    "order_month",
    "TotalSales_lag1",
    "TotalSales_lag2",
    "TotalSales_lag3",
    "TotalQuantity_lag1",
    "TotalQuantity_lag2",
    "TotalQuantity_lag3",
]
LAG_TARGETS = ["TotalSales", "TotalQuantity"]


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return product_metrics_of(SalesTables.read(spark, folder))


def _split(rows: DataFrame, fraction: float) -> DataFrame:
    return sampling.hash_split(rows, PRODUCT_KEY, fraction, 42)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sales_regression(metrics: DataFrame):
    cols = ["AvgSales", "TotalQuantity", "OrderCount"]
    rows = features.standardize(metrics.dropna(how="any"), cols)
    return compare_regressors(_split(rows, 0.4), cols, ["TotalSales"], names=("linear",), percentage=True)


def product_sales_regression(spark: SparkSession, folder: str, metrics: DataFrame | None = None) -> DataFrame:
    """Least squares of product-month sales on scaled mean sales, units and line count.

    Scored on a 40% hash hold-out with seven error measures.  Sales = mean x count, so the
    fit is near perfect by construction.
    """
    return _sales_regression(metrics or _metrics(spark, folder)).scores.select(
        "n_train", "n_test", "mae", "mse", "rmse", "r2", "mape", "mpe", "rmspe", "zero_actuals"
    )


def actual_vs_predicted_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted total sales for every test row of the product sales regression."""
    fit = _sales_regression(_metrics(spark, folder))
    return models.predict(fit.fitted["linear", "TotalSales"], fit.test).select(
        "product_id", "category_id", "order_month", F.col("TotalSales").alias("actual"), F.col("prediction").alias("predicted")
    )


def compare_own_regressors(spark: SparkSession, folder: str, regressors: dict[str, Estimator] | None = None) -> DataFrame:
    """Test errors of the caller's regressors on product-month sales and units, the best marked.

    ``regressors`` are MLlib estimators by name.  By default a model that always predicts the
    mean of the training rows is compared with least squares.
    """
    # A tree without splits predicts the mean.
    regressors = regressors or {"mean": DecisionTreeRegressor(maxDepth=0), "linear": models.regressor("linear")}
    cmp = compare_regressors(
        _split(_metrics(spark, folder), 0.2), ["category_id", "order_month"], ["TotalSales", "TotalQuantity"], estimators=regressors
    )
    given = F.array_position(F.array(*[F.lit(name) for name in regressors]), F.col("model"))
    place = F.row_number().over(Window.partitionBy("target").orderBy("mse", given))
    return cmp.scores.select("model", "target", "n_train", "n_test", "mse", "r2", (place == 1).alias("best"))


OUTLOOK_SALES_FEATURES = ["category_id", "OrderCount", "TotalQuantity", "AvgSales"]
OUTLOOK_QUANTITY_FEATURES = ["category_id", "OrderCount", "AvgSales"]


def category_feature_means_of(rows: DataFrame) -> DataFrame:
    train = rows.where(~F.col("is_test"))
    return train.agg(
        F.avg("category_id").alias("category_id"),
        F.avg("OrderCount").alias("OrderCount"),
        F.avg("TotalQuantity").alias("TotalQuantity"),
        F.avg("AvgSales").alias("AvgSales"),
        F.count(F.lit(1)).alias("train_rows"),
    )


def category_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Training means of category, line count, units and mean sales (the typical row)."""
    return category_feature_means_of(_split(_metrics(spark, folder).dropna(how="any"), 0.2))


def category_outlook(
    spark: SparkSession,
    folder: str,
    categories: list[float] | None = None,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
) -> DataFrame:
    """Typical product-month sales and units of scenario categories, four regressors each.

    Features other than the category are held at their training means; predictions are
    floored at 0.  Units get their own model, without units among its features.
    """
    rows = _split(_metrics(spark, folder).dropna(how="any"), 0.2)
    means = category_feature_means_of(rows).first()
    cats = categories or [1.5]
    scen = spark.createDataFrame(
        [(float(c), float(means["OrderCount"]), float(means["TotalQuantity"]), float(means["AvgSales"])) for c in cats],
        "category_id double, OrderCount double, TotalQuantity double, AvgSales double",
    )
    cmp = compare_regressors(
        rows,
        OUTLOOK_SALES_FEATURES,
        ["TotalSales", "TotalQuantity"],
        settings=settings,
        features_by_target={"TotalSales": OUTLOOK_SALES_FEATURES, "TotalQuantity": OUTLOOK_QUANTITY_FEATURES},
    )
    s_in = models.assemble(scen, OUTLOOK_SALES_FEATURES, cmp.features_col["TotalSales"])
    q_in = models.assemble(scen, OUTLOOK_QUANTITY_FEATURES, cmp.features_col["TotalQuantity"])
    parts = []
    for name in models.REGRESSORS:
        ps = models.predict(cmp.fitted[(name, "TotalSales")], s_in).select(
            "category_id", F.greatest(F.lit(0.0), F.col("prediction")).alias("predicted_sales")
        )
        pq = models.predict(cmp.fitted[(name, "TotalQuantity")], q_in).select(
            "category_id", F.greatest(F.lit(0.0), F.col("prediction")).alias("predicted_quantity")
        )
        parts.append(ps.join(pq, "category_id").select(F.lit(name).alias("model"), "*"))
    r2 = cmp.scores.where(F.col("target") == "TotalSales").select("model", F.col("r2").alias("sales_test_r2"))
    return _union(parts).join(r2, "model").select(
        "model", "category_id", "predicted_sales", "predicted_quantity", "sales_test_r2"
    )


def _lagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _split(lag_features_of(SalesTables.read(spark, folder)), 0.2)


def lagged_demand_models(
    spark: SparkSession,
    folder: str,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Four regressors per target from category, month and the six lagged row values.

    The forests are kept for ``forecast_next_month`` in the new folder ``model_path``, by default
    one in the work folder.
    """
    cmp = compare_regressors(_lagged_rows(spark, folder), LAG_FEATURES, LAG_TARGETS, settings=settings)
    model_path = model_path or work_path(spark, "demand_forests")
    for target in LAG_TARGETS:
        cmp.fitted["forest", target].save(f"{model_path}/{target}")
    return cmp.scores.select("model", "target", "n_train", "n_test", "mae", "mse", "rmse", "r2")


def forecast_next_month(
    spark: SparkSession,
    folder: str,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Next month's sales and units per category from the lagged forest models.

    Uses the forests that ``lagged_demand_models`` kept at ``model_path``; without a path they
    are fitted here.
    """
    lagged = lag_features_of(SalesTables.read(spark, folder))
    if model_path is None:
        cmp = compare_regressors(_split(lagged, 0.2), LAG_FEATURES, LAG_TARGETS, names=("forest",), settings=settings)
        fitted = {target: cmp.fitted["forest", target] for target in LAG_TARGETS}
    else:
        fitted = {target: TreesModel.load(f"{model_path}/{target}") for target in LAG_TARGETS}
    inputs = features.forecast_inputs(lagged).withColumn("order_month", F.col("next_month"))
    scored = models.assemble(inputs, LAG_FEATURES)
    sales = models.predict(fitted["TotalSales"], scored, "predicted_sales")
    both = models.predict(fitted["TotalQuantity"], sales, "predicted_quantity")
    return both.select("category_id", F.col("next_month").cast("int").alias("next_month"), "predicted_sales", "predicted_quantity")


def linear_demand_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of sales on category, month and lags (training rows)."""
    cmp = compare_regressors(_lagged_rows(spark, folder), LAG_FEATURES, ["TotalSales"], names=("linear",))
    model = cmp.fitted[("linear", "TotalSales")]
    terms = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(LAG_FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, coefficient double")


def seasonal_demand(
    spark: SparkSession,
    folder: str,
    scenario: tuple[float, int] = (1.2, 8),
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Best of four regressors for sales and units from category and month; rated and applied.

    The best model has the least test MSE, ties in the order forest, boosting,
    deep_boosting, linear.
    """
    rows = _split(metrics or _metrics(spark, folder), 0.2)
    targets = ["TotalSales", "TotalQuantity"]
    cmp = compare_regressors(rows, ["category_id", "order_month"], targets, settings=settings)
    scores = cmp.scores.collect()
    order = {name: i for i, name in enumerate(models.REGRESSORS)}
    scen = models.assemble(
        spark.createDataFrame([(float(scenario[0]), int(scenario[1]))], "category_id double, order_month int"),
        ["category_id", "order_month"],
    )
    parts = []
    for t in targets:
        cands = [r for r in scores if r["target"] == t]
        best = min(cands, key=lambda r: (float("inf") if r["mse"] is None else r["mse"], order[r["model"]]))
        pred = models.predict(cmp.fitted[(best["model"], t)], scen)
        parts.append(
            pred.select(
                F.lit(t).alias("target"),
                F.lit(best["model"]).alias("best_model"),
                F.lit(best["r2"]).cast("double").alias("r2"),
                F.col("category_id"),
                F.col("order_month").cast("int").alias("order_month"),
                F.col("prediction").alias("prediction"),
            )
        )
    out = _union(parts)
    return out.select("target", "best_model", "r2", rate_r2(F.col("r2")).alias("rating"), "category_id", "order_month", "prediction")


def _ensemble_predictions(metrics: DataFrame, category_id: float, settings: models.ModelSettings) -> DataFrame:
    """Rows of one category scored by the four models fitted on those same rows.

    Products are one-hot encoded (all levels) beside the month.  The linear model uses
    the one-hot block without its last level: with an intercept the full block is
    collinear, and dropping a level leaves the least-squares fitted values unchanged.
    """
    rows = features.product_one_hot(metrics, category_id)
    rows = rows.withColumn("TotalSales", F.col("TotalSales").cast("double")).withColumn(
        "order_month_d", F.col("order_month").cast("double")
    )
    full = OneHotEncoder(inputCols=["level"], outputCols=["onehot"], dropLast=False).fit(rows)
    reduced = OneHotEncoder(inputCols=["level"], outputCols=["onehot_r"], dropLast=True).fit(rows)
    data = reduced.transform(full.transform(rows))
    data = VectorAssembler(inputCols=["onehot", "order_month_d"], outputCol="features").transform(data)
    data = VectorAssembler(inputCols=["onehot_r", "order_month_d"], outputCol="features_r").transform(data)
    data = cut_lineage(data)
    jobs = [((n, "TotalSales"), models.regressor(n, settings), "TotalSales") for n in models.REGRESSORS if n != "linear"]
    fitted = models.fit_many(jobs, data, settings.parallelism)
    linear = (
        models.regressor("linear", settings)
        .copy()
        .setLabelCol("TotalSales")
        .setFeaturesCol("features_r")
        .fit(data)
    )
    scored = data
    for name in models.REGRESSORS:
        if name == "linear":
            scored = linear.copy().setPredictionCol("p_linear").transform(scored)
        else:
            scored = models.predict(fitted[(name, "TotalSales")], scored, f"p_{name}")
    return scored


def predicted_sales_by_product(
    spark: SparkSession,
    folder: str,
    category_id: float = 1.4,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Per product of a category: each ensemble model's summed sales predictions and the total."""
    scored = _ensemble_predictions(metrics or _metrics(spark, folder), category_id, settings)
    sums = scored.groupBy("product_id").agg(
        *[F.sum(f"p_{n}").alias(n) for n in models.REGRESSORS]
    )
    total = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in models.REGRESSORS), F.lit(0.0))
    return sums.withColumn("total", total)


def ensemble_top_product(
    spark: SparkSession,
    folder: str,
    category_id: float = 1.4,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """The product whose summed predictions of the four models are highest (ties: lowest id).

    ``totals`` is a result of ``predicted_sales_by_product`` for the same category.
    """
    totals = totals or predicted_sales_by_product(spark, folder, category_id, settings)
    top = totals.orderBy(F.col("total").desc(), F.col("product_id").asc()).limit(1)
    return top.select(
        F.lit(float(category_id)).alias("category_id"), "product_id", F.col("total").alias("predicted_total")
    )


def naive_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Seven error measures per category of forecasting a month by the same month a year before."""
    monthly = monthly_category_sales_of(SalesTables.read(spark, folder))
    prev = monthly.select(
        "category_id",
        (F.col("year") + 1).alias("year"),
        "month",
        F.col("total_sales").alias("p"),
    )
    pairs = monthly.join(prev, ["category_id", "year", "month"], "inner")
    return pairs.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("pairs"), *error_aggregates("total_sales", "p", percentage=True)
    )


MONTHLY_FEATURES = [
    "category_id",
    "month",
    "sales_lag1",
    "sales_lag2",
    "sales_lag3",
    "quantity_lag1",
    "quantity_lag2",
    "quantity_lag3",
]


def monthly_demand_models(
    spark: SparkSession,
    folder: str,
    holdout_months: int = 6,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
) -> DataFrame:
    """Four regressors per target on calendar-month lags, holding out the latest months."""
    lagged = monthly_lag_features(monthly_category_sales_of(SalesTables.read(spark, folder)))
    idx = F.col("year") * 12 + F.col("month") - 1
    latest = lagged.agg(F.max(idx)).first()[0]
    rows = lagged.withColumn("is_test", idx > F.lit(latest - holdout_months))
    cmp = compare_regressors(rows, MONTHLY_FEATURES, ["total_sales", "total_quantity"], settings=settings)
    return cmp.scores.select("model", "target", "n_train", "n_test", "mae", "mse", "rmse", "r2")


def category_month_forecast(
    spark: SparkSession, folder: str, settings: models.ModelSettings = models.DEFAULT_SETTINGS
) -> DataFrame:
    """Next calendar month's sales and units per category from its last three months.

    Forest models are fitted on every row of the calendar-month lag table; each
    category's input is the month after the latest month of the range, with the latest
    three months as lags.
    """
    monthly = monthly_category_sales_of(SalesTables.read(spark, folder))
    lagged = monthly_lag_features(monthly).withColumn("is_test", F.lit(False))
    cmp = compare_regressors(
        lagged, MONTHLY_FEATURES, ["total_sales", "total_quantity"], names=("forest",), settings=settings
    )
    idx = F.col("year") * 12 + F.col("month") - 1
    latest = monthly.agg(F.max(idx)).first()[0]
    recent = monthly.withColumn("_back", F.lit(latest) - idx).where(F.col("_back") < 3)
    inputs = recent.groupBy("category_id").agg(
        *[F.max(F.when(F.col("_back") == k - 1, F.col("total_sales"))).alias(f"sales_lag{k}") for k in (1, 2, 3)],
        *[F.max(F.when(F.col("_back") == k - 1, F.col("total_quantity"))).alias(f"quantity_lag{k}") for k in (1, 2, 3)],
    )
    nxt = latest + 1
    inputs = inputs.withColumn("year", F.lit(nxt // 12).cast("int")).withColumn("month", F.lit(nxt % 12 + 1).cast("int"))
    scored = models.assemble(inputs, MONTHLY_FEATURES)
    sales_p = models.predict(cmp.fitted[("forest", "total_sales")], scored, "predicted_sales")
    both = models.predict(cmp.fitted[("forest", "total_quantity")], sales_p, "predicted_quantity")
    return both.select(
        "category_id", "year", F.col("month").cast("int").alias("month"), "predicted_sales", "predicted_quantity"
    )


# ---------------------------------------------------------------------------
# Feature selection and tuning of the sales model on (category, month)
# ---------------------------------------------------------------------------

TUNE_FEATURES = ["category_id", "order_month"]
# Boosting grid: rounds x learning rate x depth, searched in this order.
GRID_ROUNDS = (50, 100, 150)
GRID_RATES = (0.05, 0.1, 0.2)
GRID_DEPTHS = (3, 4, 5)
RIDGE_ALPHA = 0.1


def _tuning_rows(metrics: DataFrame) -> DataFrame:
    """Product metrics with the 20% hash split, features scaled by the training rows."""
    rows = _split(metrics, 0.2).withColumn("TotalSales", F.col("TotalSales").cast("double"))
    scaled = features.standardize(rows, TUNE_FEATURES, fit_on=rows.where(~F.col("is_test")))
    return cut_lineage(scaled)


def _importances(train: DataFrame, settings: models.ModelSettings) -> list[tuple[str, float]]:
    data = models.assemble(train, TUNE_FEATURES)
    forest = models.regressor("forest", settings).setLabelCol("TotalSales").fit(data)
    return list(zip(TUNE_FEATURES, [float(v) for v in forest.featureImportances.toArray()]))


def _selected(importances: list[tuple[str, float]]) -> list[str]:
    mean = sum(v for _, v in importances) / len(importances)
    return [f for f, v in importances if v >= mean]


def _kept(selection: DataFrame | None, train: DataFrame, settings: models.ModelSettings) -> list[str]:
    if selection is None:
        return _selected(_importances(train, settings))
    kept = {r["feature"] for r in selection.where("kept").collect()}
    return [f for f in TUNE_FEATURES if f in kept]


def sales_feature_selection(
    spark: SparkSession, folder: str, settings: models.ModelSettings = models.DEFAULT_SETTINGS, metrics: DataFrame | None = None
) -> DataFrame:
    """Forest importance of each sales feature; kept when at least the mean importance."""
    train = _tuning_rows(metrics or _metrics(spark, folder)).where(~F.col("is_test"))
    imp = _importances(train, settings)
    mean = sum(v for _, v in imp) / len(imp)
    return spark.createDataFrame(
        [(f, v, v >= mean) for f, v in imp], "feature string, importance double, kept boolean"
    )


def _ridge_model(train: DataFrame, cols: list[str]):
    data = models.assemble(train, cols)
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("TotalSales").alias("sd")).first()
    est = models.ridge(RIDGE_ALPHA, stats["n"], stats["sd"] or 1.0).setLabelCol("TotalSales")
    return est.fit(data)


def ridge_sales_coefficients(spark: SparkSession, folder: str, metrics: DataFrame | None = None) -> DataFrame:
    """Ridge (penalty 0.1, free intercept) coefficients on scaled category and month."""
    train = _tuning_rows(metrics or _metrics(spark, folder)).where(~F.col("is_test"))
    m = _ridge_model(train, TUNE_FEATURES)
    terms = [("intercept", float(m.intercept))] + [
        (c, float(v)) for c, v in zip(TUNE_FEATURES, m.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, coefficient double")


def _missed_in_tasks(grouped: DataFrame, feature_cols: list[str], jobs: list[tuple], rounds: list[int]) -> dict[tuple, list[float]]:
    """Squared held-out errors of every (family, rate, depth, fold) after each of ``rounds``, one task a fit."""
    penalties = dict(models.LEAF_PENALTY)

    def each(job: tuple, table: pd.DataFrame) -> pd.DataFrame:
        family, rate, depth, k = job
        table = table.dropna(subset=["TotalSales"]).rename(columns={"TotalSales": "y"})
        held = table[table["fold"] == k]
        predicted = boosted_predictions(table[table["fold"] != k], feature_cols, held, rounds, (rate, int(depth), penalties[family]))
        missed = held["n"].to_numpy() @ (held["y"].to_numpy()[:, None] - predicted) ** 2 + held["within"].sum()
        return pd.DataFrame({"family": [family], "rate": [rate], "depth": [depth], "held": [k], "missed": [missed.tolist()]})

    key = "family string, rate double, depth int, held int"
    asked = grouped.sparkSession.createDataFrame([(f, float(rate), d, k) for f, rate, d, k in jobs], key)
    # The fits are few and long, so each gets a task of its own.
    dealt = grouped.crossJoin(F.broadcast(asked)).repartition(len(jobs), *asked.columns)
    found = dealt.groupBy(*asked.columns).applyInPandas(each, f"{key}, missed array<double>").collect()
    return {(r.family, r.rate, r.depth, r.held): r.missed for r in found}


def _missed_by_job(grouped: DataFrame, jobs: list[tuple], rounds: list[int], parallelism: int) -> dict[tuple, list[float]]:
    """The same where the rows are too many for one task: one Spark fit for each job."""

    def held_out(job: tuple) -> tuple[tuple, list[float]]:
        family, rate, depth, k = job
        trees = BoostedTrees(rounds[-1], rate, depth, models.LEAF_PENALTY[family]).setLabelCol("TotalSales").setWeightCol("n")
        model = trees.fit(grouped.where(F.col("fold") != k))
        scored = grouped.where(F.col("fold") == k).withColumn("p", model.after_rounds(rounds))
        missed = [F.sum(F.col("n") * (F.col("TotalSales") - F.col("p")[i]) ** 2 + F.col("within")) for i in range(len(rounds))]
        return job, list(scored.agg(*missed).first())

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(held_out, jobs))


def grid_search(
    train: DataFrame,
    feature_cols: list[str],
    folds: int = 5,
    rounds=GRID_ROUNDS,
    rates=GRID_RATES,
    depths=GRID_DEPTHS,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
) -> list[tuple[str, int, float, int, float]]:
    """Family, rounds, rate, depth and mean held-out R2 over hash folds, in grid order.

    Boosting is sequential, so the model after r rounds is a prefix of the one after
    max(rounds): each family, rate, depth and fold is fitted once and scored after each of
    ``rounds``.  Rows with equal features are scored as one; the spread inside each group is
    added back to the held-out error.
    """
    rounds = sorted(rounds)
    ranked = sampling.rank_by_draw(train, PRODUCT_KEY, 42).withColumn("fold", (F.col("_rank") % folds).cast("int"))
    ranked = cut_lineage(ranked.select("fold", *feature_cols, "TotalSales"))
    spread = F.var_pop("TotalSales") * F.count("TotalSales")
    grouped = ranked.groupBy("fold", *feature_cols).agg(
        F.avg("TotalSales").alias("TotalSales"), F.count("TotalSales").cast("double").alias("n"), spread.alias("within")
    )
    grouped = cut_lineage(grouped.coalesce(1))
    total = {r["fold"]: r["v"] for r in ranked.groupBy("fold").agg(spread.alias("v")).collect()}
    jobs = [(f, rate, depth, k) for f in models.LEAF_PENALTY for rate in rates for depth in depths for k in sorted(total)]
    if grouped.count() * len(feature_cols) <= VALUES_IN_A_TASK:
        missed = _missed_in_tasks(grouped, feature_cols, jobs, rounds)
    else:
        missed = _missed_by_job(models.assemble(grouped, feature_cols), jobs, rounds, settings.parallelism)
    traces = {job: [1.0 - e / total[job[-1]] if total[job[-1]] else float(e == 0) for e in missed[job]] for job in jobs}
    return [
        (family, r, rate, depth, sum(traces[family, rate, depth, k][i] for k in total) / len(total))
        for family in models.LEAF_PENALTY
        for i, r in enumerate(rounds)
        for rate in rates
        for depth in depths
    ]


def _grid_table(spark: SparkSession, results: list[tuple]) -> DataFrame:
    best = {max((r for r in results if r[0] == family), key=lambda r: r[4]) for family in models.LEAF_PENALTY}
    return spark.createDataFrame(
        [(*r, r in best) for r in results],
        "family string, rounds int, learning_rate double, max_depth int, mean_r2 double, best boolean",
    )


def boosted_grid_search(
    spark: SparkSession,
    folder: str,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
    metrics: DataFrame | None = None,
    selection: DataFrame | None = None,
) -> DataFrame:
    """Five-fold cross-validated R2 of two families of boosted sales models over the 27-point grid.

    ``deep_boosting`` penalises leaf weights, ``boosting`` does not.  ``selection`` is a result of
    ``sales_feature_selection`` on the same tables; without it the features are selected here.
    """
    train = _tuning_rows(metrics or _metrics(spark, folder)).where(~F.col("is_test"))
    return _grid_table(spark, grid_search(train, _kept(selection, train, settings), settings=settings))


def tuned_sales_models(
    spark: SparkSession,
    folder: str,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
    grid: DataFrame | None = None,
    metrics: DataFrame | None = None,
    selection: DataFrame | None = None,
) -> DataFrame:
    """Test R2 of the tuned boosted models, least squares and ridge on the selected features.

    ``grid`` is a result of ``boosted_grid_search`` on the same tables and ``selection`` one of
    ``sales_feature_selection``; without them both are found here.
    """
    rows = _tuning_rows(metrics or _metrics(spark, folder))
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    selected = _kept(selection, train, settings)
    if grid is None:
        grid = _grid_table(spark, grid_search(train, selected, settings=settings))
    best = {r["family"]: (r["rounds"], r["learning_rate"], r["max_depth"]) for r in grid.where("best").collect()}
    train_rows = models.assemble(train, selected)
    fitted = {
        family: BoostedTrees(*setting, models.LEAF_PENALTY[family]).setLabelCol("TotalSales").fit(train_rows)
        for family, setting in best.items()
    }
    linear = models.regressor("linear", settings).setLabelCol("TotalSales").fit(train_rows)
    test_rows = models.assemble(test, selected)

    def r2_of(model) -> float:
        return evaluation.score_regression(models.predict(model, test_rows), "TotalSales").first()["r2"]

    out = [(family, r2_of(fitted[family]), *setting) for family, setting in best.items()]
    out += [("linear", r2_of(linear), None, None, None), ("ridge", r2_of(_ridge_model(train, selected)), None, None, None)]
    return spark.createDataFrame(out, "model string, r2 double, rounds int, learning_rate double, max_depth int")
