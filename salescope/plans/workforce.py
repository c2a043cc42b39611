"""Workforce jobs over the worker-productivity export."""

from __future__ import annotations

import os
import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.cleaning import day_code, department_code, lower_trim, nan_to_null
from salescope.functions.hashing import below_fraction, hash_draw
from salescope.operators import evaluation, features, models, profile, sampling
from salescope.operators import workforce as wf
from salescope.operators.scaling import PopulationScaler
from salescope.session import cut_lineage, work_path, write_table
from salescope.sources.tables import read_workers


def clean_records_of(spark: SparkSession, folder: str) -> DataFrame:
    return wf.clean_worker_records(read_workers(spark, folder))


def clean_worker_records(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, coded worker table, written to the work folder."""
    return write_table(clean_records_of(spark, folder), "worker_records")


def dropped_worker_records(spark: SparkSession, folder: str) -> DataFrame:
    """Worker records that cleaning drops, each with its reason."""
    return wf.dropped_worker_records(read_workers(spark, folder))


def distinct_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned department values."""
    return wf.distinct_departments(read_workers(spark, folder))


def department_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct cleaned departments."""
    return wf.department_count(read_workers(spark, folder))


def department_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """Dummy coding of the raw department text."""
    return features.department_dummies(read_workers(spark, folder))


def worker_stratified_split(
    spark: SparkSession, folder: str, fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Class-preserving hold-out split of the cleaned records."""
    split = sampling.stratified_split(
        clean_records_of(spark, folder), "target_met", "record_id", fraction, seed
    )
    return split.select("record_id", "target_met", "is_test")


def worker_cv_folds(spark: SparkSession, folder: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Five stratified cross-validation folds of the cleaned records."""
    dealt = sampling.stratified_folds(
        clean_records_of(spark, folder), "target_met", ["record_id"], folds, seed
    )
    return dealt.select("record_id", "target_met", "fold")


def worker_team_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of days each team and department met its target."""
    return wf.team_attainment(clean_records_of(spark, folder))


def weekday_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean productivity per cleaned department and weekday."""
    return wf.weekday_productivity(clean_records_of(spark, folder))


def profile_worker_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of the export's numeric columns."""
    view = wf.numeric_worker_view(read_workers(spark, folder))
    return profile.numeric_profile(view, wf.WORKER_NUMERIC_COLUMNS)


# ---------------------------------------------------------------------------
# Models of target attainment and productivity
# ---------------------------------------------------------------------------

ATTAINMENT_FEATURES = ["team", "department_code", "day_code"]


def _classifier(name: str, n_train: int, settings: models.ModelSettings):
    if name == "logistic":
        return models.logistic(n_train)
    if name == "forest":
        return models.forest_classifier(settings)
    return models.tree_classifier(settings)


def _attainment_models(
    spark: SparkSession,
    folder: str,
    settings: models.ModelSettings,
    names: tuple[str, ...] = ("logistic", "forest", "tree"),
):
    """Pipelines (train-fitted scaling, assembly, classifier) fitted on the 70% split."""
    clean = clean_records_of(spark, folder).withColumn("label", F.col("target_met").cast("double"))
    for c in ATTAINMENT_FEATURES:
        clean = clean.withColumn(c, F.col(c).cast("double"))
    split = cut_lineage(sampling.stratified_split(clean, "target_met", "record_id", 0.3, 42))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    n_train = train.count()

    def fit(name):
        pipe = Pipeline(
            stages=[
                PopulationScaler(inputCols=ATTAINMENT_FEATURES),
                VectorAssembler(inputCols=ATTAINMENT_FEATURES, outputCol="features"),
                _classifier(name, n_train, settings),
            ]
        )
        return name, pipe.fit(train)

    with ThreadPoolExecutor(max_workers=settings.parallelism) as pool:
        fitted = dict(pool.map(fit, names))
    return fitted, train, test


def target_attainment_models(
    spark: SparkSession,
    folder: str,
    settings: models.ModelSettings = models.DEFAULT_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Logistic, forest and tree classifiers of target met; per-class quality on test rows.

    The logistic pipeline is kept for ``target_attainment_probability`` in the new folder
    ``model_path``, by default one in the work folder.
    """
    fitted, _, test = _attainment_models(spark, folder, settings)
    fitted["logistic"].save(model_path or work_path(spark, "attainment_model"))
    parts = []
    for name in ("logistic", "forest", "tree"):
        report = evaluation.classification_report(fitted[name].transform(test), "label")
        parts.append(report.select(F.lit(name).alias("model"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logistic_attainment_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and coefficients of the logistic model on scaled team, department, day."""
    fitted, _, _ = _attainment_models(spark, folder, models.DEFAULT_SETTINGS, ("logistic",))
    m = fitted["logistic"].stages[-1]
    terms = [("intercept", float(m.intercept))] + [
        (c, float(v)) for c, v in zip(ATTAINMENT_FEATURES, m.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, coefficient double")


def target_attainment_probability(
    spark: SparkSession, folder: str, scenarios: DataFrame | None = None, model_path: str | None = None
) -> DataFrame:
    """Percent probability of meeting the target for (team, department, day) scenarios.

    Scenario text is cleaned and coded like the export; unknown codes give no row.  The
    fitted pipeline scales the codes with the training statistics, once.  It is the one that
    ``target_attainment_models`` kept at ``model_path``, or is fitted here without a path.
    """
    if scenarios is None:
        scenarios = spark.createDataFrame([(8, "sweing", "saturday")], "team bigint, department string, day string")
    if model_path is None:
        logistic = _attainment_models(spark, folder, models.DEFAULT_SETTINGS, ("logistic",))[0]["logistic"]
    else:
        logistic = PipelineModel.load(model_path)
    coded = scenarios.select(
        F.col("team").cast("long").alias("team"),
        "department",
        "day",
        department_code(F.col("department")).alias("department_code"),
        day_code(F.col("day")).alias("day_code"),
    ).dropna(subset=["team", "department_code", "day_code"])
    inputs = coded.select(
        "team",
        "department",
        "day",
        *[F.col(c).cast("double").alias(f"_{c}") for c in ATTAINMENT_FEATURES],
    )
    for c in ATTAINMENT_FEATURES:
        inputs = inputs.withColumnRenamed(c, f"_raw_{c}").withColumnRenamed(f"_{c}", c)
    scored = logistic.transform(inputs)
    return scored.select(
        F.col("_raw_team").alias("team"),
        "department",
        "day",
        (F.lit(100.0) * vector_to_array("probability")[1]).alias("probability_pct"),
    )


def attainment_pipeline(n_train: int) -> Pipeline:
    """Scale the attainment features on the training rows, assemble, fit the logistic model."""
    return Pipeline(
        stages=[
            PopulationScaler(inputCols=ATTAINMENT_FEATURES),
            VectorAssembler(inputCols=ATTAINMENT_FEATURES, outputCol="features"),
            models.logistic(n_train),
        ]
    )


def attainment_cross_validation(
    spark: SparkSession, folder: str, folds: int = 5, settings: models.ModelSettings = models.DEFAULT_SETTINGS
) -> DataFrame:
    """Accuracy of the scaled logistic pipeline on each of five stratified folds.

    The pipeline's scaler is refitted on the four training folds of every split.
    """
    clean = clean_records_of(spark, folder).withColumn("label", F.col("target_met").cast("double"))
    for c in ATTAINMENT_FEATURES:
        clean = clean.withColumn(c, F.col(c).cast("double"))
    dealt = cut_lineage(sampling.stratified_folds(clean, "target_met", ["record_id"], folds, 42))

    def one(k: int) -> DataFrame:
        train = dealt.where(F.col("fold") != k)
        model = attainment_pipeline(train.count()).fit(train)
        acc = evaluation.accuracy(model.transform(dealt.where(F.col("fold") == k)), "label")
        return acc.select(F.lit(k).cast("int").alias("fold"), F.col("n").alias("n_test"), "accuracy")

    with ThreadPoolExecutor(max_workers=settings.parallelism) as pool:
        parts = list(pool.map(one, range(1, folds + 1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def productivity_model(
    spark: SparkSession, folder: str, settings: models.ModelSettings = models.DEFAULT_SETTINGS
):
    """Forest of actual productivity on raw department dummies, team and target.

    Returns the scored test records and the training row count.
    """
    raw_columns = spark.read.parquet(os.path.join(folder, "worker_days.parquet")).columns
    if "actual_productivity" not in raw_columns:
        warnings.warn("worker export has no actual_productivity column; productivity model skipped")
        return None
    workers = read_workers(spark, folder)
    levels = sorted(
        r[0] for r in workers.select("department").distinct().collect() if r[0] is not None
    )
    dummy_levels = levels[1:]
    rows = workers.select(
        "record_id",
        "department",
        "team",
        nan_to_null(F.col("targeted_productivity")).alias("targeted_productivity"),
        nan_to_null(F.col("actual_productivity")).alias("actual_productivity"),
    ).dropna(subset=["team", "targeted_productivity", "actual_productivity"])
    dummy_cols = []
    for i, level in enumerate(dummy_levels):
        name = f"_dept_{i}"
        rows = rows.withColumn(name, F.coalesce((F.col("department") == F.lit(level)).cast("double"), F.lit(0.0)))
        dummy_cols.append(name)
    rows = rows.withColumn("is_test", below_fraction(hash_draw(42, "record_id"), 0.2))
    data = cut_lineage(models.assemble(rows, dummy_cols + ["team", "targeted_productivity"]))
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    model = models.regressor("forest", settings).setLabelCol("actual_productivity").fit(train)
    return models.predict(model, test), train.count()


def productivity_regression(
    spark: SparkSession, folder: str, settings: models.ModelSettings = models.DEFAULT_SETTINGS
) -> DataFrame:
    """Test mean squared error of the 100-tree productivity forest; no row without a label."""
    result = productivity_model(spark, folder, settings)
    if result is None:
        return spark.createDataFrame([], "n_train bigint, n_test bigint, mse double")
    return productivity_error(*result)


def productivity_error(scored: DataFrame, n_train: int) -> DataFrame:
    """Row counts and test mean squared error of scored productivity records."""
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("actual_productivity") - F.col("prediction")) ** 2).alias("mse"),
    )


#: Working conditions that may explain a team's productivity; the first two are categories.
CONDITIONS = ["department", "day", "team", "targeted_productivity", "smv", "wip", "over_time", "incentive", "no_of_workers"]


def _condition_features(rows: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """``rows`` with every condition as numbers, and the columns that stand for each condition.

    A category has one column per value, all 0 where it is null.  A missing number becomes less
    than every recorded one, so that trees can tell it apart.
    """
    columns = {}
    for c in CONDITIONS[:2]:
        rows = rows.withColumn(c, lower_trim(F.col(c)))
        levels = sorted(r[0] for r in rows.where(F.col(c).isNotNull()).select(c).distinct().collect())
        columns[c] = [f"_{c}_{i}" for i in range(len(levels))]
        rows = rows.withColumns({name: F.coalesce((F.col(c) == level).cast("double"), F.lit(0.0)) for name, level in zip(columns[c], levels)})
    numbers = CONDITIONS[2:]
    rows = rows.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in numbers})
    least = rows.agg(*[F.min(c).alias(c) for c in numbers]).first()
    return rows.fillna({c: (least[c] or 0.0) - 1 for c in numbers}), columns | {c: [c] for c in numbers}


def productivity_drivers(
    spark: SparkSession, folder: str, settings: models.ModelSettings = models.DEFAULT_SETTINGS
) -> DataFrame:
    """How much worse productivity is predicted without each recorded working condition.

    One forest learns from all conditions and one more from all but each; they are compared on
    the test records.  No rows without a label column.
    """
    schema = "input string, n_test bigint, mse_mean double, mse_all double, mse_without double"
    if "actual_productivity" not in spark.read.parquet(os.path.join(folder, "worker_days.parquet")).columns:
        warnings.warn("worker export has no actual_productivity column; productivity drivers skipped")
        return spark.createDataFrame([], schema)
    known = ["team", "targeted_productivity", "actual_productivity"]
    workers = read_workers(spark, folder)
    workers = workers.withColumns({c: nan_to_null(F.col(c)) for c in known[1:]}).dropna(subset=known)
    rows, columns = _condition_features(workers)
    sets = {"all": CONDITIONS} | {f"without_{c}": [d for d in CONDITIONS if d != c] for c in CONDITIONS}
    for name, inputs in sets.items():
        rows = models.assemble(rows, [column for c in inputs for column in columns[c]], out=name)
    rows = rows.withColumn("is_test", below_fraction(hash_draw(42, "record_id"), 0.2))
    rows = rows.select("record_id", "is_test", "actual_productivity", *sets)
    # Forests draw their samples by the order of rows, which the input's files leave open.
    data = cut_lineage(rows.repartition("record_id").sortWithinPartitions("record_id", "actual_productivity"))
    train, scored = data.where(~F.col("is_test")), data.where("is_test")
    jobs = [(name, models.regressor("forest", settings).setFeaturesCol(name), "actual_productivity") for name in sets]
    for name, model in models.fit_many(jobs, train, settings.parallelism).items():
        scored = models.predict(model, scored, f"_{name}")
    usual = train.agg(F.avg("actual_productivity")).first()[0]
    error = lambda predicted: F.avg((F.col("actual_productivity") - predicted) ** 2)
    errors = scored.agg(F.count(F.lit(1)).alias("n"), error(F.lit(usual)).alias("mean"), *[error(F.col(f"_{name}")).alias(name) for name in sets]).first()
    return spark.createDataFrame([(c, errors["n"], errors["mean"], errors["all"], errors[f"without_{c}"]) for c in CONDITIONS], schema)


def productivity_points(scored: DataFrame) -> DataFrame:
    """Actual against predicted productivity per test record."""
    return scored.select(
        "record_id", F.col("actual_productivity").alias("actual"), F.col("prediction").alias("predicted")
    )


def actual_vs_predicted_productivity(
    spark: SparkSession, folder: str, settings: models.ModelSettings = models.DEFAULT_SETTINGS
) -> DataFrame:
    """Actual and predicted productivity of each test record of the productivity forest."""
    result = productivity_model(spark, folder, settings)
    if result is None:
        return spark.createDataFrame([], "record_id bigint, actual double, predicted double")
    return productivity_points(result[0])
