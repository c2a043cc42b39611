"""Model presets and scoring against closed forms, hand cases and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.functions.errors import rate_r2
from salescope.operators.boosting import BoostedTrees
from salescope.operators import evaluation, models


@pytest.fixture(scope="module")
def linear_data(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 2))
    y = 3 * x[:, 0] - 2 * x[:, 1] + 5 + rng.normal(scale=0.3, size=400)
    rows = [(i, float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, y double")
    return x, y, models.assemble(df, ["x1", "x2"]).cache()


def test_linear_matches_least_squares(linear_data):
    x, y, df = linear_data
    m = models.regressor("linear").setLabelCol("y").fit(df)
    design = np.column_stack([np.ones(len(x)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert abs(m.intercept - coef[0]) < 1e-6
    assert np.allclose(m.coefficients.toArray(), coef[1:], atol=1e-6)


def test_ridge_matches_closed_form(linear_data):
    x, y, df = linear_data
    m = models.ridge(0.1, len(y), float(np.std(y, ddof=1))).setLabelCol("y").fit(df)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 0.1 * np.eye(2), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w
    assert np.allclose(m.coefficients.toArray(), w, atol=1e-6)
    assert abs(m.intercept - b) < 1e-6


def test_logistic_is_stationary(linear_data):
    x, y, df = linear_data
    lab = (y > np.median(y)).astype(float)
    data = df.withColumn("label", (F.col("y") > float(np.median(y))).cast("double"))
    m = models.logistic(len(lab)).fit(data)
    w, b = m.coefficients.toArray(), m.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - lab) + w
    assert np.abs(grad_w).max() < 1e-4 and abs(np.sum(p - lab)) < 1e-4


def test_prefix_rounds_equal_direct_fits(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, size=300)
    y = np.where(x < 3, 1.0, np.where(x < 7, 5.0, 2.0)) + rng.normal(scale=0.2, size=300)
    df = models.assemble(
        spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double"), ["x"]
    ).cache()
    train, test = df.limit(200), df.exceptAll(df.limit(200))
    full = BoostedTrees(12, 0.1, 2).setLabelCol("y").fit(train)
    for i, r in enumerate((4, 12)):
        direct = BoostedTrees(r, 0.1, 2).setLabelCol("y").fit(train)
        scored = models.predict(direct, test.withColumn("staged", full.after_rounds([4, 12])[i]))
        assert scored.agg(F.max(F.abs(F.col("staged") - F.col("prediction")))).first()[0] < 1e-9


def test_forest_predictions_inside_training_range(linear_data):
    _, y, df = linear_data
    small = models.ModelSettings(forest_trees=10, forest_depth=5)
    m = models.regressor("forest", small).setLabelCol("y").fit(df)
    preds = [r[0] for r in models.predict(m, df).select("prediction").collect()]
    assert min(preds) >= y.min() - 1e-9 and max(preds) <= y.max() + 1e-9


def test_error_measures_hand_case(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0), (400.0, 400.0)], "y double, p double")
    r = evaluation.score_regression(df, "y", "p", percentage=True).first()
    expected = [10, 166.666667, 12.909944, 0.989286, 6.666667, 0.0, 8.164966]
    got = [r["mae"], r["mse"], r["rmse"], r["r2"], r["mape"], r["mpe"], r["rmspe"]]
    assert np.allclose(got, expected, atol=1e-6)
    assert r["zero_actuals"] == 0


def test_constant_actuals_r2(spark):
    perfect = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "y double, p double")
    assert evaluation.score_regression(perfect, "y", "p").first()["r2"] == 1.0
    assert evaluation.score_regression(off, "y", "p").first()["r2"] == 0.0


def test_rating_bands(spark):
    df = spark.createDataFrame([(0.8,), (0.6,), (0.3,), (-1.0,), (float("nan"),)], "r double")
    got = [r[0] for r in df.select(rate_r2(F.col("r"))).collect()]
    assert got == ["Excellent (80-100%)", "Good (60-80%)", "Moderate (30-60%)", "Poor (0-30%)", "Poor (0-30%)"]


def test_classification_report_hand_case(spark):
    pairs = [(1, 1), (1, 1), (1, 0), (0, 0), (0, 1), (0, 0), (0, 0)]
    df = spark.createDataFrame(pairs, "y int, p int")
    got = {r["label"]: r for r in evaluation.classification_report(df, "y", "p").collect()}
    assert got["1"]["precision"] == pytest.approx(2 / 3) and got["1"]["recall"] == pytest.approx(2 / 3)
    assert got["0"]["precision"] == pytest.approx(3 / 4) and got["0"]["recall"] == pytest.approx(3 / 4)
    assert got["accuracy"]["f1"] == pytest.approx(5 / 7) and got["accuracy"]["support"] == 7
    assert got["macro avg"]["f1"] == pytest.approx((2 / 3 + 3 / 4) / 2)
    weighted = (3 * (2 / 3) + 4 * (3 / 4)) / 7
    assert got["weighted avg"]["precision"] == pytest.approx(weighted)
    never = spark.createDataFrame([(1, 0), (0, 0)], "y int, p int")
    zero = {r["label"]: r for r in evaluation.classification_report(never, "y", "p").collect()}
    assert zero["1"]["precision"] == 0.0 and zero["1"]["f1"] == 0.0


def test_population_scaler_in_pipeline(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    from salescope.operators.scaling import PopulationScaler

    df = spark.createDataFrame([(1.0, 5.0, 0.0), (2.0, 5.0, 1.0), (3.0, 5.0, 1.0)], "x double, c double, label double")
    scaler = PopulationScaler(inputCols=["x", "c"]).fit(df)
    got = [(round(r["x"], 6), r["c"]) for r in scaler.transform(df).orderBy("x").collect()]
    assert got == [(-1.224745, 0.0), (0.0, 0.0), (1.224745, 0.0)]
    pipe = Pipeline(stages=[PopulationScaler(inputCols=["x"]), VectorAssembler(inputCols=["x"], outputCol="features"), models.logistic(3)])
    assert pipe.fit(df).transform(df).count() == 3


def test_scaled_pipeline_saves_and_loads(spark):
    import os
    import tempfile

    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import VectorAssembler

    from salescope.operators.scaling import PopulationScaler

    df = spark.createDataFrame([(1.0, 0.0), (2.0, 1.0), (3.0, 1.0), (4.0, 0.0)], "x double, label double")
    pipe = Pipeline(stages=[PopulationScaler(inputCols=["x"]), VectorAssembler(inputCols=["x"], outputCol="features"), models.logistic(4)])
    model = pipe.fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="pipe-"), "m")
    model.write().save(path)
    back = PipelineModel.load(path)
    a = [r["probability"][1] for r in model.transform(df).collect()]
    b = [r["probability"][1] for r in back.transform(df).collect()]
    assert a == b
