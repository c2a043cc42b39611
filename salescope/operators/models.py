"""MLlib estimators with the settings of the analyses, and helpers to fit and score them.

The four regressors every demand and value analysis compares:

* ``forest``        – 100 bootstrapped regression trees, every feature tried at each split
* ``boosting``      – 100 rounds of depth-3 trees, learning rate 0.1, squared loss
* ``deep_boosting`` – 100 rounds of depth-6 trees, learning rate 0.3, leaf weight penalty 1
* ``linear``        – least squares with intercept (normal equations)

The boosted ones come from ``salescope.operators.boosting``, the forest from
``salescope.operators.forests``; the forests' depth is capped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.boosting import BoostedTrees
from salescope.operators.forests import Forest

REGRESSORS = ("forest", "boosting", "deep_boosting", "linear")


@dataclass(frozen=True)
class ModelSettings:
    """Hyper-parameters of the four regressors and the classifiers."""

    forest_trees: int = 100
    forest_depth: int = 10
    max_bins: int = 64
    boosting_rounds: int = 100
    boosting_rate: float = 0.1
    boosting_depth: int = 3
    deep_rounds: int = 100
    deep_rate: float = 0.3
    deep_depth: int = 6
    tree_depth: int = 30
    seed: int = 42
    parallelism: int = 8


DEFAULT_SETTINGS = ModelSettings()


#: Leaf weight penalty of the two boosted regressors.
LEAF_PENALTY = {"boosting": 0.0, "deep_boosting": 1.0}


def regressor(name: str, settings: ModelSettings = DEFAULT_SETTINGS) -> Estimator:
    """One of the four regressors, reading ``features`` and ``label``."""
    if name == "forest":
        return Forest(settings.forest_trees, settings.forest_depth, settings.max_bins, settings.seed)
    if name == "boosting":
        return BoostedTrees(settings.boosting_rounds, settings.boosting_rate, settings.boosting_depth, LEAF_PENALTY[name])
    if name == "deep_boosting":
        return BoostedTrees(settings.deep_rounds, settings.deep_rate, settings.deep_depth, LEAF_PENALTY[name])
    if name == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="auto", standardization=False)
    raise ValueError(f"unknown regressor {name!r}")


def ridge(alpha: float, n_rows: int, label_std: float) -> LinearRegression:
    """Least squares plus ``alpha`` x |w|^2 (intercept unpenalised) on unscaled features.

    MLlib minimises SSE / 2n + regParam / 2 x |w|^2 after dividing the label by its
    sample standard deviation, so the equivalent regParam is alpha x sd(y) / n.
    """
    return LinearRegression(
        regParam=alpha * label_std / n_rows,
        elasticNetParam=0.0,
        standardization=False,
        solver="normal",
    )


def logistic(n_rows: int, c: float = 1.0) -> LogisticRegression:
    """L2 logistic regression minimising |w|^2 / (2C) + summed log loss (intercept free).

    MLlib averages the log loss, so regParam = 1 / (C n).
    """
    return LogisticRegression(
        regParam=1.0 / (c * n_rows),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=1000,
        tol=1e-10,
    )


def forest_classifier(settings: ModelSettings = DEFAULT_SETTINGS) -> RandomForestClassifier:
    """100 Gini trees on bootstrap samples, square root of the feature count per split."""
    return RandomForestClassifier(
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        maxBins=settings.max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        seed=settings.seed,
    )


def tree_classifier(settings: ModelSettings = DEFAULT_SETTINGS) -> DecisionTreeClassifier:
    """One Gini tree grown to MLlib's depth limit."""
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=settings.tree_depth, maxBins=settings.max_bins, seed=settings.seed
    )


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Pack ``features`` into one vector column (cast to double)."""
    typed = df
    for c in features:
        typed = typed.withColumn(c, F.col(c).cast("double"))
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(typed)


def fit_many(
    jobs: list[tuple[object, Estimator, str]], train: DataFrame, parallelism: int = 4
) -> dict[object, Model]:
    """Fit ``(key, estimator, label column)`` jobs on ``train``, a few at a time.

    MLlib fits are driver-scheduled chains of small jobs; running several side by side
    keeps the executors busy.
    """

    def fit(job):
        key, est, label = job
        return key, est.copy().setLabelCol(label).fit(train)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(fit, jobs))


def predict(model: Model, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Score ``df`` into column ``out``."""
    return model.copy().setPredictionCol(out).transform(df)
