"""Population-standard-deviation scaling as an MLlib Estimator.

MLlib's ``StandardScaler`` divides by the sample standard deviation; the analyses here
scale by the population deviation (divisor n) and map constant columns to 0.  As an
``Estimator`` it sits in a ``Pipeline``, is refitted with every fit (for example on each
cross-validation fold) and is saved and loaded with the pipeline.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PopulationScalerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column by (x - mean) / population std fitted on training rows.

    A column without values has mean NaN and becomes null; a constant one becomes 0.
    """

    means = Param(Params._dummy(), "means", "per-column means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "per-column population deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for c, mean, sd in zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            x = F.col(c).cast("double")
            if math.isnan(mean):
                expr = F.lit(None).cast("double")
            elif not sd or math.isnan(sd):
                expr = F.when(x.isNotNull(), F.lit(0.0))
            else:
                expr = (x - F.lit(mean)) / F.lit(sd)
            out = out.withColumn(c, expr)
        return out


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of per-column mean and population standard deviation (one aggregation)."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        row = dataset.agg(
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()

        def num(v):
            return float("nan") if v is None else float(v)

        return PopulationScalerModel(
            inputCols=cols,
            means=[num(row[f"m{i}"]) for i in range(len(cols))],
            stds=[num(row[f"s{i}"]) for i in range(len(cols))],
        )
