"""Scoring of fitted models: regression error tables and classification reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.errors import error_aggregates


def score_regression(scored: DataFrame, label: str, prediction: str = "prediction", percentage=False) -> DataFrame:
    """One row: n and the error measures of ``prediction`` against ``label``."""
    return scored.agg(F.count(F.lit(1)).alias("n"), *error_aggregates(label, prediction, percentage))


def classification_report(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and macro/weighted means.

    Built from the (actual, predicted) count table, which has at most classes^2 rows.
    Undefined ratios count as 0.
    """
    pairs = scored.select(
        F.col(label).cast("int").alias("y"), F.col(prediction).cast("int").alias("p")
    )
    counts = pairs.groupBy("y", "p").agg(F.count(F.lit(1)).alias("c"))
    classes = counts.select(F.col("y").alias("k")).union(counts.select(F.col("p").alias("k"))).distinct()
    tp = counts.where(F.col("y") == F.col("p")).select(F.col("y").alias("k"), F.col("c").alias("tp"))
    support = counts.groupBy(F.col("y").alias("k")).agg(F.sum("c").alias("support"))
    predicted = counts.groupBy(F.col("p").alias("k")).agg(F.sum("c").alias("pred"))
    per = (
        classes.join(tp, "k", "left")
        .join(support, "k", "left")
        .join(predicted, "k", "left")
        .fillna(0, ["tp", "support", "pred"])
    )
    precision = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    per = per.withColumn("f1", f1).select(
        F.col("k").cast("string").alias("label"),
        "precision",
        "recall",
        "f1",
        F.col("support").cast("long").alias("support"),
        "tp",
    )
    total = F.sum("support")
    macro = per.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.cast("long").alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        total.cast("long").alias("support"),
    )
    acc = F.sum("tp") / total
    accuracy = per.agg(
        F.lit("accuracy").alias("label"),
        acc.alias("precision"),
        acc.alias("recall"),
        acc.alias("f1"),
        total.cast("long").alias("support"),
    )
    return per.drop("tp").unionByName(macro).unionByName(weighted).unionByName(accuracy)


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n and the share of correct labels."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")).alias(
            "accuracy"
        ),
    )
