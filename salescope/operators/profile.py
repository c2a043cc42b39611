"""Column profiles: count, mean, spread, extremes, exact quartiles; text frequencies.

Exact quartiles need order statistics.  Instead of sorting a whole column in one task,
values are counted per distinct value, placed into about ``buckets`` ordered ranges
whose bounds come from a bounded approximate-quantile sketch, and only the few ranges
that hold a wanted rank are ordered.  Every pass is a partial aggregation or a window
over one range, so no task holds a whole column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, columns: list[str], value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows, dropping nulls."""
    cast = df.select(*[F.col(c).cast(value_type).alias(c) for c in columns])
    long = cast.unpivot([], columns, "column_name", "value")
    return long.where(F.col("value").isNotNull())


def exact_quantiles(
    long: DataFrame, probs=QUARTILES, buckets: int = 256, accuracy: int = 10_000
) -> DataFrame:
    """Per column_name, the linear-interpolation quantiles at ``probs`` (position q(n-1)).

    Returns (column_name, q, value).  Columns without values give no rows.
    """
    spark = long.sparkSession
    cuts = [i / buckets for i in range(1, buckets)]
    stats = (
        long.groupBy("column_name")
        .agg(F.count("value").alias("n"), F.percentile_approx("value", cuts, accuracy).alias("b"))
        .collect()
    )
    if not stats:
        return spark.createDataFrame([], "column_name string, q double, value double")
    bounds = F.create_map(
        *[x for r in stats for x in (F.lit(r["column_name"]), F.array(*[F.lit(float(v)) for v in r["b"]]))]
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.withColumn(
        "bucket",
        F.size(F.filter(F.element_at(bounds, F.col("column_name")), lambda b: b < F.col("value"))),
    )
    per_bucket = counts.groupBy("column_name", "bucket").agg(F.sum("c").alias("bc"))
    per_bucket = per_bucket.withColumn(
        "off", F.sum("bc").over(Window.partitionBy("column_name").orderBy("bucket")) - F.col("bc")
    )
    wanted = []
    for r in stats:
        n = r["n"]
        for q in probs:
            pos = q * (n - 1)
            k = int(math.floor(pos))
            wanted.append((r["column_name"], float(q), k, 0))
            wanted.append((r["column_name"], float(q), min(k + 1, n - 1), 1))
    targets = spark.createDataFrame(
        wanted,
        T.StructType(
            [
                T.StructField("column_name", T.StringType()),
                T.StructField("q", T.DoubleType()),
                T.StructField("rank", T.LongType()),
                T.StructField("side", T.IntegerType()),
            ]
        ),
    )
    located = (
        F.broadcast(targets)
        .join(per_bucket, "column_name")
        .where((F.col("rank") >= F.col("off")) & (F.col("rank") < F.col("off") + F.col("bc")))
        .select("column_name", "q", "rank", "side", "bucket", "off")
    )
    needed = F.broadcast(located.select("column_name", "bucket", "off").distinct())
    ordered = counts.join(needed, ["column_name", "bucket"]).withColumn(
        "hi",
        F.col("off")
        + F.sum("c").over(
            Window.partitionBy("column_name", "bucket")
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    hits = (
        ordered.join(F.broadcast(located.drop("off")), ["column_name", "bucket"])
        .where((F.col("rank") >= F.col("hi") - F.col("c")) & (F.col("rank") < F.col("hi")))
        .select("column_name", "q", "side", "value")
    )
    frac = {(r[0], float(q)): q * (r["n"] - 1) - math.floor(q * (r["n"] - 1)) for r in stats for q in probs}
    frac_df = spark.createDataFrame(
        [(c, q, f) for (c, q), f in frac.items()], "column_name string, q double, frac double"
    )
    pair = hits.groupBy("column_name", "q").agg(
        F.max(F.when(F.col("side") == 0, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("value"))).alias("hi"),
    )
    return pair.join(F.broadcast(frac_df), ["column_name", "q"]).select(
        "column_name", "q", (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac")).alias("value")
    )


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: count, mean, sample std, min, quartiles, max (nulls skipped)."""
    spark = df.sparkSession
    long = to_long(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quant = exact_quantiles(long)
    wide = quant.groupBy("column_name").agg(
        *[
            F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
            for q, name in zip(QUARTILES, ["p25", "p50", "p75"])
        ]
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(wide, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def text_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per text column: non-null count, distinct values, most frequent value, its count.

    Ties for the most frequent value go to the smallest value in binary order.
    """
    spark = df.sparkSession
    freq = to_long(df, columns, "string").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_col = freq.groupBy("column_name").agg(
        F.sum("c").cast("long").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct(F.negative(F.col("c")).alias("neg"), F.col("value"))).alias("_top"),
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("_top.value").alias("top"),
        F.negative(F.col("_top.neg")).cast("long").alias("freq"),
    )
