"""Repeatable hold-out splits and cross-validation folds.

Draws come from ``functions.hashing.hash_draw``, so a row's side of a split depends on its
key only.  Exact-size splits rank rows within a class by (draw, key) without putting a
class into one task: the draw's top bits cut each class into ordered ranges, a tiny
table of range counts gives each range its offset, and rows are numbered inside ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.hashing import below_fraction, hash_draw

RANGE_BITS = 10


def hash_split(df: DataFrame, keys: list[str], fraction: float, seed: int = 42) -> DataFrame:
    """Add ``is_test``: true when the key's draw is below ``fraction`` of the 32-bit range."""
    return df.withColumn("is_test", below_fraction(hash_draw(seed, *keys), fraction))


def rank_in_ranges(
    df: DataFrame, group: list[str], ranges: list[Column], order: list[Column]
) -> DataFrame:
    """Add ``_pos`` (0-based position within ``group`` by ``order``) and ``_group_n``.

    ``ranges`` are coarse expressions that sort the same way as the leading ``order``
    keys.  Rows are numbered inside each (group, range) and shifted by the number of
    rows in earlier ranges, taken from a small table of range counts.  So the widest
    window holds one range, never a whole group.  The offsets table is an aggregate of
    one row per (group, range); AQE broadcasts it once its measured size is known.
    """
    range_names = [f"_rg{i}" for i in range(len(ranges))]
    d = df
    for name, expr in zip(range_names, ranges):
        d = d.withColumn(name, expr)
    keys = group + range_names
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rc"))
    if group:
        by_group = Window.partitionBy(*group)
        offsets = counts.select(
            *keys,
            (F.sum("_rc").over(by_group.orderBy(*range_names)) - F.col("_rc")).alias("_off"),
            F.sum("_rc").over(by_group).alias("_group_n"),
        )
    else:
        # One row per range: the running offsets are computed on the driver.
        rows = sorted(counts.collect(), key=lambda r: tuple(r[k] for k in range_names))
        total = sum(r["_rc"] for r in rows)
        running, table = 0, []
        for r in rows:
            table.append(tuple(r[k] for k in range_names) + (running, total))
            running += r["_rc"]
        schema = T.StructType(
            [T.StructField(k, counts.schema[k].dataType) for k in range_names]
            + [T.StructField("_off", T.LongType()), T.StructField("_group_n", T.LongType())]
        )
        offsets = F.broadcast(d.sparkSession.createDataFrame(table, schema))
    return (
        d.join(offsets, keys)
        .withColumn(
            "_pos",
            F.col("_off") + F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1,
        )
        .drop(*range_names, "_off")
    )


def rank_by_draw(
    df: DataFrame, keys: list[str], seed: int = 42, class_col: str | None = None
) -> DataFrame:
    """Add ``_rank`` (0-based rank by (draw, keys) within the class) and ``_class_n``."""
    d = df.withColumn("_h", hash_draw(seed, *keys))
    group = []
    if class_col:
        d = d.withColumn("_class", F.col(class_col))
        group = ["_class"]
    order = [F.col("_h")] + [F.col(k) for k in keys]
    ranked = rank_in_ranges(d, group, [F.shiftright(F.col("_h"), 32 - RANGE_BITS)], order)
    out = ranked.withColumnRenamed("_pos", "_rank").withColumnRenamed("_group_n", "_class_n")
    return out.drop("_h", *group)


def stratified_split(
    df: DataFrame, class_col: str, key: str, fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``is_test``: the first ceil(fraction x n) rows of each class by (draw, key)."""
    ranked = rank_by_draw(df, [key], seed, class_col)
    quota = F.ceil(F.lit(float(fraction)) * F.col("_class_n"))
    return ranked.withColumn("is_test", F.col("_rank") < quota).drop("_rank", "_class_n")


def stratified_folds(
    df: DataFrame, class_col: str | None, keys: list[str], folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add ``fold`` (1..folds): rank within class by (draw, key), dealt round-robin."""
    ranked = rank_by_draw(df, keys, seed, class_col)
    return ranked.withColumn("fold", (F.col("_rank") % folds + 1).cast("int")).drop(
        "_rank", "_class_n"
    )
