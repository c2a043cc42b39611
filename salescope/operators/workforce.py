"""Worker-export cleaning and attainment rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.cleaning import clean_department, day_code, department_code, nan_to_null

CLEAN_COLUMNS = [
    "record_id",
    "team",
    "department_code",
    "day_code",
    "targeted_productivity",
    "actual_productivity",
    "target_met",
]


def clean_worker_records(workers: DataFrame) -> DataFrame:
    """Coded, complete worker records with a target-met label.

    department is lower-cased and stripped before coding; day is only lower-cased, so a
    padded weekday is unmapped.  NaN productivity counts as missing.  Rows missing team,
    a code or either productivity are dropped; meeting the target exactly counts as met.
    """
    coded = workers.select(
        "record_id",
        "team",
        department_code(F.col("department")).alias("department_code"),
        day_code(F.col("day")).alias("day_code"),
        nan_to_null(F.col("targeted_productivity")).alias("targeted_productivity"),
        nan_to_null(F.col("actual_productivity")).alias("actual_productivity"),
    )
    complete = coded.dropna(
        how="any",
        subset=["team", "department_code", "day_code", "targeted_productivity", "actual_productivity"],
    )
    return complete.withColumn(
        "target_met",
        (F.col("actual_productivity") >= F.col("targeted_productivity")).cast("int"),
    ).select(*CLEAN_COLUMNS)


def dropped_worker_records(workers: DataFrame) -> DataFrame:
    """Records that ``clean_worker_records`` drops, with the first reason that applies."""
    missing = {
        "null_team": F.col("team").isNull(),
        "null_department": F.col("department").isNull(),
        "unknown_department": department_code(F.col("department")).isNull(),
        "null_day": F.col("day").isNull(),
        "unknown_day": day_code(F.col("day")).isNull(),
        "null_target": nan_to_null(F.col("targeted_productivity")).isNull(),
        "null_actual": nan_to_null(F.col("actual_productivity")).isNull(),
    }
    reason = F.coalesce(*[F.when(applies, F.lit(name)) for name, applies in missing.items()])
    return workers.select("record_id", "department", "day", reason.alias("reason")).where("reason is not null")


def distinct_departments(workers: DataFrame) -> DataFrame:
    """Department values after lower-casing and stripping; null is one value."""
    return workers.select(clean_department(F.col("department")).alias("department")).distinct()


def department_count(workers: DataFrame) -> DataFrame:
    """Number of distinct cleaned, non-null departments."""
    return workers.agg(
        F.count_distinct(clean_department(F.col("department"))).alias("departments")
    )


def team_attainment(clean: DataFrame) -> DataFrame:
    """Per team and department: days, days met, rate and mean productivities."""
    return clean.groupBy("team", "department_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("target_met").cast("long").alias("met"),
        (F.sum("target_met") / F.count(F.lit(1))).alias("rate"),
        F.avg("actual_productivity").alias("mean_actual"),
        F.avg("targeted_productivity").alias("mean_target"),
    )


def weekday_productivity(clean: DataFrame) -> DataFrame:
    """Per department and weekday code: days, mean productivities and met rate."""
    return clean.groupBy("department_code", "day_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("actual_productivity").alias("mean_actual"),
        F.avg("targeted_productivity").alias("mean_target"),
        F.avg(F.col("target_met").cast("double")).alias("met_rate"),
    )


WORKER_NUMERIC_COLUMNS = [
    "team",
    "targeted_productivity",
    "smv",
    "wip",
    "over_time",
    "incentive",
    "no_of_workers",
    "actual_productivity",
]


def numeric_worker_view(workers: DataFrame) -> DataFrame:
    """The numeric export columns as doubles, NaN turned into null."""
    return workers.select(
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in WORKER_NUMERIC_COLUMNS]
    )
