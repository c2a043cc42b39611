"""Reference SQL for the workforce jobs, over a view named ``worker_days`` (DuckDB)."""

from __future__ import annotations

from salescope.functions.cleaning import DAY_CODES, DEPARTMENT_CODES
from salescope.plans.sales_sql import WHITESPACE_SQL, hash_draw_sql, numeric_profile_sql


def _case(expr: str, mapping: dict[str, int]) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    return f"CASE {expr} {arms} END"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


CLEAN_DEPARTMENT_SQL = f"trim(lower(department), {WHITESPACE_SQL})"

_CLEAN = f"""
clean AS (
  SELECT record_id, team, department_code, day_code, targeted_productivity, actual_productivity,
         (actual_productivity >= targeted_productivity)::INT AS target_met
  FROM (
    SELECT record_id, team,
           {_case(CLEAN_DEPARTMENT_SQL, DEPARTMENT_CODES)}::INT AS department_code,
           {_case('lower(day)', DAY_CODES)}::INT AS day_code,
           {_nan_null('targeted_productivity')} AS targeted_productivity,
           {_nan_null('actual_productivity')} AS actual_productivity
    FROM worker_days)
  WHERE team IS NOT NULL AND department_code IS NOT NULL AND day_code IS NOT NULL
    AND targeted_productivity IS NOT NULL AND actual_productivity IS NOT NULL)"""

CLEAN_WORKER_RECORDS_SQL = "WITH" + _CLEAN + "\nSELECT * FROM clean"

DISTINCT_DEPARTMENTS_SQL = f"SELECT DISTINCT {CLEAN_DEPARTMENT_SQL} AS department FROM worker_days"

DEPARTMENT_COUNT_SQL = (
    f"SELECT count(DISTINCT {CLEAN_DEPARTMENT_SQL})::BIGINT AS departments FROM worker_days"
)

DEPARTMENT_DUMMIES_SQL = """
WITH lv AS (SELECT min(department) AS first, count(DISTINCT department) AS levels FROM worker_days)
SELECT record_id, department,
       CASE WHEN department IS NULL OR department = lv.first THEN NULL ELSE department END
         AS dummy_level,
       (lv.levels - 1)::INT AS dummies
FROM worker_days, lv"""

WORKER_STRATIFIED_SPLIT_SQL = (
    "WITH"
    + _CLEAN
    + f""",
ranked AS (
  SELECT record_id, target_met,
         row_number() OVER (PARTITION BY target_met
                            ORDER BY {hash_draw_sql(42, 'record_id')}, record_id) - 1 AS rk,
         count(*) OVER (PARTITION BY target_met) AS n
  FROM clean)
SELECT record_id, target_met, rk < ceil(0.3 * n) AS is_test FROM ranked"""
)

WORKER_CV_FOLDS_SQL = (
    "WITH"
    + _CLEAN
    + f"""
SELECT record_id, target_met,
       ((row_number() OVER (PARTITION BY target_met
                            ORDER BY {hash_draw_sql(42, 'record_id')}, record_id) - 1) % 5 + 1)::INT
         AS fold
FROM clean"""
)

WORKER_TEAM_ATTAINMENT_SQL = (
    "WITH"
    + _CLEAN
    + """
SELECT team, department_code, count(*)::BIGINT AS days, sum(target_met)::BIGINT AS met,
       sum(target_met) / count(*) AS rate, avg(actual_productivity) AS mean_actual,
       avg(targeted_productivity) AS mean_target
FROM clean GROUP BY team, department_code"""
)

WEEKDAY_PRODUCTIVITY_SQL = (
    "WITH"
    + _CLEAN
    + """
SELECT department_code, day_code, count(*)::BIGINT AS days,
       avg(actual_productivity) AS mean_actual, avg(targeted_productivity) AS mean_target,
       avg(target_met::DOUBLE) AS met_rate
FROM clean GROUP BY department_code, day_code"""
)

PROFILE_WORKER_NUMBERS_SQL = numeric_profile_sql(
    "worker_days",
    [
        "team",
        "targeted_productivity",
        "smv",
        "wip",
        "over_time",
        "incentive",
        "no_of_workers",
        "actual_productivity",
    ],
    nan_as_null=True,
)
