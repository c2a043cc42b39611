"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "shop_orders",
    "shop_customers",
    "shop_products",
    "shop_categories",
    "order_sheet_text",
    "worker_days",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salescope-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("object")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol=1e-9, atol=1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual)
    e = _normalise(expected)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            af = pd.to_numeric(av, errors="coerce").astype(float)
            ef = pd.to_numeric(ev, errors="coerce").astype(float)
            both_null = af.isna() & ef.isna()
            close = (af - ef).abs() <= atol + rtol * ef.abs()
            bad = ~(both_null | close)
            assert not bad.any(), f"column {c}: {a[bad].head()}\nvs\n{e[bad].head()}"
        else:
            an = av.astype(object).where(av.notna(), None)
            en = ev.astype(object).where(ev.notna(), None)
            bad = [i for i, (x, y) in enumerate(zip(an, en)) if not (x == y or (x is None and y is None))]
            assert not bad, f"column {c}: rows {bad[:5]}: {list(an[bad[:5]])} vs {list(en[bad[:5]])}"


def check_against_sql(df, sql: str, folder: str, rtol=1e-9, atol=1e-6):
    """Compare a Spark result with the same question answered by DuckDB over ``folder``."""
    actual = df.toPandas()
    expected = duck_for(folder).execute(sql).df()
    assert_frames_match(actual, expected, rtol=rtol, atol=atol)
