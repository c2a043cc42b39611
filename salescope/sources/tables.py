"""Typed readers of the landed Parquet tables.

Every read declares its schema, so a drifting file fails loudly instead of silently
changing types, and Catalyst can prune columns and push filters into the scan.
Tables live in one folder as ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id_number", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.TimestampNTZType()),
        T.StructField("balance", T.DoubleType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.DoubleType()),
        T.StructField("list_price", T.DoubleType()),
    ]
)

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.DoubleType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("category_group", T.StringType()),
    ]
)

ORDER_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("order_id_number", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("sales", T.StringType()),
        T.StructField("quantity", T.StringType()),
    ]
)

WORKER_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("work_date", T.TimestampNTZType()),
        T.StructField("department", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("team", T.LongType()),
        T.StructField("targeted_productivity", T.DoubleType()),
        T.StructField("smv", T.DoubleType()),
        T.StructField("wip", T.DoubleType()),
        T.StructField("over_time", T.LongType()),
        T.StructField("incentive", T.LongType()),
        T.StructField("no_of_workers", T.DoubleType()),
        T.StructField("actual_productivity", T.DoubleType()),
    ]
)


def _read(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{table}.parquet"))


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as landed from the daily workbook drops (``shop_orders``)."""
    return _read(spark, folder, "shop_orders", ORDER_SCHEMA)


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The Customer sheet (``shop_customers``)."""
    return _read(spark, folder, "shop_customers", CUSTOMER_SCHEMA)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """The Product sheet (``shop_products``)."""
    return _read(spark, folder, "shop_products", PRODUCT_SCHEMA)


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The Category sheet (``shop_categories``)."""
    return _read(spark, folder, "shop_categories", CATEGORY_SCHEMA)


def read_order_text(spark: SparkSession, folder: str) -> DataFrame:
    """Orders sheet rows of newer drops, every cell as text (``order_sheet_text``)."""
    return _read(spark, folder, "order_sheet_text", ORDER_TEXT_SCHEMA)


def read_workers(spark: SparkSession, folder: str) -> DataFrame:
    """The worker-productivity export, one row per team day (``worker_days``)."""
    return _read(spark, folder, "worker_days", WORKER_SCHEMA)


@dataclass(frozen=True)
class SalesTables:
    """The four sheets of the sales workbook as lazy DataFrames."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SalesTables":
        return cls(
            orders=read_orders(spark, folder),
            customers=read_customers(spark, folder),
            products=read_products(spark, folder),
            categories=read_categories(spark, folder),
        )


#: Cells that stand for a missing value in CSV exports.
MISSING_TEXTS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NaN", "nan", "-NaN", "-nan",
    "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
#: Quotes are doubled inside quoted cells, which may hold line breaks; white space is kept.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV export read with a declared schema.

    The header must name the schema's columns in order.  Cells in ``MISSING_TEXTS`` become null
    in every column, and other values that do not fit their type fail the read.
    """
    cells = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    read = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST").schema(cells).csv(path)
    return read.select(*[F.when(~F.col(f.name).isin(MISSING_TEXTS), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_workers_csv(spark: SparkSession, path: str) -> DataFrame:
    """The worker-productivity export as CSV, typed like ``worker_days``."""
    return read_csv_table(spark, path, WORKER_SCHEMA)
