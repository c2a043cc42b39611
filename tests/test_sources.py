"""CSV export reading: declared schema, missing values and a round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.cleaning import nan_to_null
from salescope.sources.tables import CSV_OPTIONS, MISSING_TEXTS, WORKER_SCHEMA, read_csv_table, read_workers, read_workers_csv


def test_worker_csv_round_trip(spark, odd_dir):
    workers = read_workers(spark, odd_dir)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "workers")
    (
        workers.write.option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    back = read_workers_csv(spark, folder)
    assert back.schema == WORKER_SCHEMA
    # A NaN is written as a missing-value text, so it comes back as null.
    expected = workers.withColumn("actual_productivity", nan_to_null(F.col("actual_productivity")))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_worker_csv_tokens_and_bad_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(f.name for f in WORKER_SCHEMA.fields)
    # made-up export row with NA tokens and an empty cell
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(header + "\n")
        f.write("1,2020-01-04 00:00:00,NA,Saturday,3,0.8,1.5,,60,0,10.5,NaN\n")
    row = read_workers_csv(spark, folder).first()
    assert row["department"] is None and row["wip"] is None
    assert row["actual_productivity"] != row["actual_productivity"] or row["actual_productivity"] is None
    bad = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(bad, "b.csv"), "w") as f:
        f.write(header.replace("team", "squad") + "\n1,2020-01-04 00:00:00,x,y,3,0.8,1.5,,60,0,10.5,0.5\n")
    with pytest.raises(Exception):
        read_workers_csv(spark, bad).collect()


def test_csv_cells_are_null_or_kept_as_they_are(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("number", T.DoubleType())])
    # Deliberately awkward made-up cells.
    kept = [' a "b", c ', "line\nbreak\r\nand\ttab", " x ", "back\\slash\\", "na", "0", "'", '"']
    cells = [(i, t, "1.5") for i, t in enumerate(kept)] + [(100 + i, t, t) for i, t in enumerate(MISSING_TEXTS)]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "cells")
    spark.createDataFrame(cells, "id long, text string, number string").write.options(**CSV_OPTIONS).csv(path)
    back = {r["id"]: (r["text"], r["number"]) for r in read_csv_table(spark, path, schema).collect()}
    assert back == {i: (t, 1.5) if i < 100 else (None, None) for i, t, _ in cells}
