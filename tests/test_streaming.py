"""Order-lines upsert sink: idempotent, independent of batching, and used by a real stream."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from salescope.operators.order_lines import current_order_lines
from salescope.plans import sales
from salescope.sources.tables import ORDER_SCHEMA, read_orders
from salescope.streaming.order_lines import (
    CustomerTotalsSink,
    OrderLinesSink,
    compact,
    read_order_lines,
    run_order_stream,
)


def _publish(df, staging, landing, name):
    """Write ``df`` as drop files directly inside the landing folder."""
    df.write.parquet(os.path.join(staging, name))
    os.makedirs(landing, exist_ok=True)
    for f in sorted(os.listdir(os.path.join(staging, name))):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staging, name, f), os.path.join(landing, f"{name}-{f}"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_is_idempotent_and_order_free(spark, odd_dir):
    orders = read_orders(spark, odd_dir)
    expected = current_order_lines(orders)
    scratch = tempfile.mkdtemp(prefix="sink-")
    halves = orders.randomSplit([0.5, 0.5], seed=3)
    # newest half first, then the older half, then the newest half again
    sink = OrderLinesSink(os.path.join(scratch, "a"))
    for part in (halves[1], halves[0], halves[1]):
        sink.merge(part)
    assert _same(read_order_lines(spark, sink.table_path), expected)
    other = compact(spark, sink.table_path, os.path.join(scratch, "b"))
    other.merge(orders)
    assert _same(read_order_lines(spark, other.table_path), expected)


def test_stream_with_restart_retracts_corrections(spark, odd_dir):
    orders = read_orders(spark, odd_dir)
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    sink = CustomerTotalsSink(os.path.join(scratch, "lines"), os.path.join(scratch, "totals"))
    cut = orders.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    staging = os.path.join(scratch, "staging")
    _publish(orders.where(F.col("loaded_at") <= cut), staging, landing, "first")
    run_order_stream(spark, landing, ck, sink, files_per_batch=2)
    _publish(orders.where(F.col("loaded_at") > cut), staging, landing, "second")
    run_order_stream(spark, landing, ck, sink, files_per_batch=2)
    lines = current_order_lines(orders)
    assert _same(read_order_lines(spark, sink.table_path), lines)
    want = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    got = sink.read(spark).join(want, "customer_id", "full")
    assert got.where("s IS NULL OR sales IS NULL OR abs(sales - s) > 1e-6 OR lines != n").count() == 0


def test_replay_and_uri_paths_keep_all_rows(spark, odd_dir):
    orders = read_orders(spark, odd_dir)
    first, second = orders.randomSplit([0.5, 0.5], seed=3)
    sink = OrderLinesSink("file://" + os.path.join(tempfile.mkdtemp(prefix="uri-"), "lines"))
    sink(first, 0)
    sink(second.limit(5), 1)
    sink(second, 1)
    assert _same(read_order_lines(spark, sink.table_path), current_order_lines(orders))


def test_a_merge_rewrites_only_the_months_it_touches(spark):
    # Made-up lines: a correction of the January one, then a new one in March.
    day = dt.datetime
    line = lambda order, month, sales, loaded: (order, 1, 1, day(2023, month, 5), sales, 1, f"f{loaded}", order, day(2023, 6, loaded))
    sink = CustomerTotalsSink("file://" + os.path.join(tempfile.mkdtemp(prefix="m-"), "lines"), tempfile.mkdtemp(prefix="t-"))
    for epoch, rows in enumerate([[line(1, 1, 10.0, 1), line(2, 2, 5.0, 1)], [line(1, 1, 7.0, 2)], [line(3, 3, 1.0, 3)], [line(1, 1, 10.0, 1)]]):
        sink(spark.createDataFrame(rows, ORDER_SCHEMA), epoch)
        total = sink.read(spark).first()
        assert (total.sales, total.lines) == [(15.0, 2), (12.0, 2), (13.0, 3), (13.0, 3)][epoch]
    table = OrderLinesSink(sink.table_path).table
    versions = table.versions(spark)
    held = {month - 2023 * 12 + 1: versions.index(version) for month, (version, _) in table.months(spark).items()}
    assert held == {1: 3, 2: 0, 3: 2}
    assert "Exchange" not in read_order_lines(spark, sink.table_path)._jdf.queryExecution().executedPlan().toString()


def test_merging_again_into_a_named_table_changes_nothing(spark, odd_dir):
    table = "file://" + os.path.join(tempfile.mkdtemp(prefix="uri-"), "lines")
    once = sales.current_order_lines(spark, odd_dir)
    for _ in range(2):
        assert _same(sales.current_order_lines(spark, odd_dir, table), once)
