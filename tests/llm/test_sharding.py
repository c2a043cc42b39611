"""Shards of equal bytes.  All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from salescope.llm import jobs, sharding

SCHEMA = "doc_id long, text string, x double, y double, size int, shard string"


def sharded(spark, rows: list[tuple], **how) -> dict[int, tuple]:
    table = spark.createDataFrame([(*r, 1, "s") for r in rows], SCHEMA)
    made = sharding.shard_documents(table, {"x": F.col("x"), "y": F.col("y")}, **how).collect()
    assert len(made) == len(rows)
    for shard in {r.shard for r in made}:
        slots = sorted(r.slot for r in made if r.shard == shard)
        assert slots == list(range(len(slots)))
    return {r.doc_id: r for r in made}


def bytes_by_shard(found: dict[int, tuple], shards: int) -> list[int]:
    return [sum(r["size"] for r in found.values() if r["shard"] == s) for s in range(shards)]


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_equal_in_bytes_and_keep_copies_together(spark, shards):
    rng = random.Random(shards)
    texts = [f"{i} " * rng.randrange(1, 60) for i in range(3000)]
    rows = [(i, texts[i % 2000], float(len(texts[i % 2000])), float(i % 2000)) for i in range(4000)]
    found = sharded(spark, rows, shards=shards)
    sizes = bytes_by_shard(found, shards)
    assert max(sizes) <= 1.05 * sum(sizes) / shards and min(sizes) >= 0.95 * sum(sizes) / shards
    apart = [i for i in range(2000, 4000) if found[i].shard != found[i - 2000].shard]
    assert len(apart) <= 2 * shards


def test_the_widest_dimension_is_split(spark):
    # Only two far apart groups in y; x hardly varies within them.
    rows = [(i, "text", float(i % 2) / 10, 100.0 * (i % 4 // 2)) for i in range(400)]
    rows += [(400, "text", 1.0, 0.0)]
    found = sharded(spark, rows, shards=2)
    assert {(found[i].shard, rows[i][3]) for i in range(400)} in ({(0, 0.0), (1, 100.0)}, {(0, 0.0), (0, 100.0), (1, 0.0), (1, 100.0)})


def test_a_group_of_copies_with_most_bytes_is_divided(spark):
    rows = [(i, "the same text", 1.0, 1.0) for i in range(3000)] + [(i, f"text {i}", float(i), None) for i in range(3000, 4000)]
    sizes = bytes_by_shard(sharded(spark, rows, shards=8), 8)
    assert max(sizes) <= 1.1 * min(sizes)


def test_odd_rows(spark):
    found = sharded(spark, [(1, None, None, None), (2, "", 1.0, None), (3, "é" * 2_000_000, None, 2.0)], target_bytes=3_000_000)
    assert {i: (r["size"], r.text_crc32) for i, r in found.items()} == {1: (1, 0), 2: (1, 0), 3: (4_000_001, zlib.crc32("é".encode() * 2_000_000))}
    assert sharded(spark, [], shards=4) == {}


def test_documents_fill_sixteen_shards(spark, small_dir):
    made = jobs.document_shards(spark, small_dir).toPandas()
    assert made.doc_id.is_unique and set(made["shard"]) == set(range(16))
