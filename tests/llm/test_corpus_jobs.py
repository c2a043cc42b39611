"""Corpus jobs against plain versions, on the odd tables with nulls and repeated rows."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salescope.llm import jobs, mixing
from tests.llm import brute_force


def table(folder: str, name: str) -> pd.DataFrame:
    read = pd.read_parquet(os.path.join(folder, f"{name}.parquet")).astype(object)
    return read.where(read.notna(), None)


@pytest.fixture(scope="module")
def documents(small_dir) -> pd.DataFrame:
    return table(small_dir, "documents")


def assert_rows(actual, columns: list[str], expected: list[tuple]) -> None:
    got = actual.select(columns).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


@pytest.mark.parametrize(
    "job, spans, kinds",
    [
        (jobs.document_secrets, brute_force.secret_spans, ["assign", "access", "hex"]),
        (jobs.document_personal_data, brute_force.personal_spans, ["email", "ip", "card", "phone"]),
    ],
)
def test_strict_spans(spark, small_dir, documents, job, spans, kinds):
    found = [(r.doc_id, spans(r.text)) for r in documents.itertuples()]
    expected = [(d, *[sum(s[0] == k for s in x) for k in kinds], brute_force.digest(x, kinds)) for d, x in found]
    assert_rows(job(spark, small_dir), ["doc_id", *[f"n_{k}" for k in kinds], "base_sha256"], expected)


def test_benchmark_overlap(spark, small_dir, documents):
    items = table(small_dir, "benchmark")
    hits = brute_force.benchmark_hits(list(documents.text), list(zip(items.item_id, items.text)))
    expected = [(d, *h, h[1] > 0) for d, h in zip(documents.doc_id, hits)]
    assert_rows(jobs.benchmark_overlap(spark, small_dir), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], expected)


def test_near_copies(spark, small_dir, documents):
    values = [brute_force.simhash(t) for t in documents.text]
    groups = brute_force.simhash_components(list(documents.doc_id), values)
    expected = [(d, f"{v:016x}", g) for d, v, g in zip(documents.doc_id, values, groups)]
    assert_rows(jobs.near_copies(spark, small_dir), ["doc_id", "fingerprint", "component_id"], expected)


def test_nearest_embeddings(spark, small_dir):
    vectors = table(small_dir, "embeddings")
    expected = brute_force.best_products(list(vectors.vec_id), list(vectors.embedding), 5, 50)
    assert_rows(jobs.nearest_embeddings(spark, small_dir), ["query_id", "rank", "vec_id", "score"], expected)


def test_source_mix_meets_targets(spark, small_dir):
    mix = jobs.source_mix(spark, small_dir).toPandas()
    assert (mix.taken <= 2 * mix["size"]).all()
    assert mix.groupby("source_size").target.first().sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.2)
    by_source = mix.groupby(["source_size", "target"]).taken.sum().reset_index()
    smallest = mix["size"].max()
    assert ((by_source.taken - by_source.target).abs() <= smallest).all()


def test_mix_shards_follow_its_size(spark):
    rows = [(i, f"s{i % 3}", "word " * 100) for i in range(400)] + [(400, None, None), (401, "s1", "")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_documents(table, [1.0], 1.0, 2.0, 5_000).withColumn("partition", F.spark_partition_id()).toPandas()
    by_shard = mixed.groupby("shard").agg(rows=("doc_id", "size"), partitions=("partition", "nunique"))
    assert set(by_shard.index) == set(range(8)) and (by_shard.partitions == 1).all() and mixed.groupby("partition").shard.nunique().max() == 1
    assert by_shard.rows.between(30, 70).all()
    report = mixing.mix_report(table, [1.0], 1.0, 2.0, 5_000).toPandas()
    assert (report.taken == report["size"] * report.shards.map(len)).all()


def test_examples_stay_readable_after_their_copies_went(spark, tmp_path):
    # Made-up credentials: four owners share the first one.
    texts = [("Set password = Zx81qpLm44 first.", s) for s in "abcd"] + [("My token: Kq7vTz9wPe3 works.", "a")]
    rows = [(i, text, source) for i, (text, source) in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    kept = table.filter("doc_id in (0, 4)")
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, kept, str(tmp_path)).collect()}
    assert masked == {0: texts[0][0], 4: "My [SECRET] works."}


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.document_toxicity(spark, folder).toPandas().merge(table(folder, "labels"), on="doc_id")
    tested = scored[scored.held_out]
    assert (tested.predicted == tested.toxic).mean() >= 0.9
    assert scored.score.between(0, 1).all()


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = jobs.read(spark, small_dir, "documents")
    result = corpus_pipeline.run(spark, small_dir)
    assert set(docs.columns) <= set(result.columns)
    mixed = result.select("doc_id", "text").toPandas()
    groups = jobs.near_copies(spark, small_dir).toPandas().set_index("doc_id").component_id
    assert groups[mixed.doc_id.unique()].is_unique
    leaks = {r.doc_id for r in jobs.benchmark_overlap(spark, small_dir).filter("contaminated").collect()}
    assert leaks.isdisjoint(mixed.doc_id)
    assert Counter(mixed.doc_id).most_common(1)[0][1] <= 2
