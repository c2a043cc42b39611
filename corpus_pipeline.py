"""Prepare ``documents`` for training: drop toxic texts, near copies and benchmark leaks, mask
credentials, and mix the sources to their target weights.

Every stage takes the session, what the stage before it kept, and the folder of the other
tables.  ``run`` writes each stage's result as a table, so that a lost executor costs no more
than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.llm import jobs, mixing, phrases, secrets, simhash, toxicity
from salescope.session import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = jobs.toxicity_model(docs, jobs.read(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, score_col="_score").filter("_score < 0.5").drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, simhash.simhash_groups(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return phrases.drop_contaminated(docs, phrases.find_contamination(docs, jobs.read(spark, folder, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Ownership counts over all documents: an example's owners may have gone as near copies."""
    found = secrets.scan_secrets(docs, corpus=jobs.read(spark, folder, "documents"))
    return secrets.redact_live_secrets(docs, found)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MAX_PASSES, jobs.SHARD_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; the last one's result comes back."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
