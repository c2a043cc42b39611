"""Corpus jobs: each applies one operator to a whole table of ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import main_text, mixing, phrases, pii, secrets, sharding, simhash, token_counts, topk, toxicity

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: E-mail and network addresses.
ADDRESS = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"
#: A shard of the mix holds about 128 MB of text.
MIX_SHARE, MAX_PASSES, SHARD_WORDS = 1.5, 2.0, 20_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and how many of them look live."""
    return secrets.secrets_by_document(secrets.scan_secrets(read(spark, folder, "documents")))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, in steps of 1/256."""
    vectors = read(spark, folder, "embeddings").withColumn("embedding", topk.quantized(F.col("embedding"), 256))
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document gives to a mix of one and a half times the corpus."""
    return mixing.mix_report(read(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_PASSES, SHARD_WORDS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark items."""
    return phrases.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_by_document(pii.find_personal_data(read(spark, folder, "documents")))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after its e-mail and network addresses are masked."""
    docs = read(spark, folder, "documents")
    edits = token_counts.replacement_edits(F.col("text"), ADDRESS, "[ADDRESS]")
    trees = token_counts.build_token_trees(docs.withColumn("edits", edits), carry=["edits"])
    return token_counts.apply_edits(trees).select("doc_id", "n_tokens_before", "n_tokens", "chars_read")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return simhash.simhash_groups(read(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict:
    """A model from four fifths of the labels; the rest stays to test it with."""
    return toxicity.fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal bytes, each with documents of like language, length and script."""
    text = F.coalesce("text", F.lit(""))
    dims = {
        "language": F.pmod(F.xxhash64("lang"), F.lit(1 << 20)),
        "length": F.log2(F.octet_length(text) + 1),
        "script": F.octet_length(text) / F.greatest(F.char_length(text), F.lit(1)),
    }
    made = sharding.shard_documents(read(spark, folder, "documents"), dims, shards=16)
    return made.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
