"""Mix sources to target weights with exact quotas for every output shard.

Documents of a source are dealt by a hash into blocks.  Each pass over a source takes its
blocks in an order drawn anew: whole passes first, then as many blocks as the target still
asks for.  A splitting tree deals the taken blocks to output shards.  Each tree node gives its
left half a multivariate-hypergeometric draw from its block counts, so every shard gets the
mix that a full shuffle would give, and all quotas add up exactly.  Rows are then shuffled
inside their shard only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import write_table

#: Fewest blocks of a source, and fewest for each output shard, which keeps shards alike in size.
BLOCKS, BLOCKS_PER_SHARD = 4096, 16


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """source and source_size, the summed ``size`` of its rows.  A null source is a source."""
    return docs.groupBy("source").agg(F.sum("size").alias("source_size"))


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, ordered by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))


def target_sizes(weighted: DataFrame, share: float, max_passes: float) -> DataFrame:
    """Add ``target``: how much each source should give to a mix of ``share`` times all sizes.

    Targets follow ``weight`` but stop at ``max_passes`` times the source's size; what is cut
    off goes to the other sources by weight, until none is above.
    """
    cap = F.col("source_size") * float(max_passes)
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level != before:
        full = cap <= F.col("weight") * F.lit(level)
        capped, open_weight = weighted.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, max(level, (share * total - capped) / open_weight) if open_weight else level
    return weighted.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def _choose_blocks(group: pd.DataFrame) -> pd.DataFrame:
    """Choose the blocks of one pass of one source: in drawn order, each that still fits.

    The first block left out is marked ``open``: single documents of it fill what remains.
    """
    group = group.sort_values("draw")
    left = group["quota"].iloc[0]
    state = []
    for size in group["size"]:
        state.append("taken" if size <= left else "left")
        left -= size if size <= left else 0
    group["state"] = state
    if left >= 1 and (group["state"] == "left").any():
        group.loc[group.index[group["state"] == "left"][0], "state"] = "open"
    return group.assign(remains=left)[["source", "pass", "block", "state", "remains"]]


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Documents of an open block that fit in what remains of the quota, largest first."""
    left, taken = group["remains"].iloc[0], []
    for size in (group := group.sort_values(["size", "key"], ascending=[False, True]))["size"]:
        taken.append(size <= left)
        left -= size if size <= left else 0
    return group.loc[taken, ["key", "pass"]]


def shard_quotas(counts: list[int], shard: int, shards: int, seed: int) -> list[tuple[int, int]]:
    """First and last-plus-one block of every source that a shard gets.

    Walks from the root of the splitting tree to the shard.  Every node seeds its own draw, so
    all shards see the same tree without sharing anything.
    """
    low, high = 0, shards
    first, here = np.zeros(len(counts), np.int64), np.array(counts, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        ask = int(here.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(here, ask, method="marginals")
        if shard < middle:
            here, high = left, middle
        else:
            first, here, low = first + left, here - left, middle
    return list(zip(first.tolist(), (first + here).tolist()))


def mix_sources(docs: DataFrame, targets: DataFrame, shards: int, seed: int = 17, blocks: int = BLOCKS) -> DataFrame:
    """The mix as key, pass, shard and position: which rows to take, and where they go.

    ``docs`` has key (unique), source and size; ``targets`` has source, source_size and target,
    one row for each weighted source.  A row is taken once for each of its lines.  Each source
    comes within its smallest unused document of its target.  Rows of sources without a
    target, and rows of size 0, are taken as often as their source has whole passes.
    """
    block = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(blocks)).cast("int")
    asked = F.col("target") / F.greatest("source_size", F.lit(1))
    passes = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(asked - 1e-12).cast("int") - 1))
    quota = F.least(F.col("source_size").cast("double"), F.col("target") - F.col("pass") * F.col("source_size"))
    plan = targets.select("source", "source_size", "target", F.explode(passes).alias("pass")).withColumn("quota", quota + 1e-6)
    dealt = docs.withColumn("block", block)
    sizes = dealt.groupBy("source", "block").agg(F.sum("size").alias("size"))
    drawn = sizes.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).withColumn("draw", F.xxhash64("block", "pass", F.lit(seed)))
    source_type = docs.schema["source"].dataType.simpleString()
    chosen = write_table(
        drawn.select("source", "pass", "block", "size", "quota", "draw")
        .groupBy("source", "pass").applyInPandas(_choose_blocks, f"source {source_type}, pass int, block int, state string, remains double")
        .filter("state <> 'left'"),
        "mix-blocks",
    )
    turn = F.row_number().over(Window.partitionBy("source").orderBy(F.xxhash64("block", "pass", F.lit(seed + 1)), "pass", "block")) - 1
    turns = chosen.withColumn("turn", turn)
    # One row for each weighted source: the caller's list of sources, not the corpus.
    counts = turns.groupBy("source").agg(F.count(F.lit(1)).alias("n")).orderBy("source").collect()
    names, numbers = [r["source"] for r in counts], [r["n"] for r in counts]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                ranges = shard_quotas(numbers, shard, shards, seed)
                yield pd.DataFrame([(names[i], t, shard) for i, (a, b) in enumerate(ranges) for t in range(a, b)], columns=["source", "turn", "shard"])

    tree = docs.sparkSession.range(shards).mapInPandas(deal, f"source {source_type}, turn int, shard int").withColumnsRenamed({"source": "s", "turn": "t"})
    placed = write_table(
        turns.join(tree, F.col("source").eqNullSafe(F.col("s")) & (F.col("turn") == F.col("t"))).select(F.col("source").alias("s"), F.col("block").alias("b"), "pass", "state", "remains", "shard"),
        "mix-plan",
    )
    rows = dealt.join(placed, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    fill = rows.filter("state = 'open'").groupBy("source", "pass").applyInPandas(_fill, "key long, pass int")
    taken = rows.filter("state = 'taken'").unionByName(rows.filter("state = 'open'").join(fill, ["key", "pass"], "left_semi").select(rows.columns))
    return taken.select("key", "pass", "shard", F.xxhash64("key", "pass", F.lit(seed + 2)).alias("position"))


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """doc_id, source, size and a key by content, so that reruns draw the same whatever the partitions."""
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.col(id_col), F.col(source_col), text).alias("key"),
    )


def plan_mix(docs: DataFrame, weights: list[float], share: float, max_passes: float, shard_words: int, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Rows (doc_id, source, size, key), the targets of their sources, the mix of all keys and its shards.

    Sources take the weights in turn, and share ``share`` times the size of all documents.
    The mix has as many shards as ``shard_words`` words for each allow.  Rows that are equal in
    id, source and text share a key and are taken together.
    """
    rows = write_table(_keyed(docs, id_col, text_col, source_col), "mix-rows")
    targets = write_table(target_sizes(repeating_weights(source_sizes(rows), weights), share, max_passes), "mix-targets")
    units = rows.groupBy("key", "source").agg(F.sum("size").alias("size"))
    shards = max(1, math.ceil((targets.agg(F.sum("target")).first()[0] or 0) / shard_words))
    return rows, targets, mix_sources(units, targets, shards, blocks=max(BLOCKS, BLOCKS_PER_SHARD * shards)), shards


def mix_report(docs: DataFrame, weights: list[float], share: float, max_passes: float, shard_words: int, **columns: str) -> DataFrame:
    """doc_id, size, source_size, target, taken (words the mix takes) and shards (where they go) of every row."""
    rows, targets, mix, _ = plan_mix(docs, weights, share, max_passes, shard_words, **columns)
    times = mix.groupBy(F.col("key").alias("k")).agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    named = targets.select(F.col("source").alias("s"), "source_size", "target")
    shards = F.coalesce("shards", F.array().cast("array<int>"))
    joined = rows.join(times, F.col("key") == F.col("k"), "left").withColumn("shards", shards).join(named, F.col("source").eqNullSafe(F.col("s")), "left")
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size(F.col("shards"))).alias("taken"), "shards")


def mix_documents(docs: DataFrame, weights: list[float], share: float, max_passes: float, shard_words: int, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, with its shard.

    Every shard is one partition, shuffled within itself; ``shard`` replaces a column of that name.
    """
    _, _, mix, shards = plan_mix(docs, weights, share, max_passes, shard_words, id_col, text_col, source_col)
    placed = mix.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("shard", "position")).alias("_places"))
    keyed = docs.drop("shard").withColumn("_k", F.xxhash64(F.col(id_col), F.col(source_col), F.col(text_col)))
    each = keyed.join(placed, F.col("_k") == F.col("_key")).withColumn("_place", F.explode("_places"))
    dealt = each.withColumn("shard", F.col("_place.shard")).repartitionById(shards, "shard").sortWithinPartitions("shard", "_place.position")
    return dealt.drop("_k", "_key", "_places", "_place")
