"""SimHash near-duplicates: a binary-trie self-join of document fingerprints.

Two fingerprints within ``max_bits`` differing bits agree exactly on at least one of
``max_bits + 1`` blocks of their bits.  Each block in turn is moved to the front, and the
fingerprints that share a front meet in one task.  There they form a binary trie whose node
pairs are descended together: a pair dies as soon as its prefixes differ in more bits than
the budget.  Only links that join two groups leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.matches import row_key
from salescope.session import write_table

BITS = 64
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, ASCII letters lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[len(words) - n :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[at : at + SHINGLES_AT_ONCE], stops[at : at + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, seed: int) -> DataFrame:
    """doc_id, row_key and fingerprint (a signed 64-bit number) of every row.

    A null text counts as empty.  ``row_key`` is a hash of id and text that finds the row again.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [fingerprint(t or b"", shingle_words, seed) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row_key": batch["row_key"], "fingerprint": np.array(made, dtype=np.uint64).view(np.int64)})

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), row_key(id_col, text_col).alias("row_key"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(each, "doc_id string, row_key long, fingerprint long").withColumn("doc_id", F.col("doc_id").cast(id_type))


def _bit_blocks(n_blocks: int) -> list[tuple[int, int]]:
    """Start and width of each block of bits, counted from the highest bit."""
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenated ranges start .. start + size."""
    first = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    return first + np.arange(sizes.sum())


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]: the smallest position of each group."""
    a, b = labels[a], labels[b]
    while len(a):
        low, high = np.minimum(a, b), np.maximum(a, b)
        np.minimum.at(labels, high, low)
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels = up
        a, b = labels[a], labels[b]
        open_ = a != b
        a, b = a[open_], b[open_]
    return labels


def trie_links(values: np.ndarray, front: int, max_bits: int, leaf: int = 64, at_once: int = 1 << 18) -> np.ndarray:
    """Group sorted distinct fingerprints that are linked within ``max_bits`` bits.

    Returns for each position the smallest position of its group.  Only pairs that agree on
    the ``front`` highest bits count.  A trie node is a range of the sorted values; a node
    pair keeps its two ranges, its depth and the bits that its prefixes differ in.  Small
    budgets run first, and later passes skip node pairs that already lie in one group.
    """
    labels = np.arange(len(values))
    if len(values) < 2:
        return labels
    heads = values >> np.uint64(BITS - front) if front else np.zeros(len(values), np.uint64)
    edges = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1], [True])))
    for budget in sorted({min(1, max_bits), min(2, max_bits), max_bits}):
        n = len(edges) - 1
        root = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.full(n, front), np.zeros(n, np.int64)])
        stack = [root[:, i : i + at_once] for i in range(0, n, at_once)]
        while stack:
            a0, a1, b0, b1, depth, diff = stack.pop()
            changes = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))
            joined = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (labels[a0] == labels[b0])
            apart = ~joined
            a0, a1, b0, b1, depth, diff = (x[apart] for x in (a0, a1, b0, b1, depth, diff))
            sizes = (a1 - a0) * (b1 - b0)
            small = (sizes <= leaf) | (depth == BITS)
            if small.any():
                s, w = sizes[small], (b1 - b0)[small]
                for cut in np.array_split(np.arange(len(s)), max(1, int(s.sum()) // (1 << 22))):
                    at = _ranges(np.zeros(len(cut), np.int64), s[cut])
                    left = np.repeat(a0[small][cut], s[cut]) + at // np.repeat(w[cut], s[cut])
                    right = np.repeat(b0[small][cut], s[cut]) + at % np.repeat(w[cut], s[cut])
                    near = np.bitwise_count(values[left] ^ values[right]) <= budget
                    labels = _merge(labels, left[near], right[near])
            a0, a1, b0, b1, depth, diff = (x[~small] for x in (a0, a1, b0, b1, depth, diff))
            if not len(a0):
                continue
            middle_a, middle_b = (_split(values, lo, hi, depth) for lo, hi in ((a0, a1), (b0, b1)))
            own = (a0 == b0) & (a1 == b1)
            down = [
                np.stack([a0, middle_a, b0, middle_b, depth + 1, diff]),
                np.stack([middle_a, a1, middle_b, b1, depth + 1, diff]),
                np.stack([a0, middle_a, middle_b, b1, depth + 1, diff + 1]),
                np.stack([middle_a, a1, b0, middle_b, depth + 1, diff + 1])[:, ~own],
            ]
            pairs = np.concatenate(down, axis=1)
            pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[5] <= budget)]
            stack += [pairs[:, i : i + at_once] for i in range(0, pairs.shape[1], at_once)]
    return labels


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Where the bit at ``depth`` turns from 0 to 1 inside each node's range."""
    bit = np.uint64(1) << (np.uint64(BITS - 1) - depth.astype(np.uint64))
    lo, hi = lo.copy(), hi.copy()
    while (wide := lo < hi).any():
        middle = (lo + hi) // 2
        one = (values[np.minimum(middle, len(values) - 1)] & bit) != 0
        hi = np.where(wide & one, middle, hi)
        lo = np.where(wide & ~one, middle + 1, lo)
    return lo


def _turn(values: np.ndarray, by: int) -> np.ndarray:
    """Rotate 64-bit values left."""
    return values if by == 0 else (values << np.uint64(by)) | (values >> np.uint64(BITS - by))


def fingerprint_links(distinct: DataFrame, max_bits: int, task_size: int = 1 << 14) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has each fingerprint once.  A front shared by more than ``task_size``
    fingerprints is cut into parts, and every pair of parts is joined in a task of its own.
    """
    blocks = _bit_blocks(max_bits + 1)
    total = distinct.count()
    width = min(max(0, math.ceil(math.log2(max(1, total / task_size)))), min(w for _, w in blocks))
    front = F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", start), BITS - width).alias("front") if width else F.lit(0).cast("long").alias("front"))
        for i, (start, _) in enumerate(blocks)
    ])
    keyed = distinct.select("fingerprint", F.explode(front).alias("k")).select("fingerprint", "k.*")
    crowded = keyed.groupBy("block", "front").agg(F.ceil(F.count(F.lit(1)) / (2 * task_size)).cast("int").alias("parts")).filter("parts > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        keyed.join(crowded, ["block", "front"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", other)
        .select("fingerprint", "block", "front", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def linked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        start, block_width = blocks[key[0]]
        values = np.sort(_turn(group["fingerprint"].to_numpy().view(np.uint64), start))
        labels = trie_links(values, block_width, max_bits)
        order = np.argsort(labels, kind="stable")
        same = labels[order][1:] == labels[order][:-1]
        back = _turn(values, (BITS - start) % BITS).view(np.int64)[order]
        return pd.DataFrame({"a": back[:-1][same], "b": back[1:][same]})

    return dealt.groupBy("block", "front", "i", "j").applyInPandas(linked, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id, row_key and named_by of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the
    component is named by the smallest doc_id that links lead to, the own one included.
    ``named_by`` is the row_key of the row with that id.  Texts without words (null and empty
    ones too) have fingerprint 0 and are linked like any other.  Repeated rows keep their own
    lines.  Rows without an id name a component only where all its ids are null.
    """
    made = write_table(fingerprints(docs, id_col, text_col, shingle_words, seed), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("component_id"), F.col("row_key").alias("named_by"))
    distinct = write_table(made.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    links = fingerprint_links(distinct.select("fingerprint"), max_bits)
    groups = connected_components(links)
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    roots = named.groupBy("root").agg(F.min("first").alias("lowest"))
    named = write_table(named.join(roots, "root").select(F.col("fingerprint").alias("f"), "lowest.component_id", "lowest.named_by"), "fingerprint-components")
    return made.join(named, F.col("fingerprint") == F.col("f")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "row_key", "named_by"
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document that names each group of ``simhash_groups``; of repeated rows, one."""
    namers = groups.filter("row_key = named_by").select(F.col("named_by").alias("_namer")).distinct()
    once = docs.withColumn("_row_key", row_key(id_col, text_col)).dropDuplicates(["_row_key"])
    return once.join(namers, F.col("_row_key") == F.col("_namer"), "left_semi").drop("_row_key")
