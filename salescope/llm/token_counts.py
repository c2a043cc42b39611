"""Token counts that follow edits without encoding whole texts again.

A byte-pair tokenizer first splits a text into pre-tokens and encodes each on its own, so a
text's count is the sum over its pre-tokens.  A segment tree keeps these sums: its leaves are
runs of pre-tokens, its inner nodes the counts of their subtrees.  An edit is split again from
the leaf before it, with some characters of context, until the new pre-tokens meet an old leaf
border; only those leaves and the sums above them change.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_PRE_TOKENS = 64
#: How far a pre-token's end can depend on the characters behind it.
CONTEXT_CHARS = 4
KNOWN_AT_MOST = 1 << 18


class TokenCounter:
    """Counts the tokens of pre-tokens with the ranks of a byte-pair vocabulary."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("counts", pat_str=PRE_TOKEN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.split = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    def count(self, pre_tokens: list[str]) -> int:
        total = 0
        for p in pre_tokens:
            n = self.known.get(p)
            if n is None:
                n = len(self.encoding.encode_ordinary(p))
                if len(self.known) < KNOWN_AT_MOST and len(p) < 64:
                    self.known[p] = n
            total += n
        return total

    def leaves(self, text: str, start: int = 0, stops: Callable[[int], bool] | None = None) -> tuple[list[int], list[int], int]:
        """Leaf starts and counts from ``start`` to the first pre-token that ``stops`` or the end."""
        starts, counts, run, begin, end = [], [], [], start, start
        for m in self.split.finditer(text, start):
            if stops is not None and stops(m.start()):
                break
            if len(run) == LEAF_PRE_TOKENS:
                starts.append(begin)
                counts.append(self.count(run))
                run, begin = [], m.start()
            run.append(m[0])
            end = m.end()
        if run:
            starts.append(begin)
            counts.append(self.count(run))
        return starts, counts, end


def tree_sums(counts: list[int]) -> np.ndarray:
    """The segment tree over leaf counts: node i has the children 2i and 2i + 1, the root is 1."""
    width = 1 << max(0, len(counts) - 1).bit_length()
    sums = np.zeros(2 * width, np.int64)
    sums[width : width + len(counts)] = counts
    level = width
    while level > 1:
        sums[level // 2 : level] = sums[level : 2 * level : 2] + sums[level + 1 : 2 * level : 2]
        level //= 2
    return sums


def changed_sums(sums: np.ndarray, counts: list[int], old: int) -> np.ndarray:
    """The tree over new leaf counts, from that over ``old`` leaves.

    With as many leaves as before, only the sums above changed ones are added up again.
    """
    width = len(sums) // 2
    if len(counts) != old or not old:
        return tree_sums(counts)
    at = np.flatnonzero(sums[width : width + old] != counts) + width
    sums[width : width + old] = counts
    while len(at) and at[0] > 1:
        at = np.unique(at // 2)
        sums[at] = sums[2 * at] + sums[2 * at + 1]
    return sums


class _Edits:
    """Edits in order of their place, and how far a walk through the edited text has passed them."""

    def __init__(self, starts: list[int], edits: list[tuple[int, int, str]]):
        self.starts, self.edits = starts, edits
        self.passed = self.shift = self.leaf = 0
        self.met = False

    def take(self) -> None:
        """Pass the next edit: borders behind it have moved by what it adds or takes."""
        start, end, new = self.edits[self.passed]
        self.shift += len(new) - (end - start)
        self.passed += 1
        while self.leaf < len(self.starts) and self.starts[self.leaf] < end:
            self.leaf += 1

    def stops(self, at: int) -> bool:
        """Whether an old leaf starts here, behind the edits passed and clear of the next one."""
        while self.passed < len(self.edits) and at - self.shift > self.edits[self.passed][0] - CONTEXT_CHARS:
            self.take()
        while self.leaf < len(self.starts) and self.starts[self.leaf] + self.shift < at:
            self.leaf += 1
        self.met = self.leaf < len(self.starts) and self.starts[self.leaf] + self.shift == at
        return self.met


def edit_tree(counter: TokenCounter, text: str, starts: list[int], sums: np.ndarray, edits: list[tuple[int, int, str]]) -> tuple[str, list[int], np.ndarray, int]:
    """Apply edits (start, end, new text) to a text and its tree, in one pass from left to right.

    Positions refer to the text before any edit; edits that overlap an earlier one are
    skipped.  Returns the new text, its leaf starts and tree, and how many characters were
    split again.
    """
    kept, parts, upto = [], [], 0
    for start, end, new in sorted(edits):
        if start >= upto and start <= end <= len(text):
            kept.append((start, end, new))
            parts += [text[upto:start], new]
            upto = end
    changed = "".join([*parts, text[upto:]])
    old_counts = sums[len(sums) // 2 :][: len(starts)].tolist()
    walk = _Edits(starts, kept)
    new_starts: list[int] = []
    counts: list[int] = []
    done = read = 0
    while walk.passed < len(kept):
        first = max(done, bisect_right(starts, kept[walk.passed][0] - CONTEXT_CHARS) - 1)
        new_starts += [s + walk.shift for s in starts[done:first]]
        counts += old_counts[done:first]
        begin = starts[first] + walk.shift if starts else 0
        walk.take()
        walk.met = False
        more, more_counts, stop = counter.leaves(changed, begin, walk.stops)
        new_starts += more
        counts += more_counts
        read += stop - begin
        if not walk.met:
            return changed, new_starts, changed_sums(sums, counts, len(starts)), read
        done = walk.leaf
    new_starts += [s + walk.shift for s in starts[done:]]
    counts += old_counts[done:]
    return changed, new_starts, changed_sums(sums, counts, len(starts)), read


def replacement_edits(text: Column, pattern: str, new: str) -> Column:
    """The edits that replace every match of ``pattern`` by ``new``; null where there is none."""

    @F.pandas_udf("array<struct<start:int,end:int,new:string>>")
    def find(texts: pd.Series) -> pd.Series:
        wanted = regex.compile(pattern)
        return pd.Series([[{"start": m.start(), "end": m.end(), "new": new} for m in wanted.finditer(t or "")] or None for t in texts], dtype=object)

    return find(text)


def _ranks(path: str | None) -> bytes:
    """The vocabulary file, read once where the job is planned; it has a fixed size."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def build_token_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """doc_id, text, starts and sums: the segment tree of every text, to be kept with it.

    ``sums[1]`` is the token count.  Null and empty texts have a tree of one leaf that counts 0.
    Columns in ``carry`` go along.
    """
    counter = docs.sparkSession.sparkContext.broadcast(_ranks(ranks_path))

    @F.pandas_udf("starts array<int>, sums array<int>")
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        made = TokenCounter(counter.value)
        for texts in batches:
            trees = [made.leaves(t or "")[:2] for t in texts]
            yield pd.DataFrame({"starts": [s for s, _ in trees], "sums": [tree_sums(c).tolist() for _, c in trees]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *(carry or []))
    return rows.withColumn("_tree", build("text")).select("*", "_tree.*").drop("_tree")


def apply_edits(trees: DataFrame, edits_col: str = "edits", ranks_path: str | None = None) -> DataFrame:
    """The trees after each row's own edits, an array of (start, end, new) in code points.

    Adds ``n_tokens_before``, ``n_tokens`` and ``chars_read``, the characters that were split
    again.  Rows without edits, null or empty, keep text and tree.
    """
    counter = trees.sparkSession.sparkContext.broadcast(_ranks(ranks_path))

    @F.pandas_udf("text string, starts array<int>, sums array<int>, chars_read long")
    def edit(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        made = TokenCounter(counter.value)
        for columns in batches:
            rows = []
            for text, starts, sums, edits in zip(*columns):
                if edits is None or not len(edits):
                    rows.append((text, starts, sums, 0))
                    continue
                text, starts, sums, read = edit_tree(made, text, list(starts), np.array(sums), [(e["start"], e["end"], e["new"]) for e in edits])
                rows.append((text, starts, sums, read))
            yield pd.DataFrame(rows, columns=["text", "starts", "sums", "chars_read"])

    others = [c for c in trees.columns if c not in {"text", "starts", "sums", edits_col}]
    edited = trees.withColumn("_new", edit("text", "starts", "sums", edits_col))
    return edited.select(*others, F.col("sums")[1].alias("n_tokens_before"), "_new.*").withColumn("n_tokens", F.col("sums")[1])
