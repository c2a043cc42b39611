"""Spelling variants: words one inserted, deleted or replaced letter apart.

Every word is a path in a trie, and its reversal a path in another.  A place in a word is then
a pair of node numbers: the node of the letters before it and the reversed node of those behind
it.  Every word gives the pairs of its places, with one letter skipped and with none:

* two words that share a pair with a skipped letter differ in that letter alone;
* a word whose pair with a skipped letter is a plain place of another one is that word and a
  letter more.

So near words meet at a common pair, and each two of them at one only.  Since the pair and the
skipped letter make the word, no more words share a pair than the alphabet has letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.session import write_table

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task gathers before it hands on their counts.
WORDS_AT_ONCE = 500_000
#: Texts beyond this many characters are read word by word instead of in one list.
LONG_TEXT = 1 << 20


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5) -> DataFrame:
    """word and n, its occurrences in all texts.

    Words are the longest runs of Latin letters, A to Z lower-cased.  A null text has none.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def taken() -> pd.DataFrame:
            kept = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            counts.clear()
            return pd.DataFrame(kept, columns=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                if text is None:
                    continue
                lower = text.lower().decode()
                counts.update(LETTERS.findall(lower) if len(lower) < LONG_TEXT else (m[0] for m in LETTERS.finditer(lower)))
                if len(counts) > WORDS_AT_ONCE:
                    yield taken()
        yield taken()

    found = docs.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(each, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def trie_nodes(letters: np.ndarray) -> np.ndarray:
    """Node numbers along the paths of words of one length: a row for each word, the root first.

    A node's number is a 64-bit digest of the number above it and its letter, so that all tasks
    number alike without a shared table.  Among a hundred million words the chance that any two
    unlike words meet by a common number is below one in a thousand.
    """
    words, length = letters.shape
    nodes = np.full((words, length + 1), 0x9E3779B97F4A7C15, dtype=np.uint64)
    for i in range(length):
        mixed = (nodes[:, i] ^ letters[:, i]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        nodes[:, i + 1] = mixed * np.uint64(0xD6E8FEB86659FD93)
    return nodes


def _places(ids: np.ndarray, words: list[str]) -> pd.DataFrame:
    """The node pairs of words of one length, without and with a skipped letter.

    Skipping any of several equal letters in a row leaves the same word, so only the first of
    them is marked ``fits`` to meet the plain places of a shorter word.
    """
    letters = np.array([list(w) for w in words]).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    length = letters.shape[1]
    before = trie_nodes(letters)
    behind = trie_nodes(letters[:, ::-1])[:, ::-1]
    first = np.ones(letters.shape, dtype=bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    plain = np.ones((len(words), length + 1), dtype=bool)
    return pd.DataFrame(
        {
            "word_id": np.concatenate([np.repeat(ids, length + 1), np.repeat(ids, length)]),
            "before": np.concatenate([before.ravel(), before[:, :-1].ravel()]).view(np.int64),
            "behind": np.concatenate([behind.ravel(), behind[:, 1:].ravel()]).view(np.int64),
            "skips": np.repeat([False, True], [plain.size, first.size]),
            "fits": np.concatenate([plain.ravel(), first.ravel()]),
        }
    )


def word_places(words: DataFrame) -> DataFrame:
    """word_id, before, behind, skips and fits for every place of every word (word_id, word)."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, alike in batch.groupby(batch["word"].str.len()):
                yield _places(alike["word_id"].to_numpy(), alike["word"].tolist())

    return words.select("word_id", "word").mapInPandas(each, "word_id long, before long, behind long, skips boolean, fits boolean")


def _near_words(words: DataFrame) -> DataFrame:
    """word_id, n_near and ``best``, the least id among the near words.

    A word that has the least id of its pair sees itself as best there; it is then more frequent
    than the others, none of which could be its form.
    """
    pair = Window.partitionBy("before", "behind")
    skipped = F.when(F.col("skips"), F.col("word_id"))
    fitting = F.when(F.col("skips") & F.col("fits"), F.col("word_id"))
    met = word_places(words).select(
        "word_id",
        "skips",
        "fits",
        F.count(skipped).over(pair).alias("n_skipped"),
        F.min(skipped).over(pair).alias("best_skipped"),
        F.count(fitting).over(pair).alias("n_fitting"),
        F.min(fitting).over(pair).alias("best_fitting"),
        F.min(F.when(~F.col("skips"), F.col("word_id"))).over(pair).alias("plain"),
    )
    shorter = F.when(F.col("fits"), F.col("plain"))
    near = F.when(F.col("skips"), F.col("n_skipped") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("n_fitting"))
    best = F.when(F.col("skips"), F.least("best_skipped", shorter)).otherwise(F.col("best_fitting"))
    met = met.select("word_id", near.alias("near"), best.alias("best")).filter("near > 0")
    return met.groupBy("word_id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _follow(forms: DataFrame) -> DataFrame:
    """word_id and root_id, the end of the chain of forms (word_id, form_id).

    A form is at least twice as frequent as its word, so chains are short; every pass halves them.
    """
    roots = write_table(forms.select("word_id", F.col("form_id").alias("root_id"), F.lit(True).alias("moved")), "word-roots")
    while not roots.filter("moved").isEmpty():
        further = roots.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("next"))
        roots = roots.drop("moved").join(further, "root_id", "left")
        roots = write_table(roots.select("word_id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")), "word-roots")
    return roots.drop("moved")


def group_spellings(counts: DataFrame, min_count: int = 3, lead: int = 2) -> DataFrame:
    """The near words, usual form and root of every word in ``counts`` (word, n).

    Only words with at least ``min_count`` occurrences take part.  Two of them are near if they
    differ by one inserted, deleted or replaced letter.  ``form`` is the most frequent near word
    (the first in code-point order among equals) if it is at least ``lead`` (2 or more) times as
    frequent as the word, otherwise null.  ``root`` is where following the forms ends, or the word
    itself.  Columns: word, form, root, n, n_near, form_n.
    """
    # Ids follow the frequency, so the best of several words is the one with the least id.
    ranked = counts.filter(F.col("n") >= min_count).orderBy(F.col("n").desc(), "word")
    words = write_table(ranked.select(F.monotonically_increasing_id().alias("word_id"), "word", "n"), "vocabulary")
    near = write_table(_near_words(words), "near-words")
    named = words.select(F.col("word_id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    of_word = words.select("word_id", "n")
    forms = near.join(of_word, "word_id").join(named, "best").filter(F.col("form_n") >= lead * F.col("n"))
    forms = write_table(forms.select("word_id", F.col("best").alias("form_id"), "form", "form_n"), "word-forms")
    root_names = words.select(F.col("word_id").alias("root_id"), F.col("word").alias("root"))
    roots = _follow(forms).join(root_names, "root_id").select("word_id", "root")
    told = words.join(near, "word_id", "left").join(forms.join(roots, "word_id"), "word_id", "left")
    return told.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
