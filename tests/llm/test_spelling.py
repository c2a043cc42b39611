"""Spelling variants against comparing all words.  The words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from salescope.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int], min_count: int = 3) -> dict[str, tuple]:
    counts = {w: n for w, n in counts.items() if n >= min_count}
    forms, around = {}, {}
    for word, n in counts.items():
        around[word] = [w for w in counts if near(word, w)]
        best = min(around[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n, len(around[w]), counts[forms[w]] if forms[w] else None) for w, n in counts.items()}


def grouped(spark, counts: dict[str, int]) -> dict[str, tuple]:
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r.word: tuple(r)[1:] for r in spelling.group_spellings(table).select("word", "form", "root", "n", "n_near", "form_n").collect()}


@pytest.mark.parametrize("letters", ["ab", "abé"])
def test_groups_equal_comparing_all_words(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randrange(5, 9))) for _ in range(400)}
    counts = {w: int(2 ** rng.uniform(0, 12)) for w in sorted(words)}
    assert grouped(spark, counts) == plain_groups(counts)


def test_very_long_words_and_no_words(spark):
    long = "abcde" * 40000
    counts = {long: 3, long[:-1]: 50, "x" + long[1:]: 7, "other": 3}
    assert grouped(spark, counts) == plain_groups(counts)
    assert grouped(spark, {"rarely": 1}) == {}


def test_words_of_texts(spark):
    long = "lengthy " * 200000
    rows = [(1, "Straße, ÉTÉS étés étés' x9words"), (2, None), (3, ""), (4, long), (4, long)]
    counts = spelling.word_counts(spark.createDataFrame(rows, "n long, text string"), min_letters=4)
    assert {r.word: r.n for r in counts.collect()} == {"straße": 1, "ÉtÉs": 1, "étés": 2, "words": 1, "lengthy": 400000}
