"""Toxicity scores from a learned lexicon, found even where its terms are misspelled.

The lexicon holds word beginnings that occur in toxic texts only.  It is a trie, and a text's
words run through the trie and a Levenshtein automaton at once: a state is the set of trie
nodes that can still be reached within the allowed edits.  States are made when first needed
and kept, so a word costs one lookup per letter and most words stop after a few letters.  Each
match is then read in its context: matches inside quotation marks count apart from open abuse,
and matches close together weigh more.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import write_table

WORD = re.compile(r"[^\W_]+")
QUOTED = re.compile(r"“[^”\n]*”|„[^“”\n]*[“”]|«[^»\n]*»|(?<!\w)\"[^\"\n]*\"(?!\w)")
STEM_LETTERS = range(4, 13)
WINDOW_WORDS = 10
FEATURES = ["exact", "misspelled", "quoted", "densest"]


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


class LexiconAutomaton:
    """Finds the lexicon term that a word begins with, within the term's allowed edits."""

    def __init__(self, terms: Iterable[str], strict: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.budget = [-1]
        self.most = [0]
        strict = set(strict)
        for term in sorted(set(terms)):
            node, edits = 0, 0 if term in strict else allowed_edits(term)
            for letter in term:
                self.most[node] = max(self.most[node], edits)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.budget.append(-1)
                    self.most.append(0)
                node = self.children[node][letter]
            self.budget[node] = max(self.budget[node], edits)
            self.most[node] = max(self.most[node], edits)
        self.start = self._closed({0: 0})
        self.states: dict[frozenset, dict] = {}
        self.first = self._state(self.start)

    def _closed(self, reached: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        open_ = list(reached.items())
        while open_:
            node, edits = open_.pop()
            for child in self.children[node].values():
                if edits + 1 <= self.most[child] and edits + 1 < reached.get(child, 99):
                    reached[child] = edits + 1
                    open_.append((child, edits + 1))
        return frozenset(reached.items())

    def _state(self, reached: frozenset) -> dict:
        if reached not in self.states:
            ends = [edits for node, edits in reached if edits <= self.budget[node]]
            self.states[reached] = {"": min(ends, default=None), None: reached}
        return self.states[reached]

    def _step(self, state: dict, letter: str) -> dict | None:
        reached: dict[int, int] = {}
        for node, edits in state[None]:
            moves = [(node, edits + 1)]
            moves += [(child, edits + (name != letter)) for name, child in self.children[node].items()]
            for to, cost in moves:
                if cost <= self.most[to] and cost < reached.get(to, 99):
                    reached[to] = cost
        state[letter] = self._state(self._closed(reached)) if reached else None
        return state[letter]

    def edits(self, word: str) -> int | None:
        """Fewest edits that turn a beginning of ``word`` into a term; None without a match."""
        state, best = self.first, None
        for letter in word:
            state = state[letter] if letter in state else self._step(state, letter)
            if state is None:
                break
            found = state[""]
            if found is not None and (best is None or found < best):
                best = found
                if not best:
                    break
        return best


def match_features(text: str, automaton: LexiconAutomaton) -> list[float]:
    """exact, misspelled and quoted matches of a text and the most matches in one window."""
    lowered = text.lower()
    words = WORD.findall(lowered)
    edits = {w: e for w in set(words) if (e := automaton.edits(w)) is not None}
    if not edits:
        return [0.0] * len(FEATURES)
    quotes = [m.span() for m in QUOTED.finditer(lowered)]
    ends = np.array([b for _, b in quotes])
    exact = misspelled = quoted = 0
    places = []
    for i, m in enumerate(WORD.finditer(lowered)):
        if m[0] in edits:
            q = int(np.searchsorted(ends, m.start(), "right")) if quotes else 0
            if quotes and q < len(quotes) and quotes[q][0] <= m.start():
                quoted += 1
                continue
            places.append(i)
            exact += edits[m[0]] == 0
            misspelled += edits[m[0]] > 0
    at = np.array(places)
    densest = int((np.searchsorted(at, at + WINDOW_WORDS) - np.arange(len(at))).max()) if places else 0
    return [math.log1p(x) for x in (exact, misspelled, quoted, densest)]


def _stems(text: str) -> set[str]:
    return {w[:n] for w in set(WORD.findall(text.lower())) for n in STEM_LETTERS if n <= len(w)}


def _copy_key(text: str) -> int:
    """Near copies mostly share it: the smallest hash of their three-word shingles."""
    words = text.split()
    return min((zlib.crc32(" ".join(words[i : i + 3]).encode("utf-8", "replace")) for i in range(max(1, len(words) - 2))), default=0)


def choose_terms(counts: pd.DataFrame, toxic: int, clean: int) -> list[str]:
    """Stems that are far more frequent in toxic texts than chance allows.

    ``counts`` has stem, toxic and clean (texts that hold the stem).  Of stems that begin
    alike and occur in nearly the same texts, the longest stays; it covers its own endings.
    """
    if not toxic or not clean or counts.empty:
        return []
    base = toxic / (toxic + clean)
    both = counts["toxic"] + counts["clean"]
    share = (counts["toxic"] / both).clip(1e-9, 1 - 1e-9)
    evidence = counts["toxic"] * np.log(share / base) + counts["clean"] * np.log((1 - share) / (1 - base))
    sure = counts[(share >= 0.95) & (evidence > math.log(len(counts)) + 3)]
    support = dict(zip(sure["stem"], sure["toxic"]))
    longer = Counter()
    for stem, n in support.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    ends = sorted((s for s, n in support.items() if longer[s] < 0.9 * n), key=len)
    chosen: list[str] = []
    for stem in ends:
        if not any(stem.startswith(c) for c in chosen):
            chosen.append(stem)
    return sorted(chosen)


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6]) * max(1, len(x)) ** 0.5
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + ridge, x.T @ (y - p) - ridge @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _over_texts(rows: DataFrame, each, schema: str) -> DataFrame:
    def batches(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in source:
            made = each(batch)
            if len(made):
                yield made

    return rows.mapInPandas(batches, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000) -> dict:
    """Learn the lexicon and the weights from the texts of about ``max_rows`` labels.

    A hash of the id draws the labels, so only their texts leave the corpus.  Near copies among
    them count once.  Rows with a null text, id or label take no part.  Without both labels the
    model scores 0.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    # Bounded by max_rows, so every task can hold the drawn labels.
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text")).filter("text is not null")
    texts = texts.join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("text", "toxic")
    sample = write_table(texts.repartition(12), "toxicity-sample")
    keyed = _over_texts(sample, lambda b: b.assign(key=[_copy_key(t) for t in b["text"]]), "text string, toxic int, key long")
    sample = write_table(keyed.groupBy("key", "toxic").agg(F.min("text").alias("text")), "toxicity-training")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def count(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in source:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic > 0)].update(_stems(text))
        stems = list({**seen[0], **seen[1]})
        if stems:
            yield pd.DataFrame({"stem": stems, "toxic": [seen[1][s] for s in stems], "clean": [seen[0][s] for s in stems]})

    counts = sample.select("text", "toxic").mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Bounded by the sample: stems with more toxic than clean texts, at least three of them.
    known = counts.filter("toxic >= 3 and toxic > clean").toPandas()
    terms = choose_terms(known, sizes.get(1, 0), sizes.get(0, 0))
    if not terms:
        return {"terms": [], "strict": [], "weights": [0.0] * len(FEATURES) + [-30.0]}

    def misread(batch: pd.DataFrame) -> pd.DataFrame:
        """Terms whose misspellings turn up in clean texts."""
        own = {t: LexiconAutomaton([t]) for t in terms if allowed_edits(t)}
        both = LexiconAutomaton(terms)
        clean = {w for text in batch.loc[batch["toxic"] == 0, "text"] for w in set(WORD.findall(text.lower())) if both.edits(w) is not None}
        return pd.DataFrame({"term": [t for t, a in own.items() for w in clean if a.edits(w) is not None]}, columns=["term"])

    strict = [r["term"] for r in _over_texts(sample.select("text", "toxic"), misread, "term string").distinct().collect()]

    def features(batch: pd.DataFrame) -> pd.DataFrame:
        automaton = LexiconAutomaton(terms, strict)
        made = pd.DataFrame([match_features(t, automaton) for t in batch["text"]], columns=FEATURES, index=batch.index)
        return made.assign(toxic=batch["toxic"])

    table = _over_texts(sample.select("text", "toxic"), features, ", ".join(f"{f} double" for f in FEATURES) + ", toxic int").toPandas()
    weights = _fit_logistic(table[FEATURES].to_numpy(), (table["toxic"] > 0).to_numpy(float))
    return {"terms": terms, "strict": sorted(strict), "weights": weights.tolist()}


def score_toxicity(docs: DataFrame, model: dict, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add a score between 0 and 1 to every row, read from its whole text.

    Null and empty texts get the score of a text without matches.  All columns stay, save one
    that is already called ``score_col``, which is replaced.
    """
    terms, strict, weights = model["terms"], model["strict"], np.array(model["weights"])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = LexiconAutomaton(terms, strict)
        for texts in batches:
            x = np.array([match_features(t or "", automaton) for t in texts]).reshape(len(texts), len(FEATURES))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -700, 700))))

    return docs.withColumn(score_col, score(F.col(text_col)))
