"""Small hand cases: nulls, empty tables, ties, repeated rows, long texts and clashing columns.

All credentials, addresses, pages and insults here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import jobs, licenses, mixing, phrases, pii, secrets, simhash, token_counts, topk, toxicity

SCHEMA = "doc_id long, text string, source string, kind string, row_id int, score string"


def docs(spark, texts, sources=None):
    rows = [(i, t, (sources or ["a"] * len(texts))[i], "x", 7, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shared_secrets_are_examples(spark):
    own, shared = "password = Zx81qpLm44", "token: AbcDefGh12345"
    found = secrets.scan_secrets(docs(spark, [own, shared, shared, shared, None, ""], ["a", "a", "b", "c", None, "d"]))
    verdicts = {(r.doc_id, r.verdict) for r in found.collect()}
    assert verdicts == {(0, "live"), (1, "example"), (2, "example"), (3, "example"), (4, None), (5, None)}


def test_bare_copies_of_an_assigned_secret_are_found(spark):
    value = "Zx81qpLm44Rt77Yy"
    table = docs(spark, [f"secret={value}", f"see {value} there", "plain words"])
    found = secrets.scan_secrets(table)
    rows = {r.doc_id: r for r in secrets.secrets_by_document(found).collect()}
    assert rows[1].spans == f"bare:4:{4 + len(value)}" and rows[1].n_assign == 0
    masked = {r.doc_id: r.text for r in secrets.redact_live_secrets(table, found).collect()}
    assert masked == {0: "[SECRET]", 1: "see [SECRET] there", 2: "plain words"}


def test_copies_of_a_secret_are_found_beside_punctuation_and_when_short(spark):
    # Made-up credentials.
    long, short = "Zx81qpLm44Rt77Yy", "Kq7vTz9w"
    texts = [f"secret={long}", f"password: {short}", f"It is {long}.", f"http://h.example/a?key={long}", f"see /files/{long}/x", f"use {short}, please", f"It is {short}."]
    table = docs(spark, texts)
    found = secrets.scan_secrets(table)
    masked = {r.doc_id: r.text for r in secrets.redact_live_secrets(table, found).collect()}
    assert [masked[i] for i in range(2, 7)] == ["It is [SECRET].", "http://h.example/a?key=[SECRET]", "see /files/[SECRET]/x", "use [SECRET], please", "It is [SECRET]."]
    assert {r.n_live for r in secrets.secrets_by_document(found).collect()} == {1}


def test_phones_without_country_code_are_learned(spark):
    rng = random.Random(3)
    number = lambda: f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} now" for _ in range(200)] + [f"id{rng.randrange(10**12, 10**13)}x" for _ in range(200)] + ["reach (212) 555-0199 now"]
    found = pii.find_personal_data(docs(spark, texts)).filter("doc_id = 400 and kind is not null").collect()
    assert [(r.kind, r.start, r.end) for r in found] == [("local_phone", 6, 20)]


def test_common_local_phones_are_found_and_part_numbers_left(spark):
    # Made-up numbers.
    rng = random.Random(4)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} now" for _ in range(1000)]
    texts += [f"{rng.choice(['call', 'reach', 'phone:', 'Please ring me at'])} {number()} now" for _ in range(400)]
    texts += [f"{rng.choice(['part no', 'item', 'order'])} {number()} is here" for _ in range(400)]
    found = pii.find_personal_data(docs(spark, texts)).filter("kind = 'local_phone'").select("doc_id").collect()
    assert sum(1000 <= r.doc_id < 1400 for r in found) >= 360 and not any(r.doc_id >= 1400 for r in found)


def test_many_edits_take_linear_time(spark):
    line = "Write to someone@mail.example or 10.0.0.1 now.\n"
    table = docs(spark, [line * 50_000, None, "", line])
    edits = token_counts.replacement_edits(F.col("text"), jobs.ADDRESS, "[ADDRESS]")
    edited = token_counts.apply_edits(token_counts.build_token_trees(table.withColumn("edits", edits), carry=["edits"]))
    fresh = token_counts.build_token_trees(edited.select("doc_id", "text")).select("doc_id", F.col("sums")[1].alias("fresh"))
    got = edited.select("doc_id", "n_tokens", "n_tokens_before").join(fresh, "doc_id").collect()
    assert len(got) == 4 and all(r.n_tokens == r.fresh for r in got) and max(r.n_tokens_before for r in got) > 500_000


def test_rare_kinds_get_a_threshold_in_a_large_corpus(spark):
    phones = [("local_phone", f"212 555 {i:04}", "call " if i % 2 else "part no ", "", i % 2) for i in range(3000)]
    numbers = [("long_number", f"{10**12 + 7 * i}", "call ", "", 1) for i in range(20)]
    table = spark.createDataFrame(phones + numbers, "kind string, match string, before string, after string, label int")
    _, thresholds = pii._score_candidates(table, 0.95, 100, 3)
    assert set(thresholds) == {"local_phone", "long_number"}


def test_proximity_matches_allow_shifted_words(spark):
    table = docs(spark, ["one two three four", "one two odd three four", None])
    made = spark.createDataFrame([(["one", "two", "three"], 1)], "terms array<string>, phrase_id long")
    terms = spark.createDataFrame([("one", 1), ("two", 2), ("three", 3)], "term string, term_id long")
    index = phrases.build_index(table, terms)
    ids = {r.row_id: r.doc_id for r in index.select("row_id", "doc_id").distinct().collect()}
    hits = lambda slop: {ids[r.row_id] for r in phrases.phrase_matches(index, made, terms, slop).collect()}
    assert hits(0) == {0} and hits(1) == {0, 1}
    exact = phrases.phrase_matches(index, made, terms, 1).filter("exact").collect()
    assert [(ids[r.row_id], r.start) for r in exact] == [(0, 0)]


def test_a_passage_with_a_word_put_in_is_dropped(spark):
    words = [f"w{chr(97 + i)}" for i in range(16)]
    table = docs(spark, [" ".join([*words[:8], "odd", *words[8:]]), " ".join(words), "other words here"])
    found = phrases.find_contamination(table, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string"))
    assert {r.doc_id: (r.contaminated, r.near_contaminated) for r in found.collect()} == {0: (False, True), 1: (True, True), 2: (False, False)}
    assert [r.doc_id for r in phrases.drop_contaminated(table, found).collect()] == [2]


def test_trie_join_finds_all_links():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(x) for x in rng.choice(64, rng.integers(1, 7), replace=False))) for b in base for _ in range(4)]
    values = np.unique(np.concatenate([base, np.array(near, dtype=np.uint64)]))
    labels = simhash.trie_links(values, 0, 4, leaf=2)
    expected = np.arange(len(values))
    for _ in range(len(values)):
        lower = np.array([expected[np.bitwise_count(values ^ v) <= 4].min() for v in values])
        if (lower == expected).all():
            break
        expected = lower
    assert (labels == expected).all()


def test_one_row_of_each_group_stays(spark):
    table = docs(spark, ["same words in this text"] * 3 + ["something else entirely here now", None, ""]).unionByName(docs(spark, ["same words in this text"]))
    kept = simhash.keep_one_per_group(table, simhash.simhash_groups(table))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]


def test_edited_counts_equal_fresh_counts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        counter = token_counts.TokenCounter(f.read())
    rng = random.Random(1)
    letters = "ab é1 '\n\t sll.,日"
    for _ in range(400):
        text = "".join(rng.choices(letters, k=rng.randrange(0, 900)))
        starts, counts, _ = counter.leaves(text)
        cuts = sorted(rng.choices(range(len(text) + 1), k=4))
        edits = [(cuts[0], cuts[1], "".join(rng.choices(letters, k=rng.randrange(0, 9)))), (cuts[2], cuts[3], "x")]
        new, starts, sums, _ = token_counts.edit_tree(counter, text, starts, token_counts.tree_sums(counts), edits)
        assert sums[1] == len(counter.encoding.encode_ordinary(new))
        assert starts == sorted(set(starts))


def test_search_breaks_ties_by_id(spark):
    rows = [(i, [1.0, 0.0]) for i in range(4)] + [(9, None), (None, [1.0, 0.0]), (10, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("embedding", topk.quantized(F.col("embedding"), 256))
    found = topk.top_k(table, F.col("vec_id") == 1, 2).collect()
    assert [tuple(r) for r in found] == [(1, 1, 0, 65536), (1, 2, 2, 65536)]


def test_search_over_many_blocks_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VALUES", 160)
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-4, 5, 8 if i % 3 else 5).astype(float) for i in range(200)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table, F.col("vec_id") % 4 == 0, 5).collect()}
    for i in range(0, 200, 4):
        near = sorted((-int(v @ vectors[i]), j) for j, v in vectors.items() if j != i and len(v) == len(vectors[i]))
        assert [found.pop((i, rank)) for rank in range(1, 6)] == [(j, -score) for score, j in near[:5]]
    assert not found
    assert topk.top_k(table.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_search_bounds_few_queries_at_once(monkeypatch):
    draw = np.random.default_rng(4)
    vectors, ids = draw.integers(-9, 10, (90, 12)).astype(float), draw.permutation(90)
    whole = topk.best_in_block(ids[:30], vectors[:30], ids, vectors, 4)
    monkeypatch.setattr(topk, "PAIRS_AT_ONCE", 200)
    assert topk.best_in_block(ids[:30], vectors[:30], ids, vectors, 4).equals(whole)


def test_licenses_come_from_the_nearest_folder(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/b/COPYING", "Licensed under the Apache License, Version 2.0"), (4, "z/x.py", None), (5, None, "text")]
    found = licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string"))
    assert {r.doc_id: (r.license, r.licensed_by) for r in found.collect()} == {
        1: ("MIT", "notice"), 2: ("Apache-2.0", "a/b/COPYING"), 3: ("Apache-2.0", "notice"), 4: (None, None), 5: (None, None),
    }


GNU = "{0} is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {1} as published by\n * the Free Software Foundation, either version {2} of the License, or\n * (at your option) any later version.\n"
FULL = {k: t[0] for k, t in licenses.full_texts().items()}


@pytest.mark.parametrize(
    "license_id, text",
    [
        ("GPL-3.0", "/*\n * " + GNU.format("Foo", "General Public License", 3) + " */ int main() {}"),
        ("GPL-2.0", GNU.format("Foo", "General Public License", 2)),
        ("AGPL-3.0", GNU.format("Foo", "Affero General Public License", 3)),
        ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>"),
        ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n" + FULL["GPL-3.0"].split("29 June 2007")[1]),
        ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0\nimport os"),
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
        ("BSD-3-Clause", "Copyright (c) 2020, Someone\n\n" + FULL["BSD-3-Clause"]),
        ("BSD-2-Clause", "Copyright (c) 2020, Someone\n\n" + FULL["BSD-2-Clause"]),
        ("MIT", "The parser came from an older tool of ours, which was released under the MIT License, and has since been rewritten twice."),
        (None, "The driving license office moved; copyright of the photographs lies with the town."),
        ("GPL-3.0", "Das Haus mit Garten.\nThis work is licensed under the GNU General Public License, version 3."),
        (None, "Released under the Acme License, version 7"),
        *FULL.items(),
    ],
)
def test_common_license_notices_are_recognised(license_id, text):
    full = licenses.full_texts()
    matcher = licenses.NoticeMatcher({k: t + full.get(k, []) for k, t in licenses.TEMPLATES.items()}, 0.6)
    assert matcher.best(text)[0] == license_id


def test_shard_quotas_add_up():
    counts = [50, 7, 0, 900]
    quotas = [mixing.shard_quotas(counts, s, 8, 3) for s in range(8)]
    for i, n in enumerate(counts):
        taken = [t for q in quotas for t in range(*q[i])]
        assert sorted(taken) == list(range(n))


def test_automaton_finds_misspelled_terms():
    automaton = toxicity.LexiconAutomaton(["idiot", "worthless"])
    assert [automaton.edits(w) for w in ("idiot", "idiots", "idoit", "idiat", "worthles", "wrthlss", "ideal", "worth")] == [0, 0, None, 1, 1, 2, None, None]
    open_, quoted = (toxicity.match_features(t, automaton) for t in ("you idiot", 'they said "idiot" to me'))
    assert open_[0] > 0 and not open_[2] and quoted[2] > 0 and not quoted[0]


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_empty_inputs(spark, rows):
    table = docs(spark, rows)
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        secrets.secrets_by_document(secrets.scan_secrets(table)),
        pii.personal_data_by_document(pii.find_personal_data(table)),
        phrases.find_contamination(table, items),
        simhash.simhash_groups(table),
        mixing.mix_report(table, [5.0, 1.0], 1.5, 2.0, 4),
        toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)),
        token_counts.apply_edits(token_counts.build_token_trees(table.withColumn("edits", F.lit(None).cast("array<struct<start:int,end:int,new:string>>")), carry=["edits"])),
    ]
    assert [r.count() for r in results] == [len(rows)] * len(results)
