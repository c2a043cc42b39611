"""Benchmark decontamination with a distributed positional inverted index.

The index holds one posting (document, position, term) for every corpus word that some test
phrase uses.  A phrase is looked up from its rarest term: each posting proposes a start, the
second rarest term must stand at its own offset from that start, and the few survivors are
checked at all other offsets.  Everything is DataFrame work; common words are only read for
documents that already match two rare ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.matches import row_key
from salescope.session import write_table

#: Tasks that share the postings of one term.
TERM_PARTS = 8
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """The words of a text before lower-casing: runs of letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))


def _lower_ascii(word: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does the same, and faster, where a word is all ASCII."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, _CAPITALS, _SMALL))


def phrase_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10) -> DataFrame:
    """item_id and terms of every window of consecutive words of every item, each once.

    An item with fewer words, but at least one, is a single window.  Items without words
    (null texts too) have none.
    """
    words = F.transform(_words(F.col(text_col)), _lower_ascii)
    sized = items.select(F.col(id_col).alias("item_id"), words.alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))
    return sized.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), F.lit(window)).alias("terms")).distinct()


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings (row_id, doc_id, row_key, n_words, pos, term_id) of the whole texts, kept as a table.

    ``terms`` (term, term_id) is the vocabulary that phrases use.  The last word of a row is
    always kept, with a null term_id if no phrase uses it, and a row without words has one
    line with a null pos; so each input row is in the index.  These lines alone have a row_key.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"), _words(F.col(text_col)).alias("words"))
    tokens = rows.select("row_id", "doc_id", "row_key", F.greatest(F.size("words"), F.lit(0)).alias("n_words"), F.posexplode_outer("words").alias("pos", "word"))
    last = F.col("pos").isNull() | (F.col("pos") == F.col("n_words") - 1)
    postings = (
        tokens.withColumn("term", _lower_ascii(F.col("word")))
        .join(terms, "term", "left")
        .filter(F.col("term_id").isNotNull() | last)
    )
    return write_table(postings.select("row_id", "doc_id", F.when(last, F.col("row_key")).alias("row_key"), "n_words", "pos", "term_id"), "postings")


def _ranked_terms(postings: DataFrame, phrases: DataFrame, terms: DataFrame) -> DataFrame:
    """phrase_id, length, offset, term_id and rarity (1: the rarest in the corpus) of the
    phrases whose terms all occur."""
    counts = postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("postings"))
    placed = (
        phrases.select("phrase_id", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
        .join(terms, "term")
        .join(counts, "term_id", "left")
    )
    phrase = Window.partitionBy("phrase_id")
    ranked = placed.withColumn("rarity", F.row_number().over(phrase.orderBy("postings", "offset")))
    ranked = ranked.withColumn("missing", F.max(F.col("postings").isNull()).over(phrase)).filter(~F.col("missing"))
    return write_table(ranked.select("phrase_id", "length", "offset", "term_id", "rarity"), "ranked-terms")


def _by_term(postings: DataFrame, wanted: DataFrame, how: str = "inner") -> DataFrame:
    """Join postings with ``wanted`` on term_id, the postings of each term dealt over several tasks."""
    part = F.pmod(F.xxhash64("row_id"), F.lit(TERM_PARTS)).cast("int")
    copies = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TERM_PARTS - 1))))
    return postings.withColumn("part", part).join(copies, ["term_id", "part"], how).drop("part")


def phrase_matches(index: DataFrame, phrases: DataFrame, terms: DataFrame, slop: int = 0) -> DataFrame:
    """row_id, start, length, phrase_id and exact of every occurrence of every phrase.

    With ``slop`` 0 these are exact phrases.  With a higher value they are proximity matches:
    each word stands at most ``slop`` places from where the phrase has it, counted from the
    phrase's rarest word.  ``exact`` tells those where every word stands in its place.
    """
    postings = index.filter("term_id is not null").select("row_id", "pos", "term_id")
    ranked = _ranked_terms(postings, phrases, terms)
    key = ["row_id", "start", "length", "phrase_id"]
    first = (
        _by_term(postings, ranked.filter("rarity = 1"))
        .select("row_id", (F.col("pos") - F.col("offset")).alias("start"), "length", "phrase_id")
        .filter(F.col("start") >= -slop)
    )

    def places(found: DataFrame, wanted: DataFrame) -> DataFrame:
        """Where the wanted terms should stand for each found start."""
        shift = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
        at = found.join(wanted.drop("length"), "phrase_id").withColumn("shift", shift)
        return at.withColumn("pos", F.col("start") + F.col("offset") + F.col("shift")).drop("rarity")

    second = ranked.filter("rarity = 2")
    second_postings = _by_term(postings, second.select("term_id").distinct(), "left_semi")
    likely = places(first, second).join(second_postings, ["row_id", "pos", "term_id"]).groupBy(key).agg(F.max(F.col("shift") == 0).alias("exact"))
    likely = write_table(likely.unionByName(first.filter("length = 1").distinct().withColumn("exact", F.lit(True))), "phrase-candidates")
    # Matching rows grow with the corpus, so they are never broadcast.
    near = postings.join(likely.filter("length > 2").select("row_id").distinct().hint("merge"), "row_id", "left_semi")
    others = places(likely.filter("length > 2"), ranked.filter("rarity > 2")).join(near, ["row_id", "pos", "term_id"])
    in_place = F.count(F.when(F.col("shift") == 0, 1)) == F.col("length") - 2
    whole = others.groupBy(*key, "exact").agg(F.countDistinct("offset").alias("placed"), in_place.alias("in_place")).filter("placed = length - 2")
    return whole.select(*key, (F.col("exact") & F.col("in_place")).alias("exact")).unionByName(likely.filter("length <= 2"))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10, slop: int = 1) -> DataFrame:
    """Per input row, how much of it repeats passages of the test items.

    Columns: doc_id, n_words, n_hit (words inside any occurrence of an item's window),
    n_items, items_sha256 (of the item ids, sorted as strings and comma-joined),
    contaminated, row_key, and n_near_items and near_contaminated, which also count windows
    whose words stand up to ``slop`` places off, as where a word was put in or left out.  Null and empty texts have no words.  Repeated rows keep their own lines.
    """
    windows = write_table(phrase_windows(items, item_id_col, item_text_col, window), "phrase-windows")
    phrases = write_table(windows.select("terms").distinct().withColumn("phrase_id", F.monotonically_increasing_id()), "phrases")
    terms = write_table(
        phrases.select(F.explode("terms").alias("term")).distinct().withColumn("term_id", F.monotonically_increasing_id()), "phrase-terms"
    )
    index = build_index(docs, terms, id_col, text_col)
    near_hits = write_table(phrase_matches(index, phrases, terms, slop), "phrase-hits")
    hits = near_hits.filter("exact")

    earlier = Window.partitionBy("row_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    places = hits.select("row_id", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    covered = places.withColumn("new", new).groupBy("row_id").agg(F.sum("new").alias("n_hit"))
    owners = windows.join(phrases, "terms").select("phrase_id", F.col("item_id").cast("string").alias("item_id"))
    named = hits.select("row_id", "phrase_id").distinct().join(owners, "phrase_id").select("row_id", "item_id").distinct()
    named = named.groupBy("row_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))

    near = near_hits.select("row_id", "phrase_id").distinct().join(owners, "phrase_id").groupBy("row_id").agg(F.countDistinct("item_id").alias("near"))

    rows = index.filter("pos is null or pos = n_words - 1").select("row_id", "doc_id", "row_key", F.col("n_words").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(covered, "row_id", "left").join(named, "row_id", "left").join(near, "row_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "row_key",
        F.coalesce("near", F.lit(0)).cast("long").alias("n_near_items"), F.col("near").isNotNull().alias("near_contaminated"),
    )


def drop_contaminated(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that repeat no passage of the test items, not even with words shifted."""
    bad = found.filter("contaminated or near_contaminated").select(F.col("row_key").alias("_bad")).distinct()
    return docs.join(bad, row_key(id_col, text_col) == F.col("_bad"), "left_anti")
