"""Find pattern matches and their code-point positions with built-in column functions.

Spark's regular-expression functions return matched strings but not where they stand.
Splitting a text at the same pattern gives the gaps between the matches, so positions
follow from running sums over gap and match lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import write_table

CONTEXT_CHARS = 24


def row_key(id_col: str, text_col: str) -> Column:
    """A hash of id and text by which results find their row again, also where ids repeat or are null."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of the matches of one kind, each with the gap and the text around it."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def described(match: Column, i: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            i.cast("int").alias("n"),
            F.char_length(F.get(gaps, i)).alias("gap"),
            match.alias("match"),
            F.substring(F.get(gaps, i), -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            F.substring(F.get(gaps, i + 1), 1, CONTEXT_CHARS).alias("after"),
        )

    return F.when(text.rlike(pattern), F.transform(found, described))


def find_matches(docs: DataFrame, patterns: dict[str, str], id_col: str, text_col: str, carry: dict[str, Column] | None = None) -> DataFrame:
    """Every match of every pattern in every text, written once to the shared work folder.

    Matches of one kind are leftmost and do not overlap.  The result has the columns
    row_id (one per input row, so repeated rows and rows without an id stay apart), doc_id,
    text_key (a hash that finds the text again), the carried columns, kind, match, before,
    after, start and end; ``end`` is exclusive and both count code points.  A row without
    matches (its text may be null or empty) has one line whose ``kind`` is null.
    """
    text = F.col("_text")
    empty = F.expr("array()").cast("array<struct<kind:string,n:int,gap:int,match:string,before:string,after:string>>")
    found = F.concat(*[F.coalesce(_matches(text, kind, p), empty) for kind, p in patterns.items()])
    carried = carry or {}
    rows = (
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col(id_col).alias("doc_id"),
            F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
            *[c.alias(name) for name, c in carried.items()],
        )
        .select("row_id", "doc_id", F.xxhash64("_text").alias("text_key"), *carried, F.explode_outer(found).alias("m"))
        .select("row_id", "doc_id", "text_key", *carried, "m.*")
    )
    stored = write_table(rows, "matches")
    upto = Window.partitionBy("row_id", "kind").orderBy("n")
    length = F.char_length("match")
    end = F.sum(F.col("gap") + length).over(upto)
    return stored.withColumn("end", end).withColumn("start", F.col("end") - length).drop("n", "gap")


def covered(spans: DataFrame, by: Column) -> DataFrame:
    """Add ``covered``: whether a span lies inside another one of its row that ``by`` selects."""
    row = Window.partitionBy("row_id").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    wider = F.max(F.when(by, F.col("end"))).over(row) >= F.col("end")
    return spans.withColumn("covered", F.coalesce(~by & wider, F.lit(False)))


def spans_by_row(spans: DataFrame, kinds: list[str], base_kinds: list[str], more: list[Column] | None = None) -> DataFrame:
    """Gather spans (row_id, doc_id, kind, start, end) to one line per input row.

    Gives the count of each base kind as ``n_<kind>``, the SHA-256 of the base spans as
    ``base_sha256`` and all spans as ``spans``.  Spans are written kind:start:end, ordered
    by start and then by the order of ``kinds``, and joined by commas.
    """
    order = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    entry = F.struct("start", order.alias("place"), "end", "kind")
    base = F.col("kind").isin(base_kinds)

    def written(entries: Column) -> Column:
        return F.array_join(
            F.transform(F.sort_array(entries), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    grouped = spans.groupBy("row_id", "doc_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in base_kinds],
        F.collect_list(F.when(base, entry)).alias("_base"),
        F.collect_list(F.when(F.col("kind").isNotNull(), entry)).alias("_all"),
        *(more or []),
    )
    extra = [c for c in grouped.columns if c not in {"row_id", "doc_id", "_base", "_all"} and not c.startswith("n_")]
    counted = [c for c in grouped.columns if c.startswith("n_") and c[2:] not in base_kinds]
    return grouped.select(
        "doc_id",
        *[f"n_{k}" for k in base_kinds],
        F.sha2(written(F.col("_base")), 256).alias("base_sha256"),
        written(F.col("_all")).alias("spans"),
        *counted,
        *extra,
    )


def redact(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str, mark: str) -> DataFrame:
    """Replace the given spans of each text by ``mark``; overlapping spans become one mark.

    ``spans`` has doc_id, text_key, row_id, start and end, as ``find_matches`` returns them.
    """
    before = Window.partitionBy("row_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        spans.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("row_id", "doc_id", "text_key")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("from"), F.struct("start", "from")))).alias("_cuts"),
            F.max("end").alias("_last"),
        )
        .dropDuplicates(["doc_id", "text_key"])
        .select(F.col("doc_id").alias("_cut_id"), F.col("text_key").alias("_cut_key"), "_cuts", "_last")
    )
    text = F.col(text_col)
    kept = F.transform(
        "_cuts", lambda c: F.concat(text.substr((c["from"] + 1).cast("int"), (c["start"] - c["from"]).cast("int")), F.lit(mark))
    )
    whole = F.concat(F.array_join(kept, ""), text.substr((F.col("_last") + 1).cast("int"), F.char_length(text)))
    same = F.col(id_col).eqNullSafe(F.col("_cut_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_cut_key"))
    return docs.join(cuts, same, "left").withColumn(text_col, F.when(F.col("_cuts").isNull(), text).otherwise(whole)).select(docs.columns)
