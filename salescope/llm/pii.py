"""Personal data: overlapping candidate spans, chosen by boosted trees.

Generous patterns propose spans, many of which overlap.  Spans of strict formats (a card
number with a right check digit, say) are always personal data.  They also teach the rest:
boosted trees learn from them what format and context personal data has, and so find it where
the strict format is broken, as in a phone number without its country code.

A candidate outside all strict spans is not known to be harmless, only unlabelled.  The trees
thus learn the chance that a candidate is labelled; divided by its mean over labelled ones of the
kind, this is the chance that it is personal data.  A threshold for each kind keeps the expected
share of wrong redactions below a stated limit.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.matches import covered, find_matches, redact, spans_by_row
from salescope.session import write_table

LOCAL_PART, LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL_PART})|\G){LOCAL_PART}++@{LABEL}++(?:\.{LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "address": r"(?<![^\s<>()\[\]\"',;:|])[^\s<>()\[\]\"',;:|@]{1,64}+@[^\s<>()\[\]\"',;:|@]{3,255}+",
    "local_phone": r"(?<![0-9.-])\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "long_number": r"(?<![0-9])[0-9]{12,19}+(?![0-9])",
}
BASE_KINDS = ["email", "ip", "card", "phone"]
#: Words before a number or address that often announce personal data.
CUES = r"(?i)\b(phone|telephone|tel|call|reach|ring|dial|text|sms|mobile|cell|fax|e-?mail|mail|contact|card|visa|account|passport)\b[^0-9]*$"
#: Words before the numbers of things.
CODES = r"(?i)\b(part|item|order|invoice|ref|reference|model|serial|sku|version|build|id|no|nr|code)\b[^0-9]*$"
#: A country code belongs to the number, not to the words before it.
COUNTRY_CODE = r"\+[0-9][\x20().0-9-]*$"


def _passes(kind: Column, match: Column) -> Column:
    """Whether a match of a strict format has its right number range, length and check digit."""
    n_digits = F.regexp_count(match, F.lit("[0-9]"))
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", match.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", n_digits.between(12, 19) & _check_digit(match))
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(F.lit(False))
    )


def _check_digit(match: Column) -> Column:
    return F.coalesce(F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", "")), F.lit(False))


def _features() -> dict[str, Column]:
    """Format and context of a candidate as numbers."""
    match, after = F.col("match"), F.col("after")
    before = F.regexp_replace("before", COUNTRY_CODE, "")
    count = lambda pattern: F.regexp_count(match, F.lit(pattern))
    return {
        "chars": F.char_length(match),
        "digits": count("[0-9]"),
        "letters": count(r"\p{L}"),
        "digit_groups": count("[0-9]+"),
        "dots": count(r"\."),
        "brackets": count("[()]"),
        "check_digit": _check_digit(match).cast("int"),
        "domain_end": match.rlike(r"\.[A-Za-z]{2,}\W*$").cast("int"),
        "glued_before": before.rlike(r"[\p{L}0-9_/]$").cast("int"),
        "glued_after": after.rlike(r"^[\p{L}0-9_/]").cast("int"),
        "cue": before.rlike(CUES).cast("int"),
        "code": before.rlike(CODES).cast("int"),
        "assigned": (before.rlike(r"[:=]\s*[\"']?$") & ~before.rlike(CUES)).cast("int"),
    }


def _thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """For each kind the lowest chance ``p`` above which at least ``precision`` of the candidates
    are expected to be personal data; kinds that never reach it are missing."""
    right = F.when(F.col("label") == 1, 1.0).otherwise(F.col("p"))
    bins = scored.groupBy("kind", F.floor(F.col("p") * 100).alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.sum(right).alias("right"))
    chosen: dict[str, float] = {}
    seen: dict[str, tuple[int, float]] = {}
    for r in bins.orderBy("kind", F.desc("bin")).collect():
        n, right = seen.get(r["kind"], (0, 0.0))
        seen[r["kind"]] = n, right = n + r["n"], right + r["right"]
        if right >= precision * n and r["bin"] >= 50:
            chosen[r["kind"]] = r["bin"] / 100
    return chosen


def _per_kind(values: dict[str, float], other: float) -> Column:
    chosen = F.lit(other)
    for kind, value in values.items():
        chosen = F.when(F.col("kind") == kind, value).otherwise(chosen)
    return chosen


def _score_candidates(candidates: DataFrame, precision: float, max_rows: int, rounds: int) -> tuple[DataFrame, dict[str, float]]:
    """Candidates (kind, match, before, after, label) with the chance ``p`` of being personal
    data, and thresholds.  Label 0 means unlabelled.

    The trees learn from at most about ``max_rows / 2`` candidates.  All others set the
    thresholds, so a kind that is rare in a large corpus gets one too.
    """
    made = VectorAssembler(inputCols=list(_features()), outputCol="features").transform(
        candidates.select("*", *[c.cast("double").alias(name) for name, c in _features().items()])
    ).drop(*_features())
    total = candidates.count()
    draw = F.pmod(F.xxhash64("kind", "match", "before", "after"), F.lit(1 << 30))
    drawn = draw < int((1 << 30) * min(1.0, max_rows / max(1, total)))
    made = made.withColumn("tests", ~drawn | (F.pmod(F.xxhash64("match", "before"), F.lit(2)) == 0))
    training = write_table(made.filter("not tests").coalesce(4), "candidate-sample")
    if training.select("label").distinct().count() < 2:
        return made.withColumn("p", F.lit(0.0)).drop("features", "tests"), {}
    model = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=4, seed=7).fit(training)
    scored = model.transform(made).withColumn("p", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")
    scored = write_table(scored, "labelled-chances")
    labelled = {r[0]: r[1] for r in scored.filter("tests and label = 1").groupBy("kind").agg(F.avg("p")).collect()}
    scored = scored.withColumn("p", F.least(F.lit(1.0), F.col("p") / _per_kind(labelled, 1.0)))
    scored = scored.withColumn("p", F.when(F.col("kind").isin(list(labelled)), F.col("p")).otherwise(0.0))
    return scored.drop("tests"), _thresholds(scored.filter("tests"), precision)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.95, max_rows: int = 20_000, rounds: int = 10) -> DataFrame:
    """One line per span of personal data: row_id, doc_id, text_key, kind, start, end, p.

    ``p`` is the trees' probability, and 1 for strict formats.  An added span that lies inside
    a strict one is left out.  Null texts count as empty.  Candidates that
    were turned down, and rows without any, have a line with a null kind, so every input row
    can be found in the result.
    """
    found = find_matches(docs, PATTERNS, id_col, text_col).withColumn("strict", F.coalesce(_passes(F.col("kind"), F.col("match")), F.lit(False)))
    found = write_table(covered(found, F.col("strict")), "personal-candidates")
    place = ["kind", "match", "before", "after"]
    proposed = ~F.col("kind").isin(BASE_KINDS)
    distinct = found.filter(proposed).groupBy(place).agg(F.max(F.col("covered").cast("int")).alias("label"))
    scored, thresholds = _score_candidates(write_table(distinct, "distinct-candidates"), precision, max_rows, rounds)
    chosen = scored.filter(F.col("p") >= _per_kind(thresholds, 2.0)).select(*[F.col(c).alias(f"_{c}") for c in place], "p")
    same = [F.col(c) == F.col(f"_{c}") for c in place]
    # Only open candidates look for their score; rows without one would all meet at a null key.
    is_open = F.coalesce(proposed & ~F.col("covered"), F.lit(False))
    joined = found.filter(is_open).join(chosen, same, "left").select(*found.columns, "p")
    joined = joined.unionByName(found.filter(~is_open).withColumn("p", F.lit(None).cast("double")))
    personal = F.col("strict") | F.col("p").isNotNull()
    only = lambda name: F.when(personal, F.col(name)).alias(name)
    return joined.select("row_id", "doc_id", "text_key", only("kind"), only("start"), only("end"), F.when(F.col("strict"), 1.0).otherwise(F.col("p")).alias("p"))


def personal_data_by_document(found: DataFrame) -> DataFrame:
    """Per input row: counts and digest of the strict spans, and all spans."""
    return spans_by_row(found, list(PATTERNS), BASE_KINDS)


def redact_personal_data(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[PERSONAL]") -> DataFrame:
    """The documents with all found spans masked."""
    return redact(docs, found.filter("kind is not null"), id_col, text_col, mark)
