"""Secret scan: find credentials and tell live ones from widely copied examples.

A credential that many owners share is a documentation example; one that a single owner
holds looks live.  Candidate values are hashed and counted over the whole corpus by
distinct repository and owner.  Corpus counts also reveal bare values: a string that one
document assigns to a password is a secret wherever else it stands, also before a full stop,
after an equals sign or in a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.matches import covered, find_matches, redact, spans_by_row
from salescope.session import write_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
    "bare": r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*+[0-9])[A-Za-z0-9+/_.=-]{8,}+",
    "field": r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_.-]{8,}+",
    "step": r"(?<![A-Za-z0-9+_.-])(?=[A-Za-z+_.-]*+[0-9])[A-Za-z0-9+_.-]{8,}+",
}
#: Kinds that are parts of a bare run, and the sign that must stand beside them.
PARTS = {"field": "=", "step": "/"}
#: Punctuation around a value, which may belong to the sentence or path it stands in.
AROUND = "[+/_.=-]"
BASE_KINDS = ["assign", "access", "hex"]


def _rated_candidates(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str, min_distinct_chars: int) -> DataFrame:
    """All spans that may be secrets, with the hash of their value; ``kept`` marks the usable ones."""
    found = find_matches(docs, PATTERNS, id_col, text_col, {"repository": F.col(repository_col).cast("string"), "owner": F.col(owner_col).cast("string")})
    assigned = F.regexp_extract("match", ASSIGN, 2)
    part = F.lit(False)
    for kind, sign in PARTS.items():
        part = part | ((F.col("kind") == kind) & (F.col("before").endswith(sign) | F.col("after").startswith(sign)))
    found = found.withColumn("usable", ~F.col("kind").isin(list(PARTS)) | part)
    loose = F.col("kind").isin("bare", *PARTS)
    core = F.regexp_replace("match", f"^{AROUND}++", "")
    found = found.withColumn("start", F.when(loose, F.col("end") - F.char_length(core)).otherwise(F.col("start")))
    found = found.withColumn("match", F.when(loose, core).otherwise(F.col("match")))
    core = F.regexp_replace("match", f"(?<!{AROUND}){AROUND}++$", "")
    found = found.withColumn("end", F.when(loose, F.col("start") + F.char_length(core)).otherwise(F.col("end")))
    found = found.withColumn("match", F.when(loose, core).otherwise(F.col("match"))).withColumn("kind", F.when(loose, "bare").otherwise(F.col("kind")))
    value = F.regexp_replace(F.when(F.col("kind") == "assign", assigned).otherwise(F.col("match")), f"^{AROUND}++|(?<!{AROUND}){AROUND}++$", "")
    mixed = F.col("match").rlike("[A-Za-z]") & F.col("match").rlike("[0-9]")
    long_enough = F.when(F.col("kind") == "assign", F.length(assigned) >= 8).when(F.col("kind") == "access", F.length("match") >= 16)
    long_enough = long_enough.when(F.col("kind") == "bare", F.col("usable") & ((F.length("match") >= 16) | (F.length("match") >= 6) & mixed)).otherwise(F.lit(True))
    rated = found.withColumn("value_sha256", F.sha2(value, 256)).withColumn("varied", F.size(F.array_distinct(F.split(value, ""))) >= min_distinct_chars)
    return rated.withColumn("kept", F.col("kind").isNotNull() & long_enough)


def _ownership(rated: DataFrame) -> DataFrame:
    """Repositories and owners of every value that stands somewhere as an assignment or in a known format."""
    by_owner = rated.filter("kept").groupBy("value_sha256", "owner", "repository").agg(F.max((F.col("kind") == "assign").cast("int")).alias("assigned"), F.max((F.col("kind") != "bare").cast("int")).alias("known_format"))
    by_owner = by_owner.groupBy("value_sha256", "owner").agg(F.count(F.lit(1)).alias("repositories"), F.max("assigned").alias("assigned"), F.max("known_format").alias("known_format"))
    return write_table(
        by_owner.groupBy(F.col("value_sha256").alias("known"))
        .agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"), F.max("assigned").alias("assigned"), F.max("known_format").alias("known_format"))
        .filter("known_format = 1"),
        "secret-ownership",
    )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source", example_owners: int = 3, min_distinct_chars: int = 6, corpus: DataFrame | None = None) -> DataFrame:
    """One line per secret span, with the corpus-wide ownership of its value.

    Columns: row_id, doc_id, text_key, kind, start, end, value_sha256, repositories, owners
    and verdict.  The verdict is ``example`` for a value that at least ``example_owners``
    owners hold or that has fewer than ``min_distinct_chars`` different characters, else
    ``live``.  Kind ``bare`` marks values without a key word or known format that some other
    place in the corpus assigns to one; those of less than 16 characters must have letters and
    digits and look live.  Values are compared and hashed without punctuation around them.

    Ownership is counted over ``corpus``, a table with the same columns that ``docs`` were
    chosen from; without it, over ``docs``.  A null text counts as empty, a null repository or
    owner as one more repository or owner.  Rows without a secret have one line with a null
    kind, so every input row can be found in the result.
    """
    columns = (id_col, text_col, repository_col, owner_col, min_distinct_chars)
    rated = _rated_candidates(docs, *columns)
    ownership = _ownership(rated if corpus is None else _rated_candidates(corpus, *columns))
    # Only usable candidates look for their owners; texts without any would all meet at a null key.
    usable = F.coalesce(F.col("kept"), F.lit(False))
    joined = rated.filter(usable).join(ownership, F.col("value_sha256") == F.col("known"), "left")
    joined = joined.unionByName(rated.filter(~usable), allowMissingColumns=True)
    verdict = F.when((F.col("owners") >= example_owners) | ~F.col("varied"), "example").otherwise("live")
    bare = (F.col("kind") == "bare") & F.col("kept") & (F.col("assigned") == 1) & ((F.length("match") >= 16) | (verdict == "live"))
    joined = joined.withColumn("bare", F.coalesce(bare, F.lit(False)))
    # A run and its parts may give the same value; the widest stays.
    earlier = Window.partitionBy("row_id").orderBy("start", F.desc("end"), F.desc("bare")).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.max(F.when(F.col("bare"), F.col("end"))).over(earlier) >= F.col("end"), F.lit(False))
    joined = joined.withColumn("within", within)
    secret = F.col("kept") & ((F.col("kind") != "bare") | F.col("bare") & ~F.col("within"))
    joined = joined.withColumn("secret", F.coalesce(secret, F.lit(False)))
    joined = joined.withColumn("line", F.row_number().over(Window.partitionBy("row_id").orderBy(F.desc("secret")))).filter("secret or line = 1")
    only = lambda name: F.when(F.col("secret"), F.col(name)).alias(name)
    return joined.select(
        "row_id", "doc_id", "text_key", only("kind"), only("start"), only("end"), only("value_sha256"),
        only("repositories"), only("owners"), F.when(F.col("secret"), verdict).alias("verdict"),
    )


def secrets_by_document(found: DataFrame) -> DataFrame:
    """Per input row: counts and digest of the format matches, all spans, live and example counts.

    A bare value inside another span is the same secret and is left out of ``spans``.
    """
    inside = covered(found, F.col("kind") != "bare")
    spans = inside.select([F.when(~F.col("covered"), F.col(c)).alias(c) if c in {"kind", "verdict"} else F.col(c) for c in found.columns])
    counts = [F.count(F.when(F.col("verdict") == v, 1)).alias(f"n_{v}") for v in ("live", "example")]
    return spans_by_row(spans, [*BASE_KINDS, "bare"], BASE_KINDS, counts)


def redact_live_secrets(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with live-looking credentials masked; shared examples stay readable."""
    return redact(docs, found.filter("verdict = 'live'"), id_col, text_col, mark)
