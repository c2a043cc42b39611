"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and deviation.  The
statistics bound the distance of two vectors from below, so they bound their inner product
from above.  Coarse segments are tried first; pairs that could still enter the best k move on
to finer ones, and the survivors get their exact product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESOLUTIONS = (1, 4, 16)
#: Numbers in a block of vectors, and pairs of a query and a vector that are bounded at once.
BLOCK_VALUES = 1 << 21
PAIRS_AT_ONCE = 1 << 22
#: Blocks of a small table hold at least so many vectors, but are otherwise dealt to all cores.
LEAST_BLOCK = 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that a dot product of two rows is an
    upper bound of the vectors' inner product."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    root = [np.sqrt(p.shape[1]) for p in parts]
    means = [p.mean(axis=1) * r if p.shape[1] else np.zeros(len(p)) for p, r in zip(parts, root)]
    spread = [p.std(axis=1) * r if p.shape[1] else np.zeros(len(p)) for p, r in zip(parts, root)]
    return np.column_stack(means + spread)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one block for every query, ties to smaller ids, own row left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    of_vectors = [segment_statistics(vectors, s) for s in RESOLUTIONS]
    step = max(1, PAIRS_AT_ONCE // len(ids))
    found = []
    for at in range(0, len(query_ids), step):
        some = queries[at : at + step]
        levels = [(segment_statistics(some, s), stats) for s, stats in zip(RESOLUTIONS, of_vectors)]
        bounds = levels[0][0] @ levels[0][1].T
        slack = 1e-6 * (1 + np.abs(bounds).max(initial=0))
        for i, query in enumerate(some):
            alive = np.flatnonzero(ids != query_ids[at + i])
            if len(alive):
                finer = [(of_query[i], stats) for of_query, stats in levels[1:]]
                best, scores = _survivors(query, vectors, alive, bounds[i], finer, slack, k)
                found.append((np.full(len(best), query_ids[at + i]), ids[best], scores))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))


def _survivors(query: np.ndarray, vectors: np.ndarray, alive: np.ndarray, bound: np.ndarray, finer: list, slack: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and inner products of the k best among ``alive``, bounded coarse to fine."""
    # The exact products of a few promising vectors give a first limit for all others.
    first = alive[np.argpartition(-bound[alive], min(8 * k, len(alive)) - 1)[: 8 * k]]
    exact = vectors[first] @ query
    limit = np.sort(exact)[-k] if len(exact) >= k else -np.inf
    alive = alive[bound[alive] >= limit - slack]
    for of_query, of_vectors in finer:
        alive = alive[of_vectors[alive] @ of_query >= limit - slack]
    exact = vectors[alive] @ query
    best = np.lexsort((alive, -exact))[:k]
    return alive[best], exact[best]


def quantized(vector: Column, steps: int) -> Column:
    """Each component as floor(steps * x); null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the highest inner product.

    Every vector of whole-number components is compared with every query but itself, in pairs
    of blocks that are dealt to different tasks.  Rows with a null id or vector take no part,
    only vectors of the same length are compared, and rows that share an id leave each other
    out.  An empty table gives no rows.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.size(vector_col).alias("dim"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    total, asking, longest = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1)), F.max("dim")).first()
    size = max(1, BLOCK_VALUES // max(1, longest or 1))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = {"vectors": max(-(-total // size), min(cores, 1 + total // LEAST_BLOCK)), "queries": max(1, -(-asking // size))}
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.filter("asks").select("dim", part(blocks["queries"]).alias("q"), each(blocks["vectors"]).alias("b"), "id", "v")
    others = rows.select("dim", each(blocks["queries"]).alias("q"), part(blocks["vectors"]).alias("b"), "id", "v")

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return best_in_block(asked["id"].to_numpy(), np.stack(asked["v"]), block["id"].to_numpy(), np.stack(block["v"]), k)

    keys = ["dim", "q", "b"]
    found = queries.groupBy(keys).cogroup(others.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
