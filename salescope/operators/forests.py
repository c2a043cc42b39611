"""Regression forests whose trees grow side by side over dealt rows.

Every tree learns from its own bootstrap sample and may split by any feature.  Where the binned
rows fit one task, every task gets them all and grows some of the trees to their end.  Otherwise
the tasks send, for each level, the summed labels of every open node and feature bin, other tasks
find the best splits from them, and only these reach the driver.  So the exchanged sums depend on
the size of the trees, not on the number of rows.  Both ways draw the same samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.boosting import (
    BINS_IN_A_TASK,
    Rows,
    SparseBins,
    Tree,
    TreesEstimator,
    TreesModel,
    best_splits,
    copied,
    dealt_rows,
    grow_tree,
    held_values,
)

#: Sums that one task makes at a time.
SUMS_AT_ONCE = 8_000_000
#: About how many rows a task holds at least, if there are others, and at most.
FEWEST_ROWS, MOST_ROWS = 2_000, 2_000_000


def drawn(rows: Rows, seed: list[int]) -> Rows:
    """A bootstrap sample: each row as often as a Poisson draw of its weight says."""
    count = np.random.default_rng(seed).poisson(rows.count).astype(float)
    if isinstance(rows.bins, SparseBins):
        return replace(rows, count=count)
    kept = count > 0
    return Rows(rows.bins.T[:, kept].T, count[kept], rows.residual[kept])


@dataclass
class Sample:
    """The rows drawn for one tree, in the parts that they are drawn from.

    Each part is summed by itself, as rounding decides between equal splits.
    """

    parts: list[Rows]

    def sums(self, tree: Tree, nodes: np.ndarray, n_bins: int) -> np.ndarray:
        return reduce(np.add, (rows.sums(tree, nodes, n_bins) for rows in self.parts))


def batches(nodes: dict[int, np.ndarray], n_bins: int) -> Iterator[list[int]]:
    """Trees with open nodes, as many together as keep to ``SUMS_AT_ONCE``."""
    batch, size = [], 0
    for tree, open_nodes in nodes.items():
        if batch and size + len(open_nodes) * n_bins > SUMS_AT_ONCE:
            yield batch
            batch, size = [], 0
        batch.append(tree)
        size += len(open_nodes) * n_bins
    if batch:
        yield batch


class Forest(TreesEstimator):
    """The mean of ``trees`` trees of up to ``depth`` levels."""

    def __init__(self, trees: int, depth: int, max_bins: int = 64, seed: int = 42, bins_in_a_task: int = BINS_IN_A_TASK):
        super().__init__()
        self.trees, self.depth, self.max_bins, self.seed, self.bins_in_a_task = trees, depth, max_bins, seed, bins_in_a_task

    def _fit(self, dataset: DataFrame) -> TreesModel:
        label = F.col(self.getLabelCol()).cast("double")
        width, held = held_values(dataset, self.getFeaturesCol())
        rows = dataset.where(label.isNotNull()).select(*held, label.alias("y"))
        *x, y = rows.columns
        count = rows.count()
        # Every task sends sums of its own, so there are only as many as work side by side or the rows need.
        tasks = max(count // MOST_ROWS, min(count // FEWEST_ROWS, rows.sparkSession.sparkContext.defaultParallelism)) + 1
        grouped = rows.repartition(tasks, *x, y).groupBy(*x, y).agg(F.count("*").cast("double").alias("n")).select(*x, "n", y)
        # The order of the rows decides which of them a sample draws.
        grouped = grouped.sortWithinPartitions(*x, y).persist(StorageLevel.MEMORY_AND_DISK)
        size = grouped.agg(F.count("*").alias("rows"), (F.sum(F.col("y") * F.col("n")) / F.sum("n")).alias("mean")).first()
        if not size["rows"]:
            raise ValueError("no rows to fit")
        edges, dealt = dealt_rows(grouped, size["rows"], size["mean"], width, self.max_bins)
        dealt.persist(StorageLevel.MEMORY_AND_DISK).count()
        grouped.unpersist()
        whole = not width and size["rows"] * len(edges) <= self.bins_in_a_task
        trees = (self._grow_whole if whole else self._grow)(dealt, edges)
        dealt.unpersist()
        return self.model(edges, trees, size["mean"])

    def _grow_whole(self, dealt, edges: list[np.ndarray]) -> list[Tree]:
        """The trees that ``_grow`` makes, each grown to its end by one task that holds all rows."""
        bins = [len(e) + 1 for e in edges]
        starts, n_bins, seed, depth, n_trees = np.cumsum([0, *bins[:-1]]), sum(bins), self.seed, self.depth, self.trees
        tasks = min(n_trees, dealt.context.defaultParallelism)

        def grown(task: int, told: Iterator[list[tuple[int, Rows]]]) -> Iterator[tuple[int, Tree]]:
            for parts in told:
                for t in range(task, n_trees, tasks):
                    sample = Sample([drawn(rows, [seed, t, part]) for part, rows in parts])
                    yield t, grow_tree(sample, starts, n_bins, depth, 1 / n_trees, 0.0)

        trees = dict(copied(dealt, tasks).mapPartitionsWithIndex(grown).collect())
        return [trees[t] for t in range(n_trees)]

    def _grow(self, dealt, edges: list[np.ndarray]) -> list[Tree]:
        bins = [len(e) + 1 for e in edges]
        starts, n_bins, seed = np.cumsum([0, *bins[:-1]]), sum(bins), self.seed
        trees = [Tree.of_depth(self.depth) for _ in range(self.trees)]
        nodes = {t: np.array([0]) for t in range(self.trees)}
        for _ in range(self.depth):
            for batch in batches(dict(nodes), n_bins):
                told = [(t, trees[t], nodes[t]) for t in batch]

                def sums(part: int, tables: Iterator[Rows], told=told) -> Iterator[tuple[int, np.ndarray]]:
                    for rows in tables:
                        for t, tree, open_nodes in told:
                            yield t, drawn(rows, [seed, t, part]).sums(tree, open_nodes, n_bins)

                tasks = min(len(batch), dealt.context.defaultParallelism)
                summed = dealt.mapPartitionsWithIndex(sums).reduceByKey(np.add, tasks)
                for t, found in summed.mapValues(lambda s: best_splits(s, starts, 0.0)).collect():
                    nodes[t] = trees[t].split(nodes[t], found, 1 / self.trees)
            nodes = {t: open_nodes for t, open_nodes in nodes.items() if len(open_nodes)}
        return trees
