"""Squared-loss gradient boosting with a penalty on leaf weights, which MLlib's boosting lacks.

A leaf's weight is the sum of its residuals over its rows plus ``penalty``, and splits are
chosen by the gain under the same penalty.  With penalty 0 this is plain boosting that starts
from the mean.

Rows with equal features are learned from as one weighted row.  Where few are left, a single task
fits the whole model, so that many models fit side by side.  Of more rows many tasks make the bins,
and one task gets these.  Beyond ``BINS_IN_A_TASK`` the rows stay dealt over the executors: for each
depth of a tree they send their summed residuals per node and feature bin, and the driver keeps
only these sums.  All ways give the same trees.

Of many features, as one-hot codes have, only the values other than 0 are held.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasWeightCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import checkpoint_root

#: Features above which rows are held by their values other than 0.
WIDE = 100
#: Held feature values up to which one task fits a model.
VALUES_IN_A_TASK = 4_000_000
#: Binned feature values, of two bytes each, up to which one task grows whole trees over all rows.
BINS_IN_A_TASK = 64_000_000
#: Rows that the feature bins are taken from when the rows are dealt over many tasks.
SAMPLED_ROWS = 20_000
#: Trees after which the dealt residuals are written to the checkpoint folder.
CHECKPOINT_EVERY = 20
#: Columns of a table that holds a model, and the arrays that it keeps of each tree.
PARTS = "at int, part string, numbers array<double>"
TREE_PARTS = ("cut", "feature", "weight", "gain")


@dataclass
class SparseBins:
    """Bins of the values other than 0, each with its row and feature, and the bin of 0 in each feature."""

    rows: int
    row: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    zero: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return self.rows

    def of(self, features: np.ndarray) -> np.ndarray:
        """Each row's bin in its one of ``features``."""
        found = self.zero[features]
        held = self.feature == features[self.row]
        found[self.row[held]] = self.bin[held]
        return found

    def sums(self, node: np.ndarray, weight: np.ndarray, nodes: int, n_bins: int) -> np.ndarray:
        """Summed weights per node and bin; rows below node 0 do not count."""
        here = node >= 0
        total = np.bincount(node[here], weight[here], nodes)
        held = here[self.row]
        row = self.row[held]
        made = np.bincount(node[row] * n_bins + self.bin[held], weight[row], nodes * n_bins).reshape(nodes, n_bins)
        made[:, self.zero] += total[:, None] - np.add.reduceat(made, self.starts, axis=1)
        return made


@dataclass
class Tree:
    """Nodes of a binary tree by level; node i has the children 2i + 1 and 2i + 2."""

    #: Bin (numbered over all features) up to which rows go left, or -1 in a leaf.
    cut: np.ndarray
    feature: np.ndarray
    weight: np.ndarray
    #: By how much each split lessens the squared error.
    gain: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        size = 2 ** (depth + 1) - 1
        return cls(np.full(size, -1), np.zeros(size, dtype=np.int64), np.zeros(size), np.zeros(size))

    def leaves(self, bins: np.ndarray | SparseBins, node: np.ndarray | None = None) -> np.ndarray:
        """Each row's leaf; ``node`` has nodes above them that the rows are known to pass."""
        node = np.zeros(len(bins), dtype=np.int64) if node is None else node
        rows = np.arange(len(bins))
        for _ in range(int(np.log2(len(self.cut) + 1)) - 1):
            cut = self.cut[node]
            if not (cut >= 0).any():
                break
            feature = self.feature[node]
            right = (bins.of(feature) if isinstance(bins, SparseBins) else bins[rows, feature]) > cut
            node = np.where(cut >= 0, 2 * node + 1 + right, node)
        return node

    def split(self, nodes: np.ndarray, found: Splits, rate: float) -> np.ndarray:
        """Split ``nodes`` as ``found``, leaf weights scaled by ``rate``; the new nodes that can be split again."""
        if nodes[0] == 0:
            self.weight[0] = rate * found.weight[0]
        made = found.cut >= 0
        at = nodes[made]
        self.cut[at], self.feature[at], self.gain[at] = found.cut[made], found.feature[made], found.gain[made]
        children = np.stack([2 * at + 1, 2 * at + 2])
        self.weight[children] = rate * found.child_weight[:, made]
        return np.sort(children[found.child_count[:, made] > 1])


@dataclass
class Splits:
    """The best split of each of some nodes: its cut (-1 for none), feature and gain, and the leaf
    weights of the node and its two children with the children's row counts."""

    cut: np.ndarray
    feature: np.ndarray
    gain: np.ndarray
    weight: np.ndarray
    child_weight: np.ndarray
    child_count: np.ndarray


@dataclass
class Rows:
    """Rows in one task: bin of each feature, row weight and mean residual."""

    bins: np.ndarray | SparseBins
    count: np.ndarray
    residual: np.ndarray
    #: The node that each row has reached in the tree that grows.
    node: np.ndarray | None = None

    def sums(self, tree: Tree, nodes: np.ndarray, n_bins: int) -> np.ndarray:
        """Summed residuals and weights per node of ``nodes``, and bin."""
        place = np.full(len(tree.cut), -1)
        place[nodes] = np.arange(len(nodes))
        self.node = tree.leaves(self.bins, self.node)
        node = place[self.node]
        if isinstance(self.bins, SparseBins):
            return np.stack([self.bins.sums(node, w, len(nodes), n_bins) for w in (self.count * self.residual, self.count)])
        here = slice(None) if (node >= 0).all() else np.flatnonzero(node >= 0)
        node, weights = node[here], [(self.count * self.residual)[here], self.count[here]]
        made = np.zeros((2, len(nodes), n_bins))
        for column in self.bins.T:
            column = column[here]
            if not len(column):
                break
            first = int(column.min())
            width = int(column.max()) + 1 - first
            at = node * width + column - first
            for sums, weight in zip(made, weights):
                sums[:, first : first + width] = np.bincount(at, weight, len(nodes) * width).reshape(len(nodes), width)
        return made

    def after(self, tree: Tree) -> Rows:
        return replace(self, residual=self.residual - tree.weight[tree.leaves(self.bins, self.node)], node=None)


def joined(parts: list[Rows]) -> Rows:
    bins = np.concatenate([p.bins.T for p in parts], axis=1).T
    return Rows(bins, np.concatenate([p.count for p in parts]), np.concatenate([p.residual for p in parts]))


def copied(dealt: RDD, tasks: int) -> RDD:
    """One list for each of ``tasks`` tasks, with the ``Rows`` of all tasks of ``dealt`` by their numbers."""

    def send(part: int, tables: Iterator[Rows]) -> Iterator[tuple[int, tuple[int, Rows]]]:
        for rows in tables:
            yield from ((task, (part, rows)) for task in range(tasks))

    sent = dealt.mapPartitionsWithIndex(send).partitionBy(tasks, lambda task: task)
    return sent.mapPartitions(lambda told: [sorted((part for _, part in told), key=lambda p: p[0])])


class DealtRows:
    """The same over the rows of many tasks."""

    def __init__(self, rows: RDD, trees: int = 0):
        self.rows, self.trees = rows.persist(StorageLevel.MEMORY_AND_DISK), trees
        if trees % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            self.rows.checkpoint()

    def sums(self, tree: Tree, nodes: np.ndarray, n_bins: int) -> np.ndarray:
        return self.rows.map(lambda r: r.sums(tree, nodes, n_bins)).treeReduce(np.add)

    def after(self, tree: Tree) -> DealtRows:
        made = DealtRows(self.rows.map(lambda r: r.after(tree)), self.trees + 1)
        made.rows.count()
        self.rows.unpersist()
        return made


def best_splits(sums: np.ndarray, starts: np.ndarray, penalty: float) -> Splits:
    """The best split of each node by its summed residuals and weights; ``starts`` is each feature's first bin."""
    feature = np.repeat(np.arange(len(starts)), np.diff([*starts, sums.shape[2]]))
    upto = sums.cumsum(axis=2)
    left = upto - (upto - sums)[:, :, starts][:, :, feature]
    total = sums[:, :, feature == 0].sum(axis=2, keepdims=True)
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        score = lambda side: side[0] ** 2 / (side[1] + penalty)
        gain = np.where((left[1] > 0.5) & (right[1] > 0.5), score(left) + score(right) - score(total), 0.0)
        best = gain.argmax(axis=1)
        at = np.arange(len(best))
        found = gain[at, best] > 1e-12 * np.maximum(1e-300, np.abs(score(total)[:, 0]))
    # A sample may hold no row at all.
    weight = lambda side: side[0] / np.maximum(side[1] + penalty, 1e-300)
    children = np.stack([left[:, at, best], right[:, at, best]], axis=1)
    return Splits(np.where(found, best, -1), feature[best], gain[at, best], weight(total[:, :, 0]), weight(children), children[1])


def grow_tree(rows: Rows | DealtRows, starts: np.ndarray, n_bins: int, depth: int, rate: float, penalty: float) -> Tree:
    """The next tree, its leaf weights scaled by ``rate``; ``starts`` is each feature's first bin."""
    tree, nodes = Tree.of_depth(depth), np.array([0])
    for _ in range(depth):
        nodes = tree.split(nodes, best_splits(rows.sums(tree, nodes, n_bins), starts, penalty), rate)
        if not len(nodes):
            break
    return tree


def feature_edges(values: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """For each feature the values that part its bins, halfway between neighbours."""
    edges = []
    for column in values.T:
        distinct = np.unique(column[np.isfinite(column)])
        if len(distinct) > max_bins:
            distinct = np.unique(np.quantile(column[np.isfinite(column)], np.linspace(0, 1, max_bins), method="nearest"))
        edges.append((distinct[1:] + distinct[:-1]) / 2)
    return edges


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin of every value, numbered over all features."""
    starts = np.cumsum([0, *[len(e) + 1 for e in edges[:-1]]])
    kind = np.min_scalar_type(int(starts[-1]) + len(edges[-1]))
    # Sums are made feature by feature, so each one's bins lie side by side.
    return np.stack([(s + np.searchsorted(e, column)).astype(kind) for s, e, column in zip(starts, edges, values.T)]).T


def by_feature(at: Sequence, values: Sequence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of all held values, ordered by feature, from each row's lists."""
    row = np.repeat(np.arange(len(at)), [len(a) for a in at])
    feature, value = np.concatenate(list(at)).astype(np.int64), np.concatenate(list(values)).astype(float)
    order = np.argsort(feature, kind="stable")
    return row[order], feature[order], value[order]


def sparse_edges(at: Sequence, values: Sequence, width: int, max_bins: int) -> list[np.ndarray]:
    """``feature_edges`` of rows held by their values other than 0."""
    _, feature, value = by_feature(at, values)
    parts = np.split(value, np.searchsorted(feature, np.arange(1, width)))
    return [feature_edges(np.append(part, np.zeros(len(at) - len(part)))[:, None], max_bins)[0] for part in parts]


def to_sparse_bins(at: Sequence, values: Sequence, edges: list[np.ndarray]) -> SparseBins:
    row, feature, value = by_feature(at, values)
    starts = np.cumsum([0, *[len(e) + 1 for e in edges[:-1]]])
    zero = starts + [np.searchsorted(e, 0.0) for e in edges]
    bins = np.empty(len(row), np.int64)
    present, first = np.unique(feature, return_index=True)
    for f, a, b in zip(present, first, [*first[1:], len(row)]):
        bins[a:b] = starts[f] + np.searchsorted(edges[f], value[a:b])
    return SparseBins(len(at), row, feature, bins, zero, starts)


def held_values(dataset: DataFrame, features_col: str) -> tuple[int, list[Column]]:
    """The number of features if they are many, else 0, and the columns that hold a row's values."""
    width = dataset.schema[features_col].metadata.get("ml_attr", {}).get("num_attrs", 0)
    if width <= WIDE:
        return 0, [vector_to_array(features_col).alias("x")]
    vector = F.unwrap_udt(features_col)
    at = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    return width, [at.alias("at"), vector["values"].alias("x")]


def boost(rows: Rows | DealtRows, edges: list[np.ndarray], rounds: int, rate: float, depth: int, penalty: float) -> list[Tree]:
    bins = [len(e) + 1 for e in edges]
    starts = np.cumsum([0, *bins[:-1]])
    trees = []
    for _ in range(rounds):
        trees.append(grow_tree(rows, starts, sum(bins), depth, rate, penalty))
        rows = rows.after(trees[-1])
    return trees


def staged(bins: np.ndarray | SparseBins, trees: list[Tree], mean: float, rounds: Sequence[int]) -> np.ndarray:
    """Each row's predictions after each of these numbers of trees."""
    sums, made = np.full(len(bins), mean), []
    for i in range(len(trees) + 1):
        made += [sums.copy()] * list(rounds).count(i)
        if i < len(trees):
            sums += trees[i].weight[trees[i].leaves(bins)]
    return np.stack(made, axis=1)


def boosted_predictions(train: pd.DataFrame, x: list[str], test: pd.DataFrame, rounds: Sequence[int], how: tuple, max_bins: int = 256) -> np.ndarray:
    """``test`` predicted after each of ``rounds`` by trees that learn ``y``, weighted ``n``, from ``train``.

    ``how`` holds the learning rate, depth and leaf penalty.
    """
    if not len(train):
        raise ValueError("no rows to fit")
    sums = train.assign(y=train["y"] * train["n"]).groupby(x, dropna=False)[["y", "n"]].sum().reset_index()
    values, n, mean = sums[x].to_numpy(dtype=float), sums["n"].to_numpy(), sums["y"].sum() / sums["n"].sum()
    edges = feature_edges(values, max_bins)
    trees = boost(Rows(to_bins(values, edges), n, sums["y"].to_numpy() / n - mean), edges, max(rounds), *how)
    return staged(to_bins(test[x].to_numpy(dtype=float), edges), trees, mean, rounds)


def dealt_rows(grouped: DataFrame, rows: int, mean: float, width: int, max_bins: int) -> tuple[list[np.ndarray], RDD]:
    """The values that part the bins, and the ``rows`` of ``grouped`` as one ``Rows`` a task.

    The last columns of ``grouped`` are the weight ``n`` and the label ``y``.
    """
    held = grouped.columns[:-2]
    sampled = list(zip(*grouped.select(*held).sample(min(1.0, SAMPLED_ROWS / rows), 42).collect()))
    edges = sparse_edges(*sampled, width, max_bins) if width else feature_edges(np.array(sampled[0]), max_bins)

    def each(part: Iterator) -> Iterator[Rows]:
        table = list(part)
        if table:
            *x, n, y = zip(*table)
            bins = to_sparse_bins(*x, edges) if width else to_bins(np.array(x[0], dtype=float), edges)
            yield Rows(bins, np.array(n, dtype=float), np.array(y, dtype=float) - mean)

    return edges, grouped.select(*held, "n", "y").rdd.mapPartitions(each)


def to_parts(edges: list[np.ndarray], trees: list[Tree]) -> list[tuple[int, str, list[float]]]:
    """Numbered rows that hold a model."""
    parts = [("edges", e) for e in edges] + [(k, getattr(t, k)) for t in trees for k in TREE_PARTS]
    return [(i, k, v.astype(float).tolist()) for i, (k, v) in enumerate(parts)]


def from_parts(told: list) -> tuple[list[np.ndarray], list[Tree]]:
    parts = {k: [np.array(numbers) for _, part, numbers in sorted(told) if part == k] for k in ("edges", *TREE_PARTS)}
    trees = [Tree(c.astype(int), f.astype(int), w, g) for c, f, w, g in zip(*[parts[k] for k in TREE_PARTS])]
    return parts["edges"], trees


class TreesEstimator(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    def setFeaturesCol(self, name: str) -> TreesEstimator:
        return self._set(featuresCol=name)

    def setLabelCol(self, name: str) -> TreesEstimator:
        return self._set(labelCol=name)

    def model(self, edges: list[np.ndarray], trees: list[Tree], mean: float) -> TreesModel:
        return TreesModel(edges, trees, mean)._set(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol())


class BoostedTrees(TreesEstimator, HasWeightCol):
    """``rounds`` trees of ``depth`` levels, each leaf weight scaled by ``rate``."""

    def __init__(self, rounds: int, rate: float, depth: int, penalty: float = 0.0, max_bins: int = 256, values_in_a_task: int = VALUES_IN_A_TASK, bins_in_a_task: int = BINS_IN_A_TASK):
        super().__init__()
        self.how = (rounds, rate, depth, penalty)
        self.max_bins, self.values_in_a_task, self.bins_in_a_task = max_bins, values_in_a_task, bins_in_a_task

    def setWeightCol(self, name: str) -> BoostedTrees:
        return self._set(weightCol=name)

    def _fit(self, dataset: DataFrame) -> TreesModel:
        weight = F.col(self.getWeightCol()).cast("double") if self.isSet("weightCol") else F.lit(1.0)
        label = F.col(self.getLabelCol()).cast("double")
        width, held = held_values(dataset, self.getFeaturesCol())
        rows = dataset.where(label.isNotNull()).select(*held, (weight * label).alias("y"), weight.alias("n"))
        grouped = rows.groupBy(*(["at", "x"] if width else ["x"])).agg(F.sum("n").alias("n"), (F.sum("y") / F.sum("n")).alias("y"))
        size = grouped.agg(F.count("*").alias("rows"), F.max(F.size("x")).alias("held"), (F.sum(F.col("y") * F.col("n")) / F.sum("n")).alias("mean")).first()
        if not size["rows"]:
            raise ValueError("no rows to fit")
        fit = self._fit_in_a_task if size["rows"] * size["held"] <= self.values_in_a_task else self._fit_dealt
        edges, trees = fit(grouped, size["rows"], size["mean"], width)
        return self.model(edges, trees, size["mean"])

    def _fit_in_a_task(self, grouped: DataFrame, rows: int, mean: float, width: int) -> tuple[list[np.ndarray], list[Tree]]:
        how, max_bins = self.how, self.max_bins

        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            table = pd.concat(list(batches))
            if width:
                edges = sparse_edges(table["at"], table["x"], width, max_bins)
                bins = to_sparse_bins(table["at"], table["x"], edges)
            else:
                values = np.stack(table["x"].to_numpy())
                edges = feature_edges(values, max_bins)
                bins = to_bins(values, edges)
            trees = boost(Rows(bins, table["n"].to_numpy(), table["y"].to_numpy() - mean), edges, *how)
            yield pd.DataFrame(to_parts(edges, trees), columns=["at", "part", "numbers"])

        # The order of the rows decides between equal splits only through rounding; sorting fixes it.
        told = grouped.coalesce(1).sortWithinPartitions(*grouped.columns[:-2]).mapInPandas(each, PARTS).collect()
        return from_parts(told)

    def _fit_dealt(self, grouped: DataFrame, rows: int, mean: float, width: int) -> tuple[list[np.ndarray], list[Tree]]:
        checkpoint_root(grouped.sparkSession)
        edges, dealt = dealt_rows(grouped, rows, mean, width, self.max_bins)
        if width or rows * len(edges) > self.bins_in_a_task:
            return edges, boost(DealtRows(dealt), edges, *self.how)
        how = self.how
        return edges, copied(dealt, 1).map(lambda parts: boost(joined([p for _, p in parts]), edges, *how)).first()


class TreesModel(Model, HasFeaturesCol, HasPredictionCol):
    """Predicts ``mean`` plus the weights of a row's leaves in all trees."""

    def __init__(self, edges: list[np.ndarray], trees: list[Tree], mean: float):
        super().__init__()
        self.edges, self.trees, self.mean = edges, trees, mean

    def setPredictionCol(self, name: str) -> TreesModel:
        return self._set(predictionCol=name)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the lessened squared error, every tree counting the same."""
        shares = np.zeros(len(self.edges))
        for tree in self.trees:
            if tree.gain.sum():
                shares += np.bincount(tree.feature, tree.gain, len(shares)) / tree.gain.sum()
        return DenseVector(shares / (shares.sum() or 1.0))

    def save(self, path: str) -> None:
        """Keep the model as a table in the new folder ``path``."""
        parts = [(-1, "mean", [float(self.mean)]), *to_parts(self.edges, self.trees)]
        SparkSession.active().createDataFrame(parts, PARTS).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> TreesModel:
        told = SparkSession.active().read.schema(PARTS).parquet(path).collect()
        return cls(*from_parts(told), next(r.numbers[0] for r in told if r.part == "mean"))

    def after_rounds(self, rounds: list[int], held: list[Column] | None = None):
        """A column with the predictions after each of these numbers of trees.

        ``held`` are the columns of ``held_values``, by default those of a few ``features``.
        """
        edges, trees, mean = self.edges, self.trees, self.mean

        @F.pandas_udf("array<double>")
        def predict(*held: pd.Series) -> pd.Series:
            bins = to_sparse_bins(*held, edges) if len(held) > 1 else to_bins(np.stack(held[0].to_numpy()), edges)
            return pd.Series(list(staged(bins, trees, mean, rounds)))

        return predict(*(held or [vector_to_array("features")]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        made = self.after_rounds([len(self.trees)], held_values(dataset, self.getFeaturesCol())[1])
        return dataset.withColumn(self.getPredictionCol(), made[0])
