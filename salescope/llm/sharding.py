"""Shards of equal size whose rows are alike, by a k-d tree over metadata.

The tree starts with all rows and splits a node along the dimension in which it is widest, at
the point that divides its bytes as its leaves do, until every leaf is one shard.  Only the cuts
come to the driver, one for each inner node; the rows are weighed where they lie, all nodes of a
depth at once.

Along a dimension rows are ordered by its value, then by a hash of their group, then by one of
the row.  Equal texts form a group and thus stay together, unless the group alone is too large
to lie on one side of a cut.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.session import write_table

#: Steps from the least to the greatest value of a dimension.
LEVELS = 1024
#: Steps of the two hashes.
HASH_BITS = 16
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Cut:
    """Rows of the node before (level, group, row) in dimension ``dim`` go left."""

    dim: str
    level: int
    group: int = 0
    row: int = 0


@dataclass
class Node:
    """The shards from ``first`` on, ``leaves`` in number."""

    first: int
    leaves: int
    cut: Cut | None = None
    left: Node | None = None
    right: Node | None = None

    def shard(self) -> Column:
        """The first shard of the lowest node that a row belongs to."""
        if self.cut is None:
            return F.lit(self.first)
        at, level = self.cut, F.col(self.cut.dim)
        inside = (F.col("group_part") < at.group) | ((F.col("group_part") == at.group) & (F.col("row_part") < at.row))
        return F.when((level < at.level) | ((level == at.level) & inside), self.left.shard()).otherwise(self.right.shard())

    def split(self, cut: Cut) -> None:
        half = self.leaves // 2
        self.cut, self.left, self.right = cut, Node(self.first, half), Node(self.first + half, self.leaves - half)


def _crossings(weights: DataFrame, keys: list[str], goals: Column) -> DataFrame:
    """Per key: least and greatest ``step``, and the step where the summed bytes pass the goal."""
    order = Window.partitionBy(*keys)
    before = F.sum("bytes").over(order.orderBy("step")) - F.col("bytes")
    run = weights.withColumn("before", before).withColumn("goal", goals)
    run = run.withColumn("low", F.min("step").over(order)).withColumn("high", F.max("step").over(order))
    return run.filter("before < goal and before + bytes >= goal").drop("goal")


def _by_node(values: dict[int, object]) -> Column:
    """The value of the node that the column ``node`` names."""
    made = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.element_at(made, F.col("node"))


def fit_tree(points: DataFrame, dims: list[str], leaves: int, total: int, tolerance: float = 0.01) -> Node:
    """A tree with ``leaves`` shards of about equal bytes.

    ``points`` has the columns size, group_part, row_part and, for every dimension, a level.  A
    cut passes between levels or groups if that shifts it by at most ``tolerance`` of a shard's
    bytes, otherwise through a group.
    """
    root = Node(0, leaves)
    slack = tolerance * total / leaves
    open_nodes = [root] if leaves > 1 else []
    while open_nodes:
        rows = points.withColumn("node", root.shard())
        nodes = {n.first: n for n in open_nodes}
        weighed = rows.groupBy("node", *dims).agg(F.sum("size").alias("bytes"))
        pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("step")) for d in dims])).alias("at")
        levels = weighed.select("node", "bytes", pairs).groupBy("node", "at.dim", "at.step").agg(F.sum("bytes").alias("bytes"))
        node_bytes = F.sum("bytes").over(Window.partitionBy("node", "dim"))
        share = _by_node({n.first: (n.leaves // 2) / n.leaves for n in open_nodes})
        wanted = levels.filter(F.col("node").isin(list(nodes))).withColumn("share", node_bytes * share)
        best: dict[int, object] = {}
        for r in _crossings(wanted, ["node", "dim"], F.col("share")).collect():
            width = (r.high - r.low, -dims.index(r.dim))
            if r.node not in best or width > best[r.node][0]:
                best[r.node] = (width, r)
        cuts: dict[int, Cut] = {}
        rest: dict[int, tuple[Cut, float]] = {}
        for first, (_, r) in best.items():
            _place(cuts, rest, first, Cut(r.dim, r.step), Cut(r.dim, r.step + 1), r.share - r.before, r.bytes, slack)
        for part in ("group", "row"):
            if not rest:
                break
            inside = rows.filter(F.col("node").isin(list(rest))).filter(_within({first: cut for first, (cut, _) in rest.items()}, part))
            weights = inside.groupBy("node", F.col(f"{part}_part").alias("step")).agg(F.sum("size").alias("bytes"))
            found = _crossings(weights, ["node"], _by_node({first: goal for first, (_, goal) in rest.items()})).collect()
            pending, rest = rest, {}
            for r in found:
                cut, goal = pending[r.node]
                at = [cut.group, r.step] if part == "row" else [r.step, 0]
                beyond = [cut.group, r.step + 1] if part == "row" else [r.step + 1, 0]
                allowed = slack if part == "group" else math.inf
                _place(cuts, rest, r.node, Cut(cut.dim, cut.level, *at), Cut(cut.dim, cut.level, *beyond), goal - r.before, r.bytes, allowed)
        for first, cut in cuts.items():
            nodes[first].split(cut)
        open_nodes = [c for n in open_nodes if n.cut for c in (n.left, n.right) if c.leaves > 1]
    return root


def _place(cuts, rest, node: int, before: Cut, behind: Cut, goal: float, size: int, slack: float) -> None:
    """Cut beside a step of ``size`` bytes if the goal is near enough to an edge, else inside it."""
    if min(goal, size - goal) <= slack:
        cuts[node] = before if goal < size - goal else behind
    else:
        rest[node] = (before, goal)


def _within(cuts: dict[int, Cut], part: str) -> Column:
    """Rows in the step that the cut of their node goes through."""
    found = F.lit(False)
    for first, cut in cuts.items():
        inside = (F.col("node") == first) & (F.col(cut.dim) == cut.level)
        found = found | (inside & (F.col("group_part") == cut.group) if part == "row" else inside)
    return found


def _levels(points: DataFrame, dims: list[str], ends) -> DataFrame:
    """Replace the value of each dimension by its level between the least and the greatest."""
    for d in dims:
        low, high = ends[f"{d}_low"], ends[f"{d}_high"]
        width = (high - low) if low is not None and high > low else 1.0
        level = ((F.col(d) - F.lit(low)) / F.lit(width) * (LEVELS - 1)).cast("int")
        points = points.withColumn(d, F.coalesce(level, F.lit(-1)))
    return points


def shard_documents(
    docs: DataFrame,
    dims: dict[str, Column],
    shards: int | None = None,
    target_bytes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The shard of every row, and its place there.

    ``dims`` gives numbers to lay the rows out by.  Either ``shards`` or the ``target_bytes`` of
    one is given.  A row weighs the bytes of its text and one more; a null text has none.  A null
    in a dimension comes before all values.  Columns: the id, size, text_crc32, shard (from 0) and
    slot, which counts the rows of a shard from 0.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    part = lambda c: F.shiftrightunsigned(c, 64 - HASH_BITS).cast("int")
    names = [f"dim_{name}" for name in dims]
    points = docs.select(
        F.col(id_col).alias("row_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        part(F.xxhash64(text)).alias("group_part"),
        F.xxhash64(F.col(id_col), text).alias("row_hash"),
        *[c.cast("double").alias(n) for n, c in zip(names, dims.values())],
    )
    points = write_table(points, "shard-points").withColumn("row_part", part(F.col("row_hash")))
    ends = [f(n).alias(f"{n}_{end}") for n in names for f, end in ((F.min, "low"), (F.max, "high"))]
    found = points.agg(F.sum("size").alias("total"), F.count("*").alias("rows"), *ends).first()
    total = found["total"] or 0
    if shards is None:
        shards = max(1, math.ceil(total / target_bytes))
    points = _levels(points, names, found)
    tree = fit_tree(points, names, shards, total) if total else Node(0, 1)
    placed = points.select("row_id", "size", "text_crc32", "row_hash", tree.shard().alias("shard"))
    return _number(placed, max(1, found["rows"] // ROWS_PER_TASK)).select(F.col("row_id").alias(id_col), "size", "text_crc32", "shard", "slot")


def _number(placed: DataFrame, parts: int) -> DataFrame:
    """Count the rows of each shard from 0, in parts that several tasks number side by side."""
    placed = placed.withColumn("part", F.pmod("row_hash", F.lit(parts)))
    sizes = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    start = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    starts = sizes.select("shard", "part", start.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_id", "row_hash")) - 1
    return placed.withColumn("place", place).join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place"))
