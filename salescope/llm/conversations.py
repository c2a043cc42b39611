"""Conversation repair: the cheapest edits that make the turns alternate.

A repaired conversation is empty, or an optional system turn followed by user and assistant in
turn.  Between any two rows the repair is in one of four states (nothing said, system, user or
assistant spoke last), and every edit is an arc of this lattice with a small whole cost.

An auction finds the distances to the end.  It starts at a node and extends a path by the arc
that looks cheapest at the current node prices; where the end of the path is underpriced, its
price rises and the path contracts by one arc.  Nodes are taken from the last row to the first,
so a path stops as soon as it meets a converged node.  At converged prices exactly the arcs of
cheapest repairs are tight, and following the first tight arc in alphabetical order of the
edits gives one repair among equals.

What an auction does at a row depends only on the kind of row and on the price differences
behind it.  Both take few values, so each auction runs once and is remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

#: Who spoke last, as the state of the lattice.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The state that a user or assistant turn leads to.
ANSWER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAR = 1 << 40
#: Prices behind the last row: a repair may end with nothing said or after an assistant turn.
END = (0, FAR, FAR, 0)

SPACES = " \t\n\x0b\x0c\r"

#: Faults of a row; the first two must go.
BLANK, DUPLICATE, TRUNCATED, SOUND = range(4)

Arc = tuple[str, int, bool, int]


def _arcs(state: int, initial: str, fault: int, last: bool) -> list[Arc]:
    """Edit, cost, whether it passes the row, and next state; ``last`` is behind all rows."""
    answer = ANSWER[state]
    arcs: list[Arc] = [(INSERT, EDIT_COST[INSERT], False, answer)]
    if last:
        return arcs
    arcs.insert(0, (DELETE, EDIT_COST[DELETE], True, state))
    if fault in (BLANK, DUPLICATE):
        return arcs
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    said = INITIALS.get(initial)
    if said is not None and (said == answer or (said == SYSTEM and state == NOTHING)):
        arcs.append((KEEP, EDIT_COST[KEEP] + extra, True, said))
    arcs.append((REROLE, EDIT_COST[REROLE] + extra, True, answer))
    return arcs


@lru_cache(maxsize=1 << 16)
def auction(initial: str, fault: int, last: bool, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Distances to the end from the four states before a row, given those ``behind`` it."""
    prices = [0] * 4
    converged = [False] * 4
    if last:
        prices = [0 if p == 0 else 1 for p in behind]
        converged = [p == 0 for p in behind]
    for origin in range(4):
        path = [origin]
        while not converged[path[-1]]:
            at = path[-1]
            offers = [(cost + (behind[to] if passes else prices[to]), passes, to) for _, cost, passes, to in _arcs(at, initial, fault, last)]
            offer, passes, to = min(offers)
            if prices[at] < offer:
                prices[at] = offer
                if len(path) > 1:
                    path.pop()
            elif passes or converged[to]:
                break
            else:
                path.append(to)
        for at in path:
            converged[at] = True
    return tuple(prices)


@lru_cache(maxsize=1 << 16)
def _step(initial: str, fault: int, last: bool, behind: tuple[int, ...], state: int) -> tuple[str, int]:
    """Edits up to and with the one that passes the row, and the state after it."""
    prices = auction(initial, fault, last, behind)
    edits = ""
    while not (last and behind[state] == 0):
        tight = next(
            arc for arc in _arcs(state, initial, fault, last) if arc[1] + (behind[arc[3]] if arc[2] else prices[arc[3]]) == prices[state]
        )
        edits += tight[0]
        state = tight[3]
        if tight[2]:
            break
    return edits, state


def _relative(prices: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    low = min(prices)
    return low, tuple(p - low for p in prices)


class Repair:
    """The cheapest edits of one conversation, from a byte for every row.

    ``rows`` holds one code of ``row_code`` per row.  Besides them only one byte a row is kept.
    """

    def __init__(self, rows: bytearray):
        self.rows = rows
        seen: dict[tuple[int, ...], int] = {}
        self._prices: list[tuple[int, ...]] = []
        self._behind = bytearray(len(rows))
        self._end = auction("", SOUND, True, END)
        self.cost, prices = _relative(self._end)
        for i in range(len(rows) - 1, -1, -1):
            if prices not in seen:
                seen[prices] = len(seen)
                self._prices.append(prices)
            self._behind[i] = seen[prices]
            low, prices = _relative(auction(*_row_kind(rows[i]), False, prices))
            self.cost += low
        self.cost += prices[NOTHING]

    def edits(self) -> Iterator[tuple[str, int]]:
        """For every row, and once more behind the last, its edits and the state after them."""
        state = NOTHING
        for code, behind in zip(self.rows, self._behind):
            edits, state = _step(*_row_kind(code), False, self._prices[behind], state)
            yield edits, state
        yield _step("", SOUND, True, END, state)


def row_code(initial: str, fault: int) -> int:
    return fault * 4 + INITIALS.get(initial, 0)


@lru_cache(maxsize=16)
def _row_kind(code: int) -> tuple[str, int]:
    return " sua"[code % 4], code // 4


def _fault() -> Column:
    """Number of the first fault of a row; ``_said`` counts its earlier equals."""
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    return (
        F.when(last == "", BLANK).when(F.col("_said") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )


RESULT = (
    "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
LEGAL = {"su", "ua", "au"}


class _Conversation:
    """One conversation read in order: first a code for each row, then the texts."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.rows = bytearray()
        self.turns, self.first, self.last = 0, None, None
        self.faults = [0] * 4
        self.illegal = 0
        self.before = None
        self.repair = None

    def add_row(self, turn, initial: str, fault: int) -> None:
        if self.before is not None and self.before + initial not in LEGAL:
            self.illegal += 1
        self.before = initial
        self.rows.append(row_code(initial, fault))
        self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{self.lead}{role}:{text}".encode())
        self.lead = "\n"

    def _insert(self, edits: str, state: int) -> int:
        for _ in range(edits.count(INSERT)):
            state = ANSWER[state]
            self._write(ROLES[state], "")
        return state

    def _start(self) -> None:
        self.repair = Repair(self.rows)
        self.steps = self.repair.edits()
        self.hash, self.lead, self.state, self.audit = hashlib.sha256(), "", NOTHING, []

    def add_text(self, role: str, text: str) -> None:
        if self.repair is None:
            self._start()
        edits, after = next(self.steps)
        self.audit.append(edits)
        self._insert(edits, self.state)
        if edits[-1] != DELETE:
            self._write(ROLES[after] if edits[-1] == REROLE else role, text)
        self.state = after

    def result(self) -> tuple:
        if self.repair is None:
            self._start()
        edits, _ = next(self.steps)
        self.audit.append(edits)
        self._insert(edits, self.state)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults[:3], self.illegal, self.repair.cost, "".join(self.audit), self.hash.hexdigest())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``turns`` holds conv_id, turn, role and text, and may hold ``present``, false for a row that
    only names its conversation.  Rows go by turn, nulls first; rows of one turn by role and
    text.  A null role or text counts as one space.  A row's first fault counts: ``blank``,
    ``duplicate`` (role and text were there before) or ``truncated`` (no sentence end).  ``audit``
    holds the initials of the edits: Delete (2, and a must for the first two faults), Insert an
    empty turn (5), Keep, Rerole (1); a truncated row that stays costs 5 more.
    ``repaired_sha256`` is the hash of the repaired turns as lines ``role:text``.  A conversation
    without rows gives zeros, an empty audit and the hash of an empty text.

    All rows of a conversation pass one task in order, as its hash asks; the task keeps two bytes
    a row and no texts.
    """
    if "present" not in turns.columns:
        turns = turns.withColumn("present", F.lit(True))
    blank = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"), "present")
    same = Window.partitionBy("conv_id", "present", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "_said")
    coded = (
        rows.repartition("conv_id")
        .withColumn("_said", F.row_number().over(same))
        .withColumn("place", F.row_number().over(order))
        .select("conv_id", "place", "present", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), _fault().alias("fault"))
    )
    # Each row comes twice: as a code before all texts of its conversation, then as a text.
    parts = F.when(F.col("present"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    twice = coded.select("*", F.explode(parts).alias("part")).select(
        "conv_id", "part", "place", "present", "turn", "initial", "fault", *[F.when(F.col("part") == 1, F.col(c)).alias(c) for c in ("role", "text")]
    )

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, done = None, []
        columns = ["conv_id", "part", "present", "turn", "initial", "fault", "role", "text"]
        for batch in batches:
            values = [batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in columns]
            for conv_id, part, present, turn, initial, fault, role, text in zip(*values):
                if now is None or conv_id != now.conv_id:
                    if now is not None:
                        done.append(now.result())
                    now = _Conversation(conv_id)
                if part:
                    now.add_text(role, text)
                elif present:
                    now.add_row(None if turn is None else int(turn), initial, fault)
            yield pd.DataFrame(done, columns=names)
            done = []
        if now is not None:
            yield pd.DataFrame([now.result()], columns=names)

    schema = RESULT.format(turns.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]
    return twice.sortWithinPartitions("conv_id", "part", "place").mapInPandas(each, schema)
