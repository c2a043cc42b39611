"""Conversation repair against a plain search.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from salescope.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, role_id int, place int"


def plain_repair(rows: list[tuple]) -> tuple:
    """What ``repair_conversations`` returns for the (turn, role, text) rows of one conversation."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, last: str, inserted: int = 0) -> tuple:
        """Cost, audit and lines of the cheapest repair of the rows from ``i``."""
        answer, name = ("a", "assistant") if last == "u" else ("u", "user")
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(edit, cost, rest, line=()):
            options.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserted < 3:
            add("I", 5, best(i, answer, inserted + 1), (f"{name}:",))
        if i < len(rows):
            _, role, text = rows[i]
            add("D", 2, best(i + 1, last))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                add("R", 1 + more, best(i + 1, answer), (f"{name}:{text}",))
                if role[:1] == answer or (role[:1] == "s" and last == ""):
                    add("K", more, best(i + 1, role[:1]), (f"{role}:{text}",))
        return min(options, default=(10**6, "", ()))

    cost, audit, lines = best(0, "")
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)


def repaired(spark, made: dict[int, list[tuple]]) -> dict[int, tuple]:
    rows = [(c, *r, 1, 2) for c, turns in made.items() for r in turns]
    result = conversations.repair_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert len(result) == len({r.conv_id for r in result})
    return {r.conv_id: tuple(r)[1:] for r in result}


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", None, "été.\n", "Good."]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    made = {
        c: [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 9))] for c in range(600)
    }
    assert repaired(spark, made) == {c: plain_repair(rows) for c, rows in made.items()}


def test_long_conversation_and_long_text(spark):
    # One conversation holds most rows, one turn some megabytes.
    long = [(i, "user" if i % 3 else "assistant", f"{i}.") for i in range(20000)]
    made = {1: long, 2: [(0, "user", "word " * 600000 + "."), (1, "assistant", "Yes.")]}
    got = repaired(spark, made)
    assert got[2] == plain_repair(made[2])
    gaps, blank, duplicate, truncated, illegal, cost, audit, _ = got[1]
    assert (gaps, blank, duplicate, truncated) == (0, 0, 0, 0) and illegal == 6666
    assert len(audit) >= 20000 and cost == sum(conversations.EDIT_COST[e] for e in audit)


def test_lost_rows_keep_their_conversation(spark):
    rows = [(1, 0, "user", "Hi.", False), (2, 0, "user", "Hi.", True), (2, 1, "assistant", "Yes.", True), (2, 2, "user", "So.", False)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, present boolean")
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in conversations.repair_conversations(table).collect()}
    said = hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert got == {1: (0, "", hashlib.sha256().hexdigest()), 2: (0, "KK", said)}
    assert conversations.repair_conversations(table.limit(0)).count() == 0
