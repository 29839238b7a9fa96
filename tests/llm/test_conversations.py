"""Shared beginnings and repairs of conversations against brute force.  All conversations are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import numpy as np
import pytest

from ledgerline.llm import prefix_trie
from ledgerline.llm.prefix_trie import Parentheses, conversation_prefixes
from ledgerline.llm.turn_repair import align, repair_conversations

TURNS = "conv_id long, turn int, role string, text string, digest int, path string"


def nodes_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node of the trie of whole conversations, by enumeration."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = [n for n in below if not any(len(o) == len(n) + 1 and o[:-1] == n for o in below)]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(len(n) == len(node) + 1 for n in below), len(leaf),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def test_closing_parentheses():
    rng = random.Random(3)
    for n in (1, 2, 31, 32, 33, 500, 3000):
        opening, depth, left = [True], 1, n - 1
        while depth:
            down = left == 0 or (depth > 1 and rng.random() < 0.5)
            opening.append(not down)
            depth, left = (depth - 1, left) if down else (depth + 1, left - 1)
        expected, stack = {}, []
        for i, is_open in enumerate(opening):
            if is_open:
                stack.append(i)
            else:
                expected[stack.pop()] = i
        opens = np.flatnonzero(opening)
        assert Parentheses(np.array(opening)).find_close(opens).tolist() == [expected[i] for i in opens.tolist()]


@pytest.mark.parametrize("shard_turns", [1, 7, 500_000])
def test_prefixes_equal_enumeration(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    # Batches of three rows, so that shards end in many places.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(shard_turns)
    conversations = {i: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "日本", "x:y"]))
                         for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))] for i in range(150)}
    conversations.update({i: [("user", "hello")] * 3 for i in range(200, 260)})  # copies over several shards
    conversations[7] = [("user", "again")] * 300
    rows = [(i, n, role or None, text or None, 1, "x") for i, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs nowhere", 1, "x"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i, "y") for i in conversations], "conv_id long, text string")
    try:
        found = conversation_prefixes(spark.createDataFrame(rows, TURNS).repartition(4), ids).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == nodes_of(conversations)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert conversation_prefixes(nothing).count() == 0
    assert repair_conversations(nothing).count() == 0


def test_turns_without_number_come_first(spark):
    rows = [(1, 2, "assistant", "b", 0, ""), (1, None, "user", "a", 0, ""), (2, 1, "user", "a", 0, ""),
            (2, 5, "assistant", "b", 0, "")]
    assert {r["n_convs"] for r in conversation_prefixes(spark.createDataFrame(rows, TURNS)).collect()} == {2}


def cheapest(turns: str) -> tuple[int, str]:
    """All repairs of a few turns; returns the best by cost and then by edits."""
    @lru_cache(maxsize=None)
    def best(i: int, wanted: str) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and not wanted else []
        if i < len(turns):
            cost, edits = best(i + 1, wanted)
            ways.append((cost + 2, "D" + edits))
            if wanted and turns[i] != "x":
                cost, edits = best(i + 1, wanted[1:])
                cost += 5 * turns[i].isupper()
                if turns[i].lower() == wanted[0]:
                    ways.append((cost, "K" + edits))
                if wanted[0] != "s":
                    ways.append((cost + 1, "R" + edits))
        if wanted and wanted[0] != "s":
            cost, edits = best(i, wanted[1:])
            ways.append((cost + 5, "I" + edits))
        return min(ways, default=(1 << 30, ""))

    pairs = range(1, len(turns) + 2)
    return min(best(0, wanted) for wanted in ["", *("ua" * p for p in pairs), *("s" + "ua" * p for p in pairs)])


def test_alignment_equals_all_repairs():
    rng = random.Random(5)
    assert align("") == (0, "")
    for _ in range(3000):
        turns = "".join(rng.choice("uuuaaasoxUASO") for _ in range(rng.randint(1, 9)))
        assert align(turns) == cheapest(turns), turns


def test_alignment_of_a_long_conversation():
    assert align("s" + "ua" * 1000 + "x" + "ua" * 1000) == (2, "K" * 2001 + "D" + "K" * 2000)


def test_repair(spark):
    rows = [
        (1, 1, "system", "Be kind.", 0, ""), (1, 2, "user", "Hi.", 0, ""), (1, 4, "user", "Hello!", 0, ""),
        (1, 4, "user", "Hello!", 0, ""), (1, 5, "user", " \t", 0, ""), (1, 6, "user", "cut of", 0, ""),
        (2, None, None, None, 0, ""),
        (3, None, "user", "A?", 0, ""), (3, 0, "assistant", "B.\n", 0, ""),
        (None, 1, "user", "A.", 0, ""),
    ]
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert [one[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == \
        [1, 1, 1, 1, 4, 7, "KKRDDD"]
    assert [tuple(t) for t in one["repaired"]] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]
    assert (found[2]["gaps"], found[2]["blank"], found[2]["audit"], found[2]["repaired"]) == (0, 1, "D", [])
    assert (found[3]["gaps"], found[3]["cost"], found[3]["audit"]) == (0, 0, "KK")
