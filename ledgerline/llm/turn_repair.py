"""Repair of the order of speakers in conversations.

A sound conversation may begin with a system turn and then alternates between user and assistant, in whole pairs.  For
each number of turns there is one such sequence of speakers.  The turns of a conversation are aligned to all of them by
least edit cost (Wagner and Fischer), and the cheapest alignment is applied.

All these sequences end alike, so one table of costs serves every length: row ``i`` and column ``r`` hold the cost of
turning the turns from ``i`` on into the last ``r`` speakers.  A first, simple repair bounds the cost, and with it how far
``r`` can be from the number of turns that are left (Ukkonen's band); other cells are never computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import free_memory

#: Costs of edits, and of leaving a truncated turn in place.
CHANGE_ROLE, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
SOUND_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

#: Turns as the alignment sees them: the speaker's initial, or one of these marks for other speakers and for turns that
#: must go; upper case for truncated ones.
OTHER, MUST_GO = "o", "x"

NEVER = 1 << 40

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role:string,text:string>>")


def _bound(turns: str) -> int:
    """The cost of a simple repair: drop faulty turns, then change roles, then drop a turn left over."""
    sound = [t for t in turns if t in "uaso"]
    costs = []
    for body in (sound, sound[1:] if sound[:1] == ["s"] and len(sound) > 2 else sound):
        pairs = len(body) // 2 * 2
        wrong = sum(t != "ua"[i % 2] for i, t in enumerate(body[:pairs]))
        costs.append(DELETE * (len(turns) - len(sound) + len(body) - pairs) + CHANGE_ROLE * wrong)
    return min(costs)


@lru_cache(maxsize=100_000)
def align(turns: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits: K(eep), R (new role), D(elete), I(nsert).

    Of repairs with equal costs it is the one whose edits come first in alphabetical order.
    """
    n, bound = len(turns), _bound(turns)
    low = bound // DELETE
    width = low + bound // INSERT + 1
    steps = INSERT * np.arange(width)
    cost = np.full((n + 1, width + 1), NEVER)  # column k of row i stands for r = n - i + k - low
    cost[n, low:width] = INSERT * np.arange(width - low)

    def pairing(i: int, r):
        """Cost of using turn ``i`` as the first of the last ``r`` speakers."""
        turn = turns[i]
        fits = np.where(r % 2 == 0, turn.lower() == "u", turn.lower() == "a")
        price = np.where(fits, 0, CHANGE_ROLE) + LEAVE_TRUNCATED * turn.isupper()
        return np.where((r > 0) & (turn != MUST_GO), price, NEVER)

    for i in range(n - 1, -1, -1):
        r = n - i - low + np.arange(width)
        best = np.minimum(cost[i + 1, :-1] + pairing(i, r), cost[i + 1, 1:] + DELETE)
        best = np.where(r >= 0, best, NEVER)
        cost[i, :-1] = np.minimum.accumulate(best - steps) + steps

    def at(i: int, r: int) -> int:
        k = r - (n - i) + low
        return int(cost[i, k]) if r >= 0 and 0 <= k < width else NEVER

    def edits(i: int, r: int) -> str:
        done = []
        while i < n or r:
            if i < n and at(i + 1, r) + DELETE == at(i, r):
                done.append("D")
                i += 1
            elif r and at(i, r - 1) + INSERT == at(i, r):
                done.append("I")
                r -= 1
            else:
                done.append("K" if turns[i].lower() == "ua"[r % 2] else "R")
                i, r = i + 1, r - 1
        return "".join(done)

    # An even number of speakers begins with a user; an odd one with a system turn that is kept, all before it deleted.
    ways = [(at(0, r), 0, r) for r in range(max(0, n - low), n - low + width) if r % 2 == 0]
    for i in range(min(n, low + 1)):
        if turns[i].lower() == "s":
            kept = DELETE * i + LEAVE_TRUNCATED * turns[i].isupper()
            left = n - i - 1
            ways += [(kept + at(i + 1, r), i + 1, r) for r in range(2, left - low + width, 2)]
    least = min(way[0] for way in ways)
    return least, min("D" * (i - 1) + "K" * (i > 0) + edits(i, r) for c, i, r in ways if c == least)


def _repair(conv_id: int, rows: list[tuple]) -> dict:
    """Faults and repair of one conversation; ``rows`` holds its (turn, role, text) in order."""
    seen, marks = set(), []
    found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        content = text.rstrip(SPACES)
        mark = role[:1] if role[:1] in ("u", "a", "s") else OTHER
        fault = ("blank" if not content else "duplicate" if (role, text) in seen else
                 "truncated" if content[-1] not in SENTENCE_ENDS else None)
        if fault:
            found[fault] += 1
            mark = mark.upper() if fault == "truncated" else MUST_GO
        seen.add((role, text))
        marks.append(mark)
    cost, audit = align("".join(marks))
    repaired, left = [], iter(rows)
    with_system = (len(audit) - audit.count("D")) % 2
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit != "D":
            wanted = ROLES["ua"[(len(repaired) - with_system) % 2]]
            repaired.append({"role": role if edit == "K" else wanted, "text": text})
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return {"conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **found,
            "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])), "cost": cost,
            "audit": audit, "repaired": repaired}


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                       + [("audit", pa.string()), ("repaired", pa.list_(turn))])
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done, size = [], 0
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        done.append(_repair(conv_id, [row[1:] for row in turns]))
        size += sum(len(t["text"]) for t in done[-1]["repaired"])
        if size > 1 << 20 or len(done) >= 10_000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done, size = [], 0
            free_memory()
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest repair, and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are taken by number, null first, and
    equal numbers by role and text.  A null role or text counts as an empty one; rows without a conv_id are left out.

    The first fault of a turn counts: ``blank`` (only white space), ``duplicate`` (role and text as in an earlier turn) or
    ``truncated`` (no end of a sentence at the end).  ``gaps`` is the number of missing turn numbers, ``illegal`` that of
    neighbours whose roles cannot follow each other.  Blank and duplicate turns are always deleted.  ``audit`` lists the
    edits as in :func:`align`; an inserted turn has no text.  A task holds one conversation at a time.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair_all, REPAIRED))
