"""Which conversations begin with the same turns, and how much text that saves.

All conversations together form a trie: a node is a sequence of first turns, and its members are the conversations that
start with it.  Conversations are sorted by the digests of their turns, which puts every subtree in one run, and cut
into shards.  A shard stores its part of the trie as balanced parentheses, one pair for each node in depth-first
order, beside the lengths of the texts and the members.  The closing parenthesis of a node delimits its subtree; members,
leaves and savings of a subtree are then differences of cumulative arrays.

A path that goes on in the next shard (a shared spine) lies in both.  Each shard counts only what is new in it, so the
parts of such a node add up.  Only these nodes are shuffled after the sort, however many conversations they have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import free_memory, saved

#: Bytes of a turn's digest.
DIGEST = 16

#: Turns in a shard; one task holds a few dozen bytes for each.
SHARD_TURNS = 500_000

#: Parentheses in a block of the index.
BLOCK = 64

NO_ENDS = hashlib.sha256().hexdigest()

SHARDS = "shard long, parens binary, chars binary, ends binary, members binary, first binary, last binary"
FIGURES = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
SPINES = f"name binary, shard long, node int, {FIGURES}, ends string"
MERGED = f"name binary, {FIGURES}, ends_sha256 string"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


class Parentheses:
    """Balanced parentheses with the least and greatest excess of every block, of every two blocks, and so on."""

    def __init__(self, opening: np.ndarray):
        self.opening = opening
        self.excess = np.cumsum(np.where(opening, 1, -1)).astype(np.int32)
        blocks = 1 << max(0, int(-(-len(opening) // BLOCK) - 1).bit_length())
        self.blocks = np.full(blocks * BLOCK, -1, np.int32)  # no subtree ends in the padding: the root has closed before
        self.blocks[:len(opening)] = self.excess
        self.blocks = self.blocks.reshape(blocks, BLOCK)
        self.least, self.most = [self.blocks.min(1)], [self.blocks.max(1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(1))
            self.most.append(self.most[-1].reshape(-1, 2).max(1))

    def _holds(self, level: int, at: np.ndarray, excess: np.ndarray) -> np.ndarray:
        return (self.least[level][at] <= excess) & (excess <= self.most[level][at])

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place with the excess from before it."""
        return np.concatenate([self._find_close(opens[i:i + 65536]) for i in range(0, len(opens), 65536)])

    def _find_close(self, opens: np.ndarray) -> np.ndarray:
        wanted = self.excess[opens] - 1
        block, level = opens // BLOCK, np.zeros(len(opens), np.int64)
        near = (self.blocks[block] == wanted[:, None]) & (np.arange(BLOCK) > (opens % BLOCK)[:, None])
        found = near.any(1)
        close = block * BLOCK + near.argmax(1)
        # Up to the nearest range of blocks on the right that has the excess, and down to its first block with it.
        todo = np.flatnonzero(~found)
        for height in range(len(self.least) - 1):
            at = block[todo]
            right = (at % 2 == 0) & self._holds(height, at | 1, wanted[todo])
            block[todo] = np.where(right, at + 1, at // 2)
            level[todo] = np.where(right, height, height + 1)
            todo = todo[~right]
        far = np.flatnonzero(~found)
        for height in range(len(self.least) - 1, 0, -1):
            down = far[level[far] == height]
            left = 2 * block[down]
            block[down] = np.where(self._holds(height - 1, left, wanted[down]), left, left + 1)
            level[down] = height - 1
        close[far] = block[far] * BLOCK + (self.blocks[block[far]] == wanted[far, None]).argmax(1)
        return close


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their beginning."""
    n = min(len(a), len(b))
    same = np.frombuffer(a[:n], f"V{DIGEST}") == np.frombuffer(b[:n], f"V{DIGEST}")
    return int(same.argmin()) if not same.all() else len(same)


def _encode(batches: list[pa.RecordBatch], shard: int) -> dict:
    """The trie of consecutive conversations, sorted by path and id."""
    table = pa.Table.from_batches(batches).combine_chunks()
    paths = table["path"].to_pylist()
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    depth = np.fromiter(map(len, paths), np.int64, len(paths)) // DIGEST
    begin = np.cumsum(depth) - depth
    owner = np.repeat(np.arange(len(paths)), depth)
    place = np.arange(len(turns)) - begin[owner]
    # A turn is shared with the conversation before when it and all turns before it are equal there.
    there = np.where(owner > 0, begin[owner - 1] + place, 0)
    shared = (owner > 0) & (place < depth[owner - 1]) & (turns == turns[np.minimum(there, len(turns) - 1)]).all(1)
    broken = np.cumsum(~shared)
    before = np.where(begin > 0, np.append(broken, 0)[begin - 1], 0)
    new = broken > before[owner]
    common = depth - np.bincount(owner, new, len(paths)).astype(np.int64)
    closing = np.append(np.concatenate([[-1], depth[:-1]]) - common, depth[-1] + 1)
    closing[0] = 0
    opening = np.append(depth - common, 0)
    opening[0] += 1  # the root
    parens = np.repeat(np.tile([False, True], len(closing)), np.stack([closing, opening], 1).ravel())
    chars = table["chars"].combine_chunks().flatten().to_numpy()[new]
    return {"shard": shard, "parens": np.packbits(parens).tobytes(),
            "chars": np.concatenate([[0], chars]).astype(np.int32).tobytes(),
            "ends": (np.cumsum(opening[:-1]) - 1).astype(np.int32).tobytes(),
            "members": table["conv_id"].to_numpy().tobytes(), "first": paths[0], "last": paths[-1]}


def _encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Partitions are in the order of their paths, and so are the shards of one.
    shard = pyspark.TaskContext.get().partitionId() << 32
    schema = pa.schema([("shard", pa.int64()), *((c, pa.binary()) for c in (
        "parens", "chars", "ends", "members", "first", "last"))])
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows + len(batch["chars"].flatten())
        if size >= SHARD_TURNS:
            yield pa.RecordBatch.from_pylist([_encode(held, shard)], schema)
            held, size, shard = [], 0, shard + 1
            free_memory()
    if held:
        yield pa.RecordBatch.from_pylist([_encode(held, shard)], schema)


class _Shard:
    """The nodes of one shard, numbered in depth-first order, with what each adds to the whole trie."""

    def __init__(self, row: dict):
        chars, self.ends = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("chars", "ends"))
        self.members = np.frombuffer(row["members"], np.int64)
        parens = Parentheses(np.unpackbits(np.frombuffer(row["parens"], np.uint8), count=2 * len(chars)).astype(bool))
        opens = np.flatnonzero(parens.opening)
        closes = parens.find_close(opens)
        self.depth = parens.excess[opens].astype(np.int64) - 1
        nodes = np.arange(len(opens))
        after = nodes + (closes - opens + 1) // 2  # the first node behind the subtree
        places = np.sort(self.depth * len(nodes) + nodes)
        above = (self.depth - 1) * len(nodes) + nodes
        self.parent = places[np.searchsorted(places, above) - 1] % len(nodes)
        self.parent[0] = -1

        #: How deep the path from the shard before goes on here, and the path from here in the next shard.
        self.came = -1 if row["before"] is None else _common(row["before"], row["first"])
        self.goes = -1 if row["after"] is None else _common(row["last"], row["after"])
        self.first, self.last = row["first"], row["last"]

        self.begin, end = np.searchsorted(self.ends, nodes), np.searchsorted(self.ends, after)
        self.n_convs = end - self.begin
        bounds = np.stack([self.begin, end], 1).ravel()
        self.conv_id = np.minimum.reduceat(np.append(self.members, np.iinfo(np.int64).max), bounds)[::2]
        known = nodes <= self.came
        self.n_children = np.bincount(self.parent[1:][~known[1:]], minlength=len(nodes))
        leaf = np.append(~parens.opening[1:], False)[opens]
        leaf[-1] = self.depth[-1] > self.goes  # it may have children in the next shard
        leaves = np.concatenate([[0], np.cumsum(leaf)])
        self.n_leaves = leaves[after] - leaves[nodes]
        savings = np.concatenate([[0], np.cumsum((self.n_convs - ~known) * chars)])
        self.saved_tokens = savings[after] - savings[nodes]

    def figures(self, nodes) -> dict[str, np.ndarray]:
        return {c: getattr(self, c)[nodes] for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}

    def end_ids(self, node: int) -> bytes:
        """Ids of the conversations that end at a node, ascending, as text."""
        own = self.members[slice(*np.searchsorted(self.ends, [node, node + 1]))]
        return ",".join(map(str, own.tolist())).encode()

    def spine(self) -> list[tuple[int, bytes]]:
        """Nodes that also lie in a neighbouring shard, each with a name that is the same there."""
        shared = {depth: depth for depth in range(self.came + 1)}
        node = len(self.parent) - 1
        while node >= 0:
            if self.depth[node] <= self.goes:
                shared[node] = int(self.depth[node])
            node = int(self.parent[node])
        names = []
        for path in (self.first, self.last):
            digest = hashlib.md5(usedforsecurity=False)
            names.append([digest.digest()])
            for at in range(0, len(path), DIGEST):
                digest.update(path[at:at + DIGEST])
                names[-1].append(digest.digest())
        return [(node, names[node > self.came][depth]) for node, depth in sorted(shared.items())]


def _spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = _Shard(row)
            if spine := shard.spine():
                nodes, names = zip(*spine)
                yield pa.RecordBatch.from_pydict({
                    "name": pa.array(names, pa.binary()), "shard": [row["shard"]] * len(nodes),
                    "node": pa.array(nodes, pa.int32()), **shard.figures(list(nodes)),
                    "ends": [shard.end_ids(n).decode() for n in nodes]})


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node; they come sorted by name and shard, so ids of members that end there ascend."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for name, parts in groupby(rows, lambda row: row["name"]):
        total, digest, comma = None, hashlib.sha256(), b""
        for part in parts:
            if part["ends"]:
                digest.update(comma + part["ends"].encode())
                comma = b","
            if total is None:
                total = part
            else:
                total["conv_id"] = min(total["conv_id"], part["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    total[c] += part[c]
        yield pa.RecordBatch.from_pydict({
            "name": pa.array([name], pa.binary()), **{c: [total[c]] for c in (
                "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}, "ends_sha256": [digest.hexdigest()]})


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node, from the first shard that has it."""
    for batch in batches:
        for row in batch.to_pylist():
            shard = _Shard(row)
            out = shard.figures(slice(None))
            digests = np.full(len(shard.depth), NO_ENDS, object)
            for node in np.unique(shard.ends).tolist():
                digests[node] = hashlib.sha256(shard.end_ids(node)).hexdigest()
            for whole in row["merged"] or []:
                for column, values in out.items():
                    values[whole["node"]] = whole[column]
                digests[whole["node"]] = whole["ends_sha256"]
            parents = pa.array(out["conv_id"][shard.parent], mask=shard.parent < 0)
            own = pa.RecordBatch.from_pydict({
                "conv_id": out.pop("conv_id"), "depth": shard.depth, "parent_conv_id": parents, **out,
                "ends_sha256": pa.array(digests, pa.string())}).slice(shard.came + 1)
            for at in range(0, own.num_rows, 50_000):
                yield own.slice(at, 50_000)
        free_memory()


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, with the conversations that start with it.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  ``conversations`` may name, by ``conv_id``,
    conversations that have no turns.  Turns are taken by number, null first, and equal numbers in a fixed order of
    their content.  A null role or text counts as an empty one, repeated rows are turns of their own, and rows without
    a conv_id are left out.  Without any conversation there is no row.

    A node is named by its smallest member ``conv_id`` and its ``depth``; ``parent_conv_id`` is null for the root, which
    has no turn.  ``n_leaves`` counts nodes without children in its subtree, itself included.  ``saved_tokens`` is the
    text, in code points, that need not be stored again when its subtree stores every distinct sequence once.
    ``ends_sha256`` is a digest of the ids of members that end there.  A task holds 20 bytes for each turn of a conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = (rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
               .agg(F.sort_array(F.collect_list("t")).alias("t")))
    paths = ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.chars").alias("chars"))
    shards = saved(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(_encode_shards, SHARDS))

    # One row for each shard, not for each conversation, passes through this window.
    in_order = Window.orderBy("shard")
    near = shards.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    shards = shards.join(near, "shard")
    spines = saved(shards.mapInArrow(_spines, SPINES))
    merged = (spines.repartition("name").sortWithinPartitions("name", "shard").mapInArrow(_merge_spines, MERGED)
              .join(spines.select("name", "shard", "node"), "name").groupBy("shard")
              .agg(F.collect_list(F.struct("node", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                           "ends_sha256")).alias("merged")))
    return shards.join(merged, "shard", "left").mapInArrow(_nodes, NODES)
