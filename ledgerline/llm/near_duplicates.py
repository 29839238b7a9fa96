"""Near-duplicate groups by SimHash.

Each text gets a 64-bit fingerprint from its word shingles; texts whose fingerprints differ in a few bits are linked,
and linked texts form groups.  Two fingerprints that differ in at most four bits agree in at least four of their eight
bytes.  An inverted index over bytes and their positions finds such pairs: its posting lists are keyed by three
positional bytes at a time, chosen so that any four positions contain one of the triples.  Within a list, the shared
positional bytes of each pair are tallied, pairs below the guaranteed minimum are dropped, and the rest are verified
on all 64 bits.  Equal fingerprints enter the index once, however many texts carry them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import saved, sent_if_small, slices, split_words
from ledgerline.operators.graph import connected_components

#: Seed of the shingle hashes.
SEED = 42

#: Most bits in which linked fingerprints may differ; the triples below are complete up to here.
MOST_BITS = 4

#: Posting lists with more fingerprints than this are linked through common neighbours instead of by pairs.
LONG_LIST = 20_000


def _triples() -> list[tuple[int, int, int]]:
    """Twenty triples of the eight byte positions; every four positions contain at least one of them."""
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [t for g in groups for t in combinations(g, 3)]
    across = [(*two, one) for i, g in enumerate(groups) for two in combinations(g, 2) for one in groups[(i + 1) % 3]]
    return inside + across


def _fingerprints(words: pa.Array, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The SimHash of each text: a bit is set when more than half of its shingle hashes have it set."""
    spaced = pc.binary_join_element_wise(words, "", " ")
    at = np.frombuffer(spaced.buffers()[1], np.int32)[spaced.offset:spaced.offset + len(spaced) + 1] \
        if len(spaced) else np.zeros(1, np.int32)
    text = memoryview(spaced.buffers()[2]) if len(spaced) else memoryview(b"")
    n_words = np.diff(offsets)
    n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(n)])
    first = np.arange(begins[-1]) - np.repeat(begins[:-1] - offsets[:-1], n)
    last = first + np.repeat(np.minimum(n_words, shingle), n)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(at[first].tolist(), (at[last] - 1).tolist())),
                         np.uint64, len(first))
    prints = np.zeros(len(n), np.uint64)
    held = np.flatnonzero(n)
    if len(held):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, begins[held], axis=0, dtype=np.int32)
        prints[held] = np.packbits(2 * ones > n[held, None], axis=1).view(np.uint64).ravel()
    return prints


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", whole: bool = False) -> DataFrame:
    """``(id, fingerprint)`` of every text, the 64 bits as a signed long; if ``whole``, also all columns as ``row``.

    A-Z are lower-cased and words are runs of characters other than ASCII white space.  A text with fewer than
    ``shingle`` words is one shingle; one without words, or a null, has fingerprint 0.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col("text"), *([F.struct("*").alias("row")] if whole else []))
    schema = rows.withColumn("text", F.lit(0).cast("long")).withColumnRenamed("text", "fingerprint").schema

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                offsets, words = split_words(pc.ascii_lower(pc.fill_null(piece["text"], "")))
                prints = _fingerprints(words, offsets, shingle)
                yield piece.set_column(1, "fingerprint", pa.array(prints.view(np.int64)))

    return rows.mapInArrow(compute, schema)


def _byte(position: int) -> Column:
    return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))


def _posting_keys() -> Column:
    """One key for each triple: its number and the three bytes there."""
    keys = [reduce(lambda key, p: key * 256 + _byte(p), triple, F.lit(i).cast("long"))
            for i, triple in enumerate(_triples())]
    return F.array(*keys)


def link_list(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join all members of a posting list which are connected by pairs at most ``bits`` apart.

    Each member is compared once with those not reached yet, and linked to the first of its group, so the links are
    fewer than the members.
    """
    links, left = [], prints
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for some in np.array_split(front, -(-len(front) * len(left) // 1_000_000)):
                differ = (some[:, None] ^ left[None, :]).view(np.uint64)  # bitwise_count ignores signs
                shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
                near |= ((shared >= 8 - bits) & (np.bitwise_count(differ) <= bits)).any(axis=0)
            front, left = left[near], left[~near]
            links += [(int(root), int(x)) for x in front]
    return links


def _lists(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[np.ndarray, bool]]:
    """Posting lists of sorted rows, also across batches; lists longer than ``longest`` come in parts, marked True."""
    key, held, crowded = None, np.zeros(0, np.int64), False
    for batch in batches:
        keys, prints = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
        cuts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        ends = np.append(cuts[1:], len(keys))
        wanted = ends - cuts > 1
        wanted[:1] = wanted[-1:] = True
        for a, b in zip(cuts[wanted].tolist(), ends[wanted].tolist()):
            if keys[a] != key:
                yield held, crowded
                key, held, crowded = keys[a], held[:0], False
            held = np.concatenate([held, prints[a:b]])
            if len(held) > longest:
                yield held, True
                held, crowded = held[:0], True
    yield held, crowded


def _link_postings(batches: Iterator[pa.RecordBatch], bits: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Links within each posting list; members of lists that are too long come out alone, with a null partner."""
    for held, crowded in _lists(batches, longest):
        links = [(int(x), None) for x in held] if crowded else link_list(held, bits)
        if links:
            src, dst = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])


def _common_neighbours(prints: DataFrame, bits: int) -> DataFrame:
    """Links among many close fingerprints, without comparing pairs.

    Two values at most ``bits`` apart have a value between them, within half the distance of either.  So every
    fingerprint is listed at all values near it, and those that meet at a value are linked to one of them.
    """
    near, far = bits // 2, -(-bits // 2)
    masks = [sum(1 << b for b in flips) for k in range(far + 1) for flips in combinations(range(64), k)]
    masks = np.array(masks, np.uint64).view(np.int64).tolist()
    mask = prints.sparkSession.createDataFrame([(masks,)], "masks array<long>")
    met = (prints.join(F.broadcast(mask)).select("src", F.explode("masks").alias("mask"))
           .select("src", F.col("src").bitwiseXOR(F.col("mask")).alias("at"),
                   (F.bit_count("mask") <= near).alias("near")))
    hub = met.where("near").groupBy("at").agg(F.min("src").alias("dst"))
    return met.join(hub, "at").where("src <> dst").select("src", "dst").distinct()


def _grouped(docs: DataFrame, shingle: int, bits: int, id_column: str, longest: int) -> DataFrame:
    """``(id, fingerprint, component_id, first)`` for every row of ``docs``.

    ``first`` marks the rows with the smallest id of their group and, among these, the smallest fingerprint.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be between 0 and {MOST_BITS}")
    prints = saved(fingerprints(docs, shingle, id_column))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    postings = distinct.select("fingerprint", F.explode(_posting_keys()).alias("key"))
    found = saved(postings.repartition("key").sortWithinPartitions("key", "fingerprint")
                  .mapInArrow(lambda b: _link_postings(b, bits, longest), "src long, dst long").distinct())
    links = found.where("dst is not null")
    crowded = found.where("dst is null").select("src").distinct()
    if not crowded.isEmpty():
        links = links.unionByName(_common_neighbours(crowded, bits))
    linked = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    groups = connected_components(linked, links).withColumnRenamed("node", "fingerprint")
    # Only linked fingerprints need the smallest id of their group; others keep their own.
    order = F.struct(F.col("first").isNull().alias("unnamed"), "first", "fingerprint")
    named = saved(distinct.join(groups, "fingerprint"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"), F.min(order)["fingerprint"].alias("first_print"))
    joined = named.select("fingerprint", "component").join(sent_if_small(names, F.lit(24)), "component").drop("component")
    members = distinct.join(joined.withColumn("linked", F.lit(True)), "fingerprint", "left").select(
        "fingerprint", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first")).alias("component_id"),
        F.coalesce("first_print", "fingerprint").alias("first_print"))
    first = F.col("id").eqNullSafe(F.col("component_id")) & (F.col("fingerprint") == F.col("first_print"))
    return prints.join(sent_if_small(members, F.lit(40)), "fingerprint").select("id", "fingerprint", "component_id", first.alias("first"))


def near_duplicate_groups(docs: DataFrame, shingle: int, bits: int, id_column: str = "doc_id",
                          longest: int = LONG_LIST) -> DataFrame:
    """``(id_column, fingerprint, component_id)`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``bits`` bits are linked; ``component_id`` is the smallest id that can
    be reached over links, the row's own included.  Rows without words all have fingerprint 0 and are linked like
    any others.  Rows with a null id belong to their group, but do not name it.
    """
    return _grouped(docs, shingle, bits, id_column, longest).select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, bits: int, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest id.

    Null ids come last.  An id that several rows share, or a null, does not tell which of them stay; the fingerprints of
    these rows are computed again.
    """
    rows = saved(_grouped(docs, shingle, bits, id_column, LONG_LIST).drop("component_id"))
    ids = saved(rows.groupBy("id").agg((F.count("*") > 1).alias("shared"), F.max("first").alias("first"))
                .where("id is null or shared or not first"))
    settled = sent_if_small(ids.select(F.col("id").alias(id_column)), F.lit(16))
    columns = [f"`{c}`" for c in docs.columns]
    kept = docs.where(F.col(id_column).isNotNull()).join(settled, id_column, "left_anti").select(*columns)
    unclear = ids.where("first").select("id")
    if unclear.isEmpty():
        return kept
    unclear = sent_if_small(unclear, F.lit(16))
    again = docs.join(unclear, docs[id_column].eqNullSafe(unclear["id"]), "left_semi")
    one_each = fingerprints(again, shingle, id_column, whole=True).dropDuplicates(["id", "fingerprint"])
    first = rows.where("first").select("id", "fingerprint").distinct()
    same = one_each["id"].eqNullSafe(first["id"]) & (one_each["fingerprint"] == first["fingerprint"])
    return kept.union(one_each.join(first, same, "left_semi").select("row.*"))
