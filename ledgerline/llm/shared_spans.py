"""Bytes of a document that an earlier document already holds, found by sorting suffixes.

A string of ``width`` bytes counts when it also starts in a document with a smaller id.  Only the first ``width`` bytes of
a suffix matter, so suffixes are ordered by names of fixed length: a character is eight bytes long, the name of a triple of
characters stands for 24 bytes, and the name of a triple of names for up to 72.

1. Suffixes are sampled at a difference cover: whatever the places of two equal strings, both have a sampled suffix at the
   same distance from their beginning.  The sampled triples are named and sorted over the whole corpus.  A string whose
   sampled triples all occur once occurs once itself, so most text is done with here.
2. What is left goes, in the order of the documents, into numbered blocks.  All its suffixes are named by recursion
   and sorted by name and block.  A suffix whose neighbour in that order has the same name and an earlier document is
   repeated, and repeated suffixes merge into maximal spans.

Names are 64-bit fingerprints, not ranks: they need no round of sorting of their own, and equal strings still meet.  Of two
different strings in the second step, names and the ranges they are sorted in must both be equal to be confused; that is
over 68 bits.  Names travel packed, one row for each run of texts and range of names.  Names that repeat inside a
run are sent once, and documents with equal texts are settled beforehand, so copies do not decide how much one task gets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import free_memory, free_shuffles, saved, sent_if_small, slices
from ledgerline.session import run_dir

#: Bytes of a character and of a triple of characters.
CHARACTER = 8
TRIPLE = 3 * CHARACTER

#: Difference covers: for any two places there is a distance below the key at which both lie in the cover, modulo the key.
COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14)}

#: Text that a task samples, or takes into a block, at a time.
RUN_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20

#: About how many names one task sorts at a time.
NAMES_PER_GROUP = 3_000_000

MULTIPLIERS = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))

SPAN = "struct<start:long,end:long>"
SAMPLED = "run long, part int, names binary, places binary, keys binary, sizes binary"
BLOCKS = "block long, keys binary, texts binary, starts binary, sizes binary, content binary"


def _triples(names: np.ndarray, first: np.ndarray, step: int, last: int) -> np.ndarray:
    """Names of the triples at ``first``, ``first + step`` and ``first + last``."""
    out = names[first] * MULTIPLIERS[0]
    for distance, multiplier in ((step, MULTIPLIERS[1]), (last, MULTIPLIERS[2])):
        out ^= out >> np.uint64(29)
        out += names[first + distance]
        out *= multiplier
    out ^= out >> np.uint64(32)
    return out


def _characters(content: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number; past the end there are zeros."""
    padded = content + bytes(2 * CHARACTER)
    out = np.empty(len(content) // CHARACTER * CHARACTER + CHARACTER, np.uint64)
    for shift in range(CHARACTER):
        out[shift::CHARACTER] = np.frombuffer(padded, np.uint64, len(out) // CHARACTER, shift)
    return out


def _suffix_names(content: bytes, suffixes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the first ``width`` bytes of each suffix, and second, independent ones."""
    names, length = _characters(content), CHARACTER
    while 3 * length < width:
        first = np.arange(max(0, len(content) - 3 * length + 1))
        names, length = _triples(names, first, length, 2 * length), 3 * length
    last = width - length
    second = names[suffixes] * MULTIPLIERS[1] + names[suffixes + last] * MULTIPLIERS[2]
    return _triples(names, suffixes, last // 2, last), second * MULTIPLIERS[0]


def _group_bits(names: float) -> int:
    """The number of ranges, as a power of two, for so many names in all."""
    return max(4, int(names / NAMES_PER_GROUP).bit_length())


def _range_of(names: np.ndarray, bits: int) -> np.ndarray:
    return (names >> np.uint64(64 - bits)).astype(np.int32)


def _packed(places: np.ndarray) -> bytes:
    """Ascending places as differences, split into byte planes that compress well."""
    steps = np.diff(places.astype(np.uint32), prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(places: bytes) -> np.ndarray:
    planes = np.frombuffer(places, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.int64)


def _first_of_equals(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the place of its first occurrence, and which values occur once."""
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[True], values[order][1:] != values[order][:-1]])[:len(values)]
    group = np.cumsum(new) - 1
    first, single = np.empty(len(values), np.int64), np.empty(len(values), bool)
    first[order] = order[new][group]
    single[order] = (np.bincount(group) == 1)[group]
    return first, single


def _by_range(ranges: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each range that occurs, with its places in their order."""
    order = np.argsort(ranges, kind="stable")
    cuts = np.searchsorted(ranges[order], np.arange((1 << bits) + 1))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        yield part, order[cuts[part]:cuts[part + 1]]


def _sampled(sizes: np.ndarray, modulus: int) -> np.ndarray:
    """Places of all sampled suffixes in consecutive texts of these sizes; each has a whole triple before its text ends."""
    cover = np.array(COVERS[modulus])
    room = np.maximum(sizes - TRIPLE + 1, 0)
    counts = room // modulus * len(cover) + np.searchsorted(cover, room % modulus)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return (np.cumsum(sizes) - sizes)[text] + nth // len(cover) * modulus + cover[nth % len(cover)]


def _sort_samples(batches: Iterator[pa.RecordBatch], modulus: int, bits: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("run", pa.int64()), ("part", pa.int32()), *((c, pa.binary()) for c in (
        "names", "places", "keys", "sizes"))])
    for batch in batches:
        for piece in slices(batch, "text", RUN_BYTES):
            texts = piece["text"].cast(pa.binary()).to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            places = _sampled(sizes, modulus)
            names = _triples(_characters(b"".join(texts)), places, CHARACTER, 2 * CHARACTER)
            first, single = _first_of_equals(names)
            keys = piece["key"].to_numpy().tobytes()
            # A repeated task may cut its texts elsewhere, so a run is named after its texts.
            run = int.from_bytes(hashlib.blake2b(keys, digest_size=8).digest(), "little", signed=True)
            rows = [{"run": run, "part": run % (1 << bits), "names": b"", "places": _packed(places[~single]), "keys": keys,
                     "sizes": sizes.astype(np.uint32).tobytes()}]
            sent = np.flatnonzero(first == np.arange(len(first)))
            for part, own in _by_range(_range_of(names[sent], bits), bits):
                own = sent[own]
                rows.append({"run": run, "part": part, "names": names[own].astype(np.uint32).tobytes(),
                             "places": _packed(places[own]), "keys": b"", "sizes": b""})
            yield pa.RecordBatch.from_pylist(rows, schema)


def _repeated_samples(table: pa.Table) -> pa.Table:
    """Sampled suffixes of one range of names whose triple occurs again; what a run knows of itself passes through."""
    free_memory()
    rows = table.to_pylist()
    single = _first_of_equals(np.concatenate([np.frombuffer(r["names"], np.uint32) for r in rows]))[1]
    out, at = [], 0
    for row in rows:
        n = len(row["names"]) // 4
        if row["keys"]:
            out.append(row)
        elif not single[at:at + n].all():
            out.append({**row, "places": _packed(_unpacked(row["places"])[~single[at:at + n]])})
        at += n
    return pa.Table.from_pylist(out, pa.schema([table.schema.field(c) for c in ("run", "places", "keys", "sizes")]))


def _spans_by_key(keys: np.ndarray, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict:
    """Columns with one row for each text that has spans; ``owner`` ascends."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    spans = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"])
    return {"key": keys[owner[first]], "spans": pa.ListArray.from_arrays(np.append(first, len(owner)).astype(np.int32), spans)}


def _merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unions of intervals that touch, for intervals in order of owner, start and end."""
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])])[:len(owner)]
    begin = np.flatnonzero(new)
    return owner[begin], start[begin], end[np.append(begin[1:], len(owner))[:len(begin)] - 1]


def _possible_spans(table: pa.Table, modulus: int, width: int) -> pa.Table:
    """Where the texts of a run can hold repeated strings: around sampled suffixes that are repeated."""
    rows = table.to_pylist()
    own = next(row for row in rows if row["keys"])
    keys, sizes = np.frombuffer(own["keys"], np.int64), np.frombuffer(own["sizes"], np.uint32).astype(np.int64)
    places = np.unique(np.concatenate([_unpacked(row["places"]) for row in rows]))
    ends = np.cumsum(sizes)
    owner = np.searchsorted(ends, places, side="right")
    begin = (ends - sizes)[owner]
    owner, start, end = _merged(owner, np.maximum(places - begin - modulus + 1, 0),
                                np.minimum(places - begin + width, sizes[owner]))
    long = end - start >= width
    return pa.table(_spans_by_key(keys, owner[long], start[long], end[long]))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text", BLOCK_BYTES):
            texts = piece["text"].cast(pa.binary()).to_pylist()
            content = [b"".join(text[s["start"]:s["end"]] for s in spans)
                       for text, spans in zip(texts, piece["spans"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"place": piece["place"], "key": piece["key"], "spans": piece["spans"],
                                              "text": pa.array(content, pa.binary())})


def _fill_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive texts in numbered blocks; rows that repeat a text of the same document are left out."""
    block = pyspark.TaskContext.get().partitionId() << 32
    last = None
    for batch in batches:
        for piece in slices(batch, "text", BLOCK_BYTES):
            keys, texts, starts, sizes, content = [], [], [], [], []
            for key, spans, text in zip(*(piece[c].to_pylist() for c in ("key", "spans", "text"))):
                if key != last:
                    texts += [len(keys)] * len(spans)
                    keys.append(key)
                    starts += [s["start"] for s in spans]
                    sizes += [s["end"] - s["start"] for s in spans]
                    content.append(text)
                last = key
            yield pa.RecordBatch.from_pydict({"block": [block], **{
                name: pa.array([np.array(values, np.int64).tobytes()], pa.binary())
                for name, values in (("keys", keys), ("texts", texts), ("starts", starts), ("sizes", sizes))},
                "content": pa.array([b"".join(content)], pa.binary())})
            block += 1


class _Block:
    """All suffixes of one block that are long enough, with those that an earlier document of the block holds."""

    def __init__(self, row: dict, width: int, bits: int):
        self.keys, texts, starts, sizes = (np.frombuffer(row[c], np.int64) for c in ("keys", "texts", "starts", "sizes"))
        counts = np.maximum(sizes - width + 1, 0)
        piece = np.repeat(np.arange(len(sizes)), counts)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.text, self.start = texts[piece], starts[piece] + within
        self.names, second = _suffix_names(row["content"], (np.cumsum(sizes) - sizes)[piece] + within, width)
        self.first, _ = _first_of_equals(self.names)
        self.repeated = self.text > self.text[self.first]
        self.sent = np.flatnonzero(self.first == np.arange(len(self.first)))
        self.parts = _by_range(_range_of(second[self.sent], bits), bits)


def _sort_suffixes(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = _Block(row, width, bits)
            rows = [(part, block.names[block.sent[own]].tobytes()) for part, own in block.parts]
            if rows:
                parts, names = zip(*rows)
                yield pa.RecordBatch.from_pydict({"block": [row["block"]] * len(rows), "part": pa.array(parts, pa.int32()),
                                                  "names": pa.array(names, pa.binary())})
        free_memory()


def _held_before(table: pa.Table) -> pa.Table:
    """For each block and range, which of its names an earlier block has too, as bits."""
    free_memory()
    rows = sorted(table.to_pylist(), key=lambda row: row["block"])
    first, _ = _first_of_equals(np.concatenate([np.frombuffer(row["names"], np.uint64) for row in rows]))
    ends = np.cumsum([len(row["names"]) // 8 for row in rows])
    held = np.split(first < np.arange(len(first)), ends[:-1])
    return pa.table({"block": [row["block"] for row in rows], "part": pa.array([row["part"] for row in rows], pa.int32()),
                     "held": pa.array([np.packbits(h).tobytes() for h in held], pa.binary())})


def _repeated_spans(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = _Block(row, width, bits)
            held = {r["part"]: np.frombuffer(r["held"], np.uint8) for r in row["replies"] or []}
            before = np.zeros(len(block.names), bool)
            for part, own in block.parts:
                before[block.sent[own]] = np.unpackbits(held[part], count=len(own)).astype(bool)
            at = np.flatnonzero(block.repeated | before[block.first])
            if len(at):
                yield pa.RecordBatch.from_pydict(_spans_by_key(block.keys, *_merged(
                    block.text[at], block.start[at], block.start[at] + width)))
        free_memory()


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    return docs.join(sent_if_small(spans, F.lit(40) + 16 * F.size("spans")), "key", how)


def _around_samples(texts: DataFrame, total: int, width: int) -> DataFrame:
    """First step: the spans of each text (``key, text``) that can hold repeated strings."""
    modulus = max(m for m in COVERS if m <= width - TRIPLE + 1)
    bits = _group_bits(total * len(COVERS[modulus]) / modulus)
    repeated = (texts.mapInArrow(lambda b: _sort_samples(b, modulus, bits), SAMPLED)
                .groupBy("part").applyInArrow(_repeated_samples, "run long, places binary, keys binary, sizes binary"))
    return saved(repeated.groupBy("run").applyInArrow(
        lambda t: _possible_spans(t, modulus, width), f"key long, spans array<{SPAN}>").dropDuplicates(["key"]))


def _in_blocks(texts: DataFrame) -> DataFrame:
    """The given spans of each text (``place, key, text, spans``), cut out and put into numbered blocks by place."""
    spark, folder = texts.sparkSession, run_dir(texts.sparkSession, "shared-spans")
    (texts.mapInArrow(_cut_out, f"place long, key long, spans array<{SPAN}>, text binary")
     .write.parquet(f"{folder}/left"))
    (spark.read.parquet(f"{folder}/left").repartitionByRange("place", "key").sortWithinPartitions("place", "key")
     .mapInArrow(_fill_blocks, BLOCKS).write.parquet(f"{folder}/blocks"))
    return spark.read.parquet(f"{folder}/blocks")


def _repeated_in(blocks: DataFrame, width: int) -> DataFrame:
    """Second step: the spans of each text whose strings an earlier text of the blocks holds."""
    bits = _group_bits(blocks.agg(F.sum(F.octet_length("content"))).first()[0] or 0)
    replies = saved(blocks.mapInArrow(lambda b: _sort_suffixes(b, width, bits), "block long, part int, names binary")
                    .groupBy("part").applyInArrow(_held_before, "block long, part int, held binary")
                    .groupBy("block").agg(F.collect_list(F.struct("part", "held")).alias("replies")))
    return (blocks.join(sent_if_small(replies, F.size("replies") * 40), "block", "left")
            .mapInArrow(lambda b: _repeated_spans(b, width, bits), f"key long, spans array<{SPAN}>"))


def shared_spans(docs: DataFrame, width: int, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``shared``: the byte spans of ``text`` covered by strings of ``width`` bytes that also start in
    a document with a smaller id.

    Texts are taken as UTF-8; spans are half-open, ordered and apart from each other, and need not respect characters.
    Strings are judged on the texts as given.  An empty or null text has no spans.  Documents without an id come last;
    rows with equal ids are taken in a fixed order of their texts, and equal rows as one document.  An existing column
    ``shared`` is replaced.  ``width`` is at least 24.
    """
    if width < TRIPLE:
        raise ValueError(f"strings must have at least {TRIPLE} bytes")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "shared"]).alias("row"),
                       F.xxhash64(id_column, "text").alias("key"))
    place = F.coalesce(F.col(f"row.`{id_column}`"), F.lit((1 << 63) - 1)).alias("place")
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("size")

    # Documents whose whole text an earlier document has.
    texts = saved(rows.select("key", place, size, F.md5("row.text").alias("text")).where(F.col("size") >= width))
    firsts = texts.groupBy("text").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    copies = saved(texts.join(sent_if_small(firsts, F.lit(80)), "text").where(F.col("place") > F.col("first"))
                   .select("key", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
                           .alias("spans")).distinct())
    total = texts.agg(F.sum("size")).first()[0] or 0

    others = _with_spans(rows.where(size >= width), copies, "left_anti").select("key", "row.text")
    possible = _around_samples(others, total, width)
    free_shuffles(docs.sparkSession)
    blocks = _in_blocks(_with_spans(rows, possible, "inner").select(place, "key", "row.text", "spans"))
    found = saved(_repeated_in(blocks, width).unionByName(copies))
    free_shuffles(docs.sparkSession)
    return _with_spans(rows, found, "left").select(
        "row.*", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("shared"))
