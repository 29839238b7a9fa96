"""Removal of passages that occur more than once in a corpus.

A window is ``width`` consecutive words of one text.  Every window gets a rolling (Rabin-Karp) hash, the hashes are
counted over the whole corpus, and the windows that occur more than once merge into maximal word intervals.

The hashes travel packed: a map task sends, for each slice of texts and each range, one row with all hashes of the slice in
that range and their places in the slice, and one row for the slice that tells which places belong to which text.  That is
about ten bytes a window, however many ranges there are, where a row for each window takes over twice as much.  A window
that repeats inside a slice is settled there, and only one copy of its hash is sent on, so the number of copies of a passage
does not decide how much one task receives.

The range comes from the first and the last word, not from the hash.  Two different windows are confused only when their
64-bit hashes and their ranges are equal; among n windows in r ranges n**2 / (r * 2**65) such pairs are expected.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import free_memory, owners, saved, sent_if_small, slices, split_words, word_hashes

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: About how many windows one task counts at a time.
WINDOWS_PER_GROUP = 2_000_000

#: Bytes that a word and the space behind it take, roughly; only used to choose the number of groups.
BYTES_PER_WORD = 6

#: Text whose windows are packed together.
PACKED_BYTES = 1 << 20

PACKED = "home long, part int, hashes binary, places binary, keys binary, sizes binary"
INTERVALS = "key long, spans array<struct<start:int,end:int>>"

_WORD_AND_SPACE = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def window_hashes(tokens: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Rolling hashes, modulo 2**64, of the windows of ``width`` tokens that begin at ``starts``."""
    powers, inverses = _powers(BASE, len(tokens)), _powers(BASE_INVERSE, len(tokens))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * powers, dtype=np.uint64)])
    mixed = (sums[starts + width] - sums[starts]) * inverses[starts]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def _pack_places(places: np.ndarray) -> bytes:
    """Ascending places as differences, split into byte planes that compress well."""
    steps = np.diff(places.astype(np.uint32), prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_places(places: bytes) -> np.ndarray:
    planes = np.frombuffer(places, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.int64)


def _ranges(tokens: np.ndarray, begins: np.ndarray, width: int, bits: int) -> np.ndarray:
    """The range of each window, from its first and last word."""
    ends = tokens[begins] * np.uint64(BASE) + tokens[begins + width - 1]
    return (ends * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - bits)).astype(np.int64)


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once, and which are the first of their value."""
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    single = new & np.concatenate([new[1:], [True]])
    again, first = np.empty(len(hashes), bool), np.empty(len(hashes), bool)
    again[order], first[order] = ~single, new
    return again, first


def _pack_windows(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    schema = _arrow(("home", pa.int64()), ("part", pa.int32()), ("hashes", pa.binary()), ("places", pa.binary()),
                    ("keys", pa.binary()), ("sizes", pa.binary()))
    for batch in batches:
        for piece in slices(batch, "text", PACKED_BYTES):
            offsets, words = split_words(piece["text"])
            begins = np.flatnonzero(np.arange(len(words)) + width <= offsets[1:][owners(offsets)])
            if not len(begins):
                continue
            tokens = word_hashes(words)
            hashes = window_hashes(tokens, begins, width)
            again, first = _repeated(hashes)
            keys = piece["key"].to_numpy().tobytes()
            # A repeated task may cut its slices elsewhere, so a slice is named after its texts.
            home = int.from_bytes(hashlib.blake2b(keys, digest_size=8).digest(), "little", signed=True)
            rows = [{"home": home, "part": home % (1 << bits), "hashes": b"", "places": _pack_places(begins[again]),
                     "keys": keys, "sizes": np.diff(offsets).astype(np.uint32).tobytes()}]
            # In each range, windows to be judged come first; of those settled here one copy follows, for the others.
            sent = np.flatnonzero(first)
            settled = again[sent]
            group = 2 * _ranges(tokens, begins[sent], width, bits) + settled
            order = np.argsort(group, kind="stable")
            sent, cuts = sent[order], np.searchsorted(group[order], np.arange((2 << bits) + 1))
            for part in np.flatnonzero(np.diff(cuts[::2])).tolist():
                start, middle, end = cuts[2 * part:2 * part + 3]
                rows.append({"home": home, "part": part, "hashes": hashes[sent[start:end]].tobytes(),
                             "places": _pack_places(begins[sent[start:middle]]), "keys": b"", "sizes": b""})
            yield pa.RecordBatch.from_pylist(rows, schema)


def _count_windows(table: pa.Table) -> pa.Table:
    """The places of all windows of one range that occur more than once; what a slice has settled passes through."""
    free_memory()
    rows = table.to_pylist()
    hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
    again = _repeated(hashes)[0] if len(hashes) else np.zeros(0, bool)
    out, at = [], 0
    for row in rows:
        places = _unpack_places(row["places"])
        hit = again[at:at + len(places)]
        at += len(row["hashes"]) // 8
        if row["keys"]:
            out.append(row)
        elif hit.any():
            out.append({**row, "places": _pack_places(places[hit])})
    return pa.Table.from_pylist(out, _arrow(*((c, table.schema.field(c).type) for c in ("home", "places", "keys", "sizes"))))


def _merge_windows(table: pa.Table, width: int) -> pa.Table:
    """Maximal word intervals covered by the repeated windows of each text of a slice."""
    rows = table.to_pylist()
    own = next(row for row in rows if row["keys"])
    keys, sizes = np.frombuffer(own["keys"], np.int64), np.frombuffer(own["sizes"], np.uint32).astype(np.int64)
    places = np.unique(np.concatenate([_unpack_places(row["places"]) for row in rows]))
    ends = np.cumsum(sizes)
    text = np.searchsorted(ends, places, side="right")
    starts = places - (ends - sizes)[text]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (starts[1:] > starts[:-1] + width)])[:len(places)]
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(places))[:len(begin)] - 1
    first = np.flatnonzero(np.diff(text[begin], prepend=-1))
    spans = pa.StructArray.from_arrays([pa.array(starts[begin].astype(np.int32)),
                                        pa.array((starts[end] + width).astype(np.int32))], ["start", "end"])
    return pa.table({"key": keys[text[begin][first]],
                     "spans": pa.ListArray.from_arrays(np.append(first, len(begin)).astype(np.int32), spans)})


def _arrow(*fields) -> pa.Schema:
    return pa.schema(list(fields))


def repeated_passages(docs: DataFrame, width: int, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``repeated``: the word intervals covered by windows that occur more than once.

    Words are runs of characters other than ASCII white space.  The intervals are half-open, ordered, apart from
    each other, and empty for a text without repeats, with fewer than ``width`` words, or null.  A row that
    occurs twice repeats itself, so all its windows count.  An existing column ``repeated`` is replaced.
    """
    keyed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "repeated"]).alias("row"),
                        F.xxhash64(id_column, "text").alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(size / BYTES_PER_WORD / WINDOWS_PER_GROUP).bit_length())
    packed = keyed.select("key", "row.text").mapInArrow(lambda b: _pack_windows(b, width, bits), PACKED)
    counted = packed.groupBy("part").applyInArrow(
        _count_windows, "home long, places binary, keys binary, sizes binary")
    merged = counted.groupBy("home").applyInArrow(lambda t: _merge_windows(t, width), INTERVALS)
    # A text is in one slice, unless a repeated task cut its slices elsewhere: then the intervals join here.
    spans = saved(merged.groupBy("key").agg(F.flatten(F.collect_set("spans")).alias("spans")))
    spans = sent_if_small(spans, F.lit(40) + 8 * F.size("spans"))
    return (keyed.join(spans, "key", "left")
            .select("row.*", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))
                    .alias("repeated")))


def kept_words(text: str | None, spans: list) -> list[str]:
    """The words of ``text``, each with the white space behind it, outside the given word intervals."""
    words = _WORD_AND_SPACE.findall(text or "")
    for span in spans:
        words[span["start"]:span["end"]] = [""] * (span["end"] - span["start"])
    return [w for w in words if w]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text"):
            spans = piece["repeated"]
            hit = np.flatnonzero(pc.greater(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
            if len(hit):
                texts = piece["text"].to_pylist()
                for i in hit.tolist():
                    texts[i] = "".join(kept_words(texts[i], spans[i].as_py())).rstrip()
                piece = piece.set_column(piece.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield piece


def remove_repeated(docs: DataFrame, width: int, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``; other text and its layout stay as they are."""
    found = repeated_passages(docs, width, id_column)
    return found.mapInArrow(_cut, found.schema).select(*[f"`{c}`" for c in docs.columns if c != "repeated"])
