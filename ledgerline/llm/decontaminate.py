"""Benchmark passages in training texts.

The word windows of all benchmark items form one Aho-Corasick automaton, and each text is scanned once.  Texts and
items are compared in a normal form (A-Z lower-cased, words of digits, letters and non-ASCII characters joined by one
space); hits are mapped back to character positions of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bytes of benchmark text in one automaton; a larger benchmark is scanned for in several passes.
AUTOMATON_BYTES = 2 << 20

#: Normal form of each byte: word bytes stay, A-Z become a-z, others become a space.
_NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "n_words long, n_hit long, hits array<struct<start:int,end:int>>, items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text, in UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


def windows(words: list[bytes], width: int) -> set[bytes]:
    """All runs of ``width`` words; of fewer words, the whole sequence; of none, nothing."""
    if not words:
        return set()
    return {b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, str], ...], width: int) -> ahocorasick.Automaton:
    """Finds every window of the items; a match gives its number of words and the ids of its items."""
    found: dict[bytes, set[str]] = {}
    for item_id, text in items:
        for window in windows(normal_words(text), width):
            found.setdefault(window, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in found.items():
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, ids))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words of the text, which of them lie in a benchmark window, and the ids of the items found."""
    words = normal_words(text)
    hit, ids, ends = np.zeros(len(words), bool), set(), None
    line = f" {b' '.join(words).decode('latin-1')} "
    for end, (n, items) in automaton.iter(line) if words and len(automaton) else ():
        if ends is None:
            ends = np.cumsum(np.frombuffer(line.encode("latin-1"), np.uint8) == 32) - 1
        hit[ends[end] - n:ends[end]] = True
        ids |= items
    return len(words), hit, ids


def _add_known(hit: np.ndarray, text: str, spans: list[dict]) -> None:
    """Mark the words inside character ranges that an earlier pass found."""
    begins = [m.start() for m in _WORD.finditer(text)] if spans else []
    for span in spans:
        hit[np.searchsorted(begins, span["start"]):np.searchsorted(begins, span["end"])] = True


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character ranges of the original text from the first to the last word of each run of hit words."""
    if not hit.any():
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2)
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges]


def _scanned(docs: DataFrame, items: tuple, width: int) -> DataFrame:
    """One pass over all texts, adding to the hits of earlier passes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items, width)
        for batch in batches:
            rows = []
            for text, known, found in zip(*(batch[c].to_pylist() for c in ("text", "hits", "items"))):
                n, hit, ids = scan(text, automaton)
                _add_known(hit, text, known)
                rows.append((n, int(hit.sum()), _spans(text, hit), sorted(ids.union(found))))
            for name, values in zip(("n_words", "n_hit", "hits", "items"), zip(*rows)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, name, pa.array(values, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def _parts(benchmark: DataFrame, item_column: str) -> Iterator[tuple[tuple[str, str], ...]]:
    """The benchmark's (id, text) pairs, in parts that are small enough for one automaton."""
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // AUTOMATON_BYTES
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        yield tuple(sorted((r["id"], r["text"]) for r in own))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int, item_column: str = "item_id") -> DataFrame:
    """``docs`` with the benchmark passages found in ``text``.

    A window is ``width`` consecutive words of one item; an item of fewer words is one window.  Added columns, which
    replace any of the same name: ``n_words``; ``n_hit``, words inside any occurrence of a window; ``hits``, their
    character ranges; ``items``, the ids (as text) of items with occurring windows.  A null text has no words, an
    item without an id or without words is not searched for, and an empty benchmark finds nothing.
    """
    found = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
        "hits": F.array().cast("array<struct<start:int,end:int>>"), "items": F.array().cast("array<string>")})
    for items in _parts(benchmark, item_column):
        found = _scanned(found, items, width)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int, item_column: str = "item_id") -> DataFrame:
    """The rows of ``docs`` whose text holds no window of the benchmark."""
    def clean(items: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(items, width)
            for batch in batches:
                keep = [not scan(text.as_py(), automaton)[2] for text in batch["text"]]
                yield batch.filter(pa.array(keep, pa.bool_()))
        return run

    for items in _parts(benchmark, item_column):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
