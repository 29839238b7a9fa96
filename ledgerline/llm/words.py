"""Words of whole text columns, as Arrow and numpy arrays, and small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

#: Text worked on at a time inside a task; its words, hashes and their bits take many times its size.  A longer text is
#: still taken whole, on its own.
SLICE_BYTES = 1 << 20

#: Largest measured size of a table that is sent to every executor; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20

_C_LIBRARY = ctypes.CDLL(None)


def free_memory() -> None:
    """Give freed memory back to the system: Python workers live on, and share the memory of their executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(_C_LIBRARY, "malloc_trim", None):  # not every C library has it
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts add up to about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    free_memory()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Runs of characters other than ASCII white space: all words in order, and where each text's words begin.

    Text ``i`` holds ``words[offsets[i]:offsets[i + 1]]``.  A null text has no words.
    """
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = pieces.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    kept = np.concatenate([[0], np.cumsum(full)])
    lengths = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
    return kept[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)], flat.filter(pa.array(full))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    table = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    return table[coded.indices.to_numpy()]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element of a flattened list, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that no lost executor undoes it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of steps whose result is saved and whose data sets nobody refers to any more.

    Spark does so when it collects garbage, which by itself it may not do before the next step has filled the disks.
    """
    gc.collect()
    for _ in range(3):  # what the first pass frees may hold on to something itself
        spark._jvm.System.gc()
        time.sleep(0.3)


def sent_if_small(df: DataFrame, row_bytes) -> DataFrame:
    """``df`` marked for broadcast when the sum of ``row_bytes`` over its rows is below :data:`BROADCAST_BYTES`."""
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
