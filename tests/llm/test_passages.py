"""Repeated passages against a direct count of all word windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import passages
from ledgerline.llm.passages import remove_repeated, repeated_passages
from ledgerline.llm.queries import repeated_passage_digests


def brute(texts, width):
    """Which words of each text lie in a window that starts at two places."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    gone = []
    for w in words:
        hit = np.zeros(len(w), bool)
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i:i + width])] > 1:
                hit[i:i + width] = True
        gone.append(hit.tolist())
    return words, gone


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    word = lambda: rng.choice(["a", "bé", "c,", "dd", "e f", "日本"])
    shared = " ".join(word() for _ in range(12))
    rows = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(60)]
    rows += [f"{' '.join(word() for _ in range(5))}\n {shared}\t{word()}" for _ in range(20)]
    return rows + [rows[3], rows[3], None, "", "  \n", "x " * 5000, "one two three", "one two three"]


@pytest.mark.parametrize("width", [1, 3, 7, 35])
def test_equals_direct_count(spark, texts, width):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, key string, repeated int").repartition(5)
    found = {r["doc_id"]: r for r in repeated_passages(docs, width).collect()}
    assert set(found[0].asDict()) == {"doc_id", "text", "key", "repeated"}
    words, gone = brute(texts, width)
    for i, hit in enumerate(gone):
        mask = np.zeros(len(hit), bool)
        spans = [tuple(s) for s in found[i]["repeated"]]
        for a, b in spans:
            mask[a:b] = True
        assert mask.tolist() == hit, texts[i]
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_slices_do_not_matter(spark, texts, monkeypatch):
    """Hashes of one passage that sit in different slices and tasks still meet."""
    batches = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(batches, "doc_id long, text string").repartition(40)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = {r["doc_id"]: sum(b - a for a, b in r["repeated"]) for r in repeated_passages(docs, 3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {i: sum(hit) for i, hit in enumerate(brute(texts, 3)[1])}


def test_removal_keeps_layout_and_columns(spark):
    line = "this line is in every text"
    docs = spark.createDataFrame([(1, f"first  text\n{line}\nend\tone", "a"), (2, f"{line} second", "b"), (3, None, None)],
                                 "doc_id long, text string, source string")
    cut = remove_repeated(docs, 6).orderBy("doc_id").collect()
    assert [tuple(r) for r in cut] == [(1, "first  text\nend\tone", "a"), (2, "second", "b"), (3, None, None)]


def test_repeated_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "q r s")], "doc_id long, text string")
    assert [len(r["repeated"]) for r in repeated_passages(rows, 2).orderBy("text").collect()] == [1, 1, 0]
    assert repeated_passages(rows.limit(0), 2).count() == 0


def test_digests_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    words, gone = brute([d["text"] for d in docs], 35)
    want = {d["doc_id"]: (len(w), sum(hit), hashlib.sha256(b" ".join(x for x, h in zip(w, hit) if not h)).hexdigest())
            for d, w, hit in zip(docs, words, gone)}
    assert {r[0]: tuple(r)[1:] for r in repeated_passage_digests(spark, small_dir).collect()} == want


def test_window_hashes_depend_on_order():
    tokens = np.array([3, 5, 3, 5, 5], np.uint64)
    a, b, c, d = passages.window_hashes(tokens, np.arange(4), 2)
    assert a == c and len({a, b, d}) == 3


def test_bytes_a_window_do_not_grow_with_the_ranges():
    """Made-up texts without repeats, packed for a small and for a large corpus."""
    rng = random.Random(6)
    texts = [" ".join(str(rng.random()) for _ in range(300)) for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"key": list(range(300)), "text": texts})
    sizes = [sum(b.nbytes for b in passages._pack_windows([batch], 35, bits)) for bits in (4, 9)]
    assert sizes[1] < 1.15 * sizes[0]
