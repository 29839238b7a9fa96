"""Text shared with earlier documents, against a direct search for every string."""

import hashlib
import random

import numpy as np
import pytest

from ledgerline.llm import shared_spans as module
from ledgerline.llm.queries import shared_text_digests
from ledgerline.llm.shared_spans import COVERS, shared_spans


def brute(texts: dict, width: int) -> dict:
    """Per id the spans covered by strings that start in a text with a smaller id."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        strings = [content[i:i + width] for i in range(len(content) - width + 1)]
        gone = np.zeros(len(content) + 1, np.int8)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i:i + width] = 1
        seen.update(strings)
        edges = np.flatnonzero(np.diff(gone, prepend=0))
        out[doc_id] = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    return out


def test_covers():
    for modulus, cover in COVERS.items():
        for a in range(modulus):
            for b in range(modulus):
                assert any((a + d) % modulus in cover and (b + d) % modulus in cover for d in range(modulus))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    some = lambda n: "".join(rng.choice("abcdefg é日") for _ in range(n))
    passages = [some(rng.randint(20, 90)) for _ in range(12)]
    out = [some(rng.randint(0, 40)) + "".join(rng.choice(passages) + some(rng.randint(0, 9)) for _ in range(rng.randint(0, 4)))
           for _ in range(120)]
    out += [out[5]] * 20 + [out[6] + "!"] * 20 + ["x" * 30_000, "y" + "x" * 100, None, "", " ", "a" * 49, "a" * 50, "a" * 51]
    rng.shuffle(out)
    return dict(enumerate(out))


@pytest.mark.parametrize("width, run_bytes", [(50, 4 << 20), (50, 500), (24, 500), (31, 3000), (80, 1)])
def test_equals_direct_search(spark, monkeypatch, texts, width, run_bytes):
    monkeypatch.setattr(module, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(module, "BLOCK_BYTES", run_bytes)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()],
                                 "doc_id long, text string, key string, shared int").repartition(5)
    found = {r["doc_id"]: r for r in shared_spans(docs, width).collect()}
    assert set(found[0].asDict()) == {"doc_id", "text", "key", "shared"}
    assert {i: [tuple(s) for s in r["shared"]] for i, r in found.items()} == brute(texts, width)


def test_repeated_ids_and_rows(spark):
    text = "The same words, again and again, in more than fifty bytes."
    rows = [(1, text), (1, text), (1, text + " And more of it."), (None, text), (None, "short"), (None, None)]
    found = shared_spans(spark.createDataFrame(rows, "doc_id int, text string"), 50).collect()
    assert len(found) == len(rows)
    spans = {(r["doc_id"], r["text"]): [tuple(s) for s in r["shared"]] for r in found}
    assert spans[None, text] == [(0, len(text))]
    assert spans[None, "short"] == spans[None, None] == []
    # Of two texts under one id, the second in their order gives way to the first.
    assert sorted([spans[1, text], spans[1, text + " And more of it."]]) == [[], [(0, len(text))]]


def test_no_documents(spark):
    assert shared_spans(spark.createDataFrame([], "doc_id long, text string"), 50).count() == 0
    with pytest.raises(ValueError):
        shared_spans(spark.createDataFrame([], "doc_id long, text string"), 23)


def test_digests_of_whole_table(spark, small_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    expected = set()
    for doc_id, spans in brute(docs, 50).items():
        content = (docs[doc_id] or "").encode()
        cuts = [0, *(edge for span in spans for edge in span), len(content)]
        kept = b"".join(content[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
        expected.add((doc_id, len(content), len(content) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
    assert set(map(tuple, shared_text_digests(spark, small_dir).collect())) == expected
