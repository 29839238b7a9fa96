"""Benchmark passages against a direct search for all windows."""

import random
import re

import pytest

from ledgerline.llm import decontaminate
from ledgerline.llm.decontaminate import benchmark_hits, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, width):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(width, len(item))
        for i in range(len(item) - n + 1) if n else ():
            for j in range(len(own) - n + 1):
                if own[j:j + n] == item[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("limit", [1 << 20, 60])
def test_equals_direct_search(spark, limit, monkeypatch):
    """Also when the benchmark is too large for one automaton."""
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", limit)
    rng = random.Random(2)
    line = lambda n: "".join(rng.choice(["a", "B", "é", "7", "İ", "x-y", "don't"]) + rng.choice([" ", ", ", "\n", "  "])
                             for _ in range(n))
    items = [(i, line(rng.randint(1, 9))) for i in range(12)] + [(12, "!?"), (13, ""), (14, None), (None, "a b"), (3, "a a")]
    texts = [line(rng.randint(0, 40)) for _ in range(40)] + [None, "", "...", "a", "z" * 100_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"), 4)
    known = [i for i in items if i[0] is not None]
    for r in found.collect():
        assert (r["n_words"], r["n_hit"], r["items"]) == brute(r["text"], known, 4)
        assert sum(len(words(r["text"][a:b])) for a, b in r["hits"]) == r["n_hit"]


def test_hits_point_into_the_original(spark):
    docs = spark.createDataFrame([("Ünï — See: THE  quick,\nBROWN fox!",), ("the quick brown",)], "text string")
    items = spark.createDataFrame([("q1", "The quick brown fox")], "item_id string, text string")
    rows = benchmark_hits(docs, items, 4).collect()
    assert [rows[0]["text"][a:b] for a, b in rows[0]["hits"]] == ["THE  quick,\nBROWN fox"]
    assert drop_contaminated(docs, items, 4).collect() == [rows[1][:1]]
    assert drop_contaminated(docs, items.limit(0), 4).count() == 2
    assert benchmark_hits(docs.limit(0), items, 4).count() == 0
