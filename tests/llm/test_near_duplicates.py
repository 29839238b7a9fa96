"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from ledgerline.llm.near_duplicates import (_common_neighbours, _triples, drop_near_duplicates, link_list,
                                            near_duplicate_groups)


def simhash(text, shingle):
    raw = (text or "").encode()
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in raw).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
              for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """Smallest index that each value reaches over pairs at most ``bits`` apart."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= bits and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [[f"w{rng.randint(0, 400)}" for _ in range(rng.randint(1, 300))] for _ in range(25)]
    rows = [" ".join(b) for b in base]
    for b in base * 2:
        near = list(b)
        near[rng.randrange(len(b))] = "Changed"
        rows.append("  ".join(near).upper() if rng.random() < 0.3 else " ".join(near))
    return rows + ["", None, " \n", "one", "ONE", "é É"]


@pytest.mark.parametrize("bits,longest", [(4, 20_000), (3, 20_000), (0, 20_000), (4, 1), (3, 1)])
def test_groups_equal_all_pairs(spark, texts, bits, longest):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    found = {r["doc_id"]: r for r in near_duplicate_groups(docs, 4, bits, longest=longest).collect()}
    prints = [simhash(t, 4) for t in texts]
    assert [found[i]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == components(prints, bits)


def test_index_misses_no_close_pair():
    """Any four positions that two fingerprints share contain a triple of the index."""
    from itertools import combinations
    triples = [set(t) for t in _triples()]
    assert len(triples) == 20 and all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


@pytest.mark.parametrize("bits", [1, 2, 3, 4])
def test_links_of_crowded_values(spark, bits):
    """Linking through common neighbours and linking by pairs give the same groups."""
    rng = random.Random(bits)
    start = rng.getrandbits(64)
    unsigned = sorted({start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(60)})
    values = np.array(unsigned, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in values], "src long")
    def labels(links):
        parent = {v: v for v in values}
        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v
        for a, b in links:
            parent[max(root(a), root(b), key=values.index)] = min(root(a), root(b), key=values.index)
        return [root(v) for v in values]
    want = [values[i] for i in components(unsigned, bits)]
    assert labels([tuple(r) for r in _common_neighbours(frame, bits).collect()]) == want
    assert labels(link_list(np.array(values, np.int64), bits)) == want


def test_links_across_the_top_bit():
    for other in range(63):
        pair = np.array([5, 5 ^ (1 << 63 | 1 << other)], np.uint64).view(np.int64)
        assert link_list(pair, 2) == [tuple(pair.tolist())]
        assert link_list(pair, 1) == []


def test_one_document_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, "alone", 7)],
                                 "doc_id long, text string, fingerprint int")
    kept = drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    want = {i for i, c in enumerate(components([simhash(t, 4) for t in texts], 4)) if i == c}
    assert {r["doc_id"] for r in kept.collect()} == want | {None}


def test_rows_that_share_an_id_or_have_none(spark):
    """One row of each group stays, and no text is lost with a copy that has the same id."""
    rows = [(1, "a b c"), (1, "a b c"), (2, "A b c"), (2, "only here"), (3, "d e f"), (3, "g h i"), (4, "g h i"),
            (None, "a b c"), (None, "no id"), (None, "no id"), (None, "no id either"), (5, "last")]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, id int")
    kept = drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [
        ("a b c", 1), ("d e f", 3), ("g h i", 3), ("last", 5), ("no id", None), ("no id either", None),
        ("only here", 2)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs, 4, 4).count() == 0
