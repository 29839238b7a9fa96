"""Quality and toxicity models: accuracy on held-out labels, and odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import queries, toxicity
from ledgerline.llm.quality import fit_quality, score_quality, statistics
from tests.conftest import data_root

ODD = [(1, None, 5.0), (2, "", 5.0), (3, " \n\t", 5.0), (4, "a " * 50_000, 5.0), (4, "one", None), (None, "é日本", 1.0)]


def held_out(spark, found, label):
    labels = spark.read.parquet(f"{data_root()}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select(label, "predicted", "score").collect()
    return [(r[0], r[1]) for r in rows]


def test_quality_of_held_out_documents(spark):
    found = queries.document_quality(spark, f"{data_root()}/sf0.1")
    pairs = held_out(spark, found, "quality")
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.98
    assert sum(b for a, b in pairs if a) / sum(a for a, _ in pairs) > 0.98  # good texts stay


def test_toxicity_of_held_out_documents(spark):
    found = queries.document_toxicity(spark, f"{data_root()}/sf0.1")
    pairs = held_out(spark, found, "toxic")
    assert sum(b for a, b in pairs if a) / sum(a for a, _ in pairs) > 0.7
    assert sum(b for a, b in pairs if not a) / sum(not a for a, _ in pairs) < 0.03


def test_misspellings_share_vectors():
    """Made-up insults: forms that training never saw stand out from harmless words."""
    plain = ["the tree near water is green and old", "we read books by the river today", "rain falls on the quiet town"]
    bad = [f"{t} you blockhead" for t in plain] + [f"{t} what a nitwit" for t in plain]
    texts = pa.array((plain * 2 + bad) * 20)
    model = toxicity.train_toxicity(texts, np.array(([0] * 6 + [1] * 6) * 20))
    harmless, *misspelt = model.scores(pa.array(["green water in the old town", "such a blokhead", "nitwits read books"]))
    assert harmless < 0.01 and min(misspelt) > 10 * harmless


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (2, 1), (4, 1), (9, 1), (3, None)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "score"] and scored.count() == len(ODD)
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    none = labels.limit(0)
    assert {r["score"] for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    toxic = toxicity.fit_toxicity(docs, labels.withColumnRenamed("quality", "toxic"))
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, toxic).collect())
    unlabelled = toxicity.fit_toxicity(docs, none.withColumnRenamed("quality", "toxic"))
    assert all(r["score"] < 0.5 for r in toxicity.score_toxicity(docs, unlabelled).collect())
    assert score_quality(docs.limit(0), fit_quality(docs, labels)).count() == 0


def test_statistics_describe_each_text_alone():
    texts = ["Good text, here.\n", None, "", "AA!! BB!! BB!!"]
    together = statistics(pa.array(texts))
    for text, row in zip(texts, together):
        assert statistics(pa.array([text], pa.string()))[0] == pytest.approx(row)
    assert not together[1].any() and not together[2].any()
