"""Main text, nearest neighbours, subword ids and the pipeline."""

import os
import random
import time
import tracemalloc
from array import array

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

import corpus_pipeline
from ledgerline.llm import vector_search
from ledgerline.llm.labelled_pages import labelled_pages
from ledgerline.llm.main_text import default_model, extract_main_text, leaf_blocks
from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.subwords import Vocabulary, Words, decode_texts, encode_texts


def test_main_text_of_held_out_pages():
    model, right, total = default_model(), 0, 0
    for page in labelled_pages(150, seed=77):
        blocks = list(leaf_blocks(page))
        kept = model.main_text(page).split("\n")
        right += sum((b.text in kept) == b.main for b in blocks if "tag=head" not in b.path)
        total += sum("tag=head" not in b.path for b in blocks)
    assert right / total > 0.97


def test_malformed_pages():
    """Made-up pages: open quotes and unfinished tags leave no markup, and any page takes time in proportion to its size."""
    texts = {'<p class="x>Broken': ["Broken"], '<p class="x>One <b>two</b></p>': ["One two"], "a < b </ x> c": ["a < b c"],
             "<p>Text</p><p unfinished": ["Text"], "</div></p>Text": ["Text"], "<!-- open <p>": []}
    for page, blocks in texts.items():
        assert [b.text for b in leaf_blocks(page)] == blocks
    for part in ("<a ", "</x>", "<div>", '<a ">" ', '<p class="x', "<!--"):
        start = time.process_time()
        list(leaf_blocks(part * (1_000_000 // len(part))))
        assert time.process_time() - start < 15, part



def test_article_of_a_page(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>First   line<br>goes&nbsp;on.<p>Second "one" &lt;3.</p>
      <script>if (a<b) "</p>"</script></article><section class="comments"><p>I liked it a lot, thanks.</p></section>
      <footer>&copy; me</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<<< >"), (5, "<p cla"), (6, "<p>" * 3000)]
    found = {r["id"]: r["text"] for r in
             extract_main_text(spark.createDataFrame(rows, "id int, html string")).collect()}
    assert found[1] == 'A & B\nFirst line goes on.\nSecond "one" <3.'
    assert found[2] == found[3] == found[5] == found[6] == ""


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 24))
    vectors[100:2200] = vectors[100]  # many copies of one vector
    bad = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [float("nan")] * 24), (9005, [None] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + bad
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    good = total = 0
    for q in range(0, 6000, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        want = np.lexsort((np.arange(6000), -scores))[:5].tolist()
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in own)
        good, total = good + len(set(want) & {r[1] for r in own}), total + 5
    assert good / total >= 0.95
    assert vector_search.nearest(frame.limit(0), frame, 5).count() == 0
    assert vector_search.nearest(frame.where("vec_id < 3"), frame.where("vec_id < 3"), 5).count() == 6


TEXTS = ["", " ", "  two  spaces ", "\n\n a\tb", "aaaaaaaaaaaaaaaa", "日本語𠮷", "=====", "1234567", "don't stop",
         "    def f(x):\n        return x", "z" * 20_000]


def test_ids_equal_the_sentencepiece_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("ab th e in\n.éT", k=rng.randint(1, 200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, None])], "doc_id int, text string, token_ids int")
    encoded = encode_texts(docs, tokenizer_file())
    for r in encoded.collect():
        assert r["token_ids"] == (library.encode(r["text"]) if r["text"] else [])
        assert r["round_trip"] == (r["text"] is not None)
    assert {r["doc_id"]: r["text"] for r in decode_texts(encoded, tokenizer_file()).collect()} == \
        dict(enumerate([*texts, ""]))


def test_memory_for_a_long_text_without_spaces():
    """A made-up run of Chinese characters, most of which are pieces of their own."""
    with open(tokenizer_file(), "rb") as file:
        vocabulary = Vocabulary(file.read())
    text = "".join(random.Random(5).choices("的一是不了人我在有他这中大来上国个到说们", k=5_000))
    tracemalloc.start()
    ids = vocabulary.encode([text], Words())[0].tolist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == sentencepiece.SentencePieceProcessor(model_file=tokenizer_file()).encode(text)
    assert peak < 2_000 * len(text)


def test_unigram_paths_have_the_best_score():
    """A small made-up vocabulary, against all ways to cut each word."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.name = "identity"
    rng = random.Random(8)
    names = sorted({"".join(rng.choices("abc▁"[:3], k=rng.randint(1, 4))) for _ in range(40)} | set("abc"))
    for name, score, kind in [("<unk>", 0, 2), ("▁", -2.5, 1), ("▁a", -2.0, 1), *((n, -rng.random() * 9, 1) for n in names)]:
        proto.pieces.add(piece=name, score=score, type=kind)
    vocabulary = Vocabulary(proto.SerializeToString())

    def best(word):
        if not word:
            return 0.0
        return max(vocabulary.scores[word[:i]] + best(word[i:]) for i in range(1, len(word) + 1)
                   if word[:i] in vocabulary.scores)

    words = sorted({"▁" + "".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(200)})
    names = {i: n for n, i in vocabulary.ids.items()}
    for word, packed in vocabulary.segment(words):
        ids = array("i", packed)
        assert "".join(names[i] for i in ids) == word
        assert sum(vocabulary.scores[names[i]] for i in ids) == pytest.approx(best(word))


def test_pipeline_stages_take_effect(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, small_dir)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns and out.schema == docs.schema
        out.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] >= counts[4] == counts[5] > 0
    assert corpus_pipeline.run(spark, small_dir).count() == counts[-1]


def test_pipeline_of_odd_documents(spark, odd_dir):
    if os.path.isdir(odd_dir):
        assert corpus_pipeline.run(spark, odd_dir).count() > 0
