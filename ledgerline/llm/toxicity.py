"""Toxicity by averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelt or inflected form shares most vectors with the known one.
A text is read in short passages: the vectors of all n-grams in a passage are averaged and go through a linear
softmax, and the most toxic passage gives the score of the text, so that one insult in a long text is not averaged
away.  Embeddings and softmax are trained together.  Labels mark whole texts, so each round trains on the passages
that the current model finds most toxic in each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices, split_words

#: Lengths of the character n-grams, marks at both word ends included.  They hash to 2**BUCKET_BITS vectors.
GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8

#: Words in a passage.
PASSAGE = 4

#: Distinct words whose n-grams are listed at a time.
WORDS_AT_ONCE = 50_000

#: The fit uses at most this many labelled texts of each class, those with the smallest hashed ids, and of these
#: only texts of up to ``TRAINING_BYTES``.
TRAINING_TEXTS = 2_000
TRAINING_BYTES = 20_000

#: Passages in a training step at most, and steps in a round at least.
BATCH = 256
STEPS = 40

ROUNDS = 14
RATE = 0.5


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of each word, and where each word's begin.  Letters are lower-cased."""
    parts = [_subwords(words.slice(i, WORDS_AT_ONCE)) for i in range(0, len(words), WORDS_AT_ONCE)]
    counts = np.concatenate([[0], *(c for _, c in parts)]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.int32), *(b for b, _ in parts)]), np.cumsum(counts)


def _subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    marked = pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    lengths = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.repeat(np.cumsum(lengths), lengths)
    at = np.arange(len(letters))
    hashes, own = np.zeros(len(letters), np.uint64), np.repeat(np.arange(len(lengths)), lengths)
    found, of_word = [], []
    for k in range(max(GRAMS)):
        left = max(len(letters) - k, 0)
        hashes[:left] = hashes[:left] * np.uint64(0x100000001B3) + letters[k:] + np.uint64(1)
        if k + 1 in GRAMS:
            fits = at + k < ends
            found.append(((hashes[fits] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            of_word.append(own[fits])
    of_word = np.concatenate(of_word)
    order = np.argsort(of_word, kind="stable")
    return np.concatenate(found)[order], np.bincount(of_word, minlength=len(words))


def _passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the passages of all texts, and each one's text."""
    counts = -(-np.diff(offsets) // PASSAGE)
    text_of = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[text_of] + number * PASSAGE, text_of


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``begins``; the last run ends with the values."""
    return np.add.reduceat(values, begins) if len(begins) else values[:0]


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings of the n-gram buckets, and weights and biases of the classes harmless and toxic."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def margins(self, codes: np.ndarray, buckets: np.ndarray, at: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Toxic minus harmless logit of each passage.  The model is linear, so every n-gram adds its share.

        ``codes`` are the words as numbers of distinct words, whose n-grams ``subwords`` gives.
        """
        share = (self.vectors @ (self.weights[1] - self.weights[0])).astype(np.float32)
        counts, sums = np.diff(at), _sums(share[buckets], at[:-1])  # a marked word has at least one n-gram
        mean = _sums(sums[codes], begins) / np.maximum(_sums(counts[codes], begins), 1)
        return mean + self.biases[1] - self.biases[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1; a text without words gets 0."""
        offsets, words = split_words(texts)
        begins, text_of = _passages(offsets)
        most = np.full(len(texts), -np.inf)
        if len(begins):
            coded, first = words.dictionary_encode(), np.flatnonzero(np.diff(text_of, prepend=-1))
            margins = self.margins(coded.indices.to_numpy(), *subwords(coded.dictionary), begins)
            most[text_of[first]] = np.maximum.reduceat(margins, first)
        return 1 / (1 + np.exp(-np.clip(most, -500, 500))) * np.isfinite(most)


def train_toxicity(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on texts labelled 0 or 1.  Without texts of both classes, no text counts as toxic."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, biases = np.stack([-np.ones(DIMENSIONS), np.ones(DIMENSIONS)]) * 0.3, np.array([3.0, -3.0])
    model = ToxicityModel(vectors, weights, biases)
    offsets, words = split_words(texts)
    begins, text_of = _passages(offsets)
    if len(set(labels.tolist())) < 2 or not len(begins):
        return ToxicityModel(vectors * 0, weights, biases)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    buckets, at = subwords(coded.dictionary)
    stops = np.minimum(begins + PASSAGE, offsets[1:][text_of])
    moment_v, moment_w = np.full(1 << BUCKET_BITS, 1e-8), 1e-8
    for turn in range(ROUNDS):
        margins = model.margins(codes, buckets, at, begins)
        order = np.lexsort((-margins, text_of))
        rank = np.arange(len(order)) - np.repeat(np.flatnonzero(np.diff(text_of, prepend=-1)),
                                                 np.unique(text_of, return_counts=True)[1])
        toxic, draw = labels[text_of[order]] == 1, random.random(len(rank))
        # The first model knows nothing, so the first round takes any passages of toxic texts.
        chosen = order[np.where(toxic, (rank < 1) | (draw < (0.2 if turn == 0 else 0)), (rank < 4) | (draw < 0.05))]
        random.shuffle(chosen)
        for some in np.array_split(chosen, max(-(-len(chosen) // BATCH), min(STEPS, len(chosen)))):
            own = np.concatenate([codes[a:b] for a, b in zip(begins[some], stops[some])])
            n_words = stops[some] - begins[some]
            counts = at[own + 1] - at[own]
            grams = buckets[np.repeat(at[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            passage = np.repeat(np.repeat(np.arange(len(some)), n_words), counts)
            size = np.maximum(np.bincount(passage, minlength=len(some)), 1)
            mean = np.column_stack([np.bincount(passage, vectors[grams, d], len(some)) for d in range(DIMENSIONS)])
            mean /= size[:, None]
            logits = mean @ weights.T + biases
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = chance - np.eye(2)[labels[text_of[some]]]
            step = (error @ weights) / size[:, None]
            touched, at_touched = np.unique(grams, return_inverse=True)
            change = np.column_stack([np.bincount(at_touched, step[passage, d]) for d in range(DIMENSIONS)])
            moment_v[touched] += (change ** 2).mean(axis=1)
            slope = error.T @ mean / len(some)
            moment_w += (slope ** 2).mean()
            vectors[touched] -= RATE * change / np.sqrt(moment_v[touched])[:, None]
            weights -= 0.1 * RATE * slope / np.sqrt(moment_w)
            biases -= 0.1 * RATE * error.mean(axis=0)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_column: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks 0 or 1.

    The sample holds at most :data:`TRAINING_TEXTS` texts of each class and does not depend on the order of rows.
    """
    order = F.xxhash64("doc_id")
    sample = [labels.where(F.col(label_column) == k).select("doc_id", F.lit(k).alias("label"))
              .orderBy(order, "doc_id").limit(TRAINING_TEXTS) for k in (0, 1)]
    sample = F.broadcast(sample[0].unionByName(sample[1]))
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= TRAINING_BYTES).join(sample, "doc_id")
            .select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return train_toxicity(rows["text"].combine_chunks(), rows["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``score``, replacing any of that name: the chance that the text is toxic."""
    rows = docs.drop("score").withColumn("score", F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                yield piece.set_column(piece.num_columns - 1, "score", pa.array(model.scores(piece["text"])))

    return rows.mapInArrow(run, rows.schema)
