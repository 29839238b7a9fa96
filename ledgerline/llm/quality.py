"""Text quality by a regularised quadratic discriminant.

Each text is described by a few statistics of its characters and words, transformed so that they spread roughly like
a normal distribution.  Each class gets a mean and a covariance shrunk towards its diagonal; the score compares the
two log densities, whose Mahalanobis distances come from Cholesky factors computed once.  The class moments are sums
over all labelled texts, so fitting needs one pass and no sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import owners, slices, split_words

#: Weight of the diagonal in each class covariance, and the variance added to every statistic.  The addition keeps
#: short texts, whose statistics scatter more, from looking alien to their class.
SHRINKAGE = 0.1
ADDED_VARIANCE = 0.01

#: Log-density differences are divided by this before they become a score, so that scores keep their order
#: instead of all being 0 or 1.
TEMPERATURE = 5.0

STATISTICS = ("words", "word_length", "length_spread", "upper", "digits", "marks", "symbols", "bare", "marked_ends",
              "lines", "variety", "stutter")


def _byte_kinds() -> np.ndarray:
    """For each kind of character, which bytes belong to it."""
    kinds = np.zeros((5, 256), np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[:, b] = (c.isupper(), c.isdigit(), c in ".,;:'\"?!-()", not c.isalnum() and c > " " and
                    c not in ".,;:'\"?-()", c == "\n")
    return kinds


_KINDS = _byte_kinds()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text; a null counts as empty, and an empty text has zeros."""
    offsets, words = split_words(texts)
    n = np.diff(offsets).astype(float)
    n1 = np.maximum(n, 1)
    text_of = owners(offsets)
    total = lambda values: np.bincount(text_of, values, len(n))
    coded = words.dictionary_encode()
    codes, vocabulary = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    of_words = lambda values: values.to_numpy(zero_copy_only=False).astype(float)[codes]  # from distinct words
    lengths = of_words(pc.utf8_length(vocabulary))
    mean = total(lengths) / n1
    spread = np.sqrt(np.maximum(total(lengths ** 2) / n1 - mean ** 2, 0))

    whole = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")  # a byte in each text, for reduceat
    at = np.frombuffer(whole.buffers()[1], np.int32)[whole.offset:whole.offset + len(whole) + 1]
    raw = np.frombuffer(whole.buffers()[2], np.uint8)[at[0]:at[-1]]
    counts = np.stack([np.add.reduceat(_KINDS[k][raw], at[:-1] - at[0], dtype=np.int64) for k in range(5)])
    upper, digits, marks, symbols, lines = counts / np.maximum(total(lengths), 1)

    bare = total(1 - of_words(pc.match_substring_regex(vocabulary, r"[\pL\pN]"))) / n1
    ends = total(of_words(pc.match_substring_regex(vocabulary, r"[^\pL\pN.,;:'\")?-]$"))) / n1
    pairs = np.sort(text_of * len(vocabulary) + codes)
    distinct = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // max(len(vocabulary), 1), minlength=len(n))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (text_of[1:] == text_of[:-1])
    return np.column_stack([
        np.log1p(n), np.log1p(mean), np.log1p(spread), np.sqrt(upper), np.sqrt(digits), np.sqrt(marks),
        np.sqrt(symbols), np.sqrt(bare), np.sqrt(ends), np.sqrt(lines),
        np.log1p(distinct) / np.log1p(n1), np.sqrt(total(again) / n1)])


@dataclass(frozen=True)
class QualityModel:
    """For class 0 and 1: mean, inverse Cholesky factor of the covariance, and log density at the mean."""

    means: np.ndarray
    whitening: np.ndarray
    heights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        x = statistics(texts)
        density = [h - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, h in zip(self.means, self.whitening, self.heights)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / TEMPERATURE, -500, 500)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sum and sum of products of the statistics of each text."""
    for batch in batches:
        for piece in slices(batch, "text"):
            x = statistics(piece["text"])
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))],
                ["id", "x"])


def _class_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    d = len(STATISTICS)
    sums = np.zeros((2, 1 + d + d * d))
    for batch in batches:
        x = batch["x"].flatten().to_numpy().reshape(-1, d)
        label = batch["label"].to_numpy()
        for k in (0, 1):
            own = x[label == k]
            sums[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
    yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(sums.tolist())], ["label", "sums"])


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality") -> QualityModel:
    """Fit on all rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks 0 or 1.

    A class without rows gets the moments of the other one, so the score is then 0.5 everywhere; without any labels
    as well.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label_column).cast("long").alias("label"))
    described = docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(
        _moments, f"id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")
    parts = (described.join(known.where("label in (0, 1)"), "id").select("label", "x")
             .mapInArrow(_class_sums, "label long, sums array<double>"))
    totals = parts.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("sum"))
    d = len(STATISTICS)
    sums = np.zeros((2, 1 + d + d * d))
    for row in totals.collect():
        sums[row["label"], row["pos"]] = row["sum"]
    for k in (0, 1):
        if not sums[k, 0]:
            sums[k] = sums[1 - k]
    n = np.maximum(sums[:, 0], 1)
    means = sums[:, 1:1 + d] / n[:, None]
    whitening, heights = [], []
    for k in (0, 1):
        covariance = sums[k, 1 + d:].reshape(d, d) / n[k] - np.outer(means[k], means[k])
        variances = np.maximum(np.diag(covariance), 0) + ADDED_VARIANCE
        shrunk = (1 - SHRINKAGE) * covariance
        np.fill_diagonal(shrunk, variances)
        factor = np.linalg.cholesky(shrunk)
        whitening.append(np.linalg.inv(factor))
        heights.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whitening), np.array(heights))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score``, replacing any of that name: the chance that the text is good."""
    rows = docs.drop("score").withColumn("score", F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                yield piece.set_column(piece.num_columns - 1, "score", pa.array(model.scores(piece["text"])))

    return rows.mapInArrow(run, rows.schema)


def keep_good_texts(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                yield piece.filter(pa.array(model.scores(piece["text"]) >= least))

    return docs.mapInArrow(run, docs.schema)
