"""Approximate nearest neighbours by cosine.

Vectors are scaled to length one and rotated at random, which spreads their energy evenly over the dimensions, and kept
in lists around centres.  A query scans the lists nearest to it.  A list is stored by blocks of dimensions: after
each block the partial distances of all candidates left are scaled up to the full dimension, and a test drops those
whose true distance is very unlikely to beat the best found so far.  Survivors are ranked by their exact cosine in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import saved

#: The centres are fitted on at most this many vectors.
SAMPLE_VECTORS = 10_000

#: About how many vectors a list holds, and the share of all lists that a query scans.  Vectors without clusters
#: need a large share; recall on held-out queries tells which.
LIST_VECTORS = 2_000
PROBED_SHARE = 0.9

#: Dimensions in a block, and the width of the test in standard deviations: a larger value drops fewer candidates.
BLOCK = 16
TEST_WIDTH = 2.5

#: Candidates and queries that are compared at a time.
CANDIDATES_AT_ONCE = 4_096
QUERIES_AT_ONCE = 256

#: Most queries, on average, that one task gets for a list.
QUERIES_PER_GROUP = 20_000


@dataclass(frozen=True)
class VectorIndex:
    """The rotation and the centres of the lists, both for vectors of length one."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each rotated vector."""
        return np.argmax(vectors @ self.centres.T, axis=1)

    def probed(self, vectors: np.ndarray) -> np.ndarray:
        """The lists that each rotated query scans."""
        return np.argsort(-(vectors @ self.centres.T), axis=1)[:, :self.probes]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` in doubles, without vectors that are null, empty, zero, or hold null or non-finite numbers."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))))


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square is lost or too large
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_index(vectors: DataFrame, seed: int = 3) -> VectorIndex:
    """Centres from a few rounds of k-means on a bounded sample of ``(id, vector)`` rows."""
    n = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow()["vector"].combine_chunks()
    rows, random = _unit(sample), np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(rows.shape[1], rows.shape[1])))[0]
    rows = rows @ rotation
    lists = int(min(max(1, n // LIST_VECTORS), max(1, len(rows) // 20), 4_096))
    centres = rows[random.choice(len(rows), lists, replace=False)]
    for _ in range(8):
        own = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return VectorIndex(rotation, centres, max(1, int(np.ceil(lists * PROBED_SHARE))))


def scan_block(queries: np.ndarray, candidates: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) whose squared distance may be within the query's ``bound``.

    All are rotated unit vectors.  After t of d dimensions, the squared distance scaled by d / t estimates the whole one
    with a relative deviation of sqrt(2 / t - 2 / d); a pair whose estimate lies :data:`TEST_WIDTH` deviations above
    the bound is dropped.  While many pairs are left they are computed as a matrix, then one by one.
    """
    d = queries.shape[1]
    part = np.zeros((len(queries), len(candidates)))
    near, pairs = np.ones(part.shape, bool), None
    for start in range(0, d, BLOCK):
        stop = min(start + BLOCK, d)
        q, c = queries[:, start:stop], candidates[:, start:stop]
        most = bound * stop / d * (1 + TEST_WIDTH * np.sqrt(2 / stop - 2 / d)) + 1e-9
        if pairs is None:
            part += (q ** 2).sum(axis=1)[:, None] + (c ** 2).sum(axis=1)[None, :] - 2 * q @ c.T
            near &= part <= most[:, None]
            if near.mean() < 0.05 or stop == d:
                pairs, part = np.nonzero(near), part[near]
        else:
            part = part + ((q[pairs[0]] - c[pairs[1]]) ** 2).sum(axis=1)
            left = part <= most[pairs[0]]
            pairs, part = (pairs[0][left], pairs[1][left]), part[left]
    return pairs


def search_group(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of the unit ``vectors`` for each unit query: query number, vector number, cosine."""
    turned, asked = vectors @ rotation, queries @ rotation
    best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    bound = np.full(len(queries), np.inf)
    for a in range(0, len(vectors), CANDIDATES_AT_ONCE):
        for b in range(0, len(queries), QUERIES_AT_ONCE):
            own = slice(b, b + QUERIES_AT_ONCE)
            who, what = scan_block(asked[own], turned[a:a + CANDIDATES_AT_ONCE], bound[own])
            who, what = who + b, what + a
            other = query_ids[who] != ids[what]
            who, what = who[other], what[other]
            score = np.einsum("ij,ij->i", queries[who], vectors[what])
            best = [np.concatenate(x) for x in zip(best, (who, what, score))]
        order = np.lexsort((ids[best[1]], -best[2], best[0]))
        best = [x[order] for x in best]
        place = np.arange(len(order)) - np.searchsorted(best[0], best[0])
        best = [x[place < k] for x in best]
        last = place[place < k] == k - 1
        bound[best[0][last]] = 2 - 2 * best[2][last]
    return tuple(best)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: query_id, rank, ``id_column`` and score.

    The score is the cosine.  A query never finds rows with its own id.  Ties go to the smaller id.  Unusable vectors
    (null, zero, or with null or non-finite numbers) take no part.  All vectors must have the same length.
    """
    rows, asked = usable(vectors, id_column, vector_column), usable(queries, id_column, vector_column)
    kind = rows.schema["id"].dataType.simpleString()
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_column} {kind}, score double")
    index = fit_index(rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("list", pa.array(index.place(_unit(batch["vector"]) @ index.rotation),
                                                           pa.int32()))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = index.probed(_unit(batch["vector"]) @ index.rotation)
                yield batch.append_column("lists", pa.array(lists.tolist(), pa.list_(pa.int32())))

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", wanted.schema.field("id").type), ("id", found.schema.field("id").type),
                            ("score", pa.float64())])
        if not found.num_rows or not wanted.num_rows:
            return schema.empty_table()
        ids, query_ids = found["id"].to_numpy(), wanted["id"].to_numpy()
        who, what, score = search_group(ids, _unit(found["vector"].combine_chunks()), query_ids,
                                        _unit(wanted["vector"].combine_chunks()), k, index.rotation)
        return pa.table([query_ids[who], ids[what], score], schema)

    # Long lists, such as those of one vector with many copies, and many queries are dealt over several groups.
    placed = saved(rows.mapInArrow(place, f"id {kind}, vector array<double>, list int"))
    parts = F.broadcast(placed.groupBy("list").count().select(
        "list", F.ceil(F.col("count") / (2 * LIST_VECTORS)).cast("int").alias("parts")))
    rounds = -(-asked.count() // QUERIES_PER_GROUP) or 1
    candidates = placed.join(parts, "list").select(
        "id", "vector", "list", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    probes = (asked.mapInArrow(probe, f"id {kind}, vector array<double>, lists array<int>")
              .select("id", "vector", F.explode("lists").alias("list")).join(parts, "list")
              .select("id", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                      F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int").alias("round")))
    group = ["list", "part", "round"]
    found = candidates.groupBy(group).cogroup(probes.groupBy(group)).applyInArrow(
        search, f"query_id {kind}, id {kind}, score double")
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
