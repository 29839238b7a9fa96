"""Named queries over the text tables: each takes a session and a folder of ``<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import benchmark_hits
from ledgerline.llm.main_text import extract_main_text
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.passages import repeated_passages
from ledgerline.llm.quality import QualityModel, fit_quality, score_quality
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.shared_spans import shared_spans
from ledgerline.llm.subwords import encode_texts
from ledgerline.llm.toxicity import fit_toxicity, score_toxicity
from ledgerline.llm.vector_search import nearest
from ledgerline.llm.warc import read_archives, write_archives
from ledgerline.llm.words import slices
from ledgerline.session import run_dir

#: Words in a repeated passage and in a benchmark window.
PASSAGE_WORDS = 35
BENCHMARK_WORDS = 10

#: Bytes of a string that may be in the corpus once.
SHARED_BYTES = 50

#: Words in a SimHash shingle, and most bits in which near-duplicates differ.
SHINGLE_WORDS = 4
DIFFERENT_BITS = 4

SHARDS = 8
NEIGHBOURS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _remainder(doc_id: Column, parts: int) -> Column:
    return F.crc32(doc_id.cast("string")) % parts


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fitted without the third of all documents that is held out for testing."""
    return fit_quality(docs.where(_remainder(docs["doc_id"], 3) != 1), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from 0 (junk) to 1 (good)."""
    docs = table(spark, data_dir, "documents")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", (_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from 0 (harmless) to 1; a fifth of the labels is held out for testing."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(_remainder(labels["doc_id"], 5) != 0))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", (_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page, written to web archives and read back: size and digest of its payload, and how it is stored."""
    folder = run_dir(spark, "web-archives")
    write_archives(table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                               "url", "problem")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, its place there, and its shard when one more is added."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, SHARDS).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                                              "grown_shard")


def _passage_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text"):
            rows = []
            for text, spans in zip(piece["text"].to_pylist(), piece["repeated"].to_pylist()):
                words = (text or "").encode().split()
                keep = np.ones(len(words), bool)
                for span in spans:
                    keep[span["start"]:span["end"]] = False
                kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages that occur more than once, and a digest of the others."""
    found = repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"), PASSAGE_WORDS)
    return found.mapInArrow(_passage_digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _shared_text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text"):
            rows = []
            for text, spans in zip(piece["text"].to_pylist(), piece["shared"].to_pylist()):
                content, digest, at = (text or "").encode(), hashlib.sha256(), 0
                for span in spans:
                    digest.update(content[at:span["start"]])
                    at = span["end"]
                digest.update(content[at:])
                removed = sum(span["end"] - span["start"] for span in spans)
                rows.append((len(content), removed, len(spans), digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def shared_text_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in strings that an earlier document has, and a digest of the others."""
    found = shared_spans(table(spark, data_dir, "documents").select("doc_id", "text"), SHARED_BYTES)
    return found.mapInArrow(_shared_text_digests,
                            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all vectors."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), NEIGHBOURS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subword ids of every document, and whether they decode to its text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "round_trip", "token_ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id among its near-duplicates."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), SHINGLE_WORDS, DIFFERENT_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of benchmark items, and a digest of these items' ids."""
    found = benchmark_hits(table(spark, data_dir, "documents").select("doc_id", "text"),
                           table(spark, data_dir, "benchmark"), BENCHMARK_WORDS)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
