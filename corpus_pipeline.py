"""Corpus preparation from raw documents to subword ids, as a chain of stages with a table between each two.

Every stage takes the session, the documents that the stage before it kept, and the folder with the other tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import queries as q
from ledgerline.llm.decontaminate import drop_contaminated
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.passages import remove_repeated
from ledgerline.llm.quality import keep_good_texts
from ledgerline.llm.subwords import encode_texts
from ledgerline.session import run_dir


#: Text that Spark hands to a Python worker at a time.  The default of 64 MB, held on both sides by every task, takes a
#: large part of a small executor.
ARROW_BYTES = "4m"


def _stage(run: Callable) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that runs with small Arrow batches; the setting stays in the session, as results are computed later."""
    @wraps(run)
    def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)
        return run(spark, docs, data_dir)

    return stage


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_texts(docs, q.quality_model(docs, q.table(spark, data_dir, "labels")))


@_stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, q.SHINGLE_WORDS, q.DIFFERENT_BITS)


@_stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that several documents share out of their texts."""
    cut = remove_repeated(docs, q.PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@_stage
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_contaminated(docs, q.table(spark, data_dir, "benchmark"), q.BENCHMARK_WORDS)


@_stage
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the subword ids of each text."""
    return encode_texts(docs, q.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("subword encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each result is written as a table and read again."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = q.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
