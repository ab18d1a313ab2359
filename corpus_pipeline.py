"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept and returns those it keeps,
with the same columns; the last one returns their tokens, placed in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.llm.decontamination import without_benchmark_items
from linetally.llm.packing import pack_documents
from linetally.llm.quality import with_good_quality
from linetally.llm.queries import tokenizer_file
from linetally.llm.secrets import redact_secrets
from linetally.llm.simhash import without_near_duplicates
from linetally.llm.tables import read_corpus
from linetally.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return with_good_quality(docs, read_corpus(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without_benchmark_items(docs, read_corpus(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    return redact_secrets(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place the tokens in training sequences."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written to the shared folder and read again."""
    docs, folder = read_corpus(spark, data_dir, "documents"), new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
