"""Reading the corpus tables and keeping rows by a verdict on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import table_path

# The white space that separates words: space and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, one of documents, labels, benchmark, conversations."""
    return spark.read.parquet(table_path(data_dir, name))


def text_mark(text_col: str = "text") -> Column:
    """A number that tells rows with the same id apart by their text; null for no text."""
    return F.when(F.col(text_col).isNotNull(), F.xxhash64(F.col(text_col).cast("string")))


def without_rows(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` but for those in ``rejected`` (doc_id, text_mark), with the columns of ``docs``.

    A row is rejected by its id and its text together, so another text with the same id
    stays. Spark broadcasts a short list once it knows its size and otherwise joins by
    a shuffle.
    """
    out = rejected.select(F.col("doc_id").alias("_rejected_id"), F.col("text_mark").alias("_rejected_mark")).distinct()
    same = docs[id_col].eqNullSafe(out["_rejected_id"]) & text_mark(text_col).eqNullSafe(out["_rejected_mark"])
    return docs.join(out, same, "left_anti")
