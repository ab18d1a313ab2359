"""Plain text formats: raw lines in, tab-separated and comma-joined lines out.

``DataFrameWriter.csv`` is deliberately not used: it quotes and trims values,
while these formats are written byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linetally.operators.relational import bounded_broadcast


def read_lines(spark: SparkSession, path: str, column: str = "text") -> DataFrame:
    """Scan a file or folder of text files, one row per line, with the file it came from."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("value").alias(column)
    )


def read_numbered_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of the text files under ``path``: line_id, src_file and the line.

    ``line_id`` is the line's position in the whole input, from 1, taking files in name
    order, so ids are stable across runs and however the files are split for reading. Each
    block of a file numbers its own lines; a first pass counts the lines of every block,
    and only those counts (one row per block) meet in one place to become offsets.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias(column),
    )
    blocks = lines.groupBy("src_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.orderBy("src_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "src_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset")
    )
    return lines.join(bounded_broadcast(offsets), ["src_file", "_block"]).select(
        (F.col("_offset") + F.col("_at") + 1).alias("line_id"), "src_file", F.col(column)
    )


def read_whole_file(spark: SparkSession, path: str) -> str:
    """The whole content of one small text file (a delimiter set, for example)."""
    rows = spark.read.text(path, wholetext=True).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one file at {path}, found {len(rows)}")
    return rows[0]["value"]


def read_count_file(spark: SparkSession, path: str, key_type: str = "string") -> DataFrame:
    """Read ``key<TAB>count`` lines back: split at the first tab, parse the count as a 64-bit integer."""
    schema = StructType([StructField("value", StringType(), True)])
    parts = F.split(F.col("value"), "\t", 2)
    return (
        spark.read.schema(schema)
        .text(path)
        .select(
            F.get(parts, 0).cast(key_type).alias("key"),
            F.get(parts, 1).cast(LongType()).alias("count"),
        )
    )


def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a one-column string DataFrame as text lines; an existing folder is an error unless ``overwrite``."""
    lines.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def tsv_line(*cols: str | Column) -> Column:
    """Unquoted, untrimmed ``a<TAB>b<TAB>...`` rendering of the given columns."""
    return F.concat_ws("\t", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def write_tsv(
    df: DataFrame,
    path: str,
    cols: list[str],
    order_by: list[Column] | None = None,
    overwrite: bool = False,
) -> None:
    """Write ``cols`` as tab-separated lines, optionally in a global order.

    A global ``orderBy`` range-partitions the rows, so part files are written in
    order and no single task has to hold the whole output.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    write_lines(out.select(tsv_line(*cols).alias("value")), path, overwrite)
