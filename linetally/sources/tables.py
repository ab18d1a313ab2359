"""The input tables, each stored as one Parquet file ``<name>.parquet`` in a data folder.

Schemas are declared, never inferred, so a drifted file fails at read time instead
of producing silently different columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


TABLE_SCHEMAS: dict[str, StructType] = {
    # one row per line of the title files
    "title_lines": _schema(("line_id", LongType()), ("src_file", StringType()), ("text", StringType())),
    # one row per line of the stop-word file
    "stop_word_lines": _schema(("line_no", LongType()), ("word", StringType())),
    # one row per delimiter file; every character of content is a delimiter
    "delimiter_files": _schema(("file_id", LongType()), ("name", StringType()), ("content", StringType())),
    # one row per adjacency line "src: dst dst ..."
    "link_lines": _schema(("line_id", LongType()), ("line", StringType())),
    # one row per line of the league file
    "league_lines": _schema(("line_no", LongType()), ("line", StringType())),
    # one row per raw comma-separated visit-log line
    "visit_lines": _schema(
        ("line_id", LongType()),
        ("batch_file", StringType()),
        ("ingest_ts", TimestampNTZType()),
        ("line", StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the input. Parsing their lines is the heavy step of every job.
GROWING_TABLES = ("title_lines", "link_lines", "visit_lines")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when its scan yields less than half of them.

    A large input is stored as many splits and comes back unchanged, with no shuffle.
    A small one stored as a single Parquet row group would otherwise be parsed by one
    task while the other cores wait. The default is the cluster's parallelism.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    The growing line tables are spread over the cluster's cores when their files
    have too few splits to keep every core busy.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in GROWING_TABLES else df
