"""A table updated by merging batches of input files, with a ledger of merged files.

Layout under ``root``:

* ``v=<n>/``        the whole table as of version ``n`` (Parquet);
* ``ledger/v=<n>/`` the input file names merged to make version ``n``.

A version counts once its ledger folder exists; the ledger is written after the
data, so an interrupted merge is simply redone (its data folder is overwritten).
``merge`` skips files already in the ledger, so merging the same batch twice does
not change the table a second time. Each merge is a full outer join of the
current table with the batch's aggregate, written as the next version: the
copy-on-write update a table format performs for a batch touching most keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linetally.operators.relational import bounded_broadcast

LEDGER_SCHEMA = StructType([StructField("file", StringType(), True)])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                StructType([*LEDGER_SCHEMA.fields, StructField("v", LongType())])
            ).parquet(f"{self.root}/ledger")
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def version(self) -> int | None:
        ledger = self._ledger()
        return None if ledger is None else ledger.agg(F.max("v")).first()[0]

    def merged_files(self) -> DataFrame:
        ledger = self._ledger()
        if ledger is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return ledger.where(F.col("file").isNotNull()).select("file").distinct()

    def current(self) -> DataFrame:
        v = self.version()
        if v is None:
            raise ValueError(f"no version of the table at {self.root} yet")
        return self.spark.read.parquet(f"{self.root}/v={v}")

    def _commit(self, table: DataFrame, files: list[str], v: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.root}/v={v}")
        # A version built from no files still commits one (NULL) ledger row.
        rows = [(f,) for f in files] or [(None,)]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("overwrite").parquet(
            f"{self.root}/ledger/v={v}"
        )

    def create(self, table: DataFrame, files: list[str]) -> None:
        """Write the first version from an existing table built over ``files``."""
        if self.version() is not None:
            raise ValueError(f"a table already exists at {self.root}")
        self._commit(table, files, 0)

    def merge(
        self,
        batch: DataFrame,
        file_col: str,
        aggregate: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Merge the rows of ``batch`` from files not merged yet; returns the files merged now.

        ``aggregate`` turns input rows into rows of the table; ``combine`` merges the
        current table with those rows into the next version.
        """
        fresh = batch.join(
            bounded_broadcast(self.merged_files().withColumnRenamed("file", "_merged")),
            batch[file_col] == F.col("_merged"),
            "left_anti",
        )
        # The names of the new files (one row per file) become the ledger entry.
        files = sorted(r[0] for r in fresh.select(file_col).distinct().collect())
        if not files:
            return []
        v = self.version()
        nxt = combine(self.current(), aggregate(fresh))
        self._commit(nxt, files, 0 if v is None else v + 1)
        return files


def add_counts(keys: list[str], count_col: str = "count") -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine rule for count tables: an existing key's count rises, a new key is inserted."""

    def combine(current: DataFrame, delta: DataFrame) -> DataFrame:
        joined = current.alias("a").join(delta.alias("b"), keys, "full_outer")
        return joined.select(
            *keys,
            (F.coalesce(F.col(f"a.{count_col}"), F.lit(0)) + F.coalesce(F.col(f"b.{count_col}"), F.lit(0)))
            .cast("bigint")
            .alias(count_col),
        )

    return combine
