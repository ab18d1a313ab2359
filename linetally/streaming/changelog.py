"""A keyed result table kept as one folder of changed rows per micro-batch.

``root/changes/batch_id=<n>/`` holds the rows whose value changed in batch ``n``.
The current table is the latest row of every key, read with one aggregation
(``max_by`` over the batch id), never through the driver. A row with ``_deleted``
true removes its key from the published table. Because each batch writes (and on
replay, rewrites) only its own folder, publishing is exactly-once even though
``foreachBatch`` is at-least-once.

``compact`` writes the current table as a snapshot ``root/snapshots/upto=<n>/``,
and ``write`` does so by itself every ``compact_every`` batches; later reads start
from the newest snapshot and prune older change folders by partition, so reads
stay proportional to the table rather than to its history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DELETED = "_deleted"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# A snapshot is written after every this many batches, so reading the table never
# has to merge more than this many change folders.
COMPACT_EVERY = 100


class ChangeLog:
    def __init__(
        self, root: str, keys: list[str], value_cols: list[str], compact_every: int | None = COMPACT_EVERY
    ):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.value_cols = list(value_cols)
        self.compact_every = compact_every

    @property
    def changes_dir(self) -> str:
        return f"{self.root}/changes"

    @property
    def snapshots_dir(self) -> str:
        return f"{self.root}/snapshots"

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Publish the changed rows of one micro-batch (overwriting a replay of the same batch)."""
        out = changed if DELETED in changed.columns else changed.withColumn(DELETED, F.lit(False))
        out.select(*self.keys, *self.value_cols, DELETED).write.mode("overwrite").parquet(
            f"{self.changes_dir}/batch_id={batch_id}"
        )
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(changed.sparkSession, upto=batch_id)

    def _versions(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All rows that may be current, each tagged with the batch id it is valid from."""
        snaps = _read_or_none(spark, self.snapshots_dir)
        changes = _read_or_none(spark, self.changes_dir)
        if before is not None:
            snaps = None if snaps is None else snaps.where(F.col("upto") < before)
            changes = None if changes is None else changes.where(F.col("batch_id") < before)
        upto = None
        if snaps is not None:
            upto = snaps.agg(F.max("upto")).first()[0]
        if upto is None:
            snaps = None
        else:
            snaps = snaps.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
        if changes is not None and upto is not None:
            changes = changes.where(F.col("batch_id") > upto)
        parts = [p for p in (snaps, changes) if p is not None]
        if not parts:
            return None
        cols = [*self.keys, *self.value_cols, DELETED, "batch_id"]
        out = parts[0].select(*cols)
        for p in parts[1:]:
            out = out.unionByName(p.select(*cols))
        return out

    def current(
        self,
        spark: SparkSession,
        schema: StructType | None = None,
        with_deleted: bool = False,
        before: int | None = None,
    ) -> DataFrame:
        """The latest non-deleted row of every key (published before batch ``before``, if given)."""
        versions = self._versions(spark, before)
        if versions is None:
            if schema is None:
                raise ValueError("nothing published yet and no schema given")
            return spark.createDataFrame([], schema)
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.value_cols, DELETED), F.col("batch_id")).alias("_v")
        )
        if not with_deleted:
            latest = latest.where(~F.col(f"_v.{DELETED}"))
        extra = [F.col(f"_v.{DELETED}").alias(DELETED)] if with_deleted else []
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in self.value_cols], *extra)

    def latest_batch(self, spark: SparkSession) -> int | None:
        versions = self._versions(spark)
        return None if versions is None else versions.agg(F.max("batch_id")).first()[0]

    def compact(self, spark: SparkSession, upto: int | None = None) -> int | None:
        """Snapshot the table (deleted keys included) as of batch ``upto``, by default the latest.

        Rewriting the snapshot of a batch that is replayed gives the same files, so
        compaction inside a micro-batch stays exactly-once.
        """
        if upto is None:
            upto = self.latest_batch(spark)
        if upto is None:
            return None
        table = self.current(spark, with_deleted=True, before=upto + 1)
        table.write.mode("overwrite").parquet(f"{self.snapshots_dir}/upto={upto}")
        return upto
