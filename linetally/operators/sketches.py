"""One-pass approximate summaries with stated error bounds.

``heavy_hitters`` finds the frequent keys of a column without shuffling every
distinct key. Each input partition counts its own keys in bounded memory and forwards
only the frequent ones. A key loses at most ``error`` times the partition's row count
there, so summing the forwarded counts underestimates a key by at most
``floor(error * T)``. Adding that bound back gives an estimate ``est`` with
``true <= est <= true + error * T``. Keys with ``est > support * T`` are returned:
every key above ``support * T`` appears, and none below ``(support - error) * T``.

``distinct_estimate`` is a HyperLogLog sketch (``hll_sketch_agg``) with 2**14
buckets: relative standard error about 1.04 / sqrt(2**14) = 0.81%, so a 2% error is
about 2.5 standard errors away (roughly 98.6% confidence). Each task keeps one
fixed-size sketch, so only sketches are shuffled, never the distinct values; the
sketch aggregate also updates several times faster than ``approx_count_distinct``
at the same precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from linetally.session import ensure_checkpoint_dir

# log2 of the number of HyperLogLog buckets.
DISTINCT_LG_K = 14


def _local_counts(error_num: int, error_den: int, key_type: pa.DataType):
    """Per-partition counts of the keys above half of ``error`` times the partition's row count,
    plus one row (``is_total``) holding the partition's row count.

    At most a few times ``2 / error`` keys are held at once. Beyond that, the count of the
    first key too many is taken off every key and those without a rest are dropped, which
    costs a key no more than the other half of ``error`` altogether.
    """
    room = math.ceil(2 * error_den / error_num)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        total = 0
        for batch in batches:
            total += len(batch)
            values, sizes = batch.column(0).drop_null().value_counts().flatten()
            for key, size in zip(values.to_pylist(), sizes.to_pylist(), strict=True):
                counts[key] = counts.get(key, 0) + size
            if len(counts) > 4 * room:
                off = sorted(counts.values(), reverse=True)[room]
                counts = {key: n - off for key, n in counts.items() if n > off}
        kept = {key: n for key, n in counts.items() if 2 * n * error_den > total * error_num}
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*kept, None], key_type),
                pa.array([*kept.values(), total], pa.int64()),
                pa.array([False] * len(kept) + [True]),
            ],
            ["key", "local", "is_total"],
        )

    return run


def heavy_hitters(
    df: DataFrame,
    key: str,
    est_col: str = "est_count",
    support: tuple[int, int] = (1, 1000),
    error: tuple[int, int] = (1, 2000),
) -> DataFrame:
    """Keys of ``df[key]`` whose count exceeds ``support`` of all rows, with bounded over-estimates.

    ``support`` and ``error`` are exact fractions (numerator, denominator). NULL keys
    count towards the total but are never returned. The input is read once: the
    per-partition summaries, which also carry each partition's row count, are
    checkpointed to the shared folder (they hold at most ``1 / error`` keys per
    partition) and both the total and the estimates are taken from them.
    """
    s_num, s_den = support
    e_num, e_den = error
    if not (0 < e_num * s_den < s_num * e_den):
        raise ValueError("error must be positive and below support")
    out_schema = StructType(
        [
            StructField("key", df.schema[key].dataType, True),
            StructField("local", LongType()),
            StructField("is_total", BooleanType()),
        ]
    )
    ensure_checkpoint_dir(df.sparkSession)
    summaries = (
        df.select(F.col(key).alias("key"))
        .mapInArrow(_local_counts(e_num, e_den, to_arrow_type(out_schema["key"].dataType)), out_schema)
        .checkpoint()
    )
    total = summaries.where(F.col("is_total")).agg(F.coalesce(F.sum("local"), F.lit(0))).first()[0]
    per_key = summaries.where(~F.col("is_total")).groupBy("key").agg(F.sum("local").alias("lower"))
    slack = total * e_num // e_den
    est = F.col("lower") + F.lit(slack)
    return per_key.where(est * F.lit(s_den) > F.lit(total * s_num)).select(
        F.col("key").alias(key), est.cast("bigint").alias(est_col)
    )


def distinct_estimate(col: str | Column) -> Column:
    """Approximate count of distinct non-NULL values; 0 for no values."""
    c = F.col(col) if isinstance(col, str) else col
    # The sketch skips empty strings, so every value gets a mark in front.
    marked = F.concat(F.lit("="), c.cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, DISTINCT_LG_K)).cast("bigint")
