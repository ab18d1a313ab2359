"""Repeatable samples of a DataFrame keyed by a unique id column.

``exact_sample`` returns exactly ``floor(n * percentage / 100)`` rows: the rows with
the smallest ``(md5('<seed>:<id>'), id)``. The input is read twice, and no task sees all
of it:

1. Hash every id and store the hash's first 60 bits with it, two numbers for each row.
2. Count the stored keys in 65536 ranges, and walk these to the one that holds the last
   row of the sample. While that range is large, split it into 65536 again.
3. Sort its few keys to find that row. Its hash and id are the threshold that one filter
   over the input compares every row with.

The input must be deterministic. For one seed, a smaller percentage gives a subset of a
larger one, and the result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.session import written

KEY_BITS = 60
BUCKET_BITS = 16
# A range with at most this many keys is sorted to find the last row of the sample.
EXACT_RANGE_ROWS = 200_000


def check_percentage(percentage: int) -> None:
    if not isinstance(percentage, int) or isinstance(percentage, bool) or not 0 <= percentage <= 100:
        raise ValueError(f"percentage must be an integer from 0 to 100, not {percentage!r}")


def sample_hash(seed: int, id_col: str) -> Column:
    """Lower-case hex md5 of the UTF-8 text ``<seed>:<id>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _key60(h: Column) -> Column:
    return F.conv(F.substring(h, 1, KEY_BITS // 4), 16, 10).cast("bigint")


def exact_sample(df: DataFrame, percentage: int, seed: int = 42, id_col: str = "line_id") -> DataFrame:
    check_percentage(percentage)
    if percentage in (0, 100):
        return df if percentage else df.where(F.lit(False))
    given = df.select(F.col(id_col).alias("id"), _key60(sample_hash(seed, id_col)).alias("key"))
    keys = written(given, "sample-keys")
    low, shift = 0, KEY_BITS - BUCKET_BITS
    counts = _histogram(keys, low, shift)
    need = sum(counts.values()) * percentage // 100
    if need == 0:
        return df.where(F.lit(False))
    while True:
        for bucket in sorted(counts):
            if counts[bucket] >= need:
                break
            need -= counts[bucket]
        low += bucket << shift
        keys = keys.where(F.col("key").between(low, low + (1 << shift) - 1))
        if counts[bucket] <= EXACT_RANGE_ROWS or shift == 0:
            break
        shift = max(shift - BUCKET_BITS, 0)
        counts = _histogram(keys, low, shift)
    last = keys.select(sample_hash(seed, "id").alias("hash"), "id").orderBy("hash", "id").offset(need - 1).first()
    own = sample_hash(seed, id_col)
    return df.where((own < last["hash"]) | (own == last["hash"]) & (F.col(id_col) <= F.lit(last["id"])))


def _histogram(keys: DataFrame, low: int, shift: int) -> dict[int, int]:
    """Row counts per sub-range of width 2**shift starting at ``lo`` (at most 65536 rows collected)."""
    rows = (
        keys.groupBy(F.shiftright(F.col("key") - F.lit(low), shift).alias("b"))
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    )
    return {r["b"]: r["c"] for r in rows}


def in_fixed_share(percentage: int, seed: int = 42, id_col: str = "line_id") -> Column:
    """Whether a row belongs to a sample of about ``percentage`` percent, by its own id alone.

    No total is needed, so the choice can be made while rows still arrive; a smaller
    percentage gives a subset.
    """
    check_percentage(percentage)
    drawn = F.conv(F.substring(sample_hash(seed, id_col), 1, 8), 16, 10).cast("bigint")
    return drawn * 100 < F.lit(percentage * 2**32)


def bernoulli_sample(df: DataFrame, percentage: int, seed: int = 42, id_col: str = "line_id") -> DataFrame:
    """Keep each row independently with probability ``percentage / 100``, in one filter pass.

    The coin for a row is a hash of (seed, id), so the sample is repeatable and does not
    depend on partitioning; 0 keeps nothing and 100 keeps everything.
    """
    check_percentage(percentage)
    coin = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000))
    return df.where(coin < F.lit(percentage * 10_000))
