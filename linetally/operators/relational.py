"""Ranking, summarising and joining helpers expressed with built-in Spark operators."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linetally.session import written

# Side tables at or below this many rows and bytes are broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 100_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Broadcast ``df`` only after checking that it is small in rows and in bytes.

    The check reads at most ``max_rows + 1`` rows. A larger side table is returned
    unchanged, so the join falls back to a shuffle join (with AQE skew handling).
    """
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width.cast("bigint"))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


# Lookup lists at or below this many entries may be written into an expression.
INLINE_LIST_LIMIT = 10_000


def small_values(df: DataFrame, col: str, max_rows: int = INLINE_LIST_LIMIT) -> list | None:
    """The values of ``col`` when ``df`` has at most ``max_rows`` rows, else None.

    At most ``max_rows + 1`` rows reach the driver, so a large table is detected
    without being collected.
    """
    rows = df.select(col).limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else [r[0] for r in rows]


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df`` as values computed once per row.

    A filter on a computed column is folded back into the column's expression, and
    the filter evaluates every copy (filters get no common-subexpression
    elimination); it is also moved toward the scan, ahead of any repartitioning
    meant to spread the work. Passing the values through a one-element generator
    makes them plain values to later operators: each is computed once, where the
    rows already are.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def check_top_n(n: int) -> None:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"N must be an integer of at least 1, not {n!r}")


def top_k(df: DataFrame, score: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``score``, ties going to the greater ``key``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best ``n`` and only
    those reach the final merge, so no task sorts the whole input.
    """
    check_top_n(n)
    return df.orderBy(F.col(score).desc(), F.col(key).desc()).limit(n)


def top_k_per_group(df: DataFrame, group: str, score: str, key: str, n: int) -> DataFrame:
    """The best ``n`` rows of every group, ordered as ``top_k``.

    ``row_number() <= n`` lets the optimiser insert a partial per-group limit before
    the shuffle, so a group with many rows never reaches one task whole.
    """
    check_top_n(n)
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(key).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


STAT_ORDER = ("Mean", "Sum", "Min", "Max", "Var")
_WHOLE = "decimal(38,0)"


def _floored(x: Column, n: Column) -> Column:
    """``x / n`` rounded down, exact for whole numbers of up to 38 digits and quotients of up to 32."""
    return ((x - F.pmod(x, n)) / n).cast(_WHOLE)


def integer_stats(df: DataFrame, col: str) -> DataFrame:
    """Five rows ``stat, value``: Mean, Sum, Min, Max and Var of an integer column.

    Mean is the sum over n, rounded down, and Var the sum of ``(c - Mean)^2`` over n,
    rounded down, with that Mean. Values have up to 38 digits and are exact for any
    64-bit numbers. Nulls are left out, and without numbers there are no rows.

    The input is read once. The sum of squares may exceed 38 digits, so it is kept in
    three parts, by the upper and lower half of each number, and each part is divided
    by n before they are put together; what the divisions leave is divided at the end.
    """
    c = F.col(col).cast("bigint")
    high, low = F.shiftright(c, 32), c.bitwiseAND(F.lit(2**32 - 1))
    parts = {"high": high * high, "mixed": high * low, "low": low.cast("decimal(10,0)") * low.cast("decimal(10,0)")}
    agg = df.agg(
        F.count(c).cast(_WHOLE).alias("n"),
        F.sum(c.cast("decimal(20,0)")).cast(_WHOLE).alias("sum"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        *[F.sum(square.cast("decimal(20,0)")).cast(_WHOLE).alias(part) for part, square in parts.items()],
    ).where(F.col("n") > 0)
    n, mean = F.col("n"), F.col("mean")
    weights = {"high": Decimal(2**64), "mixed": Decimal(2**33), "low": Decimal(1)}
    whole = sum((_floored(F.col(part), n) * weight for part, weight in weights.items()), F.lit(Decimal(0)))
    left = sum((F.pmod(F.col(part), n) * weight for part, weight in weights.items()), F.lit(Decimal(0)))
    stats = agg.withColumn("mean", _floored(F.col("sum"), n)).withColumn(
        "var", whole - mean * mean + _floored(left - 2 * mean * F.pmod(F.col("sum"), n), n)
    )
    named = [F.struct(F.lit(stat).alias("stat"), F.col(stat.lower()).cast(_WHOLE).alias("value")) for stat in STAT_ORDER]
    return stats.select(F.inline(F.array(*named)))


def stat_ordinal(stat: Column) -> Column:
    """Position of a stat label in the report order Mean, Sum, Min, Max, Var."""
    return F.array_position(F.array(*[F.lit(s) for s in STAT_ORDER]), stat)


def count_smaller(df: DataFrame, key: str, score: str, rank_col: str = "rank", few_scores: bool = False) -> DataFrame:
    """For each row, how many rows have a strictly smaller ``score`` (0-based competition rank).

    Rather than comparing every pair, rows are counted for each distinct score, the counts
    summed up in the order of the scores, and the sums joined back. Where almost every row
    has a score of its own, the sums are as many as the rows, so they are made in two
    levels: each range of scores is summed by itself, and starts from the total of the
    ranges before it. ``few_scores`` promises that one task can hold all distinct scores,
    and saves the extra step. Rows without a score are left out.
    """
    counts = df.where(F.col(score).isNotNull()).groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(_up_to_here(score, None if few_scores else "_range")), F.lit(0))
    if few_scores:
        smaller = counts.select(score, before.alias(rank_col))
    else:
        ranged = written(counts.repartitionByRange(score).withColumn("_range", F.spark_partition_id()), "score-counts")
        totals = sorted(ranged.groupBy("_range").agg(F.sum("_n")).collect())
        starts = zip([r for r, _ in totals], accumulate((n for _, n in totals), initial=0), strict=False)
        offsets = df.sparkSession.createDataFrame(list(starts), "_range int, _start long")
        smaller = ranged.join(F.broadcast(offsets), "_range").select(score, (before + F.col("_start")).alias(rank_col))
    return df.join(smaller, score).select(key, F.col(rank_col).cast("bigint").alias(rank_col))


def _up_to_here(score: str, within: str | None) -> WindowSpec:
    ordered = Window.partitionBy(within).orderBy(score) if within else Window.orderBy(score)
    return ordered.rowsBetween(Window.unboundedPreceding, -1)


def restricted_to(
    df: DataFrame, col: str, ids: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame | None:
    """Rows of ``df`` whose ``col`` is among ``ids`` (one column of 64-bit numbers), without moving ``df``.

    A short list is broadcast as it is. A long one is first packed into bitmaps, of which each
    covers 32,768 neighbouring numbers with 4 KB. None if these are too large to
    broadcast as well.
    """
    listed = ids.toDF("_id")
    few = bounded_broadcast(listed, max_rows, max_bytes)
    if few is not listed:
        return df.join(few, df[col] == few["_id"], "left_semi")
    number, place = F.bitmap_bucket_number("_id").alias("_map"), F.bitmap_bit_position("_id").alias("_bit")
    maps = listed.where("_id is not null").select(number, place).groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    packed = bounded_broadcast(maps, max_rows, max_bytes)
    if packed is maps:
        return None
    at = F.bitmap_bit_position(df[col])
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = df.join(packed, F.bitmap_bucket_number(df[col]) == packed["_map"])
    return met.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*[df[c] for c in df.columns])


def repeats_per_group(df: DataFrame, group: str, value: str, order: str) -> DataFrame:
    """Per ``group``: rows whose ``value`` equals the value of a row with a smaller ``order`` anywhere.

    First collapse to one row per (value, group) with partial aggregation, so a value
    repeated millions of times costs one row per map task. Then the first occurrence
    of each value is found among those few rows, and every other row is a repeat.
    Values are compared by their 16-byte MD5, so long texts are not exchanged.
    NULL values are never repeats.
    """
    per = (
        df.where(F.col(value).isNotNull())
        .groupBy(F.unhex(F.md5(value)).alias("_digest"), group)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_first"))
    )
    w = Window.partitionBy("_digest")
    flagged = per.select(
        group,
        (F.col("_rows") - F.when(F.col("_first") == F.min("_first").over(w), 1).otherwise(0)).alias(
            "_repeats"
        ),
    )
    return flagged.groupBy(group).agg(F.sum("_repeats").cast("bigint").alias("repeat_lines"))
