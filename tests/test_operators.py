"""Domain-neutral operators: compute-once columns, spreading, per-group top-k,
repeat counting, Bernoulli sampling and broadcast checks."""

import math

from pyspark.sql import functions as F

from linetally.operators.relational import (
    bounded_broadcast,
    computed_once,
    repeats_per_group,
    top_k_per_group,
)
from linetally.operators.sampling import bernoulli_sample
from linetally.sources.tables import spread


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_computed_once_adds_columns_and_keeps_rows(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, None), (3, "c")], "id bigint, s string")
    out = computed_once(df, {"parts": F.split(F.coalesce("s", F.lit("")), ","), "n": F.length("s")})
    assert out.columns == ["id", "s", "parts", "n"]
    assert rows(out.where(F.size("parts") > 1)) == [(1, "a,b", ["a", "b"], 3)]
    assert out.count() == 3


def test_spread_only_reshuffles_too_few_splits(spark):
    one = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(one, 4)
    assert spread_out.rdd.getNumPartitions() == 4
    assert rows(spread_out) == rows(one)
    many = spark.range(0, 1000, numPartitions=6)
    assert spread(many, 4) is many


def test_top_k_per_group_with_a_hot_group(spark):
    # One group holds most rows; each group keeps its best two, ties to the greater key.
    data = [("hot", f"k{i:03d}", i % 50) for i in range(900)] + [("cold", "x", 1), ("cold", "y", 1), ("cold", "z", 0)]
    df = spark.createDataFrame(data, "g string, key string, score bigint").repartition(5)
    got = rows(top_k_per_group(df, "g", "score", "key", 2))
    assert got == sorted([("cold", "y", 1), ("cold", "x", 1), ("hot", "k899", 49), ("hot", "k849", 49)])


def test_repeats_count_every_copy_after_the_first_anywhere(spark):
    data = [(1, "f1", "a"), (2, "f1", "a"), (3, "f2", "a"), (4, "f2", "b"), (5, "f2", None), (6, "f2", None), (7, "f3", "c")]
    df = spark.createDataFrame(data, "id bigint, g string, v string")
    assert rows(repeats_per_group(df, "g", "v", "id")) == [("f1", 1), ("f2", 1), ("f3", 0)]


def test_bernoulli_sample_size_and_repeatability(spark):
    n, p = 20000, 10
    df = spark.range(0, n).select(F.col("id").alias("line_id"))
    first = {r.line_id for r in bernoulli_sample(df, p, seed=3).collect()}
    again = {r.line_id for r in bernoulli_sample(df.repartition(7), p, seed=3).collect()}
    assert first == again
    expected = n * p / 100
    assert abs(len(first) - expected) <= 4 * math.sqrt(expected * (1 - p / 100))
    assert bernoulli_sample(df, 0).count() == 0
    assert bernoulli_sample(df, 100).count() == n


def test_bounded_broadcast_checks_the_size(spark, capsys):
    small = spark.range(0, 10).select(F.col("id").alias("k"))
    big = spark.range(0, 50).select(F.col("id").alias("k"))
    facts = spark.range(0, 100).select(F.col("id").alias("k"))
    capsys.readouterr()
    facts.join(bounded_broadcast(small, max_rows=20), "k").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert bounded_broadcast(big, max_rows=20) is big


def test_heavy_hitters_count_nulls_in_the_total_and_handle_empty_input(spark):
    from linetally.operators.sketches import heavy_hitters

    # 600 NULL keys, 300 of "a", 100 of "b": "b" is 10% of 1000 rows.
    data = [(None,)] * 600 + [("a",)] * 300 + [("b",)] * 100
    df = spark.createDataFrame(data, "k string").repartition(3)
    got = dict(tuple(r) for r in heavy_hitters(df, "k", "est", support=(1, 20), error=(1, 40)).collect())
    assert set(got) == {"a", "b"}
    assert 300 <= got["a"] <= 300 + 1000 // 40 and 100 <= got["b"] <= 100 + 1000 // 40
    empty = spark.createDataFrame([], "k string")
    assert heavy_hitters(empty, "k", "est").count() == 0
