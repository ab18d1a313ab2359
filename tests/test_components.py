"""Connected components against a plain union-find."""

import random

import pytest
from pyspark.sql import functions as F

from linetally.operators.components import PlacedLinks, connected_components, steps_from


def by_union(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_random_graph_chain_and_hub(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2000 + i) for i in range(50)] + [(-5, -5)]
    got = connected_components(spark.createDataFrame([*pairs, pairs[0], (7, None)], "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == by_union(pairs)


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("links_per_part", [2, 100])
def test_following_links_moves_only_nodes(spark, links_per_part):
    links = spark.createDataFrame([(1, n) for n in range(2, 9)] + [(2, 9), (9, 10), (11, 1)], "src long, dst long")
    placed = PlacedLinks(links, links.groupBy("src").agg(F.count("*").alias("n")), links_per_part=links_per_part)
    start = spark.createDataFrame([(1,)], "node long")
    want = {1: 0, **dict.fromkeys(range(2, 9), 1), 9: 2, 10: 3}
    assert {r.node: r.steps for r in steps_from(placed, start).collect()} == want
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as with many nodes
    try:
        followed = placed.followed(start.select(F.col("node").alias("src")))
        above_cache = followed._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    finally:
        spark.conf.set(broadcast, before)
    assert above_cache.count("Exchange hashpartitioning") == 1  # the nodes alone
    placed.release()
