"""Link graph: parsing, in-degrees, orphans, top pages, league ranks and PageRank."""

import random
from bisect import bisect_left
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linetally.operators.relational import count_smaller, restricted_to, top_k
from linetally.operators.sketches import distinct_estimate, heavy_hitters
from linetally.operators.spreading import LinkedPages
from linetally.plans import links as L

EXAMPLE = ["1: 2 3 3", "2: 3 4", "3: 4", "5: 5", "6:", "7: 2 9", "", "1: 4"]


def link_lines(spark, lines):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_id bigint, line string")


def league_lines(spark, ids):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(ids)], "line_no bigint, line string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def parsed(spark):
    return L.parse_link_lines(link_lines(spark, EXAMPLE))


def test_in_degree_counts_repeats_and_self_links(parsed):
    assert rows(L.in_degree(L.link_edges(parsed))) == [(2, 2), (3, 3), (4, 3), (5, 1), (9, 1)]


def test_orphans_head_a_line_and_are_never_linked(parsed):
    assert rows(L.orphan_pages(parsed)) == [(1,), (6,), (7,)]


def test_orphans_equal_sources_except_targets(parsed):
    sources = parsed.select(F.col("src").alias("page_id"))
    targets = L.link_edges(parsed).select(F.col("dst").alias("page_id"))
    assert rows(L.orphan_pages(parsed)) == rows(sources.subtract(targets))


def test_top_linked_pages_count_first_then_greater_id(parsed):
    top = top_k(L.in_degree(L.link_edges(parsed)), "in_degree", "page_id", 3).select("in_degree", "page_id")
    assert [tuple(r) for r in top.collect()] == [(3, 4), (3, 3), (2, 2)]


@pytest.mark.parametrize(
    "league, expected",
    [
        (["2", "3", "4", "6", "9", "9", "42"], [(2, 1), (3, 2), (4, 2), (9, 0)]),
        (["2", "5", "9"], [(2, 2), (5, 0), (9, 0)]),
        (["2", "6"], [(2, 0)]),
        ([" 0002 ", "", "   ", "-7", "3"], [(2, 0), (3, 1)]),
    ],
)
def test_league_rank_counts_strictly_smaller_linked_members(spark, parsed, league, expected):
    ranks = L.popularity_league(L.link_edges(parsed), L.league_pages(league_lines(spark, league)))
    assert rows(ranks) == expected


def test_league_line_that_is_not_an_id_fails(spark, parsed):
    with pytest.raises(Exception, match="malformed league line"):
        L.league_pages(league_lines(spark, ["2", "x9"])).collect()


def test_league_in_degree_includes_unlinked_members(spark, parsed):
    league = L.league_pages(league_lines(spark, ["2", "6", "42", "4"]))
    assert rows(L.league_in_degree(L.link_edges(parsed), league)) == [(2, 2), (4, 3), (6, 0), (42, 0)]


def test_count_smaller_equals_zero_based_rank(spark):
    scores = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(scores, "key bigint, score bigint")
    ranked = df.select("key", (F.rank().over(Window.orderBy("score")) - 1).cast("bigint").alias("rank"))
    assert rows(count_smaller(df, "key", "score")) == rows(ranked)


@pytest.mark.parametrize("few_scores", [True, False])
def test_count_smaller_with_scores_that_all_differ(spark, few_scores):
    rng = random.Random(4)
    scores = [(i, rng.choice([None, 0.5, rng.random(), rng.random()])) for i in range(3000)]
    df = spark.createDataFrame(scores, "key bigint, score double")
    in_order = sorted(s for _, s in scores if s is not None)
    expected = sorted((k, bisect_left(in_order, s)) for k, s in scores if s is not None)
    assert rows(count_smaller(df, "key", "score", few_scores=few_scores)) == expected


def test_differing_scores_are_not_summed_in_one_task(spark, capsys):
    df = spark.range(1000).select(F.col("id").alias("key"), F.rand(1).alias("score"))
    capsys.readouterr()
    count_smaller(df, "key", "score").explain()
    assert "SinglePartition" not in capsys.readouterr().out


IDS = [0, 1, -1, 32768, 32769, -32768, -32769, 7, 2**63 - 1, -(2**63) + 1, 7]


# The broadcast limits make the league short, long with small bitmaps, and too large for both.
@pytest.mark.parametrize(("max_rows", "max_bytes"), [(100, 10**6), (8, 10**6), (8, 5000)])
def test_league_of_any_size_gives_the_same_links(spark, monkeypatch, capsys, max_rows, max_bytes):
    monkeypatch.setattr(L, "restricted_to", partial(restricted_to, max_rows=max_rows, max_bytes=max_bytes))
    league = spark.createDataFrame([(i,) for i in IDS], "page_id bigint")
    targets = [i + d for i in IDS[:9] for d in (-1, 0, 1) if abs(i + d) < 2**63] + [7, None]
    edges = spark.createDataFrame([(n, n, 1, t) for n, t in enumerate(targets)], "line_id bigint, pos int, src bigint, dst bigint")
    assert rows(L.league_edges(edges, league)) == [(n, n, 1, t) for n, t in enumerate(targets) if t in IDS]
    assert dict(rows(L.linked_league_pages(edges, league))) == Counter(t for t in targets if t in IDS)
    capsys.readouterr()
    L.linked_league_pages(edges, league).explain()
    plan = capsys.readouterr().out.splitlines()
    after_exchange = [below for line, below in pairwise(plan) if "Exchange hashpartitioning(dst" in line]
    assert after_exchange and all("HashAggregate" in line and "partial_count" in line for line in after_exchange)


def test_malformed_lines_are_quarantined_whole(spark):
    # Made-up malformed lines: letters, a tab, a comma and an id beyond 64 bits.
    lines = ["1: 2", "3: 4x", "5:\t6", "7, 8", "9: 99999999999999999999", "0042:0007  0042", "  ", "-3: -4"]
    df = link_lines(spark, lines)
    assert rows(L.link_line_rejects(df)) == [(2, "3: 4x"), (3, "5:\t6"), (4, "7, 8"), (5, "9: 99999999999999999999")]
    assert rows(L.parse_link_lines(df)) == [(1, 1, [2]), (6, 42, [7, 42]), (8, -3, [-4])]


def test_summary_row(spark):
    summary = L.link_graph_summary(link_lines(spark, EXAMPLE + ["bad line"]))
    assert summary.collect()[0].asDict() == {
        "lines": 9, "blank_lines": 1, "malformed_lines": 1, "valid_lines": 7, "sources": 6, "pages": 8,
        "edges": 10, "self_links": 1, "repeat_edges": 1, "orphans": 3,
    }


def test_flags_out_degree_and_dangling(parsed):
    assert rows(L.page_inbound_flags(parsed)) == [
        (1, True, False), (2, True, True), (3, True, True), (4, False, True), (5, True, True),
        (6, True, False), (7, True, False), (9, False, True),
    ]
    assert rows(L.page_out_degree(parsed)) == [(1, 2, 4), (2, 1, 2), (3, 1, 1), (5, 1, 1), (6, 1, 0), (7, 1, 2)]
    assert rows(L.dangling_targets(parsed)) == [(4, 3), (9, 1)]


def brute_force_page_rank(edges, nodes, d=0.85, tol=1e-12):
    index = {p: i for i, p in enumerate(sorted(nodes))}
    v = len(index)
    m = np.zeros((v, v))
    out = np.zeros(v)
    for s, t in edges:
        m[index[t], index[s]] += 1.0
        out[index[s]] += 1.0
    share = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    r = np.full(v, 1.0 / v)
    while True:
        nxt = (1 - d) / v + d * (share @ r + r[out == 0].sum() / v)
        if np.abs(nxt - r).max() < tol:
            return {p: nxt[i] for p, i in index.items()}
        r = nxt


@pytest.mark.parametrize("links_per_part", [L.LINKS_PER_PART, 1])
def test_page_rank_matches_power_iteration(spark, parsed, links_per_part):
    edges = [(r.src, r.dst) for r in L.link_edges(parsed).collect()]
    nodes = {p for e in edges for p in e} | {r.src for r in parsed.collect()}
    expected = brute_force_page_rank(edges, nodes)
    got = {r.page_id: r.score for r in L.page_rank(parsed, checkpoint_every=3, links_per_part=links_per_part).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p, s in expected.items():
        assert abs(got[p] - s) < 1e-8


def test_page_rank_needs_few_rounds(spark):
    # Pages that only link to themselves or each other keep plain rounds going for more than 100.
    lines = ["1: 1", "2: 3", "3: 2 2", "4: 1 5", "5: 6 2", "6: 4 7", "8: 8"]
    parsed = L.parse_link_lines(link_lines(spark, lines))
    expected = brute_force_page_rank([(r.src, r.dst) for r in L.link_edges(parsed).collect()], range(1, 9))
    got = {r.page_id: r.score for r in L.page_rank(parsed, max_iterations=40).collect()}
    assert got.keys() == expected.keys() and all(abs(got[p] - s) < 1e-8 for p, s in expected.items())


def test_page_rank_takes_one_job_a_round(spark):
    parsed = L.parse_link_lines(link_lines(spark, ["1: 1", "2: 3", "3: 2 2", "4: 1 5", "5: 6 2", "6: 4 7", "8: 8"]))
    spark.sparkContext.setJobGroup("rank-rounds", "")
    L.page_rank(parsed, max_iterations=5, checkpoint_every=100)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("rank-rounds")
    spark.sparkContext.setJobGroup("", "")
    assert 0 < len(jobs) < 18


@pytest.mark.parametrize("links_per_part", [1, 40, 10**6])
def test_shares_arrive_along_every_link(spark, links_per_part):
    rng = random.Random(7)
    ids = [-(2**63) + 1, -8, 0, 8, 16, 2**40, 2**63 - 1, *range(100, 120)]
    lists = [(rng.choice(ids), rng.choices(ids, k=rng.randrange(5))) for _ in range(60)]
    pages = LinkedPages(spark.createDataFrame(lists, "src long, dsts array<long>"), links_per_part)
    share = {p: float(n) for n, p in enumerate(ids)}
    expected = dict.fromkeys({p for src, dsts in lists for p in (src, *dsts)}, 0.0)
    for src, dsts in lists:
        for dst in dsts:
            expected[dst] += share[src]
    counts = pages.spread(
        lambda block: np.array([share[p] for p in block["page_id"].tolist()]),
        lambda block, sums: block | {"sums": sums},
        lambda block: [len(block["sums"]), block["out"].sum()],
    )
    assert counts.sum(axis=0).tolist() == [len(expected), sum(len(dsts) for _, dsts in lists)]
    assert dict(rows(pages.table("sums"))) == expected
    pages.release()


def test_page_rank_that_does_not_converge_fails(parsed):
    with pytest.raises(RuntimeError, match="not converged"):
        L.page_rank(parsed, max_iterations=2)


def test_top_pages_by_rank_put_the_greater_of_equals_first(spark):
    scores = spark.createDataFrame([(1, 0.2), (2, 0.2 + 1e-16), (3, 0.5), (4, 0.1)], "page_id long, score double")
    assert [r.page_id for r in L.page_rank_top(scores, 3).collect()] == [3, 2, 1]


def test_top_pages_by_rank_need_few_rounds(spark):
    # Page 1 keeps what it gets, which plain rounds follow for more than 100.
    parsed = L.parse_link_lines(link_lines(spark, ["1: 1", "2: 3 1", "3: 2", "4: 2"]))
    top = L.page_rank_top(L.page_rank(parsed, max_iterations=40), 2).collect()
    assert [r.page_id for r in top] == [1, 2] and top[0].score > top[1].score


def test_components_join_links_either_way(spark):
    parsed = L.parse_link_lines(link_lines(spark, ["5: 2", "-1: 2", "7:", "8: 8 9", "x: 7 8"]))
    assert rows(L.page_components(parsed)) == [(-1, -1, 3), (2, -1, 3), (5, -1, 3), (7, 7, 1), (8, 8, 2), (9, 8, 2)]


def test_edges_keep_their_positions(spark):
    parsed = L.parse_link_lines(link_lines(spark, ["4: 007 -2  7"]))
    assert rows(L.link_edges(parsed).select("pos", "src", "dst")) == [(0, 4, 7), (1, 4, -2), (2, 4, 7)]


def test_frequent_large_ids_stay_exact_beside_nulls(spark):
    ids = [2**60 + 1] * 700 + [None] * 200 + list(range(100_000, 150_000, 1)) * 1
    found = heavy_hitters(spark.createDataFrame([(i,) for i in ids], "id long"), "id", "n", support=(1, 100), error=(1, 200)).collect()
    assert [r.id for r in found] == [2**60 + 1] and 700 <= found[0].n <= 700 + len(ids) // 200


def test_distinct_estimate_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), (None,), ("",)], "w string")
    assert df.agg(distinct_estimate("w")).first()[0] == 2


def test_page_rank_of_no_pages_is_empty(spark):
    assert L.page_rank(L.parse_link_lines(link_lines(spark, ["", "x"]))).count() == 0


def test_approximate_top_pages_bounds(spark):
    # One hub takes most links, a few pages get a steady share, and a long tail gets one each.
    lines = [f"{i}: 1 1 2 {1000 + i}" + (" 3" if i % 2 else "") for i in range(3000)]
    parsed = L.parse_link_lines(link_lines(spark, lines).repartition(7))
    edges = L.link_edges(parsed)
    e = edges.count()
    true = dict(tuple(r) for r in L.in_degree(edges).collect())
    approx = dict(
        tuple(r) for r in L.heavy_hitters(edges.select(F.col("dst").alias("page_id")), "page_id", "est").collect()
    )
    for page, c in true.items():
        if c > 0.001 * e:
            assert page in approx
        if c < 0.0005 * e:
            assert page not in approx
    for page, est in approx.items():
        assert true[page] <= est <= true[page] + 0.0005 * e


def test_distinct_page_estimate_within_two_percent(spark):
    lines = [f"{i}: {i + 1} {2 * i}" for i in range(20000)]
    parsed = L.parse_link_lines(link_lines(spark, lines))
    ids = parsed.select(F.explode(F.concat(F.array("src"), "dsts")).alias("id"))
    ids_d = parsed.select(F.explode("dsts").alias("id"))
    exact_pages, exact_linked = ids.distinct().count(), ids_d.distinct().count()
    est = L.distinct_page_estimates(parsed).collect()[0]
    assert abs(est.pages - exact_pages) <= 0.02 * exact_pages
    assert abs(est.linked_pages - exact_linked) <= 0.02 * exact_linked


def test_distinct_estimates_of_an_empty_graph_are_zero(spark):
    est = L.distinct_page_estimates(L.parse_link_lines(link_lines(spark, [""]))).collect()[0]
    assert (est.pages, est.linked_pages) == (0, 0)


def test_related_pages(spark):
    lines = ["1: 10 10 20 30", "2: 10 20", "3: 10 40", "4: 30", "10: 10", "5: 50"]
    parsed = L.parse_link_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    league = spark.createDataFrame([(10,), (50,), (99,)], "page_id long")
    # Pages 1, 2, 3 and 10 link to page 10.
    found = {tuple(r) for r in L.related_pages(L.link_edges(parsed), league).collect()}
    assert found == {(10, 20, 2, 0.5), (10, 40, 1, 0.25), (10, 30, 1, 0.2)}
    best = L.related_pages(L.link_edges(parsed), league, 1).collect()
    assert [tuple(r) for r in best] == [(10, 20, 2, 0.5)]
    with pytest.raises(ValueError, match="N must be"):
        L.league_related_pages(spark, "no such folder", 0)


def test_related_pages_ties_go_to_the_greater_page(spark):
    parsed = L.parse_link_lines(spark.createDataFrame([(1, "1: 5 6 7 -8"), (2, "2: 5 6 7 -8")], "line_id long, line string"))
    league = spark.createDataFrame([(5,)], "page_id long")
    found = L.related_pages(L.link_edges(parsed), league, 2).collect()
    assert {r.related_id for r in found} == {6, 7}
