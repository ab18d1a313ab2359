"""Clicks from the league, on hand-made graphs and against a plain breadth-first search."""

from collections import defaultdict, deque

from linetally.plans.links import click_distance, league_click_distance, league_pages, link_edges, parse_link_lines
from linetally.sources.tables import read_table


def distances(spark, lines, league):
    parsed = parse_link_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    rows = click_distance(parsed, spark.createDataFrame([(p,) for p in league], "page_id long")).collect()
    assert len({r.page_id for r in rows}) == len(rows)
    return {r.page_id: r.clicks for r in rows}


def test_shortest_path_from_any_league_page(spark):
    lines = ["1: 2 2 1", "2: 3", "3: 4 1", "7: 4", "4: 5", "8: 9", "bad: x", ""]
    # Page 99 is in the league but not in the graph; 8 and 9 can't be reached.
    assert distances(spark, lines, [1, 1, 7, 99]) == {1: 0, 7: 0, 2: 1, 4: 1, 3: 2, 5: 2}
    assert distances(spark, lines, [99]) == {}
    assert distances(spark, [], [1]) == {}


def test_long_path(spark):
    assert distances(spark, [f"{i}: {i + 1}" for i in range(22)], [0]) == {i: i for i in range(23)}


def test_same_as_breadth_first_search(spark, data_root):
    folder = f"{data_root}/sf0.001"
    after = defaultdict(set)
    for r in link_edges(parse_link_lines(read_table(spark, folder, "link_lines"))).collect():
        after[r.src].add(r.dst)
    pages = set(after).union(*after.values())
    league = {r.page_id for r in league_pages(read_table(spark, folder, "league_lines")).collect()}
    want = dict.fromkeys(league & pages, 0)
    todo = deque(want)
    while todo:
        page = todo.popleft()
        for near in after[page] - want.keys():
            want[near] = want[page] + 1
            todo.append(near)
    assert {r.page_id: r.clicks for r in league_click_distance(spark, folder).collect()} == want
