"""The places of pages around the core, against plain searches in small random graphs."""

import random
from collections import Counter

import pytest

from linetally.plans.links import page_bow_tie, parse_link_lines


def plain_bow_tie(links):
    pages = {p for src, dsts in links.items() for p in (src, *dsts)}
    reach = {}
    for page in pages:
        seen, todo = {page}, [page]
        while todo:
            fresh = set(links.get(todo.pop(), ())) - seen
            seen |= fresh
            todo += fresh
        reach[page] = seen
    group = {p: min(q for q in reach[p] if p in reach[q]) for p in pages}
    sizes = Counter(group.values())
    core = min(sizes, key=lambda g: (-sizes[g], g))

    def place(p):
        return "core" if group[p] == core else "in" if core in reach[p] else "out" if p in reach[core] else "apart"

    return {(p, group[p], sizes[group[p]], place(p)) for p in pages}


def found(spark, links):
    lines = [f"{src}: {' '.join(map(str, dsts))}" for src, dsts in links.items()]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = page_bow_tie(parse_link_lines(table)).collect()
    assert len({r.page_id for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize(("seed", "pages", "links"), [(1, 60, 70), (2, 40, 60)])
def test_random_graphs(spark, seed, pages, links):
    draw, graph = random.Random(seed), {}
    for _ in range(links):
        graph.setdefault(draw.randrange(pages), []).append(draw.randrange(pages))
    assert found(spark, graph) == plain_bow_tie(graph)


def test_small_shapes(spark):
    # Two equal circles joined by a path, a self-link, and a page without links.
    graph = {5: [6], 6: [5, 7, 7], 7: [2], 2: [3], 3: [2, 9], 11: [11], 12: []}
    assert found(spark, graph) == plain_bow_tie(graph)
    assert found(spark, {1: [2], 2: [3]}) == {(1, 1, 1, "core"), (2, 2, 1, "out"), (3, 3, 1, "out")}
    assert found(spark, {}) == set()


def test_busiest_page_outside_the_largest_group(spark):
    graph = {1: [2] * 5, 2: [1] * 5 + [20], 20: [10], 10: [11], 11: [12, 30], 12: [10], 40: [1]}
    assert found(spark, graph) == plain_bow_tie(graph)
