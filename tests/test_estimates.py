"""The one-pass estimates stay within their stated bounds of the exact counts."""

import pytest

from linetally.plans import links, titles, visits

FREQUENT = {
    "words": (titles.approx_top_titles, titles.title_count),
    "pages": (links.approx_top_popular_links, links.page_in_degree),
    "pairs": (visits.approx_top_visitor_pairs, visits.visit_pair_counts),
}


@pytest.mark.parametrize("what", sorted(FREQUENT))
def test_frequent_values(spark, data_root, what):
    estimate, exact = FREQUENT[what]
    folder = f"{data_root}/sf0.001"
    true = {r[0]: r[1] for r in exact(spark, folder).collect()}
    found = {r[0]: r[1] for r in estimate(spark, folder).collect()}
    total = sum(true.values())
    assert {key for key, n in true.items() if n * 1000 > total} <= set(found)
    for key, n in found.items():
        assert true[key] <= n <= true[key] + total / 2000
        assert true[key] * 2000 >= total


def test_distinct_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    labels = visits.visit_labels(spark, folder)
    near = visits.approx_distinct_visitors(spark, folder).first()
    assert near.visitors == pytest.approx(labels.select("visitor").distinct().count(), rel=0.02)
    assert near.visitees == pytest.approx(labels.select("visitee").distinct().count(), rel=0.02)
    words = titles.approx_distinct_words(spark, folder).first()[0]
    assert words == pytest.approx(titles.title_count(spark, folder).count(), rel=0.02)
