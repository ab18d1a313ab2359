"""Physical plans: top-k stays per task, side tables are broadcast, scans read only needed
columns, and no job evaluates Python row by row or compares all pairs."""

import pytest

from linetally.plans import links, titles, visits

NO_PYTHON_JOBS = [
    titles.title_count,
    titles.top_titles,
    titles.word_line_frequency_job,
    titles.title_line_quality_job,
    links.orphan_pages_job,
    links.top_popular_links,
    links.popularity_league_job,
    links.link_graph_summary_job,
    visits.visitor_statistics_all,
    visits.top_visitees,
    visits.daily_visits_by_host_job,
    visits.visit_line_quality_job,
]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", NO_PYTHON_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pairwise_joins(spark, data_root, capsys, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_k_is_take_ordered(spark, data_root, capsys):
    text = plan_text(titles.top_titles(spark, f"{data_root}/sf0.001"), capsys)
    assert "TakeOrderedAndProject" in text
    assert "BroadcastHashJoin" in text  # the stop words


def test_scan_reads_only_needed_columns(spark, data_root, capsys):
    text = plan_text(links.orphan_pages_job(spark, f"{data_root}/sf0.001"), capsys)
    assert "ReadSchema: struct<line:string>" in text
    text = plan_text(visits.duplicate_visit_lines_job(spark, f"{data_root}/sf0.001"), capsys)
    assert "PushedFilters: [IsNotNull(line)]" in text


def test_word_line_frequency_exchanges_words_only(spark, data_root, capsys):
    text = plan_text(titles.word_line_frequency_job(spark, f"{data_root}/sf0.001"), capsys)
    # One exchange of words, and one for the distinct stop words.
    assert text.count("hashpartitioning") == 2 and "hashpartitioning(line_id" not in text
