"""The nine headline jobs run from text files to text files.

These take the paths of the original line-oriented files (title files, a stop-word
file, a delimiter file, adjacency files, a league file, visit exports) instead of
Parquet tables, and write the text outputs. Each output folder must not exist
unless ``overwrite`` is given. Files may have any size. Where an id is needed (visit
sampling, rejected lines), lines are numbered by their position in the input, files
in name order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import LINE_ENDS
from linetally.functions.times import HOUR_MINUTE, MINUTE_HOUR
from linetally.operators.relational import check_top_n, integer_stats, top_k
from linetally.operators.sampling import check_percentage
from linetally.plans import links as L
from linetally.plans import titles as T
from linetally.plans import visits as V
from linetally.sources.textio import read_lines, read_numbered_lines, read_whole_file


def count_title_words(
    spark: SparkSession, titles: str, stop_words: str | None = None, delimiters: str | None = None
) -> DataFrame:
    """word, count over the text files under ``titles``, of any number and size.

    Without a stop-word or delimiter file the built-in ones apply.
    """
    if stop_words:
        stop = read_lines(spark, stop_words, "word")
    else:
        stop = spark.createDataFrame([(w,) for w in T.DEFAULT_STOP_WORDS], "word string")
    separators = read_whole_file(spark, delimiters) if delimiters else T.DEFAULT_DELIMITERS
    return T.count_words(read_lines(spark, titles, "text"), stop, separators + LINE_ENDS)


def title_count_files(
    spark: SparkSession,
    titles: str,
    out: str,
    stop_words: str | None = None,
    delimiters: str | None = None,
    overwrite: bool = False,
) -> None:
    """Write ``word<TAB>count`` for every non-stop word, in word order."""
    T.write_word_counts(count_title_words(spark, titles, stop_words, delimiters), out, overwrite)


def top_titles_files(
    spark: SparkSession,
    titles: str,
    out: str,
    stop_words: str | None = None,
    delimiters: str | None = None,
    n: int = 10,
    overwrite: bool = False,
) -> None:
    """Write the ``n`` most frequent words as ``word<TAB>count``, most frequent first."""
    check_top_n(n)
    counts = count_title_words(spark, titles, stop_words, delimiters)
    T.write_top_words(top_k(counts, "count", "word", n), out, overwrite)


def top_title_statistics_files(
    spark: SparkSession,
    titles: str,
    out: str,
    stop_words: str | None = None,
    delimiters: str | None = None,
    n: int = 10,
    overwrite: bool = False,
) -> None:
    """Write Mean, Sum, Min, Max and Var of the ``n`` largest counts as ``stat<TAB>value``."""
    check_top_n(n)
    top = top_k(count_title_words(spark, titles, stop_words, delimiters), "count", "word", n)
    T.write_stats(integer_stats(top, "count"), out, overwrite)


def _link_lines(spark: SparkSession, adjacency: str) -> DataFrame:
    """Adjacency lines with an id that is unique but says nothing about their place."""
    return read_lines(spark, adjacency, "line").withColumn("line_id", F.monotonically_increasing_id())


def orphan_pages_files(
    spark: SparkSession, adjacency: str, out: str, rejects: str | None = None, overwrite: bool = False
) -> None:
    """Write orphan page ids in ascending order; malformed lines go to ``rejects`` when given."""
    lines = _link_lines(spark, adjacency)
    L.write_orphans(L.orphan_pages(L.parse_link_lines(lines)), out, overwrite)
    if rejects:
        L.write_rejects(L.link_line_rejects(read_numbered_lines(spark, adjacency, "line")), rejects, overwrite)


def top_popular_links_files(
    spark: SparkSession, adjacency: str, out: str, n: int = 10, overwrite: bool = False
) -> None:
    """Write the ``n`` most-linked pages as ``in_degree<TAB>page_id``, highest first."""
    check_top_n(n)
    degrees = L.in_degree(L.link_edges(L.parse_link_lines(_link_lines(spark, adjacency))))
    L.write_top_links(top_k(degrees, "in_degree", "page_id", n), out, overwrite)


def popularity_league_files(
    spark: SparkSession, adjacency: str, league: str, out: str, overwrite: bool = False
) -> None:
    """Write ``page_id<TAB>rank`` for every linked league page, by page id."""
    edges = L.link_edges(L.parse_link_lines(_link_lines(spark, adjacency)))
    members = L.league_pages(read_lines(spark, league, "line"))
    L.write_league(L.popularity_league(edges, members), out, overwrite)


def _visits(spark: SparkSession, visits: str) -> DataFrame:
    return V.parse_visit_lines(read_numbered_lines(spark, visits, "line"))


def percentage_sample_files(
    spark: SparkSession, visits: str, out: str, percentage: int = 10, seed: int = 42, overwrite: bool = False
) -> None:
    """Write the exact-size sample of complete records as comma-joined lines."""
    check_percentage(percentage)
    V.write_sample(V.percentage_sample(_visits(spark, visits), percentage, seed), out, overwrite)


def top_visitors_files(
    spark: SparkSession,
    visits: str,
    out: str,
    percentage: int = 90,
    seed: int = 42,
    n: int = 10,
    overwrite: bool = False,
) -> None:
    """Write the ``n`` most frequent visitor/visitee pairs of the sample as ``pair<TAB>count``."""
    check_percentage(percentage)
    check_top_n(n)
    labelled = V.with_labels(V.sample_records(_visits(spark, visits), percentage, seed))
    V.write_pairs(top_k(V.pair_counts(labelled), "count", "pair", n), out, overwrite)


def visitor_statistics_files(
    spark: SparkSession,
    visits: str,
    out: str,
    percentage: int = 90,
    seed: int = 42,
    clock: str = HOUR_MINUTE,
    overwrite: bool = False,
) -> None:
    """Write the visitor report of the sample, ordered by visitor.

    Times print as ``MM/dd/yyyy HH:mm``; under the minutes-first clock they print as
    ``MM/dd/yyyy mm:HH``, the same field order the times were read in.
    """
    check_percentage(percentage)
    time_col = {HOUR_MINUTE: "visit_ts_hm", MINUTE_HOUR: "visit_ts_mh"}[clock]
    sample = V.sample_records(_visits(spark, visits), percentage, seed)
    V.write_report(V.visitor_stats(V.with_times(V.with_labels(sample)), time_col), out, clock, overwrite)
