"""Word counting: tokenising, stop words, counts, top N and integer statistics."""

import pytest
from pyspark.sql import functions as F

from linetally.functions.text import LINE_ENDS
from linetally.operators.relational import integer_stats, top_k
from linetally.plans import titles as T
from linetally.sources.textio import read_count_file

DEFAULT_DELIMITERS = T.DEFAULT_DELIMITERS + LINE_ENDS
DEFAULT_STOP_WORDS = T.DEFAULT_STOP_WORDS

EXAMPLE = [
    "The_Red_Fox",
    "Red-Fox (film)",
    "A Tale of the red Sea",
    "Fox, sea; FOX!",
    "Ocean's_End",
]


def lines_df(spark, texts, src_file="titles.txt"):
    rows = [(i + 1, src_file, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, src_file string, text string")


def stop_df(spark, words=DEFAULT_STOP_WORDS):
    return spark.createDataFrame([(i + 1, w) for i, w in enumerate(words)], "line_no bigint, word string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_fold_case_and_keep_apostrophes(spark):
    counts = T.count_words(lines_df(spark, EXAMPLE), stop_df(spark), DEFAULT_DELIMITERS)
    assert rows(counts) == [
        ("end", 1), ("film", 1), ("fox", 4), ("ocean's", 1), ("red", 3), ("sea", 2), ("tale", 1)
    ]


def test_top_n_breaks_ties_to_the_greater_word(spark):
    counts = T.count_words(lines_df(spark, EXAMPLE), stop_df(spark), DEFAULT_DELIMITERS)
    top = top_k(counts, "count", "word", 4)
    assert [tuple(r) for r in top.collect()] == [("fox", 4), ("red", 3), ("sea", 2), ("tale", 1)]


@pytest.mark.parametrize(
    "n, expected",
    [
        (4, {"Mean": 2, "Sum": 10, "Min": 1, "Max": 4, "Var": 1}),
        # floor of the population variance would be 1; the floored mean gives 2
        (7, {"Mean": 1, "Sum": 13, "Min": 1, "Max": 4, "Var": 2}),
        # fewer distinct words than N: statistics over the words present
        (10, {"Mean": 1, "Sum": 13, "Min": 1, "Max": 4, "Var": 2}),
    ],
)
def test_integer_statistics_of_top_counts(spark, n, expected):
    counts = T.count_words(lines_df(spark, EXAMPLE), stop_df(spark), DEFAULT_DELIMITERS)
    stats = integer_stats(top_k(counts, "count", "word", n), "count")
    assert dict(tuple(r) for r in stats.collect()) == expected


def test_statistics_of_nothing_is_no_rows(spark):
    empty = spark.createDataFrame([], "word string, count bigint")
    assert integer_stats(empty, "count").count() == 0


def test_statistics_match_two_pass_arithmetic_on_large_counts(spark):
    values = [3_000_000_000, 7, 46_341, 2**31, 5]
    df = spark.createDataFrame([(v,) for v in values], "count bigint")
    n = len(values)
    mean = sum(values) // n
    var = sum((v - mean) ** 2 for v in values) // n
    got = dict(tuple(r) for r in integer_stats(df, "count").collect())
    assert got == {"Mean": mean, "Sum": sum(values), "Min": min(values), "Max": max(values), "Var": var}


@pytest.mark.parametrize(
    "values",
    [
        [1, 2**61 + 1],
        [2**63 - 1, 2**63 - 1],
        [0, 2**63 - 1],
        [2**63 - 1] * 50 + [0] * 49,
        [-(2**63), 2**63 - 1, -1],
        [2**32 - 1, 2**32, 2**32 + 1, 2**31],
        [-7, -8],
    ],
)
def test_statistics_are_exact_for_any_64_bit_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "count bigint")
    n, mean = len(values), sum(values) // len(values)
    var = sum((v - mean) ** 2 for v in values) // n
    stats = integer_stats(df, "count")
    assert stats.dtypes == [("stat", "string"), ("value", "decimal(38,0)")]
    expected = {"Mean": mean, "Sum": sum(values), "Min": min(values), "Max": max(values), "Var": var}
    assert {r.stat: int(r.value) for r in stats.collect()} == expected


def test_stop_words_match_trimmed_token_exactly_as_written(spark):
    # Entries with upper case or surrounding spaces never match; the token is trimmed first.
    stop = stop_df(spark, ["The", "of ", "fox", "", "   ", "fox"])
    # A kept token is emitted untrimmed.
    texts = ["the Fox of of", "\x01fox\x02 red \x0bof"]
    counts = T.count_words(lines_df(spark, texts), stop, DEFAULT_DELIMITERS)
    assert rows(counts) == [("\x0bof", 1), ("of", 2), ("red", 1), ("the", 1)]


def test_odd_lines_give_no_words_or_split_at_line_ends(spark):
    texts = [None, "", "   ", "-_-,:/", " lead\ttab\r\nnext line ", "İstanbul ΣΟΦΟΣ 東京 xyz's 42"]
    tokens = T.title_tokens(lines_df(spark, texts), DEFAULT_DELIMITERS)
    got = [tuple(r) for r in tokens.orderBy("line_id", "pos").collect()]
    assert [w for line, _, w in got if line == 5] == ["lead", "tab", "next", "line"]
    assert {line for line, _, _ in got} == {5, 6}
    words6 = [w for line, _, w in got if line == 6]
    assert words6[2:] == ["東京", "xyz's", "42"]


def test_stop_words_removed_keep_positions(spark):
    lines = lines_df(spark, ["a red fox and the sea"])
    words = T.drop_stop_words(T.title_tokens(lines, DEFAULT_DELIMITERS), stop_df(spark))
    assert [tuple(r) for r in words.orderBy("pos").collect()] == [(1, 1, "red"), (1, 2, "fox"), (1, 5, "sea")]


def test_counts_do_not_depend_on_partitioning(spark):
    texts = [f"w{i % 13} w{i % 7} shared" for i in range(500)]
    lines = lines_df(spark, texts)
    a = rows(T.count_words(lines, stop_df(spark), DEFAULT_DELIMITERS))
    b = rows(T.count_words(lines.repartition(17), stop_df(spark), DEFAULT_DELIMITERS))
    assert a == b and sum(c for _, c in a) == 1500


def test_top_per_file_and_line_frequency(spark):
    lines = lines_df(spark, ["red red fox", "fox sea"], "a.txt").unionByName(
        spark.createDataFrame([(10, "b.txt", "sea sea sea red")], "line_id bigint, src_file string, text string")
    )
    per_file = T.top_k_per_group(
        T.kept_words(lines, stop_df(spark), DEFAULT_DELIMITERS, "src_file").groupBy("src_file", "word").count(),
        "src_file", "count", "word", 1,
    )
    assert rows(per_file) == [("a.txt", "red", 2), ("b.txt", "sea", 3)]
    freq = T.word_line_frequency(lines, stop_df(spark), DEFAULT_DELIMITERS)
    assert rows(freq) == [("fox", 2, 2), ("red", 2, 3), ("sea", 2, 4)]


def test_line_quality_counts(spark):
    texts = [None, "", "the a", "red fox", "red fox", "-- --", "red fox"]
    quality = T.title_line_quality(lines_df(spark, texts), stop_df(spark), DEFAULT_DELIMITERS)
    assert [r.asDict() for r in quality.collect()] == [
        {"src_file": "titles.txt", "lines": 7, "null_lines": 1, "wordless_lines": 3,
         "stop_only_lines": 1, "repeat_lines": 2}
    ]


def test_delimiter_set_and_loading(spark):
    files = spark.createDataFrame([(1, "d", " ,\n,")], "file_id bigint, name string, content string")
    got = rows(T.delimiter_set(files))
    assert got == [(1, "\n", 10), (1, " ", 32), (1, ",", 44)]
    assert T.load_delimiters(files) == " ,\n," + LINE_ENDS
    with pytest.raises(ValueError):
        T.load_delimiters(files, 2)


def test_count_file_round_trip(spark, scratch_dir):
    counts = T.count_words(lines_df(spark, EXAMPLE), stop_df(spark), DEFAULT_DELIMITERS)
    path = f"{scratch_dir}/counts"
    T.write_word_counts(counts, path)
    with open(next(p for p in __import__("glob").glob(f"{path}/part-*") if __import__("os").path.getsize(p))) as fh:
        first = fh.readline()
    assert "\t" in first
    back = read_count_file(spark, path).select(F.col("key").alias("word"), "count")
    assert rows(back) == rows(counts)
    with pytest.raises(Exception):
        T.write_word_counts(counts, path)


def test_top_n_must_be_positive(spark):
    counts = spark.createDataFrame([("a", 1)], "word string, count bigint")
    for bad in (0, -1, 2.5, True):
        with pytest.raises(ValueError):
            top_k(counts, "count", "word", bad)


def test_line_quality_join_path_matches_inline_path(spark, monkeypatch):
    texts = [None, "", "the a", "red fox", "red fox", "-- --", "The A an", "of"]
    lines = lines_df(spark, texts)
    inline = rows(T.title_line_quality(lines, stop_df(spark), DEFAULT_DELIMITERS))
    # Pretend the stop-word list is too large to write into the expression.
    monkeypatch.setattr(T, "small_values", lambda df, col: None)
    joined = rows(T.title_line_quality(lines, stop_df(spark), DEFAULT_DELIMITERS))
    assert inline == joined == [("titles.txt", 8, 1, 3, 3, 1)]
    empty_stop = spark.createDataFrame([], "line_no bigint, word string")
    monkeypatch.undo()
    assert rows(T.title_line_quality(lines, empty_stop, DEFAULT_DELIMITERS)) == [("titles.txt", 8, 1, 3, 0, 1)]


def test_stop_word_entries_are_kept_as_written(spark):
    lines = spark.createDataFrame([(1, "The"), (2, "of "), (3, "of "), (4, ""), (5, None)], "line_no long, word string")
    assert sorted(r.word for r in T.stop_word_list(lines).collect()) == ["", "The", "of "]


def test_neighbouring_words_and_their_lift(spark):
    lines = spark.createDataFrame([(1, "red fox the red fox"), (2, "Red sea"), (3, "fox"), (4, None)], "line_id long, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    got = sorted(tuple(r) for r in T.title_word_pairs(lines, stop, DEFAULT_DELIMITERS).collect())
    assert got == [("red", "fox", 2, 1.0), ("red", "sea", 1, 1.0)]
