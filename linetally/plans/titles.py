"""Word counting over title lines.

A title line is split at every delimiter character (the delimiter file plus line
ends); each maximal run of other characters is a token, lower-cased. A token is a
stop word when, trimmed of characters at or below U+0020, it equals an entry of the
stop-word file exactly as written. Counting is a ``groupBy`` whose partial
aggregation absorbs very frequent words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import LINE_ENDS, java_trim, split_tokens
from linetally.operators.relational import (
    bounded_broadcast,
    check_top_n,
    computed_once,
    integer_stats,
    repeats_per_group,
    small_values,
    stat_ordinal,
    top_k,
    top_k_per_group,
)
from linetally.operators.sketches import distinct_estimate, heavy_hitters
from linetally.sources.tables import read_table
from linetally.session import ensure_checkpoint_dir, new_work_dir
from linetally.sources.textio import read_count_file, write_tsv

DEFAULT_DELIMITER_FILE = 1

# What separates and what is left out when no delimiter or stop-word file is given.
DEFAULT_DELIMITERS = " \t,.;?!-_:[]@(){}*/"
DEFAULT_STOP_WORDS = ["the", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not"]


# ---------------------------------------------------------------- side files


def delimiter_set(delimiter_files: DataFrame) -> DataFrame:
    """One row per distinct character of each delimiter file: file_id, ch, code_point."""
    chars = F.filter(F.split(F.col("content"), "", -1), lambda c: c != F.lit(""))
    return (
        delimiter_files.select("file_id", F.explode(chars).alias("ch"))
        .select("file_id", "ch", F.ascii("ch").cast("int").alias("code_point"))
        .dropDuplicates(["file_id", "code_point"])
    )


def load_delimiters(delimiter_files: DataFrame, file_id: int = DEFAULT_DELIMITER_FILE) -> str:
    """The delimiter characters of one file (one small row read to the driver), plus line ends."""
    rows = delimiter_files.where(F.col("file_id") == file_id).select("content").limit(2).collect()
    if len(rows) != 1 or rows[0]["content"] is None:
        raise ValueError(f"expected exactly one delimiter file with file_id {file_id}")
    return rows[0]["content"] + LINE_ENDS


def stop_word_list(stop_word_lines: DataFrame) -> DataFrame:
    """The distinct stop-word entries exactly as written (case and spaces kept)."""
    return stop_word_lines.select("word").where(F.col("word").isNotNull()).distinct()


# ---------------------------------------------------------------- tokens


def title_tokens(lines: DataFrame, delimiters: str) -> DataFrame:
    """One row per token occurrence: line_id, pos (0-based within the line), word (lower-cased)."""
    return lines.select(
        "line_id", F.posexplode(split_tokens(F.col("text"), delimiters)).alias("pos", "token")
    ).select("line_id", "pos", F.lower("token").alias("word"))


def drop_stop_words(words: DataFrame, stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Anti-join tokens against the stop-word entries (broadcast after a size check)."""
    stop = bounded_broadcast(stop_word_list(stop_words).select(F.col("word").alias("_stop")))
    return words.join(stop, java_trim(words[word_col]) == stop["_stop"], "left_anti")


def kept_words(lines: DataFrame, stop_words: DataFrame, delimiters: str, *cols: str) -> DataFrame:
    """Lower-cased non-stop tokens, carrying ``cols`` of their line."""
    toks = lines.select(*cols, F.explode(split_tokens(F.col("text"), delimiters)).alias("token"))
    words = toks.select(*cols, F.lower("token").alias("word"))
    return drop_stop_words(words, stop_words)


def count_words_by(lines: DataFrame, stop_words: DataFrame, delimiters: str, *keys: str) -> DataFrame:
    """keys..., word, count: occurrences of every non-stop word per value of ``keys``.

    Whether a word is a stop word depends on the word alone, so every word is counted
    first and stop words are removed from the counts: the stop-word test runs once
    per counted row instead of once per token.
    """
    tokens = lines.select(*keys, F.explode(split_tokens(F.col("text"), delimiters)).alias("token"))
    counts = tokens.groupBy(*keys, F.lower("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    return drop_stop_words(counts, stop_words)


def count_words(lines: DataFrame, stop_words: DataFrame, delimiters: str) -> DataFrame:
    """word, count: occurrences of every non-stop word."""
    return count_words_by(lines, stop_words, delimiters)


def word_line_frequency(lines: DataFrame, stop_words: DataFrame, delimiters: str) -> DataFrame:
    """word, lines (distinct lines containing it), count (occurrences).

    A line is one row, so its distinct words are found within the row: every line emits
    each occurrence and each distinct word once, and one aggregation by word adds up both.
    """
    words = F.transform(split_tokens(F.col("text"), delimiters), lambda t: F.lower(t))
    per_line = computed_once(lines.select("text"), {"words": words})

    def marked(values, line: int):
        return F.transform(values, lambda w: F.struct(w.alias("word"), F.lit(line).alias("line")))

    tokens = per_line.select(F.explode(F.concat(marked(F.col("words"), 0), marked(F.array_distinct("words"), 1))).alias("t"))
    counts = tokens.groupBy("t.word").agg(
        F.count_if(F.col("t.line") == 1).alias("lines"), F.count_if(F.col("t.line") == 0).alias("count")
    )
    return drop_stop_words(counts, stop_words)


def title_word_pairs(lines: DataFrame, stop_words: DataFrame, delimiters: str) -> DataFrame:
    """first_word, second_word, count, lift of words that stand side by side in a line.

    Pairs are counted first and those with a stop word dropped afterwards. Lift compares
    the count with what the two words' frequencies in pairs would give by chance.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    words = F.transform(split_tokens(F.col("text"), delimiters), lambda t: F.lower(t))
    per_line = computed_once(lines.select("text"), {"words": words}).where(F.size("words") > 1)
    pair = F.transform(
        F.sequence(F.lit(0), F.size("words") - 2),
        lambda i: F.struct(F.get("words", i).alias("first_word"), F.get("words", i + 1).alias("second_word")),
    )
    counts = per_line.select(F.explode(pair).alias("p")).groupBy("p.first_word", "p.second_word").agg(F.count(F.lit(1)).alias("count"))
    for side in ("first_word", "second_word"):
        counts = drop_stop_words(counts, stop_words, side)
    counts = counts.checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    for side in ("first_word", "second_word"):
        counts = counts.join(counts.groupBy(side).agg(F.sum("count").alias(f"_{side}")), side)
    lift = F.col("count") * F.lit(float(total)) / (F.col("_first_word").cast("double") * F.col("_second_word"))
    return counts.select("first_word", "second_word", "count", lift.alias("lift"))


def title_line_quality(lines: DataFrame, stop_words: DataFrame, delimiters: str) -> DataFrame:
    """Per src_file: lines, null_lines, wordless_lines, stop_only_lines, repeat_lines.

    With a stop-word list of proven small size, each line's tokens are tested in
    place and all counts but the repeats come from one aggregation; a larger list is
    joined per token instead.
    """
    toks = split_tokens(F.col("text"), delimiters)
    entries = small_values(stop_word_list(stop_words), "word")
    counted = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("text").isNull()).alias("null_lines"),
        F.count_if(F.col("_n") == 0).alias("wordless_lines"),
    ]
    per_line = lines.select("line_id", "src_file", "text", F.size(toks).alias("_n"), toks.alias("_toks"))
    if entries is not None:
        if entries:
            kept = F.exists("_toks", lambda t: ~java_trim(F.lower(t)).isin(entries))
        else:
            kept = F.col("_n") > 0
        counted.append(F.count_if((F.col("_n") > 0) & ~kept).alias("stop_only_lines"))
        base = per_line.groupBy("src_file").agg(*counted)
    else:
        base = per_line.groupBy("src_file").agg(*counted)
        stop = bounded_broadcast(stop_word_list(stop_words).select(F.col("word").alias("_stop")))
        exploded = lines.select("src_file", "line_id", F.explode(toks).alias("token"))
        flagged = exploded.join(stop, java_trim(F.lower("token")) == stop["_stop"], "left").select(
            "src_file", "line_id", F.col("_stop").isNull().alias("_kept")
        )
        stop_only = (
            flagged.groupBy("src_file", "line_id")
            .agg(F.bool_or("_kept").alias("_any"))
            .groupBy("src_file")
            .agg(F.count_if(~F.col("_any")).alias("stop_only_lines"))
        )
        base = base.join(stop_only, "src_file", "left")
    repeats = repeats_per_group(lines, "src_file", "text", "line_id")
    return base.join(repeats, "src_file", "left").select(
        "src_file",
        "lines",
        "null_lines",
        "wordless_lines",
        F.coalesce("stop_only_lines", F.lit(0)).cast("bigint").alias("stop_only_lines"),
        F.coalesce("repeat_lines", F.lit(0)).cast("bigint").alias("repeat_lines"),
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str):
    lines = read_table(spark, data_dir, "title_lines")
    stop = read_table(spark, data_dir, "stop_word_lines")
    delims = load_delimiters(read_table(spark, data_dir, "delimiter_files"))
    return lines, stop, delims


def title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every non-stop word of the title lines: word, count."""
    lines, stop, delims = _inputs(spark, data_dir)
    return count_words(lines, stop, delims)


def top_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-stop words (ties to the greater word): word, count."""
    check_top_n(n)
    lines, stop, delims = _inputs(spark, data_dir)
    return top_k(count_words(lines, stop, delims), "count", "word", n)


def top_title_statistics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of the ``n`` largest word counts: stat, value."""
    return integer_stats(top_titles(spark, data_dir, n), "count")


def all_word_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var over the counts of every distinct word."""
    return integer_stats(title_count(spark, data_dir), "count")


def title_word_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words and how much more often than by chance they meet."""
    return title_word_pairs(*_inputs(spark, data_dir))


def title_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence before stop words are removed: line_id, pos, word."""
    lines = read_table(spark, data_dir, "title_lines")
    delims = load_delimiters(read_table(spark, data_dir, "delimiter_files"))
    return title_tokens(lines, delims)


def title_words_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences with stop words removed, positions unchanged: line_id, pos, word."""
    lines, stop, delims = _inputs(spark, data_dir)
    return drop_stop_words(title_tokens(lines, delims), stop)


def stop_word_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stop-word entries: word."""
    return stop_word_list(read_table(spark, data_dir, "stop_word_lines"))


def delimiter_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delimiter file's distinct characters: file_id, ch, code_point."""
    return delimiter_set(read_table(spark, data_dir, "delimiter_files"))


def top_titles_per_file(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-stop words of every title file: src_file, word, count."""
    check_top_n(n)
    lines, stop, delims = _inputs(spark, data_dir)
    counts = count_words_by(lines, stop, delims, "src_file")
    return top_k_per_group(counts, "src_file", "count", "word", n)


def word_line_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-stop word, how many lines contain it and how often it occurs: word, lines, count."""
    lines, stop, delims = _inputs(spark, data_dir)
    return word_line_frequency(lines, stop, delims)


def title_line_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per title file, taken before counting words."""
    lines, stop, delims = _inputs(spark, data_dir)
    return title_line_quality(lines, stop, delims)


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words (above 0.1% of tokens) with counts over-estimated by at most 0.05% of tokens."""
    lines, stop, delims = _inputs(spark, data_dir)
    return heavy_hitters(kept_words(lines, stop, delims), "word", "est_count")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct non-stop words: distinct_words."""
    lines, stop, delims = _inputs(spark, data_dir)
    return kept_words(lines, stop, delims).agg(distinct_estimate("word").alias("distinct_words"))


def write_word_counts(counts: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``word<TAB>count`` lines in ascending word order."""
    write_tsv(counts, path, ["word", "count"], order_by=[F.col("word")], overwrite=overwrite)


def write_top_words(top: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``word<TAB>count`` lines, most frequent first."""
    write_tsv(top, path, ["word", "count"], order_by=[F.col("count").desc(), F.col("word").desc()], overwrite=overwrite)


def write_stats(stats: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``stat<TAB>value`` lines in the order Mean, Sum, Min, Max, Var."""
    write_tsv(stats, path, ["stat", "value"], order_by=[stat_ordinal(F.col("stat"))], overwrite=overwrite)


def top_titles_from_count_file(
    spark: SparkSession, data_dir: str, count_dir: str, n: int = 10
) -> DataFrame:
    """Two-stage top N: write the word counts as text to ``count_dir``, read them back, rank."""
    check_top_n(n)
    write_word_counts(title_count(spark, data_dir), count_dir)
    counts = read_count_file(spark, count_dir, "string").select(
        F.col("key").alias("word"), F.col("count")
    )
    return top_k(counts, "count", "word", n)


def top_titles_from_count_file_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The two-stage top N, keeping the intermediate count file in a fresh shared folder."""
    return top_titles_from_count_file(spark, data_dir, new_work_dir(spark, "word-counts"), n)
