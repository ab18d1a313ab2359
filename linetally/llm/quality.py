"""Quality rules whose cutoffs are certified on labelled documents.

Word, symbol, line and repetition counts of each document give a few measures, and a
document is rejected when a measure exceeds its cutoff. Cutoffs are used only if the
labelled documents prove them safe together. In each stratum they are tightened in a fixed
order, one rule at a time, from lenient to strict. At each step an exact binomial test asks
how likely so few rejections among the good documents, by any rule, would be if the true
share of wrongly rejected ones were above the limit. The first step that fails ends the
stratum's tests, so its steps need not share the risk of an error; only the strata divide
``RISK`` (Bonferroni). A stratum with too few labels to prove anything gets no cutoffs and
so loses no documents by them; with four strata, some 220 good labels are enough.

Everything here is built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.tables import SPACE, text_mark, without_rows
from linetally.operators.relational import bounded_broadcast, computed_once
from linetally.session import ensure_checkpoint_dir

WINDOW = 8  # words in a window, for finding repeated passages
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Largest share of a stratum's good documents that all rules together may reject, and the
# probability that the certified cutoffs of some stratum break it.
FALSE_REJECTIONS = 0.02
RISK = 0.05

# Measures (per 1000 words or lines) and their candidate cutoffs, from lenient to strict. The rules
# are tightened in this order; repetition comes last, as good texts have it the most.
CUTOFFS = {
    "symbols": [500, 300, 200, 100, 50, 20],
    "word_length": [15_000, 12_000, 10_000, 9_000, 8_000, 7_000],
    "repeated_words": [290, 250, 200, 150, 100, 50],
    "repeated_lines": [500, 400, 300, 200, 100, 50],
}


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once among ``windows``.

    Sorting the hashes with their places puts equal ones side by side. The values named
    in the inner functions are computed once per document.
    """
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))

    def twice(entries: Column) -> Column:
        def at(entry: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(entries, i + d)["hash"] == entry["hash"], F.lit(False)) for d in (-1, 1)]
            return F.when(same[0] | same[1], entry["at"])

        return F.array_sort(F.array_compact(F.transform(entries, at)))

    places = F.transform(F.array(F.array_sort(placed)), twice)[0]
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))

    def add(done: Column, at: Column) -> Column:
        return F.struct((done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last"))

    return F.aggregate(places, start, add, lambda done: done["words"])


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of its texts in place of ``text_col``.

    Adds n_words, word_chars (code points in words), n_symbols, n_lines and n_dup_lines
    (lines with a word; those equal to an earlier one) and n_repeat_words (words in
    passages of eight words that occur again in the text). A null text counts as empty.
    """
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    split = computed_once(
        docs.select(*others, text.alias("_text")),
        {"_parts": F.split("_text", SPACE, -1), "_lines": F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))},
    )
    counted = split.select(
        *others,
        (F.length("_text") - F.size("_parts") + 1).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.array_remove("_parts", "").alias("_words"),
    )
    hashed = computed_once(counted, {"_hashes": F.transform("_words", lambda word: F.xxhash64(word))}).drop("_words")
    n = F.size("_hashes")
    starts = F.sequence(F.lit(0), n - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))
    windows = F.when(n >= WINDOW, hashes).otherwise(
        F.array().cast("array<bigint>")
    )
    found = computed_once(hashed.withColumn("n_words", n.cast("long")), {"_windows": windows}).drop("_hashes")
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    repeated = F.when(some, _repeated_words(F.col("_windows"))).otherwise(0).cast("long")
    return found.withColumn("n_repeat_words", repeated).drop("_windows")


def measures() -> dict[str, Column]:
    """The measure of each rule, from the columns of ``text_counts``."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(1000 * F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "symbols": share("n_symbols", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words"),
    }


def at_most_probability(k: Column, n: Column, share: float) -> Column:
    """The exact probability of at most ``k`` hits in ``n`` draws that each hit with probability ``share``.

    It is 1 where ``k`` reaches the expected number, which no test could pass.
    """
    odds = F.lit(share / (1 - share))
    none = n * F.log(F.lit(1 - share))
    start = F.struct(none.alias("log"), F.exp(none).alias("sum"))

    def add(done: Column, i: Column) -> Column:
        log = done["log"] + F.log((n - i + 1) / i * odds)
        return F.struct(log.alias("log"), (done["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k < n * share, F.aggregate(terms, start, add, lambda done: done["sum"])).otherwise(1.0)


def certified_cutoffs(
    good: DataFrame, stratum_col: str = "stratum", false_rejections: float = FALSE_REJECTIONS, risk: float = RISK
) -> DataFrame:
    """One row for each stratum with the cutoff of every rule, null where none is certified.

    ``good`` holds the counts of documents labelled good.
    """
    rules, current, steps = measures(), {}, {}
    for level in zip(*CUTOFFS.values(), strict=True):
        for rule, cutoff in zip(CUTOFFS, level, strict=True):
            current[rule] = rules[rule] > cutoff
            steps[rule, cutoff] = reduce(or_, current.values())
    rejected = [F.count_if(by_any).alias(f"{rule}_{c}") for (rule, c), by_any in steps.items()]
    counted = good.groupBy(F.col(stratum_col).alias("stratum")).agg(F.count(F.lit(1)).alias("n"), *rejected)
    tests = counted.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    chosen = []
    for rule, cutoffs in CUTOFFS.items():
        # Each step rejects all that the steps before it do, so none passes after the first failure.
        safe = [
            F.when(at_most_probability(F.col(f"{rule}_{c}"), F.col("n"), false_rejections) <= F.lit(risk) / F.col("strata"), F.lit(c))
            for c in cutoffs
        ]
        chosen.append(F.least(*safe).alias(f"{rule}_cutoff"))
    return tests.select("stratum", *chosen)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    quality_col: str = "quality",
    false_rejections: float = FALSE_REJECTIONS,
    risk: float = RISK,
) -> DataFrame:
    """One row for each row of ``docs``: doc_id, the counts, base_failed, kept and the rules it broke.

    base_failed: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` per cent of
    them in repeated passages. Others are kept unless a measure exceeds its stratum's
    certified cutoff. ``labels`` has a row for each judged document, quality 1 meaning good;
    an id labelled both ways is not good, and null labels are ignored. Documents without a
    stratum form one of their own.
    """
    return _judged(docs, labels, id_col, text_col, stratum_col, quality_col, false_rejections, risk).drop("text_mark")


def _judged(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, stratum_col: str, quality_col: str, false_rejections: float, risk: float
) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = docs.select(F.col(id_col).alias("doc_id"), stratum.alias("stratum"), F.col(text_col).alias("text"), text_mark(text_col).alias("text_mark"))
    counts = text_counts(rows).withColumn("base_failed", base).checkpoint()
    good = labels.groupBy(F.col(id_col).alias("doc_id")).agg(F.min(quality_col).alias("quality")).where("quality = 1")
    judged = counts.where(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    cutoffs = bounded_broadcast(certified_cutoffs(judged, "stratum", false_rejections, risk).checkpoint())
    broken = F.array_compact(
        F.array(*[F.when(measure > F.col(f"{rule}_cutoff"), F.lit(rule)) for rule, measure in measures().items()])
    )
    out = counts.join(cutoffs, "stratum", "left").withColumn("broken_rules", broken)
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules", "text_mark",
    )


def with_good_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    quality_col: str = "quality",
    false_rejections: float = FALSE_REJECTIONS,
    risk: float = RISK,
) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects, each judged by its own text."""
    judged = _judged(docs, labels, id_col, text_col, stratum_col, quality_col, false_rejections, risk)
    return without_rows(docs, judged.where(~F.col("kept")), id_col, text_col)
