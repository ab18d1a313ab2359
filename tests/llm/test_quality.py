"""Quality counts against a plain count of every text, and cutoffs against exact binomial sums."""

import math
import random
import re

from pyspark.sql import functions as F

from linetally.llm.quality import at_most_probability, certified_cutoffs, judge_quality, text_counts, with_good_quality

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_ones(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "a b c d e f g h", "a " * 30, "x\x1cy\xa0z 😀|", "same\nsame\n same\n\n \nsame"]
    texts += ["".join(rng.choices(["a ", "b ", "é\t", "# ", "\n", "c\x0b"], [9, 4, 1, 1, 2, 1], k=rng.randrange(90))) for _ in range(150)]
    passage = " ".join(f"w{i}" for i in range(11))
    texts += [f"{passage} x y {passage} z {passage[:25]}"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_lines2 int")
    for r in text_counts(docs).collect():
        assert tuple(r[c] for c in COUNTS) == plain_counts(texts[r.doc_id]), texts[r.doc_id]


def test_probability_is_the_exact_sum(spark):
    cases = [(0, 5), (3, 100), (7, 400), (19, 1000), (900, 60_000), (20, 1000), (4, 4)]
    got = spark.createDataFrame(cases, "k long, n long").select(at_most_probability(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), (p,) in zip(cases, got, strict=True):
        logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.02) + (n - i) * math.log(0.98) for i in range(k + 1)]
        assert math.isclose(p, sum(map(math.exp, logs)) if k < 0.02 * n else 1, rel_tol=1e-6)


def row(i, stratum, symbols):
    return (i, stratum, 100, 400, symbols, 10, 0, 0)


SCHEMA = "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def test_cutoffs_need_proof(spark):
    # 6000 good documents, 40 of them with symbols, well below the limit; and a stratum with too few to prove anything.
    good = [row(i, "a", 15 if i < 40 else 0) for i in range(6000)] + [row(i, "b", 0) for i in range(30)]
    got = {r.stratum: r for r in certified_cutoffs(spark.createDataFrame(good, SCHEMA)).collect()}
    assert got["a"].symbols_cutoff == 20 and got["a"].repeated_lines_cutoff == 50
    assert got["b"].symbols_cutoff is None and got["b"].word_length_cutoff is None


def test_rules_share_one_limit(spark):
    # In "a" 2.3% have symbols; in "b" 0.9% have symbols and other 0.9% repeated lines, too many together for a proof.
    good = [row(i, "a", 15 if i < 140 else 0) for i in range(6000)]
    good += [(*row(i, "b", 15 if i < 54 else 0)[:6], 2 if 54 <= i < 108 else 0, 0) for i in range(6000)]
    # With four strata, 220 good documents prove that none of them is rejected; 210 do not.
    good += [row(i, "c", 0) for i in range(220)] + [row(i, "d", 0) for i in range(210)]
    got = {r.stratum: r for r in certified_cutoffs(spark.createDataFrame(good, SCHEMA)).collect()}
    assert (got["a"].symbols_cutoff, got["a"].repeated_lines_cutoff) == (200, 300)
    assert (got["b"].symbols_cutoff, got["b"].repeated_lines_cutoff) == (50, 200)
    assert (got["c"].symbols_cutoff, got["c"].repeated_lines_cutoff) == (20, 50)
    assert got["d"].symbols_cutoff is None and got["d"].repeated_lines_cutoff is None


def test_judgement_and_odd_rows(spark):
    prose = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"{prose} {i}", "a") for i in range(2500)]
    rows += [(9001, "$ " * 3 + prose, "a"), (9002, "$ " * 3 + prose, None), (9003, None, "a"), (9004, "short", "a"), (None, "short", "a"), (9005, f"{prose} {prose}", "a"), (9006, prose, None), (9006, prose, None)]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, kept boolean")
    labels = spark.createDataFrame([(i, 1) for i in range(2500)] + [(9001, 0), (9001, 1), (None, 1), (5, None)], "doc_id long, quality int")
    got = judge_quality(docs, labels).where("doc_id is null or doc_id > 9000").collect()
    # The stratum without labels keeps what the other one's certified rule rejects.
    assert sorted((r.doc_id or 0, r.base_failed, r.kept) for r in got) == [
        (0, True, False), (9001, False, False), (9002, False, True), (9003, True, False), (9004, True, False),
        (9005, True, False), (9006, False, True), (9006, False, True),
    ]
    kept = with_good_quality(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 0
    assert kept.where("doc_id > 9000").count() == 3 and kept.count() == 2503
    shared = with_good_quality(docs.union(spark.createDataFrame([(9004, prose, None, True), (9003, "", "a", True)], docs.schema)), labels)
    assert [r.text for r in shared.where("doc_id in (9003, 9004)").collect()] == [prose]
    assert judge_quality(docs.where("false"), labels).count() == 0
    assert judge_quality(docs, labels.where("false")).where("kept").count() == 2504
