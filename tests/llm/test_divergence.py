"""Divergences between sources against counts and fractions worked out one term at a time."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linetally.llm import divergence
from linetally.llm.divergence import radix_order, source_divergence

SCHEMA = "text string, lang string, source string, n int, term string"


def plain_divergence(docs, min_docs=3, listed=200):
    groups, per_doc = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang or "", source or ""].update(terms)
        per_doc[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = {t for t, n in per_doc[lang].items() if n >= min_docs}
        of = {s: {t: c[t] for t in kept} for (own, s), c in groups.items() if own == lang}
        whole = {t: sum(c[t] for c in of.values()) for t in kept}

        def shares(counts, kept=kept):
            return {t: 1 + 10**9 * (n + 1) // (sum(counts.values()) + len(kept)) for t, n in counts.items()}

        q = shares(whole)
        for source, counts in of.items():
            p = shares(counts)
            pairs = [(s, sum((p[t] - r[t]) ** 2 // r[t] for t in kept)) for s, r in ((s, shares(c)) for s, c in of.items()) if s != source]
            terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if counts[t] and p[t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, listed)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def random_docs(rng, n, sources):
    words = ["a", "Ab", "abcdefgh", "abcdefghi", "ABCDEFGHIJKLMNOP", "abcdefghijklmnopq", "é", "日本語" * 9, "x" * 500, "x" * 499 + "y", "it's", "1", "\x00"]
    words += ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(60)]
    text = lambda: rng.choice([" ", "\n", "-"]).join(rng.choices(words, k=rng.choice([0, 1, 5, 200])))
    return [(rng.choice([None, "", text(), text(), text()]), rng.choice([None, "", "en", "fr"]), rng.choice(sources)) for _ in range(n)]


def check(spark, docs, **how):
    found = source_divergence(spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA), **how).collect()
    expected = plain_divergence(docs, how.get("min_docs", 3), how.get("listed_terms", 200))
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("seed", range(3))
def test_matches_plain_counts(spark, seed):
    rng = random.Random(seed)
    check(spark, random_docs(rng, 150, [None, "s1", "s2", "é", "lone"]), min_docs=1 + 2 * seed, listed_terms=[200, 5, 1][seed])


def test_small_blocks_and_tiles(spark, monkeypatch):
    for name, size in (("TEXT_BLOCK", 300), ("TERMS_PER_BLOCK", 7), ("SOURCES_PER_TILE", 2)):
        monkeypatch.setattr(divergence, name, size)
    check(spark, random_docs(random.Random(9), 120, [f"s{i}" for i in range(7)]))


def test_no_terms_and_no_rows(spark):
    check(spark, [("1 2", "en", "a"), ("", "en", "b"), (None, "en", None), ("once", "de", "a")])
    check(spark, [])


def test_one_very_long_text(spark):
    check(spark, [("word " * 400_000 + "y" * 2_000_000, "en", "a"), ("other word", "en", "b"), ("word", "en", "b"), ("word", "en", "b")])


def test_radix_order_is_stable_and_ordered():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 3, 2000, dtype=np.uint64), rng.integers(0, 2**63, 50, dtype=np.uint64)[rng.integers(0, 50, 2000)]
    assert (radix_order([high, low]) == np.lexsort([low, high])).all()
