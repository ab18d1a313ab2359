"""Language labels: the search against all labellings, and accuracy on documents left out of the learning."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from linetally.llm.language import best_labels, label_languages, learn_languages
from linetally.llm.tables import read_corpus


def test_labels_equal_the_best_of_all_labellings():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 0, 6, 1, 5])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    got, at = best_labels(scores, lengths, 1.5), 0
    for n in lengths:
        own = scores[at : at + n]

        def value(path, own=own):
            return sum(own[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in itertools.pairwise(path))

        best = max(itertools.product(range(3), repeat=int(n)), key=value)
        assert tuple(got[at : at + n]) == best
        at += n


def test_held_out_accuracy(spark, data_root):
    docs = read_corpus(spark, f"{data_root}/sf0.01", "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    got = label_languages(docs.where(held_out), model).join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert len(got) > 100 and sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)


def test_spans_scripts_and_odd_rows(spark):
    # Made-up training text: two languages in Latin letters, one in Cyrillic.
    known = [("en", "the thing with the other ones " * 9), ("de", "der schein auch nicht über ich " * 9), ("ru", "это слова они были " * 9)]
    labelled = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(known * 3)] + [(99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string")
    model = learn_languages(labelled)
    rows = [(1, "the other thing " * 4 + "auch nicht der schein " * 6), (2, None), (3, ""), (4, "123 -- 5"), (None, "слово"), (1, "the thing")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    got = label_languages(docs, model).collect()
    assert [r.lang_pred for r in got] == ["de", "und", "und", "und", "ru", "en"]
    assert [tuple(s) for s in got[0].spans] == [("en", 0, 12), ("de", 12, 24)]
    assert got[1].score == got[3].score == 0 and got[1].spans == got[3].spans == []
    empty = learn_languages(labelled.where("false"))
    assert {r.lang_pred for r in label_languages(docs, empty).collect()} == {"und"}
    assert label_languages(docs.where("false"), model).count() == 0
