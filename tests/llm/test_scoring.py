"""Loss differences against the same models counted word by word in plain dictionaries."""

import math
import random
from collections import Counter

import numpy as np

from linetally.llm import scoring
from linetally.llm.scoring import SMOOTHING, PairModel, Words, packed, score_documents, thinned, unpacked
from linetally.llm.tables import read_corpus


def plain_losses(texts, counted):
    """Mean loss of each text by the texts numbered ``counted``, its own words left out."""
    def counts(text):
        here = [*text.split(), "END"]
        before = ["END", *here[:-1]]
        return Counter(here), Counter(zip(before, here, strict=True))

    model = [sum((counts(texts[i])[k] for i in counted), Counter()) for k in range(2)]
    vocabulary, out = len({w for t in texts for w in t.split()}) + 1, []
    for i, text in enumerate(texts):
        words, pairs = (m - o if i in counted else m for m, o in zip(model, counts(text), strict=True))
        loss, last = 0, "END"
        for w in [*text.split(), "END"]:
            anywhere = (words[w] + 1) / (words.total() + vocabulary + 1)
            loss -= math.log((pairs[last, w] + SMOOTHING * anywhere) / (words[last] + SMOOTHING))
            last = w
        out.append(loss / (len(text.split()) + 1))
    return out


def test_losses_match_plain_counts(spark, monkeypatch):
    # Small blocks and ranges, so that counts of several tasks have to be added up.
    monkeypatch.setattr(scoring, "BLOCK_WORDS", 6)
    monkeypatch.setattr(scoring, "RANGE_WORDS", 4)
    texts = ["the cat sat on the mat", "the dog sat", "un chat noir", "the cat ran on", "a", "the cat sat on the mat"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    for counted in ([0, 1], [0, 1, 2, 3, 4, 5]):
        got = {r.doc_id: r for r in score_documents(docs, docs.where(docs.doc_id.isin(counted))).collect()}
        for i, loss in enumerate(plain_losses(texts, counted)):
            assert math.isclose(got[i].target_loss, loss)
    # With every document a target, both models are the same.
    assert all(r.loss_difference == 0 for r in got.values())


def test_probabilities_after_any_word_sum_to_one():
    text = "the cat sat on the mat and the other cat ran to a dog that sat there"
    seen = Words([text])
    known = dict(zip(seen.keys().tolist(), seen.counts().tolist(), strict=True))
    model = PairModel(len(seen.word), 1.0, len(seen.distinct))
    for before in ["the", "sat", "there", "zebra"]:
        # After ``before`` comes each known word, an unknown one, or the end of the text.
        words = Words([f"{before} {after}" for after in [*sorted(set(text.split())), "unknown", ""]])
        keys = words.keys()
        losses = model.losses(words, keys, np.array([known.get(key, 0) for key in keys.tolist()]), 0)
        starts = np.cumsum(words.lengths) - words.lengths
        assert math.isclose(np.exp(-losses[starts + 1]).sum(), 1)


def test_thinning_keeps_the_share():
    keys = np.arange(100_000).astype(np.uint64)
    for count, share in [(1, 0.07), (10, 0.33), (3, 1.0), (0, 0.5)]:
        assert abs(thinned(np.full(len(keys), count), keys, share).mean() - count * share) < 0.01


def test_numbers_survive_packing():
    values = np.array([0, 1, 255, 256, 2**40 + 3, 2**64 - 1], np.uint64)
    assert (unpacked(packed(values)) == values).all() and len(unpacked(packed(values[:0]))) == 0


def test_known_words_in_senseless_order_score_worse(spark):
    draw = random.Random(5)
    phrases = ["the cat sat on the mat", "a dog ran to the old house", "she reads a long book at night"]
    texts = [" ".join(draw.choices(phrases, k=4)) for _ in range(60)]
    mixed = [" ".join(draw.sample(t.split(), len(t.split()))) for t in texts[:20]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t) for i, t in enumerate(mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    losses = {r.doc_id: r.target_loss for r in score_documents(docs, docs.where("doc_id < 60")).collect()}
    assert all(losses[100 + i] > losses[i] + 1 for i in range(20))


def test_documents_like_the_target_score_lower(spark, data_root):
    docs = read_corpus(spark, f"{data_root}/sf0.01", "documents")
    scored = score_documents(docs, docs.where("lang = 'de' and doc_id % 2 = 0")).join(docs, "doc_id").where("doc_id % 2 = 1 and n_words > 20")
    rows = scored.select("lang", "loss_difference").collect()
    german = [r[1] for r in rows if r[0] == "de"]
    assert sum(x < 0 for x in german) > 0.9 * len(german) and sum(r[1] > 0 for r in rows if r[0] != "de") > 0.9 * (len(rows) - len(german))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "some words"), (3, "some words"), (3, "some words")], "doc_id long, text string")
    got = score_documents(docs, docs.where("false")).collect()
    assert [r.n_words for r in got] == [0, 0, 2, 2, 2] and got[0].target_loss is None
    assert all(r.loss_difference == 0 for r in got[2:])
    assert score_documents(docs.where("false"), docs).count() == 0
