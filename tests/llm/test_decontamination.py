"""Benchmark items in documents: distances against the usual table, matches against a search at every place."""

import random

import pytest

from linetally.llm import decontamination
from linetally.llm.decontamination import benchmark_matches, nearest, plain, without_benchmark_items


def least_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def altered(text, errors, rng):
    chars = list(text)
    for at in rng.sample(range(len(chars)), errors):
        chars[at] = rng.choice(["", "q", chars[at] + "z"])
    return "".join(chars)


@pytest.fixture(params=["roomy", "crowded"])
def filter_size(request, monkeypatch):
    """With few bits for many pieces, most places of a text pass the filter and are left to the join."""
    if request.param == "crowded":
        monkeypatch.setattr(decontamination, "MOST_BITS", decontamination.BITMAP_BITS)
        monkeypatch.setattr(decontamination, "BITS_PER_PIECE", 1)


def test_distance_matches_the_table():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abcd", k=rng.randrange(0, 60))) + altered(item, len(item) // 4, rng)
        assert nearest(item, text) == least_distance(item, text)


def test_items_within_the_budget_are_found(spark, filter_size):
    rng = random.Random(2)
    words = ["thing", "other", "into", "over", "many", "éa", "of"]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    items = [(i, prose(30).capitalize()) for i in range(12)] + [(90, None), (91, ""), (92, "Of"), (93, "into  MANY of"), (94, "g"), (3, None)]
    texts = []
    for i in range(60):
        item = items[i % 12][1]
        errors = rng.choice([0, 3, int(0.05 * len(item)), int(0.05 * len(item)) + 6, None])
        texts.append(prose(40) if errors is None else f"{prose(rng.choice([0, 20]))}\n {altered(item, errors, rng).upper()} {prose(9)}")
    texts += [None, "", items[0][1], items[0][1][40:]]
    docs = spark.createDataFrame([*enumerate(texts), (None, items[1][1]), (1, texts[1])], "doc_id long, text string")
    docs = docs.withColumn("item_id", docs.doc_id)
    bench = spark.createDataFrame(items, "item_id int, text string")
    expected = set()
    for i, text in enumerate(texts):
        for j, item in items[:12]:
            distance, _ = least_distance(plain(item), plain(text))
            if distance <= int(0.05 * len(plain(item))):
                expected.add((i, j, distance))
        expected |= {(i, j, 0) for j, item in items[14:17] if f" {plain(item)} " in f" {plain(text)} "}
    got = benchmark_matches(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in got if r.doc_id is not None} == expected
    wanted = {i: text for i, text in items if text}
    for r in got:
        assert least_distance(r.passage, plain(wanted[r.item_id]))[0] <= r.distance and r.passage in plain(texts[r.doc_id] if r.doc_id is not None else items[1][1])
    kept = without_benchmark_items(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(len(texts))} - {i for i, _, _ in expected}
    shared = spark.createDataFrame([(1, items[1][1], 0), (1, "clean", 0), (1, None, 0)], "doc_id long, text string, item_id int")
    assert [r.text for r in without_benchmark_items(shared, bench).collect()] == ["clean", None]
    assert benchmark_matches(docs, bench.where("false")).count() == 0
    assert benchmark_matches(docs.where("false"), bench).count() == 0


def test_short_items_stand_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "It was a RED  panda."), (2, "red pandas"), (3, "a red panda"), (4, "red pand")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "red panda"), ("b", "ten chars!")], "item_id string, text string")
    assert [tuple(r) for r in benchmark_matches(docs, items).collect()] == [(3, "a", 0, "red panda")]


def test_item_in_a_very_long_text_and_a_very_long_item(spark):
    rng = random.Random(5)
    item = "".join(rng.choices("abcdef ", k=3000)).strip()
    filler = "".join(rng.choices("abcdef ", k=2_000_000))
    docs = spark.createDataFrame([(1, filler + altered(item, 90, rng) + filler), (2, filler), (3, item[:1500])], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id int, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)] and 60 < found[0].distance <= 90
