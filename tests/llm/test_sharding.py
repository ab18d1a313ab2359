"""Shards checked by the laws they promise, and the capacity tree against a sorted list."""

import random
import zlib
from collections import defaultdict

from linetally.llm.sharding import CapacityTree, place_groups, shard_documents


def test_tree_finds_what_a_sorted_list_finds():
    rng, tree, entries = random.Random(2), CapacityTree(), []
    for step in range(2000):
        if entries and rng.random() < 0.4:
            entry = entries.pop(rng.randrange(len(entries)))
            tree.remove(*entry)
        else:
            entries.append((rng.randrange(300), step))
            tree.add(*entries[-1])
        size = rng.randrange(320)
        assert tree.tightest(size) == min((e for e in entries if e[0] >= size), default=None)
        if entries:
            assert tree.roomiest() == max(entries)


def test_sizes_come_out_nearly_equal_and_a_giant_stands_alone():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 900) for _ in range(4000)] + [1_000_000]
    totals = defaultdict(int)
    placed = place_groups(sizes, 8)
    for size, shard in zip(sizes, placed, strict=True):
        totals[shard] += size
    assert placed.count(placed[-1]) == 1
    rest = sorted(totals.values())[:-1]
    assert len(rest) == 7 and rest[-1] - rest[0] < 900
    assert place_groups([], 3) == [] and place_groups([5], 1) == [0]


def test_documents_keep_groups_together(spark):
    rng = random.Random(7)
    texts = ["é" * rng.randrange(1, 400) + str(i) for i in range(3000)] + ["same text"] * 500 + [None, "", None]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    got = shard_documents(docs, 6).collect()
    assert len(got) == len(rows)
    slots, totals, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        text = (texts[r.doc_id] if r.doc_id is not None else "no id") or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        slots[r.shard].append(r.slot)
        totals[r.shard] += r["size"]
        groups[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(6))
    assert all(len(s) == 1 for s in groups.values())
    assert max(totals.values()) < 1.01 * min(totals.values())


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
