"""Near-duplicate groups against fingerprints and distances worked out one bit and one pair at a time."""

import random
import re

import numpy as np
import pytest
import xxhash

from linetally.llm.simhash import close_pairs, fingerprint, near_duplicates, without_near_duplicates


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def random_texts(n, seed=1):
    rng = random.Random(seed)
    words = ["ab", "Ça", "É", "the", "of", "x\xa0y", "Z9", "."]
    return [" ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 40, 900]))) for _ in range(n)]


def test_fingerprint_matches_bit_by_bit_count():
    for text in [*random_texts(40), "A\tb\x0bC\r\nd", "\x1cq  r", " ", "É Éa"]:
        assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_close_pairs_match_single_comparisons(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 70, dtype=np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 64, 70).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 70).astype(np.uint64))
    both = np.concatenate([base, near])
    distance = np.array([[int(a ^ b).bit_count() for b in both] for a in both])
    assert set(zip(*close_pairs(both, both, radius), strict=True)) == set(zip(*np.nonzero(distance <= radius), strict=True))
    later = np.triu(distance <= radius, 1)
    assert set(zip(*close_pairs(both, both, radius, later_only=True), strict=True)) == set(zip(*np.nonzero(later), strict=True))


def expected_components(rows):
    marks = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    left, out = set(marks), {}
    while left:
        first = min(left)
        found, todo = {first}, [first]
        while todo:
            a = todo.pop()
            near = {b for b in left - found if (marks[a] ^ marks[b]).bit_count() <= 2}
            found |= near
            todo += near
        out |= dict.fromkeys(found, first)
        left -= found
    return marks, out


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("linetally.llm.simhash.CELL_SIZE", 40)  # so that blocks are cut into cells
    rng = random.Random(5)
    long = " ".join(f"w{rng.randrange(50)}" for _ in range(800))
    copies = [long.replace("w7", f"v{i}", 1) + " end" * (i % 3) for i in range(90)]
    texts = [*random_texts(60, 2), *copies, long, long, None, "", " \n"]
    rng.shuffle(texts)
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, long, "x")], "doc_id long, text string, bits string")
    marks, groups = expected_components([r[:2] for r in rows])
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {
        i: (f"{marks[i]:016x}", groups[i]) for i in marks
    }
    assert [r.component_id for r in got if r.doc_id is None] == [None] and len(got) == len(texts) + 1
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(groups.values()))


def test_rows_that_share_an_id_are_kept_by_their_text(spark):
    one, other = random_texts(60, 8)[4:60:5][:2]
    one, other = one + " one two three four", other + " five six seven eight"
    rows = [(1, one, "a"), (2, one, "b"), (2, other, "c"), (3, other, "d"), (1, one, "a"), (4, None, "e"), (4, None, "e"), (None, one, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_mark string")
    kept = [tuple(r) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[5], rows[7]], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
