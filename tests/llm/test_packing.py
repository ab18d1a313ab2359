"""Packing as an exact round trip, and the fast tokens against the tokenizer itself."""

import math
import os
import random
import zlib
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm.packing import OpenSequences, WordTokens, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokens():
    return WordTokens(FILE)


def test_word_by_word_ids_equal_those_of_the_whole_text(tokens):
    pieces = st.sampled_from(["it's", "l'été,", "İx", "ΟΔΟΣ.", "é", "́", "한", "ᄀ", "ᅡ", "½", "a1b2", "<|endoftext|>",
                              "<|", "..", "\x1c", "\x85", "\xa0", " ", "\x00", "ß", "_", "-", "word,", "q.", " ", "\n"])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.one_of(pieces, st.text(max_size=4))))
    def check(parts):
        text = "".join(parts)
        assert tokens.text(text) == tokens.whole(text)

    check()


def test_tightest_space_is_taken_and_the_fullest_closes():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = OpenSequences(10, 2)
    # 9 and 8 are open when another 8 comes: the one with 9 closes, so a later 1 no longer goes there.
    assert [bins.place(n) for n in (9, 8, 8, 1)] == [(0, 0), (1, 0), (2, 0), (2, 8)]


def test_every_token_is_placed_once(spark, tokens):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "Of", "thnting,", "été", "x."], k=rng.choice([0, 1, 30, 700]))) for _ in range(300)]
    texts += [None, "", " ", "long " * 9000, texts[3], texts[3]]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (5, "same id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = pack_documents(docs, FILE, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        assert len(r.ids) == r.length <= 4096 and zlib.crc32(array("I", r.ids).tobytes()) == r.ids_crc32
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id not in (None, 5):
            by_doc.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        if i != 5:
            parts = sorted(by_doc[i], key=lambda r: r.piece)
            ids = [x for r in parts for x in r.ids]
            assert ids == [*tokens.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert [(r.piece, r.start) for r in parts] == [(k, 4096 * k) for k in range(math.ceil(len(ids) / 4096))]
    assert sum(r.doc_id is None for r in got) == 1 and sum(r.doc_id == 5 for r in got) == 2
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
