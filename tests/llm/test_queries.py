"""Every column of the compact results against plain versions, over tables with nulls and repeated rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from linetally.llm import queries
from linetally.llm.tables import read_corpus


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(r.doc_id, r.text or "") for r in read_corpus(spark, folder, "documents").select("doc_id", "text").collect()]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shards(spark, folder, docs):
    got = queries.document_shards(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in docs)
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)}
    slots, of_text, text = defaultdict(list), defaultdict(set), dict(docs)
    for r in got:
        slots[r.shard].append(r.slot)
        of_text[text[r.doc_id]].add(r.shard)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in of_text.values())


def plain_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(8)})
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed


def test_quality(spark, folder, docs):
    got = queries.document_quality(spark, folder).collect()
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got)
    assert found == Counter((i, *plain_quality(t)) for i, t in docs)
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_licenses(spark, folder, docs):
    names = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    expected = Counter()
    for i, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        at = [(k, label) for label, name in names.items() for k in range(len(words)) if words[k : k + name.count(" ") + 1] == name.split()]
        starts = [k for k, _ in at]
        expected[i, len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in at}))] += 1
    got = queries.document_licenses(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == expected
    for r in got:
        labels = r.labels.split(",")
        assert labels == sorted(set(labels)) and set(r.base_labels.split(",")) <= {*labels, ""} and 0 <= r.score <= 1


def test_secrets(spark, folder, docs):
    assigned = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = {}
    for i, text in docs:
        found = [(m.start(), 0, m.end()) for m in re.finditer(assigned, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(kind for _, kind, _ in found)
        spans = [f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(found)]
        expected[i, text] = (kinds[0], kinds[1], kinds[2], hashlib.sha256(",".join(spans).encode()).hexdigest()), spans
    got = queries.document_secrets(spark, folder).collect()
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got) == Counter((i, *expected[i, t][0]) for i, t in docs)
    known = defaultdict(list)
    for (i, _), (_, spans) in expected.items():
        known[i].append(spans)
    assert all(any(set(spans) <= set(r.spans.split(",")) for spans in known[r.doc_id]) for r in got)


def test_archived_pages(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_corpus(spark, folder, "pages").collect()]
    largest = {}
    for i, content in pages:
        largest[content] = max(i, largest.get(content, i))
    expected = Counter()
    for i, content in pages:
        other = largest[content] if len(content) >= 1000 and largest[content] != i else None
        expected[i, len(content), hashlib.sha1(content).hexdigest(), "response" if other is None else "revisit", other] += 1
    assert Counter(tuple(r) for r in queries.archived_pages(spark, folder).collect()) == expected
