"""Archives: every page comes back, repeated content is stored once, and equal input gives equal files."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from linetally.llm.warc import page_id_of, read_archives, record_uri, records, write_archives

SCHEMA = "page_id long, url string, html string, record_type string"


def made_pages():
    rng = random.Random(3)
    shared = ["é" * 600, "<p>" * 400, "short"]
    texts = [None, "", "a\r\n\r\nWARC/1.1\r\n", "x" * 999, "x" * 1000, "日本" * 50_000, *shared]
    pages = [(i * 7 - 900, f"http://host/{i} ?ü", rng.choice(texts) if i % 3 else f"{i}" * 300, "x") for i in range(400)]
    return [*pages, (2**63 - 1, None, shared[0], "x"), (-(2**63), "", "<p>" * 400, "x")]


def expected(pages):
    content = {i: (html or "").encode() for i, _, html, _ in pages}
    largest = {}
    for i, data in content.items():
        largest[data] = max(i, largest.get(data, i))
    out = set()
    for i, data in content.items():
        again = len(data) >= 1000 and largest[data] != i
        out.add((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", largest[data] if again else None))
    return out


def test_pages_come_back(spark, scratch_dir):
    pages = made_pages()
    manifest = write_archives(spark.createDataFrame(pages, SCHEMA).repartition(5), f"{scratch_dir}/a", file_bytes=20_000)
    back = read_archives(spark, f"{scratch_dir}/a", with_html=True).collect()
    assert len(back) == len(pages)
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in back} == expected(pages)
    given = {i: html or "" for i, _, html, _ in pages}
    assert all(r.html == (given[r.page_id] if r.record_type == "response" else "") for r in back)
    files = {r["name"]: r for r in manifest.collect()}
    found = {p.name: p for p in Path(scratch_dir, "a").glob("*.warc.gz")}
    assert set(files) == set(found) and len(files) > 3
    assert all(files[n]["bytes"] == p.stat().st_size and (files[n]["bytes"] <= 20_000 or files[n]["records"] == 1) for n, p in found.items())
    in_order = [page_id_of(f["warc-record-id"]) for n in sorted(found) for f, _ in records(gzip.open(found[n])) if f["warc-type"] != "warcinfo"]
    assert in_order == sorted(given)


def test_equal_pages_give_equal_files(spark, scratch_dir):
    pages = made_pages()
    for name, seed, parts in (("a", 1, 2), ("b", 2, 7)):
        random.Random(seed).shuffle(pages)
        write_archives(spark.createDataFrame(pages, SCHEMA).repartition(parts), f"{scratch_dir}/{name}")
    one, other = ({p.name: p.read_bytes() for p in Path(scratch_dir, n).glob("*.warc.gz")} for n in "ab")
    assert one == other and one


def test_missing_ids_repeats_and_no_pages(spark, scratch_dir):
    rows = [(None, None, "y" * 1000, "x"), (5, "u", "y" * 1000, "x"), (5, "u", "y" * 1000, "x"), (None, "v", "z", "x")]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/a")
    back = sorted((str(r.page_id), str(r.url), r.record_type, r.refers_to) for r in read_archives(spark, f"{scratch_dir}/a").collect())
    assert back == [("5", "u", "response", None), ("5", "u", "response", None), ("None", "None", "revisit", 5), ("None", "v", "response", None)]
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/a")


def test_damaged_archives_are_an_error(spark, scratch_dir):
    write_archives(spark.createDataFrame([(1, "u", "good content", "x")], SCHEMA), f"{scratch_dir}/a")
    (archive,) = Path(scratch_dir, "a").glob("*.warc.gz")
    archive.write_bytes(gzip.compress(gzip.decompress(archive.read_bytes()).replace(b"good", b"evil")))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, f"{scratch_dir}/a").collect()


@pytest.mark.parametrize("page_id", [0, 1, -1, 2**63 - 1, -(2**63), 2**62, None])
def test_record_ids_hold_page_ids(page_id):
    assert page_id_of(f"<{record_uri(page_id, 'pages')}>") == page_id
