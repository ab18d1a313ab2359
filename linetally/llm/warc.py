"""Web pages written as WARC archives, and archives read back.

Pages are sorted by id over all tasks, at places that depend on the data alone, so that
the same pages always give the same files. A task compresses record by record and begins
a new file when the one at hand is full. Every header and digest is made anew from the
page. Of pages with one and the same content, the one with the largest id is stored whole
and the others refer to it.

Files appear under temporary names first. Spark collects the names of finished tasks in a
manifest; only files listed there get their final names, so what a lost or repeated task
leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.relational import bounded_broadcast
from linetally.session import written

# Compressed bytes of a file, and bytes of content of a range of ids; less content is dealt over up to SMALL_RANGES.
FILE_BYTES = 1_000_000_000
RANGE_BYTES = 4_000_000_000
SMALL_RANGES, SMALL_RANGE_BYTES = 64, 8_000_000
SAMPLED_PER_RANGE = 64

# Shorter content is always stored.
REPEATED_BYTES = 1000

ROWS_PER_BATCH, BYTES_PER_BATCH = 5000, 16_000_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "temporary string, name string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def record_uri(page_id: int | None, collection: str, content: bytes = b"") -> str:
    """A UUID of version 8 that holds the id; without an id, one that depends on the content."""
    known = page_id is not None
    bits = page_id % 2**64 if known else int.from_bytes(hashlib.sha1(content).digest()[:8], "big")
    prefix = int.from_bytes(hashlib.sha1(collection.encode()).digest()[:6], "big")
    number = prefix << 80 | 8 << 76 | (known << 2 | bits >> 62) << 64 | 2 << 62 | bits % 2**62
    return f"urn:uuid:{uuid.UUID(int=number)}"


def page_id_of(uri: str) -> int | None:
    number = uuid.UUID(uri.strip("<>").removeprefix("urn:uuid:")).int
    middle = number >> 64 & 7
    bits = (middle & 3) << 62 | number % 2**62
    return (bits - 2**64 if bits >> 63 else bits) if middle & 4 else None


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, uri: str, date: str, fields: dict[str, str], block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{uri}>", "WARC-Date": date, **fields}
    head |= {"WARC-Block-Digest": _sha1(block), "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, content: bytes, refers_to: int | None, date: str, collection: str) -> bytes:
    """The compressed record of a page; one that refers to another has the head of the answer alone."""
    uri = record_uri(page_id, collection, content)
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(content)}\r\n\r\n".encode()
    fields = {
        "WARC-Target-URI": uri if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": _sha1(content),
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is None:
        return _record("response", uri, date, fields, answer + content)
    fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_uri(refers_to, collection)}>"}
    return _record("revisit", uri, date, fields, answer)


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


class _RollingFiles:
    """The files of one range of ids, each closed before it exceeds ``limit`` bytes, single records aside."""

    def __init__(self, folder: str, prefix: str, limit: int, date: str, collection: str):
        self.system, self.path = _file_system(folder)
        self.prefix, self.limit, self.date, self.collection = prefix, limit, date, collection
        self.finished, self.stream = [], None

    def _open(self) -> None:
        self.name = f"{self.prefix}-{len(self.finished):05d}.warc.gz"
        self.temporary = f"_temporary/{uuid.uuid4().hex}-{self.name}"
        self.system.create_dir(f"{self.path}/_temporary", recursive=True)
        self.stream, self.records, self.size = self.system.open_output_stream(f"{self.path}/{self.temporary}", compression=None), 0, 0
        uri = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.collection}/{self.name}')}"
        fields = {"WARC-Filename": self.name, "Content-Type": "application/warc-fields"}
        self._put(_record("warcinfo", uri, self.date, fields, b"format: WARC File Format 1.1\r\n"))

    def _put(self, record: bytes) -> None:
        self.stream.write(record)
        self.size += len(record)

    def add(self, record: bytes) -> None:
        if self.stream and self.records and self.size + len(record) > self.limit:
            self.close()
        if not self.stream:
            self._open()
        self._put(record)
        self.records += 1

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.finished.append((self.temporary, self.name, self.records, self.size))
            self.stream = None


def _range_starts(sizes: DataFrame) -> np.ndarray:
    """Ids at which a new range begins, chosen from a sample that depends on the ids alone."""
    n, total = sizes.agg(F.count("page_id"), F.sum("size")).first()
    ranges = max(-(-(total or 0) // RANGE_BYTES), min(SMALL_RANGES, -(-(total or 0) // SMALL_RANGE_BYTES)), 1)
    every = max(1, n // (ranges * SAMPLED_PER_RANGE))
    drawn = sizes.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").toPandas()["page_id"]
    sample = np.sort(drawn.dropna().to_numpy(np.int64))
    return np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample


def write_archives(
    pages: DataFrame, folder: str, captured: str = "2000-01-01T00:00:00Z", collection: str = "pages", file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write every row of ``pages`` (page_id long, url, html) to archives in ``folder``; returns the manifest.

    ``folder`` is an address that pyarrow and Spark both open, on storage shared by all
    executors; one that has a manifest is refused. ``captured`` is the date of all
    records, since the table has none, and ``collection`` sets the record ids of one set of
    pages apart from those of others.

    Null html is empty content. Content of at least 1000 bytes that several pages share is
    stored once, with the largest id; rows that repeat this id are stored too. A page
    without an id keeps its record, and without a url its record id stands for it. An
    empty table gives an empty manifest.
    """
    system, path = _file_system(folder)
    if system.get_file_info(f"{path}/manifest").type.name != "NotFound":
        raise FileExistsError(f"{folder} already holds archives")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    given = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    given = given.withColumns({"size": F.octet_length("html"), "content": F.unhex(F.sha2("html", 256))})
    repeated = given.where(F.col("size") >= REPEATED_BYTES).groupBy("content").agg(F.max("page_id").alias("stored"), F.count("size").alias("n"))
    repeated = repeated.where("n > 1 and stored is not null").drop("n")
    starts = _range_starts(given.select("page_id", "size"))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), "right"), dtype="int32")

    linked = given.join(bounded_broadcast(repeated), "content", "left")
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("stored")), F.col("stored"))
    lowest = F.coalesce("page_id", F.lit(-(2**63)))
    dealt = linked.select(range_of(lowest).alias("range"), "page_id", "url", "html", refers_to.alias("refers_to"), "content")
    in_order = dealt.repartitionById(len(starts) + 1, "range").sortWithinPartitions("range", "page_id", "content", "url").drop("content")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, current = None, None
        for batch in batches:
            for number, *row in zip(*(column for column in batch.columns), strict=True):
                if number != current:
                    if files:
                        files.close()
                        yield _listed(files)
                    current, files = number, _RollingFiles(folder, f"pages-{number.as_py():06d}", file_bytes, captured, collection)
                page_id, url, text, stored = (value.as_py() for value in row)
                files.add(page_record(page_id, url, text.encode(), stored, captured, collection))
        if files:
            files.close()
            yield _listed(files)

    def give_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileType

        system, path = _file_system(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # A repeated task finds the files that it has renamed before.
                if system.get_file_info(f"{path}/{temporary}").type != FileType.NotFound:
                    system.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    finished = written(in_order.mapInArrow(write, FILES), "archive-files")
    finished.mapInArrow(give_names, FILES).drop("temporary").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _listed(files: _RollingFiles) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("temporary", "name", "records", "bytes"), f, strict=True)) for f in files.finished])


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, names in lower case, and the block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the beginning of an archive record: {line[:60]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) != size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def _page(fields: dict[str, str], block: bytes) -> tuple:
    head, _, content = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"]
    kind, url = fields["warc-type"], fields["warc-target-uri"]
    if kind == "response" and _sha1(content) != digest:
        raise ValueError(f"the content of {url} does not match its digest")
    answer = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    refers_to = fields.get("warc-refers-to")
    return (
        page_id_of(fields["warc-record-id"]), None if url.startswith("urn:uuid:") else url, kind, int(answer[b"content-length"]),
        base64.b32decode(digest.removeprefix("sha1:")).hex(), refers_to and page_id_of(refers_to), content.decode(),
    )


def read_archives(spark: SparkSession, folder: str, with_html: bool = False) -> DataFrame:
    """The pages in the archives that ``write_archives`` has put into ``folder``, one row for each record.

    Columns: page_id, url, record_type (``response`` or ``revisit``), payload_bytes and payload_digest
    (SHA-1 in hex) of the whole content, refers_to (the page that a revisit repeats) and, ``with_html``, the
    stored content, empty for a revisit. Content is checked against its digest; damaged
    archives are an error.
    """
    schema = RECORDS + (", html string" if with_html else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))[: len(names)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names)

        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for fields, block in records(stream):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    rows.append(_page(fields, block) if with_html else (*_page(fields, block)[:-1], None))
                    size += len(block) if with_html else 0
                    if len(rows) == ROWS_PER_BATCH or size > BYTES_PER_BATCH:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return files.repartition(max(1, files.count())).mapInArrow(run, schema)
