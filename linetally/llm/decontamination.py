"""Finding benchmark items inside documents, also slightly altered ones.

An item may differ from the passage by a share of its characters, its error budget. Cut
into one piece more than the budget has errors, at least one piece of it must stand in
the passage unchanged. Short items occur in slightly different words by chance, so they
must stand in the text exactly, as whole words. Letter case and white space don't count.

Neither items nor documents pass through the driver, and no task holds all of either:

1. Every piece is known by a hash of its first characters. A bit filter of bounded size
   says which hashes exist.
2. Rolling hashes of all places of a text are looked up in the filter. Only documents with
   a hit go on.
3. Hits meet the pieces in a join, which gives the parts of a text that could hold an item.
4. Myers' bit-parallel algorithm computes the edit distance between the item and each part,
   once for all documents with the same text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import text_mark, without_rows
from linetally.session import written

ERROR_SHARE = 0.05
SHORT_ITEM = 30  # characters; shorter items must stand in a text as they are

# A piece is looked up by at most so many characters.
WINDOW = 16

# Bits of the filter for each piece, bits that each piece sets, and the most bits that the filter has.
BITS_PER_PIECE, PROBES, MOST_BITS = 1024, 3, 2**27
BITMAP_BITS = 32_768  # of one row of the filter

# Characters whose hashes are computed at once.
TEXT_BLOCK = 1_000_000

_WEIGHTS = np.random.default_rng(7).integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``item`` in ``errors + 1`` pieces of nearly equal length, with the place of each."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def rolling_hashes(text: str, sizes: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``sizes``, the hashes of all parts of ``text`` with so many characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sums = np.zeros(len(codes), np.uint64)
    for size in range(1, min(max(sizes), len(codes)) + 1):
        sums = sums[: len(codes) - size + 1] + codes[size - 1 :] * _WEIGHTS[size - 1]
        if size in sizes:
            mixed = (sums ^ sums >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15 + 2 * size)
            yield size, mixed ^ mixed >> np.uint64(32)


def nearest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where the first such part ends.

    Bit i of the two vectors says whether the distance grows or falls from row i to row
    i + 1 of the usual table, so one step handles a whole column of it.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


def _listed_items(items: DataFrame, item_col: str, text_col: str, error_share: float, short_item: int) -> DataFrame:
    """``item, item_id, text, errors`` for every distinct item that has a text; item numbers them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [plain(t.as_py()) for t in batch.column(1)]
            errors = [0 if len(t) < short_item else math.floor(error_share * len(t)) for t in texts]
            texts = [f" {t} " if t and len(t) < short_item else t for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(errors, pa.int32())], ["item_id", "text", "errors"])

    kind = items.schema[item_col].dataType.simpleString()
    given = items.select(F.col(item_col), F.col(text_col).cast("string")).mapInArrow(run, f"item_id {kind}, text string, errors int")
    numbered = given.where("text != ''").distinct().withColumn("item", F.monotonically_increasing_id())
    return written(numbered, "benchmark-items")


def _item_pieces(listed: DataFrame) -> DataFrame:
    """``item, at, size, hash`` for every piece of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text, errors in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for at, piece in pieces(text, errors):
                    ((size, found),) = rolling_hashes(piece[:WINDOW], {min(len(piece), WINDOW)})
                    rows.append((item, at, size, int(found[0].astype(np.int64))))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item", "at", "size", "hash"])

    return written(listed.select("item", "text", "errors").mapInArrow(run, "item long, at int, size int, hash long"), "benchmark-pieces")


def _probes(width: int) -> list[int]:
    return [k * (64 - width) // (PROBES - 1) for k in range(PROBES)]


def _piece_filter(cut: DataFrame) -> np.ndarray:
    """A power of two of bits, of which each hash in ``cut`` has set PROBES; at most 16 MB."""
    width = min(max(BITS_PER_PIECE * cut.count(), BITMAP_BITS), MOST_BITS).bit_length() - 1
    places = [F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(2**width - 1)) for shift in _probes(width)]
    set_bits = cut.select(F.explode(F.array(*places)).alias("place"))
    number, place = F.shiftright("place", 15), F.col("place").bitwiseAND(F.lit(BITMAP_BITS - 1))
    rows = set_bits.groupBy(number.alias("map")).agg(F.bitmap_construct_agg(place).alias("bits")).collect()
    bits = np.zeros((2**width // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in rows:
        bits[row["map"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def filter_hits(text: str, bits: np.ndarray, sizes: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``text`` whose hash may belong to a piece, in ascending order, and the hashes."""
    width, ats, hashes = (8 * len(bits)).bit_length() - 1, [], []
    for _, values in rolling_hashes(text, sizes):
        at = np.arange(0)
        for number, shift in enumerate(_probes(width)):
            place = (values if number == 0 else values[at]) >> np.uint64(shift) & np.uint64(2**width - 1)
            hit = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
            at = hit if number == 0 else at[hit]
        ats.append(at)
        hashes.append(values[at])
    at = np.concatenate([np.arange(0), *ats])
    order = np.argsort(at, kind="stable")
    return at[order], np.concatenate([np.zeros(0, np.uint64), *hashes])[order].astype(np.int64)


def _documents_with_hits(docs: DataFrame, id_col: str, text_col: str, bits: np.ndarray, sizes: set[int]) -> DataFrame:
    """``doc_id, text_mark, key, text, hits`` for documents that may hold a piece; key is a digest of the plain text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [f" {plain(t.as_py())} " for t in batch.column(1)]
            at = 0
            while at < len(texts):
                # Many short texts are hashed as one; what seems to stand over the end of one is left out.
                to, length = at + 1, len(texts[at])
                while to < len(texts) and length < TEXT_BLOCK:
                    length += len(texts[to])
                    to += 1
                places, hashes = filter_hits("".join(texts[at:to]), bits, sizes)
                ends = np.cumsum([len(t) for t in texts[at:to]])
                cuts = np.searchsorted(places, [0, *ends])
                rows = np.flatnonzero(np.diff(cuts))
                begins = np.concatenate([[0], ends])
                hits = [
                    [{"place": int(p - begins[r]), "hash": int(h)} for p, h in zip(places[cuts[r] : cuts[r + 1]], hashes[cuts[r] : cuts[r + 1]], strict=True)]
                    for r in rows
                ]
                own = [texts[at + r] for r in rows]
                keys = [hashlib.md5(t.encode("utf-8", "surrogatepass")).digest() for t in own]
                columns = [*batch.select([0, 2]).take(pa.array(rows + at)).columns, pa.array(keys, pa.binary()), pa.array(own, pa.string()), pa.array(hits, hit_type)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_mark", "key", "text", "hits"])
                at = to

    hit_type = pa.list_(pa.struct([("place", pa.int32()), ("hash", pa.int64())]))
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_mark long, key binary, text string, hits array<struct<place int, hash long>>"
    return written(docs.select(F.col(id_col), F.col(text_col).cast("string"), text_mark(text_col)).mapInArrow(run, schema), "documents-with-hits")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest passage of each part of a text, where it is within the item's budget."""
    for batch in batches:
        rows, distances, passages = [], [], []
        for row, (item, errors, part) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("wanted", "errors", "part")), strict=True)):
            distance, stop = nearest(item, part)
            if distance <= errors:
                _, back = nearest(item[::-1], part[:stop][::-1])
                rows.append(row)
                distances.append(distance)
                passages.append(part[stop - back : stop].strip())
        kept = batch.select(["key", "item", "start"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(distances, pa.int32()), pa.array(passages, pa.string())], ["key", "item", "start", "distance", "passage"])


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    error_share: float = ERROR_SHARE,
    short_item: int = SHORT_ITEM,
) -> DataFrame:
    """``doc_id, item_id, distance, passage``: every benchmark item that a document contains.

    distance counts the single-character changes between item and passage, at most
    ``error_share`` of the item's length, and none for items shorter than ``short_item``, which must
    stand as whole words; passage is the text found, in lower case and with single spaces.
    Items without text are in no document, and documents without text contain nothing.
    Repeated documents are reported each, repeated items once.
    """
    return _matches(docs, items, id_col, text_col, item_col, item_text_col, error_share, short_item).drop("text_mark")


def _matches(
    docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str, error_share: float, short_item: int
) -> DataFrame:
    listed = _listed_items(items, item_col, item_text_col, error_share, short_item)
    cut = _item_pieces(listed)
    sizes = {r["size"] for r in cut.select("size").distinct().collect()}
    if not sizes:
        kinds = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], "doc_id {}, text_mark long, item_id {}, distance int, passage string".format(*kinds))
    found = _documents_with_hits(docs, id_col, text_col, _piece_filter(cut), sizes)

    # Where the item would begin, by each of its pieces; those of one passage differ by its errors.
    hits = found.select("key", F.inline("hits")).distinct().join(cut, "hash").select("key", "item", (F.col("place") - F.col("at")).alias("first"))
    lengths = listed.select("item", "errors", F.length("text").alias("length"))
    near = F.floor(F.col("first") / F.col("length")).alias("near")
    parts = hits.join(lengths, "item").groupBy("key", "item", near).agg(
        F.greatest(F.min(F.col("first") - F.col("errors")), F.lit(0)).alias("start"),
        F.max(F.col("first") + F.col("length") + F.col("errors")).alias("end"),
    )
    texts = found.select("key", "text").dropDuplicates(["key"])
    wanted = listed.select("item", F.col("text").alias("wanted"), "errors")
    part = F.substring(F.col("text"), F.col("start") + 1, F.greatest(F.col("end") - F.col("start"), F.lit(0))).alias("part")
    compared = parts.join(texts, "key").select("key", "item", "start", part).join(wanted, "item")
    matches = compared.mapInArrow(_compared, "key binary, item long, start int, distance int, passage string")
    best = matches.groupBy("key", "item").agg(F.min(F.struct("distance", "start", "passage")).alias("best"))
    named = best.join(listed.select("item", "item_id"), "item").select("key", "item_id", "best.distance", "best.passage")
    return found.select("doc_id", "text_mark", "key").join(named, "key").drop("key")


def without_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    error_share: float = ERROR_SHARE,
    short_item: int = SHORT_ITEM,
) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    found = _matches(docs, items, id_col, text_col, item_col, item_text_col, error_share, short_item)
    return without_rows(docs, found, id_col, text_col)
