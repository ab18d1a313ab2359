"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i says whether most of the document's word shingles
have bit i set in their hash. Documents whose fingerprints differ in few bits are
near copies, and groups follow links of such pairs.

Two fingerprints within ``radius`` bits agree wholly in at least one of ``radius + 1``
pieces, so distinct fingerprints are gathered by (part of) each piece. Inside such a
block every pair is compared with bit planes: the block is stored vertically, one
machine word holding one bit of 64 fingerprints, a carry-save counter adds up the
differing bits of all of them at once, and the comparison stops as soon as every
pair exceeds the radius. A large block is cut into cells that meet pairwise in
separate tasks; each reports links to the smallest member, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import text_mark, without_rows
from linetally.operators.components import connected_components
from linetally.session import ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42

# Distinct fingerprints that share a block on average, and the most that one side of a cell holds.
BLOCK_SIZE = 256
CELL_SIZE = 1024

# The eight bits of every byte value as eight separate bytes, so that adding them counts each bit.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()
_ONES = np.uint64(2**64 - 1)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of ``text``; 0 when it has no word.

    Only A-Z are lower-cased; words are split at ASCII white space. A text with fewer
    words than a shingle counts as one shingle.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    # A byte holds counts up to 255, so as many shingles are added up at a time.
    sums = np.add.reduceat(_BYTE_BITS[hashes.view(np.uint8).reshape(n, 8)], np.arange(0, n, 255), axis=0)
    counts = sums.view(np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, text_mark, bits`` for every row; bits is the fingerprint as a signed long, 0 for a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)), "<u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view("<i8"))], ["doc_id", "text_mark", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    given = docs.select(F.col(id_col), F.col(text_col).cast("string"), text_mark(text_col))
    return given.mapInArrow(run, f"doc_id {kind}, text_mark long, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all ``values``, 64 of them in each word."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, 8 * math.ceil(len(values) / 64)), np.uint8)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes[:, : packed.shape[1]] = packed
    return planes.view("<u8")


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int, later_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with ``left[i]`` and ``right[j]`` at most ``radius`` bits apart.

    ``later_only`` leaves out j <= i, for comparing a block with itself.
    """
    planes, n = bit_planes(right), len(right)
    width = radius.bit_length()
    start = 2**width - radius - 1  # one more difference than the radius makes the counter overflow
    rows, columns = [], []
    for first in range(0, len(left), 64):
        queries = left[first : first + 64].astype("<u8")
        out = np.ones((len(queries), planes.shape[1] * 64), bool)
        out[:, :n] = (np.arange(n) <= np.arange(first, first + len(queries))[:, None]) if later_only else False
        over = np.packbits(out, axis=1, bitorder="little").view("<u8")
        counter = [np.full_like(over, _ONES if start >> k & 1 else 0) for k in range(width)]
        for b in range(BITS):
            carry = planes[b] ^ (np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1)))[:, None]
            for digit in counter:
                up = digit & carry
                digit ^= carry
                carry = up
            over |= carry
            if b % 8 == 7 and (over == _ONES).all():
                break
        else:
            i, j = np.nonzero(np.unpackbits(~over.view(np.uint8), axis=1, bitorder="little"))
            rows.append(i + first)
            columns.append(j)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest one reachable over the links (i, j)."""
    label = np.arange(n)
    while True:
        least, new = np.minimum(label[i], label[j]), label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row ``node, bits`` for each fingerprint. The links connect the
    same groups as all close pairs would, with at most one link for each member of a cell.
    """
    pieces = radius + 1
    edges = [BITS * k // pieces for k in range(pieces + 1)]
    wanted = max(0, math.ceil(math.log2(max(1, distinct.count()) / BLOCK_SIZE)))
    keys = []
    for low, high in zip(edges, edges[1:], strict=False):
        mask = (1 << min(wanted, high - low)) - 1
        keys.append(F.shiftrightunsigned("bits", low).bitwiseAND(F.lit(mask)))
    tall = distinct.select("node", "bits", F.posexplode(F.array(*keys)).alias("piece", "key"))
    large = (
        tall.groupBy("piece", "key").agg(F.count("bits").alias("size")).where(F.col("size") > CELL_SIZE)
        .select("piece", "key", F.ceil(F.col("size") / CELL_SIZE).cast("int").alias("cells"))
    )
    cells = F.coalesce("cells", F.lit(1))
    split = tall.join(large, ["piece", "key"], "left").withColumn("cell", F.pmod(F.xxhash64("bits"), cells).cast("int"))
    met = split.withColumn("other", F.explode(F.sequence(F.lit(0), cells - 1)))
    met = met.select(
        "node", "bits", "piece", "key", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"),
        (F.col("cell") > F.col("other")).alias("second"),
    )
    kind = distinct.schema["node"].dataType.simpleString()

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.take(pc.sort_indices(cell.column("node"))).combine_chunks()
        bits = cell.column("bits").to_numpy().view("<u8")
        if cell.column("low")[0] == cell.column("high")[0]:
            i, j = close_pairs(bits, bits, radius, later_only=True)
        else:
            second = cell.column("second").to_numpy()
            one, two = np.nonzero(~second)[0], np.nonzero(second)[0]
            i, j = close_pairs(bits[one], bits[two], radius)
            i, j = one[i], two[j]
        label = smallest_linked(len(bits), i, j)
        linked = np.nonzero(label != np.arange(len(bits)))[0]
        nodes = cell.column("node")
        return pa.table({"a": nodes.take(pa.array(linked)), "b": nodes.take(pa.array(label[linked]))})

    return met.groupBy("piece", "key", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    fingerprint has 16 lower-case hex digits; component_id is the smallest id reachable
    over links of at most ``radius`` differing bits, a document's own id included.
    Texts without words have fingerprint zero and are linked like any other. A row
    without an id gets a fingerprint, but no component, and links nothing. Rows that
    repeat an id are compared each with its own text.
    """
    return _grouped(docs, id_col, text_col, shingle_words, radius).drop("text_mark")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, radius))
    named = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    out = marked.join(named, "bits", "left")
    return out.select(
        "doc_id",
        "text_mark",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest id.

    All columns stay as they are. Rows without an id belong to no group and stay. Of rows that agree
    in id and text any one may stay; another text under the same id is judged by itself.
    """
    grouped = _grouped(docs, id_col, text_col, shingle_words, radius).where("doc_id is not null")
    grouped = grouped.select("doc_id", "text_mark", "component_id")
    # Where several texts share a group's smallest id, one of them is enough.
    mark = F.struct("text_mark").alias("mark")
    own = grouped.where("doc_id = component_id").select("doc_id", mark)
    shared = own.groupBy("doc_id").agg(F.min("mark").alias("first"), F.max("mark").alias("last")).where("first != last")
    extra = own.join(shared, "doc_id").where("mark != first").select("doc_id", "mark.text_mark")
    others = grouped.where("doc_id != component_id").select("doc_id", "text_mark").unionByName(extra)
    kept = without_rows(docs, others, id_col, text_col)
    again = grouped.groupBy("doc_id", "text_mark").agg(F.count("component_id").alias("n")).where("n > 1").drop("n")
    if again.isEmpty():
        return kept
    found = again.select(F.col("doc_id").alias("_found_id"), F.col("text_mark").alias("_found_mark"))
    marked = kept.withColumn("_mark", text_mark(text_col))
    same = (marked[id_col] == found["_found_id"]) & marked["_mark"].eqNullSafe(found["_found_mark"])
    once = marked.join(found, same, "left_semi").dropDuplicates([id_col, "_mark"]).drop("_mark")
    return without_rows(kept, again, id_col, text_col).unionByName(once)
