"""How much the wording of each source departs from its language and from the other sources.

An audit of a corpus: a source that talks about one thing, or is made by a machine, stands
out by its word shares. Shares are parts of a thousand million, smoothed by one
occurrence for every term of the language; the divergence of share p from share q is
(p - q)^2 / q, and all arithmetic is in whole numbers.

Terms are counted where the documents are read, in numpy: a short term is packed into one
or two 64-bit words, these are radix-sorted by 16 bits at a time and equal runs counted.
Longer terms are sorted as bytes, in separate buckets by length. Only the counts of a
block of text leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.relational import bounded_broadcast
from linetally.session import written

# A term must be in so many documents of its language, and so many terms are listed for a source.
MIN_DOCUMENTS = 3
LISTED_TERMS = 200

# Bytes of text that are counted at once; a longer text is counted alone.
TEXT_BLOCK = 8_000_000

# Terms and sources that a task compares at once.
TERMS_PER_BLOCK = 4096
SOURCES_PER_TILE = 128

WHOLE = 1_000_000_000

_CODES = np.arange(256, dtype=np.uint8)
_UPPER = (_CODES >= ord("A")) & (_CODES <= ord("Z"))
_LOWERED = _CODES + 32 * _UPPER.astype(np.uint8)
_IN_TERM = _UPPER | (_CODES >= ord("a")) & (_CODES <= ord("z")) | (_CODES >= 0x80)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows whose keys are ``words``, most significant first.

    One pass for each 16 bits, from the least significant on; numpy sorts 16-bit numbers
    by counting them. Bits that all rows share need no pass.
    """
    order = np.arange(len(words[0]))
    for word in reversed(words):
        differing = int(np.bitwise_or.reduce(word ^ word[0]))
        for shift in range(0, 64, 16):
            if differing >> shift & 0xFFFF:
                digits = (word >> np.uint64(shift)).astype(np.uint16)
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def _term_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` bytes for each term, filled up with zeros."""
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
    rows[np.arange(width) >= lengths[:, None]] = 0
    return rows


def count_terms(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Terms of the texts ``data[bounds[i]:bounds[i + 1]]``, counted within the group of each text.

    Yields, for each bucket of lengths: start and length of one occurrence in ``data``,
    its text's number, occurrences in the group, and texts of the group that have it.
    """
    inside = _IN_TERM[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = bounds[:-1][bounds[:-1] < bounds[-1]]
    first[begins] = inside[begins]
    last[begins[begins > 0] - 1] = inside[begins[begins > 0] - 1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    texts = np.repeat(np.arange(len(groups)), np.diff(np.searchsorted(starts, bounds)))
    if not len(starts):
        return
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 8))).astype(np.int64)
    padded = np.concatenate([_LOWERED[data], np.zeros(widths.max(), np.uint8)])
    for width in np.unique(widths):
        these = np.flatnonzero(widths == width)
        rows = _term_bytes(padded, starts[these], lengths[these], width)
        code = groups[texts[these]].astype(np.uint64)
        if width <= 16:
            words = rows.view(">u8").astype(np.uint64)
            order = radix_order([code, *words.T])
            changed = (words[order[1:]] != words[order[:-1]]).any(axis=1)
        else:
            order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
            order = order[radix_order([code[order]])]
            changed = (rows[order[1:]] != rows[order[:-1]]).any(axis=1)
        new = np.concatenate([[True], changed | (code[order[1:]] != code[order[:-1]])])
        text = texts[these][order]
        other_text = new | np.concatenate([[True], text[1:] != text[:-1]])
        runs = np.flatnonzero(new)
        one = these[order[runs]]
        yield starts[one], lengths[one], texts[one], np.diff(np.append(runs, len(new))), np.add.reduceat(other_text.astype(np.int64), runs)


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    picked = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_LOWERED[data[picked]])]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), buffers).cast(pa.string())


def _blocks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text."""
    sizes = np.cumsum([0, *batch.column("size").to_pylist()])
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of every term and the documents that have it.

    Every pair of lang and source also has a row with the empty term and zeros.
    """
    at_once = TEXT_BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in _blocks(batch, at_once)):
            lang, source = block.column("lang").dictionary_encode(), block.column("source").dictionary_encode()
            both = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            _, seen, groups = np.unique(both, return_index=True, return_inverse=True)
            text = block.column("text").cast(pa.large_binary())
            bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
            none = np.zeros(len(seen), np.int64)
            for starts, lengths, texts, n, n_docs in [(none, none, seen, none, none), *count_terms(data, bounds - bounds[0], groups)]:
                picked = pa.array(texts)
                columns = [block.column("lang").take(picked), block.column("source").take(picked), _strings(data, starts, lengths)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(n_docs)], ["lang", "source", "term", "n", "docs"])

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = filled.withColumn("size", F.octet_length("text")).mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of ``n`` occurrences; products may exceed 64 bits."""
    big = (F.lit(n) if isinstance(n, int) else F.col(n)).cast("decimal(20,0)") + 1
    frame = F.greatest(F.col(total) + F.col(terms), F.lit(1)).cast("decimal(20,0)")
    scaled = (F.lit(WHOLE).cast("decimal(11,0)") * big).cast("decimal(38,0)")
    return F.call_function("div", scaled, frame).cast("long") + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare(cell: pa.Table) -> pa.Table:
    """Divergences between the sources of a cell, over its block of terms.

    A row without a term gives a source, its share for terms that it lacks, and the number of
    terms of the language. The first block counts all of these as lacking; each block then adds
    what its terms change.
    """
    given = cell.column("term").is_null().to_numpy()
    sources = cell.filter(pa.array(given))
    names, lacking = sources.column("source"), sources.column("p").to_numpy()
    second = sources.column("second").to_numpy(zero_copy_only=False)
    place = {name: i for i, name in enumerate(names.to_pylist())}
    rows = cell.filter(pa.array(~given))
    terms = rows.column("term").combine_chunks().dictionary_encode()
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    shares = np.tile(lacking, (len(terms.dictionary), 1))
    at = np.fromiter(map(place.__getitem__, rows.column("source").to_pylist()), np.int64, len(rows))
    shares[terms.indices.to_numpy(), at] = rows.column("p").to_numpy()
    all_terms = sources.column("terms")[0].as_py() if cell.column("block")[0].as_py() == 0 else 0
    one_tile = cell.column("low")[0] == cell.column("high")[0]
    left, right, values = [], [], []
    for i in range(len(lacking)):
        others = np.flatnonzero((np.arange(len(lacking)) != i) if one_tile else (second != second[i]))
        changed = divergence(shares[:, i, None], shares[:, others]).sum(axis=0)
        values.append(changed + (all_terms - len(shares)) * divergence(lacking[i], lacking[others]))
        left.append(np.full(len(others), i))
        right.append(others)
    lang = pa.array([cell.column("lang")[0].as_py()] * sum(map(len, left)), pa.string())
    pick = lambda parts: names.take(pa.array(np.concatenate(parts)))
    return pa.table({"lang": lang, "source": pick(left), "item": pick(right), "value": np.concatenate(values).astype(np.int64)})


def _between_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every ordered pair of sources of a language."""
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count("source") / SOURCES_PER_TILE).cast("int").alias("tiles"),
        F.greatest(F.ceil(F.max("terms") / TERMS_PER_BLOCK), F.lit(1)).cast("int").alias("blocks"),
    )
    sizes = bounded_broadcast(sizes)
    by_term = shares.select("lang", "source", "term", "p", F.lit(None).cast("long").alias("terms")).join(sizes, "lang")
    by_term = by_term.withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    lacking = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share(0, "total", "terms").alias("p"), "terms")
    lacking = lacking.join(sizes, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = by_term.unionByName(lacking).withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "lang", "source", "term", "p", "terms", "block", F.least("tile", "other").alias("low"),
        F.greatest("tile", "other").alias("high"), (F.col("tile") > F.col("other")).alias("second"),
    )
    cells = met.groupBy("lang", "block", "low", "high").applyInArrow(_compare, "lang string, source string, item string, value long")
    return cells.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, listed_terms: int = LISTED_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs``.

    ``docs`` has text, lang and source, null counting as empty; other columns are
    ignored. Terms are runs of letters and of all characters beyond ASCII, A-Z
    lower-cased; those in fewer than ``min_docs`` documents of the language are left out.

    * part ``pair``: item is another source of the language, value the divergence from
      its shares, summed over all terms
    * part ``term``: item is a term that the source uses more than its language does, value
      its divergence from the language; only the first ``listed_terms``

    Rank 1 has the greatest value; equal values are ranked by item. Repeated rows count
    as documents of their own. A language with one source has no pairs, and an empty
    table gives no rows.
    """
    counts = written(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= max(1, min_docs))
    used = written(counts.join(kept.drop("docs"), ["lang", "term"]), "used-terms")
    langs = used.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(F.count("n").alias("terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).checkpoint()
    shares = used.join(bounded_broadcast(groups), ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q")
    )

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    more = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    terms = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed_terms)
    pairs = _between_sources(shares, groups).withColumn("rank", F.row_number().over(order))
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")
