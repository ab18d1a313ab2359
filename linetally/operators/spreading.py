"""Passing scores along the links of a large graph, many times over the same links.

The links lie in parts, as they were read, and the pages are dealt over blocks by id. Both
stay in the executors' cache as numpy arrays. A round moves one number for each page that a
part links from and one for each page that it links to, however many links there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame

from linetally.session import ensure_checkpoint_dir

Arrays = dict[str, Any]


class Moved(NamedTuple):
    """Numbers that a part or block gets, with the number of the block or part that sent them."""

    sender: int
    values: np.ndarray


# A task of a round handles up to about this many parts.
PARTS_PER_TASK = 24

# More parts than a task can read. As a prime it also spreads the numbers of parts over tasks.
NUMBERS_PER_TASK = 1_000_000_007


class LinkedPages:
    """The pages of ``lists`` (column ``src`` and its array ``dsts``) in blocks, each with some arrays.

    At first these are ``page_id`` and ``out`` (how many links a page has). A part holds about
    ``links_per_part`` links, so the links of one page may lie in several.
    """

    def __init__(self, lists: DataFrame, links_per_part: int):
        ensure_checkpoint_dir(lists.sparkSession)
        self.spark = lists.sparkSession
        columns = "part long, sources binary, targets binary, starts binary, ends binary"
        read = _kept(lists.select("src", "dsts").mapInArrow(lambda batches: _parts(batches, links_per_part), columns).rdd, checkpoint=False)
        # Few tasks, since a round is short, but never more parts in one than fit its memory.
        self.tasks = tasks = max(self.spark.sparkContext.defaultParallelism, math.ceil(read.count() / PARTS_PER_TASK))
        self.parts = _kept(read.map(lambda row: _dealt(row, tasks)).partitionBy(tasks), checkpoint=True)
        self.parts.count()
        read.unpersist()
        self.blocks = _kept(self.parts.flatMap(_told).groupByKey(tasks).mapValues(_block), checkpoint=True)

    def figures(self, of: Callable[[Arrays], list[float]]) -> np.ndarray:
        """A row with some figures of each block."""
        return np.array(self.blocks.map(lambda block: of(block[1][0])).collect())

    def spread(
        self,
        share: Callable[[Arrays], np.ndarray],
        received: Callable[[Arrays, np.ndarray], Arrays],
        of: Callable[[Arrays], list[float]],
        checkpoint: bool = False,
    ) -> np.ndarray:
        """Send the ``share`` of each page along every one of its links, and return figures of the new blocks.

        ``received`` makes the new arrays of a block from the old ones and the sums that its
        pages get. With ``checkpoint`` they are also written to the shared checkpoint folder.
        """
        sent = self.blocks.flatMap(lambda block: _shares(*block, share)).partitionBy(self.tasks)
        sums = _met(self.parts, sent).flatMap(lambda met: _sums(*met)).partitionBy(self.tasks)
        old, new = self.blocks, _met(self.blocks, sums).map(lambda met: _updated(*met, received), preservesPartitioning=True)
        self.blocks = _kept(new, checkpoint)
        found = self.figures(of)
        old.unpersist()
        return found

    def table(self, column: str) -> DataFrame:
        """``page_id`` and an array of floats as a table."""
        packed = self.blocks.map(lambda block: tuple(bytearray(block[1][0][name].tobytes()) for name in ("page_id", column)))
        rows = self.spark.createDataFrame(packed, "page_id binary, value binary")
        return rows.mapInArrow(lambda batches: _unpacked(batches, column), f"page_id long, {column} double")

    def release(self) -> None:
        """Free the cache."""
        self.parts.unpersist()
        self.blocks.unpersist()


def _kept(rdd: RDD, checkpoint: bool) -> RDD:
    rdd.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        rdd.checkpoint()
    return rdd


def _met(kept: RDD, moved: RDD) -> RDD:
    """Number, value and what has moved there, for each part or block. Both sides are partitioned alike, so nothing is shuffled."""

    def matched(rows: Iterable[tuple[int, Any]]) -> Iterator[tuple[int, Any, list[Moved]]]:
        values, came = {}, defaultdict(list)
        for number, value in rows:
            if isinstance(value, Moved):
                came[number].append(value)
            else:
                values[number] = value
        # In one order, so that a repeated task gives the same sums.
        return ((number, value, sorted(came[number], key=lambda m: m.sender)) for number, value in values.items())

    return kept.union(moved).mapPartitions(matched, preservesPartitioning=True)


def _parts(batches: Iterable[pa.RecordBatch], links_per_part: int) -> Iterator[pa.RecordBatch]:
    """Parts of the links: the distinct sources and targets, and for each link its places among them."""
    number = TaskContext.get().partitionId() * NUMBERS_PER_TASK
    held, links = [], 0

    def part() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table["dsts"].combine_chunks()
        sources, row_starts = np.unique(table["src"].to_numpy(), return_inverse=True)
        targets, ends = np.unique(lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
        starts = np.repeat(row_starts, lists.value_lengths().to_numpy(zero_copy_only=False))
        arrays = [sources, targets, starts.astype(np.int32), ends.astype(np.int32)]
        return pa.RecordBatch.from_pydict({"part": [number]} | {n: [a.tobytes()] for n, a in zip(("sources", "targets", "starts", "ends"), arrays, strict=True)})

    for batch in batches:
        held.append(batch)
        links += len(batch["dsts"].flatten())
        if links >= links_per_part:
            yield part()
            held, links, number = [], 0, number + 1
    if held:
        yield part()


def _by_block(ids: np.ndarray, places: np.ndarray, blocks: int) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Distinct ids by block, and ``places`` among them changed to places in the blocks laid end to end."""
    mixed = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # also deals out ids with a common factor
    block = ((mixed >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    place = np.empty(len(ids), np.int32)
    place[order] = np.arange(len(ids), dtype=np.int32)
    numbers, first = np.unique(block[order], return_index=True)
    return dict(zip(numbers.tolist(), np.split(ids[order], first[1:]), strict=False)), place[places]


def _dealt(row: Any, blocks: int) -> tuple[int, Arrays]:
    ids = {name: np.frombuffer(row[name], np.int64) for name in ("sources", "targets")}
    at = {name: np.frombuffer(row[name], np.int32) for name in ("starts", "ends")}
    sources, starts = _by_block(ids["sources"], at["starts"], blocks)
    targets, ends = _by_block(ids["targets"], at["ends"], blocks)
    return row["part"], {"sources": sources, "targets": targets, "starts": starts, "ends": ends}


def _told(numbered: tuple[int, Arrays]) -> Iterator[tuple[int, tuple]]:
    """What each block must know of a part: its pages there, and how many links lead from them."""
    number, part = numbered
    none = np.empty(0, np.int64)
    links = np.bincount(part["starts"], minlength=sum(map(len, part["sources"].values())))
    done = 0
    for block in sorted(part["sources"].keys() | part["targets"].keys()):
        sources = part["sources"].get(block, none)
        yield block, (number, sources, links[done : done + len(sources)], part["targets"].get(block, none))
        done += len(sources)


def _block(told: Iterable[tuple]) -> tuple[Arrays, dict, dict]:
    """A block's arrays, and by part the places of the pages that it links from and to."""
    told = list(told)
    ids = np.unique(np.concatenate([pages for _, sources, _, targets in told for pages in (sources, targets)]))
    out = np.zeros(len(ids), np.int64)
    asked, given = {}, {}
    for number, sources, links, targets in told:
        asked[number] = np.searchsorted(ids, sources).astype(np.int32)
        given[number] = np.searchsorted(ids, targets).astype(np.int32)
        out[asked[number]] += links
    return {"page_id": ids, "out": out}, asked, given


def _shares(number: int, block: tuple[Arrays, dict, dict], share: Callable[[Arrays], np.ndarray]) -> Iterator[tuple]:
    arrays, asked, _ = block
    shares = share(arrays)
    return ((part, Moved(number, shares[places])) for part, places in asked.items() if len(places))


def _sums(number: int, part: Arrays, shares: list[Moved]) -> Iterator[tuple[int, Moved]]:
    """What the links of a part bring to each block's pages."""
    in_order = np.concatenate([share.values for share in shares])
    sums = np.bincount(part["ends"], in_order[part["starts"]], sum(map(len, part["targets"].values())))
    done = 0
    for block, targets in part["targets"].items():
        yield block, Moved(number, sums[done : done + len(targets)])
        done += len(targets)


def _updated(number: int, block: tuple[Arrays, dict, dict], sums: list[Moved], received: Callable[[Arrays, np.ndarray], Arrays]) -> tuple:
    arrays, asked, given = block
    total = np.zeros(len(arrays["page_id"]))
    for part, values in sums:
        total[given[part]] += values
    return number, (received(arrays, total), asked, given)


def _unpacked(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, values in zip(batch["page_id"], batch["value"], strict=True):
            arrays = [np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(values.as_buffer(), np.float64)]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["page_id", column])
