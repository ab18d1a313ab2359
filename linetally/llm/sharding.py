"""Dealing documents to a fixed number of shards of nearly equal size in bytes.

Equal texts form a group that is never split. Groups are placed by best-fit
decreasing: the largest first, each into the shard whose remaining capacity it fills
most tightly, found through a balanced search tree.

Only groups that matter for the balance are placed one by one: those above a small
share of a shard, of which there can be only so many. All smaller groups are gathered
by hash into a fixed number of bundles, which are placed like groups. So the placing
handles a bounded list however many documents there are.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import ensure_checkpoint_dir

SHARDS = 24
ROW_BYTES = 8  # what a row takes besides its text

# A group above this share of a shard is placed alone; the others share so many bundles.
LARGE_SHARE = 1 / 512
BUNDLES = 16_384

# Rows numbered by one task at a time.
NUMBERED_ROWS = 1_000_000


class _Node:
    __slots__ = ("key", "weight", "left", "right")

    def __init__(self, key, weight):
        self.key, self.weight, self.left, self.right = key, weight, None, None


class CapacityTree:
    """A search tree of (remaining capacity, shard), kept balanced by random weights."""

    def __init__(self, seed: int = 0):
        self.root, self.random = None, random.Random(seed)

    def _split(self, node, key):
        """The parts of the tree below ``key`` and from it upwards."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, rest = self._split(node.right, key)
            return node, rest
        rest, node.left = self._split(node.left, key)
        return rest, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low.weight > high.weight:
            low.right = self._join(low.right, high)
            return low
        high.left = self._join(low, high.left)
        return high

    def add(self, capacity: int, shard: int) -> None:
        low, high = self._split(self.root, (capacity, shard))
        self.root = self._join(self._join(low, _Node((capacity, shard), self.random.random())), high)

    def remove(self, capacity: int, shard: int) -> None:
        low, rest = self._split(self.root, (capacity, shard))
        _, high = self._split(rest, (capacity, shard + 1))
        self.root = self._join(low, high)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """The entry with the least capacity of at least ``size``."""
        node, found = self.root, None
        while node:
            if node.key >= (size, -1):
                node, found = node.left, node.key
            else:
                node = node.right
        return found

    def roomiest(self) -> tuple[int, int]:
        node = self.root
        while node.right:
            node = node.right
        return node.key


def place_groups(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group, such that the shards' total sizes are nearly equal.

    A group larger than an equal share gets a shard for itself, and the rest is shared
    out among the others. What fits nowhere at the end goes where most room is left.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    placed, total, left = [0] * len(sizes), sum(sizes), shards
    while order and left > 1 and sizes[order[0]] * left > total:
        left -= 1
        total -= sizes[order[0]]
        placed[order.pop(0)] = left
    tree = CapacityTree()
    for shard in range(left):
        tree.add(math.ceil(total / left), shard)
    for i in order:
        capacity, shard = tree.tightest(sizes[i]) or tree.roomiest()
        tree.remove(capacity, shard)
        tree.add(capacity - sizes[i], shard)
        placed[i] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, size, text_crc32, shard and slot.

    size is the text's UTF-8 bytes plus ``ROW_BYTES``; slots number a shard's rows from 0
    without gaps. A null text counts as empty and belongs to the group of empty texts.
    Repeated rows and rows without an id are dealt like others. No rows give no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ).withColumn("bundle", F.pmod("text_hash", F.lit(BUNDLES)).cast("int")).checkpoint()
    rows, total = sized.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    large = F.col("size") > F.lit(total / shards * LARGE_SHARE)
    groups = (
        sized.groupBy("text_hash", "bundle").agg(F.sum("size").alias("size"))
        .groupBy(F.when(large, F.col("text_hash")).alias("text_hash"), F.when(~large, F.col("bundle")).alias("bundle"))
        .agg(F.sum("size").alias("size")).orderBy("text_hash", "bundle").collect()
    )  # at most shards / LARGE_SHARE + BUNDLES rows
    placed = list(zip(groups, place_groups([g["size"] for g in groups], shards), strict=True))
    alone = spark.createDataFrame(
        [(g["text_hash"], s) for g, s in placed if g["bundle"] is None], "text_hash long, own_shard int"
    )
    bundled = spark.createDataFrame([(g["bundle"], s) for g, s in placed if g["bundle"] is not None], "bundle int, shard int")
    dealt = (
        sized.join(F.broadcast(alone), "text_hash", "left").join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "shard"))
    )
    return _with_slots(dealt, rows).select("doc_id", "size", "text_crc32", "shard", "slot")


def _with_slots(dealt: DataFrame, rows: int) -> DataFrame:
    """Number each shard's rows in parallel: within parts of it, after the rows of earlier parts."""
    parts = max(64, math.ceil(rows / NUMBERED_ROWS))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "part").agg(F.count("size").alias("n"))
    starts = starts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash")
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place"))
