"""What conversations have in common from their first turn on, as a tree of turns.

Conversations that begin alike (shared system prompts, regenerated answers, branches of
one chat) can share the tokens of their common beginning in training. The tree has one
node for every distinct beginning.

Every turn has an id of 16 bytes, a digest of its role and text, and a conversation's
key is its ids one after another. Keys are sorted over all tasks, so that equal
beginnings lie side by side however common they are. Each task enters its keys in an
adaptive radix tree: a node holds a run of bytes without a fork, and keeps its branches
in the smallest of three layouts that has room. Nodes of the result are the places where
a turn ends. A beginning that reaches over the edge of a task is reported in parts, which
are then added up.
"""

from __future__ import annotations

import hashlib
import math
import os.path
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.relational import bounded_broadcast
from linetally.session import ensure_checkpoint_dir

ID_BYTES = 16

# Turns whose keys one task holds in its tree; more input makes more tasks.
TURNS_PER_TASK = 200_000
ROWS_PER_BATCH = 20_000

SORTED_BRANCHES, INDEXED_BRANCHES = 16, 48


class Branches:
    """The nodes below a node, by their first byte.

    Up to 16 lie beside their sorted bytes, up to 48 behind an index of 256 places, and
    more in 256 places of their own.
    """

    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> RadixNode | None:
        if self.keys is None:
            return self.nodes[byte]
        if len(self.keys) == 256:
            return self.nodes[self.keys[byte] - 1] if self.keys[byte] else None
        at = bisect_left(self.keys, byte)
        return self.nodes[at] if at < len(self.keys) and self.keys[at] == byte else None

    def add(self, byte: int, node: RadixNode) -> None:
        if self.keys is not None and len(self.keys) != 256 and len(self.nodes) == SORTED_BRANCHES:
            index = bytearray(256)
            for place, key in enumerate(self.keys, 1):
                index[key] = place
            self.keys = index
        elif self.keys is not None and len(self.nodes) == INDEXED_BRANCHES:
            self.nodes, self.keys = [self.nodes[place - 1] if place else None for place in self.keys], None
        if self.keys is None:
            self.nodes[byte] = node
        elif len(self.keys) == 256:
            self.nodes.append(node)
            self.keys[byte] = len(self.nodes)
        else:
            at = bisect_left(self.keys, byte)
            self.keys.insert(at, byte)
            self.nodes.insert(at, node)

    def __iter__(self) -> Iterator[RadixNode]:
        """The nodes in the order of their bytes."""
        if self.keys is not None and len(self.keys) == 256:
            return iter([self.nodes[place - 1] for place in self.keys if place])
        return (node for node in self.nodes if node)


class RadixNode:
    """Bytes that follow each other without a fork, and how many keys end behind them."""

    __slots__ = ("path", "branches", "ended")

    def __init__(self, path: bytes, ended: int = 0):
        self.path, self.branches, self.ended = path, Branches(), ended

    def insert(self, key: bytes) -> None:
        """Enter ``key`` below this node, whose own path must be empty."""
        node, at = self, 0
        while True:
            if not key.startswith(node.path, at):
                node._fork(len(os.path.commonprefix([node.path, key[at : at + len(node.path)]])))
            at += len(node.path)
            if at == len(key):
                node.ended += 1
                return
            below = node.branches.get(key[at])
            if below is None:
                node.branches.add(key[at], RadixNode(key[at:], 1))
                return
            node = below

    def _fork(self, at: int) -> None:
        rest = RadixNode(self.path[at:], self.ended)
        rest.branches, self.branches = self.branches, Branches()
        self.branches.add(rest.path[0], rest)
        self.path, self.ended = self.path[:at], 0


def conversation_keys(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """``conv_id, key, sizes``: each conversation's turn ids in a row, and the bytes of its texts.

    Turns are taken in the order of ``turn``, null first, and of their ids where that is
    equal. ``listed`` names conversations that may have no turn; their key is empty. A
    task holds the ids of one conversation at a time, never its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    one = F.struct("turn", F.unhex(F.substring(digest, 1, 2 * ID_BYTES)).alias("id"), F.octet_length(text).alias("size"))
    slim = turns.select("conv_id", one.alias("one"))
    if listed is not None:
        slim = slim.unionByName(listed.select("conv_id"), allowMissingColumns=True)
    ordered = slim.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return ordered.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("all", lambda t: F.hex(t["id"])), "")).alias("key"),
        F.transform("all", lambda t: t["size"]).alias("sizes"),
    )


def _shared_turns(one: bytes, other: bytes) -> int:
    return len(os.path.commonprefix([one, other])) // ID_BYTES


class Edges:
    """How many turns the keys at the edges of neighbouring tasks have in common.

    ``before[p]`` compares the first key of the p-th task with the last one before it,
    ``within[p]`` with its own last one. Only these counts leave the tasks.
    """

    def __init__(self, rows: list):
        self.place = {r["part"]: p for p, r in enumerate(rows)}
        self.before = [r["before"] for r in rows] + [-1]
        self.within = [r["within"] for r in rows]

    def first_task(self, p: int, depth: int, from_start: bool) -> int:
        """Where the beginning of ``depth`` turns, found in task ``p``, is met first."""
        while from_start and self.before[p] >= depth:
            p -= 1
            from_start = self.within[p] >= depth
        return p


def _edges(ranged: DataFrame) -> Edges:
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                last = batch.column(0)[-1].as_py()
                first = batch.column(0)[0].as_py() if first is None else first
        if last is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            for row in batch.to_pylist():
                before = -1 if previous is None else _shared_turns(previous, row["first"])
                previous = row["last"]
                counts = {"part": [row["part"]], "before": [before], "within": [_shared_turns(row["first"], previous)]}
                yield pa.RecordBatch.from_pydict(counts)

    outer = ranged.select("key").mapInArrow(ends, "part long, first binary, last binary")
    in_order = outer.repartition(1).sortWithinPartitions("part")
    return Edges(in_order.mapInArrow(compare, "part long, before long, within long").orderBy("part").collect())


NODE_SCHEMA = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")]
    + [("ends", pa.string()), ("origin", pa.int64()), ("parent_origin", pa.int64()), ("part", pa.int64())]
)
NODE_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
    "ends string, origin long, parent_origin long, part long"
)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def task_nodes(ids: list[int], keys: list[bytes], sizes: list[np.ndarray], p: int, edges: Edges) -> Iterator[tuple]:
    """The nodes over the sorted ``keys`` of task ``p``, as rows of NODE_SCHEMA.

    A node with members in other tasks has an ``origin``, which together with its depth
    tells which parts belong together; what lies below it counts where its last member is.
    """
    root, total = RadixNode(b""), len(keys)
    for key in keys:
        root.insert(key)

    # Every radix node: the depth of the turns that end in its path, and the node of the turn above them.
    nodes, above, tops, ends, starts = [], [], [], [], []
    waiting, row = [(root, 0, -1)], 0
    while waiting:
        node, at, parent = waiting.pop()
        end = at + len(node.path)
        nodes.append(node)
        above.append(parent)
        tops.append(at // ID_BYTES + 1 if parent >= 0 else 0)
        ends.append(end // ID_BYTES)
        starts.append(row)
        row += node.ended
        own = len(nodes) - 1 if ends[-1] >= tops[-1] else parent
        waiting.extend((below, end, own) for below in reversed(list(node.branches)))

    before, after = edges.before[p], edges.before[p + 1]
    count = [node.ended for node in nodes]
    least = [min(ids[s : s + n.ended], default=None) for s, n in zip(starts, nodes, strict=True)]
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    found = [[] for _ in nodes]
    # From the last node to the first, what lies below a node is complete when its turn comes.
    for i in range(len(nodes) - 1, -1, -1):
        if ends[i] < tops[i]:  # no turn ends in its path, and its branches report to the turn above
            continue
        n, last = count[i], starts[i] + count[i] == total
        n_children, n_leaves, n_saved = children[i], leaves[i], saved[i]
        for depth in range(ends[i], tops[i] - 1, -1):
            counts_here = not (last and depth <= after)
            size = int(sizes[starts[i]][depth - 1]) if depth else 0
            n_saved += (n - counts_here) * size
            if depth == ends[i] and not nodes[i].branches.nodes:
                n_leaves += counts_here
            found[i].append((depth, n_children, n_leaves, n_saved))
            n_children = int(counts_here)
        if (up := above[i]) >= 0:
            count[up] += n
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            children[up] += n_children
            leaves[up] += n_leaves
            saved[up] += n_saved

    def origin(i: int, depth: int) -> int | None:
        from_start, to_end = starts[i] == 0, starts[i] + count[i] == total
        if from_start and depth <= before or to_end and depth <= after:
            return edges.first_task(p, depth, from_start)
        return None

    for i, node in enumerate(nodes):
        for depth, n_children, n_leaves, n_saved in found[i]:
            listed = ids[starts[i] : starts[i] + node.ended] if depth == ends[i] else []
            text, own = ",".join(map(str, listed)), origin(i, depth)
            up = i if depth > tops[i] else above[i]
            parent = origin(up, depth - 1) if up >= 0 else None
            yield (
                least[i], depth, least[up] if up >= 0 and parent is None else None, count[i], n_children, n_leaves, n_saved,
                text if own is not None else _digest(text), own, parent, p,
            )


def _in_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == ROWS_PER_BATCH:
            yield _batch(batch)
            batch = []
    if batch:
        yield _batch(batch)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), NODE_SCHEMA.types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=NODE_SCHEMA)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node whose parts follow each other, in the order of their tasks."""
    parts = (row for batch in batches for row in batch.to_pylist())

    def whole() -> Iterator[tuple]:
        for (origin, depth), group in groupby(parts, lambda r: (r["origin"], r["depth"])):
            ids, sums, least, parent, any_ids = hashlib.sha256(), [0] * 4, None, None, False
            for part in group:
                if part["ends"]:
                    ids.update((("," if any_ids else "") + part["ends"]).encode())
                    any_ids = True
                sums = [s + part[n] for s, n in zip(sums, ("n_convs", "n_children", "n_leaves", "saved_bytes"), strict=True)]
                least = part["conv_id"] if least is None else min(least, part["conv_id"])
                parent = part["parent_origin"]
            yield (least, depth, None, *sums, ids.hexdigest(), origin, parent, None)

    return _in_batches(whole())


def prefix_tree(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id (a long), turn, role and text; other columns are ignored. A node of
    depth d stands for the conversations that agree in their first d turns, in role and
    text; null role or text counts as empty. Columns:

    * conv_id: the smallest member; depth; parent_conv_id: that of the beginning one turn
      shorter, null for the root, which has depth 0
    * n_convs: the members; n_children: the nodes one turn longer
    * n_leaves: the nodes of its subtree, itself included, without a longer one
    * saved_bytes: text that its subtree need not repeat, (n_convs - 1) times the bytes of
      each node's last text
    * ends_sha256: digest of the ids, ascending and joined by commas, of members that end here

    ``listed`` may name conversations without any turn, which end at the root. Repeated
    rows are turns of their own. Turns without a conv_id are left out. An empty table
    gives no rows.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    keys = conversation_keys(turns, listed).checkpoint()
    n_turns = keys.agg(F.sum(F.size("sizes"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_turns / TURNS_PER_TASK))
    ranged = keys.repartitionByRange(tasks, "key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint()
    edges = _edges(ranged)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, sizes = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            keys += batch.column(1).to_pylist()
            sizes += [s.values.to_numpy() for s in batch.column(2)]
        if ids:
            yield from _in_batches(task_nodes(ids, keys, sizes, edges.place[TaskContext.get().partitionId()], edges))

    parts = ranged.select(F.col("conv_id").cast("long"), "key", "sizes").mapInArrow(run, NODE_DDL).checkpoint()
    over_edges = parts.where("origin is not null").repartition("origin", "depth").sortWithinPartitions("origin", "depth", "part")
    whole = over_edges.mapInArrow(_added_up, NODE_DDL).checkpoint()
    parents = whole.select(F.col("conv_id").alias("_conv_id"), F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"))
    nodes = parts.where("origin is null").unionByName(whole).join(bounded_broadcast(parents), ["parent_origin", "depth"], "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes", F.col("ends").alias("ends_sha256"),
    )
