"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node; a component is named by its smallest node.

    Every round reconnects the larger neighbours of each node to its smallest one, then
    the smaller neighbours likewise, until each component is a star around its smallest
    node. Long chains so shrink to a fraction in each round. The links are never more
    than at the start, and each round's links are checkpointed to the shared folder.
    Links with a NULL end are ignored; a node linked only to itself forms its own
    component. No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    given = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    given = given.distinct().checkpoint()
    alone = given.where("a = b").select(F.col("a").alias("node"))
    now = given.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    now, mark = _settled(now)
    while mark[0]:
        now, after = _settled(_towards_smaller(_towards_larger(now)))
        if after == mark:
            break
        mark = after
    joined = now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    own = now.select(F.col("lo").alias("node")).union(alone).select("node", F.col("node").alias("component"))
    return joined.union(own).groupBy("node").agg(F.min("component").alias("component"))


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Distinct links, written out, and a mark that changes when any link does."""
    kept = links.distinct().checkpoint()
    return kept, tuple(kept.agg(F.count("hi"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def _towards_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest among the node and its neighbours."""
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(links.select("lo", "hi"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("near > node").select(F.col("near").alias("hi"), F.col("least").alias("lo"))


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of those neighbours."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    others = links.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return others.union(least.select("hi", F.col("least").alias("lo")))


# The links of one node are kept in parts of about this many.
LINKS_PER_PART = 1_000_000


class PlacedLinks:
    """Links that stay in the executors' cache by source, so that following them moves only nodes.

    ``links`` has a source ``src`` and whatever it leads to, ``counts`` how many links each
    ``src`` has (column ``n``). A source with more than ``links_per_part`` is split by
    column ``other`` into parts that lie in different partitions.
    """

    def __init__(self, links: DataFrame, counts: DataFrame, other: str = "dst", links_per_part: int = LINKS_PER_PART):
        busy = counts.where(F.col("n") > links_per_part)
        self.busy = F.broadcast(busy.select("src", F.ceil(F.col("n") / links_per_part).cast("int").alias("parts")).checkpoint())
        self.keys = ["src"] if self.busy.isEmpty() else ["src", "part"]
        if "part" in self.keys:
            part = F.pmod(F.hash(other), F.coalesce("parts", F.lit(1)))
            links = links.join(self.busy, "src", "left").withColumn("part", part).drop("parts")
        partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        placed = links.repartition(partitions, *self.keys).sortWithinPartitions(*self.keys)
        self.links = placed.persist(StorageLevel.MEMORY_AND_DISK)

    def followed(self, nodes: DataFrame) -> DataFrame:
        """The links of ``nodes``, which has each ``src`` once, with its other columns."""
        if "part" in self.keys:
            parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
            nodes = nodes.join(self.busy, "src", "left").withColumn("part", F.explode(parts)).drop("parts")
        return nodes.join(self.links, self.keys)

    def release(self) -> None:
        """Free the cache."""
        self.links.unpersist()


def steps_from(placed: PlacedLinks, start: DataFrame) -> DataFrame:
    """``node, steps``: the fewest links that lead from any node of ``start`` to each node; no row where none do.

    Each round follows the links of the nodes found in the round before, so every link is
    followed once. What a round finds is checkpointed to the shared folder.
    """
    found = start.select("node", F.lit(0).cast("bigint").alias("steps")).distinct().checkpoint()
    reached, steps = found, 0
    while not found.isEmpty():
        steps += 1
        near = placed.followed(found.select(F.col("node").alias("src"))).select(F.col("dst").alias("node")).distinct()
        found = near.join(reached, "node", "left_anti").withColumn("steps", F.lit(steps).cast("bigint")).checkpoint()
        reached = reached.union(found)
        if steps % 20 == 0:  # long paths would make a long plan
            reached = reached.checkpoint()
    return reached


def least_reaching(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, label`` with the least label of all nodes that lead to each one, itself included.

    ``links`` has distinct links from ``src`` to ``dst``; a NULL label tells nothing. Each
    round sends on only the labels that the round before improved, and checkpoints them to
    the shared folder. There are as many rounds as links on the longest of the shortest paths.
    """
    ensure_checkpoint_dir(links.sparkSession)
    placed = PlacedLinks(links, links.groupBy("src").agg(F.count("*").alias("n")))
    now = nodes.select("node", "label", F.col("label").isNotNull().alias("fresh")).checkpoint()
    while not now.where("fresh").isEmpty():
        sent = placed.followed(now.where("fresh").select(F.col("node").alias("src"), F.col("label").alias("sent")))
        least = sent.groupBy(F.col("dst").alias("node")).agg(F.min("sent").alias("sent"))
        better = F.col("sent").isNotNull() & (F.col("label").isNull() | (F.col("sent") < F.col("label")))
        now = now.join(least, "node", "left").select("node", F.least("label", "sent").alias("label"), better.alias("fresh")).checkpoint()
    placed.release()
    return now.select("node", "label")


def strong_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes that links from ``src`` to ``dst`` lead away from and back to.

    A component holds nodes that all lead to each other and is named by its smallest one;
    nodes without such a partner may be missing. Links at dead ends are dropped first.
    Then each node learns the smallest node that leads to it. A node that is its own
    smallest names a component, made up of those that it named and that lead back to it.
    What is left falls apart into the areas of the names, and is searched again.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left = links.select("src", "dst").where("src != dst").distinct().checkpoint()
    found, size = None, left.count()
    while size:
        before = size + size // 50 + 1
        while size and before - size > size // 100:  # a few last dead ends do no harm
            entered, left_again = left.select(F.col("dst").alias("src")).distinct(), left.select(F.col("src").alias("dst")).distinct()
            left = left.join(entered, "src", "left_semi").join(left_again, "dst", "left_semi").checkpoint()
            before, size = size, left.count()
        nodes = left.select(F.col("src").alias("node")).union(left.select("dst")).distinct()
        areas = least_reaching(left, nodes.withColumn("label", F.col("node")))
        ends = [areas.select(F.col("node").alias(end), F.col("label").alias(f"area_{end}")) for end in ("src", "dst")]
        inside = left.join(ends[0], "src").join(ends[1], "dst").where("area_src = area_dst").select("src", "dst").checkpoint()
        names = areas.select("node", F.when(F.col("node") == F.col("label"), F.col("node")).alias("label"))
        back = least_reaching(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), names)
        members = back.where("label is not null").select("node", F.col("label").alias("component"))
        found = members if found is None else found.union(members).checkpoint()
        gone = [members.select(F.col("node").alias(end)) for end in ("src", "dst")]
        left = inside.join(gone[0], "src", "left_anti").join(gone[1], "dst", "left_anti").select("src", "dst").checkpoint()
        size = left.count()
    return found if found is not None else left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
