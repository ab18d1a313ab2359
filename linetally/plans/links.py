"""Link-graph jobs over adjacency lines ``src: dst dst ...``.

A line is split at every run of ':' and ' '. No tokens: a blank line. Every token
must be a decimal 64-bit id (leading zeros allowed), else the whole line is
malformed and goes to the reject table with its text. The first token is the
source, the rest are its targets in order, repeats and self-links kept.

Most page-level questions (orphans, inbound flags, dangling targets) come from one
aggregation over "roles": one row per source occurrence and per target occurrence,
grouped by page id, so the hot pages are absorbed by partial aggregation and the
graph is shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.ids import INT64_TOKEN, is_int64_token
from linetally.operators.components import LINKS_PER_PART, PlacedLinks, connected_components, steps_from, strong_components
from linetally.operators.relational import (
    bounded_broadcast,
    check_top_n,
    computed_once,
    count_smaller,
    restricted_to,
    top_k,
    top_k_per_group,
)
from linetally.operators.sketches import distinct_estimate, heavy_hitters
from linetally.operators.spreading import LinkedPages
from linetally.session import ensure_checkpoint_dir, written
from linetally.sources.tables import read_table
from linetally.sources.textio import write_tsv

LINK_SEPARATORS = "[: ]+"

BLANK, VALID, MALFORMED = "blank", "valid", "malformed"


# ---------------------------------------------------------------- parsing


def classify_link_lines(lines: DataFrame) -> DataFrame:
    """line_id, line, tokens, status (blank, valid or malformed)."""
    tokens = F.filter(F.split(F.coalesce("line", F.lit("")), LINK_SEPARATORS, -1), lambda t: t != F.lit(""))
    with_tokens = computed_once(lines.select("line_id", "line"), {"tokens": tokens})
    status = (
        F.when(F.size("tokens") == 0, F.lit(BLANK))
        .when(F.forall("tokens", is_int64_token), F.lit(VALID))
        .otherwise(F.lit(MALFORMED))
    )
    return computed_once(with_tokens, {"status": status})


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as line_id, src, dsts (array of 64-bit ids, possibly empty)."""
    valid = classify_link_lines(lines).where(F.col("status") == VALID)
    # Every token of a valid line is a 64-bit id. The casts are still NULL-safe because
    # Spark may test filters it derives from these columns before the status filter.
    targets = F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0)))
    return valid.select(
        "line_id",
        F.get("tokens", 0).try_cast("bigint").alias("src"),
        F.transform(targets, lambda t: t.try_cast("bigint")).alias("dsts"),
    )


def link_line_rejects(lines: DataFrame) -> DataFrame:
    """The quarantine: malformed lines with their line_id and exact text."""
    return classify_link_lines(lines).where(F.col("status") == MALFORMED).select("line_id", "line")


def link_edges(parsed: DataFrame) -> DataFrame:
    """One row per link: line_id, pos (index in dsts), src, dst."""
    return parsed.select("line_id", "src", F.posexplode("dsts").alias("pos", "dst")).select(
        "line_id", "pos", "src", "dst"
    )


def page_roles(parsed: DataFrame) -> DataFrame:
    """Per page seen as a source or target: page_id, is_source, in_degree and out_degree (0 without links)."""
    source = F.struct(F.col("src").alias("page_id"), F.lit(1).alias("s"), F.lit(0).alias("t"), F.size("dsts").alias("o"))
    target = F.transform("dsts", lambda d: F.struct(d.alias("page_id"), F.lit(0).alias("s"), F.lit(1).alias("t"), F.lit(0).alias("o")))
    return (
        parsed.select(F.explode(F.concat(F.array(source), target)).alias("r"))
        .select("r.page_id", "r.s", "r.t", "r.o")
        .groupBy("page_id")
        .agg(
            (F.max("s") == 1).alias("is_source"),
            F.sum("t").cast("bigint").alias("in_degree"),
            F.sum("o").cast("bigint").alias("out_degree"),
        )
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """page_id, in_degree: inbound links of every linked page."""
    return edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("in_degree"))


def orphan_pages(parsed: DataFrame) -> DataFrame:
    """Pages that head a line but are never a target: page_id."""
    roles = page_roles(parsed)
    return roles.where(F.col("is_source") & (F.col("in_degree") == 0)).select("page_id")


def page_inbound_flags(parsed: DataFrame) -> DataFrame:
    """page_id, is_source, has_inbound for every page seen as a source or target."""
    return page_roles(parsed).select("page_id", "is_source", (F.col("in_degree") > 0).alias("has_inbound"))


def dangling_targets(parsed: DataFrame) -> DataFrame:
    """Pages linked to that head no line: page_id, in_degree."""
    return page_roles(parsed).where(~F.col("is_source")).select("page_id", "in_degree")


def page_out_degree(parsed: DataFrame) -> DataFrame:
    """Per source: page_id, lines it heads, out_degree (total targets over those lines)."""
    return parsed.groupBy(F.col("src").alias("page_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("dsts")).cast("bigint").alias("out_degree")
    )


# ---------------------------------------------------------------- league


def league_pages(league_lines: DataFrame) -> DataFrame:
    """The distinct league page ids; a non-blank line that is not a 64-bit id fails the job."""
    trimmed = F.btrim(F.col("line"), F.lit(" "))
    ids = league_lines.select(trimmed.alias("t")).where(F.col("t") != F.lit(""))
    value = F.when(F.col("t").rlike(INT64_TOKEN), F.col("t").try_cast("bigint"))
    checked = F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("malformed league line: "), F.col("t")))
    )
    return ids.select(checked.cast("bigint").alias("page_id")).distinct()


def league_edges(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Edges whose target is a league page (a semi-join, so repeated league ids add nothing)."""
    kept = restricted_to(edges, "dst", league.select("page_id"))
    if kept is None:
        side = league.select(F.col("page_id").alias("_league"))
        kept = edges.join(side, edges["dst"] == side["_league"], "left_semi")
    return kept


def linked_league_pages(edges: DataFrame, league: DataFrame) -> DataFrame:
    """page_id, in_degree of every league page with a link.

    Links are left where they were read: either the league is broadcast and only links
    into it are counted, or all links are counted first and the counts joined.
    """
    kept = restricted_to(edges, "dst", league.select("page_id"))
    return in_degree(edges).join(league, "page_id", "left_semi") if kept is None else in_degree(kept)


def league_in_degree(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Every league page with its in-degree, 0 included: page_id, in_degree."""
    deg = linked_league_pages(edges, league)
    return league.join(deg, "page_id", "left").select(
        "page_id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")
    )


def popularity_league(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Linked league pages ranked by how many linked league pages have strictly fewer links.

    The counts add up to the number of links, so with E links no more than sqrt(2E) differ.
    """
    return count_smaller(linked_league_pages(edges, league), "page_id", "in_degree", "rank", few_scores=True)


def related_pages(edges: DataFrame, league: DataFrame, n: int = 10) -> DataFrame:
    """For each league page, the ``n`` pages whose sets of linking pages are most like its own.

    page_id, related_id, shared (pages that link to both) and similarity (shared, divided by
    the pages that link to either). Equal similarities go to the greater related_id. Only
    links into the league are paired with the other links of their source, and the pairs
    are counted before they are exchanged.
    """
    check_top_n(n)
    links = edges.select("src", "dst").distinct()
    linking = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    into_league = league_edges(links, league).select("src", F.col("dst").alias("page_id"))
    both = into_league.join(links.withColumnRenamed("dst", "related_id"), "src").where("page_id != related_id")
    shared = both.groupBy("page_id", "related_id").agg(F.count(F.lit(1)).alias("shared"))
    sized = shared.join(linking.select(F.col("dst").alias("related_id"), F.col("n").alias("_theirs")), "related_id").join(
        league_edges(linking, league).select(F.col("dst").alias("page_id"), F.col("n").alias("_own")), "page_id"
    )
    similarity = F.col("shared") / (F.col("_own") + F.col("_theirs") - F.col("shared"))
    scored = sized.select("page_id", "related_id", "shared", similarity.alias("similarity"))
    return top_k_per_group(scored, "page_id", "similarity", "related_id", n)


# ---------------------------------------------------------------- summary


def link_graph_summary(lines: DataFrame) -> DataFrame:
    """One validation row over the adjacency input (see the column list)."""
    classified = classify_link_lines(lines)
    valid = F.col("status") == VALID
    source = F.get("tokens", 0).try_cast("bigint")
    to_itself = F.size(F.filter("tokens", lambda t: t.try_cast("bigint") == source)) - 1
    line_stats = classified.agg(
        F.sum(F.when(valid, F.size("tokens") - 1)).alias("edges"),
        F.sum(F.when(valid, to_itself)).alias("self_links"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == BLANK).alias("blank_lines"),
        F.count_if(F.col("status") == MALFORMED).alias("malformed_lines"),
        F.count_if(F.col("status") == VALID).alias("valid_lines"),
    )
    parsed = parse_link_lines(lines)
    roles = page_roles(parsed)
    page_stats = roles.agg(
        F.count_if("is_source").alias("sources"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("is_source") & (F.col("in_degree") == 0)).alias("orphans"),
    )
    edges = link_edges(parsed)
    pair_stats = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeat_edges")
    )
    # Three one-row aggregates, stacked and folded into one row without a join.
    stacked = line_stats.unionByName(page_stats, allowMissingColumns=True).unionByName(
        pair_stats, allowMissingColumns=True
    )
    cols = [
        "lines",
        "blank_lines",
        "malformed_lines",
        "valid_lines",
        "sources",
        "pages",
        "edges",
        "self_links",
        "repeat_edges",
        "orphans",
    ]
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# ---------------------------------------------------------------- PageRank

# So many rounds are mixed into the scores that the next one starts from.
MIXED_ROUNDS = 3


def page_rank(
    parsed: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
    checkpoint_every: int = 5,
    links_per_part: int = LINKS_PER_PART,
) -> DataFrame:
    """PageRank of every page id in the graph: page_id, score.

    Nodes are all ids on valid lines; each link is an edge (repeats weigh more,
    self-links count). Dangling nodes spread their score evenly. Iterates until a round
    moves no score by ``tolerance`` or more, and fails if that is not reached in
    ``max_iterations`` rounds.

    A round starts from the mixture of the last rounds' scores whose changes cancel out
    best (Anderson acceleration), which takes far fewer rounds than starting from the last
    scores alone. Where a mixture has not helped, plain rounds follow until the changes
    are as small as they would have been without it.

    The links stay in the executors' cache in parts of about ``links_per_part``, and the
    scores by page. A round is one job that moves a number for each page that a part links
    from or to. Scores are written to the shared checkpoint folder every
    ``checkpoint_every`` rounds, so that little is repeated when an executor is lost.
    """
    pages = LinkedPages(parsed, links_per_part)
    counts = pages.figures(lambda block: [len(block["out"]), np.count_nonzero(block["out"] == 0)])
    if not len(counts):
        pages.release()
        return parsed.sparkSession.createDataFrame([], "page_id long, score double")
    v, unlinked = counts.sum(axis=0).tolist()
    # Of the last rounds, the latest first: how much of the scores lies on dangling nodes. The
    # blocks hold the scores that these rounds ended with, and how far these had moved.
    dangling, weights, spread, goal = [], [], unlinked / v, float("inf")
    for i in range(1, max_iterations + 1):
        share, received = _rank_round(weights, v, damping, (1.0 - damping + damping * spread) / v)
        found = pages.spread(share, received, _rank_figures, checkpoint=i % checkpoint_every == 0)
        most, (total, left, *products) = found[:, 0].max(), found[:, 1:].sum(axis=0).tolist()
        if most < tolerance:
            break
        dangling = [left, *dangling][:MIXED_ROUNDS]
        weights = [1.0] + [0.0] * (len(dangling) - 1)
        if total <= goal:
            weights, goal = _cancelling(products), damping * total
        spread = sum(w * d for w, d in zip(weights, dangling, strict=True))
    else:
        raise RuntimeError(f"PageRank has not converged to {tolerance} in {max_iterations} rounds")
    result = pages.table("score").checkpoint()
    pages.release()
    return result


def _rank_round(weights: list[float], v: int, damping: float, least: float) -> tuple[Callable, Callable]:
    """What pages send along each link in a round that starts from a mixture of earlier scores, and what they make of the sums."""

    def start(block: dict) -> np.ndarray:
        return sum(w * ended for w, ended in zip(weights, block["ended"], strict=True)) if weights else np.full(len(block["out"]), 1.0 / v)

    def share(block: dict) -> np.ndarray:
        return start(block) / np.maximum(block["out"], 1)

    def received(block: dict, sums: np.ndarray) -> dict:
        score = least + damping * sums
        ended, moved = [score, *block.get("ended", [])], [score - start(block), *block.get("moved", [])]
        return block | {"score": score, "ended": ended[:MIXED_ROUNDS], "moved": moved[:MIXED_ROUNDS]}

    return share, received


def _rank_figures(block: dict) -> list[float]:
    """The largest and the whole movement of a block's scores, the scores of dangling nodes, and the dot products of the last movements."""
    moved = block["moved"]
    size = np.abs(moved[0])
    return [size.max(), size.sum(), block["score"][block["out"] == 0].sum(), *[a @ b for a in moved for b in moved]]


def _cancelling(products: list[float]) -> list[float]:
    """Weights that add up to 1 and make the weighted sum of some vectors shortest, given all their dot products."""
    n = math.isqrt(len(products))
    dots = np.array(products).reshape(n, n)
    weights = np.linalg.solve(dots / np.trace(dots) + 1e-15 * np.eye(n), np.ones(n))
    return (weights / weights.sum()).tolist()


def page_rank_top(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest scores, pages of equal rank by falling id: score, page_id.

    Equal scores may differ in their last digits after many sums, so nine digits decide.
    """
    check_top_n(n)
    return scores.orderBy(F.round(F.log("score"), 9).desc(), F.col("page_id").desc()).limit(n).select("score", "page_id")


# ---------------------------------------------------------------- components


def page_components(parsed: DataFrame) -> DataFrame:
    """page_id, component_id (the smallest page that links lead to either way) and the component's pages."""
    ends = F.concat(F.array("src"), F.col("dsts"))
    links = parsed.select("src", F.explode(ends).alias("dst"))  # every source also meets itself
    found = connected_components(links, "src", "dst")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("pages"))
    return found.join(sizes, "component").select(F.col("node").alias("page_id"), F.col("component").alias("component_id"), "pages")


def page_bow_tie(parsed: DataFrame) -> DataFrame:
    """``page_id, group_id, group_pages, place``: each page's group and where it stands to the core.

    A group holds pages that all lead to each other; most pages form one alone. The core
    is the largest group (of equals, the one with the smallest page). Other pages lead to
    it ('in'), are reached from it ('out'), or neither ('apart').

    The search starts at a page with many links both ways, which mostly lies in the core:
    the pages before and after it are its group. Other groups lie wholly before, after or
    beside it, so only links within one of these are searched for them.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    lists = written(parsed.select("src", "dsts"), "link-lists")
    pages = page_roles(lists).select("page_id", "in_degree", "out_degree").checkpoint()
    links = lists.select("src", F.explode("dsts").alias("dst"))
    onward = PlacedLinks(links, pages.select(F.col("page_id").alias("src"), F.col("out_degree").alias("n")))
    turned = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    backward = PlacedLinks(turned, pages.select(F.col("page_id").alias("src"), F.col("in_degree").alias("n")))

    def seen_from(start: DataFrame) -> DataFrame:
        after, before = (
            steps_from(way, start.select(F.col("page_id").alias("node"))).select(F.col("node").alias("page_id"), F.lit(True).alias(name))
            for way, name in ((onward, "after"), (backward, "before"))
        )
        seen = pages.join(after, "page_id", "left").join(before, "page_id", "left")
        return seen.na.fill(False, ["after", "before"]).checkpoint()

    hub = pages.orderBy(F.least("in_degree", "out_degree").desc(), "page_id").limit(1)
    seen = seen_from(hub)
    around = F.col("after") & F.col("before")
    first = seen.where(around).agg(F.min("page_id")).first()[0]
    others = seen.where(~around & (F.col("in_degree") > 0) & (F.col("out_degree") > 0))
    from_side, to_side = (others.select(F.col("page_id").alias(end), F.struct("after", "before").alias(f"{end}_side")) for end in ("src", "dst"))
    within = onward.followed(from_side).where("src != dst").join(to_side, "dst").where("src_side = dst_side").select("src", "dst")
    groups = strong_components(within).withColumnRenamed("node", "page_id")
    group = F.when(around, F.lit(first).cast("bigint")).otherwise(F.coalesce("component", "page_id"))
    grouped = seen.join(groups, "page_id", "left").select("page_id", group.alias("group_id"), "after", "before").checkpoint()
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_pages"))
    largest = sizes.orderBy(F.desc("group_pages"), "group_id").first()
    if largest and largest["group_id"] != first:
        core = grouped.where(F.col("group_id") == largest["group_id"])
        grouped = grouped.select("page_id", "group_id").join(seen_from(core), "page_id")
    place = F.when(around, "core").when(F.col("before"), "in").when(F.col("after"), "out").otherwise("apart")
    result = grouped.join(sizes, "group_id").select("page_id", "group_id", "group_pages", place.alias("place")).checkpoint()
    onward.release()
    backward.release()
    return result


def click_distance(parsed: DataFrame, league: DataFrame) -> DataFrame:
    """``page_id, clicks``: the fewest links that lead from any league page to each page.

    League pages of the graph have 0 clicks; pages that no path reaches have no row.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    lists = written(parsed.select("src", "dsts"), "link-lists")
    pages = page_roles(lists).select("page_id", "out_degree").checkpoint()
    links = lists.select("src", F.explode("dsts").alias("dst"))
    placed = PlacedLinks(links, pages.select(F.col("page_id").alias("src"), F.col("out_degree").alias("n")))
    start = pages.join(league, "page_id", "left_semi").select(F.col("page_id").alias("node"))
    reached = steps_from(placed, start)
    placed.release()
    return reached.select(F.col("node").alias("page_id"), F.col("steps").alias("clicks"))


# ---------------------------------------------------------------- jobs


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_link_lines(read_table(spark, data_dir, "link_lines"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_edges(_parsed(spark, data_dir))


def _league(spark: SparkSession, data_dir: str) -> DataFrame:
    return league_pages(read_table(spark, data_dir, "league_lines"))


def parse_link_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid adjacency lines: line_id, src, dsts."""
    return _parsed(spark, data_dir)


def link_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed adjacency lines: line_id, line."""
    return link_line_rejects(read_table(spark, data_dir, "link_lines"))


def link_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link: line_id, pos, src, dst."""
    return _edges(spark, data_dir)


def orphan_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages heading a line that nothing links to: page_id."""
    return orphan_pages(_parsed(spark, data_dir))


def top_popular_links(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most-linked pages, ties to the greater id: in_degree, page_id."""
    check_top_n(n)
    return top_k(in_degree(_edges(spark, data_dir)), "in_degree", "page_id", n).select("in_degree", "page_id")


def popularity_league_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every linked league page: page_id, rank."""
    return popularity_league(_edges(spark, data_dir), _league(spark, data_dir))


def league_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league's distinct page ids: page_id."""
    return _league(spark, data_dir)


def league_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links into league pages: line_id, pos, src, dst."""
    return league_edges(_edges(spark, data_dir), _league(spark, data_dir))


def page_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound links of every linked page: page_id, in_degree."""
    return in_degree(_edges(spark, data_dir))


def page_inbound_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page seen as source or target: page_id, is_source, has_inbound."""
    return page_inbound_flags(_parsed(spark, data_dir))


def league_in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every league page with its in-degree, zero included: page_id, in_degree."""
    return league_in_degree(_edges(spark, data_dir), _league(spark, data_dir))


def page_out_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source page: page_id, lines, out_degree."""
    return page_out_degree(_parsed(spark, data_dir))


def dangling_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked pages heading no line: page_id, in_degree."""
    return dangling_targets(_parsed(spark, data_dir))


def link_graph_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation summary of the adjacency input."""
    return link_graph_summary(read_table(spark, data_dir, "link_lines"))


def approx_top_popular_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages above 0.1% of links, in-degree over-estimated by at most 0.05% of links."""
    return heavy_hitters(_edges(spark, data_dir).select(F.col("dst").alias("page_id")), "page_id", "est_in_degree")


def distinct_page_estimates(parsed: DataFrame) -> DataFrame:
    """HyperLogLog estimates of distinct page ids and of distinct targets: pages, linked_pages."""
    roles = F.concat(
        F.array(F.struct(F.col("src").alias("id"), F.lit(False).alias("t"))),
        F.transform("dsts", lambda d: F.struct(d.alias("id"), F.lit(True).alias("t"))),
    )
    ids = parsed.select(F.explode(roles).alias("r")).select("r.id", "r.t")
    return ids.agg(
        distinct_estimate("id").alias("pages"),
        distinct_estimate(F.when(F.col("t"), F.col("id"))).alias("linked_pages"),
    )


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct page ids and distinct targets: pages, linked_pages."""
    return distinct_page_estimates(_parsed(spark, data_dir))


def page_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every page, iterated to a 1e-10 fixed point: page_id, score."""
    return page_rank(_parsed(spark, data_dir))


def page_rank_top_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pages with the highest PageRank: score, page_id."""
    check_top_n(n)
    return page_rank_top(page_rank_job(spark, data_dir), n)


def page_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate groups of connected pages: page_id, component_id, pages."""
    return page_components(_parsed(spark, data_dir))


def page_bow_tie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page in the core of the link graph, leading to it, reached from it, or apart."""
    return page_bow_tie(_parsed(spark, data_dir))


def league_related_pages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each league page, the ``n`` pages most often linked by the same sources."""
    check_top_n(n)
    return related_pages(_edges(spark, data_dir), _league(spark, data_dir), n)


def league_click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clicks each page is away from the nearest league page: page_id, clicks."""
    return click_distance(_parsed(spark, data_dir), _league(spark, data_dir))


def write_page_ranks(top: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``score<TAB>page_id`` lines, highest first."""
    order = [F.round(F.log("score"), 9).desc(), F.col("page_id").desc()]
    write_tsv(top, path, ["score", "page_id"], order_by=order, overwrite=overwrite)


def write_orphans(orphans: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write orphan page ids one per line in ascending order."""
    write_tsv(orphans, path, ["page_id"], order_by=[F.col("page_id")], overwrite=overwrite)


def write_top_links(top: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``in_degree<TAB>page_id`` lines, highest first."""
    write_tsv(top, path, ["in_degree", "page_id"], order_by=[F.col("in_degree").desc(), F.col("page_id").desc()], overwrite=overwrite)


def write_league(ranks: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``page_id<TAB>rank`` lines ordered by page id."""
    write_tsv(ranks, path, ["page_id", "rank"], order_by=[F.col("page_id")], overwrite=overwrite)


def write_in_degrees(degrees: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``page_id<TAB>in_degree`` lines ordered by page id."""
    write_tsv(degrees, path, ["page_id", "in_degree"], order_by=[F.col("page_id")], overwrite=overwrite)


def write_rejects(rejects: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the quarantined lines as ``line_id<TAB>line``."""
    write_tsv(rejects, path, ["line_id", "line"], order_by=[F.col("line_id")], overwrite=overwrite)
