"""Streaming jobs: running word counts, top words, in-degrees, orphans and visit aggregates.

Every ``run_*`` function starts a Structured Streaming query over a folder (or file)
of Parquet input, keeps its aggregate in the checkpointed state store under
``root/checkpoint``, and publishes the changed rows of every micro-batch into a
``ChangeLog`` under ``root``. Calling it again with the same ``root`` resumes
where the previous run stopped. ``trigger_once`` processes what has arrived and
stops (``availableNow``); pass False to keep the query running.

The ``(spark, data_dir)`` functions run a stream over one input table from start
to finish in a fresh folder of the shared checkpoint folder, and return the
published table.

State grows with the number of keys (words, pages, visitors, pairs, host-days), not
with the input. For key counts beyond executor memory, run the session with the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from linetally.operators.relational import check_top_n, count_smaller
from linetally.operators.sampling import check_percentage, in_fixed_share
from linetally.plans import links as L
from linetally.plans import titles as T
from linetally.plans import visits as V
from linetally.session import new_work_dir
from linetally.sources.tables import TABLE_SCHEMAS, read_table
from linetally.streaming.changelog import DELETED, ChangeLog


def _read_stream(
    spark: SparkSession, source: "StreamSource", table: str, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("pathGlobFilter", source.file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source.folder)


class StreamSource:
    """A folder that Parquet files of one input table arrive in, and the file names to pick up."""

    def __init__(self, folder: str, file_glob: str = "*.parquet"):
        self.folder = folder
        self.file_glob = file_glob

    @classmethod
    def table(cls, data_dir: str, name: str) -> "StreamSource":
        """The single file ``<name>.parquet`` of a data folder, read as a stream."""
        return cls(data_dir, f"{name}.parquet")


def _start(
    df: DataFrame,
    root: str,
    name: str,
    publish,
    output_mode: str = "update",
    trigger_once: bool = True,
) -> StreamingQuery:
    def publish_once(changed: DataFrame, batch_id: int) -> None:
        # Publishing reads the changed rows several times; the batch itself runs once.
        changed = changed.persist()
        try:
            publish(changed, batch_id)
        finally:
            changed.unpersist()

    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{root}/checkpoint/{name}")
        .foreachBatch(publish_once)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _await(queries: list[StreamingQuery], trigger_once: bool) -> None:
    if trigger_once:
        for q in queries:
            q.awaitTermination()


# ---------------------------------------------------------------- titles

WORD_COUNT_LOG = ("word_counts", ["word"], ["count"])
TOP_WORDS_DIR = "top_words"
WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])
TOP_WORDS_SCHEMA = StructType([StructField("rank", LongType()), *WORD_COUNT_SCHEMA.fields])


def word_count_log(root: str) -> ChangeLog:
    name, keys, values = WORD_COUNT_LOG
    return ChangeLog(f"{root}/{name}", keys, values)


def run_title_count_stream(
    spark: SparkSession,
    source: StreamSource,
    stop_words: DataFrame,
    delimiters: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Keep word counts current while title files arrive in ``source``."""
    lines = _read_stream(spark, source, "title_lines", max_files_per_trigger)
    counts = T.count_words(lines, stop_words, delimiters)
    log = word_count_log(root)
    q = _start(counts, root, "word_counts", lambda df, bid: log.write(df, bid), trigger_once=trigger_once)
    _await([q], trigger_once)
    return log


def run_top_titles_stream(
    spark: SparkSession,
    source: StreamSource,
    stop_words: DataFrame,
    delimiters: str,
    root: str,
    n: int = 10,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Keep word counts current and republish the full top ``n`` after every batch.

    Counts only grow, so a word outside the previous top ``n`` that did not change
    in this batch cannot enter it. The new top ``n`` is therefore the top ``n`` of the
    previous one merged with this batch's changed counts: work per batch is bounded
    by the batch, not by the vocabulary.
    """
    check_top_n(n)
    lines = _read_stream(spark, source, "title_lines", max_files_per_trigger)
    counts = T.count_words(lines, stop_words, delimiters)
    log = word_count_log(root)
    top = ChangeLog(f"{root}/{TOP_WORDS_DIR}", ["rank"], ["word", "count"])

    def publish(changed: DataFrame, batch_id: int) -> None:
        log.write(changed, batch_id)
        # The list published before this batch (a replayed batch sees the same one).
        previous = top.current(spark, schema=TOP_WORDS_SCHEMA, before=batch_id).select("word", "count")
        merged = (
            previous.unionByName(changed.select("word", "count"))
            .groupBy("word")
            .agg(F.max("count").alias("count"))
        )
        best = merged.orderBy(F.col("count").desc(), F.col("word").desc()).limit(n)
        ranked = best.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").desc())).cast("bigint")
        )
        # Ranks beyond the current list length are deleted, so a shrinking list republishes whole.
        stale = spark.range(1, n + 1).select(F.col("id").alias("rank")).join(ranked.select("rank"), "rank", "left_anti")
        out = ranked.select("rank", "word", "count", F.lit(False).alias(DELETED)).unionByName(
            stale.select("rank", F.lit(None).cast("string").alias("word"), F.lit(None).cast("bigint").alias("count"), F.lit(True).alias(DELETED))
        )
        top.write(out, batch_id)

    q = _start(counts, root, "top_words", publish, trigger_once=trigger_once)
    _await([q], trigger_once)
    return top


# ---------------------------------------------------------------- links

REJECT_SCHEMA = StructType([StructField("line_id", LongType()), StructField("line", StringType())])


def run_in_degree_stream(
    spark: SparkSession,
    source: StreamSource,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Keep page in-degrees current; malformed lines are appended to ``root/rejects``."""
    lines = _read_stream(spark, source, "link_lines", max_files_per_trigger)
    degrees = L.in_degree(L.link_edges(L.parse_link_lines(lines)))
    log = ChangeLog(f"{root}/in_degree", ["page_id"], ["in_degree"])
    q1 = _start(degrees, root, "in_degree", lambda df, bid: log.write(df, bid), trigger_once=trigger_once)
    q2 = _start_rejects(L.link_line_rejects(lines), root, trigger_once)
    _await([q1, q2], trigger_once)
    return log


def _start_rejects(rejects: DataFrame, root: str, trigger_once: bool) -> StreamingQuery:
    writer = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/rejects")
        .option("checkpointLocation", f"{root}/checkpoint/rejects")
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_orphan_pages_stream(
    spark: SparkSession,
    source: StreamSource,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Keep the orphan set current: a page enters when it heads a line, leaves once linked."""
    lines = _read_stream(spark, source, "link_lines", max_files_per_trigger)
    roles = L.page_roles(L.parse_link_lines(lines)).select("page_id", "is_source", "in_degree")
    log = ChangeLog(f"{root}/orphans", ["page_id"], [])

    def publish(changed: DataFrame, batch_id: int) -> None:
        out = changed.select(
            "page_id", (~(F.col("is_source") & (F.col("in_degree") == 0))).alias(DELETED)
        )
        log.write(out, batch_id)

    q1 = _start(roles, root, "orphans", publish, trigger_once=trigger_once)
    q2 = _start_rejects(L.link_line_rejects(lines), root, trigger_once)
    _await([q1, q2], trigger_once)
    return log


LEAGUE_RANK_SCHEMA = StructType([StructField("page_id", LongType()), StructField("rank", LongType())])


def run_league_rank_stream(
    spark: SparkSession,
    source: StreamSource,
    league: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Keep the ranks of linked league pages current while adjacency lines arrive.

    A page's rank also changes when others overtake it, so every batch ranks the whole
    league anew from its stored in-degrees, at most one row a league page, and publishes
    the ranks that moved. Malformed lines are appended to ``root/rejects``.
    """
    lines = _read_stream(spark, source, "link_lines", max_files_per_trigger)
    linked = L.in_degree(L.league_edges(L.link_edges(L.parse_link_lines(lines)), league))
    degrees = ChangeLog(f"{root}/league_in_degree", ["page_id"], ["in_degree"])
    ranks = ChangeLog(f"{root}/league_ranks", ["page_id"], ["rank"])

    def publish(changed: DataFrame, batch_id: int) -> None:
        degrees.write(changed, batch_id)
        ranked = count_smaller(degrees.current(spark, before=batch_id + 1), "page_id", "in_degree", few_scores=True)
        # The ranks published before this batch (a replayed batch sees the same ones).
        published = ranks.current(spark, LEAGUE_RANK_SCHEMA, before=batch_id)
        ranks.write(ranked.join(published, ["page_id", "rank"], "left_anti"), batch_id)

    q1 = _start(linked, root, "league_ranks", publish, trigger_once=trigger_once)
    q2 = _start_rejects(L.link_line_rejects(lines), root, trigger_once)
    _await([q1, q2], trigger_once)
    return ranks


# ---------------------------------------------------------------- visits

VISITOR_STATS_SCHEMA = StructType(
    [
        StructField("visitor", StringType()),
        StructField("first_visit", TimestampNTZType()),
        StructField("last_visit", TimestampNTZType()),
        StructField("visits", LongType()),
    ]
)


def _visit_records(spark: SparkSession, source: StreamSource, max_files_per_trigger: int | None) -> DataFrame:
    """Complete visit records with labels, both clock readings and their arrival time."""
    lines = _read_stream(spark, source, "visit_lines", max_files_per_trigger)
    return V.with_times(V.with_labels(V.complete_visits(V.parse_visit_lines(lines, "ingest_ts"))))


def run_visitor_statistics_stream(
    spark: SparkSession,
    source: StreamSource,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Keep first visit, last visit and record count per visitor current (no sampling)."""
    records = _visit_records(spark, source, max_files_per_trigger)
    t = F.when(~F.col("cancelled"), F.col("visit_ts_hm"))
    stats = records.groupBy("visitor").agg(
        F.min(t).alias("first_visit"), F.max(t).alias("last_visit"), F.count(F.lit(1)).alias("visits")
    )
    log = ChangeLog(f"{root}/visitor_stats", ["visitor"], ["first_visit", "last_visit", "visits"])
    q = _start(stats, root, "visitor_stats", lambda df, bid: log.write(df, bid), trigger_once=trigger_once)
    _await([q], trigger_once)
    return log


SAMPLED_STATS = ["first_visit", "last_visit", "visits", "sampled_first", "sampled_last", "sampled_visits"]
SAMPLED_STATS_SCHEMA = StructType(
    [
        *VISITOR_STATS_SCHEMA.fields,
        StructField("sampled_first", TimestampNTZType()),
        StructField("sampled_last", TimestampNTZType()),
        StructField("sampled_visits", LongType()),
    ]
)


def run_sampled_statistics_stream(
    spark: SparkSession,
    source: StreamSource,
    root: str,
    percentage: int = 90,
    seed: int = 42,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Keep each visitor's statistics current, over all records and over a repeatable sample of them.

    A root keeps the percentage and seed that it was started with: records counted
    earlier are not drawn again.
    """
    check_percentage(percentage)
    records = _visit_records(spark, source, max_files_per_trigger)
    t = F.when(~F.col("cancelled"), F.col("visit_ts_hm"))
    sampled = F.col("sampled")
    stats = records.withColumn("sampled", in_fixed_share(percentage, seed)).groupBy("visitor").agg(
        F.min(t).alias("first_visit"),
        F.max(t).alias("last_visit"),
        F.count(F.lit(1)).alias("visits"),
        F.min(F.when(sampled, t)).alias("sampled_first"),
        F.max(F.when(sampled, t)).alias("sampled_last"),
        F.count_if(sampled).alias("sampled_visits"),
    )
    log = ChangeLog(f"{root}/sampled_stats", ["visitor"], SAMPLED_STATS)
    q = _start(stats, root, "sampled_stats", lambda df, bid: log.write(df, bid), trigger_once=trigger_once)
    _await([q], trigger_once)
    return log


def run_visit_pair_counts_stream(
    spark: SparkSession,
    source: StreamSource,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Keep visitor/visitee pair counts current."""
    records = _visit_records(spark, source, max_files_per_trigger)
    counts = V.pair_counts(records)
    log = ChangeLog(f"{root}/pair_counts", ["pair"], ["count"])
    q = _start(counts, root, "pair_counts", lambda df, bid: log.write(df, bid), trigger_once=trigger_once)
    _await([q], trigger_once)
    return log


LATE_AFTER_DAYS = 7


def run_daily_visits_stream(
    spark: SparkSession,
    source: StreamSource,
    root: str,
    late_after_days: int = LATE_AFTER_DAYS,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> ChangeLog:
    """Daily non-cancelled visits per host from a live feed, dropping records that arrive too late.

    A record is late when it arrives more than ``late_after_days`` after the end of
    its visit day; the rule depends only on the record, so the result does not
    depend on arrival order. Late records are counted per (host, day) too.

    Every group carries the latest arrival that it has seen. Lines that count for no day
    (cancelled, undated, incomplete or blank) share one group without a host, so the latest
    arrival of all lines tells which days are final (see ``daily_visits_final``).
    """
    lines = _read_stream(spark, source, "visit_lines", max_files_per_trigger)
    records = V.with_times(V.with_labels(V.parse_visit_lines(lines, "ingest_ts")))
    day = F.to_date("visit_ts_hm")
    deadline = F.to_timestamp_ntz(F.date_add(day, late_after_days + 1))
    counts = V.is_complete() & ~F.col("cancelled") & F.col("visit_ts_hm").isNotNull()
    keys = {"visitee": F.col("visitee"), "day": day, "late": F.col("ingest_ts") > deadline}
    grouped = (
        records.select(*[F.when(counts, value).alias(key) for key, value in keys.items()], "ingest_ts")
        .groupBy("visitee", "day", "late")
        .agg(F.count(F.lit(1)).alias("visits"), F.max("ingest_ts").alias("last_arrival"))
    )
    log = ChangeLog(f"{root}/daily_visits", ["visitee", "day", "late"], ["visits", "last_arrival"])
    q = _start(grouped, root, "daily_visits", lambda df, bid: log.write(df, bid), trigger_once=trigger_once)
    _await([q], trigger_once)
    return log


def daily_visits(log: ChangeLog, spark: SparkSession) -> DataFrame:
    """visitee, day, visits from the published table (late records excluded)."""
    return log.current(spark).where(~F.col("late")).select("visitee", "day", "visits")


def daily_visits_late(log: ChangeLog, spark: SparkSession) -> DataFrame:
    """visitee, day, late_visits: records dropped for arriving too late."""
    return log.current(spark).where(F.col("late")).select("visitee", "day", F.col("visits").alias("late_visits"))


def daily_visits_final(log: ChangeLog, spark: SparkSession, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """visitee, day, visits, final: a day is final once any line has arrived after its deadline."""
    current = log.current(spark)
    # As text, the time passes through the driver without meeting a time zone.
    seen = current.agg(F.max("last_arrival").cast("string")).first()[0]
    counted = current.where(~F.col("late")).select("visitee", "day", "visits")
    deadline = F.to_timestamp_ntz(F.date_add(F.col("day"), late_after_days + 1))
    final = F.lit(False) if seen is None else F.lit(seen).cast("timestamp_ntz") > deadline
    return counted.select("visitee", "day", "visits", final.alias("final"))


# ---------------------------------------------------------------- whole-table runs


def title_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts maintained by a stream over the title lines: word, count."""
    root = new_work_dir(spark, "title-count-stream")
    stop = read_table(spark, data_dir, "stop_word_lines")
    delims = T.load_delimiters(read_table(spark, data_dir, "delimiter_files"))
    log = run_title_count_stream(spark, StreamSource.table(data_dir, "title_lines"), stop, delims, root)
    return log.current(spark, WORD_COUNT_SCHEMA)


def top_titles_stream(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` words as republished by the stream after its last batch: word, count."""
    root = new_work_dir(spark, "top-titles-stream")
    stop = read_table(spark, data_dir, "stop_word_lines")
    delims = T.load_delimiters(read_table(spark, data_dir, "delimiter_files"))
    top = run_top_titles_stream(spark, StreamSource.table(data_dir, "title_lines"), stop, delims, root, n)
    return top.current(spark, TOP_WORDS_SCHEMA).select("word", "count")


def in_degree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degrees maintained by a stream over the adjacency lines: page_id, in_degree."""
    root = new_work_dir(spark, "in-degree-stream")
    log = run_in_degree_stream(spark, StreamSource.table(data_dir, "link_lines"), root)
    schema = StructType([StructField("page_id", LongType()), StructField("in_degree", LongType())])
    return log.current(spark, schema)


def orphan_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orphan set maintained by a stream over the adjacency lines: page_id."""
    root = new_work_dir(spark, "orphan-pages-stream")
    log = run_orphan_pages_stream(spark, StreamSource.table(data_dir, "link_lines"), root)
    return log.current(spark, StructType([StructField("page_id", LongType())]))


def league_rank_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """League ranks maintained by a stream over the adjacency lines: page_id, rank."""
    root = new_work_dir(spark, "league-rank-stream")
    league = L.league_pages(read_table(spark, data_dir, "league_lines"))
    log = run_league_rank_stream(spark, StreamSource.table(data_dir, "link_lines"), league, root)
    return log.current(spark, LEAGUE_RANK_SCHEMA)


def visitor_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor statistics maintained by a stream over the visit lines."""
    root = new_work_dir(spark, "visitor-statistics-stream")
    log = run_visitor_statistics_stream(spark, StreamSource.table(data_dir, "visit_lines"), root)
    return log.current(spark, VISITOR_STATS_SCHEMA).where(F.col("first_visit").isNotNull())


def visitor_statistics_sampled_stream(
    spark: SparkSession, data_dir: str, percentage: int = 90, seed: int = 42
) -> DataFrame:
    """Visitor statistics from a stream over the visit lines, with those of a repeatable sample beside them."""
    check_percentage(percentage)
    root = new_work_dir(spark, "sampled-statistics-stream")
    log = run_sampled_statistics_stream(spark, StreamSource.table(data_dir, "visit_lines"), root, percentage, seed)
    return log.current(spark, SAMPLED_STATS_SCHEMA).where(F.col("first_visit").isNotNull())


def visit_pair_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts maintained by a stream over the visit lines: pair, count."""
    root = new_work_dir(spark, "visit-pair-counts-stream")
    log = run_visit_pair_counts_stream(spark, StreamSource.table(data_dir, "visit_lines"), root)
    return log.current(spark, StructType([StructField("pair", StringType()), StructField("count", LongType())]))


def daily_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits per host from a stream over the visit lines, late records dropped."""
    root = new_work_dir(spark, "daily-visits-stream")
    log = run_daily_visits_stream(spark, StreamSource.table(data_dir, "visit_lines"), root)
    schema = StructType(
        [
            StructField("visitee", StringType()),
            StructField("day", DateType()),
            StructField("late", BooleanType()),
            StructField("visits", LongType()),
            StructField("last_arrival", TimestampNTZType()),
        ]
    )
    if log.latest_batch(spark) is None:
        return spark.createDataFrame([], schema).select("visitee", "day", "visits")
    return daily_visits(log, spark)
