"""Streaming jobs: files arriving in a folder keep the published tables equal to a batch run."""

import datetime as dt
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linetally.functions.text import LINE_ENDS
from linetally.plans import links as L
from linetally.plans import titles as T
from linetally.plans import visits as V
from linetally.sources.versioned import VersionedTable, add_counts
from linetally.streaming import jobs as S
from linetally.streaming.changelog import ChangeLog

DELIMITERS = " \t,.;?!-_:[]@(){}*/" + LINE_ENDS


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def drop_file(spark, folder, name, rows_, schema):
    """Write one Parquet file ``<folder>/<name>.parquet``, as an upstream exporter would."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(spark.createDataFrame(rows_, schema).toPandas(), preserve_index=False)
    pq.write_table(table, f"{folder}/{name}.parquet", coerce_timestamps="us")


TITLE_SCHEMA = "line_id bigint, src_file string, text string"
LINK_SCHEMA = "line_id bigint, line string"


def title_source(spark, folder):
    return S.StreamSource(folder, "*.parquet")


def test_word_counts_resume_and_match_batch(spark, scratch_dir):
    inbox, root = f"{scratch_dir}/in", f"{scratch_dir}/state"
    stop = spark.createDataFrame([(1, "the")], "line_no bigint, word string")
    source = S.StreamSource(inbox, "*.parquet")
    drop_file(spark, inbox, "f1", [(1, "a", "the red fox"), (2, "a", "red sea")], TITLE_SCHEMA)
    log = S.run_title_count_stream(spark, source, stop, DELIMITERS, root)
    assert rows(log.current(spark)) == [("fox", 1), ("red", 2), ("sea", 1)]
    # The second file arrives; a new run resumes from the checkpoint and reads only it.
    drop_file(spark, inbox, "f2", [(3, "b", "fox fox the end")], TITLE_SCHEMA)
    log = S.run_title_count_stream(spark, source, stop, DELIMITERS, root)
    whole = spark.read.schema(TITLE_SCHEMA).parquet(inbox)
    assert rows(log.current(spark)) == rows(T.count_words(whole, stop, DELIMITERS))
    assert rows(log.current(spark)) == [("end", 1), ("fox", 3), ("red", 2), ("sea", 1)]


def test_stream_restart_does_not_count_twice(spark, scratch_dir):
    inbox, root = f"{scratch_dir}/in", f"{scratch_dir}/state"
    stop = spark.createDataFrame([(1, "the")], "line_no bigint, word string")
    drop_file(spark, inbox, "f1", [(1, "a", "red fox")], TITLE_SCHEMA)
    S.run_title_count_stream(spark, S.StreamSource(inbox, "*.parquet"), stop, DELIMITERS, root)
    drop_file(spark, inbox, "f2", [(2, "b", "red")], TITLE_SCHEMA)
    S.run_title_count_stream(spark, S.StreamSource(inbox, "*.parquet"), stop, DELIMITERS, root)
    log = S.run_title_count_stream(spark, S.StreamSource(inbox, "*.parquet"), stop, DELIMITERS, root)
    assert rows(log.current(spark)) == [("fox", 1), ("red", 2)]
    top = S.run_top_titles_stream(spark, S.StreamSource(inbox, "*.parquet"), stop, DELIMITERS, f"{scratch_dir}/top", n=1)
    assert rows(top.current(spark).select("word", "count")) == [("red", 2)]


def test_orphans_leave_when_linked(spark, scratch_dir):
    inbox, root = f"{scratch_dir}/in", f"{scratch_dir}/state"
    drop_file(spark, inbox, "f1", [(1, "1: 2"), (2, "3:"), (3, "x y")], LINK_SCHEMA)
    source = S.StreamSource(inbox, "*.parquet")
    log = S.run_orphan_pages_stream(spark, source, root, max_files_per_trigger=None)
    assert rows(log.current(spark)) == [(1,), (3,)]
    drop_file(spark, inbox, "f2", [(4, "2: 3 3")], LINK_SCHEMA)
    log = S.run_orphan_pages_stream(spark, source, root, max_files_per_trigger=None)
    assert rows(log.current(spark)) == [(1,)]
    assert rows(spark.read.parquet(f"{root}/rejects")) == [(3, "x y")]
    degrees = S.run_in_degree_stream(spark, source, f"{scratch_dir}/deg")
    whole = L.in_degree(L.link_edges(L.parse_link_lines(spark.read.parquet(inbox))))
    assert rows(degrees.current(spark)) == rows(whole) == [(2, 1), (3, 2)]


def test_a_backlog_of_files_is_one_batch(spark, scratch_dir):
    for i in range(12):
        drop_file(spark, f"{scratch_dir}/in", f"f{i}", [(i, "a", "common")], TITLE_SCHEMA)
    stop = spark.createDataFrame([("the",)], "word string")
    source = S.StreamSource(f"{scratch_dir}/in", "*.parquet")
    log = S.run_title_count_stream(spark, source, stop, DELIMITERS, f"{scratch_dir}/s")
    assert log.latest_batch(spark) == 0 and rows(log.current(spark)) == [("common", 12)]


def test_change_log_compaction_keeps_the_table(spark, scratch_dir):
    inbox = f"{scratch_dir}/in"
    stop = spark.createDataFrame([(1, "the")], "line_no bigint, word string")
    for i in range(3):
        drop_file(spark, inbox, f"f{i}", [(i, "a", f"w{i} common")], TITLE_SCHEMA)
    source = S.StreamSource(inbox, "*.parquet")
    log = S.run_title_count_stream(spark, source, stop, DELIMITERS, f"{scratch_dir}/s", max_files_per_trigger=1)
    before = rows(log.current(spark))
    assert log.compact(spark) == 2
    assert rows(log.current(spark)) == before == [("common", 3), ("w0", 1), ("w1", 1), ("w2", 1)]


VISIT_SCHEMA = "line_id bigint, batch_file string, ingest_ts timestamp_ntz, line string"


def visit_line(name, time_text, host="HOST", cancel=""):
    # A made-up visit record with 21 fields.
    fields = ["-"] * 21
    fields[0], fields[1], fields[2], fields[6], fields[11], fields[13] = name, "A", "", "Y", time_text, cancel
    fields[19], fields[20] = host, "ONE"
    return ",".join(fields)


def test_daily_visits_drop_late_records(spark, scratch_dir):
    inbox = f"{scratch_dir}/in"
    on_time = dt.datetime(2010, 1, 3)
    late = dt.datetime(2010, 1, 20)
    drop_file(spark, inbox, "w1", [
        (1, "w1", on_time, visit_line("KIM", "1/2/2010 9:00")),
        (2, "w1", on_time, visit_line("LEE", "1/2/2010 10:00")),
        (3, "w1", on_time, visit_line("LEE", "1/2/2010 11:00", cancel="1/1/2010")),
    ], VISIT_SCHEMA)
    drop_file(spark, inbox, "w2", [
        (4, "w2", late, visit_line("ROE", "1/2/2010 9:30")),
        (5, "w2", late, visit_line("ROE", "1/15/2010 9:30")),
    ], VISIT_SCHEMA)
    log = S.run_daily_visits_stream(spark, S.StreamSource(inbox, "*.parquet"), f"{scratch_dir}/s")
    assert rows(S.daily_visits(log, spark)) == [("HOST ONE", dt.date(2010, 1, 2), 2), ("HOST ONE", dt.date(2010, 1, 15), 1)]
    assert rows(S.daily_visits_late(log, spark)) == [("HOST ONE", dt.date(2010, 1, 2), 1)]
    final = {r.day: r.final for r in S.daily_visits_final(log, spark).collect()}
    assert final == {dt.date(2010, 1, 2): True, dt.date(2010, 1, 15): False}


@pytest.mark.parametrize("line", [visit_line("LEE", "3/1/2010 9:00", cancel="3/1/2010"), visit_line("LEE", "TBD"), "cut,short", ""])
def test_any_line_that_arrives_makes_earlier_days_final(spark, scratch_dir, line):
    inbox, source = f"{scratch_dir}/in", S.StreamSource(f"{scratch_dir}/in", "*.parquet")
    drop_file(spark, inbox, "w1", [(1, "w1", dt.datetime(2010, 1, 3), visit_line("KIM", "1/1/2010 9:00"))], VISIT_SCHEMA)
    log = S.run_daily_visits_stream(spark, source, f"{scratch_dir}/s")
    assert [r.final for r in S.daily_visits_final(log, spark).collect()] == [False]
    # The stream goes on from where it stopped and meets one line that counts for no day.
    drop_file(spark, inbox, "w2", [(2, "w2", dt.datetime(2010, 3, 2), line)], VISIT_SCHEMA)
    log = S.run_daily_visits_stream(spark, source, f"{scratch_dir}/s")
    assert rows(S.daily_visits_final(log, spark)) == [("HOST ONE", dt.date(2010, 1, 1), 1, True)]
    assert S.daily_visits_late(log, spark).count() == 0


def test_visit_streams_match_batch(spark, scratch_dir):
    inbox = f"{scratch_dir}/in"
    t = dt.datetime(2010, 2, 1)
    batch1 = [(1, "w1", t, visit_line("KIM", "1/2/2010 9:00")), (2, "w1", t, visit_line("KIM", "1/3/2010 9:00", cancel="x"))]
    batch2 = [(3, "w2", t, visit_line("KIM", "1/1/2010 8:00")), (4, "w2", t, visit_line("LEE", "TBD"))]
    drop_file(spark, inbox, "w1", batch1, VISIT_SCHEMA)
    drop_file(spark, inbox, "w2", batch2, VISIT_SCHEMA)
    source = S.StreamSource(inbox, "*.parquet")
    stats = S.run_visitor_statistics_stream(spark, source, f"{scratch_dir}/a").current(spark)
    whole = spark.read.parquet(inbox)
    labelled = V.with_times(V.with_labels(V.complete_visits(V.parse_visit_lines(whole))))
    assert rows(stats) == rows(V.visitor_stats_with_undated(labelled))
    pairs = S.run_visit_pair_counts_stream(spark, source, f"{scratch_dir}/b").current(spark)
    assert rows(pairs) == rows(V.pair_counts(labelled))


def test_versioned_merge_skips_merged_files(spark, scratch_dir):
    stop = spark.createDataFrame([(1, "the")], "line_no bigint, word string")
    old = spark.createDataFrame([(1, "a", "red fox")], TITLE_SCHEMA)
    new = spark.createDataFrame([(2, "b", "red sea"), (3, "b", "red")], TITLE_SCHEMA)
    table = VersionedTable(spark, f"{scratch_dir}/table", ["word"])
    table.create(T.count_words(old, stop, DELIMITERS), ["a"])
    merge = lambda: table.merge(new, "src_file", lambda b: T.count_words(b, stop, DELIMITERS), add_counts(["word"]))
    assert merge() == ["b"]
    assert merge() == []
    assert table.version() == 1
    assert rows(table.current()) == [("fox", 1), ("red", 3), ("sea", 1)]
    assert rows(table.current()) == rows(T.count_words(old.unionByName(new), stop, DELIMITERS))


def test_change_log_snapshots_itself_and_replays_idempotently(spark, scratch_dir):
    log = ChangeLog(f"{scratch_dir}/log", ["k"], ["v"], compact_every=2)
    batches = [
        [("a", 1, False), ("b", 1, False)],
        [("a", 2, False)],
        [("b", None, True), ("c", 5, False)],
    ]
    for i, rows_ in enumerate(batches):
        log.write(spark.createDataFrame(rows_, "k string, v bigint, _deleted boolean"), i)
    # Batch 1 was replayed after a failure: the same rows again.
    log.write(spark.createDataFrame(batches[1], "k string, v bigint, _deleted boolean"), 1)
    assert os.path.isdir(f"{scratch_dir}/log/snapshots/upto=1")
    assert rows(log.current(spark)) == [("a", 2), ("c", 5)]
    assert rows(log.current(spark, before=2)) == [("a", 2), ("b", 1)]


def test_league_ranks_move_when_others_overtake(spark, scratch_dir):
    inbox, root = f"{scratch_dir}/in", f"{scratch_dir}/state"
    league = spark.createDataFrame([(1,), (2,), (3,), (9,)], "page_id long")
    source = S.StreamSource(inbox)
    drop_file(spark, inbox, "f1", [(1, "7: 1 1 2 8"), (2, "bad: x")], LINK_SCHEMA)
    log = S.run_league_rank_stream(spark, source, league, root)
    assert rows(log.current(spark)) == [(1, 1), (2, 0)]
    # Only pages 2 and 3 gain links, yet page 1 falls from the top; the first file isn't counted again.
    drop_file(spark, inbox, "f2", [(3, "8: 2 2 3 3 3 3")], LINK_SCHEMA)
    log = S.run_league_rank_stream(spark, source, league, root)
    assert rows(log.current(spark)) == [(1, 0), (2, 1), (3, 2)]
    # A batch without league links leaves the ranks alone.
    drop_file(spark, inbox, "f3", [(4, "8: 100")], LINK_SCHEMA)
    assert rows(S.run_league_rank_stream(spark, source, league, root).current(spark)) == [(1, 0), (2, 1), (3, 2)]
    assert rows(spark.read.parquet(f"{root}/rejects")) == [(2, "bad: x")]


def test_sampled_statistics_beside_those_of_all_records(spark, data_root):
    folder = f"{data_root}/sf0.001"
    whole = {r.visitor: tuple(r)[1:] for r in V.visitor_statistics_all(spark, folder).collect()}
    found = {p: S.visitor_statistics_sampled_stream(spark, folder, p).collect() for p in (0, 30, 100)}
    for rows_ in found.values():
        assert {r.visitor: (r.first_visit, r.last_visit, r.visits) for r in rows_} == whole
    assert {tuple(r)[4:] for r in found[0]} == {(None, None, 0)}
    assert all(tuple(r)[1:4] == tuple(r)[4:] for r in found[100])
    # Draw the sample again, row by row.
    drawn = {}
    for r in V.visit_labels(spark, folder).collect():
        if int(hashlib.md5(f"42:{r.line_id}".encode()).hexdigest()[:8], 16) * 100 < 30 * 2**32:
            drawn[r.visitor] = drawn.get(r.visitor, 0) + 1
    assert {r.visitor: r.sampled_visits for r in found[30]} == {v: drawn.get(v, 0) for v in whole}


def test_sampled_statistics_reject_bad_percentages(spark):
    with pytest.raises(ValueError, match="percentage"):
        S.visitor_statistics_sampled_stream(spark, "no such folder", 101)
