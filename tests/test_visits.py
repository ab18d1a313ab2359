"""Visit log: parsing, completeness, exact sampling, labels, lenient times and reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linetally.functions.times import lenient_visit_times
from linetally.operators.relational import top_k
from linetally.operators.sampling import exact_sample
from linetally.plans import visits as V

# Made-up visit records: (surname, given, middle, required, time, cancel, host surname, host given).
EXAMPLE = [
    ("DE LEON", "ANA", "M", "Y", "10/5/2009 9:15", "", "HOST", "ONE"),
    ("DELEON", "ANA", "M", "Y", "10/5/2009 14:05", "", "HOST", "ONE"),
    ("DELEON", "ANA", "M", "Y", "10/9/2009 8:00", "X", "HOST", "TWO"),
    ("DELEON", "ANA", "M", "Y", "TBD", "", "HOST", "ONE"),
    ("KIM", "JO", "", "Y", "10/5/2009 14:30", "", "HOST", "TWO"),
    ("ROE", "SAM", "", "Y", "10/7/2009 10:00", "X", "HOST", "TWO"),
    ("KIM", "JO", "", "", "10/8/2009 10:00", "", "HOST", "TWO"),
    ("KIM", "JO", "", "Y", "", "", "HOST", "TWO"),
]
POSITIONS = (0, 1, 2, 6, 11, 13, 19, 20)


def record_line(values):
    fields = ["-"] * 21
    for pos, v in zip(POSITIONS, values):
        fields[pos] = v
    return ",".join(fields)


def visit_lines(spark, lines):
    rows = [(i + 1, "week1.csv", dt.datetime(2009, 10, 10), t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, batch_file string, ingest_ts timestamp_ntz, line string")


@pytest.fixture()
def parsed(spark):
    return V.parse_visit_lines(visit_lines(spark, [record_line(r) for r in EXAMPLE]))


def test_complete_records_need_mark_and_time(parsed):
    assert sorted(r.line_id for r in V.complete_visits(parsed).collect()) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("percentage, size", [(0, 0), (10, 0), (50, 3), (90, 5), (100, 6)])
def test_sample_size_is_exact(parsed, percentage, size):
    assert V.sample_records(parsed, percentage).count() == size


@pytest.mark.parametrize("bad", [-1, 101, 12.5, True])
def test_percentage_outside_range_is_an_error(parsed, bad):
    with pytest.raises(ValueError):
        V.sample_records(parsed, bad)


def test_sample_is_smallest_hashes_and_nested(spark):
    ids = spark.range(1, 5001).select(F.col("id").alias("line_id"))
    ranked = sorted(
        (r.h, r.line_id)
        for r in ids.select("line_id", F.md5(F.concat(F.lit("7:"), F.col("line_id").cast("string"))).alias("h")).collect()
    )
    previous = set()
    for p in (3, 10, 50, 97):
        got = {r.line_id for r in exact_sample(ids.repartition(5), p, seed=7).collect()}
        assert got == {i for _, i in ranked[: 5000 * p // 100]}
        assert previous <= got
        previous = got


def test_sample_refines_a_crowded_boundary_range(spark, monkeypatch):
    from linetally.operators import sampling

    monkeypatch.setattr(sampling, "EXACT_RANGE_ROWS", 3)
    ids = spark.range(1, 3001).select(F.col("id").alias("line_id"))
    expected = sorted(
        (r.h, r.line_id)
        for r in ids.select("line_id", F.md5(F.concat(F.lit("42:"), F.col("line_id").cast("string"))).alias("h")).collect()
    )
    got = {r.line_id for r in sampling.exact_sample(ids, 41, seed=42).collect()}
    assert got == {i for _, i in expected[: 3000 * 41 // 100]}


def test_sampled_records_are_stripped_and_keep_trailing_empty_fields(spark):
    lines = ["A B,C,,,,,Y,,,,,1/2/2010 1:00,,,", "short,row"]
    sample = V.percentage_sample(V.parse_visit_lines(visit_lines(spark, lines)), 100)
    assert [tuple(r) for r in sample.collect()] == [(1, "AB,C,,,,,Y,,,,,1/2/20101:00,,,")]


def test_pairs_merge_after_space_removal(parsed):
    labelled = V.with_labels(V.sample_records(parsed, 100))
    top = top_k(V.pair_counts(labelled), "count", "pair", 10)
    assert [tuple(r) for r in top.collect()] == [
        ("DELEON ANA M <------- HOST ONE", 3),
        ("ROE SAM  <------- HOST TWO", 1),
        ("KIM JO  <------- HOST TWO", 1),
        ("DELEON ANA M <------- HOST TWO", 1),
    ]


@pytest.mark.parametrize(
    "column, clock, expected",
    [
        ("visit_ts_hm", "hour_minute", [
            "DELEON ANA M\t10/05/2009 09:15\t10/05/2009 14:05\t4",
            "KIM JO \t10/05/2009 14:30\t10/05/2009 14:30\t1",
        ]),
        ("visit_ts_mh", "minute_hour", [
            "DELEON ANA M\t10/05/2009 14:05\t10/05/2009 09:15\t4",
            "KIM JO \t10/06/2009 14:06\t10/06/2009 14:06\t1",
        ]),
    ],
)
def test_visitor_report_under_both_clocks(parsed, column, clock, expected):
    stats = V.visitor_stats(V.with_times(V.with_labels(V.sample_records(parsed, 100))), column)
    assert sorted(r.line for r in V.report_lines(stats, clock).collect()) == expected


@pytest.fixture()
def new_york(spark):
    """A session zone in which 2009-03-08 02:30 never happened."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_do_not_depend_on_the_session_zone(spark, new_york):
    stats = spark.sql("select 'A' visitor, timestamp_ntz'2009-03-08 02:30:00' first_visit, timestamp_ntz'2009-03-08 02:45:00' last_visit, 2L visits")
    assert V.report_lines(stats).first().line == "A\t03/08/2009 02:30\t03/08/2009 02:45\t2"
    line = record_line(["KIM", "JO", "", "Y", "3/8/2009 2:30", "", "HOST", "ONE"])
    arrived = spark.sql("select 1L line_id, 'b' batch_file, timestamp_ntz'2009-04-17 02:45:00' ingest_ts").withColumn("line", F.lit(line))
    assert [r.days_late for r in V.late_visit_lines(arrived).collect()] == [40]


def test_hosts_by_records_and_cancellations(spark, scratch_dir):
    visit_lines(spark, [record_line(r) for r in EXAMPLE]).write.parquet(f"{scratch_dir}/visit_lines.parquet")
    assert [tuple(r) for r in V.top_visitees(spark, scratch_dir).collect()] == [("HOST TWO", 3), ("HOST ONE", 3)]
    assert sorted(tuple(r) for r in V.host_cancellations(spark, scratch_dir).collect()) == [("HOST ONE", 3, 0), ("HOST TWO", 3, 2)]


def test_cohorts_follow_the_first_visit(spark):
    visits = [("a", "2009-01-31"), ("a", "2009-02-01"), ("a", "2009-02-09"), ("b", "2009-01-02"), ("b", "2010-01-01"), ("c", "2009-02-03"), ("d", None)]
    rows = spark.createDataFrame([(*v, False) for v in visits] + [("c", "2008-01-01", True)], "visitor string, day string, cancelled boolean")
    got = V.visitor_cohorts(rows.withColumn("visit_ts_hm", F.col("day").cast("timestamp_ntz")))
    assert sorted((str(r.cohort_month), *r[1:]) for r in got.collect()) == [
        ("2009-01-01", 0, 2, 2), ("2009-01-01", 1, 1, 2), ("2009-01-01", 12, 1, 2), ("2009-02-01", 0, 1, 1)
    ]


@pytest.mark.parametrize(
    "raw, hm, mh",
    [
        ("10/5/200914:30", dt.datetime(2009, 10, 5, 14, 30), dt.datetime(2009, 10, 6, 6, 14)),
        ("10/5/2009 9:05", dt.datetime(2009, 10, 5, 9, 5), dt.datetime(2009, 10, 5, 5, 9)),
        ("13/32/2009 0:00", dt.datetime(2010, 2, 1), dt.datetime(2010, 2, 1)),
        ("10/5/20092:30:00PM", dt.datetime(2009, 10, 5, 2, 30), dt.datetime(2009, 10, 6, 6, 2)),
        ("10/5/2009", None, None),
        ("10/5/0914:30", None, None),
        ("TBD", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_lenient_times(spark, raw, hm, mh):
    df = spark.createDataFrame([(raw,)], "t string")
    a, b = lenient_visit_times(F.col("t"))
    got = df.select(a.alias("a"), b.alias("b")).collect()[0]
    assert (got.a, got.b) == (hm, mh)


def test_write_report_refuses_an_existing_folder(spark, parsed, scratch_dir):
    stats = V.visitor_stats(V.with_times(V.with_labels(V.sample_records(parsed, 100))))
    path = f"{scratch_dir}/report"
    V.write_report(stats, path)
    with pytest.raises(Exception):
        V.write_report(stats, path)
    V.write_report(stats, path, overwrite=True)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert sorted(lines) == ["DELEON ANA M\t10/05/2009 09:15\t10/05/2009 14:05\t4", "KIM JO \t10/05/2009 14:30\t10/05/2009 14:30\t1"]


def test_quality_duplicates_variants_and_lateness(spark):
    rec = record_line(EXAMPLE[0])
    lines = [
        "SURNAME,GIVEN", rec, rec, None, "A,B", record_line(EXAMPLE[1]), record_line(EXAMPLE[3]),
    ]
    df = visit_lines(spark, lines)
    quality = V.visit_line_quality(df).collect()[0].asDict()
    assert quality == {
        "batch_file": "week1.csv", "lines": 7, "null_lines": 1, "short_lines": 3,
        "incomplete_lines": 3, "undated_lines": 1, "repeat_lines": 1,
    }
    dup = V.duplicate_visit_lines(df).collect()
    assert [(r.line, r.copies, r.first_line_id) for r in dup] == [(rec, 2, 2)]
    variants = V.visit_name_variants(V.parse_visit_lines(df)).collect()
    assert [tuple(r) for r in variants] == [("DELEON ANA M", 2, 4)]
    late = V.late_visit_lines(df, lateness_days=4).orderBy("line_id").collect()
    assert [(r.line_id, r.days_late) for r in late] == [(2, 4), (3, 4), (6, 4)]
    assert V.late_visit_lines(df, lateness_days=5).count() == 0


def test_visitor_statistics_merge_equals_one_pass(spark, parsed):
    labelled = V.with_times(V.with_labels(V.complete_visits(parsed)))
    first, second = labelled.where("line_id <= 3"), labelled.where("line_id > 3")
    merged = V.combine_visitor_stats(V.visitor_stats_with_undated(first), V.visitor_stats_with_undated(second))
    whole = V.visitor_stats_with_undated(labelled)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in whole.collect())


def test_daily_visits_count_visits_and_distinct_visitors(parsed):
    daily = V.daily_visits_by_host(V.with_times(V.with_labels(V.complete_visits(parsed))))
    assert sorted(tuple(r) for r in daily.collect()) == [
        ("HOST ONE", dt.date(2009, 10, 5), 2, 1),
        ("HOST TWO", dt.date(2009, 10, 5), 1, 1),
    ]
