"""Visit-log jobs over raw comma-separated lines.

A line is split at every comma (quotes mean nothing, a header is ordinary data),
keeping empty fields; a missing field reads as ''. A record is complete when its
required mark (field 6) and visit time (field 11) are both non-empty before any
stripping. The analyses work on fields with every space deleted, so ``DE LEON`` and
``DELEON`` are one visitor and a spaces-only cancellation field is no cancellation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.times import HOUR_MINUTE, MINUTE_HOUR, lenient_visit_times
from linetally.operators.relational import check_top_n, computed_once, repeats_per_group, top_k
from linetally.operators.sampling import bernoulli_sample, check_percentage, exact_sample
from linetally.operators.sketches import distinct_estimate, heavy_hitters
from linetally.sources.tables import read_table
from linetally.sources.textio import tsv_line, write_lines, write_tsv

# Zero-based field positions and the names the jobs give them.
NAMED_FIELDS = {
    "last_name": 0,
    "first_name": 1,
    "middle_name": 2,
    "required_mark": 6,
    "visit_time": 11,
    "cancel_mark": 13,
    "visitee_last": 19,
    "visitee_first": 20,
}
FULL_RECORD_FIELDS = 21
PAIR_ARROW = " <------- "  # seven hyphens between visitor and visitee


def _field(fields: Column, i: int) -> Column:
    return F.coalesce(F.get(fields, i), F.lit(""))


def _stripped(c: Column) -> Column:
    return F.replace(c, F.lit(" "), F.lit(""))


# ---------------------------------------------------------------- parsing


def parse_visit_lines(lines: DataFrame, *carry: str) -> DataFrame:
    """line_id, any ``carry`` columns, fields, and the eight named raw fields (never NULL)."""
    fields = F.split(F.coalesce("line", F.lit("")), ",", -1)
    with_fields = computed_once(lines.select("line_id", *carry, "line"), {"fields": fields})
    return with_fields.select(
        "line_id",
        *carry,
        "fields",
        *[_field(F.col("fields"), i).alias(name) for name, i in NAMED_FIELDS.items()],
    )


def is_complete() -> Column:
    """Whether a parsed record has both its required mark and its visit time."""
    return (F.col("required_mark") != F.lit("")) & (F.col("visit_time") != F.lit(""))


def complete_visits(parsed: DataFrame) -> DataFrame:
    """Records whose required mark and visit time are both non-empty."""
    return parsed.where(is_complete())


def with_labels(records: DataFrame) -> DataFrame:
    """Adds visitor, visitee, pair and cancelled from space-stripped fields."""
    s = {name: _stripped(F.col(name)) for name in NAMED_FIELDS}
    visitor = F.concat_ws(" ", s["last_name"], s["first_name"], s["middle_name"])
    visitee = F.concat_ws(" ", s["visitee_last"], s["visitee_first"])
    return records.withColumns(
        {
            "visitor": visitor,
            "visitee": visitee,
            "pair": F.concat(visitor, F.lit(PAIR_ARROW), visitee),
            "cancelled": s["cancel_mark"] != F.lit(""),
        }
    )


def with_times(records: DataFrame) -> DataFrame:
    """Adds visit_ts_hm and visit_ts_mh, the two clock readings of the visit time."""
    hm, mh = lenient_visit_times(F.col("visit_time"))
    return computed_once(records, {"visit_ts_hm": hm, "visit_ts_mh": mh})


def stripped_record(fields: str = "fields") -> Column:
    """All fields with every space deleted, joined by commas (trailing empty fields kept)."""
    return F.array_join(F.transform(fields, _stripped), ",")


def sample_records(parsed: DataFrame, percentage: int, seed: int = 42) -> DataFrame:
    """The exact-size repeatable sample of complete records."""
    return exact_sample(complete_visits(parsed), percentage, seed, "line_id")


def percentage_sample(parsed: DataFrame, percentage: int = 10, seed: int = 42) -> DataFrame:
    """line_id, record: the sampled complete records with spaces removed."""
    return sample_records(parsed, percentage, seed).select("line_id", stripped_record().alias("record"))


def pair_counts(labelled: DataFrame) -> DataFrame:
    """pair, count over labelled records (cancelled included)."""
    return labelled.groupBy("pair").agg(F.count(F.lit(1)).alias("count"))


def visitor_stats(labelled: DataFrame, time_col: str = "visit_ts_hm") -> DataFrame:
    """visitor, first_visit, last_visit (non-cancelled, dated records), visits (all records)."""
    return visitor_stats_with_undated(labelled, time_col).where(F.col("first_visit").isNotNull())


def visitor_stats_with_undated(labelled: DataFrame, time_col: str = "visit_ts_hm") -> DataFrame:
    """Like ``visitor_stats`` but keeps visitors with no dated visit (first and last NULL).

    This is the form to store and merge: a later batch may give such a visitor a date.
    """
    t = F.when(~F.col("cancelled"), F.col(time_col))
    return labelled.groupBy("visitor").agg(
        F.min(t).alias("first_visit"), F.max(t).alias("last_visit"), F.count(F.lit(1)).alias("visits")
    )


def combine_visitor_stats(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge stored visitor statistics with a batch's: least first, greatest last, summed visits."""
    joined = current.alias("a").join(delta.alias("b"), "visitor", "full_outer")
    return joined.select(
        "visitor",
        F.least("a.first_visit", "b.first_visit").alias("first_visit"),
        F.greatest("a.last_visit", "b.last_visit").alias("last_visit"),
        (F.coalesce("a.visits", F.lit(0)) + F.coalesce("b.visits", F.lit(0))).cast("bigint").alias("visits"),
    )


def report_time(time: str, clock: str = HOUR_MINUTE) -> Column:
    """``MM/dd/yyyy HH:mm``, or ``MM/dd/yyyy mm:HH`` when the clock is read minutes first.

    Built from the parts of the zoneless time, so the session's time zone has no say in it.
    """
    hour_minute = [F.hour(time), F.minute(time)]
    parts = [F.month(time), F.day(time), F.year(time), *(hour_minute if clock == HOUR_MINUTE else hour_minute[::-1])]
    return F.when(F.col(time).isNotNull(), F.format_string("%02d/%02d/%04d %02d:%02d", *parts))


def report_lines(stats: DataFrame, clock: str = HOUR_MINUTE) -> DataFrame:
    """visitor<TAB>first<TAB>last<TAB>visits as one string column ``line``."""
    line = tsv_line("visitor", report_time("first_visit", clock), report_time("last_visit", clock), "visits")
    return stats.select(line.alias("line"))


def visit_line_quality(lines: DataFrame) -> DataFrame:
    """Per batch_file: lines, null, short, incomplete, undated and repeated lines."""
    fields = F.split(F.coalesce("line", F.lit("")), ",", -1)
    req = _field(fields, NAMED_FIELDS["required_mark"])
    vt = _field(fields, NAMED_FIELDS["visit_time"])
    complete = (req != F.lit("")) & (vt != F.lit(""))
    hm, _ = lenient_visit_times(vt)
    base = lines.select(
        "batch_file",
        F.col("line").isNull().alias("_null"),
        (F.size(fields) < FULL_RECORD_FIELDS).alias("_short"),
        complete.alias("_complete"),
        hm.isNull().alias("_undated"),
    ).groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_null").alias("null_lines"),
        F.count_if("_short").alias("short_lines"),
        F.count_if(~F.col("_complete")).alias("incomplete_lines"),
        F.count_if(F.col("_complete") & F.col("_undated")).alias("undated_lines"),
    )
    repeats = repeats_per_group(lines, "batch_file", "line", "line_id")
    return base.join(repeats, "batch_file", "left").select(
        "batch_file",
        "lines",
        "null_lines",
        "short_lines",
        "incomplete_lines",
        "undated_lines",
        F.coalesce("repeat_lines", F.lit(0)).cast("bigint").alias("repeat_lines"),
    )


def duplicate_visit_lines(lines: DataFrame) -> DataFrame:
    """Texts occurring on two or more rows: line, copies, first_line_id, first_ingest, last_ingest."""
    return (
        lines.where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
        .where(F.col("copies") >= 2)
    )


def visit_name_variants(parsed: DataFrame) -> DataFrame:
    """Visitors whose raw (unstripped) labels differ: visitor, variants, records."""
    raw = F.concat_ws(" ", "last_name", "first_name", "middle_name")
    labelled = with_labels(complete_visits(parsed)).withColumn("raw_label", raw)
    # Distinct (visitor, raw label) first, so a frequent visitor is collapsed before the count.
    per_label = labelled.groupBy("visitor", "raw_label").agg(F.count(F.lit(1)).alias("_r"))
    return (
        per_label.groupBy("visitor")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_r").cast("bigint").alias("records"))
        .where(F.col("variants") >= 2)
    )


def late_visit_lines(lines: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Rows received more than ``lateness_days`` after their appointment."""
    vt = _field(F.split(F.coalesce("line", F.lit("")), ",", -1), NAMED_FIELDS["visit_time"])
    hm, _ = lenient_visit_times(vt)
    with_ts = computed_once(lines, {"visit_ts_hm": hm}).select("line_id", "batch_file", "visit_ts_hm", "ingest_ts")
    late = with_ts.where(
        F.col("visit_ts_hm").isNotNull()
        & (F.col("ingest_ts") > F.col("visit_ts_hm") + F.make_interval(days=F.lit(lateness_days)))
    )
    # Subtracting zoneless times leaves out clock changes.
    return late.withColumn("days_late", F.expr("extract(DAY FROM ingest_ts - visit_ts_hm)").cast("bigint"))


def daily_visits_by_host(labelled_timed: DataFrame) -> DataFrame:
    """visitee, day, visits, visitors over non-cancelled dated records."""
    kept = labelled_timed.where(~F.col("cancelled") & F.col("visit_ts_hm").isNotNull())
    # Per (visitee, day, visitor) first: a hot host is pre-aggregated before its final group.
    per_visitor = kept.groupBy("visitee", F.to_date("visit_ts_hm").alias("day"), "visitor").agg(
        F.count(F.lit(1)).alias("_v")
    )
    return per_visitor.groupBy("visitee", "day").agg(
        F.sum("_v").cast("bigint").alias("visits"), F.count(F.lit(1)).alias("visitors")
    )


def visitor_cohorts(labelled_timed: DataFrame) -> DataFrame:
    """cohort_month, months_since, visitors, cohort_size over non-cancelled dated records.

    A visitor's cohort is the month of the first visit. Each visitor is reduced to the
    distinct months of visits before anything else, so frequent visitors weigh no more.
    """
    kept = labelled_timed.where(~F.col("cancelled") & F.col("visit_ts_hm").isNotNull())
    months = kept.select("visitor", F.trunc(F.to_date("visit_ts_hm"), "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("visitor"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = (
        months.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


# ---------------------------------------------------------------- jobs


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_visit_lines(read_table(spark, data_dir, "visit_lines"))


def _labels_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(complete_visits(_parsed(spark, data_dir)))


def parse_visit_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit line as fields plus the named columns."""
    return _parsed(spark, data_dir)


def complete_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id of every complete record."""
    return complete_visits(_parsed(spark, data_dir)).select("line_id")


def percentage_sample_job(spark: SparkSession, data_dir: str, percentage: int = 10, seed: int = 42) -> DataFrame:
    """Exact-size repeatable sample of complete records: line_id, record."""
    check_percentage(percentage)
    return percentage_sample(_parsed(spark, data_dir), percentage, seed)


def top_visitors(spark: SparkSession, data_dir: str, percentage: int = 90, seed: int = 42, n: int = 10) -> DataFrame:
    """The ``n`` most frequent visitor/visitee pairs in the sample: pair, count."""
    check_percentage(percentage)
    check_top_n(n)
    labelled = with_labels(sample_records(_parsed(spark, data_dir), percentage, seed))
    return top_k(pair_counts(labelled), "count", "pair", n)


def visitor_statistics(
    spark: SparkSession, data_dir: str, percentage: int = 90, seed: int = 42, clock: str = HOUR_MINUTE
) -> DataFrame:
    """First and last non-cancelled visit and record count per sampled visitor."""
    check_percentage(percentage)
    time_col = {HOUR_MINUTE: "visit_ts_hm", MINUTE_HOUR: "visit_ts_mh"}[clock]
    sample = sample_records(_parsed(spark, data_dir), percentage, seed)
    return visitor_stats(with_times(with_labels(sample)), time_col)


def visitor_statistics_reference_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor statistics with the clock read minutes first."""
    return visitor_statistics(spark, data_dir, clock=MINUTE_HOUR)


def visit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, visitor, visitee, pair, cancelled for every complete record."""
    return _labels_all(spark, data_dir).select("line_id", "visitor", "visitee", "pair", "cancelled")


def parse_visit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, visit_time (raw), visit_ts_hm, visit_ts_mh for every line."""
    return with_times(_parsed(spark, data_dir)).select("line_id", "visit_time", "visit_ts_hm", "visit_ts_mh")


def visitor_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor statistics report as text lines."""
    return report_lines(visitor_statistics(spark, data_dir))


def visit_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """pair, count over all complete records."""
    return pair_counts(_labels_all(spark, data_dir))


def visitor_statistics_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor statistics over all complete records (no sampling)."""
    return visitor_stats(with_times(_labels_all(spark, data_dir)))


def top_visitees(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` hosts with the most complete records: visitee, count."""
    check_top_n(n)
    counts = _labels_all(spark, data_dir).groupBy("visitee").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "count", "visitee", n)


def host_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: records and cancelled records."""
    return _labels_all(spark, data_dir).groupBy("visitee").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("cancelled").alias("cancelled")
    )


def daily_visits_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancelled dated visits per host and day: visitee, day, visits, visitors."""
    return daily_visits_by_host(with_times(_labels_all(spark, data_dir)))


def visitor_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors of each month's newcomers come back in later months."""
    return visitor_cohorts(with_times(_labels_all(spark, data_dir)))


def visit_line_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per export batch, taken before sampling."""
    return visit_line_quality(read_table(spark, data_dir, "visit_lines"))


def duplicate_visit_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit lines occurring more than once."""
    return duplicate_visit_lines(read_table(spark, data_dir, "visit_lines"))


def visit_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors whose labels merge only because spaces are removed."""
    return visit_name_variants(_parsed(spark, data_dir))


def late_visit_lines_job(spark: SparkSession, data_dir: str, lateness_days: int = 30) -> DataFrame:
    """Rows received more than ``lateness_days`` days after their appointment."""
    return late_visit_lines(read_table(spark, data_dir, "visit_lines"), lateness_days)


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct visitors and visitees: visitors, visitees."""
    return _labels_all(spark, data_dir).agg(
        distinct_estimate("visitor").alias("visitors"), distinct_estimate("visitee").alias("visitees")
    )


def approx_top_visitor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs above 0.1% of complete records, counts over-estimated by at most 0.05%."""
    return heavy_hitters(_labels_all(spark, data_dir).select("pair"), "pair", "est_count")


def approx_sample_visits(spark: SparkSession, data_dir: str, percentage: int = 10, seed: int = 42) -> DataFrame:
    """A one-pass sample keeping each complete record with probability percentage/100."""
    check_percentage(percentage)
    complete = complete_visits(_parsed(spark, data_dir))
    return bernoulli_sample(complete, percentage, seed).select("line_id", stripped_record().alias("record"))


def write_sample(sample: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write sampled records as comma-joined text lines."""
    write_lines(sample.select(F.col("record").alias("value")), path, overwrite)


def write_pairs(top: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``pair<TAB>count`` lines, highest first."""
    write_tsv(top, path, ["pair", "count"], order_by=[F.col("count").desc(), F.col("pair").desc()], overwrite=overwrite)


def write_report(stats: DataFrame, path: str, clock: str = HOUR_MINUTE, overwrite: bool = False) -> None:
    """Write the visitor report ordered by visitor."""
    lines = report_lines(stats.orderBy("visitor"), clock)
    write_lines(lines.select(F.col("line").alias("value")), path, overwrite)
