"""Reports for those who run a visitor desk: the monthly cube, likely typing errors, a forecast."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.visit_register import clean_visits
from linetally.plans.visits import complete_visits, daily_visits_by_host, parse_visit_lines, with_labels, with_times
from linetally.session import written
from linetally.sources.tables import read_table

REPORT_COLUMNS = ["month", "site", "visitee"]

# The forecast learns from whole weeks, half of them even and half odd.
WEEKS = 52


def monthly_visit_report(visits: DataFrame) -> DataFrame:
    """month, site, visitee, visits, cancelled and visitors, with all subtotals; NULL in the first three means all.

    Records are first reduced to one row per visitor and subtotal. Counting visitors is
    then counting rows, so even the grand total is added up in parts by all tasks.
    """
    dated = visits.where(F.col("visit_ts").isNotNull())
    rows = dated.select(F.trunc("visit_ts", "month").alias("month"), "site", "visitee", "visitor", "cancelled")
    counts = F.count_if(~F.col("cancelled")).alias("visits"), F.count_if("cancelled").alias("cancelled")
    per_visitor = rows.groupBy(*REPORT_COLUMNS, "visitor").agg(*counts)
    chosen = [[F.col(c) for c in (*some, "visitor")] for n in range(4) for some in combinations(REPORT_COLUMNS, n)]
    subtotals = per_visitor.groupingSets(chosen, *REPORT_COLUMNS, "visitor").agg(
        F.sum("visits").alias("visits"), F.sum("cancelled").alias("cancelled")
    )
    return subtotals.groupBy(*REPORT_COLUMNS).agg(
        F.sum("visits").alias("visits"), F.sum("cancelled").alias("cancelled"), F.count_if(F.col("visits") > 0).alias("visitors")
    )


def _left_out(name: Column, i: Column) -> Column:
    """``name`` without its ``i``-th character."""
    return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))


def _swapped(name: Column, i: Column) -> Column:
    """``name`` with its ``i``-th character and the one after it exchanged."""
    pair = F.substring(name, i + 1, F.lit(1)), F.substring(name, i, F.lit(1))
    return F.concat(F.substring(name, F.lit(1), i - 1), *pair, F.substring(name, i + 2, F.length(name)))


def one_error_apart(names: DataFrame) -> DataFrame:
    """``one, two``: pairs of the distinct texts in column ``name`` that a single typing error turns into each other.

    An error inserts, deletes or replaces a character, or swaps two neighbours. Such names
    become equal when one character, or none, is left out of each. So each name lists the
    hashes of what it then becomes, and a join finds those that are equal.
    """
    name = F.col("name")
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    rests = F.transform(places, lambda i: F.xxhash64(_left_out(name, i)))
    keyed = names.select(name, F.explode(F.array_distinct(F.concat(rests, F.array(F.xxhash64(name))))).alias("key"))
    pairs = keyed.withColumnRenamed("name", "one").join(keyed.withColumnRenamed("name", "two"), "key").where("one < two").select("one", "two")
    # Different names may share a hash by chance.
    one, two = F.col("one"), F.col("two")
    swap = F.exists(F.sequence(F.lit(1), F.greatest(F.length(one) - 1, F.lit(1))), lambda i: _swapped(one, i) == two)
    return pairs.distinct().where((F.levenshtein(one, two) == 1) | ((F.length(one) == F.length(two)) & swap))


def visitor_name_typos(visits: DataFrame) -> DataFrame:
    """name_a, name_b, records_a, records_b, shared_visitees of visitor names that differ by one typing error or in case.

    Names are compared in lower case. How often each occurs, and how many hosts have
    received both, tells which pairs are one person. Each name's hosts are put into one list
    of numbers, so that a pair moves two short lists and not a row for each host.
    """
    hosts = visits.where(F.btrim("visitor", F.lit(" ")) != "").groupBy("visitor", "visitee").agg(F.count("*").alias("n"))
    hosts = written(hosts, "visitor-hosts")
    names = hosts.groupBy("visitor").agg(F.sum("n").alias("records")).withColumn("lower", F.lower("visitor"))
    lower = names.select(F.col("lower").alias("name")).distinct()
    alike = one_error_apart(lower).union(lower.select("name", "name"))
    a, b = (names.select(F.col("lower").alias(key), F.struct("visitor", "records").alias(side)) for key, side in (("one", "a"), ("two", "b")))
    pairs = alike.join(a, "one").join(b, "two").where((F.col("one") != F.col("two")) | (F.col("a.visitor") < F.col("b.visitor")))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    found = written(pairs.select(*[F.col(f"{s}.{c}").alias(f"{to}_{s}") for c, to in (("visitor", "name"), ("records", "records")) for s in "ab"]), "name-pairs")
    numbered = written(hosts.select("visitee").distinct().withColumn("host", F.monotonically_increasing_id()), "host-numbers")
    lists = hosts.join(numbered, "visitee").groupBy("visitor").agg(F.collect_list("host").alias("hosts"))
    for s in "ab":
        found = found.join(lists.select(F.col("visitor").alias(f"name_{s}"), F.col("hosts").alias(f"hosts_{s}")), f"name_{s}", "left")
    shared = F.coalesce(F.array_size(F.array_intersect("hosts_a", "hosts_b")), F.lit(0)).cast("bigint")
    return found.select("name_a", "name_b", "records_a", "records_b", shared.alias("shared_visitees"))


def visit_forecast(daily: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """visitee, day, expected_visits for the ``days`` days from ``as_of``, for hosts visited in the 52 weeks before it.

    ``daily`` has the visits of each host and day known by then. A host's expected visits
    lie between its mean per day and its mean for the same weekday. How close to the
    latter follows from all hosts together: from how well the weekday patterns of the even
    weeks return in the odd ones. Chance patterns don't, and are so levelled out.
    """
    ago = F.datediff(F.lit(as_of), "day")
    past = daily.where((ago >= 1) & (ago <= 7 * WEEKS)).withColumn("slot", F.pmod(-ago, F.lit(7)))
    past = past.withColumn("half", F.floor((ago - 1) / 7) % 2)
    sums = [
        F.array(*[F.sum(F.when((F.col("slot") == slot) & (F.col("half") == half), F.col("visits")).otherwise(0)) for slot in range(7)])
        for half in (0, 1)
    ]
    hosts = written(past.groupBy("visitee").agg(sums[0].alias("even"), sums[1].alias("odd")), "host-weeks")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)

    def pattern(half: str) -> Column:
        return F.transform(half, lambda x: x - total(F.col(half)) / 7)

    patterns = hosts.select(pattern("even").alias("even"), pattern("odd").alias("odd"))
    common, own = patterns.select(
        F.sum(total(F.zip_with("even", "odd", lambda x, y: x * y))),
        F.sum(total(F.zip_with("even", "odd", lambda x, y: (x * x + y * y) / 2))),
    ).first()
    returning = max(common / own, 0.0) if own else 0.0
    # Both halves together show the pattern more clearly than each half alone.
    trust = 2 * returning / (1 + returning)
    week = hosts.select("visitee", F.zip_with("even", "odd", lambda x, y: (x + y) / WEEKS).alias("week"))
    ahead = week.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    mean = total(F.col("week")) / 7
    expected = mean * (1 - trust) + F.get("week", F.col("ahead") % 7) * trust
    return ahead.select("visitee", F.date_add(F.lit(as_of), F.col("ahead")).alias("day"), expected.alias("expected_visits"))


# ---------------------------------------------------------------- jobs


def monthly_visit_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, cancellations and visitors by month, site and host, with every subtotal."""
    return monthly_visit_report(clean_visits(read_table(spark, data_dir, "visit_lines")))


def visitor_name_typos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor names that are probably one person mistyped."""
    return visitor_name_typos(clean_visits(read_table(spark, data_dir, "visit_lines")))


def visit_forecast_job(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2011, 12, 1), days: int = 28) -> DataFrame:
    """The visits each host should expect on each coming day, learned from lines received before ``as_of``."""
    known = read_table(spark, data_dir, "visit_lines").where(F.col("ingest_ts") < F.lit(as_of).cast("timestamp"))
    records = with_times(with_labels(complete_visits(parse_visit_lines(known))))
    return visit_forecast(daily_visits_by_host(records), as_of, days)
