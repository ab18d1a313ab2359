"""Monthly report, names a typing error apart, and the forecast, against plain Python."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linetally.plans import visit_reports as R
from linetally.plans.visits import daily_visits_by_host_job

VISITS = "visitor string, visitee string, visit_ts timestamp, cancelled boolean, site string"


def test_subtotals_count_each_visitor_once(spark):
    one, two = dt.datetime(2010, 1, 31, 9), dt.datetime(2010, 2, 1, 9)
    rows = [
        ("A", "X", one, False, "s"), ("A", "X", two, False, "s"), ("A", "Y", two, False, ""), ("B", "Y", two, True, ""), ("C", "X", None, False, "s"),
    ]
    table = spark.createDataFrame(rows, VISITS)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in R.monthly_visit_report(table).collect()}
    jan, feb = dt.date(2010, 1, 1), dt.date(2010, 2, 1)
    assert got[None, None, None] == (3, 1, 1) and got[None, None, "Y"] == (1, 1, 1) and got[feb, None, None] == (2, 1, 1)
    assert got[jan, "s", "X"] == (1, 0, 1) and got[None, "", None] == (1, 1, 1) and len(got) == 18
    assert R.monthly_visit_report(table.where("false")).count() == 0


def apart(a, b):
    """Whether one typing error makes ``b`` of ``a``."""
    letters = set(b)
    made = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    made |= {a[:i] + c + a[i + cut :] for c in letters for i in range(len(a) + 1) for cut in (0, 1)}
    return b in made


def test_names_one_error_apart(spark):
    draw = random.Random(3)
    names = sorted({"".join(draw.choices("ab é😀", k=draw.randint(0, 5))) for _ in range(250)} | {"x" * 300, "x" * 301})
    found = R.one_error_apart(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    wanted = {frozenset(p) for p in combinations(names, 2) if apart(*p)}
    assert {frozenset(r) for r in found} == wanted and len(found) == len(wanted)


def test_typos_with_evidence(spark):
    # Made-up names.
    seen = [("ANN LEE", "X"), ("ANN LEE", "Y"), ("ANN LEE", "Y"), ("ANN LE", "Y"), ("Ann Lee", "Z"), ("BOB", "X"), (" ", "X"), ("  ", "X")]
    table = spark.createDataFrame([(n, host, None, i == 0, "") for i, (n, host) in enumerate(seen)], VISITS)
    got = sorted(map(tuple, R.visitor_name_typos(table).collect()))
    assert got == [("ANN LE", "ANN LEE", 1, 3, 1), ("ANN LE", "Ann Lee", 1, 1, 0), ("ANN LEE", "Ann Lee", 3, 1, 0)]
    assert R.visitor_name_typos(table.where("false")).count() == 0
    # A pair stays one row: its hosts aren't listed row by row and grouped again.
    assert "keys=[name_a" not in R.visitor_name_typos(table)._jdf.queryExecution().executedPlan().toString()


def test_forecast_finds_weekly_patterns(spark):
    as_of = dt.date(2011, 12, 1)
    days = [as_of - dt.timedelta(n) for n in range(1, 400)]
    rows = [("WEEKLY", day, 10) for day in days if day.weekday() == 2] + [("OLD", dt.date(2010, 1, 1), 5)]
    daily = spark.createDataFrame(rows, "visitee string, day date, visits long")
    got = {r.day: r.expected_visits for r in R.visit_forecast(daily, as_of).where("visitee = 'WEEKLY'").collect()}
    assert len(got) == 28 and all(abs(v - 10 * (day.weekday() == 2)) < 1e-9 for day, v in got.items())
    assert R.visit_forecast(daily, as_of).count() == 28 and R.visit_forecast(daily.where("false"), as_of).count() == 0


@pytest.mark.parametrize("as_of", [dt.date(2011, 12, 1), dt.date(2011, 3, 1)])
def test_forecast_is_no_worse_than_plain_means(spark, data_root, as_of):
    folder = f"{data_root}/sf0.01"
    guess = R.visit_forecast_job(spark, folder, as_of).toPandas()
    daily = daily_visits_by_host_job(spark, folder)
    actual = daily.where(F.col("day").between(as_of, as_of + dt.timedelta(27))).toPandas()
    merged = guess.merge(actual[["visitee", "day", "visits"]], how="left", on=["visitee", "day"]).fillna({"visits": 0})
    merged["weekday"] = [d.weekday() for d in merged["day"]]
    known = spark.read.parquet(f"{folder}/visit_lines.parquet").where(F.col("ingest_ts") < F.lit(as_of).cast("timestamp"))
    past = R.daily_visits_by_host(R.with_times(R.with_labels(R.complete_visits(R.parse_visit_lines(known)))))
    past = past.where(F.col("day").between(as_of - dt.timedelta(364), as_of - dt.timedelta(1))).toPandas()
    past["weekday"] = [d.weekday() for d in past["day"]]
    mean = merged["visitee"].map(past.groupby("visitee")["visits"].sum() / 364)
    same_day = past.groupby(["visitee", "weekday"])["visits"].sum() / 52
    same_day = [same_day.get((v, w), 0.0) for v, w in zip(merged["visitee"], merged["weekday"], strict=True)]
    errors = [((merged["visits"] - x) ** 2).sum() for x in (merged["expected_visits"], mean, same_day)]
    assert errors[0] <= 1.1 * min(errors[1:]), errors
