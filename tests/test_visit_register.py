"""The visit register: quoted fields, quarantine, repeats, and visitors received together."""

import csv
import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.plans import visit_register as R


def record(**fields):
    """A made-up visit line; ``f19="HOST"`` sets field 19."""
    values = ["-"] * 21
    for name, value in {"f6": "1/2/2010 8:00", "f11": "1/2/2010 9:00", "f13": "", **fields}.items():
        values[int(name[1:])] = value
    return ",".join(values)


def table(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("a,b,", ["a", "b", ""]),
        ("", [""]),
        ('"a,b",c', ["a,b", "c"]),
        ('"a","b"', ["a", "b"]),
        ('"","say ""hi, you""",""""', ["", 'say "hi, you"', '"']),
        ('"""c,q""c"', ['"c,q"c']),
        ('a"b,c', None),
        ('"a"b,c', None),
        ('x"a",c', None),
        ('"a,b', None),
        ('""a"",b', None),
        ('"a" ,b', None),
    ],
)
def test_quoted_fields(spark, line, fields):
    found, good = R.quoted_fields(F.col("line"))
    row = table(spark, [line]).select(found.alias("fields"), good.alias("good")).first()
    assert (row.fields if row.good else None) == fields


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text('a",cq \n', max_size=6), min_size=1, max_size=5), min_size=20, max_size=40))
def test_fields_survive_quoting(spark, records):
    lines = [",".join('"' + f.replace('"', '""') + '"' for f in fields) for fields in records]
    assert [next(csv.reader([line.replace("\n", "~")])) for line in lines] == [[f.replace("\n", "~") for f in r] for r in records]
    found, good = R.quoted_fields(F.col("line"))
    rows = table(spark, lines).select("line_id", found.alias("fields"), good.alias("good")).orderBy("line_id").collect()
    assert [r.fields for r in rows] == records
    assert all(r.good for r in rows)


def test_register_and_quarantine(spark, scratch_dir):
    good = record(f0="DE LEON", f1="ANA", f2="", f18='"Hall A, ""north"""', f19="HO ST", f20="ONE")
    lines = [
        None, "SURNAME,GIVEN,MI", record(f4='x"y'), "a,b", record(f6=""), record(f11='""'),
        good, good, record(f6=" ", f11="TBD", f13=" "), record(f13="1/1/2010"), "",
    ]
    register = R.load_register(table(spark, lines), f"{scratch_dir}/register")
    rows = {r.line_id: tuple(r)[1:] for r in register.collect()}
    nine = dt.datetime(2010, 1, 2, 9)
    assert rows == {
        6: ("DELEON ANA ", "HOST ONE", dt.datetime(2010, 1, 2, 8), nine, False, 'Hall A, "north"'),
        8: ("- - -", "- -", None, None, False, "-"),
        9: ("- - -", "- -", dt.datetime(2010, 1, 2, 8), nine, True, "-"),
    }
    rejected = spark.read.parquet(f"{scratch_dir}/register/rejected").collect()
    assert {r.line_id: r.reason for r in rejected} == {
        0: "null", 1: "header", 2: "quotes", 3: "short", 4: "incomplete", 5: "incomplete", 10: "short",
    }
    assert all(r.line == lines[r.line_id] for r in rejected)


def test_companions(spark):
    def visit(name, **more):
        return record(**{"f0": name, "f1": "", "f2": "", **more})

    later = {"f11": "1/3/2010 9:00"}
    lines = [
        visit("B"), visit("A"), visit("A", f4="again"), visit("C", f13="X"), visit("a"),
        visit("A", **later), visit("B", **later), visit("D", f19="OTHER"), visit(" "), visit("A", f11="TBD"), visit("B", f11="TBD"),
    ]
    one, two = dt.datetime(2010, 1, 2, 9), dt.datetime(2010, 1, 3, 9)
    found = R.visitor_companions(R.clean_visits(table(spark, lines))).collect()
    assert sorted(map(tuple, found)) == [("A  ", "B  ", 2, one, two), ("A  ", "a  ", 1, one, one), ("B  ", "a  ", 1, one, one)]


def test_companions_of_a_large_party(spark):
    lines = [record(f0=f"V{i}") for i in range(60)]
    assert R.visitor_companions(R.clean_visits(table(spark, lines))).count() == 60 * 59 // 2


def test_empty_log(spark, scratch_dir):
    assert R.load_register(table(spark, []), f"{scratch_dir}/r").count() == 0
