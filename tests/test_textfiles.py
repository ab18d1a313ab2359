"""Text files in, text files out: numbered line reading and the nine headline jobs."""

import glob
import os

import pytest

from linetally.plans import textfiles as J
from linetally.sources.textio import read_numbered_lines


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def output_lines(folder):
    lines = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, newline="") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_numbered_lines_follow_file_order(spark, scratch_dir):
    write(f"{scratch_dir}/in/a.txt", "one\r\ntwo\n\nthree")
    write(f"{scratch_dir}/in/b.txt", "")
    write(f"{scratch_dir}/in/c.txt", "\n")
    write(f"{scratch_dir}/in/d.txt", "four\rfive\n")
    got = [
        (r.line_id, os.path.basename(r.src_file), r.line)
        for r in read_numbered_lines(spark, f"{scratch_dir}/in").orderBy("line_id").collect()
    ]
    assert got == [
        (1, "a.txt", "one"), (2, "a.txt", "two"), (3, "a.txt", ""), (4, "a.txt", "three"),
        (5, "c.txt", ""), (6, "d.txt", "four"), (7, "d.txt", "five"),
    ]


@pytest.fixture()
def title_files(scratch_dir):
    write(f"{scratch_dir}/titles/part1.txt", "The_Red_Fox\nRed-Fox (film)\nA Tale of the red Sea\n")
    write(f"{scratch_dir}/titles/part2.txt", "Fox, sea; FOX!\nOcean's_End\n")
    write(f"{scratch_dir}/stop.txt", "\n".join(["the", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not"]) + "\n")
    write(f"{scratch_dir}/delims.txt", " \t,.;?!-_:[]@(){}*/\n")
    return f"{scratch_dir}/titles", f"{scratch_dir}/stop.txt", f"{scratch_dir}/delims.txt"


def test_title_jobs_from_files(spark, scratch_dir, title_files):
    titles, stop, delimiters = title_files
    J.title_count_files(spark, titles, f"{scratch_dir}/count", stop, delimiters)
    assert output_lines(f"{scratch_dir}/count") == [
        "end\t1", "film\t1", "fox\t4", "ocean's\t1", "red\t3", "sea\t2", "tale\t1"
    ]
    J.top_titles_files(spark, titles, f"{scratch_dir}/top", stop, delimiters, n=4)
    assert output_lines(f"{scratch_dir}/top") == ["fox\t4", "red\t3", "sea\t2", "tale\t1"]
    J.top_title_statistics_files(spark, titles, f"{scratch_dir}/stats", stop, delimiters, n=7)
    assert output_lines(f"{scratch_dir}/stats") == ["Mean\t1", "Sum\t13", "Min\t1", "Max\t4", "Var\t2"]
    with pytest.raises(Exception):
        J.title_count_files(spark, titles, f"{scratch_dir}/count", stop, delimiters)
    J.title_count_files(spark, titles, f"{scratch_dir}/count", stop, delimiters, overwrite=True)
    with pytest.raises(ValueError):
        J.top_titles_files(spark, titles, f"{scratch_dir}/never", stop, delimiters, n=0)
    assert not os.path.exists(f"{scratch_dir}/never")


def test_built_in_stop_words_and_delimiters(spark, scratch_dir, title_files):
    J.title_count_files(spark, title_files[0], f"{scratch_dir}/count")
    assert output_lines(f"{scratch_dir}/count") == [
        "end\t1", "film\t1", "fox\t4", "ocean's\t1", "red\t3", "sea\t2", "tale\t1"
    ]
    J.top_titles_files(spark, title_files[0], f"{scratch_dir}/top", n=1)
    assert output_lines(f"{scratch_dir}/top") == ["fox\t4"]
    J.top_title_statistics_files(spark, title_files[0], f"{scratch_dir}/stats", n=2)
    assert output_lines(f"{scratch_dir}/stats")[:2] == ["Mean\t3", "Sum\t7"]


def test_a_file_read_in_many_splits_gives_the_same_lines(spark, scratch_dir):
    lines = [f"{i} " + "x" * (i * 37 % 90) for i in range(400)]
    write(f"{scratch_dir}/in/b.txt", "\n".join(lines[150:]) + "\n")
    write(f"{scratch_dir}/in/a.txt", "\r\n".join(lines[:150]))
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        numbered = read_numbered_lines(spark, f"{scratch_dir}/in")
        assert numbered.select("line").rdd.getNumPartitions() > 1
        assert [(r.line_id, r.line) for r in numbered.orderBy("line_id").collect()] == list(enumerate(lines, 1))
        assert J.count_title_words(spark, f"{scratch_dir}/in").where("count = 1").count() >= 400
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_link_jobs_from_files(spark, scratch_dir):
    write(f"{scratch_dir}/links/a.txt", "1: 2 3 3\n2: 3 4\n3: 4\n5: 5\n")
    write(f"{scratch_dir}/links/b.txt", "6:\n7: 2 9\n\n1: 4\n8: x\n")
    write(f"{scratch_dir}/league.txt", "2\n5\n9\n")
    links = f"{scratch_dir}/links"
    J.orphan_pages_files(spark, links, f"{scratch_dir}/orphans", rejects=f"{scratch_dir}/rejects")
    assert output_lines(f"{scratch_dir}/orphans") == ["1", "6", "7"]
    assert output_lines(f"{scratch_dir}/rejects") == ["9\t8: x"]
    J.top_popular_links_files(spark, links, f"{scratch_dir}/top", n=3)
    assert output_lines(f"{scratch_dir}/top") == ["3\t4", "3\t3", "2\t2"]
    J.popularity_league_files(spark, links, f"{scratch_dir}/league.txt", f"{scratch_dir}/ranks")
    assert output_lines(f"{scratch_dir}/ranks") == ["2\t2", "5\t0", "9\t0"]


def visit_line(values):
    # A made-up visit record: fields 0, 1, 2, 6, 11, 13, 19 and 20 given, the rest '-'.
    fields = ["-"] * 21
    for pos, v in zip((0, 1, 2, 6, 11, 13, 19, 20), values):
        fields[pos] = v
    return ",".join(fields)


def test_visit_jobs_from_files(spark, scratch_dir):
    rows = [
        ("DE LEON", "ANA", "M", "Y", "10/5/2009 9:15", "", "HOST", "ONE"),
        ("DELEON", "ANA", "M", "Y", "10/5/2009 14:05", "", "HOST", "ONE"),
        ("DELEON", "ANA", "M", "Y", "10/9/2009 8:00", "X", "HOST", "TWO"),
        ("DELEON", "ANA", "M", "Y", "TBD", "", "HOST", "ONE"),
        ("KIM", "JO", "", "Y", "10/5/2009 14:30", "", "HOST", "TWO"),
        ("ROE", "SAM", "", "Y", "10/7/2009 10:00", "X", "HOST", "TWO"),
        ("KIM", "JO", "", "", "10/8/2009 10:00", "", "HOST", "TWO"),
    ]
    write(f"{scratch_dir}/visits/w1.csv", "\n".join(visit_line(r) for r in rows) + "\n")
    visits = f"{scratch_dir}/visits"
    J.percentage_sample_files(spark, visits, f"{scratch_dir}/sample", percentage=50)
    sample = output_lines(f"{scratch_dir}/sample")
    assert len(sample) == 3 and all(" " not in line for line in sample)
    J.top_visitors_files(spark, visits, f"{scratch_dir}/pairs", percentage=100)
    assert output_lines(f"{scratch_dir}/pairs") == [
        "DELEON ANA M <------- HOST ONE\t3",
        "ROE SAM  <------- HOST TWO\t1",
        "KIM JO  <------- HOST TWO\t1",
        "DELEON ANA M <------- HOST TWO\t1",
    ]
    J.visitor_statistics_files(spark, visits, f"{scratch_dir}/report", percentage=100)
    assert output_lines(f"{scratch_dir}/report") == [
        "DELEON ANA M\t10/05/2009 09:15\t10/05/2009 14:05\t4",
        "KIM JO \t10/05/2009 14:30\t10/05/2009 14:30\t1",
    ]
    J.visitor_statistics_files(spark, visits, f"{scratch_dir}/report_mh", percentage=100, clock="minute_hour")
    assert output_lines(f"{scratch_dir}/report_mh") == [
        "DELEON ANA M\t10/05/2009 14:05\t10/05/2009 09:15\t4",
        "KIM JO \t10/06/2009 14:06\t10/06/2009 14:06\t1",
    ]
    with pytest.raises(ValueError):
        J.percentage_sample_files(spark, visits, f"{scratch_dir}/bad", percentage=101)


def test_plain_line_reader_keeps_the_file_name(spark, scratch_dir):
    from linetally.sources.textio import read_lines

    write(f"{scratch_dir}/in/x.txt", "a b\n\nc\n")
    got = sorted((os.path.basename(r.src_file), r.text) for r in read_lines(spark, f"{scratch_dir}/in").collect())
    assert got == [("x.txt", ""), ("x.txt", "a b"), ("x.txt", "c")]
