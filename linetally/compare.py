"""Row-set comparison of a Spark result with the same query run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("title_lines", "stop_word_lines", "delimiter_files", "link_lines", "league_lines", "visit_lines")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df: DataFrame, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when the Spark result and the SQL result hold the same rows (as multisets)."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return None
    only_spark = list((a - b).items())[:limit]
    only_sql = list((b - a).items())[:limit]
    return (
        f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
