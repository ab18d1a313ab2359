"""A clean, typed register of visits from the raw log, and who was received together.

Unlike the sampled analyses, which split a line at every comma, the register honours
double quotes: a field wholly enclosed in them may hold commas, and two quotes in it
stand for one. Lines that cannot be read are set aside with a reason, and a line that
repeats another byte for byte counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.times import lenient_visit_times
from linetally.operators.relational import computed_once
from linetally.plans.visits import FULL_RECORD_FIELDS, NAMED_FIELDS
from linetally.session import new_work_dir
from linetally.sources.tables import read_table

HEADER_START = "SURNAME,GIVEN,"
SITE_FIELD = 18

COLUMNS = ["line_id", "visitor", "visitee", "arrival_ts", "visit_ts", "cancelled", "site"]


def quoted_fields(line: Column) -> tuple[Column, Column]:
    """The comma-separated fields of ``line``, and whether its quotes are well placed.

    Cut at every quote, the pieces lie outside and inside quotes by turns. An empty piece
    between two inner ones is a doubled quote. Every other outer piece must have a comma
    where it touches a quote. As no piece holds a quote, the quote serves as the escape
    mark for what must survive the split at commas.
    """
    pieces = F.split(line, '"', -1)
    last = F.size(pieces) - 1

    def well_placed(piece: Column, i: Column) -> Column:
        bare = piece == F.lit("")
        after_comma = (i == last) | bare | piece.endswith(",")
        before_comma = (i == 0) | bare | piece.startswith(",")
        return (i % 2 == 1) | (after_comma & before_comma)

    def escaped(piece: Column, i: Column) -> Column:
        doubled = (i > 0) & (i < last) & (piece == F.lit(""))
        inside = F.replace(piece, F.lit(","), F.lit('"c'))
        return F.when(i % 2 == 1, inside).when(doubled, F.lit('"q')).otherwise(piece)

    def restored(field: Column) -> Column:
        return F.replace(F.replace(field, F.lit('"c'), F.lit(",")), F.lit('"q'), F.lit('"'))

    fields = F.transform(F.split(F.array_join(F.transform(pieces, escaped), ""), ",", -1), restored)
    return fields, (last % 2 == 0) & F.forall(F.transform(pieces, well_placed), lambda ok: ok)


def read_records(lines: DataFrame) -> DataFrame:
    """line_id, line, fields and reason: why the line is rejected, NULL for a good one."""
    fields, well_quoted = quoted_fields(F.col("line"))
    read = computed_once(lines.select("line_id", "line"), {"fields": fields, "well_quoted": well_quoted})
    required = [F.get("fields", NAMED_FIELDS[name]) for name in ("required_mark", "visit_time")]
    reason = (
        F.when(F.col("line").isNull(), "null")
        .when(F.col("line").startswith(HEADER_START), "header")
        .when(~F.col("well_quoted"), "quotes")
        .when(F.size("fields") < FULL_RECORD_FIELDS, "short")
        .when((required[0] == F.lit("")) | (required[1] == F.lit("")), "incomplete")
    )
    return computed_once(read, {"reason": reason}).drop("well_quoted")


def rejected_lines(records: DataFrame) -> DataFrame:
    """The quarantine: line_id, line and reason of every line that was not accepted."""
    return records.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def distinct_visits(records: DataFrame) -> DataFrame:
    """The register's columns for every distinct accepted line, and its number of ``copies``.

    Equal lines have equal columns, so those and a digest of the line are the grouping key:
    the raw text is never exchanged, and copies are merged before the shuffle.
    """

    def stripped(name: str) -> Column:
        return F.replace(F.get("fields", NAMED_FIELDS[name]), F.lit(" "), F.lit(""))

    typed = {
        "visitor": F.concat_ws(" ", *map(stripped, ("last_name", "first_name", "middle_name"))),
        "visitee": F.concat_ws(" ", *map(stripped, ("visitee_last", "visitee_first"))),
        "arrival_ts": lenient_visit_times(F.get("fields", NAMED_FIELDS["required_mark"]))[0],
        "visit_ts": lenient_visit_times(F.get("fields", NAMED_FIELDS["visit_time"]))[0],
        "cancelled": stripped("cancel_mark") != F.lit(""),
        "site": F.get("fields", SITE_FIELD),
        "digest": F.unhex(F.sha2("line", 256)),
    }
    accepted = records.where(F.col("reason").isNull())
    grouped = computed_once(accepted, typed).groupBy(*typed)
    return grouped.agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies")).select(*COLUMNS, "copies")


def clean_visits(lines: DataFrame) -> DataFrame:
    """One typed row for every distinct readable line, under its smallest line_id."""
    return distinct_visits(read_records(lines)).select(*COLUMNS)


def load_register(lines: DataFrame, folder: str) -> DataFrame:
    """Write the register and its quarantine under ``folder`` and return the register.

    ``folder/visits`` also holds each row's number of copies, ``folder/rejected`` the lines
    set aside. Fails unless kept, repeated and rejected lines add up to all lines.
    """
    spark, records = lines.sparkSession, read_records(lines)
    distinct_visits(records).write.parquet(f"{folder}/visits")
    rejected_lines(records).write.parquet(f"{folder}/rejected")
    visits = spark.read.parquet(f"{folder}/visits")
    accepted = visits.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    rejected, total = spark.read.parquet(f"{folder}/rejected").count(), lines.count()
    if accepted + rejected != total:
        raise RuntimeError(f"{accepted} accepted and {rejected} rejected lines do not add up to {total}")
    return visits.select(*COLUMNS)


def visitor_companions(visits: DataFrame) -> DataFrame:
    """visitor_a, visitor_b, meetings, first_meeting, last_meeting of visitors received together.

    Two visitors meet when the same host receives them at the same time. Records are
    first reduced to one per visitor and appointment, and pairs are counted before they
    are exchanged. The result itself has every pair of a party.
    """
    named = (F.btrim("visitor") != F.lit("")) & (F.btrim("visitee") != F.lit(""))
    kept = visits.where(~F.col("cancelled") & F.col("visit_ts").isNotNull() & named)
    present = kept.select("visitee", "visit_ts", "visitor").distinct()
    one, two = (present.withColumnRenamed("visitor", name) for name in ("visitor_a", "visitor_b"))
    return (
        one.join(two, ["visitee", "visit_ts"]).where("visitor_a < visitor_b")
        .groupBy("visitor_a", "visitor_b")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.min("visit_ts").alias("first_meeting"),
            F.max("visit_ts").alias("last_meeting"),
        )
    )


def clean_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of the visit log, loaded into a fresh folder with its quarantine beside it."""
    return load_register(read_table(spark, data_dir, "visit_lines"), new_work_dir(spark, "visit-register"))


def visitor_companions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was received together with whom, and how often."""
    return visitor_companions(clean_visits(read_table(spark, data_dir, "visit_lines")))
