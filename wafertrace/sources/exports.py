"""Ingest of CSV export files delivered as text lines.

The lines table has one row per text line: (file_name, line_no, line).  Each
file starts with a header naming its fields (``Time``, the sensor numbers and
``Pass/Fail``); every other line is one run.  Parsing is a Spark job over the
lines, not a file reader, so files of any size are spread across tasks.  A file's header
tells where each column's field stands.  Nearly all files share one header: it goes to every
task as a constant, and only the lines of files with another one are joined with theirs.
Every line is split once.

A line is skipped when it is blank or repeats its file's header.  Other lines
are either runs or quarantined with a reason:

* ``field_count``: the number of comma-separated fields differs from the header's;
* ``bad_time``: the trimmed ``Time`` field is empty or not ``yyyy-MM-dd HH:mm:ss``
  (with a space or ``T`` between date and time), or not a real calendar time.

Bad sensor cells or outcome values never make a line bad: such cells are read
as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafertrace.functions.membership import mark_possible_members

# Header names of the time and outcome fields in the export files.
TIME_FIELD = "Time"
LABEL_FIELD = "Pass/Fail"
# Accepted time layout: yyyy-MM-dd HH:mm:ss, with a space or T between date and time.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_TIME = "bad_time"


def canonical_name(field: str) -> str:
    """Column name of a header field: ``run_time``, ``pass_fail`` or ``s<number>``."""
    if field == TIME_FIELD:
        return "run_time"
    if field == LABEL_FIELD:
        return "pass_fail"
    return f"s{field}" if field.isdigit() else field


def _clean_line() -> Column:
    return F.regexp_replace(F.col("line"), r"\r$", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, header (its first line) and header_fields."""
    first = lines.where(F.col("line_no") == 1).select("file_name", _clean_line().alias("header"))
    return first.withColumn("header_fields", F.split("header", ",", -1))


def sensor_fields(lines: DataFrame) -> list[str]:
    """The distinct sensor fields of all headers, by number: one for each column of the result."""
    names = file_headers(lines).select(F.explode("header_fields").alias("f")).distinct().collect()
    found = [r["f"] for r in names if r["f"] not in (TIME_FIELD, LABEL_FIELD)]
    return sorted(found, key=lambda f: (not f.isdigit(), int(f) if f.isdigit() else 0, f))


def lines_with_layout(lines: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """(file_name, line_no, text) and the layout of the line's file: header, n_fields, time_at, label_at.

    With ``sensors`` also places, see :func:`classified_lines`.  Lines of a file without a first line are left out.
    """
    headers = file_headers(lines)
    fields = F.col("header_fields")
    layout = [
        "header",
        F.size(fields).alias("n_fields"),
        _place(fields, TIME_FIELD).alias("time_at"),
        _place(fields, LABEL_FIELD).alias("label_at"),
        *([_sensor_places(fields, sensors).alias("places")] if sensors is not None else []),
    ]
    texts = lines.select("file_name", "line_no", _clean_line().alias("text"))
    usual = headers.groupBy("header").count().orderBy(F.desc("count"), "header").limit(1).collect()
    if not usual:
        return texts.join(headers.select("file_name", *layout), "file_name")
    same_header = headers.where(F.col("header") == usual[0]["header"]).select("file_name")
    others = lines.select("file_name").distinct().join(same_header, "file_name", "left_anti")
    known = texts.withColumn("header", F.lit(usual[0]["header"])).withColumn("header_fields", F.split("header", ",", -1))
    if others.isEmpty():
        return known.select("file_name", "line_no", "text", *layout)
    marked = mark_possible_members(known, others, ["file_name"], "_other")
    apart = marked.where("_other").select("file_name", "line_no", "text").join(headers.select("file_name", *layout), "file_name")
    return marked.where("not _other").select("file_name", "line_no", "text", *layout).unionByName(apart)


def classified_lines(lines: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """Every line with a status: header, blank, good or bad.

    Columns: file_name, line_no, text (line without a trailing carriage return), fields
    (array), label_at (place of the outcome field), run_time, status and reason; with
    ``sensors`` also places, where each of those fields stands in the line (null if the
    line holds exactly the time, these sensors and the outcome, in this order).
    """
    kept = ["file_name", "line_no", "text", "label_at", *(["places"] if sensors is not None else [])]
    # Separate steps: a later one uses what an earlier one computed once.
    split = lines_with_layout(lines, sensors).select(*kept, "header", "n_fields", "time_at", F.split("text", ",", -1).alias("fields"))
    time_text = F.trim(F.try_element_at("fields", F.when(F.col("time_at") > 0, F.col("time_at"))))
    timed = split.select("*", _parse_time(time_text).alias("run_time"))
    wrong_count = F.size("fields") != F.col("n_fields")
    status = (
        F.when(F.col("text") == F.col("header"), F.lit("header"))
        .when(F.trim("text") == "", F.lit("blank"))
        .when(wrong_count | F.col("run_time").isNull(), F.lit("bad"))
        .otherwise(F.lit("good"))
    )
    reason = F.when(wrong_count, F.lit(REASON_FIELD_COUNT)).otherwise(F.lit(REASON_BAD_TIME))
    marked = timed.select(*kept, "fields", "run_time", status.alias("status"), reason.alias("reason"))
    return marked.withColumn("reason", F.when(F.col("status") == "bad", F.col("reason")))


def _place(fields: Column, name: str) -> Column:
    return F.array_position(fields, F.lit(name)).cast("int")


def _sensor_places(fields: Column, sensors: list[str]) -> Column:
    names = F.array(*map(F.lit, sensors)) if sensors else F.array().cast("array<string>")
    usual = F.concat(F.array(F.lit(TIME_FIELD)), names, F.array(F.lit(LABEL_FIELD)))
    return F.when(fields != usual, F.transform(names, lambda n: F.array_position(fields, n).cast("int")))


def _parse_time(t: Column) -> Column:
    """timestamp_ntz from the accepted layout; null when the text does not match."""
    return F.when(t.rlike(TIME_PATTERN), F.translate(t, "T", " ").try_cast("timestamp_ntz"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines: file_name, line_no, reason, line (without trailing CR)."""
    c = classified_lines(lines)
    return c.where(F.col("status") == "bad").select("file_name", "line_no", "reason", F.col("text").alias("line"))


def _cells(fields: Column) -> Column:
    """All cells of a line as doubles, parsed in one array expression.

    A cell that is empty, a missing-value token (NA, N/A, #N/A, null, None),
    stray text or NaN becomes null; ``inf`` stays an infinite reading.
    """
    return F.transform(fields, lambda x: F.nanvl(F.trim(x).try_cast("double"), F.lit(None).cast("double")))


def _label(value: Column) -> Column:
    return F.trim(value).try_cast("int")


def ingest(lines: DataFrame) -> DataFrame:
    """Good export lines as runs: file_name, line_no, run_time, s0..sN, pass_fail.

    Each line is one run identified by (file_name, line_no); a line sent twice is
    two runs.  Cells are mapped by name through the file's own header.
    """
    sensors = sensor_fields(lines)
    good = classified_lines(lines, sensors).where(F.col("status") == "good")
    label = F.try_element_at("fields", F.when(F.col("label_at") > 0, F.col("label_at")))
    cells = good.select("file_name", "line_no", "run_time", "places", _label(label).alias("pass_fail"), _cells(F.col("fields")).alias("cells"))
    in_order = F.transform("places", lambda p: F.get("cells", p - 1))
    values = cells.select(
        "file_name",
        "line_no",
        "run_time",
        "pass_fail",
        F.when(F.col("places").isNull(), F.slice("cells", 2, len(sensors))).otherwise(in_order).alias("values"),
    )
    columns = [F.get("values", F.lit(i)).alias(canonical_name(f)) for i, f in enumerate(sensors)]
    return values.select("file_name", "line_no", "run_time", *columns, "pass_fail")


def lines_from_files(spark, path: str) -> DataFrame:
    """CSV export files on storage as (file_name, line_no, line) rows.

    A large file is read in splits by several tasks.  Lines are numbered inside each
    split, then moved on by the lines of the file's earlier splits.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    rows = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"), F.min("order").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("order") - F.col("first") + 1
    return rows.join(splits, ["file_name", "split"]).select("file_name", number.cast("int").alias("line_no"), "line")


def read_runs_csv(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV export files with the same rules as the lines table.

    Returns (runs, bad): the runs as :func:`ingest` gives them and the
    quarantined lines as :func:`bad_lines` gives them.
    """
    lines = lines_from_files(spark, path)
    return ingest(lines), bad_lines(lines)


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: good lines (rows_loaded) and quarantined lines (rows_quarantined)."""
    c = classified_lines(lines)
    return c.groupBy("file_name").agg(
        F.count_if(F.col("status") == "good").cast("long").alias("rows_loaded"),
        F.count_if(F.col("status") == "bad").cast("long").alias("rows_quarantined"),
    )
