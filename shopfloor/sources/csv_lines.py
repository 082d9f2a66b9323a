"""Batch CSV input, one row per text line.

Input is a DataFrame of ``(file_name, line_no, line)``: the raw lines of CSV
files with their 1-based line numbers (line 1 is the header). ``read_csv_lines``
builds it from files; tables that already hold lines can be used directly.

Two readers are offered:

* ``typed_scan`` binds fields by position, whatever the header says;
* ``classify_lines`` / ``validated_rows`` bind fields by the header's names,
  refuse files whose header is not the nine reading columns, and sort every
  data line into loaded, ``field_count`` or ``bad_value``.

All parsing is column expressions, evaluated where the lines are. The only
shuffle is the join of data lines to their file's header, which has one row
per file; Spark's adaptive execution broadcasts it when it is small and falls
back to a sort-merge join when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.parsing import (
    field_at,
    is_blank,
    parse_double,
    parse_int,
    parse_utc_timestamp,
    split_csv,
    strip_cr,
)
from shopfloor.schema import MEASURE_COLUMNS, READING_COLUMNS

LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` as ``(file_name, line_no, line)``.

    Large files are read in splits, by many tasks. A line's number is its place in
    its split plus the lines of the file's earlier splits, which are counted first:
    one row per split, joined back to the lines.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("file_name", "_start")
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    )
    return lines.join(splits, ["file_name", "_start"]).select(
        "file_name", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line"
    )


def _typed(raw: dict[str, Column]) -> list[Column]:
    """Typed reading columns from raw field texts; empty and ``NaN`` are null."""
    out = []
    for name in READING_COLUMNS:
        text = raw[name]
        # The patterns never match "" or "NaN", so those parse to null as well.
        if name == "machine_id":
            value = parse_int(text)
        elif name in MEASURE_COLUMNS:
            value = parse_double(text)
        elif name == "timestamp":
            value = parse_utc_timestamp(text)
        else:
            value = F.when(~is_blank(text), text)
        out.append(value.alias(name))
    return out


def typed_scan(lines: DataFrame) -> DataFrame:
    """Read lines under the fixed schema, binding fields by position.

    Line 1 of each file is skipped whatever it says, empty lines are skipped,
    missing fields are null and fields after the ninth are ignored. A field that
    does not parse as its type is null.
    """
    clean = lines.select("file_name", "line_no", strip_cr("line").alias("text")).where(
        (F.col("line_no") != 1) & (F.col("text") != "")
    )
    fields = clean.select("file_name", "line_no", split_csv("text").alias("f"))
    positioned = fields.select(
        "file_name", "line_no", *[field_at("f", i + 1).alias(f"raw_{n}") for i, n in enumerate(READING_COLUMNS)]
    )
    raw = {name: F.col(f"raw_{name}") for name in READING_COLUMNS}
    return positioned.select("file_name", "line_no", *_typed(raw))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names and whether they are accepted.

    A header is accepted when it is exactly the nine reading column names, in
    any order, each once.
    """
    expected = F.array_sort(F.array(*[F.lit(c) for c in READING_COLUMNS]))
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", strip_cr("line").alias("header"))
        .withColumn("names", F.split("header", ",", -1))
        .withColumn(
            "accepted",
            (F.size("names") == len(READING_COLUMNS)) & (F.array_sort("names") == expected),
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line (line_no > 1) with its file's verdict.

    Columns: ``file_name``, ``line_no``, ``line`` (carriage return removed),
    ``accepted`` (the file's header), ``status`` (``loaded``, ``field_count``,
    ``bad_value``, or ``rejected_file``) and the nine typed reading columns
    (bound by the header's names; null for lines that are not loaded).
    """
    headers = file_headers(lines).select("file_name", "names", "accepted")
    data = lines.select("file_name", "line_no", strip_cr("line").alias("line")).where(
        (F.col("line_no") > 1) & (F.col("line") != "")
    )
    split = data.join(headers, "file_name", "left").select(
        "file_name",
        "line_no",
        "line",
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        "names",
        split_csv("line").alias("f"),
    )
    # The raw field texts in the order of the schema. As one expression they keep the
    # code that Spark generates for a line small enough for the JVM to compile.
    texts = F.transform(
        F.array(*[F.lit(name) for name in READING_COLUMNS]),
        lambda name: field_at("f", F.array_position("names", name).cast("int")),
    )
    positioned = split.select("file_name", "line_no", "line", "accepted", F.size("f").alias("n_fields"), texts.alias("raw"))
    raw = {name: F.get("raw", F.lit(i)) for i, name in enumerate(READING_COLUMNS)}
    typed = positioned.select("*", *_typed(raw))
    # A non-empty field that failed to parse is a bad value.
    failed = [
        (~is_blank(raw[name])) & F.col(name).isNull() for name in READING_COLUMNS if name != "shift"
    ]
    any_failed = failed[0]
    for cond in failed[1:]:
        any_failed = any_failed | cond
    status = (
        F.when(~F.col("accepted"), "rejected_file")
        .when(F.col("n_fields") != len(READING_COLUMNS), "field_count")
        .when(F.coalesce(any_failed, F.lit(False)), "bad_value")
        .otherwise("loaded")
    )
    staged = typed.select("file_name", "line_no", "line", "accepted", status.alias("status"), *READING_COLUMNS)
    # Callers filter on ``status``. Pushed below the projections, such a filter
    # would inline every split and parse into its condition and parse each line
    # twice; rows that come out of a generator keep the filter above the parse.
    staged = staged.select(F.inline(F.array(F.struct(*staged.columns))))
    keep = F.col("status") == "loaded"
    return staged.select(
        "file_name",
        "line_no",
        "line",
        "accepted",
        "status",
        *[F.when(keep, F.col(c)).alias(c) for c in READING_COLUMNS],
    )


def validated_rows(classified: DataFrame) -> DataFrame:
    """Loaded lines as typed readings with their ``file_name`` and ``line_no``."""
    return classified.where(F.col("status") == "loaded").select("file_name", "line_no", *READING_COLUMNS)


def quarantine(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """What validated ingest refuses, with the reason.

    A rejected file is listed once, by its header (line 1, ``bad_header``);
    its other lines are not listed. Invalid data lines of accepted files are
    listed with ``field_count`` or ``bad_value``.
    """
    bad_headers = (
        file_headers(lines)
        .where(~F.col("accepted"))
        .select("file_name", F.lit(1).cast("int").alias("line_no"), F.col("header").alias("line"),
                F.lit("bad_header").alias("reason"))
    )
    bad_lines = classified.where(F.col("status").isin("field_count", "bad_value")).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )
    return bad_headers.unionByName(bad_lines)


def ingest_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: header accepted or not, data lines, loaded rows and errors."""
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum(F.when(F.col("status") == "loaded", 1).otherwise(0)).cast("bigint").alias("loaded_rows"),
        F.sum(F.when(F.col("status") == "field_count", 1).otherwise(0)).cast("bigint").alias("field_count_errors"),
        F.sum(F.when(F.col("status") == "bad_value", 1).otherwise(0)).cast("bigint").alias("bad_value_errors"),
    )
    headers = file_headers(lines).select("file_name", "accepted")
    zero = F.lit(0).cast("bigint")
    return headers.join(per_file, "file_name", "left").select(
        "file_name",
        "accepted",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("loaded_rows", zero).alias("loaded_rows"),
        F.coalesce("field_count_errors", zero).alias("field_count_errors"),
        F.coalesce("bad_value_errors", zero).alias("bad_value_errors"),
    )


def read_readings_csv(spark: SparkSession, path: str, validated: bool = True) -> DataFrame:
    """Typed readings from the CSV files under ``path``.

    ``validated=True`` binds fields by header name and keeps only valid lines of
    accepted files; ``validated=False`` binds by position and keeps every
    non-empty data line, with unparseable cells as null.
    """
    lines = read_csv_lines(spark, path)
    if validated:
        return validated_rows(classify_lines(lines)).select(*READING_COLUMNS)
    return typed_scan(lines).select(*READING_COLUMNS)
