"""Ingestion and export jobs: CSV lines, JSON sensor lines, Parquet and CSV copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import alerts, cleaning
from shopfloor.plans.reporting import readings
from shopfloor.schema import READING_COLUMNS, READING_SCHEMA
from shopfloor.session import fresh_dir, load_table, spread
from shopfloor.sources import csv_lines, exports, json_lines


def csv_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load_table(spark, tables_dir, "metric_csv_lines").select(*csv_lines.LINE_COLUMNS))


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines read under the fixed schema, fields bound by position."""
    return csv_lines.typed_scan(csv_line_table(spark, tables_dir))


def ingest_csv(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Validate CSV lines and write the accepted rows as a typed Parquet table at
    ``out_path`` (which must not exist yet); returns the table as read back.

    Rows are clustered by file before writing so that a later read of one
    file's rows skips the other row groups.
    """
    classified = csv_lines.classify_lines(lines)
    rows = csv_lines.validated_rows(classified).sortWithinPartitions("file_name", "line_no")
    rows.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(rows.schema).parquet(out_path)


def csv_validated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines bound by header names; bad files and lines refused; the
    accepted rows written as a typed Parquet table and returned from it."""
    return ingest_csv(spark, csv_line_table(spark, tables_dir), fresh_dir(spark, "csv-ingest"))


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV input that validated ingest refuses, with the reason."""
    lines = csv_line_table(spark, tables_dir)
    return csv_lines.quarantine(lines, csv_lines.classify_lines(lines))


def csv_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV file: accepted or not, lines loaded and refused."""
    lines = csv_line_table(spark, tables_dir)
    return csv_lines.ingest_summary(lines, csv_lines.classify_lines(lines))


def json_stream_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor JSON lines parsed into typed readings."""
    lines = spread(load_table(spark, tables_dir, "sensor_json_lines"))
    keep = ["file_name", "line_no", "arrived_at"]
    return json_lines.parse_sensor_json(lines, keep=keep).select(*json_lines.JSON_STREAM_PARSE_COLUMNS)


def corrupt_stream_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor file, the lines that cannot be used as readings."""
    lines = spread(load_table(spark, tables_dir, "sensor_json_lines"))
    parsed = json_lines.parse_sensor_json(lines, keep=["file_name", "arrived_at", "line_no"])
    return json_lines.corrupt_records(parsed)


def warehouse_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Overwrite an unpartitioned Parquet copy of all readings; return the copy."""
    out_path = out_path or fresh_dir(spark, "warehouse")
    exports.export_parquet(readings(spark, tables_dir).select(*READING_COLUMNS), out_path)
    return spark.read.schema(READING_SCHEMA).parquet(out_path)


def quality_alert_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Overwrite one CSV file (with header) of the quality alerts; return its
    rows as read back under the reading schema."""
    out_path = out_path or fresh_dir(spark, "quality-alerts")
    exports.export_csv(alerts.quality_alerts(readings(spark, tables_dir)), out_path, single_file=True)
    return exports.read_exported_csv(spark, out_path)


def clean_telemetry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean readings to ``out_dir/readings`` and those that can't be used, with
    the reason, to ``out_dir/unusable``; return the clean ones. ``out_dir`` must be new."""
    out_dir = out_dir or fresh_dir(spark, "clean-telemetry")
    raw = readings(spark, tables_dir)
    clean = cleaning.clean_readings(raw, load_table(spark, tables_dir, "shift_hours"))
    cleaning.unusable_readings(raw).write.mode("errorifexists").parquet(f"{out_dir}/unusable")
    clean.write.mode("errorifexists").parquet(f"{out_dir}/readings")
    return spark.read.schema(READING_SCHEMA).parquet(f"{out_dir}/readings")
