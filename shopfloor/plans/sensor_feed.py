"""Jobs over the stored sensor feed (``sensor_json_lines``) in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.session import load_table, spread
from shopfloor.sources.json_lines import parse_sensor_json
from shopfloor.streaming import arrival


def parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = spread(load_table(spark, tables_dir, "sensor_json_lines"))
    return parse_sensor_json(lines, keep=["file_name", "line_no", "arrived_at"])


def late_stream_rows(spark: SparkSession, tables_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Lines the watermarked alert stream drops as too late."""
    return arrival.late_lines(parsed_feed(spark, tables_dir), delay)


def withdrawn_stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts the unwatermarked stream raised and later withdrew."""
    return arrival.withdrawn_alerts(parsed_feed(spark, tables_dir))


def stream_alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection latency of every alert the unwatermarked stream raised."""
    return arrival.alert_latency(parsed_feed(spark, tables_dir))
