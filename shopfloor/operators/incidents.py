"""Incidents: consecutive defect alert windows of a machine, taken together.

A machine in trouble raises an alert every 30 seconds; staff handle the trouble
once. Runs of alerts are first closed within each day and then joined across
days, so that a machine's whole history is never sorted window by window in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import utc_date
from shopfloor.operators.windows import WINDOW_ALERT_THRESHOLD, WINDOW_METRICS_30S_SQL


def _runs(spans: DataFrame, *keys: str) -> DataFrame:
    """Join successive spans of one key that are all in alert, or all not."""
    order = Window.partitionBy(*keys).orderBy("start")
    turned = ~F.col("alert").eqNullSafe(F.lag("alert").over(order))
    numbered = spans.withColumn("_turned", turned.cast("int")).withColumn("_run", F.sum("_turned").over(order))
    return (
        numbered.groupBy(*keys, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("windows").alias("windows"),
            F.max("peak").alias("peak"),
            F.bool_or("alert").alias("alert"),
        )
        .drop("_run")
    )


def alert_incidents(metrics: DataFrame, threshold: float = WINDOW_ALERT_THRESHOLD) -> DataFrame:
    """One row per incident of ``metrics`` (see ``window_metrics``).

    A machine's window is in alert if the mean defect rate of any shift in it is
    above ``threshold``. A window that is not in alert ends an incident
    (``recovered_at``); silence does not.
    """
    windows = (
        metrics.where(F.col("machine_id").isNotNull() & F.col("avg_defect_rate").isNotNull())
        .groupBy("machine_id", F.col("window_start").alias("start"))
        .agg(F.max("window_end").alias("end"), F.max("avg_defect_rate").alias("peak"))
        .withColumns({"windows": F.lit(1).cast("long"), "alert": F.col("peak") > threshold, "day": utc_date("start")})
    )
    runs = _runs(_runs(windows, "machine_id", "day"), "machine_id")
    following = F.lead("start").over(Window.partitionBy("machine_id").orderBy("start"))
    return runs.withColumn("recovered_at", following).where("alert").select(
        "machine_id",
        F.col("start").alias("incident_start"),
        F.col("end").alias("incident_end"),
        F.col("windows").alias("alert_windows"),
        F.col("peak").alias("peak_defect_rate"),
        "recovered_at",
    )


ALERT_INCIDENTS_SQL = f"""
WITH w AS (
  SELECT machine_id, window_start, max(window_end) AS window_end, max(avg_defect_rate) AS peak
  FROM ({WINDOW_METRICS_30S_SQL}) m
  WHERE machine_id IS NOT NULL AND avg_defect_rate IS NOT NULL
  GROUP BY 1, 2
), n AS (
  SELECT *, count(*) FILTER (WHERE peak <= 1.8) OVER o AS calm_before,
         lead(window_start) OVER o AS next_start, lead(peak) OVER o AS next_peak
  FROM w WINDOW o AS (PARTITION BY machine_id ORDER BY window_start)
)
SELECT machine_id, min(window_start) AS incident_start, max(window_end) AS incident_end,
       count(*) AS alert_windows, max(peak) AS peak_defect_rate,
       min(CASE WHEN next_peak <= 1.8 THEN next_start END) AS recovered_at
FROM n WHERE peak > 1.8
GROUP BY machine_id, calm_before
"""
