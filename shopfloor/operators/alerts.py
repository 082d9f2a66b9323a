"""Quality and maintenance alerts.

Thresholds apply at different grains and stay separate parameters: a single
reading (quality, 2.0 %), a machine's mean (maintenance, 1.9 / 2.2 %). All
comparisons are strict and a null or NaN value never passes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import above, mean9
from shopfloor.schema import READING_COLUMNS

QUALITY_THRESHOLD = 2.0


def quality_alerts(readings: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
    """Every reading whose defect rate is strictly above ``threshold``.

    The comparison is pushed to the Parquet scan; repeated readings stay.
    """
    return readings.where(above("defect_rate", threshold)).select(*READING_COLUMNS)


def high_defect_machines(readings: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
    """Machines with at least one reading strictly above ``threshold``.

    A null machine id is one row if an unattributed reading qualifies.
    """
    return readings.where(above("defect_rate", threshold)).select("machine_id").distinct()


def distinct_values(frame: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of ``cols``; null is a value and all NaNs are one."""
    return frame.select(*cols).distinct()


def maintenance_candidates(
    readings: DataFrame, defect: float = 1.9, vibration: float = 0.34, temperature: float = 74.5
) -> DataFrame:
    """Machines whose mean defect rate, vibration or temperature exceeds a limit.

    The means keep the source column names. Outliers are averaged like any other
    value; a null mean never exceeds a limit.
    """
    means = readings.groupBy("machine_id").agg(
        mean9("defect_rate").alias("defect_rate"),
        mean9("vibration").alias("vibration"),
        mean9("temperature").alias("temperature"),
    )
    flagged = (
        (F.col("defect_rate") > defect) | (F.col("vibration") > vibration) | (F.col("temperature") > temperature)
    )
    return means.where(F.coalesce(flagged, F.lit(False)))


def maintenance_priority(candidates: DataFrame, urgent: float = 2.2, high: float = 1.9) -> DataFrame:
    """Adds ``maintenance_priority``: URGENT above ``urgent``, High above ``high``,
    otherwise (including a null mean defect rate) Medium."""
    return candidates.withColumn(
        "maintenance_priority",
        F.when(F.col("defect_rate") > urgent, "URGENT").when(F.col("defect_rate") > high, "High").otherwise("Medium"),
    )


QUALITY_ALERTS_SQL = """
SELECT machine_id, temperature, pressure, vibration, power_consumption, production_rate, defect_rate,
       "timestamp", shift
FROM readings
WHERE defect_rate > 2.0 AND NOT isnan(defect_rate)
"""

HIGH_DEFECT_MACHINES_SQL = """
SELECT DISTINCT machine_id FROM readings WHERE defect_rate > 2.0 AND NOT isnan(defect_rate)
"""

DISTINCT_MACHINE_DEFECTS_SQL = """
SELECT DISTINCT machine_id, defect_rate FROM readings
"""

MAINTENANCE_CANDIDATES_SQL = """
SELECT * FROM (
  SELECT machine_id,
         round(avg(CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END), 9) AS defect_rate,
         round(avg(CASE WHEN isnan(vibration) THEN NULL ELSE vibration END), 9)   AS vibration,
         round(avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END), 9) AS temperature
  FROM readings GROUP BY machine_id
) m
WHERE coalesce(defect_rate > 1.9 OR vibration > 0.34 OR temperature > 74.5, false)
"""

MAINTENANCE_PRIORITY_SQL = f"""
SELECT *,
       CASE WHEN defect_rate > 2.2 THEN 'URGENT' WHEN defect_rate > 1.9 THEN 'High' ELSE 'Medium' END
         AS maintenance_priority
FROM ({MAINTENANCE_CANDIDATES_SQL}) c
"""
