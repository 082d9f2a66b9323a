"""One clean table of readings for all reports.

Raw readings hold copies, shift names in several spellings and values that no
sensor can have measured. Reports that start from the cleaned table need no
rules of their own for these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.schema import MEASURE_COLUMNS, READING_COLUMNS

#: What a broken thermometer reports, in degrees.
STUCK_TEMPERATURE = 999.9


def _real(measure: str):
    value = F.col(measure)
    real = F.abs(value) < float("inf")  # NaN is larger than any number
    if measure == "temperature":
        return F.when(real & (value < STUCK_TEMPERATURE), value)
    if measure in ("production_rate", "defect_rate"):
        real &= value <= 100
    return F.when(real & (value >= 0), value)


def clean_readings(readings: DataFrame, shift_hours: DataFrame) -> DataFrame:
    """The distinct usable readings, with impossible values blanked and shifts named as in ``shift_hours``.

    A reading without machine or time is unusable. Shift names are compared without
    case and outer spaces; the first by code point is taken if the plant has several
    such names, and a name that the plant lacks becomes null. Cleaning a clean table
    changes nothing.
    """
    spelling = lambda name: F.lower(F.trim(name))
    names = shift_hours.groupBy(spelling("shift").alias("spelling")).agg(F.min("shift").alias("name"))
    return (
        readings.where("machine_id is not null and timestamp is not null")
        .join(names, spelling("shift") == F.col("spelling"), "left")
        .select("machine_id", *(_real(m).alias(m) for m in MEASURE_COLUMNS), "timestamp", F.col("name").alias("shift"))
        .distinct()
    )


def unusable_readings(readings: DataFrame) -> DataFrame:
    """Readings that ``clean_readings`` leaves out, as they came, with the ``reason``."""
    lacks = F.array(*(F.when(F.col(c).isNull(), F.lit(text)) for c, text in (("machine_id", "machine"), ("timestamp", "time"))))
    return readings.where("machine_id is null or timestamp is null").select(
        *READING_COLUMNS, F.concat(F.lit("no "), F.array_join(lacks, " and no ")).alias("reason")
    )


CLEAN_READINGS_SQL = f"""
WITH names AS (SELECT lower(trim(shift, ' ')) AS spelling, min(shift) AS name FROM shift_hours GROUP BY 1)
SELECT DISTINCT machine_id,
       CASE WHEN isfinite(temperature) AND temperature < {STUCK_TEMPERATURE} THEN temperature END AS temperature,
       CASE WHEN isfinite(pressure) AND pressure >= 0 THEN pressure END AS pressure,
       CASE WHEN isfinite(vibration) AND vibration >= 0 THEN vibration END AS vibration,
       CASE WHEN isfinite(power_consumption) AND power_consumption >= 0 THEN power_consumption END AS power_consumption,
       CASE WHEN isfinite(production_rate) AND production_rate BETWEEN 0 AND 100 THEN production_rate END AS production_rate,
       CASE WHEN isfinite(defect_rate) AND defect_rate BETWEEN 0 AND 100 THEN defect_rate END AS defect_rate,
       "timestamp", name AS shift
FROM readings LEFT JOIN names ON lower(trim(shift, ' ')) = spelling
WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL
"""
