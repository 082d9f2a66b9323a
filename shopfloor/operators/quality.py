"""Data-quality reports on the readings themselves.

Faulty sensors and double delivery distort every KPI downstream: a stuck
thermometer reporting 999.9 raises a machine's mean temperature past the
maintenance limit, and a reading delivered twice counts twice. These reports
find both, per machine and per row, with one aggregate each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.schema import READING_COLUMNS

# Physically possible range of each measure, inclusive. Values outside the
# range, and NaN, are sensor faults; null is a missing value, not a fault.
VALID_RANGES = {
    "temperature": (-50.0, 300.0),
    "pressure": (0.0, 100.0),
    "vibration": (0.0, 50.0),
    "power_consumption": (0.0, 10_000.0),
    "production_rate": (0.0, 100.0),
    "defect_rate": (0.0, 100.0),
}


def _fault(name: str, ranges: dict[str, tuple[float, float]]):
    low, high = ranges[name]
    col = F.col(name)
    return col.isNotNull() & (F.isnan(col) | (col < low) | (col > high))


def sensor_range_violations(readings: DataFrame, ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Per machine with at least one faulty value: its readings, the readings
    with any fault, and the faults per measure."""
    ranges = ranges or VALID_RANGES
    faults = {name: _fault(name, ranges) for name in ranges}
    any_fault = None
    for cond in faults.values():
        any_fault = cond if any_fault is None else any_fault | cond
    per_machine = readings.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(any_fault.cast("int")).cast("bigint").alias("faulty_readings"),
        *[F.sum(cond.cast("int")).cast("bigint").alias(f"{name}_faults") for name, cond in faults.items()],
    )
    return per_machine.where(F.col("faulty_readings") > 0)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings that occur more than once, with their number of copies.

    Rows are compared on all nine columns; null equals null and all NaNs are
    one value. A row repeated very often is pre-aggregated on the map side.
    """
    return (
        readings.groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _fault_sql(name: str) -> str:
    low, high = VALID_RANGES[name]
    return f"({name} IS NOT NULL AND (isnan({name}) OR {name} < {low} OR {name} > {high}))"


SENSOR_RANGE_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT machine_id,
         count(*) AS readings,
         count(*) FILTER (WHERE {' OR '.join(_fault_sql(n) for n in VALID_RANGES)}) AS faulty_readings,
         {', '.join(f"count(*) FILTER (WHERE {_fault_sql(n)}) AS {n}_faults" for n in VALID_RANGES)}
  FROM readings GROUP BY machine_id
) m
WHERE faulty_readings > 0
"""

DUPLICATE_READINGS_SQL = f"""
SELECT {', '.join(f'"{c}"' for c in READING_COLUMNS)}, count(*) AS copies
FROM readings
GROUP BY ALL
HAVING count(*) > 1
"""


def shift_label_mismatch(readings: DataFrame, shift_hours: DataFrame) -> DataFrame:
    """Readings whose reported shift does not cover their time of day, with the
    ``expected_shift`` that does (the first by name; null if none).

    ``shift_hours`` has a row per shift of the plant, with UTC times ``HH:mm``; the
    end belongs to the next shift, and a shift whose end is not later than its start
    runs past midnight. Names are compared without outer spaces and case. Readings
    without a time or shift are left out.
    """
    def minute(text: str) -> int:
        hours, minutes = text.split(":")
        return int(hours) * 60 + int(minutes)

    at = F.pmod(F.unix_micros("timestamp"), F.lit(86_400_000_000)) / 60_000_000
    reported = F.lower(F.trim("shift"))
    expected, agrees = [F.lit(None).cast("string")], F.lit(False)
    # A plant has a handful of shifts.
    for row in shift_hours.distinct().collect():
        start, end = minute(row["start_time"]), minute(row["end_time"])
        covers = (at >= start) & (at < end) if start < end else (at >= start) | (at < end)
        expected.append(F.when(covers, F.lit(row["shift"])))
        agrees = agrees | (covers & (reported == row["shift"].strip(" ").lower()))
    return readings.where(F.col("timestamp").isNotNull() & F.col("shift").isNotNull() & ~agrees).withColumn(
        "expected_shift", F.array_min(F.array(*expected))
    )
