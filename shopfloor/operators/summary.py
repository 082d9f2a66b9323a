"""One pass over the readings that serves every machine and shift report.

Most reports group the same readings by machine, by shift, or by both. At
scale each of them would scan the whole table and shuffle it on its key. The
machine-shift summary instead scans once and keeps, per (shift, machine), the
sums and counts that the means need, the reading counts and the high-defect
flag. It has one row per machine and shift (the fleet size times the shifts),
so every report derived from it is a small aggregate:

* the dashboard is the summary itself;
* machine and shift reports add up the sums and counts over the other key;
* active machines per shift are the non-null machine keys of that shift;
* machine graph vertices and edges are the machine keys and their shifts.

Means are ``sum / count`` over non-null, non-NaN values and are rounded to 9
decimals, like the direct reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import above, finite, round9
from shopfloor.operators import graph

SUMMED = ["temperature", "pressure", "vibration", "power_consumption", "production_rate", "defect_rate"]


def machine_shift_summary(readings: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per (shift, machine): ``rows``, ``timed_rows``, ``sum_<m>`` / ``n_<m>``
    for each measure, and ``high_defect`` (any reading above ``threshold``)."""
    sums = []
    for m in SUMMED:
        sums += [F.sum(finite(m)).alias(f"sum_{m}"), F.count(finite(m)).alias(f"n_{m}")]
    return readings.groupBy("shift", "machine_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("timestamp").alias("timed_rows"),
        *sums,
        F.max(F.when(above("defect_rate", threshold), 1).otherwise(0)).alias("high_defect"),
    )


def _mean(m: str):
    return round9(F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")))


def _row_mean(m: str):
    return round9(F.try_divide(F.col(f"sum_{m}"), F.col(f"n_{m}")))


def kpi_dashboard(summary: DataFrame) -> DataFrame:
    """The KPI dashboard, one row per (shift, machine) of the summary."""
    return summary.select(
        "shift",
        "machine_id",
        _row_mean("production_rate").alias("OEE_Production_Rate"),
        _row_mean("defect_rate").alias("Quality_Defect_Rate"),
        _row_mean("power_consumption").alias("Energy_Power_KW"),
        F.col("timed_rows").alias("Total_Readings"),
    )


def machine_performance(summary: DataFrame) -> DataFrame:
    """Machine report: means over all of a machine's readings, and its readings."""
    return summary.groupBy("machine_id").agg(
        _mean("temperature").alias("avg_temp"),
        _mean("pressure").alias("avg_pressure"),
        _mean("vibration").alias("avg_vibration"),
        _mean("production_rate").alias("avg_production_rate"),
        _mean("defect_rate").alias("avg_defect_rate"),
        F.sum("rows").alias("readings_count"),
    )


def shift_performance(summary: DataFrame) -> DataFrame:
    """Shift report; the summary has one row per machine and shift, so active
    machines are its non-null machine keys."""
    return summary.groupBy("shift").agg(
        _mean("production_rate").alias("avg_production_rate"),
        _mean("defect_rate").alias("avg_defect_rate"),
        _mean("power_consumption").alias("avg_power_kw"),
        F.count("machine_id").alias("machines_active"),
    )


def maintenance_candidates(
    summary: DataFrame, defect: float = 1.9, vibration: float = 0.34, temperature: float = 74.5
) -> DataFrame:
    """Machines whose mean defect rate, vibration or temperature exceeds a limit."""
    means = summary.groupBy("machine_id").agg(
        _mean("defect_rate").alias("defect_rate"),
        _mean("vibration").alias("vibration"),
        _mean("temperature").alias("temperature"),
    )
    flagged = (F.col("defect_rate") > defect) | (F.col("vibration") > vibration) | (F.col("temperature") > temperature)
    return means.where(F.coalesce(flagged, F.lit(False)))


def graph_vertices(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """Machine vertices from the summary's machine keys, plus the shift vertices."""
    per_machine = summary.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
        F.max("high_defect").alias("high")
    )
    return graph.vertices_from_flags(per_machine).unionByName(graph.shift_vertices(spark))


def graph_edges(summary: DataFrame) -> DataFrame:
    """One edge per (machine, known shift) key of the summary."""
    return graph.graph_edges(summary.select("machine_id", "shift"))
