"""Report, alert, window and graph jobs over the stored readings.

Each job reads ``readings.parquet`` from the given folder; Spark prunes the scan
to the columns the job uses and pushes threshold filters into it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import alerts, baselines, forecast, gaps, graph, incidents, quality, reports, trends, usage, windows
from shopfloor.schema import READING_COLUMNS
from shopfloor.session import load_table


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "readings")


def reading_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count readings and distinct machines."""
    return reports.reading_profile(readings(spark, tables_dir))


def machine_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines ranked by mean defect rate, with mean sensor values and counts."""
    return reports.machine_performance(readings(spark, tables_dir))


def shift_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts compared by production, defect rate, power and active machines."""
    return reports.shift_performance(readings(spark, tables_dir))


def shift_machines_active_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift performance with a sketch-based count of active machines."""
    return reports.shift_performance_approx(readings(spark, tables_dir))


def daily_shift_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift performance per UTC calendar day."""
    return reports.daily_shift_performance(readings(spark, tables_dir))


def kpi_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production, quality and energy KPIs per shift and machine."""
    return reports.kpi_dashboard(readings(spark, tables_dir))


def shift_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts rated Excellent, Good or Needs Improvement from the dashboard."""
    return reports.shift_rating(reports.kpi_dashboard(readings(spark, tables_dir), ordered=False))


def overall_defect_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant-wide mean defect rate."""
    return reports.overall_defect_rate(readings(spark, tables_dir))


def reading_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` readings in a repeatable order."""
    return reports.reading_preview(readings(spark, tables_dir), n)


def adhoc_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``factory_telemetry`` and ``manufacturing_kpis`` for ad-hoc SQL
    and answer a sample question through them: each dashboard row next to the
    number of raw readings behind it."""
    reports.register_views(readings(spark, tables_dir))
    return spark.sql(
        """
        SELECT k.shift, k.machine_id, k.Quality_Defect_Rate, k.Total_Readings, t.readings
        FROM manufacturing_kpis k
        JOIN (SELECT shift, machine_id, count(*) AS readings
              FROM factory_telemetry GROUP BY shift, machine_id) t
          ON k.shift <=> t.shift AND k.machine_id <=> t.machine_id
        """
    )


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a defect rate above 2.0 %."""
    return alerts.quality_alerts(readings(spark, tables_dir))


def high_defect_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines with any single reading above 2.0 %."""
    return alerts.high_defect_machines(readings(spark, tables_dir))


def distinct_machine_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (machine, defect rate) pairs."""
    return alerts.distinct_values(readings(spark, tables_dir), "machine_id", "defect_rate")


def maintenance_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines whose mean defect rate, vibration or temperature is over a limit."""
    return alerts.maintenance_candidates(readings(spark, tables_dir))


def maintenance_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance candidates with an URGENT / High / Medium priority."""
    return alerts.maintenance_priority(alerts.maintenance_candidates(readings(spark, tables_dir)))


def window_metrics_batch(spark: SparkSession, tables_dir: str, duration: str = "30 seconds") -> DataFrame:
    """The stream's windowed machine metrics, computed over stored readings."""
    return windows.window_metrics(readings(spark, tables_dir), duration)


def window_alerts_batch(spark: SparkSession, tables_dir: str, duration: str = "30 seconds") -> DataFrame:
    """Windows whose mean defect rate is above 1.8 %, over stored readings."""
    return windows.window_alerts(windows.window_metrics(readings(spark, tables_dir), duration))


def daily_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed metrics with one-day (UTC calendar day) windows."""
    return windows.window_metrics(readings(spark, tables_dir), "1 day", crowded=True)


def machine_alert_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert windows per machine and day."""
    return windows.machine_alert_days(window_alerts_batch(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine vertices (High_Risk or Normal) and the three shift vertices."""
    return graph.graph_vertices(readings(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine-to-shift ``operates_in`` edges."""
    return graph.graph_edges(readings(spark, tables_dir))


def shift_machine_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shift, its machines."""
    return graph.shift_machines(graph.graph_edges(readings(spark, tables_dir)))


def high_risk_per_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines and high-risk machines per shift."""
    frame = readings(spark, tables_dir)
    return graph.high_risk_per_shift(graph.graph_vertices(frame), graph.graph_edges(frame))


def sensor_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, readings with physically impossible or NaN measures."""
    return quality.sensor_range_violations(readings(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once, with their copy counts."""
    return quality.duplicate_readings(readings(spark, tables_dir))


def machine_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than 30 minutes in which a machine sent no reading."""
    return gaps.reporting_gaps(readings(spark, tables_dir))


def shift_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose reported shift disagrees with the plant's shift hours."""
    readings, hours = (load_table(spark, tables_dir, name) for name in ("readings", "shift_hours"))
    return quality.shift_label_mismatch(readings.select(*READING_COLUMNS), hours)


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive alert windows of a machine as one incident: start, peak, recovery."""
    return incidents.alert_incidents(windows.window_metrics(readings(spark, tables_dir)))


def machine_baseline_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the range that is usual for their own machine."""
    return baselines.baseline_outliers(readings(spark, tables_dir))


def defect_rate_forecast(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Each machine's mean defect rate on a day, forecast from its earlier readings."""
    return forecast.defect_forecast(readings(spark, tables_dir), day)


def machine_oee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each machine was used in every run of a shift."""
    return usage.machine_oee(readings(spark, tables_dir), load_table(spark, tables_dir, "shift_hours"))


def machine_energy_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's measured hours and kilowatt-hours a day."""
    return usage.energy_use(readings(spark, tables_dir))


def defect_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day from which each machine made more or fewer defects."""
    return trends.defect_level_shifts(readings(spark, tables_dir))


def defect_early_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor values that move with later defect rates, by machine and hours ahead."""
    return trends.defect_early_signs(readings(spark, tables_dir))
