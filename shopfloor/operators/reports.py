"""KPI reports over the telemetry table.

Every report is one hash aggregate (partial aggregation on the map side, one
shuffle on the grouping key), so the amount shuffled is bounded by the number of
groups per partition, not by the number of readings. A hot machine or shift only
makes its partial aggregate busier; it never lands in one task as raw rows.

Rules shared by all reports:

* means skip null and NaN values and are rounded to 9 decimals;
* grouping keys are taken exactly as stored (``'Morning'`` and ``' Morning'``
  are different shifts) and a null key is a group of its own;
* report order is a presentation detail applied last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import mean9, round2, round9, utc_date
from shopfloor.schema import READING_COLUMNS


def reading_profile(readings: DataFrame) -> DataFrame:
    """Number of readings and of distinct machines (null counts as one machine).

    One scan: count per machine, then sum the counts and count the groups.
    """
    per_machine = readings.groupBy("machine_id").count()
    return per_machine.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("readings"),
        F.count(F.lit(1)).cast("bigint").alias("machines"),
    )


def machine_performance(readings: DataFrame, ordered: bool = True) -> DataFrame:
    """Per machine: mean sensor values, mean production and defect rate, and the
    number of readings (all rows, null measures and repeats included).

    Ordered worst defect rate first, ties by machine id.
    """
    out = readings.groupBy("machine_id").agg(
        mean9("temperature").alias("avg_temp"),
        mean9("pressure").alias("avg_pressure"),
        mean9("vibration").alias("avg_vibration"),
        mean9("production_rate").alias("avg_production_rate"),
        mean9("defect_rate").alias("avg_defect_rate"),
        F.count(F.lit(1)).alias("readings_count"),
    )
    if ordered:
        out = out.orderBy(F.col("avg_defect_rate").desc_nulls_last(), F.col("machine_id").asc_nulls_last())
    return out


def shift_performance(readings: DataFrame, ordered: bool = True) -> DataFrame:
    """Per shift: mean production rate, defect rate and power, and the exact
    number of distinct (non-null) machines active in it. Best defect rate first.
    """
    out = readings.groupBy("shift").agg(
        mean9("production_rate").alias("avg_production_rate"),
        mean9("defect_rate").alias("avg_defect_rate"),
        mean9("power_consumption").alias("avg_power_kw"),
        F.count_distinct("machine_id").alias("machines_active"),
    )
    if ordered:
        out = out.orderBy(F.col("avg_defect_rate").asc_nulls_last(), F.col("shift").asc_nulls_last())
    return out


def shift_performance_approx(readings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Shift performance where active machines are estimated with an HLL sketch.

    The sketch has a fixed size per group and merges across partitions, so the
    distinct count needs no second shuffle of (shift, machine) pairs. Small
    counts are kept exactly by the sketch's list mode; ``lg_config_k=12`` gives a
    relative standard error of about 1.6 %.
    """
    return readings.groupBy("shift").agg(
        mean9("production_rate").alias("avg_production_rate"),
        mean9("defect_rate").alias("avg_defect_rate"),
        mean9("power_consumption").alias("avg_power_kw"),
        F.hll_sketch_estimate(F.hll_sketch_agg("machine_id", lg_config_k)).alias("machines_active"),
    )


def daily_shift_performance(readings: DataFrame) -> DataFrame:
    """Shift performance per UTC calendar day; readings without a time are left out."""
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("day"), "shift")
        .agg(
            mean9("production_rate").alias("avg_production_rate"),
            mean9("defect_rate").alias("avg_defect_rate"),
            mean9("power_consumption").alias("avg_power_kw"),
            F.count_distinct("machine_id").alias("machines_active"),
        )
    )


def kpi_dashboard(readings: DataFrame, ordered: bool = True) -> DataFrame:
    """Per (shift, machine): mean production rate (reported as "OEE", although it
    is only the production rate), mean defect rate, mean power, and the number of
    readings that carry a timestamp. Best defect rate first.
    """
    out = readings.groupBy("shift", "machine_id").agg(
        mean9("production_rate").alias("OEE_Production_Rate"),
        mean9("defect_rate").alias("Quality_Defect_Rate"),
        mean9("power_consumption").alias("Energy_Power_KW"),
        F.count("timestamp").alias("Total_Readings"),
    )
    if ordered:
        out = out.orderBy(
            F.col("Quality_Defect_Rate").asc_nulls_last(),
            F.col("shift").asc_nulls_last(),
            F.col("machine_id").asc_nulls_last(),
        )
    return out


def shift_rating(kpis: DataFrame, excellent: float = 1.5, good: float = 2.0, ordered: bool = True) -> DataFrame:
    """Rate shifts from the dashboard's per-machine means.

    Each machine weighs the same whatever its reading count (a mean of means).
    Figures are shown to 2 decimals; the rating uses the 9-decimal defect mean:
    ``Excellent`` below ``excellent``, ``Good`` below ``good``, otherwise (and for
    a shift with no defect values) ``Needs Improvement``.
    """
    means = kpis.groupBy("shift").agg(
        round9(F.avg("OEE_Production_Rate")).alias("p9"),
        round9(F.avg("Quality_Defect_Rate")).alias("d9"),
        round9(F.avg("Energy_Power_KW")).alias("w9"),
    )
    out = means.select(
        "shift",
        round2("p9").alias("avg_production"),
        round2("d9").alias("avg_defect"),
        round2("w9").alias("avg_power"),
        F.when(F.col("d9") < excellent, "Excellent")
        .when(F.col("d9") < good, "Good")
        .otherwise("Needs Improvement")
        .alias("performance_rating"),
    )
    if ordered:
        out = out.orderBy(F.col("avg_defect").asc_nulls_last(), F.col("shift").asc_nulls_last())
    return out


def overall_defect_rate(readings: DataFrame) -> DataFrame:
    """Plant-wide mean defect rate as one row, to 2 decimals (via 9 decimals)."""
    return readings.agg(round2(mean9("defect_rate")).alias("avg_defect_rate"))


def reading_preview(readings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` readings in a total, repeatable order, with their rank.

    Order: time, machine, then the remaining columns in schema order, all
    ascending with nulls last (NaN sorts after every number). Spark plans the
    sort plus limit as a distributed top-k, so only ``n`` rows per partition
    travel; the rank is then numbered over those ``n`` rows.
    """
    keys = ["timestamp", "machine_id"] + [c for c in READING_COLUMNS if c not in ("timestamp", "machine_id")]
    order = [F.col(c).asc_nulls_last() for c in keys]
    top = readings.select(*READING_COLUMNS).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *READING_COLUMNS).orderBy("rank")


def register_views(readings: DataFrame, kpis: DataFrame | None = None) -> list[str]:
    """Expose readings and the KPI dashboard to ad-hoc SQL.

    Registers ``factory_telemetry`` (the readings) and ``manufacturing_kpis``
    (the dashboard) as session temporary views and returns their names.
    """
    readings.createOrReplaceTempView("factory_telemetry")
    dashboard = kpis if kpis is not None else kpi_dashboard(readings, ordered=False)
    dashboard.createOrReplaceTempView("manufacturing_kpis")
    return ["factory_telemetry", "manufacturing_kpis"]


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect) stating what each report returns.
# The readings table is visible as the view ``readings``.
# ---------------------------------------------------------------------------

READING_PROFILE_SQL = """
SELECT count(*) AS readings, count(DISTINCT coalesce(CAST(machine_id AS VARCHAR), '<null>')) AS machines
FROM readings
"""

MACHINE_PERFORMANCE_SQL = """
SELECT machine_id,
       round(avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END), 9)     AS avg_temp,
       round(avg(CASE WHEN isnan(pressure) THEN NULL ELSE pressure END), 9)        AS avg_pressure,
       round(avg(CASE WHEN isnan(vibration) THEN NULL ELSE vibration END), 9)       AS avg_vibration,
       round(avg(CASE WHEN isnan(production_rate) THEN NULL ELSE production_rate END), 9) AS avg_production_rate,
       round(avg(CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END), 9)     AS avg_defect_rate,
       count(*)                                              AS readings_count
FROM readings
GROUP BY machine_id
"""

SHIFT_PERFORMANCE_SQL = """
SELECT shift,
       round(avg(CASE WHEN isnan(production_rate) THEN NULL ELSE production_rate END), 9)   AS avg_production_rate,
       round(avg(CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END), 9)       AS avg_defect_rate,
       round(avg(CASE WHEN isnan(power_consumption) THEN NULL ELSE power_consumption END), 9) AS avg_power_kw,
       count(DISTINCT machine_id)                              AS machines_active
FROM readings
GROUP BY shift
"""

DAILY_SHIFT_PERFORMANCE_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE)              AS day,
       shift,
       round(avg(CASE WHEN isnan(production_rate) THEN NULL ELSE production_rate END), 9)   AS avg_production_rate,
       round(avg(CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END), 9)       AS avg_defect_rate,
       round(avg(CASE WHEN isnan(power_consumption) THEN NULL ELSE power_consumption END), 9) AS avg_power_kw,
       count(DISTINCT machine_id)                              AS machines_active
FROM readings
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

KPI_DASHBOARD_SQL = """
SELECT shift, machine_id,
       round(avg(CASE WHEN isnan(production_rate) THEN NULL ELSE production_rate END), 9)   AS OEE_Production_Rate,
       round(avg(CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END), 9)       AS Quality_Defect_Rate,
       round(avg(CASE WHEN isnan(power_consumption) THEN NULL ELSE power_consumption END), 9) AS Energy_Power_KW,
       count("timestamp")                                      AS Total_Readings
FROM readings
GROUP BY shift, machine_id
"""

SHIFT_RATING_SQL = f"""
WITH kpis AS ({KPI_DASHBOARD_SQL}),
means AS (
  SELECT shift,
         round(avg(OEE_Production_Rate), 9) AS p9,
         round(avg(Quality_Defect_Rate), 9) AS d9,
         round(avg(Energy_Power_KW), 9)     AS w9
  FROM kpis GROUP BY shift
)
SELECT shift,
       CAST(round(CAST(p9 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_production,
       CAST(round(CAST(d9 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_defect,
       CAST(round(CAST(w9 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_power,
       CASE WHEN d9 < 1.5 THEN 'Excellent' WHEN d9 < 2.0 THEN 'Good' ELSE 'Needs Improvement' END
         AS performance_rating
FROM means
"""

OVERALL_DEFECT_RATE_SQL = """
SELECT CAST(round(CAST(round(avg(CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END), 9) AS DECIMAL(38, 9)), 2) AS DOUBLE)
         AS avg_defect_rate
FROM readings
"""

READING_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" NULLS LAST, machine_id NULLS LAST, temperature NULLS LAST,
                                pressure NULLS LAST, vibration NULLS LAST, power_consumption NULLS LAST,
                                production_rate NULLS LAST, defect_rate NULLS LAST, shift NULLS LAST) AS INTEGER)
         AS rank,
       machine_id, temperature, pressure, vibration, power_consumption, production_rate, defect_rate,
       "timestamp", shift
FROM readings
QUALIFY rank <= 10
"""
