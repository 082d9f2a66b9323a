"""Reports, alerts, windows and graph against result SQL and hand-worked samples."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import alerts, baselines, forecast, gaps, graph, incidents, quality, reports
from shopfloor.plans import reporting, versioning
from shopfloor.schema import READING_SCHEMA
from tests.frames import assert_same_rows, duck, duck_frames, rows

SQL_CASES = [
    ("reading_profile", reporting.reading_profile, reports.READING_PROFILE_SQL),
    ("machine_performance", reporting.machine_performance, reports.MACHINE_PERFORMANCE_SQL),
    ("shift_performance", reporting.shift_performance, reports.SHIFT_PERFORMANCE_SQL),
    ("daily_shift_performance", reporting.daily_shift_performance, reports.DAILY_SHIFT_PERFORMANCE_SQL),
    ("kpi_dashboard", reporting.kpi_dashboard, reports.KPI_DASHBOARD_SQL),
    ("shift_rating", reporting.shift_rating, reports.SHIFT_RATING_SQL),
    ("overall_defect_rate", reporting.overall_defect_rate, reports.OVERALL_DEFECT_RATE_SQL),
    ("reading_preview", reporting.reading_preview, reports.READING_PREVIEW_SQL),
    ("quality_alerts", reporting.quality_alerts, alerts.QUALITY_ALERTS_SQL),
    ("high_defect_machines", reporting.high_defect_machines, alerts.HIGH_DEFECT_MACHINES_SQL),
    ("distinct_machine_defects", reporting.distinct_machine_defects, alerts.DISTINCT_MACHINE_DEFECTS_SQL),
    ("maintenance_candidates", reporting.maintenance_candidates, alerts.MAINTENANCE_CANDIDATES_SQL),
    ("maintenance_priority", reporting.maintenance_priority, alerts.MAINTENANCE_PRIORITY_SQL),
    ("graph_vertices", reporting.graph_vertices, graph.GRAPH_VERTICES_SQL),
    ("graph_edges", reporting.graph_edges, graph.GRAPH_EDGES_SQL),
    ("shift_machine_adjacency", reporting.shift_machine_adjacency, graph.SHIFT_MACHINE_ADJACENCY_SQL),
    ("high_risk_per_shift", reporting.high_risk_per_shift, graph.HIGH_RISK_PER_SHIFT_SQL),
    ("sensor_range_violations", reporting.sensor_range_violations, quality.SENSOR_RANGE_VIOLATIONS_SQL),
    ("duplicate_readings", reporting.duplicate_readings, quality.DUPLICATE_READINGS_SQL),
    ("machine_reporting_gaps", reporting.machine_reporting_gaps, gaps.MACHINE_REPORTING_GAPS_SQL),
    ("alert_incidents", reporting.alert_incidents, incidents.ALERT_INCIDENTS_SQL),
    ("machine_baseline_outliers", reporting.machine_baseline_outliers, baselines.BASELINE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_result_sql(spark, sf001, name, job, sql):
    got = job(spark, sf001)
    want = duck(sf001, sql)
    assert got.columns == list(want.columns)
    assert_same_rows(rows(got), rows(want))


def _ts(h, m=0, s=0, day=21):
    return dt.datetime(2026, 4, day, h, m, s)


# Invented presses: machine, temperature, vibration and defect rate of each reading.
# They read every 40 seconds from 06:00 on and change shift after the second reading.
PRESSES = {
    7: (66.0, 0.20, [0.25, 0.5, 0.75]),
    12: (69.5, 0.22, [1.5, 2.25, 2.25]),
    31: (68.0, 0.41, [1.0, 1.0]),
    58: (71.0, 0.24, [3.5, 1.75, 3.0, 2.75]),
}


def press_readings():
    return [
        (m, heat + i, 15.5 - i, shake, 30.0 + m, 90.0 + i, rate, _ts(6, 40 * i // 60, 40 * i % 60), "Morning" if i < 2 else "Evening")
        for m, (heat, shake, rates) in PRESSES.items()
        for i, rate in enumerate(rates)
    ]


@pytest.fixture(scope="module")
def presses(spark):
    return spark.createDataFrame(press_readings(), READING_SCHEMA)


def test_machine_means_worst_first(presses):
    got = reports.machine_performance(presses).collect()
    assert [r["machine_id"] for r in got] == [58, 12, 31, 7]
    for r in got:
        heat, _, rates = PRESSES[r["machine_id"]]
        assert r["readings_count"] == len(rates)
        assert r["avg_defect_rate"] == pytest.approx(sum(rates) / len(rates))
        assert r["avg_temp"] == pytest.approx(heat + (len(rates) - 1) / 2)


def test_shift_rating_averages_machines_and_rounds_half_up(spark):
    # Machine 1 reads twice, but both machines weigh the same.
    data = [(1, 70.0, 15.0, 0.2, 40.0, 91.25, 1.0, _ts(6), "Morning")] * 2 + [(2, 70.0, 15.0, 0.2, 40.25, 91.0, 1.25, _ts(6), "Morning")]
    kpis = reports.kpi_dashboard(spark.createDataFrame(data, READING_SCHEMA), ordered=False)
    row = reports.shift_rating(kpis).first()
    assert (row["avg_production"], row["avg_defect"], row["avg_power"]) == (91.13, 1.13, 40.13)
    assert row["performance_rating"] == "Excellent"


def test_maintenance_and_alerts(presses):
    listed = alerts.maintenance_priority(alerts.maintenance_candidates(presses)).collect()
    assert {r["machine_id"]: r["maintenance_priority"] for r in listed} == {58: "URGENT", 12: "High", 31: "Medium"}
    above = [(m, rate) for m, (_, _, rates) in PRESSES.items() for rate in rates if rate > 2.0]
    assert sorted((r["machine_id"], r["defect_rate"]) for r in alerts.quality_alerts(presses).collect()) == sorted(above)
    assert {r[0] for r in alerts.high_defect_machines(presses).collect()} == {m for m, _ in above}


def test_graph_of_presses(presses):
    edges = graph.graph_edges(presses)
    assert {r["dst"]: r["machines"] for r in graph.shift_machines(edges).collect()} == {1: [7, 12, 31, 58], 3: [7, 12, 58]}
    types = {r["id"]: r["type"] for r in graph.graph_vertices(presses).collect()}
    assert {m: types[m] for m in PRESSES} == {7: "Normal", 12: "High_Risk", 31: "Normal", 58: "High_Risk"}


# Odd rows made up for the test: null keys, NaN, outliers, strict thresholds.
ODD = [
    (1001, 70.0, 14.0, 0.30, 45.0, 98.0, 1.0, _ts(8), "Morning"),
    (1001, 70.0, 14.0, 0.30, 45.0, 98.0, 1.0, _ts(8), "Morning"),
    (1002, 999.9, -1.0, 0.30, 45.0, 98.0, 3.0, _ts(9), "Morning"),
    (None, 70.0, 14.0, 0.30, 45.0, 98.0, 2.5, None, "Morning"),
    (1003, float("nan"), 14.0, 0.34, 45.0, 98.0, float("nan"), _ts(10), " Morning"),
    (1003, 74.5, 14.0, 0.34, 45.0, 98.0, 1.9, _ts(10, 0, 30), None),
    (1004, None, None, None, None, None, None, _ts(11), "Night"),
    (1005, 70.0, 14.0, 0.30, 45.0, 98.0, 2.2, _ts(12), "morning"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, READING_SCHEMA)


def test_odd_rows_rules(odd):
    perf = {r["machine_id"]: r for r in reports.machine_performance(odd).collect()}
    assert perf[None]["readings_count"] == 1
    assert perf[1004]["avg_temp"] is None and perf[1004]["readings_count"] == 1
    assert perf[1003]["avg_temp"] == 74.5
    # Exactly at a limit does not qualify; NaN never does.
    cands = {r["machine_id"] for r in alerts.maintenance_candidates(odd).collect()}
    assert 1003 not in cands and 1002 in cands and None in cands
    kpi = {(r["shift"], r["machine_id"]): r["Total_Readings"] for r in reports.kpi_dashboard(odd).collect()}
    assert kpi[("Morning", None)] == 0 and kpi[("Morning", 1001)] == 2
    profile = reports.reading_profile(odd).first()
    assert (profile["readings"], profile["machines"]) == (8, 6)
    edges = {(r["src"], r["dst"]) for r in graph.graph_edges(odd).collect()}
    assert edges == {(1001, 1), (1002, 1)}


def test_preview_is_repeatable_and_ranked(spark, sf0001):
    first = [tuple(r) for r in reporting.reading_preview(spark, sf0001, 25).collect()]
    again = [tuple(r) for r in reporting.reading_preview(spark, sf0001, 25).collect()]
    assert first == again and [r[0] for r in first] == list(range(1, 26))


def test_vertex_collision_fails(spark):
    frame = spark.createDataFrame([(2, 70.0, 14.0, 0.3, 45.0, 98.0, 1.0, _ts(8), "Morning")], READING_SCHEMA)
    with pytest.raises(Exception, match="collides"):
        graph.graph_vertices(frame).collect()


def test_shift_vertices_always_present(spark):
    frame = spark.createDataFrame([], READING_SCHEMA)
    out = {r["id"]: (r["machines"], r["high_risk_machines"]) for r in
           graph.high_risk_per_shift(graph.graph_vertices(frame), graph.graph_edges(frame)).collect()}
    assert out == {1: (0, 0), 2: (0, 0), 3: (0, 0)}


def test_approximate_active_machines(spark, sf001):
    approx = {r["shift"]: r["machines_active"] for r in reporting.shift_machines_active_approx(spark, sf001).collect()}
    exact = {r["shift"]: r["machines_active"] for r in reporting.shift_performance(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.15 * n, 0) if n > 100 else approx[k] == n


def test_filters_reach_the_scan(spark, sf001):
    plan = reporting.quality_alerts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(defect_rate,2.0)" in plan
    plan = reporting.shift_performance(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<machine_id:int,power_consumption:double" in scan
    assert "temperature" not in scan and "vibration" not in scan


def test_summary_reports_equal_direct_reports(spark, sf001, odd):
    from shopfloor.operators import summary

    for frame in (reporting.readings(spark, sf001), odd):
        per_key = summary.machine_shift_summary(frame)
        pairs = [
            (summary.kpi_dashboard(per_key), reports.kpi_dashboard(frame, ordered=False)),
            (summary.machine_performance(per_key), reports.machine_performance(frame, ordered=False)),
            (summary.shift_performance(per_key), reports.shift_performance(frame, ordered=False)),
            (summary.maintenance_candidates(per_key), alerts.maintenance_candidates(frame)),
            (summary.graph_vertices(spark, per_key), graph.graph_vertices(frame)),
            (summary.graph_edges(per_key), graph.graph_edges(frame)),
        ]
        for derived, direct in pairs:
            assert derived.columns == direct.columns
            assert_same_rows(rows(derived), rows(direct))


def test_gaps_across_bucket_boundaries(spark):
    # Made-up readings: gaps inside an hour, across hours and across an empty day.
    base = dt.datetime(2025, 3, 3, 10, 0, 0)
    times = [0, 10, 50, 95, 96, 60 * 30, 60 * 30]  # minutes after base, one repeated
    frame = spark.createDataFrame(
        [(7, 70.0, 14.0, 0.3, 45.0, 98.0, 1.0, base + dt.timedelta(minutes=m), "Morning") for m in times]
        + [(8, 70.0, 14.0, 0.3, 45.0, 98.0, 1.0, base, "Morning")],
        READING_SCHEMA,
    )
    got = sorted((r["gap_start"], r["gap_end"], r["gap_minutes"]) for r in gaps.reporting_gaps(frame).collect())

    def at(minutes):
        return base + dt.timedelta(minutes=minutes)

    assert got == [(at(10), at(50), 40.0), (at(50), at(95), 45.0), (at(96), at(1800), 1704.0)]


def test_shift_labels_against_plant_hours(spark):
    hours = [("Morning", "06:00", "14:00"), ("Evening", "14:00", "22:00"), ("Night", "22:00", "06:00")]
    cases = [(_ts(6), " morning"), (_ts(14), "Morning"), (_ts(2), "NIGHT"), (_ts(5, 59, 59), "Spare"), (None, "Morning"), (_ts(7), None)]
    data = [(i, 70.0, 15.0, 0.2, 40.0, 95.0, 1.0, *case) for i, case in enumerate(cases)]
    found = quality.shift_label_mismatch(
        spark.createDataFrame(data, READING_SCHEMA), spark.createDataFrame(hours * 2, "shift string, start_time string, end_time string")
    )
    assert {r["machine_id"]: r["expected_shift"] for r in found.collect()} == {1: "Evening", 3: "Night"}


def test_forecast_uses_earlier_days_only(spark, sf001):
    frame = reporting.readings(spark, sf001)
    found = forecast.defect_forecast(frame)
    day = found.first()["day"]
    earlier = frame.where(F.col("timestamp") < F.lit(day).cast("timestamp"))
    again = forecast.defect_forecast(earlier, day)
    predicted = ["machine_id", "predicted_defect_rate"]
    assert_same_rows(rows(again.select(*predicted)), rows(found.select(*predicted)))
    assert again.where("actual_defect_rate is not null").count() == 0
    rate = F.nanvl("defect_rate", F.lit(None).cast("double"))
    means = earlier.where("machine_id is not null").groupBy("machine_id").agg(F.avg(rate).alias("mean")).where("mean is not null")
    assert means.count() == found.count()
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual_defect_rate")) ** 2))
    ours, plain = found.join(means, "machine_id").select(error("predicted_defect_rate"), error("mean")).first()
    assert ours <= 1.1 * plain


def test_forecast_of_nothing(spark):
    assert forecast.defect_forecast(spark.createDataFrame([], READING_SCHEMA)).collect() == []


def test_views_answer_sql(spark, presses):
    reports.register_views(presses)
    assert_same_rows(rows(spark.sql("SELECT * FROM factory_telemetry")), rows(presses))
    assert_same_rows(rows(spark.sql("SELECT * FROM manufacturing_kpis")), rows(reports.kpi_dashboard(presses)))


def test_dashboard_of_latest_version(spark, sf0001):
    latest = versioning.versioned_table_build(spark, sf0001).toPandas()
    found = versioning.kpi_dashboard_latest_version(spark, sf0001)
    assert_same_rows(rows(found), rows(duck_frames(reports.KPI_DASHBOARD_SQL, readings=latest)))
