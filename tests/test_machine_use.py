"""Cleaned readings, energy, effectiveness and defect trends, against result SQL and worked samples."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import cleaning, trends, usage
from shopfloor.plans import ingest, reporting
from shopfloor.schema import READING_COLUMNS, READING_SCHEMA
from tests.frames import assert_same_rows, duck, duck_frames, rows

JOBS = {
    ingest.clean_telemetry: cleaning.CLEAN_READINGS_SQL,
    reporting.machine_oee: usage.MACHINE_OEE_SQL,
    reporting.machine_energy_use: usage.ENERGY_USE_SQL,
    reporting.defect_level_shifts: trends.DEFECT_LEVEL_SHIFTS_SQL,
    reporting.defect_early_signs: trends.DEFECT_EARLY_SIGNS_SQL,
}
DAY = dt.datetime(2025, 3, 4)
HOURS = [("Morning", "06:00", "14:00"), ("Evening", "14:00", "22:00"), ("Night", "22:00", "06:00")]


def _readings(spark, cases):
    """Made-up readings of ``(machine, minutes after midnight, {column: value})``."""
    usual = dict(zip(READING_COLUMNS[1:7], (70.0, 14.0, 0.3, 40.0, 90.0, 1.0)), shift="Morning")
    data = [{**usual, "machine_id": m, "timestamp": DAY + dt.timedelta(minutes=at), **values} for m, at, values in cases]
    return spark.createDataFrame([tuple(row[c] for c in READING_COLUMNS) for row in data], READING_SCHEMA)


def _hours(spark, hours=HOURS):
    return spark.createDataFrame(hours, "shift string, start_time string, end_time string")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_match_sql(spark, sf001, data_root, job):
    for folder in (sf001, os.path.join(data_root, "odd")):
        if os.path.isdir(folder):
            found = job(spark, folder)
            want = duck(folder, JOBS[job], ("readings", "shift_hours"))
            assert found.columns == list(want.columns)
            assert_same_rows(rows(found), rows(want))


def test_cleaning_is_final_and_ignores_copies_and_spelling(spark, workdir, sf0001):
    clean = ingest.clean_telemetry(spark, sf0001, workdir)
    raw, hours = reporting.readings(spark, sf0001), spark.read.parquet(f"{sf0001}/shift_hours.parquet")
    assert_same_rows(rows(cleaning.clean_readings(clean, hours)), rows(clean))
    shouted = raw.withColumn("shift", F.concat(F.lit("  "), F.upper("shift"))).union(raw.select(*READING_COLUMNS))
    assert_same_rows(rows(cleaning.clean_readings(shouted, hours)), rows(clean))
    aside = spark.read.parquet(f"{workdir}/unusable")
    assert aside.count() == raw.where("machine_id is null or timestamp is null").count()
    assert {r[0] for r in aside.select("reason").distinct().collect()} <= {"no machine", "no time", "no machine and no time"}


def test_values_no_sensor_measures_are_blanked(spark):
    inf, nan = float("inf"), float("nan")
    frame = _readings(spark, [
        (1, 0, {"temperature": 999.9, "pressure": -1.0, "vibration": inf, "production_rate": 100.1, "defect_rate": nan, "shift": "Nacht"}),
        (2, 0, {"temperature": -5.0, "pressure": 0.0, "power_consumption": -inf, "production_rate": 100.0, "shift": " NIGHT "}),
    ])
    names = _hours(spark, [*HOURS, ("night", "22:00", "06:00")])
    found = {r["machine_id"]: tuple(r)[1:7] + (r["shift"],) for r in cleaning.clean_readings(frame, names).collect()}
    assert found == {1: (None, None, None, 40.0, None, None, None), 2: (-5.0, 0.0, 0.3, None, 100.0, 1.0, "Night")}


def test_energy_is_split_at_midnight_and_never_estimated(spark):
    kw = lambda power: {"power_consumption": power}
    frame = _readings(spark, [
        (7, -10, kw(30.0)), (7, 10, kw(60.0)), (7, 10, kw(60.0)), (7, 10, kw(120.0)), (7, 20, kw(float("nan"))), (7, 40, kw(12.0)),
        (7, 71, kw(12.0)), (8, 0, kw(5.0)), (9, 0, kw(6.0)), (9, 240, kw(6.0)), (9, 250, kw(0.0)),  # 240 minutes is the edge of a slot
    ])
    found = {(r["machine_id"], r["day"].day): (r["measured_hours"], r["energy_kwh"]) for r in usage.energy_use(frame).collect()}
    assert found == {(7, 3): (0.166667, 5.0), (7, 4): (0.666667, 50.0), (9, 4): (0.166667, 1.0)}


def test_effectiveness_of_a_run_past_midnight(spark):
    good = {"production_rate": 80.0, "defect_rate": 10.0}
    frame = _readings(spark, [
        *((7, at, good) for at in range(-120, 121, 30)),  # 22:00 to 02:00, half of the night shift
        (7, 120, {"production_rate": None, "defect_rate": float("nan")}), (7, 14 * 60, good), (8, 0, good),
    ])
    found = {(r["machine_id"], r["shift_date"].day, r["shift"]): tuple(r)[3:] for r in usage.machine_oee(frame, _hours(spark, HOURS * 2)).collect()}
    assert found == {
        (7, 3, "Night"): (0.5, 0.8, 0.9, 0.36), (7, 4, "Morning"): (0.0, None, None, 0.0), (7, 4, "Evening"): (0.0, 0.8, 0.9, 0.0),
        (8, 3, "Night"): (0.0, 0.8, 0.9, 0.0),
    }


def test_level_shift_takes_the_earliest_of_equal_cuts(spark):
    def days(machine, rates):
        return [(machine, day * 1440, {"defect_rate": rate}) for day, rate in enumerate(rates)]

    frame = _readings(spark, [
        *days(1, [1.0, 1.0, 1.0, 1.0, None, 3.0, 3.0, 3.0]),
        *days(2, [1.0, 2.0, 2.0, 1.0, 2.0, 2.0, 1.0]),  # reads the same from both ends
        *days(3, [1.0] * 9), *days(4, [1.0, 2.0, 3.0, 4.0, 5.0]), *days(5, [1.0, float("inf"), 3.0, 4.0, 5.0, 6.0]),
    ])
    found = {r["machine_id"]: ((r["changed_on"] - DAY.date()).days, *tuple(r)[2:]) for r in trends.defect_level_shifts(frame).collect()}
    assert found == {1: (5, 1.0, 3.0, 1.0), 2: (3, 1.666666667, 1.5, 0.027777778)}


def test_signs_are_found_at_their_lead(spark):
    rates = [1.0, 4.0, 2.0, 8.0, 5.0, 7.0, 1.0, 3.0]
    ahead = rates[2:] + [6.0, 2.0]  # the temperature tells the defect rate two hours later
    frame = _readings(spark, [(1, 60 * h, {"temperature": t, "defect_rate": r}) for h, (t, r) in enumerate(zip(ahead, rates))])
    found = {(r["measure"], r["lead_hours"]): (r["pairs"], r["correlation"]) for r in trends.defect_early_signs(frame).collect()}
    assert found["temperature", 2] == (6, 1.0) and abs(found["temperature", 0][1]) < 1
    assert found["pressure", 0] == (8, None) and ("pressure", 5) in found and ("pressure", 6) not in found


def test_no_readings(spark):
    none = spark.createDataFrame([], READING_SCHEMA)
    for frame in (none, _readings(spark, [(None, 0, {}), (7, 0, {"timestamp": None})])):
        for found in (
            cleaning.clean_readings(frame, _hours(spark)), usage.energy_use(frame), usage.machine_oee(frame, _hours(spark)),
            trends.defect_level_shifts(frame), trends.defect_early_signs(frame),
        ):
            assert found.collect() == []
    assert usage.machine_oee(_readings(spark, [(7, 0, {})]), _hours(spark).limit(0)).collect() == []
