"""Arrival-order analyses and the running maximum, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.scan import running_max_before
from shopfloor.plans import sensor_feed
from shopfloor.streaming import arrival

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def test_running_max_before(spark):
    rng = random.Random(3)
    data = [(i, rng.choice([None, rng.randrange(1000)])) for i in range(500)]
    frame = spark.createDataFrame(data, "k int, v int")
    got = {r["k"]: r["m"] for r in running_max_before(frame, ["k"], "v", "m", ranges=7).collect()}
    best = None
    for k, v in data:
        assert got[k] == best, k
        if v is not None:
            best = v if best is None else max(best, v)


def _brute_late(lines, delay=dt.timedelta(minutes=10)):
    files = sorted({(a, f) for f, _, a, _, _, _ in lines})
    latest = None
    marks = {}
    for a, f in files:
        marks[f] = None if latest is None else latest - delay
        for g, _, _, _, ts, _ in lines:
            if g == f and ts is not None:
                latest = ts if latest is None else max(latest, ts)
    late = set()
    for f, n, a, m, ts, d in lines:
        if ts is None or marks[f] is None:
            continue
        end = dt.datetime.fromtimestamp((int(ts.timestamp()) // 30 + 1) * 30, dt.timezone.utc).replace(tzinfo=None)
        if end <= marks[f]:
            late.add((f, n))
    return late


def _brute_withdrawn(lines, threshold=1.8):
    files = sorted({(a, f) for f, _, a, _, _, _ in lines})
    seen, first_alert = {}, {}
    for a, f in files:
        for g, n, _, m, ts, d in lines:
            if g != f or ts is None:
                continue
            start = int(ts.timestamp()) // 30 * 30
            key = (start, m, "Morning")
            s, c = seen.get(key, (0.0, 0))
            seen[key] = (s + (d or 0.0), c + (d is not None))
        for key, (s, c) in seen.items():
            if c and round(s / c, 9) > threshold and key not in first_alert:
                first_alert[key] = f
    out = {}
    for key, f in first_alert.items():
        s, c = seen[key]
        final = round(s / c, 9) if c else None
        if final is None or not final > threshold:
            out[key] = (f, final)
    return out


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up feed: four files, with late low readings that pull a window below
    # the alert threshold after it was raised, and lines without a time.
    rows = []
    files = [("f0", T0), ("f1", T0 + dt.timedelta(minutes=20)), ("f2", T0 + dt.timedelta(minutes=40)),
             ("f3", T0 + dt.timedelta(minutes=40))]
    rng = random.Random(5)
    for idx, (f, arrived) in enumerate(files):
        for n in range(40):
            lag = dt.timedelta(seconds=rng.choice([5, 20, 600, 1500, 2400]))
            ts = None if n == 0 else arrived - lag
            machine = rng.choice([1, 2, None])
            defect = rng.choice([0.5, 1.0, 2.5, 3.0, None])
            rows.append((f, n + 1, arrived, machine, ts, defect))
    # A window alerted by f0 and withdrawn by a late low reading in f2.
    rows.append(("f0", 100, files[0][1], 9, T0 - dt.timedelta(seconds=10), 3.0))
    rows.append(("f2", 100, files[2][1], 9, T0 - dt.timedelta(seconds=5), 0.1))
    return rows


def _frame(spark, feed):
    return spark.createDataFrame(
        feed, "file_name string, line_no int, arrived_at timestamp, machine_id int, timestamp timestamp, "
              "defect_rate double"
    ).withColumn("shift", F.lit("Morning")).withColumn("temperature", F.lit(70.0)).withColumn(
        "vibration", F.lit(0.3))


def test_late_lines_match_brute_force(spark, feed):
    got = {(r["file_name"], r["line_no"]) for r in arrival.late_lines(_frame(spark, feed)).collect()}
    assert got == _brute_late(feed)
    assert got, "the made-up feed has late lines"


def test_withdrawn_alerts_match_brute_force(spark, feed):
    got = {
        (int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()), r["machine_id"], r["shift"]):
            (r["first_alert_file"], r["final_avg_defect_rate"])
        for r in arrival.withdrawn_alerts(_frame(spark, feed)).collect()
    }
    want = _brute_withdrawn(feed)
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1])
    assert any(k[1] == 9 for k in got)


def test_feed_jobs_run(spark, sf001):
    late = sensor_feed.late_stream_rows(spark, sf001)
    assert late.where(F.col("timestamp").isNull()).count() == 0
    assert late.columns == ["file_name", "line_no", "arrived_at", "machine_id", "timestamp", "watermark"]
    withdrawn = sensor_feed.withdrawn_stream_alerts(spark, sf001)
    assert withdrawn.where(F.col("final_avg_defect_rate") > 1.8).count() == 0


def test_multiset_difference_with_hot_rows(spark):
    from collections import Counter

    from shopfloor.functions import multiset

    left = [("a", 1)] * 25 + [("b", None)] * 3 + [(None, 2)] * 2 + [("c", 3)]
    right = [("a", 1)] * 4 + [("b", None)] * 5 + [(None, 2)]
    lf = spark.createDataFrame(left, "k string, v int")
    rf = spark.createDataFrame(right, "k string, v int")
    got = Counter(tuple(r) for r in multiset.difference(lf, rf, ["k", "v"]).collect())
    assert got == Counter(left) - Counter(right)
    # A chunk size far below the repeat count still gives every copy once.
    counts = spark.createDataFrame([("x", 23), ("y", 0), ("z", 5)], "k string, n long")
    rep = Counter(r[0] for r in multiset.replicate(counts, "n", chunk=4).collect())
    assert rep == Counter({"x": 23, "z": 5})


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_running_max_with_many_rows(spark, reuse):
    """The result must not depend on whether Spark reuses a shuffle."""
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        frame = spark.range(20_000).select(F.col("id").alias("k"), F.pmod(F.xxhash64("id"), F.lit(1_000_000)).alias("v"))
        got = running_max_before(frame, ["k"], "v", "m", ranges=16).orderBy("k").collect()
        top = None
        for r in got:
            assert r["m"] == top
            top = r["v"] if top is None else max(top, r["v"])
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
