"""Arrival-order reports over the stored feed equal a plain-Python replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shopfloor.plans import sensor_feed
from shopfloor.session import load_table
from tests.test_ingest import py_json

DELAY = dt.timedelta(minutes=10)


def _epoch(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def _feed(spark, folder):
    lines = load_table(spark, folder, "sensor_json_lines").collect()
    out = []
    for r in lines:
        p = py_json(r["body"]) or [None] * 9
        out.append((r["file_name"], r["line_no"], r["arrived_at"], p[0], p[6], p[7], p[8]))
    return out


def test_late_rows_equal_replay(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    feed = _feed(spark, folder)
    files = sorted({(a, f) for f, _, a, *_ in feed})
    latest, marks = None, {}
    for a, f in files:
        marks[f] = None if latest is None else latest - DELAY
        stamps = [ts for g, _, _, _, _, ts, _ in feed if g == f and ts is not None]
        if stamps:
            latest = max([latest, *stamps]) if latest is not None else max(stamps)
    want = set()
    for f, n, a, m, d, ts, s in feed:
        if ts is not None and marks[f] is not None:
            end = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(_epoch(ts) // 30 + 1) * 30)
            if end <= marks[f]:
                want.add((f, n, marks[f]))
    got = {(r["file_name"], r["line_no"], r["watermark"]) for r in sensor_feed.late_stream_rows(spark, folder).collect()}
    assert got == want and want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_withdrawn_alerts_equal_replay(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    feed = _feed(spark, folder)
    files = sorted({(a, f) for f, _, a, *_ in feed})
    by_file = {}
    for line in feed:
        by_file.setdefault(line[0], []).append(line)
    sums, first = {}, {}
    for a, f in files:
        for g, n, _, m, d, ts, s in by_file[f]:
            if ts is None:
                continue
            key = (_epoch(ts) // 30 * 30, m, s)
            total, count = sums.get(key, (0.0, 0))
            sums[key] = (total + (d or 0.0), count + (d is not None))
        for key, (total, count) in sums.items():
            if count and round(total / count, 9) > 1.8 and key not in first:
                first[key] = f
    want = {}
    for key, f in first.items():
        total, count = sums[key]
        if not (count and round(total / count, 9) > 1.8):
            want[key] = f
    got = {(_epoch(r["window_start"]), r["machine_id"], r["shift"]): r["first_alert_file"]
           for r in sensor_feed.withdrawn_stream_alerts(spark, folder).collect()}
    assert got == want
    if scale == "sf0.1":
        assert want, "the larger feed has alerts that late readings withdrew"
