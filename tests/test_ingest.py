"""CSV and JSON ingestion against a brute-force line parser, and export round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pytest

from shopfloor.plans import ingest
from shopfloor.schema import READING_COLUMNS, READING_SCHEMA
from shopfloor.session import load_table
from shopfloor.sources import csv_lines, exports
from tests.frames import assert_same_rows, rows

INT_RE = re.compile(r"[+-]?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?")


def py_split(line: str) -> list[str]:
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def py_int(s):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def py_num(s):
    return float(s) if s is not None and NUM_RE.fullmatch(s) else None


def py_ts(s):
    m = TS_RE.fullmatch(s) if s is not None else None
    if not m:
        return None
    frac = (m.group(7) or ".")[1:].ljust(6, "0")
    try:
        return dt.datetime(*[int(m.group(i)) for i in range(1, 7)], int(frac))
    except ValueError:
        return None


def py_typed(raw: dict) -> tuple:
    out = []
    for name in READING_COLUMNS:
        v = raw.get(name)
        if name == "machine_id":
            out.append(py_int(v))
        elif name == "timestamp":
            out.append(py_ts(v))
        elif name == "shift":
            out.append(None if v in (None, "", "NaN") else v)
        else:
            out.append(py_num(v))
    return tuple(out)


def py_classify(lines):
    """Brute-force validated ingest: (loaded rows, quarantine rows)."""
    by_file = {}
    for f, n, text in lines:
        by_file.setdefault(f, {})[n] = text.removesuffix("\r")
    loaded, refused = [], []
    for f, content in by_file.items():
        header = content.get(1)
        names = header.split(",") if header is not None else []
        ok = len(names) == 9 and sorted(names) == sorted(READING_COLUMNS)
        if not ok:
            refused.append((f, 1, header, "bad_header"))
            continue
        for n, text in content.items():
            if n == 1 or text == "":
                continue
            fields = py_split(text)
            if len(fields) != 9:
                refused.append((f, n, text, "field_count"))
                continue
            raw = dict(zip(names, fields))
            typed = py_typed(raw)
            bad = any(
                raw[c] not in ("", "NaN") and v is None
                for c, v in zip(READING_COLUMNS, typed) if c != "shift"
            )
            if bad:
                refused.append((f, n, text, "bad_value"))
            else:
                loaded.append((f, n, *typed))
    return loaded, refused


@pytest.fixture(scope="module")
def csv_sample(spark, data_root):
    lines = load_table(spark, os.path.join(data_root, "sf0.01"), "metric_csv_lines")
    return lines, [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]


def test_typed_scan_matches_brute_force(csv_sample):
    lines, raw = csv_sample
    want = []
    for f, n, text in raw:
        text = text.removesuffix("\r")
        if n == 1 or text == "":
            continue
        fields = py_split(text)
        want.append((f, n, *py_typed(dict(zip(READING_COLUMNS, fields)))))
    assert_same_rows(rows(csv_lines.typed_scan(lines)), [tuple(_norm(v) for v in r) for r in want])


def _norm(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        import pandas as pd

        return pd.Timestamp(v)
    return v


def test_validated_ingest_matches_brute_force(spark, csv_sample, workdir):
    lines, raw = csv_sample
    loaded, refused = py_classify(raw)
    got = ingest.ingest_csv(spark, lines, f"{workdir}/rows")
    assert_same_rows(rows(got), [tuple(_norm(v) for v in r) for r in loaded])
    classified = csv_lines.classify_lines(lines)
    assert_same_rows(rows(csv_lines.quarantine(lines, classified)), [tuple(_norm(v) for v in r) for r in refused])
    summary = {r["file_name"]: r for r in csv_lines.ingest_summary(lines, classified).collect()}
    for f, s in summary.items():
        if s["accepted"]:
            assert s["loaded_rows"] + s["field_count_errors"] + s["bad_value_errors"] == s["data_lines"]
        else:
            assert s["loaded_rows"] == 0


# Lines made up for the test: a reordered header, a quoted field with a comma,
# carriage returns, bad cells, a short row and a file with a wrong header.
EDGE_LINES = [
    ("a.csv", 1, "timestamp,shift,machine_id,temperature,pressure,vibration,power_consumption,production_rate,defect_rate\r"),
    ("a.csv", 2, '2025-03-03T01:02:03.5,"Eve,ning",7,70.5,14.0,0.3,45,98.0,2.5\r'),
    ("a.csv", 3, "2025-03-03 01:02:04,Morning,8,NaN,14.0,0.3,45,98.0,\r"),
    ("a.csv", 4, "2025-03-03 01:02:05,Morning,x9,70.0,14.0,0.3,45,98.0,1.0"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "2025-03-03 01:02:06,Morning,10"),
    ("a.csv", 7, "2025-02-30 01:02:06,Morning,11,70.0,14.0,0.3,45,98.0,1.0"),
    ("b.csv", 1, "wrong_id,wrong_temp,wrong_pressure,wrong_vibration,wrong_power,wrong_rate,wrong_defect,wrong_timestamp,wrong_shift"),
    ("b.csv", 2, "1,2,3,4,5,6,7,2025-03-03 00:00:00,Morning"),
]


def test_edge_lines(spark):
    lines = spark.createDataFrame(EDGE_LINES, "file_name string, line_no int, line string")
    classified = csv_lines.classify_lines(lines)
    status = {(r["file_name"], r["line_no"]): r["status"] for r in classified.collect()}
    assert status == {
        ("a.csv", 2): "loaded",
        ("a.csv", 3): "loaded",
        ("a.csv", 4): "bad_value",
        ("a.csv", 6): "field_count",
        ("a.csv", 7): "bad_value",
        ("b.csv", 2): "rejected_file",
    }
    row = csv_lines.validated_rows(classified).where("line_no = 2").first()
    assert row["shift"] == "Eve,ning" and row["machine_id"] == 7 and row["power_consumption"] == 45.0
    assert row["timestamp"] == dt.datetime(2025, 3, 3, 1, 2, 3, 500000)
    row3 = csv_lines.validated_rows(classified).where("line_no = 3").first()
    assert row3["temperature"] is None and row3["defect_rate"] is None
    q = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_lines.quarantine(lines, classified).collect()}
    assert q == {("a.csv", 4): "bad_value", ("a.csv", 6): "field_count", ("a.csv", 7): "bad_value",
                 ("b.csv", 1): "bad_header"}
    # Positional binding ignores the header.
    typed = {(r["file_name"], r["line_no"]): r for r in csv_lines.typed_scan(lines).collect()}
    assert typed[("a.csv", 2)]["machine_id"] is None and typed[("a.csv", 6)]["temperature"] is None
    assert typed[("a.csv", 2)]["shift"] == "2.5" and typed[("b.csv", 2)]["machine_id"] == 1


def test_read_csv_files(spark, workdir):
    local = workdir
    os.makedirs(local, exist_ok=True)
    with open(f"{local}/x.csv", "w") as fh:
        fh.write(",".join(READING_COLUMNS) + "\n1,70.0,14.0,0.3,45.0,98.0,1.0,2025-03-03 00:00:00,Morning\n\n")
    got = sorted((r["line_no"], r["line"]) for r in csv_lines.read_csv_lines(spark, local).collect())
    assert got[0][0] == 1 and got[1] == (2, "1,70.0,14.0,0.3,45.0,98.0,1.0,2025-03-03 00:00:00,Morning")
    assert got[2] == (3, "")


def py_json(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for name in READING_COLUMNS:
        v = obj.get(name)
        if name == "machine_id":
            out.append(v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None)
        elif name == "timestamp":
            out.append(py_ts(v) if isinstance(v, str) else None)
        elif name == "shift":
            out.append(v if isinstance(v, str) else None)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(v)
            out.append(float(v) if ok else None)
    return out


# Bodies made up for the test.
JSON_EDGE = [
    '{"machine_id": 5, "temperature": "75.1", "defect_rate": NaN, "timestamp": "2025-03-03 18:05:52", "shift": "Evening"}',
    '{"machine_id": 5.0, "temperature": 75, "timestamp": "2025-03-03T18:05:52.123456", "firmware": "fw-1"}',
    '{"machine_id": 5, "temperature": 75.1, "shift"',
    '{"machine_id": 5, "timestamp": "2025-03-03 18:05:52+01:00"}',
    '{"machine_id": 6, "shift": 3, "note": "said \\"shift\\": \\"Morning\\""}',
]


GOOD = '{"machine_id": 1, "timestamp": "2025-03-03 06:00:00", "defect_rate": 9.0}'
BROKEN = [GOOD + tail for tail in ("]", "] junk", "],[", ",", " }", "]]", ',{"":""}] x', " " + GOOD)]


def test_exports_round_trip(spark, sf0001, workdir):
    source = load_table(spark, sf0001, "readings")
    copy = ingest.warehouse_export(spark, sf0001, f"{workdir}/wh")
    assert copy.schema == READING_SCHEMA
    assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0
    # Running it again replaces the copy instead of adding to it.
    again = ingest.warehouse_export(spark, sf0001, f"{workdir}/wh")
    assert again.count() == source.count()
    alerts_out = ingest.quality_alert_export(spark, sf0001, f"{workdir}/qa")
    files = [f for f in os.listdir(f"{workdir}/qa") if f.endswith(".csv")]
    assert len(files) == 1
    want = source.where("defect_rate > 2.0 AND NOT isnan(defect_rate)")
    assert alerts_out.exceptAll(want).count() == 0 and want.exceptAll(alerts_out).count() == 0


def test_csv_export_keeps_microseconds_and_empty_strings(spark, workdir):
    # Made-up readings with an empty shift, a leading space and a quote.
    frame = spark.createDataFrame(
        [
            (1, 70.0, None, 0.3, 45.0, 98.0, 2.5, dt.datetime(2025, 3, 3, 0, 0, 0, 123456), ""),
            (2, float("nan"), 14.0, 0.3, 45.0, 98.0, 2.5, None, ' say "hi", Morning'),
            (None, 70.0, 14.0, 0.3, 45.0, 98.0, 2.5, dt.datetime(2025, 3, 3), None),
        ],
        READING_SCHEMA,
    )
    exports.export_csv(frame, f"{workdir}/x")
    back = exports.read_exported_csv(spark, f"{workdir}/x")
    assert_same_rows(rows(back), rows(frame))


def test_read_readings_from_csv_files(spark, workdir):
    os.makedirs(workdir, exist_ok=True)
    # Made-up files: one with a reordered header, one with a wrong header.
    with open(f"{workdir}/a.csv", "w") as fh:
        fh.write("shift,machine_id,temperature,pressure,vibration,power_consumption,production_rate,defect_rate,timestamp\r\n")
        fh.write("Morning,7,70.0,14.0,0.3,45.0,98.0,2.5,2025-03-03 08:00:00\r\n")
        fh.write("Morning,x,70.0,14.0,0.3,45.0,98.0,2.5,2025-03-03 08:00:00\r\n")
    with open(f"{workdir}/b.csv", "w") as fh:
        fh.write("wrong_id,a,b,c,d,e,f,g,h\n8,70.0,14.0,0.3,45.0,98.0,2.5,2025-03-03 08:00:00,Evening\n")
    valid = csv_lines.read_readings_csv(spark, workdir).collect()
    assert [(r["machine_id"], r["shift"], r["defect_rate"]) for r in valid] == [(7, "Morning", 2.5)]
    positional = csv_lines.read_readings_csv(spark, workdir, validated=False)
    assert positional.count() == 3 and positional.where("machine_id = 8").count() == 1


def test_large_csv_file_is_read_by_several_tasks(spark, workdir):
    """Line numbers stay exact across splits, and both bindings read every line."""
    os.makedirs(workdir, exist_ok=True)
    data = [f"{i},70.0,14.0,0.3,45.0,98.0,1.0,2025-03-03 00:00:00,Morning" for i in range(2000)]
    with open(f"{workdir}/big.csv", "w") as fh:
        fh.write("\n".join([",".join(READING_COLUMNS), *data]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(workdir).rdd.getNumPartitions() > 5
        lines = csv_lines.read_csv_lines(spark, workdir)
        assert [r["line"] for r in lines.orderBy("line_no").collect()][1:] == data
        assert [r["line_no"] for r in lines.select("line_no").orderBy("line_no").collect()] == list(range(1, 2002))
        for validated in (True, False):
            got = csv_lines.read_readings_csv(spark, workdir, validated).select("machine_id").collect()
            assert sorted(r["machine_id"] for r in got) == list(range(2000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_code_for_csv_lines_is_compiled(spark, capsys):
    """The JVM only interprets methods of more than 8,000 bytes."""
    lines = spark.createDataFrame([("a.csv", 1, ",".join(READING_COLUMNS))], "file_name string, line_no int, line string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        csv_lines.classify_lines(lines).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
