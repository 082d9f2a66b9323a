"""The versioned table built from change requests equals a plain-Python replay."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from shopfloor.operators.versions import VersionedTable
from shopfloor.plans import versioning
from shopfloor.session import load_table
from tests.frames import assert_same_rows, rows
from tests.test_ingest import _norm, py_classify


def replay(requests, lines):
    """Apply the requests in order to plain lists; returns versions and refusals."""
    loaded, refused = py_classify(lines)
    bad_files = {r[0] for r in refused if r[3] == "bad_header"}
    by_file = {}
    for r in loaded:
        by_file.setdefault(r[0], []).append(tuple(r[2:]))
    versions, rejected, seen, content = [], [], set(), []
    for req in sorted(requests, key=lambda r: (r["requested_at"], r["change_id"])):
        cid = req["change_id"]
        if cid in seen:
            continue
        seen.add(cid)
        op = req["operation"]
        if op in ("OVERWRITE", "APPEND"):
            if req["source_file"] in bad_files:
                rejected.append((cid, "bad_header"))
                continue
            new = by_file.get(req["source_file"], [])
            content = list(new) if op == "OVERWRITE" else content + list(new)
        elif op in ("UPDATE", "DELETE"):
            def hit(r):
                return (req["machine_id"] is not None and r[0] == req["machine_id"]
                        and (req["shift"] is None or r[8] == req["shift"]))
            if op == "DELETE":
                content = [r for r in content if not hit(r)]
            else:
                content = [r[:6] + (req["new_defect_rate"],) + r[7:] if hit(r) else r for r in content]
        elif op == "RESTORE":
            earlier = [i for i, v in enumerate(versions) if req["as_of"] is not None and v[0] <= req["as_of"]]
            if not earlier:
                rejected.append((cid, "no_version_at_time"))
                continue
            content = list(versions[max(earlier)][2])
        versions.append((req["requested_at"], "WRITE" if op in ("OVERWRITE", "APPEND", "RESTORE") else op, content))
    return versions, rejected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_build_equals_replay(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    requests = [r.asDict() for r in load_table(spark, folder, "table_changes").collect()]
    lines = [tuple(r) for r in load_table(spark, folder, "metric_csv_lines").select(
        "file_name", "line_no", "line").collect()]
    versions, rejected = replay(requests, lines)
    table = versioning.build_table(spark, folder)
    history = sorted((r["version"], r["timestamp"], r["operation"]) for r in table.history().collect())
    assert history == [(i, v[0], v[1]) for i, v in enumerate(versions)]
    assert sorted((r["change_id"], r["reason"]) for r in versioning.rejected_changes(table).collect()) == sorted(rejected)
    planned, refused = versioning.planned_log(spark, folder)
    assert_same_rows(rows(planned), rows(table.history()))
    assert_same_rows(rows(refused), rows(versioning.rejected_changes(table)))
    feed, copy = defaultdict(list), Counter()
    for version, _, change, copies, *row in rows(VersionedTable(spark, table.path).change_feed()):
        feed[version].append((tuple(row), copies if change == "insert" else -copies))
    for i, (_, _, content) in enumerate(versions):
        got = Counter(rows(table.read(i)))
        want = Counter(tuple(_norm(v) for v in r) for r in content)
        assert got == want, f"version {i}"
        for row, copies in feed[i]:
            copy[row] += copies
        assert +copy == want and min(copy.values(), default=0) >= 0, f"feed up to version {i}"
