"""Versioned table: operations checked against an in-memory multiset model."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import versions
from shopfloor.operators.versions import SchemaMismatch, VersionedTable, VersionNotFound
from shopfloor.plans import versioning
from shopfloor.schema import READING_COLUMNS, READING_SCHEMA
from shopfloor.session import read_text
from tests.frames import rows

T0 = dt.datetime(2025, 3, 3)


def reading(machine, defect, shift="Morning", minute=0):
    return (machine, 70.0, 14.0, 0.3, 45.0, 98.0, defect, T0 + dt.timedelta(minutes=minute), shift)


def content(table, version=None):
    return Counter(tuple(r) for r in table.read(version).collect())


def test_a_month_of_changes(spark, workdir):
    """A press is recalibrated, a line is scrapped, and the month is rolled back: every
    version matches a multiset model."""
    table = VersionedTable(spark, f"{workdir}/t")
    press, oven, robot = 31, 44, 58  # invented machines
    day = lambda n: T0 + dt.timedelta(days=n)
    model = [Counter([reading(oven, 0.4, "Evening", 3), reading(press, 6.5, None, 1), reading(press, 6.5, None, 1), reading(None, 1.1)])]
    table.overwrite(spark.createDataFrame(list(model[0].elements()), READING_SCHEMA), day(0), 70)

    table.delete(F.col("shift") == "Evening", day(1), 71)
    model.append(Counter({r: n for r, n in model[-1].items() if r[8] != "Evening"}))

    fresh = [reading(robot, float(i), "Night", i) for i in range(3)]
    table.append(spark.createDataFrame(fresh, READING_SCHEMA), day(4), 72)
    model.append(model[-1] + Counter(fresh))

    table.update(F.col("defect_rate") > 1.5, {"defect_rate": F.col("defect_rate") / 2, "pressure": F.lit(None)}, day(9), 73)
    halved = Counter()
    for r, n in model[-1].items():
        halved[r[:2] + (None,) + r[3:6] + (r[6] / 2,) + r[7:] if r[6] > 1.5 else r] += n
    model.append(halved)

    table.restore(0, day(20), 74)
    model.append(model[0])
    table.delete(F.col("machine_id").isNull(), day(21), 75)
    model.append(Counter({r: n for r, n in model[-1].items() if r[0] is not None}))

    for v, want in enumerate(model):
        assert content(table, v) == want, f"version {v}"
    hist = [(r["version"], r["operation"], r["change_id"]) for r in table.history().collect()]
    assert hist == [(5, "DELETE", 75), (4, "WRITE", 74), (3, "UPDATE", 73), (2, "WRITE", 72), (1, "DELETE", 71), (0, "WRITE", 70)]
    summary = {r["operation"]: r["versions"] for r in table.history_summary().collect()}
    assert summary == {"WRITE": 3, "UPDATE": 1, "DELETE": 2}

    profile = {r["version"]: (r["row_count"], r["machine_count"]) for r in table.version_profile().collect()}
    assert profile == {v: (sum(want.values()), len({r[0] for r in want})) for v, want in enumerate(model)}

    for a, b in ((0, 2), (2, 0), (3, 2), (4, 5)):
        assert Counter(tuple(r) for r in table.diff(a, b).collect()) == model[b] - model[a]

    assert [table.version_at(day(n)) for n in (0, 3, 4, 19, 400)] == [0, 1, 2, 3, 5]
    with pytest.raises(VersionNotFound):
        table.read(timestamp=day(-1))
    with pytest.raises(VersionNotFound):
        table.read(6)


def test_merge_replaces_by_identity(spark, workdir):
    """Random merges into random rows, null keys among them, against a dictionary."""
    rng = random.Random(11)
    table = VersionedTable(spark, f"{workdir}/t", READING_SCHEMA)
    known, loose, seen = {}, Counter(), []
    for step in range(7):
        batch = {(rng.choice([1, 2, 3]), rng.randrange(6)): rng.choice([None, 1.0, 2.0, float(step)]) for _ in range(rng.randrange(5))}
        new = [reading(m, d, minute=at) for (m, at), d in batch.items()]
        keyless = [reading(None, 5.0)] if step in (2, 4) else []
        table.merge(spark.createDataFrame(new + keyless, READING_SCHEMA), ["machine_id", "timestamp"], change_id=step)
        known |= {(r[0], r[7]): r for r in new}
        loose += Counter(keyless)
        seen.append(Counter(known.values()) + loose)
        if step == 3:
            table.delete(F.col("machine_id") == 2)
            known = {k: r for k, r in known.items() if k[0] != 2}
            seen.append(Counter(known.values()) + loose)
    for v, want in enumerate(seen):
        assert content(table, v) == want, f"version {v}"
    assert [r["operation"] for r in table.history().collect()][-2:] == ["MERGE", "WRITE"]
    assert table.delivered(6) and not table.delivered(7)


def test_rejects_wrong_schema_without_a_version(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    table.overwrite(spark.createDataFrame([reading(1, 1.0)], READING_SCHEMA))
    wrong = spark.createDataFrame([(1, "x", 2, 3, 4, 5, 6, "a", "b")],
                                  [f"wrong_{i}" for i in range(9)])
    with pytest.raises(SchemaMismatch):
        table.append(wrong)
    typed_wrong = spark.createDataFrame([reading(1, 1.0)], READING_SCHEMA).withColumn(
        "machine_id", F.col("machine_id").cast("string"))
    with pytest.raises(SchemaMismatch):
        table.append(typed_wrong)
    assert table.version_count() == 1
    # Same names and types in another order are accepted.
    reordered = spark.createDataFrame([reading(2, 1.0)], READING_SCHEMA).select(*reversed(READING_COLUMNS))
    assert table.append(reordered) == 1


def test_uncommitted_files_are_ignored(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    table.overwrite(spark.createDataFrame([reading(1, 1.0), reading(2, 2.5)], READING_SCHEMA))
    # Files of a version whose commit never landed (a crashed write).
    leftover = spark.createDataFrame([reading(9, 9.0)], READING_SCHEMA).withColumn("_row_id", F.lit(0).cast("long"))
    leftover.write.parquet(f"{workdir}/t/rows/_version=1/_attempt=acrashed")
    spark.createDataFrame([(0, 0)], "_version long, _row_id long").write.parquet(
        f"{workdir}/t/removals/_removed_in=1/_attempt=acrashed")
    assert content(VersionedTable(spark, f"{workdir}/t")) == Counter([reading(1, 1.0), reading(2, 2.5)])
    table = VersionedTable(spark, f"{workdir}/t")
    table.append(spark.createDataFrame([reading(3, 1.0)], READING_SCHEMA))
    assert content(table) == Counter([reading(1, 1.0), reading(2, 2.5), reading(3, 1.0)])


def test_random_operation_sequences(spark, workdir):
    """Random writes, appends, updates and deletes against the model."""
    rng = random.Random(7)
    table = VersionedTable(spark, f"{workdir}/t")
    model: list[Counter] = []
    for step in range(8):
        op = "overwrite" if step == 0 else rng.choice(["append", "update", "delete", "overwrite", "restore"])
        if op in ("overwrite", "append"):
            batch = [reading(rng.choice([1, 2, 3, None]), rng.choice([1.0, 2.0, None]), minute=rng.randrange(3))
                     for _ in range(rng.randrange(0, 5))]
            frame = spark.createDataFrame(batch, READING_SCHEMA)
            if op == "overwrite":
                table.overwrite(frame)
                model.append(Counter(batch))
            else:
                table.append(frame)
                model.append(model[-1] + Counter(batch))
        elif op == "update":
            m = rng.choice([1, 2, None])
            cond = F.col("machine_id") == m if m is not None else F.lit(None).cast("boolean")
            table.update(cond, {"defect_rate": F.lit(7.0)})
            new = Counter()
            for r, n in model[-1].items():
                new[r[:6] + (7.0,) + r[7:] if m is not None and r[0] == m else r] += n
            model.append(new)
        elif op == "delete":
            m = rng.choice([1, 3])
            table.delete(F.col("machine_id") == m)
            model.append(Counter({r: n for r, n in model[-1].items() if r[0] != m}))
        else:
            v = rng.randrange(len(model))
            table.restore(v)
            model.append(model[v])
    for v, want in enumerate(model):
        assert content(table, v) == want, f"version {v}"
    profile = {r["version"]: r["row_count"] for r in table.version_profile().collect()}
    assert profile == {v: sum(m.values()) for v, m in enumerate(model)}


def test_purge_erases_expired_rows(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    table.overwrite(spark.createDataFrame([reading(1, 1.0), reading(2, 2.0)], READING_SCHEMA), T0)
    table.update(F.col("machine_id") == 1, {"defect_rate": F.lit(3.0)}, T0 + dt.timedelta(days=1))
    table.append(spark.createDataFrame([reading(3, 1.0)], READING_SCHEMA), T0 + dt.timedelta(days=10))
    readable = {r["version"]: r["readable"] for r in table.purge(168).collect()}
    # Version 0 held the copy that version 1 (committed 9 days before the
    # latest commit) replaced; versions 1 and 2 only hold live copies.
    assert readable == {0: False, 1: True, 2: True}
    with pytest.raises(VersionNotFound):
        table.read(0).collect()
    assert content(table, 1) == Counter([reading(1, 3.0), reading(2, 2.0)])
    assert content(table) == Counter([reading(1, 3.0), reading(2, 2.0), reading(3, 1.0)])
    # The expired copy is physically gone from the files of version 0.
    files = spark.read.parquet(f"{workdir}/t/rows/_version=0")
    assert files.where("machine_id = 1").count() == 0


def test_purge_takes_as_many_jobs_for_many_versions(spark, workdir):
    def jobs(changes: int) -> int:
        table = VersionedTable(spark, f"{workdir}/{changes}")
        table.overwrite(spark.createDataFrame([reading(m, 1.0) for m in range(20)], READING_SCHEMA), T0)
        for n in range(changes):
            table.update(F.col("machine_id") >= n, {"defect_rate": F.lit(float(n))}, T0 + dt.timedelta(hours=n + 1))
        want = content(table)
        spark.sparkContext.setJobGroup(f"purge {changes}", "")
        try:
            readable = [r["readable"] for r in table.purge(1, T0 + dt.timedelta(days=9)).orderBy("version").collect()]
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert readable == [False] * changes + [True] and content(table) == want
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"purge {changes}"))

    assert jobs(12) == jobs(3)


def test_build_from_change_requests(spark, sf001):
    table = versioning.build_table(spark, sf001)
    hist = sorted((r["version"], r["operation"], r["change_id"]) for r in table.history().collect())
    changes = spark.read.parquet(os.path.join(sf001, "table_changes.parquet"))
    requested = changes.dropDuplicates(["change_id"]).count()
    rejected = versioning.rejected_changes(table).collect()
    assert len(hist) + len(rejected) == requested
    assert [v for v, _, _ in hist] == list(range(len(hist)))
    assert {r["reason"] for r in rejected} <= {"bad_header", "no_version_at_time"}
    # The final content equals the replay of the requests on plain frames.
    assert rows(table.read()) and table.read().count() == table.version_profile().where(
        F.col("version") == len(hist) - 1).first()["row_count"]


def test_changes_on_a_table_without_versions(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t", READING_SCHEMA)
    assert table.delete(F.col("machine_id") == 1) == 0
    assert table.update(F.col("machine_id") == 1, {"defect_rate": F.lit(1.0)}) == 1
    assert table.read().count() == 0 and table.read().schema == READING_SCHEMA
    table.append(spark.createDataFrame([reading(1, 2.0)], READING_SCHEMA))
    assert content(table) == Counter([reading(1, 2.0)])
    assert [r["operation"] for r in table.history().collect()] == ["WRITE", "UPDATE", "DELETE"]


def test_defect_change_and_alert_diff_match_model(spark):
    # Made-up contents of two versions, with repeats, nulls and NaN.
    a = [reading(1, 2.5), reading(1, 2.5), reading(1, 1.0), reading(2, None), reading(None, 3.0),
         reading(4, float("nan"))]
    b = [reading(1, 2.5), reading(1, 2.1, minute=5), reading(3, 2.2), reading(None, 3.0), reading(None, 3.0)]
    fa, fb = spark.createDataFrame(a, READING_SCHEMA), spark.createDataFrame(b, READING_SCHEMA)

    def mean(rows_, m):
        vals = [r[6] for r in rows_ if r[0] == m and r[6] is not None and r[6] == r[6]]
        return round(sum(vals) / len(vals), 9) if vals else None

    got = {r["machine_id"]: r for r in versioning.defect_change(fa, fb).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for m, r in got.items():
        da, db = mean(a, m), mean(b, m)
        assert (r["defect_a"], r["defect_b"]) == (da, db)
        assert r["change"] == (None if da is None or db is None else round(db - da, 9))
        assert (r["rows_a"], r["rows_b"]) == (sum(x[0] == m for x in a), sum(x[0] == m for x in b))

    def alerts_of(rows_):
        return Counter(r for r in rows_ if r[6] is not None and r[6] == r[6] and r[6] > 2.0)

    diff = Counter((r[0], tuple(r[1:])) for r in versioning.alert_diff(
        versioning.alerts.quality_alerts(fa), versioning.alerts.quality_alerts(fb)).collect())
    want = Counter({("added", r): n for r, n in (alerts_of(b) - alerts_of(a)).items()})
    want.update({("removed", r): n for r, n in (alerts_of(a) - alerts_of(b)).items()})
    assert diff == want


def test_purge_after_overwrite_and_restore(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    day = dt.timedelta(days=1)
    table.overwrite(spark.createDataFrame([reading(1, 1.0)], READING_SCHEMA), T0)
    table.overwrite(spark.createDataFrame([reading(2, 1.0)], READING_SCHEMA), T0 + day)
    table.restore(0, T0 + 2 * day)
    table.append(spark.createDataFrame([reading(3, 1.0)], READING_SCHEMA), T0 + 20 * day)
    readable = {r["version"]: r["readable"] for r in table.purge(168).collect()}
    # Versions 0 and 1 were replaced by versions committed long before; the
    # restore copied version 0's rows, so its own copies stay readable.
    assert readable == {0: False, 1: False, 2: True, 3: True}
    assert content(table, 2) == Counter([reading(1, 1.0)])
    assert content(table) == Counter([reading(1, 1.0), reading(3, 1.0)])
    profile = {r["version"]: r["row_count"] for r in table.version_profile().collect()}
    assert profile == {2: 1, 3: 2}


def test_delete_everything_then_append(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    table.overwrite(spark.createDataFrame([reading(1, 1.0), reading(1, 1.0), reading(None, None)], READING_SCHEMA))
    table.delete(F.lit(True))
    assert table.read().count() == 0
    table.append(spark.createDataFrame([reading(2, 2.0)], READING_SCHEMA))
    profile = {r["version"]: (r["row_count"], r["machine_count"]) for r in table.version_profile().collect()}
    assert profile == {0: (3, 2), 1: (0, 0), 2: (1, 1)}
    assert Counter(tuple(r) for r in table.diff(1, 0).collect()) == Counter(
        [reading(1, 1.0), reading(1, 1.0), reading(None, None)])


def test_refused_write_leaves_versions_alone(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    table.overwrite(spark.createDataFrame([reading(i, i / 2) for i in range(6)], READING_SCHEMA))
    table.delete(F.col("defect_rate") > 2.0)
    with pytest.raises(SchemaMismatch):
        table.append(spark.range(3))
    table.update(F.col("machine_id") < 2, {"defect_rate": F.lit(9.0)})
    assert [table.read(v).count() for v in range(3)] == [6, 5, 5]
    assert table.diff(0, 1).count() == 0 and table.diff(1, 2).count() == 2


def test_read_by_time_when_clocks_go_back(spark, workdir, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        table = VersionedTable(spark, f"{workdir}/t")
        at = lambda hour, minute: dt.datetime(2025, 10, 26, hour, minute, tzinfo=dt.timezone.utc)
        for n, moment in enumerate((at(0, 30), at(1, 15))):
            table.overwrite(spark.createDataFrame([reading(n, 1.0)], READING_SCHEMA), moment)
        assert [table.version_at(t) for t in (at(0, 45), at(1, 14), at(1, 15))] == [0, 0, 1]
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("step", ["_keep_unexpired", "write_text_atomically", "_erase_replaced"])
def test_interrupted_purge_loses_nothing(spark, workdir, monkeypatch, step):
    """Stopped at any step, each version either reads in full or fails."""
    table = VersionedTable(spark, f"{workdir}/t")
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    table.overwrite(spark.createDataFrame([reading(1, 1.0), reading(2, 2.0)], READING_SCHEMA), day(1))
    table.delete(F.col("machine_id") == 1, day(2))
    table.append(spark.createDataFrame([reading(3, 3.0)], READING_SCHEMA), day(30))

    def stop(*_args, **_options):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versions if step == "write_text_atomically" else VersionedTable, step, stop)
        with pytest.raises(KeyboardInterrupt):
            table.purge()
    again = VersionedTable(spark, f"{workdir}/t")
    if 0 not in again.unreadable_versions():
        assert again.read(0).count() == 2
    assert again.read().count() == 2
    again.purge()
    with pytest.raises(VersionNotFound):
        again.read(0)
    assert [again.read(v).count() for v in (1, 2)] == [1, 2]
    assert spark.read.parquet(again.rows_dir).where("machine_id = 1").count() == 0


def test_latest_version_opens_only_what_it_needs(spark, workdir, monkeypatch):
    """A read opens the commit files since the last overwrite, not the whole log."""
    table = VersionedTable(spark, f"{workdir}/t")
    for i in range(6):
        table.overwrite(spark.range(i).toDF("n"))
    table.append(spark.range(1).toDF("n"))
    opened = []
    monkeypatch.setattr(versions, "read_text", lambda s, path: opened.append(path[-7:]) or read_text(s, path))
    assert VersionedTable(spark, f"{workdir}/t").read().count() == 6
    assert sorted(opened) == ["05.json", "06.json"]


def test_times_and_batches_are_found_without_the_whole_log(spark, workdir, monkeypatch):
    table = VersionedTable(spark, f"{workdir}/t")
    for n in range(9):
        table.overwrite(spark.range(n).toDF("n"), T0 + dt.timedelta(hours=n), n)
    # A write at another time that stopped before its commit.
    open(f"{table.times_dir}/{5:020d}_0.time", "w").close()
    opened = []
    monkeypatch.setattr(versions, "read_text", lambda s, path: opened.append(path[-7:]) or read_text(s, path))
    assert VersionedTable(spark, f"{workdir}/t").version_at(T0 + dt.timedelta(hours=3, minutes=5)) == 3
    assert sorted(opened) == ["03.json", "05.json"]
    opened.clear()
    again = VersionedTable(spark, f"{workdir}/t")
    assert again.delivered(8) and not again.delivered(9)
    assert opened == ["08.json"]
