"""Changes written together equal the same changes made one at a time."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from shopfloor.operators.change_batch import ChangeBatch
from shopfloor.operators.versions import VersionedTable
from shopfloor.schema import READING_COLUMNS, READING_SCHEMA
from tests.frames import rows

START = dt.datetime(2025, 6, 1)


def made_up_parts(spark):
    """Rows of three invented deliveries; the last is empty but for its name."""
    rng = random.Random(5)
    data = [
        (part, rng.choice([7, 8, None]), 60.0 + i % 4, 1.0, 0.1, 3.0, 9.0, rng.choice([None, 0.5, 2.5]), START, rng.choice(["Day", "Late", None]))
        for part in ("a", "b") for i in range(9)
    ]
    return spark.createDataFrame(data, "file_name string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING_SCHEMA))


def test_batches_equal_single_changes(spark, workdir):
    parts = made_up_parts(spark).cache()
    rng = random.Random(21)
    single = VersionedTable(spark, f"{workdir}/single", READING_SCHEMA)
    together = VersionedTable(spark, f"{workdir}/together", READING_SCHEMA)
    for size in (2, 9, 8):  # the first batch starts the table, the others continue it
        batch = ChangeBatch(together, parts, "file_name", ["machine_id", "shift"], "defect_rate")
        for _ in range(size):
            number = single.version_count()
            log = (START + dt.timedelta(days=number), 100 + number)
            kind = rng.choice(["overwrite", "append", "append", "update", "update", "delete", "restore"]) if number else "delete"
            part, where = rng.choice("abc"), rng.choice([None, (7, None), (7, "Day"), (8, "Late"), (8, None)])
            match = F.lit(False) if where is None else (F.col("machine_id") == where[0]) & (F.lit(where[1] is None) | (F.col("shift") == where[1]))
            if kind in ("overwrite", "append"):
                getattr(single, kind)(parts.where(F.col("file_name") == part).select(*READING_COLUMNS), *log)
                getattr(batch, kind)(part, *log)
            elif kind == "update":
                value = rng.choice([None, 4.0, float(number)])
                single.update(match, {"defect_rate": F.lit(value).cast("double")}, *log)
                batch.update(where, value, *log)
            elif kind == "delete":
                single.delete(match, *log)
                batch.delete(where, *log)
            else:
                version = rng.randrange(number)
                single.restore(version, *log)
                batch.restore(version, *log)
        batch.commit()
    assert rows(together.history()) == rows(single.history())
    again = VersionedTable(spark, together.path)
    for version in single.versions():
        assert Counter(rows(again.read(version))) == Counter(rows(single.read(version))), f"version {version}"
    assert Counter(rows(again.change_feed())) == Counter(rows(single.change_feed()))
    assert sorted(rows(again.purge(48))) == sorted(rows(single.purge(48)))
    assert Counter(rows(again.read())) == Counter(rows(single.read()))


def test_jobs_do_not_grow_with_changes(spark, workdir):
    parts = made_up_parts(spark).cache()
    parts.count()

    def jobs(changes: int) -> int:
        spark.sparkContext.setJobGroup(f"changes {changes}", "")
        try:
            batch = ChangeBatch(VersionedTable(spark, f"{workdir}/{changes}", READING_SCHEMA), parts, "file_name", ["machine_id", "shift"], "defect_rate")
            batch.overwrite("a")
            for n in range(changes):
                batch.update((7, None), float(n))
            batch.commit()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"changes {changes}"))

    assert jobs(24) == jobs(4)
