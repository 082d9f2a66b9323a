"""Many changes of a versioned table, written in a few jobs.

Each change is still a version of its own, with its own row copies, removals and
commit. What happens to a row depends only on when it was written and on the columns
that changes select rows by, so every row's copies follow from the list of changes:
they are made where the row is, and those of all versions are written together. The
number of jobs doesn't grow with the number of changes.
"""

from __future__ import annotations

import datetime as _dt
from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.versions import VersionedTable, _attempt_id, conform
from shopfloor.session import file_system, stored

EVENTS = "array<struct<version:bigint,written:boolean,edit:bigint,replaced:bigint>>"


def row_events(steps: list[tuple], keys: int) -> Callable:
    """A function that lists what the changes do to a row.

    ``steps`` has ``(version, kind, detail)`` in order: ``clear``, ``restore`` with the
    version restored, ``edit`` or ``delete`` with the values that select rows (None: any).
    The function takes the version that wrote a row, the one that removed it before these
    steps (or None) and the row's ``keys`` values. Each event has the version, whether
    that writes a copy, the edit which the copy shows (None: as first written) and the
    version of the copy it removes.
    """
    named = [{d[i] for _, kind, d in steps if kind in ("edit", "delete")} for i in range(keys)]
    chosen, known = {}, {}  # rows with equal values share their steps and events

    def relevant(*values) -> list[tuple]:
        def selects(wanted: tuple) -> bool:
            return all(w is None or w == v for w, v in zip(wanted, values, strict=True))

        return [s for s in steps if s[1] in ("clear", "restore") or selects(s[2])]

    def events(written: int, removed: int | None, *values) -> list[tuple]:
        # From each version in ``since`` on, the row is in the copy (version, edit), or gone.
        since, copies, found = [written], [(written, None)], []
        if removed is not None:
            since.append(removed)
            copies.append(None)
        if values not in chosen:
            chosen[values] = relevant(*values)
        for version, kind, detail in chosen[values]:
            if version <= written:
                continue
            now, after = copies[-1], None
            if kind == "restore":
                place = bisect_right(since, detail) - 1
                held = copies[place] if place >= 0 else None
                after = held and (version, held[1])
            elif kind == "edit" and now:
                after = (version, version)
            replaced = now[0] if now and kind in ("edit", "delete") else None
            if after or replaced is not None:
                found.append((version, after is not None, after and after[1], replaced))
            if after or now:
                since.append(version)
                copies.append(after)
        return found

    def of_row(written, removed, *values):
        key = (written, removed, *(v if v in n else None for v, n in zip(values, named, strict=True)))
        if key not in known:
            known[key] = events(*key)
        return known[key]

    return of_row


class ChangeBatch:
    """Collects changes of ``table``; ``commit`` writes them, a version for each.

    ``parts`` holds all rows that the changes may write; its column ``part`` says which
    belong together. Updates set the column ``edited`` and, like deletes, select rows by
    the values of the columns ``keys``.
    """

    def __init__(self, table: VersionedTable, parts: DataFrame, part: str, keys: list[str], edited: str):
        self.table, self.parts, self.part, self.keys, self.edited = table, parts, part, keys, edited
        self.schema = table._require_schema()
        conform(parts.select(*self.schema.fieldNames()), self.schema)
        self.first = table._next_version()
        self.steps: list[tuple] = []
        self.writes: list[tuple] = []
        self.edits: list[tuple] = []
        self.log: list[tuple] = []

    def _log(self, operation: str, committed_at: _dt.datetime | None, change_id: int | None, whole: bool = False) -> int:
        self.log.append((operation, committed_at, change_id, whole))
        return self.first + len(self.log) - 1

    def overwrite(self, part: str, committed_at: _dt.datetime | None = None, change_id: int | None = None) -> None:
        """Make the rows of a part the whole content."""
        version = self._log("WRITE", committed_at, change_id, whole=True)
        self.steps.append((version, "clear", None))
        self.writes.append((part, version))

    def append(self, part: str, committed_at: _dt.datetime | None = None, change_id: int | None = None) -> None:
        """Add the rows of a part, repeats included."""
        self.writes.append((part, self._log("WRITE", committed_at, change_id)))

    def update(self, where: tuple | None, value, committed_at: _dt.datetime | None = None, change_id: int | None = None) -> None:
        """Set the edited column on the rows with these key values; None selects no row."""
        version = self._log("UPDATE", committed_at, change_id)
        if where is not None:
            self.steps.append((version, "edit", where))
            self.edits.append((version, value))

    def delete(self, where: tuple | None, committed_at: _dt.datetime | None = None, change_id: int | None = None) -> None:
        """Remove the rows with these key values; None selects no row."""
        version = self._log("DELETE", committed_at, change_id)
        if where is not None:
            self.steps.append((version, "delete", where))

    def restore(self, version: int, committed_at: _dt.datetime | None = None, change_id: int | None = None) -> None:
        """Write the content of an earlier version, of this batch or before it, as a new one."""
        self.table._check_readable(version)
        self.steps.append((self._log("WRITE", committed_at, change_id, whole=True), "restore", version))

    def _sources(self) -> DataFrame:
        """The rows that the changes write or may touch, with the versions that wrote and
        removed them so far, and an id that their new copies share."""
        names = self.schema.fieldNames()
        spark = self.table.spark
        writes = spark.createDataFrame(self.writes, f"{self.part} string, _written long")
        rows = self.parts.join(writes, self.part).select(
            *names, "_written", F.lit(None).cast("long").alias("_removed"), F.lit(None).cast("long").alias("_old_id")
        )
        if self.first and self.steps:
            old = self.table.lifetimes("_row_id", *names)
            held = F.col("removed").isNull()
            for version in {d for _, kind, d in self.steps if kind == "restore" and d < self.first}:
                held = held | F.lit(version).between(F.col("written"), F.col("removed") - 1)
            rows = rows.union(old.where(held).select(*names, "written", "removed", "_row_id"))
        return stored(rows.withColumn("_row_id", F.monotonically_increasing_id()), "changes")

    def commit(self) -> None:
        """Write the copies and removals of all versions, then commit these in order."""
        if not self.log:
            return
        table, attempt, names = self.table, _attempt_id(), self.schema.fieldNames()
        listed = F.udf(row_events(self.steps, len(self.keys)), EVENTS)("_written", "_removed", *self.keys)
        sources = self._sources()
        new = F.col("_written") >= self.first
        events = sources.select("*", F.inline(listed))
        first = sources.where(new).select(*names, "_row_id", F.col("_written").alias("version"), F.lit(None).cast("long").alias("edit"))
        copies = first.union(events.where("written").select(*names, "_row_id", "version", "edit"))
        if self.edits:
            kind = self.schema[self.edited].dataType.simpleString()
            edits = table.spark.createDataFrame(self.edits, f"edit long, _value {kind}")
            value = F.when(F.col("edit").isNull(), F.col(self.edited)).otherwise(F.col("_value"))
            copies = copies.join(edits, "edit", "left").withColumn(self.edited, value)
        copies = copies.select(*names, "_row_id", F.col("version").alias("_version"), F.lit(attempt).alias("_attempt"))
        # By version, so that it has few files; a large one is still dealt to many tasks.
        copies = copies.repartitionByRange("_version", "_row_id")
        table._write_folders(copies.sortWithinPartitions("_version", "_attempt", *table.cluster_by), "append")
        if any(kind in ("edit", "delete") for _, kind, _ in self.steps):
            (
                events.where("replaced is not null")
                .select(
                    F.col("replaced").alias("_version"),
                    F.when(F.col("replaced") < self.first, F.col("_old_id")).otherwise(F.col("_row_id")).alias("_row_id"),
                    F.col("version").alias("_removed_in"),
                    F.lit(attempt).alias("_attempt"),
                )
                .repartitionByRange("_removed_in", "_row_id")
                .write.mode("append")
                .partitionBy("_removed_in", "_attempt")
                .parquet(table.removals_dir)
            )

        def written(path: str) -> str | None:
            found, fs = file_system(table.spark, path)
            return attempt if fs.exists(found) else None

        base, changes = table._base(self.first - 1) if self.first else 0, []
        for version, (operation, committed_at, change_id, whole) in enumerate(self.log, self.first):
            base = version if whole else base
            rows = written(table._rows_path(version, attempt)) if operation != "DELETE" else None
            removals = written(table._removals_path(version, attempt)) if operation != "WRITE" else None
            changes.append((operation, committed_at, change_id, base, rows, removals, self.schema))
        table._commit_all(changes)
