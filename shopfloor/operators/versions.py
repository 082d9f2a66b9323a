"""A versioned table on plain Parquet.

Every write, update, delete or restore adds a version, numbered from 0; any
committed version can be read again, compared with another, or restored. The
table is three ordinary Parquet datasets under one folder:

``rows/_version=<w>/_attempt=<id>/``
    the row copies written by version ``w`` with a ``_row_id`` unique within it;
``removals/_removed_in=<r>/_attempt=<id>/``
    ``(_version, _row_id)`` of the copies that version ``r`` removed;
``_commits/<v>.json``
    one small JSON file per committed version: commit time, operation, request
    id, the version whose write replaced the whole content (``base_version``)
    and the table schema. It is written last, by the driver, through the file
    system API (write to a hidden file, then rename), so a version exists once
    its commit file does;
``_times/<v>_<microseconds>.time``
    an empty file whose name says when version ``v`` was committed, so that a read
    by time lists names instead of opening every commit file.

Version ``v`` is the copies written by versions ``base(v)..v`` minus those
removed by versions ``base(v)+1..v``: a partition-pruned scan and an anti join,
which Spark broadcasts when the removals are small and shuffles otherwise. An
update or merge is a removal plus new copies, so it writes only the rows it touches.

Every write goes to a new attempt folder and the commit names it. Reads list
the committed attempt folders explicitly, so files of a write that never
committed (a crash before its commit) are never seen; they are left in place,
not deleted. One writer at a time is assumed. The commit log is table metadata (one row per version) and is read on
the driver to plan reads.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import multiset
from shopfloor.session import file_system, list_names, read_text, read_texts, write_text_atomically, write_texts_atomically

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
_MICRO = _dt.timedelta(microseconds=1)

KEY_SCHEMA = T.StructType([T.StructField("_version", T.LongType(), False), T.StructField("_row_id", T.LongType(), False)])

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("change_id", T.LongType(), True),
    ]
)


class SchemaMismatch(ValueError):
    """A write whose columns or types differ from the table's schema."""


class VersionNotFound(LookupError):
    """A version (or a time) that the table cannot be read at."""


def conform(frame: DataFrame, schema: T.StructType) -> DataFrame:
    """``frame`` with the table's columns in the table's order.

    The frame must have exactly the schema's column names and types (in any
    order); otherwise the write is refused before anything is written.
    """
    have = {f.name: f.dataType for f in frame.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    if have != want:
        raise SchemaMismatch(
            "columns differ from the table schema: expected "
            + ", ".join(f"{n} {t.simpleString()}" for n, t in want.items())
            + "; got "
            + ", ".join(f"{n} {t.simpleString()}" for n, t in have.items())
        )
    return frame.select(*[F.col(f.name) for f in schema.fields])


class VersionedTable:
    """A versioned table stored under ``path`` (any Hadoop-supported file system)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType | None = None,
        cluster_by: list[str] | None = None,
    ):
        """``schema`` declares the columns of a table that has no version yet, so
        that an update or delete can be applied to its (empty) content.
        ``cluster_by`` sorts the rows each version writes within their files."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.declared_schema = schema
        self.cluster_by = list(cluster_by or [])
        self._versions: list[int] | None = None
        self._entries: dict[int, dict] = {}

    # -- layout ---------------------------------------------------------------

    @property
    def rows_dir(self) -> str:
        return f"{self.path}/rows"

    @property
    def removals_dir(self) -> str:
        return f"{self.path}/removals"

    @property
    def commits_dir(self) -> str:
        return f"{self.path}/_commits"

    @property
    def times_dir(self) -> str:
        return f"{self.path}/_times"

    @property
    def purges_dir(self) -> str:
        return f"{self.path}/_purges"

    # -- commit log -------------------------------------------------------------

    def versions(self) -> list[int]:
        """Numbers of the committed versions, oldest first: the names of the commit files."""
        if self._versions is None:
            names = list_names(self.spark, self.commits_dir, ".json")
            self._versions = [int(name.removesuffix(".json")) for name in names]
        return self._versions

    def commits(self) -> list[dict]:
        """Committed versions, oldest first (driver-side metadata).

        Each entry has ``version``, ``timestamp`` (naive local time, as PySpark
        returns timestamps), ``operation``, ``change_id``, ``base_version``,
        ``rows_attempt`` and ``removals_attempt`` (the committed attempt folders,
        or None) and ``schema_json``. Opens every commit file that was not read before.
        """
        return [self._commit_row(v) for v in self.versions()]

    def latest_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def schema(self) -> T.StructType | None:
        latest = self.latest_version()
        return None if latest is None else T.StructType.fromJson(json.loads(self._commit_row(latest)["schema_json"]))

    def committed_change_ids(self) -> set[int]:
        return {int(c["change_id"]) for c in self.commits() if c["change_id"] is not None}

    def delivered(self, batch_id: int) -> bool:
        """Whether a stream that numbers its batches upwards has committed this one.

        Opens the newest commit files until one has a request id, which is the first
        in a table that only the stream writes.
        """
        ids = (self._commit_row(version)["change_id"] for version in reversed(self.versions()))
        return next((batch_id <= change_id for change_id in ids if change_id is not None), False)

    def committed_parts(self, change_id: int) -> int:
        """How many of the newest versions were committed under this request id."""
        parts = 0
        for version in reversed(self.versions()):
            if self._commit_row(version)["change_id"] != change_id:
                break
            parts += 1
        return parts

    def _commit(
        self,
        operation: str,
        committed_at: _dt.datetime | None,
        change_id: int | None,
        base_version: int,
        rows_attempt: str | None,
        removals_attempt: str | None,
        schema: T.StructType,
    ) -> int:
        return self._commit_all([(operation, committed_at, change_id, base_version, rows_attempt, removals_attempt, schema)])[0]

    def _commit_all(self, changes: list[tuple]) -> list[int]:
        """Commit successive versions, each given by the arguments of ``_commit``."""
        entries, times = {}, {}
        for version, change in enumerate(changes, self._next_version()):
            operation, committed_at, change_id, base_version, rows_attempt, removals_attempt, schema = change
            micros = to_micros(committed_at or _dt.datetime.now(_dt.timezone.utc))
            entries[version] = {
                "version": version,
                "commit_micros": micros,
                "operation": operation,
                "change_id": None if change_id is None else int(change_id),
                "base_version": int(base_version),
                "rows_attempt": rows_attempt,
                "removals_attempt": removals_attempt,
                "schema_json": schema.json(),
            }
            times[f"{version:020d}_{micros}.time"] = ""
        for name in list_names(self.spark, self.times_dir, ".time"):
            times.pop(name, None)  # left by a write that was stopped here
        write_texts_atomically(self.spark, {f"{self.times_dir}/{name}": text for name, text in times.items()})
        # The commit files are written last: a version exists once its file lands.
        write_texts_atomically(self.spark, {f"{self.commits_dir}/{v:020d}.json": json.dumps(e) for v, e in entries.items()})
        # As the only writer, extend the cached log instead of listing it again.
        self._versions = [*self.versions(), *(v for v in entries if v not in self.versions())]
        self._entries |= {v: dict(e, timestamp=from_micros(e["commit_micros"])) for v, e in entries.items()}
        return list(entries)

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _base(self, version: int) -> int:
        return int(self._commit_row(version)["base_version"])

    def _commit_row(self, version: int) -> dict:
        if version not in self._entries:
            if version not in self.versions():
                raise VersionNotFound(f"version {version} does not exist")
            entry = json.loads(read_text(self.spark, f"{self.commits_dir}/{version:020d}.json"))
            self._entries[version] = dict(entry, timestamp=from_micros(entry["commit_micros"]))
        return self._entries[version]

    # -- physical reads -------------------------------------------------------

    def _row_schema(self, schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [T.StructField("_row_id", T.LongType(), False)])

    def _copies(self, versions: list[int], schema: T.StructType) -> DataFrame:
        """Row copies written by the given committed versions, with their keys."""
        paths = [self._rows_path(w, attempt) for w, attempt in self._rows_attempts(versions).items()]
        out_schema = self._row_schema(schema).add("_version", T.LongType(), False)
        if not paths:
            return self.spark.createDataFrame([], out_schema)
        frame = (
            self.spark.read.schema(self._row_schema(schema))
            .option("basePath", self.rows_dir)
            .parquet(*paths)
            .withColumn("_version", F.col("_version").cast("long"))
        )
        return frame.select(*[F.col(f.name) for f in out_schema.fields])

    def _removed(self, versions: list[int]) -> DataFrame | None:
        """Keys removed by the given committed versions, with ``_removed_in``."""
        attempts = {r: self._commit_row(r)["removals_attempt"] for r in versions}
        paths = [self._removals_path(r, attempt) for r, attempt in attempts.items() if attempt]
        if not paths:
            return None
        return (
            self.spark.read.schema(KEY_SCHEMA)
            .option("basePath", self.removals_dir)
            .parquet(*paths)
            .select("_version", "_row_id", F.col("_removed_in").cast("long").alias("_removed_in"))
        )

    def _rows_path(self, version: int, attempt: str) -> str:
        return f"{self.rows_dir}/_version={version}/_attempt={attempt}"

    def _removals_path(self, version: int, attempt: str) -> str:
        return f"{self.removals_dir}/_removed_in={version}/_attempt={attempt}"

    def _snapshot_with_keys(self, version: int) -> DataFrame:
        self._check_readable(version)
        schema = T.StructType.fromJson(json.loads(self._commit_row(version)["schema_json"]))
        base = self._base(version)
        copies = self._copies(list(range(base, version + 1)), schema)
        removed = self._removed(list(range(base + 1, version + 1)))
        if removed is None:
            return copies
        return copies.join(removed.select("_version", "_row_id"), ["_version", "_row_id"], "left_anti")

    # -- public reads -----------------------------------------------------------

    def version_at(self, timestamp: _dt.datetime) -> int:
        """The last version committed at or before ``timestamp``."""
        named: dict[int, set[int]] = {}
        for name in list_names(self.spark, self.times_dir, ".time"):
            version, micros = name.removesuffix(".time").split("_")
            named.setdefault(int(version), set()).add(int(micros))
        limit = to_micros(timestamp)
        for version in reversed(self.versions()):
            # A name may come from a write that never committed, so the commit decides.
            if min(named.get(version, {limit})) <= limit and self._commit_row(version)["commit_micros"] <= limit:
                return version
        raise VersionNotFound(f"no version was committed at or before {timestamp}")

    def read(self, version: int | None = None, timestamp: _dt.datetime | None = None) -> DataFrame:
        """The table's content at ``version``, at the last version committed at or
        before ``timestamp``, or (neither given) the latest content."""
        if version is not None and timestamp is not None:
            raise ValueError("give a version or a timestamp, not both")
        if timestamp is not None:
            version = self.version_at(timestamp)
        if version is None:
            version = self.latest_version()
            if version is None:
                if self.declared_schema is not None:
                    # A declared table without versions has empty content.
                    return self.spark.createDataFrame([], self.declared_schema)
                raise VersionNotFound(f"no table at {self.path}")
        schema = T.StructType.fromJson(json.loads(self._commit_row(version)["schema_json"]))
        return self._snapshot_with_keys(version).select(*[f.name for f in schema.fields])

    def history(self) -> DataFrame:
        """Audit trail: version, commit time, operation and request id, newest first."""
        rows = [(int(c["version"]), c["timestamp"], c["operation"], c["change_id"]) for c in self.commits()]
        return self.spark.createDataFrame(rows, HISTORY_SCHEMA).orderBy(F.col("version").desc())

    def history_summary(self) -> DataFrame:
        """Number of versions per operation."""
        return self.history().groupBy("operation").agg(F.count(F.lit(1)).alias("versions"))

    def version_count(self) -> int:
        return len(self.versions())

    def diff(self, a: int, b: int) -> DataFrame:
        """Rows of version ``b`` not in version ``a``, as a multiset difference over
        the columns both share, in ``b``'s column order. Shows inserts and the new
        image of updates; swap the arguments to see deletes."""
        left, right = self.read(b), self.read(a)
        shared = [c for c in left.columns if c in set(right.columns)]
        return multiset.difference(left, right, shared)

    # -- writes ---------------------------------------------------------------------

    def _write_copies(self, frame: DataFrame, version: int) -> str:
        """Write row copies for ``version`` into a new attempt folder; returns its id."""
        attempt = _attempt_id()
        out = frame.withColumn("_row_id", F.monotonically_increasing_id())
        if self.cluster_by:
            # Clustered row groups let later updates and deletes by these
            # columns skip most of the files through Parquet statistics.
            out = out.sortWithinPartitions(*self.cluster_by)
        out.write.mode("errorifexists").parquet(self._rows_path(version, attempt))
        return attempt

    def _write_removals(self, keys: DataFrame, version: int) -> str:
        attempt = _attempt_id()
        keys.select("_version", "_row_id").write.mode("errorifexists").parquet(self._removals_path(version, attempt))
        return attempt

    def overwrite(
        self,
        frame: DataFrame,
        committed_at: _dt.datetime | None = None,
        change_id: int | None = None,
    ) -> int:
        """Make ``frame`` the whole content (version 0 on a new table)."""
        schema = self.schema() or self.declared_schema or frame.schema
        data = conform(frame, schema)
        version = self._next_version()
        rows = self._write_copies(data, version)
        return self._commit("WRITE", committed_at, change_id, version, rows, None, schema)

    def append(
        self,
        frame: DataFrame,
        committed_at: _dt.datetime | None = None,
        change_id: int | None = None,
    ) -> int:
        """Add ``frame``'s rows, repeats included."""
        schema = self.schema()
        if schema is None:
            # Appending to a table without versions starts it.
            return self.overwrite(frame, committed_at, change_id)
        data = conform(frame, schema)
        version = self._next_version()
        rows = self._write_copies(data, version)
        return self._commit("WRITE", committed_at, change_id, self._base(version - 1), rows, None, schema)

    def append_parts(
        self,
        frame: DataFrame,
        part: str,
        committed_at: list[_dt.datetime],
        change_id: int | None = None,
    ) -> list[int]:
        """Add ``frame``'s rows as successive versions, one for each of ``committed_at``.

        The number in the column ``part`` says which of them, from 0, a row goes to; a
        version may be left without rows. All rows are written in one job, whatever
        the number of versions. If it is stopped between commits, the versions committed
        so far hold all of their rows.
        """
        schema = self.schema() or self.declared_schema or frame.drop(part).schema
        first, attempt = self._next_version(), _attempt_id()
        base = 0 if first == 0 else self._base(first - 1)
        conform(frame.drop(part), schema)
        copies = frame.select(
            *[f.name for f in schema.fields],
            F.monotonically_increasing_id().alias("_row_id"),
            (F.col(part) + first).cast("long").alias("_version"),
            F.lit(attempt).alias("_attempt"),
        )
        self._write_folders(copies.sortWithinPartitions("_version", "_attempt", *self.cluster_by), "append")
        changes = []
        for version, moment in enumerate(committed_at, first):
            path, fs = file_system(self.spark, self._rows_path(version, attempt))
            changes.append(("WRITE", moment, change_id, base, attempt if fs.exists(path) else None, None, schema))
        return self._commit_all(changes)

    def update(
        self,
        condition: Column,
        assignments: dict[str, Column],
        committed_at: _dt.datetime | None = None,
        change_id: int | None = None,
    ) -> int:
        """Set columns to expressions on every row where ``condition`` is true.

        The matching copies are removed and their new images written as new
        copies; a null condition leaves a row alone.
        """
        schema = self._require_schema()
        latest = self.latest_version()
        if latest is None:
            return self._empty_change("UPDATE", committed_at, change_id, schema)
        version = latest + 1
        matched = self._snapshot_with_keys(latest).where(F.coalesce(condition, F.lit(False)))
        images = matched.withColumns({k: v.cast(schema[k].dataType) for k, v in assignments.items()})
        # One scan of the current content: the new images carry the keys of the
        # copies they replace, and the removals are read back from them.
        rows = self._write_copies(
            images.select(
                *[f.name for f in schema.fields],
                F.col("_version").alias("_src_version"),
                F.col("_row_id").alias("_src_row_id"),
            ),
            version,
        )
        replaced = self.spark.read.parquet(self._rows_path(version, rows)).select(
            F.col("_src_version").alias("_version"), F.col("_src_row_id").alias("_row_id")
        )
        removals = self._write_removals(replaced, version)
        return self._commit("UPDATE", committed_at, change_id, self._base(latest), rows, removals, schema)

    def merge(
        self,
        frame: DataFrame,
        keys: list[str],
        committed_at: _dt.datetime | None = None,
        change_id: int | None = None,
    ) -> int:
        """Add ``frame``'s rows in one commit, each instead of the stored rows with its ``keys``.

        Rows are replaced as a whole, nulls included. A row with a null key replaces
        none. Rows of ``frame`` that share their keys are all kept, so give each
        identity once. Only stored rows between the smallest and the largest key of
        ``frame`` are compared, which skips most files of a table clustered by them.
        """
        schema = self._require_schema()
        latest = self.latest_version()
        if latest is None:
            return self.overwrite(frame, committed_at, change_id)
        version = latest + 1
        rows = self._write_copies(conform(frame, schema), version)
        new = self.spark.read.schema(self._row_schema(schema)).parquet(self._rows_path(version, rows)).select(*keys)
        stored = self._snapshot_with_keys(latest)
        times = [k for k in keys if schema[k].dataType == T.TimestampType()]
        whole = [k for k in keys if isinstance(schema[k].dataType, T.IntegralType)]
        ends = {k: F.unix_micros(k) for k in times} | {k: F.col(k).cast("long") for k in whole}
        if ends:
            found = new.agg(*(f(end).alias(f"{f.__name__}_{k}") for k, end in ends.items() for f in (F.min, F.max))).first()
            for k in ends:
                low, high = found[f"min_{k}"], found[f"max_{k}"]
                moment = F.timestamp_micros if k in times else lambda end, k=k: end.cast(schema[k].dataType)
                stored = stored.where(F.col(k).between(moment(F.lit(low).cast("long")), moment(F.lit(high).cast("long"))))
        removals = self._write_removals(stored.join(new.distinct(), keys, "left_semi"), version)
        return self._commit("MERGE", committed_at, change_id, self._base(latest), rows, removals, schema)

    def delete(
        self, condition: Column, committed_at: _dt.datetime | None = None, change_id: int | None = None
    ) -> int:
        """Remove the rows where ``condition`` is true; older versions keep them."""
        schema = self._require_schema()
        latest = self.latest_version()
        if latest is None:
            return self._empty_change("DELETE", committed_at, change_id, schema)
        version = latest + 1
        matched = self._snapshot_with_keys(latest).where(F.coalesce(condition, F.lit(False)))
        removals = self._write_removals(matched, version)
        return self._commit("DELETE", committed_at, change_id, self._base(latest), None, removals, schema)

    def _empty_change(
        self, operation: str, committed_at: _dt.datetime | None, change_id: int | None, schema: T.StructType
    ) -> int:
        """An update or delete on a table without versions: its content stays
        empty, and the change is still logged as version 0."""
        return self._commit(operation, committed_at, change_id, 0, None, None, schema)

    def restore(
        self, version: int, committed_at: _dt.datetime | None = None, change_id: int | None = None
    ) -> int:
        """Write version ``version``'s content as a new version (logged as WRITE).

        History is kept: every earlier version stays readable.
        """
        content = self.read(version)
        schema = self._require_schema()
        new_version = self._next_version()
        rows = self._write_copies(conform(content, schema), new_version)
        return self._commit("WRITE", committed_at, change_id, new_version, rows, None, schema)

    def _require_schema(self) -> T.StructType:
        schema = self.schema() or self.declared_schema
        if schema is None:
            raise VersionNotFound(f"no table at {self.path}")
        return schema

    # -- lifetimes, profiles and retention ---------------------------------------

    def _next_base_map(self) -> DataFrame:
        """For each version ``w``: the first later version that replaced the whole
        content (null if none). One row per version."""
        log = self.commits()
        bases = sorted({int(c["base_version"]) for c in log})
        rows = []
        for c in log:
            w = int(c["version"])
            later = [b for b in bases if b > w]
            rows.append((w, later[0] if later else None))
        schema = T.StructType(
            [T.StructField("_version", T.LongType(), False), T.StructField("_next_base", T.LongType(), True)]
        )
        return self.spark.createDataFrame(rows, schema)

    def lifetimes(self, *cols: str) -> DataFrame:
        """Every row copy ever written, with the version that wrote it (``written``)
        and the version that removed it (``removed``: a delete, an update of it,
        or a later overwrite or restore; null while it is still live)."""
        schema = self._require_schema()
        versions = self.versions()
        copies = self._copies(versions, schema).select("_version", "_row_id", *cols)
        removed = self._removed(versions)
        if removed is not None:
            copies = copies.join(removed, ["_version", "_row_id"], "left")
        else:
            copies = copies.withColumn("_removed_in", F.lit(None).cast("long"))
        with_base = copies.join(self._next_base_map(), "_version", "left")
        return with_base.select(
            F.col("_version").alias("written"),
            F.least("_removed_in", "_next_base").alias("removed"),
            *cols,
        )

    def _changes(self, *cols: str) -> DataFrame:
        """For each version and distinct row over ``cols``: the copies it added
        less those it removed, as ``_net`` (never 0)."""
        written = F.struct(F.col("written").alias("version"), F.lit(1).alias("_copies"))
        removed = F.struct(F.col("removed").alias("version"), F.lit(-1).alias("_copies"))
        return (
            self.lifetimes(*cols)
            .select(*cols, F.inline(F.array(written, removed)))
            .where(F.col("version").isNotNull())
            .groupBy("version", *cols)
            .agg(F.sum("_copies").alias("_net"))
            .where(F.col("_net") != 0)
        )

    def version_profile(self) -> DataFrame:
        """Per readable version: rows in its content and distinct machines (null
        counts as one). Rows are counted at the versions that changed a machine's
        number of them; running totals give the rest."""
        if self.latest_version() is None:
            return self.spark.createDataFrame([], "version bigint, row_count bigint, machine_count bigint")
        held = F.sum("_net").over(Window.partitionBy("machine_id").orderBy("version"))
        steps = (
            self._changes("machine_id")
            .withColumn("_held", held)
            .groupBy("version")
            .agg(
                F.sum("_net").alias("_rows"),
                F.sum((F.col("_held") > 0).cast("int") - (F.col("_held") > F.col("_net")).cast("int")).alias("_machines"),
            )
        )
        # One row per version from here on.
        purged = self.unreadable_versions()
        log = self.spark.createDataFrame([(v, v not in purged) for v in self.versions()], "version bigint, readable boolean")
        so_far, zero = Window.orderBy("version"), F.lit(0).cast("bigint")
        return (
            log.join(steps, "version", "left")
            .select(
                "version",
                "readable",
                F.coalesce(F.sum("_rows").over(so_far), zero).alias("row_count"),
                F.coalesce(F.sum("_machines").over(so_far), zero).alias("machine_count"),
            )
            .where("readable")
            .drop("readable")
        )

    def change_feed(self) -> DataFrame:
        """Rows that each version added or removed, compared with the version before.

        One row per version and distinct row: ``version``, ``committed_at``,
        ``change_type`` (``insert`` or ``delete``), ``copies`` and the table's
        columns. Applied in order to an empty table, the feed gives every version's
        content. Rows that an overwrite or restore leaves as they were are not in
        it. After a purge, a version is left out if it or the one before it can no
        longer be read.
        """
        names = self._require_schema().fieldNames()
        purged = self.unreadable_versions()
        log = self.spark.createDataFrame(
            [(int(c["version"]), c["timestamp"]) for c in self.commits() if not purged & {c["version"], c["version"] - 1}],
            "version bigint, committed_at timestamp",
        )
        return self._changes(*names).join(log, "version").select(
            "version",
            "committed_at",
            F.when(F.col("_net") > 0, "insert").otherwise("delete").alias("change_type"),
            F.abs("_net").alias("copies"),
            *names,
        )

    # -- retention ----------------------------------------------------------------

    def _purges(self) -> list[dict]:
        """Records of earlier purges, oldest first."""
        return [json.loads(t) for t in read_texts(self.spark, self.purges_dir, ".json")]

    def unreadable_versions(self) -> set[int]:
        """Versions erased by an earlier purge."""
        return {int(v) for m in self._purges() for v in m["unreadable_versions"]}

    def _rows_attempts(self, versions: list[int]) -> dict[int, str]:
        """The folders that hold the row copies of ``versions``: as committed, or as the last purge left them."""
        attempts = {v: self._commit_row(v)["rows_attempt"] for v in versions}
        for mark in self._purges():
            attempts |= {int(v): kept for v, kept in mark.get("kept_attempts", {}).items() if int(v) in attempts}
        return {v: attempt for v, attempt in attempts.items() if attempt}

    def _check_readable(self, version: int) -> None:
        if version in self.unreadable_versions():
            raise VersionNotFound(f"version {version} was purged and can no longer be read")

    def purge(self, retention_hours: float = 168.0, now: _dt.datetime | None = None) -> DataFrame:
        """Physically erase row copies that only expired versions hold.

        A copy expires when the version that removed it was committed more than
        ``retention_hours`` before ``now`` (default: the latest commit time).
        Every version that held such a copy becomes unreadable; the latest
        version always stays readable. Returns ``(version, readable)``.
        """
        log = self.commits()
        if not log:
            return self.spark.createDataFrame([], "version bigint, readable boolean")
        latest = int(log[-1]["version"])
        end = to_micros(now) if now is not None else log[-1]["commit_micros"]
        cutoff = end - round(retention_hours * 3_600_000_000)
        expired_by = [int(c["version"]) for c in log if c["commit_micros"] < cutoff]
        horizon = max(expired_by) if expired_by else -1

        # One row for each version that wrote an expired copy: its copies were
        # held by every version from there to the last removal.
        spans = (
            self.lifetimes()
            .where(F.col("removed") <= horizon)
            .groupBy("written")
            .agg(F.max("removed").alias("removed"))
            .collect()
        )
        unreadable = set(self.unreadable_versions())
        for span in spans:
            unreadable.update(range(int(span["written"]), int(span["removed"])))
        unreadable.discard(latest)

        affected = sorted({int(s["written"]) for s in spans})
        if affected:
            replaced = self._rows_attempts(affected)
            kept = self._keep_unexpired(affected, horizon)
            purge_id = to_micros(_dt.datetime.now(_dt.timezone.utc))
            record = {
                "purged_at_micros": purge_id,
                "unreadable_versions": sorted(unreadable),
                "kept_attempts": kept,
                "erased_attempts": [[w, replaced[w]] for w in affected],
            }
            # Until this record lands, all versions read as before; from then on
            # none reads a folder that is erased below.
            write_text_atomically(self.spark, f"{self.purges_dir}/{purge_id:020d}.json", json.dumps(record))
        self._erase_replaced()
        rows = [(int(c["version"]), int(c["version"]) not in unreadable) for c in log]
        return self.spark.createDataFrame(rows, "version bigint, readable boolean")

    def _keep_unexpired(self, written: list[int], horizon: int) -> dict[int, str | None]:
        """Write the copies of all affected versions that have not expired to new
        folders, in one job; returns the new attempt of each version, None if no copy is left."""
        schema, attempt = self._require_schema(), _attempt_id()
        expired = self.lifetimes("_row_id").where(F.col("removed") <= horizon)
        keep = self._copies(written, schema).join(
            expired.select(F.col("written").alias("_version"), "_row_id"), ["_version", "_row_id"], "left_anti"
        )
        names = [f.name for f in schema.fields]
        self._write_folders(keep.select(*names, "_row_id", "_version", F.lit(attempt).alias("_attempt")), "append")
        folders = {w: file_system(self.spark, self._rows_path(w, attempt)) for w in written}
        return {w: attempt if fs.exists(path) else None for w, (path, fs) in folders.items()}

    def _write_folders(self, copies: DataFrame, mode: str) -> None:
        (
            copies.write.mode(mode)
            .partitionBy("_version", "_attempt")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.rows_dir)
        )

    def _erase_replaced(self) -> None:
        """Overwrite the row files that the last purge replaced, in one job. Each folder
        gets a single blank row, which no version reads. A purge that was stopped before
        this is finished by the next."""
        marks = self._purges()
        erased = marks[-1].get("erased_attempts", []) if marks else []
        if not erased:
            return
        schema = self._require_schema()
        folders = self.spark.createDataFrame([(int(v), a) for v, a in erased], "_version long, _attempt string")
        blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        self._write_folders(folders.select(*blank, F.lit(-1).cast("long").alias("_row_id"), "_version", "_attempt"), "overwrite")


def _attempt_id() -> str:
    """A new attempt folder id; the letter prefix keeps it a string partition value."""
    return "a" + uuid.uuid4().hex[:16]


def to_micros(ts: _dt.datetime) -> int:
    """Microseconds since the epoch; a naive time is taken as local time."""
    aware = ts if ts.tzinfo is not None else ts.astimezone()
    return (aware - _EPOCH) // _MICRO


def utc_time(micros: int) -> _dt.datetime:
    """The moment so many microseconds after the epoch, with its zone."""
    return _EPOCH + micros * _MICRO


def from_micros(micros: int) -> _dt.datetime:
    """Naive local time, the form PySpark uses for timestamps."""
    return (_EPOCH + micros * _MICRO).astimezone().replace(tzinfo=None)
