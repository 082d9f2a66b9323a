"""Keep the versioned telemetry table from a stream of change requests.

Requests (``table_changes``) are applied in order of (``requested_at``,
``change_id``); each applied request adds one version committed at its request
time. A ``change_id`` seen before is ignored, so re-running the build after a
stop resumes where it left off: requests already committed or already refused
are skipped, and files of a write that never committed are replaced.

* ``OVERWRITE`` / ``APPEND``: the valid rows of the request's source CSV file
  (validated ingest, bound by header names) become / are added to the content;
  a file whose header is refused adds no version (``bad_header``).
* ``UPDATE``: ``defect_rate`` is set on the rows of the request's machine (and
  shift, when given); a request without a machine matches nothing but still
  adds a version. ``DELETE`` removes such rows.
* ``RESTORE``: the content becomes that of the last version committed at or
  before ``as_of``; if there is none it adds no version (``no_version_at_time``).

Requests are control metadata (a handful per day): they are read on the driver.
Those that are pending are written together, in a few Spark jobs however many they
are; the readings themselves never leave Spark.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import multiset
from shopfloor.operators import alerts, reports
from shopfloor.operators.change_batch import ChangeBatch
from shopfloor.operators.versions import HISTORY_SCHEMA, VersionedTable, from_micros, to_micros, utc_time
from shopfloor.plans.ingest import csv_line_table, ingest_csv
from shopfloor.schema import READING_COLUMNS, READING_SCHEMA
from shopfloor.session import fresh_dir, load_table, read_texts, write_text_atomically
from shopfloor.sources.csv_lines import file_headers

REJECTION_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("reason", T.StringType(), False),
    ]
)


def rejections_dir(table: VersionedTable) -> str:
    return f"{table.path}/_rejections"


def _rejections(table: VersionedTable) -> list[dict]:
    return [json.loads(t) for t in read_texts(table.spark, rejections_dir(table), ".json")]


def rejected_changes(table: VersionedTable) -> DataFrame:
    """Requests the table refused: ``change_id``, ``requested_at``, ``operation``, ``reason``."""
    rows = [
        (r["change_id"], from_micros(r["requested_micros"]), r["operation"], r["reason"])
        for r in _rejections(table)
    ]
    return table.spark.createDataFrame(rows, REJECTION_SCHEMA)


def _reject(table: VersionedTable, request, reason: str) -> None:
    record = {
        "change_id": int(request["change_id"]),
        "requested_micros": to_micros(request["requested_at"]),
        "operation": request["operation"],
        "reason": reason,
    }
    path = f"{rejections_dir(table)}/{int(request['change_id']):020d}.json"
    write_text_atomically(table.spark, path, json.dumps(record))


def _selected(request: dict) -> tuple | None:
    """Machine and shift (None: any) of the rows that a request changes; None if it names no machine."""
    return None if request["machine_id"] is None else (int(request["machine_id"]), request["shift"])


def _in_order(changes: DataFrame) -> list[dict]:
    """The change requests, each once, in the order in which they are applied."""
    # Times travel as microseconds: a local time is ambiguous when clocks change.
    ordered = changes.dropDuplicates(["change_id"]).orderBy("requested_at", "change_id")
    times = {c: F.unix_micros(F.col(c).cast("timestamp")) for c in ("requested_at", "as_of")}
    return [
        row.asDict() | {c: None if row[c] is None else utc_time(row[c]) for c in times}
        for row in ordered.withColumns(times).collect()
    ]


def _accepted(requests: list[dict], accepted_files: DataFrame) -> set[str]:
    """Of the CSV files that the requests name, those with an accepted header."""
    named = sorted({r["source_file"] for r in requests if r["source_file"] is not None})
    if not named:
        return set()
    return {r["file_name"] for r in accepted_files.where(F.col("file_name").isin(named)).select("file_name").collect()}


def _refusal(request: dict, accepted: set[str], commit_times: list[int]) -> str | None:
    """Why a request adds no version to a table with these commit times; None if it adds one."""
    operation, as_of = request["operation"], request["as_of"]
    if operation in ("OVERWRITE", "APPEND"):
        return None if request["source_file"] in accepted else "bad_header"
    if operation == "RESTORE":
        found = as_of is not None and any(t <= to_micros(as_of) for t in commit_times)
        return None if found else "no_version_at_time"
    return None if operation in ("UPDATE", "DELETE") else "unknown_operation"


def apply_changes(
    table: VersionedTable,
    changes: DataFrame,
    source_rows: DataFrame,
    accepted_files: DataFrame,
    max_requests: int | None = None,
) -> int:
    """Apply pending change requests to ``table``; returns how many were handled.

    ``source_rows`` holds validated CSV rows with their ``file_name``;
    ``accepted_files`` has one ``file_name`` per CSV file whose header was
    accepted. ``max_requests`` stops after that many requests (applied or
    refused), leaving the rest for a later run.
    """
    done = table.committed_change_ids() | {int(r["change_id"]) for r in _rejections(table)}
    pending = [r for r in _in_order(changes) if int(r["change_id"]) not in done][:max_requests]
    accepted = _accepted(pending, accepted_files)
    commit_times = [c["commit_micros"] for c in table.commits()]

    batch = ChangeBatch(table, source_rows, "file_name", ["machine_id", "shift"], "defect_rate")
    for req in pending:
        op, when, cid = req["operation"], req["requested_at"], int(req["change_id"])
        reason = _refusal(req, accepted, commit_times)
        if reason:
            _reject(table, req, reason)
            continue
        if op == "OVERWRITE":
            batch.overwrite(req["source_file"], when, cid)
        elif op == "APPEND":
            batch.append(req["source_file"], when, cid)
        elif op == "UPDATE":
            batch.update(_selected(req), req["new_defect_rate"], when, cid)
        elif op == "DELETE":
            batch.delete(_selected(req), when, cid)
        else:
            as_of = to_micros(req["as_of"])
            batch.restore(max(v for v, moment in enumerate(commit_times) if moment <= as_of), when, cid)
        commit_times.append(to_micros(when))
    batch.commit()
    return len(pending)


def planned_log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """History and refusals that the folder's change requests lead to on a new table.

    Both follow from the requests and the headers of the CSV files they name, so no
    reading is parsed or written.
    """
    requests = _in_order(load_table(spark, tables_dir, "table_changes"))
    named = sorted({r["source_file"] for r in requests if r["source_file"] is not None})
    lines = csv_line_table(spark, tables_dir).where(F.col("file_name").isin(named))
    accepted = _accepted(requests, file_headers(lines).where("accepted"))
    commit_times, history, refused = [], [], []
    for req in requests:
        op, micros, cid = req["operation"], to_micros(req["requested_at"]), int(req["change_id"])
        reason = _refusal(req, accepted, commit_times)
        if reason:
            refused.append((cid, from_micros(micros), op, reason))
        else:
            history.append((len(history), from_micros(micros), op if op in ("UPDATE", "DELETE") else "WRITE", cid))
            commit_times.append(micros)
    return (
        spark.createDataFrame(history[::-1], HISTORY_SCHEMA),
        spark.createDataFrame(refused, REJECTION_SCHEMA),
    )


def build_table(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    max_requests: int | None = None,
    csv_rows: DataFrame | None = None,
) -> VersionedTable:
    """Apply the folder's change requests to the table at ``table_path`` (a new
    folder under the shared root when not given).

    ``csv_rows`` are the valid rows of all CSV files, if they are there already.
    Otherwise the files that requests name are validated once and staged in a new
    folder of this run; the names go into the scan as an ``IN`` filter, so other
    files are not even read.
    """
    run_dir = fresh_dir(spark, "versioned")
    table_path = table_path or f"{run_dir}/table"
    changes = load_table(spark, tables_dir, "table_changes")
    named = [r[0] for r in changes.where(F.col("source_file").isNotNull()).select("source_file").distinct().collect()]
    lines = csv_line_table(spark, tables_dir).where(F.col("file_name").isin(named))
    if csv_rows is None:
        csv_rows = ingest_csv(spark, lines, f"{run_dir}/csv_rows")
    accepted = file_headers(lines).where(F.col("accepted")).select("file_name")
    table = VersionedTable(spark, table_path, READING_SCHEMA, cluster_by=["machine_id", "shift"])
    apply_changes(table, changes, csv_rows, accepted, max_requests)
    return table


# -- jobs over a tables folder -------------------------------------------------------

DEFAULT_AS_OF = _dt.datetime(2025, 3, 17, tzinfo=_dt.timezone.utc)


def versioned_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final content of the versioned table after all change requests."""
    return build_table(spark, tables_dir).read()


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version with its commit time, operation and request id."""
    return planned_log(spark, tables_dir)[0]


def version_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct machines of every version."""
    return build_table(spark, tables_dir).version_profile()


def snapshot_as_of_version(spark: SparkSession, tables_dir: str, v: int = 1) -> DataFrame:
    """The content right after version ``v``."""
    return build_table(spark, tables_dir).read(version=v)


def snapshot_as_of_time(spark: SparkSession, tables_dir: str, t: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The content of the last version committed at or before ``t``."""
    return build_table(spark, tables_dir).read(timestamp=t)


def version_diff(spark: SparkSession, tables_dir: str, a: int = 0, b: int = 1) -> DataFrame:
    """Rows in version ``b`` but not in version ``a`` (multiset difference)."""
    return build_table(spark, tables_dir).diff(a, b)


def restore_version(spark: SparkSession, tables_dir: str, v: int = 0) -> DataFrame:
    """Restore version ``v`` as a new WRITE version; return the latest content."""
    table = build_table(spark, tables_dir)
    table.restore(v)
    return table.read()


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions per operation."""
    return version_history(spark, tables_dir).groupBy("operation").agg(F.count(F.lit(1)).alias("versions"))


def version_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of versions in the history."""
    return version_history(spark, tables_dir).agg(F.count(F.lit(1)).alias("versions"))


def rejected_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change requests the table refused, with the reason."""
    return planned_log(spark, tables_dir)[1]


def version_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that each version added or removed."""
    return build_table(spark, tables_dir).change_feed()


def kpi_dashboard_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI dashboard over the table's current content."""
    return reports.kpi_dashboard(build_table(spark, tables_dir).read())


def machine_defect_change(spark: SparkSession, tables_dir: str, a: int = 0, b: int | None = None) -> DataFrame:
    """Each machine's mean defect rate in versions ``a`` and ``b`` (default latest)."""
    table = build_table(spark, tables_dir)
    b = table.latest_version() if b is None else b
    return defect_change(table.read(a), table.read(b))


def defect_change(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per machine (null included): mean defect rate and rows in two contents.

    Both sides go through one aggregate keyed by machine, so a null machine id
    is matched to itself without a null-safe join.
    """
    tagged = first.select("machine_id", "defect_rate", F.lit(0).alias("_side")).unionByName(
        second.select("machine_id", "defect_rate", F.lit(1).alias("_side"))
    )
    clean = F.nanvl(F.col("defect_rate"), F.lit(None).cast("double"))
    per = tagged.groupBy("machine_id").agg(
        F.round(F.avg(F.when(F.col("_side") == 0, clean)), 9).alias("defect_a"),
        F.round(F.avg(F.when(F.col("_side") == 1, clean)), 9).alias("defect_b"),
        F.sum((F.col("_side") == 0).cast("int")).cast("bigint").alias("rows_a"),
        F.sum((F.col("_side") == 1).cast("int")).cast("bigint").alias("rows_b"),
    )
    return per.select(
        "machine_id",
        "defect_a",
        "defect_b",
        F.round(F.col("defect_b") - F.col("defect_a"), 9).alias("change"),
        "rows_a",
        "rows_b",
    )


def alert_diff_between_versions(spark: SparkSession, tables_dir: str, a: int = 0, b: int | None = None) -> DataFrame:
    """Quality alerts added or removed between versions ``a`` and ``b``."""
    table = build_table(spark, tables_dir)
    b = table.latest_version() if b is None else b
    return alert_diff(alerts.quality_alerts(table.read(a)), alerts.quality_alerts(table.read(b)))


def alert_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Multiset difference both ways in one shuffle: each distinct row is counted
    on both sides, and the surplus is emitted as ``added`` or ``removed`` copies
    (hot rows are expanded in bounded chunks across tasks)."""
    net = multiset.net_counts(after, before, READING_COLUMNS)
    labelled = net.select(
        F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"),
        *READING_COLUMNS,
        F.abs("_net").alias("_copies"),
    )
    return multiset.replicate(labelled, "_copies")


def retention_purge(
    spark: SparkSession, tables_dir: str, retention_hours: float = 168.0, now: _dt.datetime | None = None
) -> DataFrame:
    """Erase rows only expired versions hold; return which versions stay readable."""
    return build_table(spark, tables_dir).purge(retention_hours, now)
