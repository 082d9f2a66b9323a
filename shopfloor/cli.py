"""Command line for scheduled runs (``spark-submit -m shopfloor`` or ``python -m shopfloor``).

Commands:

* ``jobs`` - list the batch jobs;
* ``run JOB --tables DIR --out DIR`` - run one job over a folder of tables and
  write its result as Parquet to ``--out`` (a new folder);
* ``batch --tables DIR --out DIR`` - run the whole batch job into ``--out`` (a
  new folder per run);
* ``versions --tables DIR --table DIR`` - apply pending change requests to the
  versioned table at ``--table`` (resumes after an interrupted run);
* ``history --table DIR`` - list the table's versions, newest first;
* ``read --table DIR --out DIR [--version N | --time T]`` - write the table's
  content at a version, at a time (ISO form, UTC unless it names a zone) or now;
* ``diff --table DIR --out DIR OLD NEW`` - write the rows of version NEW that
  version OLD lacks;
* ``changes --table DIR --out DIR`` - write the rows that each version added or removed;
* ``restore --table DIR VERSION`` - make a version's content the latest again;
* ``purge --table DIR [--hours N]`` - erase rows that only versions replaced
  more than N hours before the latest commit hold;
* ``alerts --feed DIR --table DIR --checkpoint DIR [--drain]`` - keep the table
  of window alerts up to date with the sensor files that arrive in ``--feed``;
  ``--drain`` ends once the files present are done;
* ``status --feed DIR --table DIR --checkpoint DIR [--drain]`` - keep what each
  machine last reported; ``board --table DIR --out DIR`` writes it as it stands;
* ``upsert --feed DIR --table DIR --checkpoint DIR [--drain]`` - merge the sensor
  files into the versioned table, one reading per machine and time.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever the submitter configured.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators.versions import VersionedTable, utc_time
from shopfloor.plans import batch_job, ingest, reporting, risk, sensor_feed, versioning
from shopfloor.schema import READING_SCHEMA
from shopfloor.streaming import sensor_stream

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "reading_profile": reporting.reading_profile,
    "machine_performance": reporting.machine_performance,
    "shift_performance": reporting.shift_performance,
    "shift_machines_active_approx": reporting.shift_machines_active_approx,
    "daily_shift_performance": reporting.daily_shift_performance,
    "kpi_dashboard": reporting.kpi_dashboard,
    "shift_rating": reporting.shift_rating,
    "overall_defect_rate": reporting.overall_defect_rate,
    "reading_preview": reporting.reading_preview,
    "quality_alerts": reporting.quality_alerts,
    "high_defect_machines": reporting.high_defect_machines,
    "distinct_machine_defects": reporting.distinct_machine_defects,
    "maintenance_candidates": reporting.maintenance_candidates,
    "maintenance_priority": reporting.maintenance_priority,
    "window_metrics_batch": reporting.window_metrics_batch,
    "window_alerts_batch": reporting.window_alerts_batch,
    "daily_window_metrics": reporting.daily_window_metrics,
    "machine_alert_days": reporting.machine_alert_days,
    "graph_vertices": reporting.graph_vertices,
    "graph_edges": reporting.graph_edges,
    "shift_machine_adjacency": reporting.shift_machine_adjacency,
    "high_risk_per_shift": reporting.high_risk_per_shift,
    "sensor_range_violations": reporting.sensor_range_violations,
    "duplicate_readings": reporting.duplicate_readings,
    "machine_reporting_gaps": reporting.machine_reporting_gaps,
    "alert_incidents": reporting.alert_incidents,
    "machine_baseline_outliers": reporting.machine_baseline_outliers,
    "defect_rate_forecast": reporting.defect_rate_forecast,
    "clean_telemetry": ingest.clean_telemetry,
    "machine_oee": reporting.machine_oee,
    "machine_energy_use": reporting.machine_energy_use,
    "defect_level_shifts": reporting.defect_level_shifts,
    "defect_early_signs": reporting.defect_early_signs,
    "machine_features": risk.machine_features,
    "scaled_machine_features": risk.scaled_machine_features,
    "machine_cluster_model": risk.machine_cluster_model,
    "cluster_assignment": risk.cluster_assignment,
    "cluster_summary": risk.cluster_summary,
    "cluster_risk_levels": risk.cluster_risk_levels,
    "kmeans_cost": risk.kmeans_cost,
    "maintenance_with_risk_level": risk.maintenance_with_risk_level,
    "stream_cluster_scoring": risk.stream_cluster_scoring,
    "csv_typed_scan": ingest.csv_typed_scan,
    "csv_validated_ingest": ingest.csv_validated_ingest,
    "csv_quarantine": ingest.csv_quarantine,
    "csv_ingest_summary": ingest.csv_ingest_summary,
    "json_stream_parse": ingest.json_stream_parse,
    "corrupt_stream_records": ingest.corrupt_stream_records,
    "late_stream_rows": sensor_feed.late_stream_rows,
    "withdrawn_stream_alerts": sensor_feed.withdrawn_stream_alerts,
    "stream_alert_latency": sensor_feed.stream_alert_latency,
    "version_history": versioning.version_history,
    "version_profile": versioning.version_profile,
    "rejected_table_changes": versioning.rejected_table_changes,
    "kpi_dashboard_latest_version": versioning.kpi_dashboard_latest_version,
    "machine_defect_change": versioning.machine_defect_change,
    "alert_diff_between_versions": versioning.alert_diff_between_versions,
}


STREAMS = {
    "alerts": "run the window alert stream",
    "status": "keep what each machine last reported",
    "upsert": "merge sensor files into a versioned table",
}


def _moment(text: str) -> dt.datetime:
    moment = dt.datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def _add_table_commands(sub: argparse._SubParsersAction) -> None:
    def command(name: str, text: str, *folders: str) -> argparse.ArgumentParser:
        parser = sub.add_parser(name, help=text)
        for folder in ("--table", *folders):
            parser.add_argument(folder, required=True)
        return parser

    command("history", "list the versions of a table")
    read = command("read", "write a table's content at a version or time", "--out").add_mutually_exclusive_group()
    read.add_argument("--version", type=int)
    read.add_argument("--time", type=_moment)
    diff = command("diff", "write the rows that a version has and an older one lacks", "--out")
    diff.add_argument("old", type=int)
    diff.add_argument("new", type=int)
    command("changes", "write the rows that each version added or removed", "--out")
    command("restore", "make an earlier version the latest again").add_argument("version", type=int)
    command("purge", "erase rows of long replaced versions").add_argument("--hours", type=float, default=168.0)
    command("board", "write what each machine last reported", "--out")
    for name, text in STREAMS.items():
        command(name, text, "--feed", "--checkpoint").add_argument("--drain", action="store_true")


def _run_table_command(spark: SparkSession, args: argparse.Namespace) -> None:
    table = VersionedTable(spark, args.table)
    if args.command == "history":
        for c in reversed(table.commits()):
            print(c["version"], utc_time(c["commit_micros"]).isoformat(), c["operation"], sep="\t")
    elif args.command == "read":
        table.read(args.version, args.time).write.mode("errorifexists").parquet(args.out)
    elif args.command == "diff":
        table.diff(args.old, args.new).write.mode("errorifexists").parquet(args.out)
    elif args.command == "changes":
        table.change_feed().write.mode("errorifexists").parquet(args.out)
    elif args.command == "restore":
        print(f"latest version {table.restore(args.version)}")
    elif args.command == "purge":
        for version, readable in table.purge(args.hours).orderBy("version").collect():
            print(version, "readable" if readable else "erased", sep="\t")
    elif args.command == "board":
        sensor_stream.read_status_board(spark, args.table).write.mode("errorifexists").parquet(args.out)
    else:
        readings = sensor_stream.read_sensor_stream(spark, args.feed)
        if args.command == "alerts":
            query = sensor_stream.start_alerts_to_table(
                sensor_stream.window_stream(readings), args.table, args.checkpoint, drain=args.drain
            )
        elif args.command == "status":
            query = sensor_stream.start_status_board(readings, args.table, args.checkpoint, drain=args.drain)
        else:
            target = VersionedTable(spark, args.table, READING_SCHEMA, cluster_by=["timestamp"])
            query = sensor_stream.start_versioned_upsert(readings, target, args.checkpoint, drain=args.drain)
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopfloor", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the batch jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    batch = sub.add_parser("batch", help="run the whole batch job")
    batch.add_argument("--tables", required=True)
    batch.add_argument("--out", required=True)
    versions = sub.add_parser("versions", help="apply pending change requests to a versioned table")
    versions.add_argument("--tables", required=True)
    versions.add_argument("--table", required=True)
    _add_table_commands(sub)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"shopfloor-{args.command}").getOrCreate()
    if args.command == "run":
        JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    elif args.command == "batch":
        results = batch_job.run_batch_job(spark, args.tables, args.out)
        print("\n".join(f"{name}\t{args.out}/{name}" for name in results))
    elif args.command != "versions":
        _run_table_command(spark, args)
    else:
        table = versioning.build_table(spark, args.tables, args.table)
        print(f"latest version {table.latest_version()} at {table.path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
