"""The command line runs jobs in the current session and writes Parquet."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from shopfloor import cli
from shopfloor.operators.versions import VersionedTable
from shopfloor.plans import reporting
from tests.frames import assert_same_rows, rows


def test_run_job_writes_parquet(spark, sf0001, workdir, capsys):
    assert cli.main(["jobs"]) == 0
    assert "machine_performance" in capsys.readouterr().out
    assert cli.main(["run", "kpi_dashboard", "--tables", sf0001, "--out", f"{workdir}/kpis"]) == 0
    written = spark.read.parquet(f"{workdir}/kpis")
    assert_same_rows(rows(written), rows(reporting.kpi_dashboard(spark, sf0001)))


def test_versions_command_resumes(spark, sf0001, workdir, capsys):
    args = ["versions", "--tables", sf0001, "--table", f"{workdir}/table"]
    assert cli.main(args) == 0
    first = capsys.readouterr().out
    assert cli.main(args) == 0
    assert capsys.readouterr().out == first


def test_stored_table_commands(spark, workdir, capsys):
    def run(*args):
        assert cli.main([args[0], "--table", f"{workdir}/t", *args[1:]]) == 0
        return capsys.readouterr().out.splitlines()

    def values(name):
        return sorted(r["n"] for r in spark.read.parquet(f"{workdir}/{name}").collect())

    table = VersionedTable(spark, f"{workdir}/t")
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    table.overwrite(spark.range(3).toDF("n"), start)
    table.append(spark.range(3, 5).toDF("n"), start + dt.timedelta(days=1))
    table.delete(F.col("n") == 0, start + dt.timedelta(days=2))
    assert [line.split("\t")[::2] for line in run("history")] == [["2", "DELETE"], ["1", "WRITE"], ["0", "WRITE"]]
    run("read", "--out", f"{workdir}/now")
    run("read", "--out", f"{workdir}/first", "--version", "0")
    run("read", "--out", f"{workdir}/then", "--time", "2025-03-04T12:00:00")
    run("diff", "--out", f"{workdir}/diff", "0", "2")
    run("changes", "--out", f"{workdir}/changes")
    changes = [(r["version"], r["change_type"], r["n"]) for r in spark.read.parquet(f"{workdir}/changes").collect()]
    assert sorted(changes) == [(0, "insert", 0), (0, "insert", 1), (0, "insert", 2), (1, "insert", 3), (1, "insert", 4), (2, "delete", 0)]
    assert (values("now"), values("first"), values("then"), values("diff")) == ([1, 2, 3, 4], [0, 1, 2], [0, 1, 2, 3, 4], [3, 4])
    assert run("restore", "0") == ["latest version 3"]
    assert run("purge", "--hours", "1")[-1] == "3\treadable"
    run("read", "--out", f"{workdir}/restored")
    assert values("restored") == [0, 1, 2]
