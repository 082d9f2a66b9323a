"""The end-to-end batch job writes every stage and agrees with the single jobs."""

from __future__ import annotations

from shopfloor.plans import batch_job, reporting, versioning
from shopfloor.sources import csv_lines
from tests.frames import assert_same_rows, rows


def test_batch_job_outputs(spark, sf0001, workdir, monkeypatch):
    validated = []
    classify = csv_lines.classify_lines
    monkeypatch.setattr(csv_lines, "classify_lines", lambda lines: validated.append(1) or classify(lines))
    results = batch_job.run_batch_job(spark, sf0001, workdir)
    assert validated == [1]  # the CSV lines are parsed once
    assert {"validated_readings", "kpi_dashboard", "shift_rating", "cluster_assignment", "graph_edges",
            "versioned_table", "version_history", "warehouse", "quality_alerts"} <= set(results)
    assert_same_rows(rows(results["kpi_dashboard"]), rows(reporting.kpi_dashboard(spark, sf0001)))
    assert_same_rows(rows(results["shift_rating"]), rows(reporting.shift_rating(spark, sf0001)))
    assert_same_rows(rows(results["quality_alerts"]), rows(reporting.quality_alerts(spark, sf0001)))
    for name in ("machine_performance", "shift_performance", "maintenance_priority", "graph_vertices", "graph_edges"):
        assert_same_rows(rows(results[name]), rows(getattr(reporting, name)(spark, sf0001)))
    assert_same_rows(rows(results["versioned_table"]), rows(versioning.versioned_table_build(spark, sf0001)))
    assert results["warehouse"].count() == reporting.readings(spark, sf0001).count()
    summary = {r["step"]: r["rows"] for r in batch_job.end_to_end_batch_run(spark, sf0001).collect()}
    assert summary["warehouse"] == results["warehouse"].count()
