"""Every job copes with empty input tables (same schemas, no rows)."""

from __future__ import annotations

import pytest

from shopfloor.operators.versions import VersionNotFound
from shopfloor.plans import batch_job, ingest, reporting, risk, sensor_feed, versioning

TABLES = ["readings", "metric_csv_lines", "sensor_json_lines", "table_changes"]


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001):
    from shopfloor.session import fresh_dir

    folder = fresh_dir(spark, "empty-tables")
    for t in TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_reports_on_empty_tables(spark, empty_dir):
    assert tuple(reporting.reading_profile(spark, empty_dir).first()) == (0, 0)
    assert reporting.overall_defect_rate(spark, empty_dir).first()[0] is None
    assert reporting.graph_vertices(spark, empty_dir).count() == 3
    assert reporting.machine_performance(spark, empty_dir).count() == 0
    assert ingest.csv_ingest_summary(spark, empty_dir).count() == 0
    assert sensor_feed.late_stream_rows(spark, empty_dir).count() == 0


def test_clustering_on_empty_tables(spark, empty_dir):
    assert tuple(risk.kmeans_cost(spark, empty_dir).first()) == (0.0, 0)
    assert risk.machine_cluster_model(spark, empty_dir).count() == 0
    assert risk.cluster_risk_levels(spark, empty_dir).count() == 0


def test_versions_on_empty_change_log(spark, empty_dir):
    assert versioning.versioned_table_build(spark, empty_dir).count() == 0
    assert versioning.version_count(spark, empty_dir).first()[0] == 0
    assert versioning.retention_purge(spark, empty_dir).count() == 0
    with pytest.raises(VersionNotFound):
        versioning.snapshot_as_of_version(spark, empty_dir)


def test_batch_job_on_empty_tables(spark, empty_dir, workdir):
    results = batch_job.run_batch_job(spark, empty_dir, workdir)
    assert results["kpi_dashboard"].count() == 0 and results["graph_vertices"].count() == 3
