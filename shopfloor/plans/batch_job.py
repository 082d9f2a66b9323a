"""The whole batch job from one entry point.

Ingest (validated CSV lines into a typed table), reports, maintenance and
quality alerts, risk clustering, the machine-shift graph, the versioned table
built from the change requests, and the exports. The machine and shift
reports, the maintenance list and the graph all come from one
machine-shift summary (a single scan of the readings, written as a table);
windows, clustering features and the exports read the readings themselves.
Each result is written once, as Parquet, under ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopfloor.operators import alerts, clustering, reports, summary, windows
from shopfloor.plans import ingest, versioning
from shopfloor.plans.reporting import readings
from shopfloor.session import fresh_dir
from shopfloor.sources import exports

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType(), False),
        T.StructField("output", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def run_batch_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Run every batch stage; returns each result as read back from ``out_dir``.

    ``out_dir`` should be a new folder per run (results are never written over
    an earlier run's), e.g. one named after the run date.
    """
    frame = readings(spark, tables_dir)
    results: dict[str, DataFrame] = {}

    def keep(name: str, result: DataFrame) -> None:
        path = f"{out_dir}/{name}"
        result.write.mode("errorifexists").parquet(path)
        results[name] = spark.read.parquet(path)

    results["validated_readings"] = ingest.ingest_csv(
        spark, ingest.csv_line_table(spark, tables_dir), f"{out_dir}/validated_readings"
    )
    # One scan feeds every machine and shift report: the per-(shift, machine)
    # summary is written once and the reports are small aggregates over it.
    keep("machine_shift_summary", summary.machine_shift_summary(frame))
    per_key = results["machine_shift_summary"]
    keep("kpi_dashboard", summary.kpi_dashboard(per_key))
    keep("machine_performance", summary.machine_performance(per_key))
    keep("shift_performance", summary.shift_performance(per_key))
    keep("shift_rating", reports.shift_rating(results["kpi_dashboard"], ordered=False))
    keep("maintenance_priority", alerts.maintenance_priority(summary.maintenance_candidates(per_key)))
    keep("window_alerts", windows.window_alerts(windows.window_metrics(frame)))

    features = clustering.machine_features(frame).persist()
    try:
        model = clustering.fit_clusters(features)
        assigned = clustering.assign_clusters(model, features)
        keep("cluster_assignment", clustering.cluster_report(assigned, ordered=False))
        keep("cluster_risk_levels", clustering.risk_levels(assigned))
    finally:
        features.unpersist()

    keep("graph_vertices", summary.graph_vertices(spark, per_key))
    keep("graph_edges", summary.graph_edges(per_key))

    table = versioning.build_table(
        spark, tables_dir, f"{out_dir}/versioned/table", csv_rows=results["validated_readings"]
    )
    results["versioned_table"] = table.read()
    results["version_history"] = table.history()

    exports.export_parquet(frame, f"{out_dir}/warehouse")
    results["warehouse"] = spark.read.parquet(f"{out_dir}/warehouse")
    exports.export_csv(alerts.quality_alerts(frame), f"{out_dir}/quality_alerts")
    results["quality_alerts"] = exports.read_exported_csv(spark, f"{out_dir}/quality_alerts")
    return results


def end_to_end_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole batch job into a new folder; one row per step with the
    number of rows it produced."""
    out_dir = fresh_dir(spark, "batch-run")
    results = run_batch_job(spark, tables_dir, out_dir)
    summary = [(name, f"{out_dir}/{name}", int(result.count())) for name, result in results.items()]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
