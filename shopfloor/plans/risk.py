"""Machine risk clustering jobs.

The feature table has one row per machine, so it is small next to the readings
it summarises; it is computed once per job and written, for the scaler and k-means
to fit on and for predictions to be joined back to.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import alerts, clustering
from shopfloor.plans.reporting import readings
from shopfloor.session import load_table, stored
from shopfloor.sources.json_lines import parse_sensor_json


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(clustering.machine_features(readings(spark, tables_dir)), "machine-features")


def fitted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, PipelineModel]:
    """Machine features (stored) and the pipeline fitted on them."""
    features = _features(spark, tables_dir)
    return features, clustering.fit_clusters(features)


def machine_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine clustering features."""
    return clustering.machine_features(readings(spark, tables_dir))


def scaled_machine_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five features standardised across machines."""
    features = _features(spark, tables_dir)
    points = clustering.clustering_points(features)
    return clustering.scale_features(None if points.isEmpty() else clustering.fit_scaler(points), features)


def machine_cluster_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means (k = 3) centres with their machine counts."""
    features, model = fitted(spark, tables_dir)
    return clustering.cluster_model_table(model, features)


def cluster_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every machine's cluster, with its mean defect rate."""
    features, model = fitted(spark, tables_dir)
    return clustering.cluster_report(clustering.assign_clusters(model, features))


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: mean defect rate, mean temperature and size."""
    features, model = fitted(spark, tables_dir)
    return clustering.cluster_summary(clustering.assign_clusters(model, features))


def cluster_risk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every machine's cluster named High, Medium or Low risk."""
    features, model = fitted(spark, tables_dir)
    return clustering.risk_levels(clustering.assign_clusters(model, features))


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances of the fitted clustering."""
    features, model = fitted(spark, tables_dir)
    return clustering.clustering_cost(model, features)


def maintenance_with_risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance work list: rule-based priority next to the cluster risk level."""
    frame = readings(spark, tables_dir)
    features, model = fitted(spark, tables_dir)
    levels = clustering.risk_levels(clustering.assign_clusters(model, features))
    priority = alerts.maintenance_priority(alerts.maintenance_candidates(frame))
    return priority.join(levels.select("machine_id", "risk_level"), "machine_id", "left").select(
        "machine_id", "defect_rate", "maintenance_priority", "risk_level"
    )


def stream_cluster_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score machines seen in the sensor feed against clusters fitted on the
    stored readings: features over the feed's lines, standardised with the fit's
    means and deviations, nearest centre."""
    features, model = fitted(spark, tables_dir)
    lines = load_table(spark, tables_dir, "sensor_json_lines")
    stream_features = clustering.machine_features(parse_sensor_json(lines), F.count("*").alias("stream_readings"))
    scored = clustering.score_machines(model, stored(stream_features, "feed-features"))
    return scored.select("machine_id", "stream_readings", "avg_defect_rate", "prediction")
