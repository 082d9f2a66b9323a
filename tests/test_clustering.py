"""Clustering: exact feature tables and the laws a k-means result must satisfy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.operators import clustering
from shopfloor.plans import reporting, risk
from shopfloor.session import load_table
from tests.frames import assert_same_rows, duck, rows


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return risk.fitted(spark, sf001)


def test_features_match_sql(spark, sf001):
    assert_same_rows(rows(risk.machine_features(spark, sf001)), rows(duck(sf001, clustering.MACHINE_FEATURES_SQL)))


def test_scaled_features_match_sql(spark, sf001, fitted):
    features, model = fitted
    got = clustering.scale_features(model, features)
    assert_same_rows(rows(got), rows(duck(sf001, clustering.SCALED_MACHINE_FEATURES_SQL)))


def test_kmeans_laws(spark, fitted):
    features, model = fitted
    z = {r["machine_id"]: np.array(r[1:], dtype=float) for r in clustering.scale_features(model, features).collect()}
    pred = {r["machine_id"]: r["prediction"] for r in clustering.predict_clusters(model, features).collect()}
    centres = {r["prediction"]: np.array(r[1:6], dtype=float) for r in
               clustering.cluster_model_table(model, features).orderBy("prediction").collect()}
    assert 1 <= len(centres) <= 3
    for m, point in z.items():
        d = {k: float(((point - c) ** 2).sum()) for k, c in centres.items()}
        assert d[pred[m]] <= min(d.values()) + 1e-9, "every machine is nearest to its own centre"
    for k, c in centres.items():
        members = np.array([z[m] for m, p in pred.items() if p == k])
        assert np.allclose(members.mean(axis=0), c, atol=1e-3), "each centre is the mean of its members"
    cost = clustering.clustering_cost(model, features).first()
    recomputed = sum(float(((z[m] - centres[pred[m]]) ** 2).sum()) for m in z)
    assert cost["cost"] == pytest.approx(recomputed, rel=1e-6)
    assert cost["clusters"] == len(centres)


def test_assignment_summary_and_risk(spark, fitted):
    features, model = fitted
    assigned = clustering.assign_clusters(model, features)
    report = clustering.cluster_report(assigned)
    assert report.count() == features.count()
    summary = {r["prediction"]: r for r in clustering.cluster_summary(assigned).collect()}
    levels = {r["machine_id"]: (r["prediction"], r["risk_level"]) for r in clustering.risk_levels(assigned).collect()}
    high = [summary[p]["avg_defect"] for p, lvl in levels.values() if lvl == "High"]
    low = [summary[p]["avg_defect"] for p, lvl in levels.values() if lvl == "Low"]
    assert high and low and min(high) >= max(low)
    assert all(lvl is None for p, lvl in levels.values() if p is None)
    assert sum(r["machine_count"] for r in summary.values()) == features.count()


def test_single_reading_machines_are_clustered(spark):
    # Made-up machines: one has a single reading (no deviation), one lacks a pressure.
    from shopfloor.schema import READING_SCHEMA
    import datetime as dt

    t = dt.datetime(2025, 3, 3)
    data = []
    for m, base in [(1, 70.0), (2, 71.0), (3, 80.0), (4, 81.0), (5, 60.0), (6, 61.0)]:
        for i in range(3):
            data.append((m, base + i, 14.0 + m / 10, 0.3, 45.0, 98.0, m / 3, t, "Morning"))
    data.append((7, 75.0, 14.0, 0.3, 45.0, 98.0, 1.0, t, "Morning"))
    data.append((8, 75.0, None, 0.3, 45.0, 98.0, 1.0, t, "Morning"))
    frame = spark.createDataFrame(data, READING_SCHEMA)
    features = clustering.machine_features(frame)
    model = clustering.fit_clusters(features)
    pred = {r["machine_id"]: r["prediction"] for r in clustering.assign_clusters(model, features).collect()}
    assert pred[7] is not None and pred[8] is None
    assert len({p for p in pred.values() if p is not None}) == 3


def test_stream_scoring_uses_fitted_scale(spark, sf001, fitted):
    out = risk.stream_cluster_scoring(spark, sf001)
    lines = load_table(spark, sf001, "sensor_json_lines")
    assert out.count() > 0
    assert out.where(F.col("stream_readings") <= 0).count() == 0
    assert lines.count() >= out.agg(F.sum("stream_readings")).first()[0]


def test_fewer_machines_than_clusters_and_constant_feature(spark):
    import datetime as dt

    from shopfloor.schema import READING_SCHEMA

    t = dt.datetime(2025, 3, 3)
    # Made-up machines: two of them, same pressure and vibration everywhere.
    data = [(m, 70.0 + m + i, 14.0, 0.3, 45.0, 98.0, float(m), t, "Morning") for m in (1, 2) for i in range(3)]
    features = clustering.machine_features(spark.createDataFrame(data, READING_SCHEMA))
    model = clustering.fit_clusters(features)
    z = {r["machine_id"]: r for r in clustering.scale_features(model, features).collect()}
    assert z[1]["z_avg_pressure"] == 0.0 and z[2]["z_avg_vibration"] == 0.0
    table = clustering.cluster_model_table(model, features).collect()
    assert 1 <= len(table) <= 2 and sum(r["machine_count"] for r in table) == 2
    levels = {r["machine_id"]: r["risk_level"] for r in clustering.risk_levels(clustering.assign_clusters(model, features)).collect()}
    assert set(levels.values()) <= {"High", "Low", "Medium"}


def test_single_machine_is_one_cluster(spark):
    import datetime as dt

    from shopfloor.schema import READING_SCHEMA

    # A made-up fleet of one machine.
    frame = spark.createDataFrame([(5, 70.0, 14.0, 0.3, 45.0, 98.0, 1.5, dt.datetime(2025, 3, 3), "Morning")],
                                  READING_SCHEMA)
    features = clustering.machine_features(frame)
    model = clustering.fit_clusters(features)
    assert [r["machine_count"] for r in clustering.cluster_model_table(model, features).collect()] == [1]
    assert clustering.risk_levels(clustering.assign_clusters(model, features)).first()["risk_level"] == "Medium"
    assert tuple(clustering.clustering_cost(model, features).first()) == (0.0, 1)


def test_separate_groups_are_found(spark):
    """Three invented kinds of machine, far apart in every feature."""
    import datetime as dt
    import statistics

    from shopfloor.schema import READING_SCHEMA

    kinds = {0: (60.0, 10.0, 0.1, 0.5), 1: (75.0, 14.0, 0.3, 2.0), 2: (90.0, 18.0, 0.5, 4.0)}
    data = [
        (m, kinds[m % 3][0] + i * (1 + m % 3), *kinds[m % 3][1:3], 40.0, 95.0, kinds[m % 3][3] + m / 100, dt.datetime(2025, 5, 5, i), "Morning")
        for m in range(12) for i in range(3)
    ]
    features = clustering.machine_features(spark.createDataFrame(data, READING_SCHEMA))
    model = clustering.fit_clusters(features)
    groups = {}
    for r in clustering.predict_clusters(model, features).collect():
        groups.setdefault(r["prediction"], set()).add(r["machine_id"])
    assert sorted(map(sorted, groups.values())) == [[k, k + 3, k + 6, k + 9] for k in range(3)]
    rates = [kinds[m % 3][3] + m / 100 for m in range(12)]
    want = [(x - statistics.mean(rates)) / statistics.stdev(rates) for x in rates]
    z = {r["machine_id"]: r["z_avg_defect_rate"] for r in clustering.scale_features(model, features).collect()}
    assert [z[m] for m in range(12)] == pytest.approx(want)


def test_work_list_shows_priority_and_risk(spark, sf0001):
    levels = {r["machine_id"]: r["risk_level"] for r in risk.cluster_risk_levels(spark, sf0001).collect()}
    listed = reporting.maintenance_priority(spark, sf0001).collect()
    want = [(r["machine_id"], r["defect_rate"], r["maintenance_priority"], levels.get(r["machine_id"])) for r in listed]
    assert want and {w[3] for w in want} - {None}
    found = risk.maintenance_with_risk_level(spark, sf0001)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_centres_of_a_large_fleet_are_the_means_of_their_members(spark):
    """Machines without clear groups, on which k-means takes long to settle."""
    sensors = {c: F.randn(seed) for seed, c in enumerate(clustering.FEATURE_COLUMNS)}
    features = spark.range(60_000).select(F.col("id").cast("int").alias("machine_id"), *[v.alias(c) for c, v in sensors.items()])
    model = clustering.fit_clusters(features, restarts=2)
    z = clustering.scale_features(model, features).join(clustering.predict_clusters(model, features), "machine_id")
    means = z.groupBy("prediction").agg(*[F.avg(f"z_{c}").alias(f"c_{c}") for c in clustering.FEATURE_COLUMNS]).collect()
    centres = {r["prediction"]: r for r in clustering.cluster_centres(spark, model).collect()}
    assert len(means) == 3
    for r in means:
        assert [r[k] for k in r.asDict()] == pytest.approx([centres[r["prediction"]][k] for k in r.asDict()], abs=1e-3)


def test_clustering_leaves_nothing_in_memory(spark, sf0001):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    risk.cluster_risk_levels(spark, sf0001).collect()
    risk.stream_cluster_scoring(spark, sf0001).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
