"""Risk clustering of machines with MLlib.

Per-machine features come from one aggregate over the readings; standardising
and k-means are the stock MLlib stages, which fit with distributed
(tree-)aggregates. Only model parameters (k centres of five numbers, five means
and deviations) ever reach the driver.

Feature table rules: means and the sample standard deviation of temperature
(named ``temp_variance`` for compatibility, although it is a deviation), all
rounded to 9 decimals. A machine with a single temperature has no deviation,
which is taken as 0 for clustering; a machine missing any other feature is not
clustered and gets a null prediction.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import mean9, round9, stddev9

# Feature order used by the assembler, the scaler and the cluster centres.
FEATURE_COLUMNS = ["avg_temperature", "avg_pressure", "avg_vibration", "avg_defect_rate", "temp_variance"]

# Threads that submit k-means restarts concurrently (the default ten restarts
# all run at once; each is a sequence of small jobs on the cached points).
FIT_THREADS = 10

# Machines per partition of the cached clustering points.
POINTS_PER_PARTITION = 100_000


# MLlib wants a largest number of iterations; this one is never reached.
_UNTIL_SETTLED = 2**31 - 1


def machine_features(readings: DataFrame, *more: Column) -> DataFrame:
    """Per non-null machine: mean temperature, pressure, vibration and defect
    rate, and the sample standard deviation of temperature, then any ``more``."""
    return (
        readings.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            mean9("temperature").alias("avg_temperature"),
            mean9("pressure").alias("avg_pressure"),
            mean9("vibration").alias("avg_vibration"),
            mean9("defect_rate").alias("avg_defect_rate"),
            stddev9("temperature").alias("temp_variance"),
            *more,
        )
    )


def clustering_points(features: DataFrame) -> DataFrame:
    """Machines that can be clustered, with a missing deviation taken as 0."""
    return features.withColumn("temp_variance", F.coalesce("temp_variance", F.lit(0.0))).dropna(
        subset=FEATURE_COLUMNS[:4]
    )


def cluster_pipeline(k: int = 3, seed: int = 42, tol: float = 1e-6) -> Pipeline:
    """Assemble the five features, z-score them (sample deviation; a constant
    feature becomes 0) and run Euclidean k-means with k-means|| seeding.

    Centres are refined until none moves further than ``tol``, so they are the means
    of their members, however many iterations that takes."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
            StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True, withStd=True),
            KMeans(
                featuresCol="scaled_features",
                predictionCol="prediction",
                k=k,
                seed=seed,
                maxIter=_UNTIL_SETTLED,
                tol=tol,
                # The row solver also handles fewer distinct machines than k,
                # where the blocked solver fails.
                solver="row",
            ),
        ]
    )


def fit_scaler(points: DataFrame) -> PipelineModel:
    """Fit the assembly and standardisation of the features, without clustering."""
    assemble, scale, _ = cluster_pipeline().getStages()
    return PipelineModel(stages=[assemble, scale.fit(assemble.transform(points))])


def fit_clusters(
    features: DataFrame,
    k: int = 3,
    seed: int = 42,
    tol: float = 1e-6,
    restarts: int = 10,
) -> PipelineModel | None:
    """Fit the scaler once, then k-means ``restarts`` times with seeds ``seed``,
    ``seed + 1``, ... and keep the fit with the lowest within-cluster cost (ties
    to the lower seed).

    A single k-means run can stop in a poor local optimum; restarts make the
    result stable. Returns None when no machine can be clustered; the functions
    below then report no clusters and null predictions. The standardised points (one per machine) are cached for all
    fits and released afterwards. The restarts are independent Spark jobs on
    the same cached data and are submitted from a few threads at once, so the
    cluster is not idle between the small per-iteration jobs.
    """
    kmeans = cluster_pipeline(k, seed, tol).getStages()[-1]
    points = clustering_points(features)
    n_points = points.count()
    if n_points == 0:
        return None
    prep = fit_scaler(points)
    scaled = prep.transform(points).select("machine_id", "scaled_features")
    # Each k-means iteration is one small job over the points; size their
    # partitions by the number of machines rather than by the shuffle width.
    # The seeded start depends on them, so the size of the cluster must not.
    parts = max(1, -(-n_points // POINTS_PER_PARTITION))
    # Ordered by machine so that the seeded initialisation sees the same points
    # in the same order whatever the upstream partitioning was.
    scaled = scaled.repartitionByRange(parts, "machine_id").sortWithinPartitions("machine_id").persist()
    try:
        seeds = [seed + i for i in range(max(1, restarts))]

        def run(s: int):
            fit = kmeans.copy().setSeed(s).fit(scaled)
            return fit.summary.trainingCost, s, fit

        with ThreadPoolExecutor(max_workers=min(len(seeds), FIT_THREADS)) as pool:
            fits = list(pool.map(run, seeds))
        best = min(fits, key=lambda f: (f[0], f[1]))
        return PipelineModel(stages=[*prep.stages, best[2]])
    finally:
        scaled.unpersist()


def scale_features(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The standardised features of every clusterable machine, as ``z_*`` columns."""
    if model is None:
        return clustering_points(features).select(
            "machine_id", *[F.lit(None).cast("double").alias(f"z_{c}") for c in FEATURE_COLUMNS]
        )
    scaler_only = PipelineModel(stages=model.stages[:2])
    arr = vector_to_array(F.col("scaled_features"))
    return scaler_only.transform(clustering_points(features)).select(
        "machine_id", *[arr[i].alias(f"z_{c}") for i, c in enumerate(FEATURE_COLUMNS)]
    )


def predict_clusters(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``machine_id``, ``prediction`` for every clusterable machine."""
    if model is None:
        return clustering_points(features).select("machine_id", F.lit(None).cast("int").alias("prediction"))
    return model.transform(clustering_points(features)).select(
        "machine_id", F.col("prediction").cast("int").alias("prediction")
    )


def assign_clusters(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every machine of the feature table with its cluster (null if it could not
    be clustered); all feature columns are kept for later summaries."""
    return features.join(predict_clusters(model, features), "machine_id", "left")


def cluster_report(assigned: DataFrame, ordered: bool = True) -> DataFrame:
    """``machine_id``, ``avg_defect_rate``, ``prediction``, worst defect rate first."""
    out = assigned.select("machine_id", "avg_defect_rate", "prediction")
    if ordered:
        out = out.orderBy(F.col("avg_defect_rate").desc_nulls_last(), "machine_id")
    return out


def cluster_centres(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per cluster centre: ``prediction`` and the five coordinates (in
    standardised units). Built from the k centres held by the model."""
    centres = model.stages[-1].clusterCenters() if model is not None else []
    schema = T.StructType(
        [T.StructField("prediction", T.IntegerType(), False)]
        + [T.StructField(f"c_{c}", T.DoubleType(), False) for c in FEATURE_COLUMNS]
    )
    rows = [(i, *[float(x) for x in centre]) for i, centre in enumerate(centres)]
    return spark.createDataFrame(rows, schema)


def cluster_model_table(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Cluster centres with the number of machines in each (non-empty clusters)."""
    counts = predict_clusters(model, features).groupBy("prediction").agg(F.count(F.lit(1)).alias("machine_count"))
    return cluster_centres(features.sparkSession, model).join(counts, "prediction", "inner")


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """Per cluster (null included): unweighted mean over its machines of their
    mean defect rate and mean temperature, and the number of machines."""
    return assigned.groupBy("prediction").agg(
        round9(F.avg("avg_defect_rate")).alias("avg_defect"),
        round9(F.avg("avg_temperature")).alias("avg_temp"),
        F.count(F.lit(1)).alias("machine_count"),
    )


def risk_levels(assigned: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Name clusters by their mean defect rate: the worst ``High``, the best
    ``Low``, the others (or a lone cluster) ``Medium``; ties go to the lower id.

    The ranking runs over the k summary rows only, and those k rows are
    broadcast back to the machines.
    """
    summary = summary if summary is not None else cluster_summary(assigned)
    ranked = summary.where(F.col("prediction").isNotNull())
    order = Window.orderBy(F.col("avg_defect").desc_nulls_last(), F.col("prediction").asc())
    levels = (
        ranked.withColumn("rn", F.row_number().over(order))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
        .select(
            "prediction",
            F.when(F.col("n") == 1, "Medium")
            .when(F.col("rn") == 1, "High")
            .when(F.col("rn") == F.col("n"), "Low")
            .otherwise("Medium")
            .alias("risk_level"),
        )
    )
    return assigned.select("machine_id", "prediction").join(F.broadcast(levels), "prediction", "left").select(
        "machine_id", "prediction", "risk_level"
    )


def clustering_cost(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Within-cluster sum of squared distances of the clustered machines, and the
    number of clusters, as one row."""
    if model is None:
        return features.sparkSession.createDataFrame([(0.0, 0)], "cost double, clusters int")
    scaled = model.transform(clustering_points(features)).select(
        F.col("prediction").cast("int").alias("prediction"), vector_to_array("scaled_features").alias("z")
    )
    centres = cluster_centres(features.sparkSession, model)
    centre_arr = F.array(*[F.col(f"c_{c}") for c in FEATURE_COLUMNS])
    centres = centres.select("prediction", centre_arr.alias("c"))
    sq = F.aggregate(
        F.zip_with("z", "c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    k = len(model.stages[-1].clusterCenters())
    return (
        scaled.join(F.broadcast(centres), "prediction")
        .agg(F.coalesce(F.sum(sq), F.lit(0.0)).alias("cost"))
        .select("cost", F.lit(k).cast("int").alias("clusters"))
    )


def score_machines(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Assign new feature rows (e.g. from the sensor stream) to the fitted
    clusters, standardising with the means and deviations of the fit."""
    return features.join(predict_clusters(model, features), "machine_id", "left")


MACHINE_FEATURES_SQL = """
SELECT machine_id,
       round(avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END), 9)         AS avg_temperature,
       round(avg(CASE WHEN isnan(pressure) THEN NULL ELSE pressure END), 9)            AS avg_pressure,
       round(avg(CASE WHEN isnan(vibration) THEN NULL ELSE vibration END), 9)           AS avg_vibration,
       round(avg(CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END), 9)         AS avg_defect_rate,
       round(stddev_samp(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END), 9) AS temp_variance
FROM readings
WHERE machine_id IS NOT NULL
GROUP BY machine_id
"""

SCALED_MACHINE_FEATURES_SQL = f"""
WITH f AS (SELECT machine_id, avg_temperature, avg_pressure, avg_vibration, avg_defect_rate,
                  coalesce(temp_variance, 0.0) AS temp_variance
           FROM ({MACHINE_FEATURES_SQL}) x
           WHERE avg_temperature IS NOT NULL AND avg_pressure IS NOT NULL AND avg_vibration IS NOT NULL
             AND avg_defect_rate IS NOT NULL),
s AS (SELECT avg(avg_temperature) m1, stddev_samp(avg_temperature) s1,
             avg(avg_pressure) m2, stddev_samp(avg_pressure) s2,
             avg(avg_vibration) m3, stddev_samp(avg_vibration) s3,
             avg(avg_defect_rate) m4, stddev_samp(avg_defect_rate) s4,
             avg(temp_variance) m5, stddev_samp(temp_variance) s5 FROM f)
SELECT machine_id,
       CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE (avg_temperature - m1) / s1 END AS z_avg_temperature,
       CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (avg_pressure - m2) / s2 END    AS z_avg_pressure,
       CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (avg_vibration - m3) / s3 END   AS z_avg_vibration,
       CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE (avg_defect_rate - m4) / s4 END AS z_avg_defect_rate,
       CASE WHEN coalesce(s5, 0) = 0 THEN 0.0 ELSE (temp_variance - m5) / s5 END   AS z_temp_variance
FROM f, s
"""
