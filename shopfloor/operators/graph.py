"""The machine-shift graph as two DataFrames: vertices and edges.

Machines and shifts share one id space. Shift vertices are fixed (the plant runs
three named shifts); machine vertices and edges are derived from the readings,
so the graph grows with the fleet. No graph library is needed: every question
asked of the graph is a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import above

# Shift name -> vertex id. Names match exactly (case and spaces matter).
SHIFT_IDS = {"Morning": 1, "Afternoon": 2, "Evening": 3}

VERTEX_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
    ]
)


def shift_id(shift: str = "shift", shift_ids: dict[str, int] | None = None):
    """Vertex id of a shift name, null for any other value."""
    ids = shift_ids or SHIFT_IDS
    expr = None
    for name, sid in ids.items():
        expr = (F.when if expr is None else expr.when)(F.col(shift) == F.lit(name), F.lit(sid).cast("long"))
    return expr


def shift_vertices(spark: SparkSession, shift_ids: dict[str, int] | None = None) -> DataFrame:
    ids = shift_ids or SHIFT_IDS
    rows = [(int(sid), f"{name}_Shift", "Shift") for name, sid in ids.items()]
    return spark.createDataFrame(rows, VERTEX_SCHEMA)


def machine_vertices(
    readings: DataFrame, threshold: float = 2.0, shift_ids: dict[str, int] | None = None
) -> DataFrame:
    """One vertex per machine: ``High_Risk`` if any of its readings is above
    ``threshold``, else ``Normal``.

    A single aggregate answers both "which machines" and "is any reading high",
    so no join with the high-defect list is needed.
    """
    per_machine = (
        readings.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.max(F.when(above("defect_rate", threshold), 1).otherwise(0)).alias("high"))
    )
    return vertices_from_flags(per_machine, shift_ids)


def vertices_from_flags(per_machine: DataFrame, shift_ids: dict[str, int] | None = None) -> DataFrame:
    """Machine vertices from one row per machine with a 0/1 ``high`` flag.

    A machine id that equals a shift id fails the job, since the vertex ids
    would collide.
    """
    ids = sorted((shift_ids or SHIFT_IDS).values())
    vid = F.col("machine_id").cast("long")
    checked_id = F.when(
        vid.isin(*ids),
        F.raise_error(F.concat(F.lit("machine id collides with a shift vertex id: "), vid.cast("string"))),
    ).otherwise(vid)
    return per_machine.select(
        checked_id.cast("long").alias("id"),
        F.concat(F.lit("Machine_"), F.col("machine_id").cast("string")).alias("name"),
        F.when(F.col("high") == 1, "High_Risk").otherwise("Normal").alias("type"),
    )


def graph_vertices(
    readings: DataFrame, threshold: float = 2.0, shift_ids: dict[str, int] | None = None
) -> DataFrame:
    """Machine vertices plus the fixed shift vertices."""
    spark = readings.sparkSession
    return machine_vertices(readings, threshold, shift_ids).unionByName(shift_vertices(spark, shift_ids))


def graph_edges(readings: DataFrame, shift_ids: dict[str, int] | None = None) -> DataFrame:
    """One ``operates_in`` edge per observed (machine, known shift) pair."""
    return (
        readings.where(F.col("machine_id").isNotNull())
        .select(F.col("machine_id").cast("long").alias("src"), shift_id("shift", shift_ids).alias("dst"))
        .where(F.col("dst").isNotNull())
        .distinct()
        .withColumn("relationship", F.lit("operates_in"))
    )


def shift_machines(edges: DataFrame) -> DataFrame:
    """Per shift, its machines as a sorted array.

    Edges are distinct pairs, so each array is bounded by the fleet size, not by
    the number of readings.
    """
    return edges.groupBy("dst").agg(F.sort_array(F.collect_set("src")).alias("machines"))


def high_risk_per_shift(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per shift vertex: machines operating in it and how many are high-risk.

    All shift vertices appear, with zeros where nothing operates.
    """
    machines = vertices.where(F.col("type") != "Shift").select(F.col("id").alias("src"), "type")
    counts = (
        edges.join(machines, "src", "left")
        .groupBy("dst")
        .agg(
            F.count(F.lit(1)).alias("machines"),
            F.sum(F.when(F.col("type") == "High_Risk", 1).otherwise(0)).cast("bigint").alias("high_risk_machines"),
        )
    )
    shifts = vertices.where(F.col("type") == "Shift").select("id", "name")
    return shifts.join(F.broadcast(counts), shifts.id == counts.dst, "left").select(
        "id",
        "name",
        F.coalesce("machines", F.lit(0)).cast("bigint").alias("machines"),
        F.coalesce("high_risk_machines", F.lit(0)).cast("bigint").alias("high_risk_machines"),
    )


GRAPH_EDGES_SQL = """
SELECT DISTINCT CAST(machine_id AS BIGINT) AS src,
       CAST(CASE shift WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 END AS BIGINT) AS dst,
       'operates_in' AS relationship
FROM readings
WHERE machine_id IS NOT NULL AND shift IN ('Morning', 'Afternoon', 'Evening')
"""

GRAPH_VERTICES_SQL = """
SELECT CAST(machine_id AS BIGINT) AS id, 'Machine_' || CAST(machine_id AS VARCHAR) AS name,
       CASE WHEN bool_or(coalesce(defect_rate > 2.0 AND NOT isnan(defect_rate), false)) THEN 'High_Risk'
            ELSE 'Normal' END AS type
FROM readings WHERE machine_id IS NOT NULL GROUP BY machine_id
UNION ALL
SELECT * FROM (VALUES (1::BIGINT, 'Morning_Shift', 'Shift'), (2::BIGINT, 'Afternoon_Shift', 'Shift'),
                      (3::BIGINT, 'Evening_Shift', 'Shift')) v(id, name, type)
"""

SHIFT_MACHINE_ADJACENCY_SQL = f"""
SELECT dst, list_sort(list(DISTINCT src)) AS machines FROM ({GRAPH_EDGES_SQL}) e GROUP BY dst
"""

HIGH_RISK_PER_SHIFT_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}), e AS ({GRAPH_EDGES_SQL})
SELECT s.id, s.name,
       CAST(count(e.src) AS BIGINT) AS machines,
       CAST(count(e.src) FILTER (WHERE m.type = 'High_Risk') AS BIGINT) AS high_risk_machines
FROM (SELECT * FROM v WHERE type = 'Shift') s
LEFT JOIN e ON e.dst = s.id
LEFT JOIN (SELECT * FROM v WHERE type <> 'Shift') m ON m.id = e.src
GROUP BY s.id, s.name
"""
