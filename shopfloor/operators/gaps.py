"""Reporting gaps: stretches in which a machine sent no reading.

A machine that stops reporting looks healthy in every mean; the gap between
two consecutive reading times is what shows it. The obvious plan, a ``lag``
window partitioned by machine, moves each machine's whole history into one
task, and one machine may hold a large share of all readings. Here the
readings are cut into (machine, time bucket) groups instead:

* within a bucket, the previous reading time is a ``lag`` over that bucket's
  readings only;
* for the first reading of a bucket, the previous time is the last reading of
  the nearest earlier non-empty bucket of the same machine, taken from a
  per-bucket table of (first, last) times with one row per machine and bucket.

Repeated readings at the same time count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_LIMIT = "30 minutes"
BUCKET = "1 hour"


def reporting_gaps(readings: DataFrame, limit: str = GAP_LIMIT, bucket: str = BUCKET) -> DataFrame:
    """Per machine, each pair of consecutive reading times more than ``limit``
    apart: ``machine_id``, ``gap_start``, ``gap_end``, ``gap_minutes``."""
    times = (
        readings.where(F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("machine_id", F.col("timestamp").alias("ts"))
        .distinct()
        .withColumn("_bucket", F.window("ts", bucket).start)
    )
    within = Window.partitionBy("machine_id", "_bucket").orderBy("ts")
    local = times.withColumn("_prev", F.lag("ts").over(within))
    buckets = times.groupBy("machine_id", "_bucket").agg(F.max("ts").alias("_last"))
    earlier = Window.partitionBy("machine_id").orderBy("_bucket")
    bridges = buckets.select("machine_id", "_bucket", F.lag("_last").over(earlier).alias("_prev_bucket_last"))
    prev = F.coalesce("_prev", "_prev_bucket_last")
    gap_micros = F.unix_micros("ts") - F.unix_micros(prev)
    return (
        local.join(bridges, ["machine_id", "_bucket"])
        .where(prev.isNotNull() & (F.col("ts") > prev + F.expr(f"INTERVAL {limit}")))
        .select(
            "machine_id",
            prev.alias("gap_start"),
            F.col("ts").alias("gap_end"),
            F.round(gap_micros / 60_000_000, 9).alias("gap_minutes"),
        )
    )


MACHINE_REPORTING_GAPS_SQL = """
SELECT machine_id, gap_start, gap_end,
       round((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000, 9) AS gap_minutes
FROM (
  SELECT machine_id, lag(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS gap_start, ts AS gap_end
  FROM (SELECT DISTINCT machine_id, "timestamp" AS ts FROM readings
        WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL) t
) g
WHERE gap_start IS NOT NULL AND gap_end > gap_start + INTERVAL 30 MINUTE
"""
