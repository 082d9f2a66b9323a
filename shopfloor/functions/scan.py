"""Prefix (running) aggregates over a global order, without a single-task window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one
task. Here the rows are range-partitioned on the order instead: each range
computes its own running maximum, the per-range maxima (one row per range) are
combined into an exclusive prefix, and that small table is broadcast back. The
ranges are drawn once and checkpointed: both steps must see the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import ensure_checkpoint_dir


def running_max_before(
    frame: DataFrame, order: list[str], value: str, out: str, ranges: int | None = None
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly before each
    row in ``order`` (null for the first row). ``order`` must be a total order."""
    n = ranges or frame.sparkSession.sparkContext.defaultParallelism
    ensure_checkpoint_dir(frame.sparkSession)
    ranged = frame.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(within))
    totals = ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a bound fixed by ``ranges``, safe to broadcast.
    prefix = totals.select("_range", F.max("_range_max").over(earlier).alias("_before"))
    return (
        local.join(F.broadcast(prefix), "_range", "left")
        .withColumn(out, F.greatest("_local", "_before"))
        .drop("_range", "_local", "_before")
    )
