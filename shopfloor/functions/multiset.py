"""Multiset operations that stay balanced when one row repeats very often.

A multiset difference counts each distinct row on both sides (a hash aggregate
with map-side combining, so a hot row is pre-aggregated before the shuffle) and
then emits the surplus copies. Emitting ``n`` copies of one row from one task
would put a hot row's whole weight on a single task, so all rows
are first cut into chunks of at most ``chunk`` copies, the chunks are spread
over the cluster, and only then expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 10_000


def replicate(frame: DataFrame, count: str, chunk: int = CHUNK) -> DataFrame:
    """Each row of ``frame`` repeated ``count`` times (rows with count <= 0 vanish).

    The ``count`` column is dropped from the result.
    """
    n = F.col(count).cast("long")
    cols = [c for c in frame.columns if c != count]
    chunks = frame.where(n > 0).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1)).alias("_c")
    )
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_c") * chunk).cast("int"))
    spread = sized.repartition(sized.sparkSession.sparkContext.defaultParallelism)
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_size"))).alias("_copy")).drop("_copy")


def difference(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Multiset difference ``left - right`` over ``cols``: a row found ``x`` times
    in ``left`` and ``y`` times in ``right`` appears ``max(0, x - y)`` times.
    Nulls are equal to nulls and all NaNs are one value, as in grouping."""
    return net_counts(left, right, cols).where(F.col("_net") > 0).transform(lambda f: replicate(f, "_net"))


def net_counts(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Per distinct row over ``cols``: copies in ``left`` minus copies in ``right``
    (as ``_net``), for rows where the two differ."""
    signed = left.select(*cols, F.lit(1).alias("_side")).unionByName(right.select(*cols, F.lit(-1).alias("_side")))
    return signed.groupBy(*cols).agg(F.sum("_side").alias("_net")).where(F.col("_net") != 0)
