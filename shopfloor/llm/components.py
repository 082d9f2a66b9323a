"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them.

    ``large`` moves the neighbours above the node, the other kind the node itself
    and those below it. A node with very many neighbours is only a skewed join
    against one row, which Spark splits.
    """
    if large:
        links = links.union(links.select("b", "a"))
    lowest = links.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
    near = links.join(lowest, "a")
    if large:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.toDF("a", "b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` but the roots themselves.

    ``links`` has two columns of one orderable type and no nulls; direction,
    repeats and self-links do not matter. ``root`` is the smallest node of the
    component. Alternates large and small stars, which ends after a number of
    passes that grows with the logarithm of the graph; each pass is written, so
    neither plans nor lineage pile up. No links give no rows.
    """
    first, second = links.columns
    state, seen = links.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).where("a != b").distinct(), None
    while True:
        state = written(state, "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return state.toDF("node", "root")
        seen = now
        state = _star(_star(state, large=True), large=False)
