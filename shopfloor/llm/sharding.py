"""Shards of near-equal size, cut from sampled key ranges."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import written
from shopfloor.session import load_table

#: Rows that one task sorts; ranges that hold over twice as many are cut again.
RANGE_ROWS = 1_000_000
#: Keys drawn for each range.
KEYS_PER_RANGE = 16


def _range_of(key: Column, bounds: list[dict], kind: str) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    held = F.from_json(F.lit(json.dumps(bounds)), f"array<{kind}>")

    def halve(span: Column, _: Column) -> Column:
        mid = F.floor((span["low"] + span["high"]) / 2).cast("int")
        above = F.get(held, mid) <= key
        return F.when(
            above, F.struct((mid + 1).alias("low"), span["high"].alias("high"))
        ).otherwise(F.struct(span["low"].alias("low"), mid.alias("high")))

    steps = F.sequence(F.lit(1), F.lit(math.ceil(math.log2(len(bounds) + 1))))
    whole = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))
    return F.reduce(steps, whole, halve, lambda span: span["low"])


def _sample(records: DataFrame, wanted: int, total: int) -> list[dict]:
    """About ``wanted`` keys, drawn with chances in proportion to size, in order."""
    drawn = records.where(F.rand(7) * total < F.col("_size") * wanted).select("_key").distinct().orderBy("_key")
    return [row["_key"].asDict() for row in drawn.toLocalIterator()]


def _splitters(records: DataFrame, n_ranges: int) -> list[dict]:
    """Bounds of about ``n_ranges`` key ranges with like sizes, none of them overfull."""
    kind = records.schema["_key"].dataType.simpleString()
    order = lambda key: tuple((v is not None, v) for v in key.values())  # as Spark sorts: nulls first
    total = records.agg(F.sum("_size")).first()[0] or 0
    keys = _sample(records, n_ranges * KEYS_PER_RANGE, total)
    bounds = [keys[i] for i in range(KEYS_PER_RANGE, len(keys), KEYS_PER_RANGE)]
    while True:
        placed = records.withColumn("_range", _range_of(F.col("_key"), bounds, kind))
        full = placed.groupBy("_range").agg(
            F.count("*").alias("n"), F.sum("_size").alias("bytes"), F.min("_key").alias("low"), F.max("_key").alias("high")
        ).where((F.col("n") > 2 * RANGE_ROWS) & (F.col("low") < F.col("high"))).collect()
        more = []
        for part in full:
            inside = placed.where(F.col("_range") == part["_range"])
            pieces = math.ceil(part["n"] / RANGE_ROWS)
            drawn = _sample(inside, pieces * KEYS_PER_RANGE, part["bytes"])
            more += [drawn[i] for i in range(KEYS_PER_RANGE, len(drawn), KEYS_PER_RANGE)] or [part["high"].asDict()]
        new = [key for key in more if key not in bounds]
        if not new:
            return bounds
        bounds = sorted(bounds + new, key=order)


def assign_shards(records: DataFrame, n_shards: int, keys: list[str], size: str = "size", together: int = 0) -> DataFrame:
    """``records`` with a ``shard`` from 0 and a ``slot`` that counts from 0 in it.

    Records are sorted by ``keys`` (longs or strings, nulls first) and cut where
    the running total of ``size`` (a positive long) passes each equal share, so a
    shard is off its share by no more than the records at its ends. Records that
    share their first ``together`` keys stay in one shard, and then a shard can be off
    by the groups at its ends; only a group larger than a share is cut. The sort is spread over ranges of sampled keys; only
    the totals of the ranges are added up in one place.
    """
    rest = [c for c in records.columns if c not in ("shard", "slot")]
    held = written(
        records.select(*rest, F.struct(*keys).alias("_key"), F.col(size).cast("long").alias("_size")), "records"
    )
    rows = held.count()
    bounds = _splitters(held, max(4 * n_shards, math.ceil(rows / RANGE_ROWS)))
    kind = held.schema["_key"].dataType.simpleString()
    placed = held.withColumn("_range", _range_of(F.col("_key"), bounds, kind))
    sums = placed.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rows_before"),
    )
    inside = Window.partitionBy("_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    total = held.agg(F.sum("_size")).first()[0] or 1
    placed = (
        placed.withColumn("_bytes_here", F.sum("_size").over(inside))
        .withColumn("_row_here", F.count("*").over(inside))
        .join(starts, "_range")
        .withColumn("_start", F.col("_bytes_before") + F.col("_bytes_here") - F.col("_size"))
        .withColumn("_place", F.col("_rows_before") + F.col("_row_here"))
    )
    middle = F.col("_start") + F.col("_size") / 2
    if together:
        placed = written(placed.withColumn("_group", F.struct(*(F.col("_key")[k].alias(k) for k in keys[:together]))), "placed")
        groups = placed.groupBy("_group").agg(F.min("_start").alias("_group_start"), F.sum("_size").alias("_group_size"))
        placed = placed.join(groups, "_group")
        whole = F.col("_group_size") * n_shards <= total
        middle = F.when(whole, F.col("_group_start") + F.col("_group_size") / 2).otherwise(middle)
    shard = F.least(F.floor(middle * n_shards / total), F.lit(n_shards - 1)).cast("int")
    cut = written(placed.select(*rest, shard.alias("shard"), "_place"), "shards")
    first = cut.groupBy("shard").agg(F.min("_place").alias("_first"))
    return cut.join(first, "shard").select(*rest, "shard", (F.col("_place") - F.col("_first")).alias("slot"))


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 24 shards of near-equal bytes; equal texts stay together."""
    body = F.coalesce("text", F.lit(""))
    records = load_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"),
    )
    return assign_shards(records, 24, ["text_hash", "doc_id"], together=1).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
