"""Readings that are unusual for the machine that sent them.

Plant-wide limits catch a machine late if it normally runs far below them. Here
each machine's own quartiles set the limits. The quartiles are exact, yet no task
holds a machine's values: they are counted per value, the counts are added up
over bins of like size, and only the bins that hold a quartile are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import finite, round9
from shopfloor.schema import MEASURE_COLUMNS

#: Bins for each factor of e in size: values in one bin differ by about 0.1 %.
BINS = 1000


def _between(low: Column, high: Column, position: Column) -> Column:
    """Value at a fractional position between two neighbours."""
    return F.when(low == high, low).otherwise(low + (high - low) * (position - F.floor(position)))


def machine_limits(readings: DataFrame) -> DataFrame:
    """``(machine_id, measure, lower_limit, upper_limit)``: one and a half times the
    distance between a machine's quartiles, below the first and above the third."""
    key = ["machine_id", "measure"]
    measures = F.array(*(F.struct(F.lit(m).alias("measure"), finite(m).alias("value")) for m in MEASURE_COLUMNS))
    values = readings.where(F.col("machine_id").isNotNull()).select("machine_id", F.inline(measures))
    scale = F.signum("value") * F.log1p(F.abs("value"))
    counted = (
        values.where(F.col("value").isNotNull())
        .groupBy(*key, "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bin", F.floor(scale * BINS))
    )

    machine = Window.partitionBy(*key)
    first, third = (F.lit(q) * (F.col("total") - 1) for q in (0.25, 0.75))
    ranks = F.array(F.floor(first), F.ceil(first), F.floor(third), F.ceil(third))
    asked = F.transform(ranks, lambda rank, i: F.struct(i.alias("ask"), rank.alias("rank")))

    def within(asks: Column, end: str, size: str) -> Column:
        return F.filter(asks, lambda a: (a["rank"] < F.col(end)) & (a["rank"] >= F.col(end) - F.col(size)))

    bins = (
        counted.groupBy(*key, "bin")
        .agg(F.sum("n").alias("in_bin"))
        .withColumns({"total": F.sum("in_bin").over(machine), "bin_end": F.sum("in_bin").over(machine.orderBy("bin"))})
        .withColumn("asks", within(asked, "bin_end", "in_bin"))
        .where(F.size("asks") > 0)
    )
    ordered = Window.partitionBy(*key, "bin").orderBy("value")
    found = (
        counted.join(bins, [*key, "bin"])
        .withColumn("end", F.col("bin_end") - F.col("in_bin") + F.sum("n").over(ordered))
        .select(*key, "total", "value", F.inline(within(F.col("asks"), "end", "n")))
    )
    at = [F.max(F.when(F.col("ask") == i, F.col("value"))).alias(f"v{i}") for i in range(4)]
    quartiles = found.groupBy(*key, "total").agg(*at).select(
        *key, _between(F.col("v0"), F.col("v1"), first).alias("q1"), _between(F.col("v2"), F.col("v3"), third).alias("q3")
    )
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return quartiles.select(
        *key,
        round9(finite(F.col("q1") - reach)).alias("lower_limit"),
        round9(finite(F.col("q3") + reach)).alias("upper_limit"),
    )


def baseline_outliers(readings: DataFrame) -> DataFrame:
    """One row per reading and measure whose value lies outside its machine's limits.

    Null and NaN are never unusual. Repeated readings are each listed.
    """
    limits = machine_limits(readings).groupBy("machine_id").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", F.struct("lower_limit", "upper_limit")))).alias("limits")
    )
    measures = F.array(*(
        F.struct(
            F.lit(m).alias("measure"),
            finite(m).alias("value"),
            F.col("limits")[m]["lower_limit"].alias("lower_limit"),
            F.col("limits")[m]["upper_limit"].alias("upper_limit"),
        )
        for m in MEASURE_COLUMNS
    ))
    return (
        readings.join(limits, "machine_id")
        .select("machine_id", "timestamp", "shift", F.inline(measures))
        .where((F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit")))
    )


BASELINE_OUTLIERS_SQL = f"""
WITH v AS (
  SELECT machine_id, "timestamp", shift, unnest({MEASURE_COLUMNS}) AS measure,
         unnest([{", ".join(MEASURE_COLUMNS)}]) AS value
  FROM readings WHERE machine_id IS NOT NULL
), c AS (
  SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)
), q AS (
  SELECT machine_id, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM c GROUP BY 1, 2
), l AS (
  SELECT machine_id, measure, round(q1 - 1.5 * (q3 - q1), 9) AS lower_limit, round(q3 + 1.5 * (q3 - q1), 9) AS upper_limit
  FROM q
)
SELECT machine_id, "timestamp", shift, measure, value, lower_limit, upper_limit
FROM c JOIN l USING (machine_id, measure)
WHERE value < lower_limit OR value > upper_limit
"""
