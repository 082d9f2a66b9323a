"""Changes in a machine's defect rate, and the sensor values that announce them.

Both start from means per machine and day or hour. These are few however many readings
there are, so a task can hold all those of a machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import finite, mean9, round9, utc_date
from shopfloor.schema import MEASURE_COLUMNS

#: A level needs this many days.
LEAST_DAYS = 3
#: Splits whose costs differ by less than this are equally good.
SAME_COST = 1e-9
#: Fewer pairs than this show no correlation.
LEAST_PAIRS = 3


def _timed(readings: DataFrame) -> DataFrame:
    return readings.where("machine_id is not null and timestamp is not null")


def defect_level_shifts(readings: DataFrame) -> DataFrame:
    """``(machine_id, changed_on, mean_before, mean_after, explained)``: when each machine's defect rate changed most.

    The daily means of a machine are cut where the squared distances from the means of
    both parts are least, at the earliest date if several are as good. ``explained`` is
    the share of the variation that the cut removes; near 0 means no real change. UTC days
    without values are skipped. Machines with fewer than six daily means, equal ones or an
    infinite one have no row.
    """
    machine = Window.partitionBy("machine_id")
    before = machine.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        _timed(readings)
        .groupBy("machine_id", utc_date("timestamp").alias("day"))
        .agg(mean9("defect_rate").alias("rate"))
        .where("rate is not null")
        # Distances from the machine's mean keep the sums of squares exact enough.
        .withColumns({"all": F.count("*").over(machine), "mean": F.avg("rate").over(machine), "varies": F.min("rate").over(machine) < F.max("rate").over(machine)})
        .where(F.col("varies") & (F.col("all") >= 2 * LEAST_DAYS) & (F.abs("mean") < float("inf")))
        .withColumn("off", F.col("rate") - F.col("mean"))
        .withColumns({
            "n": F.count("*").over(before), "sum": F.sum("off").over(before),
            "rest": F.sum("off").over(machine), "whole": F.sum(F.col("off") ** 2).over(machine),
        })
        .where((F.col("n") >= LEAST_DAYS) & (F.col("all") - F.col("n") >= LEAST_DAYS))
    )
    after, n_after = F.col("rest") - F.col("sum"), F.col("all") - F.col("n")
    saved = F.col("sum") ** 2 / F.col("n") + after**2 / n_after
    best = (
        days.withColumn("saved", saved)
        .withColumn("most", F.max("saved").over(machine))
        .where(F.col("saved") >= F.col("most") - SAME_COST)
        .groupBy("machine_id")
        .agg(F.min(F.struct(
            F.col("day").alias("changed_on"),
            round9(F.col("mean") + F.col("sum") / F.col("n")).alias("mean_before"),
            round9(F.col("mean") + after / n_after).alias("mean_after"),
            round9((F.col("saved") - F.col("rest") ** 2 / F.col("all")) / F.col("whole")).alias("explained"),
        )).alias("cut"))
    )
    return best.select("machine_id", "cut.*")


def defect_early_signs(readings: DataFrame, max_lead_hours: int = 24) -> DataFrame:
    """``(machine_id, measure, lead_hours, pairs, correlation)``: how each sensor value moves with later defect rates.

    The mean of a measure in a UTC hour is paired with the machine's mean defect rate
    ``lead_hours`` later. Hours without values make no pairs, and three are needed for a row.
    ``correlation`` is Pearson's, null if either side never varies or is infinite.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    measures = [m for m in MEASURE_COLUMNS if m != "defect_rate"]
    later = Window.partitionBy("machine_id").orderBy("hour").rangeBetween(0, max_lead_hours)
    pairs = (
        _timed(readings)
        .groupBy("machine_id", hour.alias("hour"))
        .agg(*(mean9(m).alias(m) for m in MEASURE_COLUMNS))
        .withColumn("later", F.collect_list(F.when(F.col("defect_rate").isNotNull(), F.struct(F.col("hour").alias("at"), "defect_rate"))).over(later))
        .select("machine_id", "hour", *measures, F.inline("later"))
    )
    of = lambda m: F.when(F.col(m).isNotNull(), F.col("defect_rate"))  # the other side of the pairs of m
    sums = pairs.groupBy("machine_id", (F.col("at") - F.col("hour")).cast("int").alias("lead_hours")).agg(*(
        F.struct(
            F.lit(m).alias("measure"), F.count(m).alias("pairs"), F.covar_pop(m, "defect_rate").alias("both"),
            F.var_pop(m).alias("one"), F.var_pop(of(m)).alias("other"),
        ).alias(m)
        for m in measures
    ))
    correlation = finite(F.try_divide("both", F.sqrt("one") * F.sqrt("other")))
    return (
        sums.select("machine_id", "lead_hours", F.inline(F.array(*measures)))
        .where(F.col("pairs") >= LEAST_PAIRS)
        .select("machine_id", "measure", "lead_hours", "pairs", F.round(correlation, 6).alias("correlation"))
    )


DEFECT_LEVEL_SHIFTS_SQL = """
WITH v AS (
  SELECT machine_id, "timestamp"::TIMESTAMP::DATE AS day, round(avg(defect_rate), 9) AS rate FROM readings
  WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan(defect_rate) GROUP BY ALL
), s AS (
  SELECT a.machine_id, a.day,
         avg(b.rate) FILTER (b.day < a.day) AS mean_before, avg(b.rate) FILTER (b.day >= a.day) AS mean_after,
         count(*) FILTER (b.day < a.day) * var_pop(b.rate) FILTER (b.day < a.day)
           + count(*) FILTER (b.day >= a.day) * var_pop(b.rate) FILTER (b.day >= a.day) AS cost,
         count(*) * var_pop(b.rate) AS whole
  FROM v a JOIN v b USING (machine_id) GROUP BY ALL
  HAVING count(*) FILTER (b.day < a.day) >= 3 AND count(*) FILTER (b.day >= a.day) >= 3 AND min(b.rate) < max(b.rate)
)
SELECT machine_id, min(day) AS changed_on, round(arg_min(mean_before, day), 9) AS mean_before,
       round(arg_min(mean_after, day), 9) AS mean_after, round(arg_min(1 - cost / whole, day), 9) AS explained
FROM (SELECT *, min(cost) OVER (PARTITION BY machine_id) AS least FROM s) t
WHERE cost <= least + 1e-9 GROUP BY machine_id
"""

DEFECT_EARLY_SIGNS_SQL = f"""
WITH v AS (
  SELECT machine_id, epoch_us("timestamp") // 3600000000 AS hour, unnest({MEASURE_COLUMNS}) AS measure,
         unnest([{", ".join(MEASURE_COLUMNS)}]) AS value
  FROM readings WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL
), h AS (
  SELECT machine_id, hour, measure, round(avg(value), 9) AS value FROM v WHERE NOT isnan(value) GROUP BY ALL
), p AS (
  SELECT a.machine_id, a.measure, b.hour - a.hour AS lead_hours, a.value AS x, b.value AS y
  FROM h a JOIN h b ON a.machine_id = b.machine_id AND b.hour BETWEEN a.hour AND a.hour + 24
  WHERE a.measure <> 'defect_rate' AND b.measure = 'defect_rate'
)
SELECT machine_id, measure, lead_hours, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS correlation
FROM p GROUP BY ALL HAVING count(*) >= 3
"""
