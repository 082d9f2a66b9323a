"""How long machines ran, how well, and on how much energy.

A machine is taken to run between two successive readings if they are close
together. Finding the next reading by machine alone would put a busy machine's
whole history into one task. So time is cut into slots, and readings shortly before
or after a slot are shown to it too: each slot then knows all that covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import finite, round9
from shopfloor.functions.timeutil import MICROS_PER_DAY
from shopfloor.session import stored

#: Readings further apart than this say nothing about the time between them.
LIMIT_MINUTES = 30
_MINUTE = 60_000_000
#: Length of a slot, a part of a day.
_SLOT = 4 * 60 * _MINUTE


def _covered(readings: DataFrame, limit_minutes: int) -> DataFrame:
    """``readings``, one for each machine and time ``at`` in microseconds, once for each slot they matter to.

    ``start`` to ``end`` is the part of the slot from a reading to the next one, empty if that
    is more than ``limit_minutes`` later. ``own`` tells whether the reading lies in the slot.
    """
    limit = limit_minutes * _MINUTE
    slot_of = lambda at: at - F.pmod(at, F.lit(_SLOT))
    at, slot = F.col("at"), F.col("slot")
    following = F.lead("at").over(Window.partitionBy("machine_id", "slot").orderBy("at"))
    return (
        readings.withColumn("slot", F.explode(F.sequence(slot_of(at - limit), slot_of(at + limit), F.lit(_SLOT))))
        .withColumn("next", following)
        .withColumn("end", F.least(F.when(F.col("next") - at <= limit, F.col("next")).otherwise(at), slot + _SLOT))
        .withColumn("start", F.least(F.greatest(at, slot), "end"))
        .withColumn("own", (at >= slot) & (at < slot + _SLOT))
    )


def _day(at: Column) -> Column:
    return F.date_from_unix_date(((at - F.pmod(at, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def _six(value: Column) -> Column:
    """Six decimals, halves away from zero; what the order of a sum changes is rounded off first."""
    return F.round(round9(value), 6)


def energy_use(readings: DataFrame, limit_minutes: int = LIMIT_MINUTES) -> DataFrame:
    """``(machine_id, day, measured_hours, energy_kwh)`` for each machine and UTC day with measured time.

    A reading's power holds until the machine's next one, but counts only if that comes
    within ``limit_minutes``. Different powers at one time are averaged; null, NaN and
    negative ones are left out. Nothing is estimated for time without readings.
    """
    power = finite("power_consumption")
    at_once = (
        readings.where(F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull() & (power >= 0))
        .select("machine_id", F.unix_micros("timestamp").alias("at"), power.alias("power"))
        .distinct()
        .groupBy("machine_id", "at")
        .agg(F.avg("power").alias("power"))
    )
    length = F.col("end") - F.col("start")
    hours = lambda total: _six(total / (60 * _MINUTE))
    return (
        _covered(at_once, limit_minutes)
        .where(length > 0)
        .groupBy("machine_id", _day(F.col("slot")).alias("day"))
        .agg(hours(F.sum(length)).alias("measured_hours"), hours(F.sum(F.col("power") * length)).alias("energy_kwh"))
    )


def _minute(text: str) -> int:
    hours, minutes = text.split(":")
    return int(hours) * 60 + int(minutes)


def _rows(fields: str, values: list[tuple]) -> Column:
    """An array of structs, which may be empty."""
    return F.array(*(F.struct(*value).cast(f"struct<{fields}>") for value in values)).cast(f"array<struct<{fields}>>")


def machine_oee(readings: DataFrame, shift_hours: DataFrame, limit_minutes: int = LIMIT_MINUTES) -> DataFrame:
    """Overall equipment effectiveness of each machine in each run of a shift.

    ``shift_hours`` gives the UTC times at which each shift starts and ends every day, the
    next day if the end isn't later; ``shift_date`` is the date of the start. A machine
    has a row for every run between its first and its last reading, also if it sent none in it.

    ``availability`` is the share of the run in which successive readings were at most
    ``limit_minutes`` apart, ``performance`` a hundredth of the mean production rate and
    ``quality`` what a hundredth of the mean defect rate leaves of one. Means skip null and
    NaN. ``oee`` is their product: 0 if the machine never ran, else null if a mean is missing.
    """
    # A plant has a handful of shifts. One past midnight falls into a piece on each of two days.
    runs, pieces = [], []
    for row in shift_hours.distinct().collect():
        start, end = _minute(row["start_time"]) * _MINUTE, _minute(row["end_time"]) * _MINUTE
        end += 0 if end > start else MICROS_PER_DAY
        runs.append((row["shift"], start, end))
        pieces.append((row["shift"], 0, start, min(end, MICROS_PER_DAY)))
        if end > MICROS_PER_DAY:
            pieces.append((row["shift"], 1, 0, end - MICROS_PER_DAY))

    # Each machine's days are added up piece by piece, so that only a row a day moves on.
    rates = {"made": finite("production_rate"), "spoilt": finite("defect_rate")}
    at_once = (
        readings.where("machine_id is not null and timestamp is not null")
        .groupBy("machine_id", F.unix_micros("timestamp").alias("at"))
        .agg(*(f(rate).alias(f"{name}_{kind}") for name, rate in rates.items() for kind, f in (("sum", F.sum), ("n", F.count))))
    )
    time = lambda c: F.col(c) - F.unix_date("day").cast("long") * MICROS_PER_DAY
    sums = [f"{name}_{kind}" for name in rates for kind in ("sum", "n")]
    columns = []
    for i, (_, _, start, end) in enumerate(pieces):
        ran = F.least(time("end"), F.lit(end)) - F.greatest(time("start"), F.lit(start))
        columns.append(F.sum(F.greatest(ran, F.lit(0))).alias(f"ran{i}"))
        inside = F.col("own") & (time("at") >= start) & (time("at") < end)
        columns += [F.sum(F.when(inside, F.col(c))).alias(f"{c}{i}") for c in sums]
    own_time = F.when(F.col("own"), F.col("at"))
    daily = stored(
        _covered(at_once, limit_minutes)
        .withColumn("day", _day(F.col("slot")))
        .groupBy("machine_id", "day")
        .agg(F.min(own_time).alias("first"), F.max(own_time).alias("last"), *columns),
        "machine-days",
    )

    seen = _rows(
        "shift:string,shift_date:date,ran:bigint,made_sum:double,made_n:bigint,spoilt_sum:double,spoilt_n:bigint",
        [(F.lit(s), F.date_sub("day", back), f"ran{i}", *(f"{c}{i}" for c in sums)) for i, (s, back, _, _) in enumerate(pieces)],
    )
    key = ["machine_id", "shift_date", "shift"]
    measured = daily.select("machine_id", F.inline(seen)).groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("ran", *sums)))

    plan = _rows("shift:string,start:bigint,end:bigint", [tuple(F.lit(value) for value in run) for run in runs])
    begins = F.unix_date("shift_date").cast("long") * MICROS_PER_DAY
    due = (
        daily.groupBy("machine_id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("shift_date", F.explode(F.sequence(F.date_sub(_day(F.col("first")), 1), _day(F.col("last")))))
        .select("*", F.inline(plan))
        .where((begins + F.col("end") > F.col("first")) & (begins + F.col("start") <= F.col("last")))
        .select(*key, (F.col("end") - F.col("start")).alias("length"))
    )
    availability = F.coalesce("ran", F.lit(0)) / F.col("length")
    performance = F.try_divide("made_sum", "made_n") / 100
    quality = 1 - F.try_divide("spoilt_sum", "spoilt_n") / 100
    oee = F.when(availability == 0, F.lit(0.0)).otherwise(availability * performance * quality)
    return due.join(measured, key, "left").select(
        *key,
        *(_six(c).alias(name) for name, c in
          {"availability": availability, "performance": performance, "quality": quality, "oee": oee}.items()),
    )


ENERGY_USE_SQL = """
WITH p AS (
  SELECT machine_id, "timestamp"::TIMESTAMP AS ts, avg(DISTINCT power_consumption) AS kw FROM readings
  WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL AND power_consumption >= 0 AND NOT isnan(power_consumption)
  GROUP BY ALL
), s AS (
  SELECT *, lead(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS until FROM p
), d AS (
  SELECT *, unnest(generate_series(date_trunc('day', ts), until, INTERVAL 1 DAY))::TIMESTAMP AS day
  FROM s WHERE until <= ts + INTERVAL 30 MINUTE
), h AS (
  SELECT *, (epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(ts, day))) / 3.6e9 AS hours FROM d
)
SELECT machine_id, day::DATE AS day, round(sum(hours)::DECIMAL(38, 9), 6)::DOUBLE AS measured_hours,
       round(sum(kw * hours)::DECIMAL(38, 9), 6)::DOUBLE AS energy_kwh
FROM h WHERE hours > 0 GROUP BY ALL
"""

MACHINE_OEE_SQL = """
WITH r AS (
  SELECT machine_id, "timestamp"::TIMESTAMP AS ts, 
         CASE WHEN NOT isnan(production_rate) THEN production_rate END AS made, CASE WHEN NOT isnan(defect_rate) THEN defect_rate END AS spoilt
  FROM readings WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL
), m AS (
  SELECT machine_id, min(ts) AS first, max(ts) AS last FROM r GROUP BY 1
), h AS (
  SELECT DISTINCT shift, start_time::INTERVAL AS s, end_time::INTERVAL + CASE WHEN end_time > start_time THEN INTERVAL 0 DAY ELSE INTERVAL 1 DAY END AS e
  FROM (SELECT shift, start_time || ':00' AS start_time, end_time || ':00' AS end_time FROM shift_hours) t
), d AS (
  SELECT *, unnest(generate_series(date_trunc('day', first) - INTERVAL 1 DAY, last, INTERVAL 1 DAY))::TIMESTAMP AS day FROM m
), runs AS (
  SELECT machine_id, day, shift, day + s AS run_start, day + e AS run_end FROM d, h WHERE day + e > first AND day + s <= last
), up AS (
  SELECT machine_id, ts, lead(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS until FROM (SELECT DISTINCT machine_id, ts FROM r) t
), a AS (
  SELECT machine_id, day, shift, sum(epoch_us(least(until, run_end)) - epoch_us(greatest(ts, run_start))) AS ran
  FROM runs JOIN up USING (machine_id)
  WHERE until <= ts + INTERVAL 30 MINUTE AND ts < run_end AND until > run_start GROUP BY ALL
), q AS (
  SELECT machine_id, day, shift, avg(made) / 100 AS performance, 1 - avg(spoilt) / 100 AS quality
  FROM runs JOIN r USING (machine_id) WHERE ts >= run_start AND ts < run_end GROUP BY ALL
), f AS (
  SELECT *, coalesce(ran, 0) / (epoch_us(run_end) - epoch_us(run_start)) AS availability
  FROM runs LEFT JOIN a USING (machine_id, day, shift) LEFT JOIN q USING (machine_id, day, shift)
)
SELECT machine_id, day::DATE AS shift_date, shift, round(availability::DECIMAL(38, 9), 6)::DOUBLE AS availability,
       round(performance::DECIMAL(38, 9), 6)::DOUBLE AS performance, round(quality::DECIMAL(38, 9), 6)::DOUBLE AS quality,
       round((CASE WHEN availability = 0 THEN 0 ELSE availability * performance * quality END)::DECIMAL(38, 9), 6)::DOUBLE AS oee
FROM f
"""
