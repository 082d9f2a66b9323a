"""Forecast of each machine's mean defect rate for a day.

A machine's own mean is the best guess if it has sent many readings, and the
fleet's mean if it has sent few. The forecast weighs the two by how much machines
differ from each other and how much the readings of one machine vary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import finite, mean9, round9, utc_date
from shopfloor.session import ensure_checkpoint_dir


def defect_forecast(readings: DataFrame, day: dt.date | None = None) -> DataFrame:
    """``(machine_id, day, predicted_defect_rate, actual_defect_rate)`` for ``day``.

    ``day`` is a UTC date, by default the latest one with a reading. Only earlier
    readings count for the forecast; every machine with a defect rate before
    ``day`` has a row. Infinite rates are left out of the forecast.
    """
    timed = readings.where(F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull())
    if day is None:
        day = timed.agg(utc_date(F.max("timestamp"))).first()[0]
    date = F.lit(day).cast("date")
    start, end = (F.timestamp_seconds((F.unix_date(date) + n).cast("long") * 86_400) for n in (0, 1))
    rate, earlier = finite("defect_rate"), F.col("timestamp") < start
    known = F.when(earlier & (F.abs(rate) < float("inf")), rate)

    ensure_checkpoint_dir(readings.sparkSession)
    machines = (
        timed.where(F.col("timestamp") < end)
        .groupBy("machine_id")
        .agg(
            F.count(F.when(earlier, rate)).alias("seen"),
            F.count(known).alias("n"),
            F.avg(known).alias("mean"),
            F.var_pop(known).alias("spread"),
            mean9(F.when(~earlier, F.col("defect_rate"))).alias("actual_defect_rate"),
        )
        .where("seen > 0")
        .checkpoint()
    )
    fleet = machines.where("n > 0").agg(
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * F.col("spread")) / F.sum("n")).alias("within"),
        F.var_pop("mean").alias("between"),
        F.avg(1 / F.col("n")).alias("share"),
    ).first()
    # Means of few readings differ by chance alone; that part is not a difference between machines.
    within = fleet["within"] or 0.0
    between = max((fleet["between"] or 0.0) - within * (fleet["share"] or 0.0), 0.0)
    trust = F.lit(between) / (between + within / F.col("n")) if between else F.lit(0.0 if within else 1.0)
    average = F.lit(fleet["mean"] or 0.0)
    predicted = F.when(F.col("n") > 0, average + trust * (F.col("mean") - average)).otherwise(average)
    return machines.select(
        "machine_id", date.alias("day"), round9(predicted).alias("predicted_defect_rate"), "actual_defect_rate"
    )
