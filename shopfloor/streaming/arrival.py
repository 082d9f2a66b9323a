"""What the alert stream does, file by file, computed in batch from the lines.

The alert stream processes one landed file per micro-batch in arrival order
(``arrived_at``, then ``file_name``). Questions about such a run can be
answered from the stored lines alone, without replaying the stream:

* which lines a watermarked run drops as too late (``late_lines``);
* which alerts an unwatermarked run raised and later withdrew because late
  readings lowered a window's average (``withdrawn_alerts``), and how long
  after its window closed each alert was first raised (``alert_latency``).

All are ordinary Spark jobs: per-file aggregates, a running maximum over the
file order (``functions.scan``; its small per-file input is checkpointed) and
windows partitioned by the alert key over per-file sums, so no step gathers
all files or all lines into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import finite, round9
from shopfloor.functions.scan import running_max_before
from shopfloor.operators.windows import STREAM_WINDOW, WINDOW_ALERT_THRESHOLD
from shopfloor.schema import WINDOW_METRICS_COLUMNS
from shopfloor.session import ensure_checkpoint_dir

FILE_ORDER = ["arrived_at", "file_name"]


def batch_watermarks(parsed: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per file: the watermark in force while it is processed, i.e. the greatest
    event time of all earlier files minus ``delay`` (null for the first file)."""
    # One row per file. The running maximum reads it twice, so it is written
    # once to the checkpoint folder instead of parsing the feed twice.
    ensure_checkpoint_dir(parsed.sparkSession)
    per_file = parsed.groupBy("file_name", "arrived_at").agg(F.max("timestamp").alias("_latest")).checkpoint()
    seen = running_max_before(per_file, FILE_ORDER, "_latest", "_seen")
    return seen.select(
        "file_name", (F.col("_seen") - F.expr(f"INTERVAL {delay}")).alias("watermark")
    )


def late_lines(parsed: DataFrame, delay: str = "10 minutes", duration: str = STREAM_WINDOW) -> DataFrame:
    """Lines a watermarked run drops: their window ends at or before the watermark
    of their file's micro-batch. Columns: ``file_name``, ``line_no``,
    ``arrived_at``, ``machine_id``, ``timestamp``, ``watermark``."""
    marks = batch_watermarks(parsed, delay)
    timed = parsed.where(F.col("timestamp").isNotNull())
    window_end = F.window("timestamp", duration).end
    return (
        timed.join(marks, "file_name")
        .where(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
        .select("file_name", "line_no", "arrived_at", "machine_id", "timestamp", "watermark")
    )


_MEANS = ["defect_rate", "temperature", "vibration"]


def fold_windows(
    parsed: DataFrame, held: DataFrame | None = None, delay: str = "10 minutes", duration: str = STREAM_WINDOW
) -> DataFrame:
    """The sums of all windows that were open before the files in ``parsed`` came, or
    that they opened.

    ``held`` is the result for the files before, if any. Every file has its own
    watermark, ``delay`` before the greatest time in all earlier files, and its lines
    whose window ended by then are dropped. So the result is the same however the
    files are grouped. Windows that were final in ``held`` are not carried on.
    """
    marks, window = batch_watermarks(parsed, delay), F.window("timestamp", duration)
    timed = parsed.where(F.col("timestamp").isNotNull()).join(marks, "file_name")
    lines = timed.select(
        window.start.alias("window_start"),
        window.end.alias("window_end"),
        "machine_id",
        "shift",
        F.col("timestamp").alias("latest"),
        F.col("machine_id").isNotNull().cast("long").alias("readings_count"),
        *[finite(c).alias(f"{c}_sum") for c in _MEANS],
        *[finite(c).isNotNull().cast("long").alias(f"{c}_count") for c in _MEANS],
        "watermark",
    )
    if held is not None:
        still_open = held.where(F.col("window_end") > F.col("closed_until"))
        seen = F.timestamp_micros(F.lit(held.agg(F.unix_micros(F.max("closed_until"))).first()[0]).cast("long"))
        lines = lines.withColumn("watermark", F.greatest("watermark", seen))
    kept = lines.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))).drop("watermark")
    if held is not None:
        kept = kept.unionByName(still_open.drop("closed_until"))
    key = ["window_start", "window_end", "machine_id", "shift"]
    sums = [c for c in kept.columns if c not in (*key, "latest")]
    merged = kept.groupBy(*key).agg(F.max("latest").alias("latest"), *[F.sum(c).alias(c) for c in sums])
    mark = merged.agg((F.max("latest") - F.expr(f"INTERVAL {delay}")).alias("closed_until"))
    return merged.crossJoin(F.broadcast(mark))


def final_windows(held: DataFrame) -> DataFrame:
    """Metrics of the windows in a result of ``fold_windows`` that no later line can change."""
    means = [round9(F.try_divide(f"{c}_sum", f"{c}_count")).alias(f"avg_{c}") for c in _MEANS]
    return held.where(F.col("window_end") <= F.col("closed_until")).select("*", *means).select(*WINDOW_METRICS_COLUMNS)


def alert_timeline(
    parsed: DataFrame, threshold: float = WINDOW_ALERT_THRESHOLD, duration: str = STREAM_WINDOW
) -> DataFrame:
    """Per (window, machine, shift) that an unwatermarked run ever showed as an
    alert: the first file after which it was one (``first_alert_file``, and
    when that file arrived), and its final 9-decimal mean over all lines.

    Each key is followed through the files that contributed lines to it, in
    arrival order: the running mean after each such file decides whether the
    key was an alert at that point. The lines are first summed per (key, file),
    so a window partition holds at most one row per file.
    """
    timed = parsed.where(F.col("timestamp").isNotNull())
    key = ["window_start", "window_end", "machine_id", "shift"]
    w = F.window("timestamp", duration)
    per_file = timed.groupBy(
        w.start.alias("window_start"), w.end.alias("window_end"), "machine_id", "shift", "file_name", "arrived_at"
    ).agg(F.sum("defect_rate").alias("_sum"), F.count("defect_rate").alias("_n"))
    running = Window.partitionBy(*key).orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*key)
    steps = (
        per_file.withColumn("_mean", round9(F.try_divide(F.sum("_sum").over(running), F.sum("_n").over(running))))
        .withColumn("_final", round9(F.try_divide(F.sum("_sum").over(whole), F.sum("_n").over(whole))))
        .withColumn("_alert", F.coalesce(F.col("_mean") > threshold, F.lit(False)))
    )
    first = F.min_by(F.struct("file_name", "arrived_at"), F.when(F.col("_alert"), F.struct(*FILE_ORDER)))
    return (
        steps.groupBy(*key)
        .agg(
            first.alias("_first"),
            F.max(F.col("_alert").cast("int")).alias("_ever"),
            F.first("_final").alias("final_avg_defect_rate"),
        )
        .where(F.col("_ever") == 1)
        .select(
            *key,
            F.col("_first.file_name").alias("first_alert_file"),
            F.col("_first.arrived_at").alias("first_alert_arrived_at"),
            "final_avg_defect_rate",
        )
    )


def withdrawn_alerts(
    parsed: DataFrame, threshold: float = WINDOW_ALERT_THRESHOLD, duration: str = STREAM_WINDOW
) -> DataFrame:
    """Alerts that an unwatermarked run showed after some file but not at the
    end, because later lines lowered the window's mean."""
    timeline = alert_timeline(parsed, threshold, duration)
    return timeline.where(~F.coalesce(F.col("final_avg_defect_rate") > threshold, F.lit(False))).select(
        "window_start", "window_end", "machine_id", "shift", "first_alert_file", "final_avg_defect_rate"
    )


def alert_latency(
    parsed: DataFrame, threshold: float = WINDOW_ALERT_THRESHOLD, duration: str = STREAM_WINDOW
) -> DataFrame:
    """For every alert the run raised: how long after the window closed the
    file that first raised it arrived (``latency_seconds``; negative when the
    alert was raised before the window ended), and whether it still stands."""
    timeline = alert_timeline(parsed, threshold, duration)
    micros = F.unix_micros("first_alert_arrived_at") - F.unix_micros("window_end")
    return timeline.select(
        "window_start",
        "window_end",
        "machine_id",
        "shift",
        "first_alert_file",
        "first_alert_arrived_at",
        F.round(micros / 1_000_000, 6).alias("latency_seconds"),
        F.coalesce(F.col("final_avg_defect_rate") > threshold, F.lit(False)).alias("still_alert"),
    )
