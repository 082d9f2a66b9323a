"""URL lists that change over time, applied as they stood when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The host in a URL, with or without a scheme, user and port. Other parts may hold any characters.
_HOST = (
    r"^\s*(?![a-zA-Z][a-zA-Z0-9+.\-]*:(?!//|\d))(?:(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//)?+(?:[^/?#\\]*@)?"
    r"(\[[^\]/?#\\]*\]|[^:/?#\\@\s\[\]]+)(?::\d*)?\s*(?:[/?#\\]|$)"
)


def list_intervals(changes: DataFrame) -> DataFrame:
    """``(pattern, valid_from, valid_to)``: when each list entry was active.

    ``changes`` has ``pattern``, ``changed_at`` and ``listed`` (true: added, false:
    removed). An entry holds from its change up to, but not including, the next one
    for its pattern; ``valid_to`` is null if there is none. Of changes at one time a
    removal wins. Repeated changes are harmless; rows with a null are left out.
    """
    known = changes.where("pattern is not null and changed_at is not null and listed is not null")
    states = known.groupBy(F.lower("pattern").alias("pattern"), "changed_at").agg(F.bool_and("listed").alias("listed"))
    later = F.lead("changed_at").over(Window.partitionBy("pattern").orderBy("changed_at"))
    return states.withColumn("valid_to", later).where("listed").select(
        "pattern", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without a final dot; null if there is none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(".")), F.lit(""))


def _domains(host: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(host, r"\.")
    starts = F.sequence(F.lit(1), F.size(labels))
    return F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked``, and the ``entry`` that blocks them.

    A capture is blocked if its host, or a domain above it, was listed at the time
    of the fetch; ``entry`` is the longest such pattern. Captures without a host or
    time are not blocked. Each host and time is looked up once, however many
    captures share it, and entries are matched month by month, so a pattern with a
    long history is not compared with all captures of a busy host.
    """
    rest = [c for c in captures.columns if c not in ("blocked", "entry")]
    keyed = captures.select(*rest, url_host(F.col(url)).alias("_host"), F.col(fetched_at).alias("_at"))
    asked = keyed.where("_host is not null and _at is not null").select("_host", "_at").distinct()
    first, last = asked.agg(F.min("_at"), F.max("_at")).first()
    month = lambda at: F.trunc(at, "month")
    none = F.lit(None).cast("timestamp")
    spans = list_intervals(changes).withColumns({
        "_from": F.greatest("valid_from", F.lit(first) if first else none),
        "_to": F.least(F.coalesce("valid_to", F.lit(last) if last else none), F.lit(last) if last else none),
    }).where("_from <= _to")
    entries = spans.select("pattern", "valid_from", "valid_to", F.explode(F.sequence(month("_from"), month("_to"), F.expr("interval 1 month"))).alias("_month"))
    wanted = asked.select("_host", "_at", month("_at").alias("_month"), F.explode(_domains(F.col("_host"))).alias("pattern"))
    active = (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    hits = wanted.join(entries, ["pattern", "_month"]).where(active).groupBy("_host", "_at").agg(
        F.max_by("pattern", F.length("pattern")).alias("entry")
    )
    return keyed.join(hits, ["_host", "_at"], "left").select(*rest, F.col("entry").isNotNull().alias("blocked"), "entry")
