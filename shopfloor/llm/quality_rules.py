"""Quality rules per document, and verdicts on the hosts that keep breaking them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import written
from shopfloor.session import load_table

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "[#*$%&|<>]"

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: The rules, by name: what makes a document fail.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 20 and 10 * n_dup_lines > n_words",
}
#: These alone refuse a document; the others only tell on its host.
BASE_RULES = ["too_short", "repetitive"]


def text_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules use.

    Words end at ASCII white space. ``word_chars`` counts the characters in words,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in windows of three that occur twice or more in
    the text. A null text has no words.
    """
    rest = [c for c in docs.columns if c != text and c not in METRICS]
    body = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(body, F.lit(_SPACE))
    counted = docs.select(
        F.struct(F.lit(None).alias("_"), *rest).alias("_row"),
        F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("_words"),
        F.length(F.translate(body, _SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "").alias("_lines"),
    ).withColumn("n_words", F.size("_words").cast("long"))
    most = F.greatest(F.size("_words") - 2, F.lit(0))
    windows = F.arrays_zip(
        F.slice("_words", F.lit(1), most), F.slice("_words", F.lit(2), most), F.slice("_words", F.lit(3), most)
    )
    hashed = counted.withColumn("_hashes", F.transform(windows, lambda w: F.xxhash64(w)))
    # Sorted with their places, equal windows are neighbours.
    placed = F.sort_array(F.arrays_zip(F.col("_hashes").alias("hash"), F.sequence(F.lit(0), F.size("_hashes") - 1).alias("at")))
    sorted_ = hashed.withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed)
    ).drop("_hashes", "_words")
    pairs = F.arrays_zip(
        F.slice("_sorted", F.lit(1), F.size("_sorted") - 1).alias("one"), F.slice("_sorted", F.lit(2), F.size("_sorted")).alias("next")
    )
    twins = sorted_.withColumn(
        "_twins", F.filter(pairs, lambda p: p["one"]["hash"] == p["next"]["hash"])
    ).drop("_sorted")
    starts = twins.withColumn(
        "_starts",
        F.array_union(F.transform("_twins", lambda p: p["one"]["at"]), F.transform("_twins", lambda p: p["next"]["at"])),
    )
    covered = F.array_distinct(F.concat(
        "_starts", F.transform("_starts", lambda i: i + 1), F.transform("_starts", lambda i: i + 2)
    ))
    return starts.select(
        *(F.col("_row").getField(c).alias(c) for c in rest),
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_twins").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
    )


def _failed(rule: str) -> Column:
    return F.expr(RULES[rule])


def host_verdicts(metrics: DataFrame, host: str, max_rate: float = 0.5) -> DataFrame:
    """Per host: its documents, its shrunk failure rate per rule, and ``host_rejected``.

    A host with few documents says little about itself, so each rate is shrunk
    towards the common rate of all documents by a beta prior. Its strength comes from
    how much more the hosts' rates vary than chance alone explains: if no more, all
    hosts have the common rate. A host is rejected if any shrunk rate is above
    ``max_rate``. Documents without a host are left out.
    """
    hosts = written(
        metrics.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").cast("double").alias("n_docs"), *(F.count_if(_failed(r)).alias(f"{r}_fails") for r in RULES)),
        "hosts",
    )
    squares = [F.sum(F.col(f"{r}_fails") ** 2 / F.col("n_docs")).alias(r) for r in RULES]
    seen = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") ** 2).alias("docs_squared"),
        *squares, *(F.sum(f"{r}_fails").alias(f"{r}_fails") for r in RULES),
    ).first()
    shrunk = []
    for r in RULES:
        docs, others = seen["docs"] or 1.0, seen["hosts"] - 1
        mean = (seen[f"{r}_fails"] or 0) / docs
        chance, spare = mean * (1 - mean), docs - (seen["docs_squared"] or 0) / docs - others
        # The share of the variance that lies between hosts; the prior is worth 1 / alike - 1 documents.
        alike = ((seen[r] or 0) - docs * mean**2 - chance * others) / (chance * spare) if chance > 0 and spare > 1e-9 else 0.0
        alike = min(max(alike, 0.0), 1.0)
        rate = (alike * F.col(f"{r}_fails") + (1 - alike) * mean) / (alike * F.col("n_docs") + 1 - alike)
        shrunk.append(rate.alias(f"{r}_rate"))
    rated = hosts.select(F.col("host").alias(host), F.col("n_docs").cast("long").alias("n_docs"), *shrunk)
    return rated.withColumn("host_rejected", F.greatest(F.lit(0.0), *(f"{r}_rate" for r in RULES)) > max_rate)


def judge(docs: DataFrame, text: str = "text", host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """``docs`` without its text, with the metrics, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and its host is not rejected.
    Without a host only its own text counts. Repeated rows are each judged.
    """
    measured = written(text_metrics(docs, text), "quality").withColumn(
        "base_failed", F.greatest(*(_failed(r) for r in BASE_RULES))
    )
    verdicts = host_verdicts(measured, host, max_rate).select(F.col(host).alias("host"), F.col("host_rejected").alias("rejected"))
    rows = measured.select(F.struct("*").alias("row"))
    return rows.join(verdicts, F.col("row")[host] == F.col("host"), "left").select(
        *(F.col("row").getField(c).alias(c) for c in measured.columns if c != "kept"),
        (~F.col("row.base_failed") & ~F.coalesce("rejected", F.lit(False))).alias("kept"),
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics and verdict of every document; its source is its host."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *METRICS, "base_failed", "kept")
