"""Language identification: naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import added_up, bundled, slices
from shopfloor.session import load_table

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(buckets, rows)``: each n-gram's hash bucket and the text that it is from.

    Texts are lower-cased and each runs of one to three characters counts, none
    across texts.
    """
    lowered = [(text or "").lower() for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    buckets, rows, rolling = [], [], np.zeros(len(points), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        if len(points) < order:
            break
        rolling = rolling[: len(points) - order + 1] * np.uint32(0x01000193) + points[order - 1 :] + np.uint32(1)
        if order in ORDERS:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            inside = row[: len(rolling)] == row[order - 1 :]
            buckets.append((mixed >> np.uint32(16))[inside])
            rows.append(row[: len(rolling)][inside])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets).astype(np.int64), np.concatenate(rows)


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets per language, and of the languages."""

    languages: list[str]
    log_prior: np.ndarray
    log_grams: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The most probable language of each text, by number, and its probability."""
        buckets, rows = gram_buckets(texts)
        # A sparse matrix of the batch's n-grams times the model, one language at a time.
        scores = self.log_prior + np.stack(
            [np.bincount(rows, grams[buckets], len(texts)) for grams in self.log_grams], axis=1
        )
        best = scores.argmax(axis=1)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return best, odds.max(axis=1) / odds.sum(axis=1)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Multinomial model of all texts with a language; None if there are none.

    Every task counts the n-grams of its own texts, and only these tables, one per
    language and of fixed size, are added up. Counts are smoothed by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, list] = {}
        for batch in (part for whole in batches for part in slices(whole, "_text")):
            buckets, rows = gram_buckets(batch.column("_text").to_pylist())
            names, numbers = np.unique(np.array(batch.column("_lang").to_pylist(), object), return_inverse=True)
            for i, name in enumerate(names):
                # The last number counts the texts.
                table = tables.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                table[:-1] += np.bincount(buckets[numbers[rows] == i], minlength=BUCKETS)
                table[-1] += (numbers == i).sum()
        for name, table in tables.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name]), "grams": pa.array([table.tobytes()], pa.binary())})

    known = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    tables = known.mapInArrow(count, "lang string, grams binary")
    rows = sorted(added_up(tables, "lang", "grams", np.int64).collect(), key=lambda row: row["lang"])
    if not rows:
        return None
    counts = np.array([np.frombuffer(row["grams"], np.int64) for row in rows])
    grams, n = counts[:, :-1] + 1.0, counts[:, -1].astype(float)
    return LanguageModel(
        [row["lang"] for row in rows], np.log(n / n.sum()), np.log(grams / grams.sum(axis=1, keepdims=True))
    )


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``.

    The score is the model's probability of that language. Texts that are null or
    have no letter, and all texts without a model, are ``und`` with score zero.
    """
    rest = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_text")):
            known = np.array(batch.column("_letter").to_pylist(), bool) & (sent.value is not None)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if known.any():
                best, odds = sent.value.predict(batch.column("_text").to_pylist())
                names[known] = np.array(sent.value.languages, object)[best][known]
                scores[known] = odds[known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(scores)], ["row", "lang_pred", "score"]
            )

    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    kept = docs.select(bundled(rest).alias("row"), F.col(text).alias("_text"), letter.alias("_letter"))
    schema = kept.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(run, schema).select(*(F.col("row")[c].alias(c) for c in rest), "lang_pred", "score")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = load_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model)
