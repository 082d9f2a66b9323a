"""Benchmark passages in training text, found with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import slices, split_words, written
from shopfloor.session import load_table

#: A-Z in lower case; all other ASCII but digits and letters ends a word.
_TABLE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

#: Benchmark text that is searched for at once, in characters.
QUERY_BLOCK_CHARS = 50_000_000

_INDEX = "block long, ends array<int>, terms array<string>, term_ends array<int>, postings binary"


def _one(values: pa.Array) -> pa.Array:
    """A column of one row that lists the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def positional_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Inverted index of the words of all documents, one row per block of documents.

    A block has about four megabytes of text. ``ids`` are its documents, and
    ``ends`` where each one's words end when all words of the block are numbered
    in a row. ``terms`` are its distinct words; ``postings`` lists, term by term up
    to ``term_ends``, the places of each in rising order. Null texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_text")):
            codes, offsets, words = split_words(batch.column("_text"), _TABLE)
            counts = np.bincount(codes, minlength=len(words))
            places = np.argsort(codes, kind="stable").astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "ids": _one(batch.column("_id")),
                "ends": _one(pa.array(offsets[1:].astype(np.int32))),
                "terms": _one(words.cast(pa.string())),
                "term_ends": _one(pa.array(np.cumsum(counts).astype(np.int32))),
                "postings": pa.array([places.tobytes()], pa.binary()),
            })

    kept = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    kind = kept.schema["_id"].dataType.simpleString()
    index = kept.mapInArrow(run, _INDEX.replace("block long", f"ids array<{kind}>"))
    return written(index.withColumn("block", F.monotonically_increasing_id()), "index", large_rows=True)


class Phrases:
    """Windows of benchmark words: each row of ``terms`` is one, padded with -1."""

    def __init__(self, items: list[str], texts: list[str], window: int):
        codes, offsets, words = split_words(pa.array(texts, pa.string()), _TABLE)
        self.items, self.words = items, words.cast(pa.string())
        owners, rows = [], []
        for item, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            for start in range(a, max(b - window, a) + 1 if b > a else a):
                row = codes[start : min(start + window, b)]
                rows.append(np.pad(row, (0, window - len(row)), constant_values=-1))
                owners.append(item)
        self.terms = np.array(rows, np.int64).reshape(-1, window)
        self.owners = np.array(owners, np.int64)

    def find(self, terms: pa.Array, term_ends: np.ndarray, postings: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """``(window, place, exact)`` of the windows that occur in a block.

        The places of a window's rarest word give the candidates. Those of its other
        words, moved back by their offsets in the window, are intersected with them
        from the next rarest on. With ``slop``, a word may stand so many places off.
        """
        numbers = pc.fill_null(pc.index_in(self.words, value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        counts = np.diff(term_ends, prepend=0)
        there = np.where(self.terms >= 0, numbers[self.terms], -2)  # -2: padding, -1: not in the block
        alive = np.flatnonzero((there != -1).all(axis=1))
        there = there[alive]
        often = np.where(there >= 0, counts[there], np.iinfo(np.int64).max)
        order = np.argsort(often, axis=1, kind="stable")
        n_words = int(term_ends[-1]) + 1 if len(term_ends) else 1
        # One number per posting, by term and place, makes every lookup one search.
        keys = np.repeat(np.arange(len(counts)), counts) * n_words + postings
        rare, at = np.take_along_axis(there, order[:, :1], 1)[:, 0], order[:, 0]
        n = counts[rare] if len(rare) else np.zeros(0, np.int64)
        window = np.repeat(np.arange(len(rare)), n)
        first = np.repeat(term_ends[rare] - n - (np.cumsum(n) - n), n) + np.arange(n.sum())
        place = postings[first].astype(np.int64) - at[window]
        exact = np.ones(len(place), bool)
        for rank in range(1, self.terms.shape[1]):
            column = order[window, rank]
            term = there[window, column]
            wanted = term * n_words + place + column
            low = np.searchsorted(keys, np.maximum(wanted - slop, term * n_words))
            high = np.searchsorted(keys, np.minimum(wanted + slop, (term + 1) * n_words - 1), side="right")
            here = np.searchsorted(keys, wanted)
            same = (here < len(keys)) & (keys[np.minimum(here, len(keys) - 1)] == wanted)
            found = (high > low) | (term < 0)
            exact = (exact & (same | (term < 0)))[found]
            window, place = window[found], place[found]
        return alive[window], place, exact


def _hits(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    """Per document with a match: its number in the block, its matches and the places hit."""
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        lengths = (wanted.terms >= 0).sum(axis=1)
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            part = {name: row.column(name)[0] for name in row.schema.names}
            ends = part["ends"].values.to_numpy().astype(np.int64)
            window, place, exact = wanted.find(
                part["terms"].values,
                part["term_ends"].values.to_numpy().astype(np.int64),
                np.frombuffer(part["postings"].as_buffer(), "<u4").astype(np.int64),
                slop,
            )
            doc = np.searchsorted(ends, place, side="right")
            start = np.concatenate([[0], ends])[doc]
            inside = (place >= 0) & (doc < len(ends)) & (place + lengths[window] <= np.append(ends, 0)[doc])
            window, place, exact, doc, start = (x[inside] for x in (window, place, exact, doc, start))
            for d in np.unique(doc):
                own, phrase = doc == d, (doc == d) & exact
                places = [np.arange(p, p + n) for p, n in zip((place - start)[phrase], lengths[window[phrase]])]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([part["block"].as_py()], pa.int64()),
                    "number": pa.array([int(d)], pa.int32()),
                    "phrases": pa.array([[wanted.items[i] for i in np.unique(wanted.owners[window[phrase]])]], pa.list_(pa.string())),
                    "near": pa.array([[wanted.items[i] for i in np.unique(wanted.owners[window[own]])]], pa.list_(pa.string())),
                    "places": pa.array([np.unique(np.concatenate(places)) if places else []], pa.list_(pa.int64())),
                })

    schema = "block long, number int, phrases array<string>, near array<string>, places array<long>"
    return index.mapInArrow(run, schema)


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    slop: int = 1,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``items`` and ``near_items``.

    A window is ``window`` successive words of a benchmark item, or the whole item
    if it is shorter. ``n_hit`` counts the document's words inside an occurrence of
    any window, ``items`` lists the items with one, as sorted strings, and
    ``near_items`` also those of which a window occurs with single words up to
    ``slop`` places off. Items without an id are searched for, but not
    listed. Null and blank texts match nothing; repeated
    documents are each reported. The benchmark is searched for in blocks of
    bounded size, each sent to all tasks.
    """
    index = positional_index(docs, doc_id, text)
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where(
        "text is not null"
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // QUERY_BLOCK_CHARS + 1
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        hits = _hits(index, Phrases([r["item"] for r in rows], [r["text"] for r in rows], window), slop)
        found = hits if found is None else found.union(hits)
    merged = written(found, "hits", large_rows=True).groupBy("block", "number").agg(*(
        F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_list(c))))).alias(c) for c in ("phrases", "near", "places")
    ))
    one = index.select("block", F.posexplode(F.arrays_zip("ids", "ends")).alias("number", "doc"), "ends")
    before = F.when(F.col("number") > 0, F.get("ends", F.col("number") - 1)).otherwise(0)
    none = F.array().cast("array<string>")
    return (
        one.select("block", "number", F.col("doc.ids").alias(doc_id), (F.col("doc.ends") - before).cast("long").alias("n_words"))
        .join(merged, ["block", "number"], "left")
        .select(
            doc_id,
            "n_words",
            F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("phrases", none).alias("items"),
            F.coalesce("near", none).alias("near_items"),
        )
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark windows of ten words in every document."""
    docs, benchmark = (load_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
