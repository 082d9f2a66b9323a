"""Ranked lexical search over an index of impact grids."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import slices, split_words, written
from shopfloor.llm.impact_grid import ImpactGrid
from shopfloor.session import load_table

#: Text under one grid, in bytes.
GRID_BYTES = 4_000_000
#: Distinct terms of items, counted for each item, that are searched for in one pass.
PASS_TERMS = 500_000

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
_CUT = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def _count_terms(texts: pa.Array) -> np.ndarray:
    """The number of terms in each text."""
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text.is_valid:
            inside = np.frombuffer(b" " + text.as_buffer().to_pybytes().translate(_CUT), np.uint8) != 0x20
            counts[i] = np.count_nonzero(inside[1:] & ~inside[:-1])
    return counts


def _totals(texts: DataFrame) -> tuple[int, int]:
    """How many texts have terms, and how many terms they have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _count_terms(batch.column(0))
            yield pa.RecordBatch.from_pydict({"texts": [np.count_nonzero(counts)], "terms": [counts.sum()]})

    found = texts.mapInArrow(run, "texts long, terms long").agg(F.sum("texts"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def _grid(ids: pa.Array, texts: pa.Array, documents: int, terms: int) -> pa.RecordBatch | None:
    """The grid of some documents, which are numbered by rising id."""
    order = pc.sort_indices(ids, null_placement="at_start")
    codes, offsets, words = split_words(texts.take(order), _CUT)
    if not len(codes):
        return None
    lengths = np.diff(offsets)
    entries, times = np.unique(codes.astype(np.int64) * len(lengths) + np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
    term, document = np.divmod(entries, len(lengths))
    weight = 75 + 25 * lengths * documents // terms
    impacts = 1_000_000_000 * times // (1000 * times + 12 * weight[document])
    found_in = np.bincount(term, minlength=len(words))
    common = np.argsort(-found_in, kind="stable")  # frequent terms side by side make a smaller tree
    row = np.empty_like(common)
    row[common] = np.arange(len(common))
    grid = ImpactGrid.build(row[term], document, impacts)
    used = common[: np.count_nonzero(found_in)]
    lists = [ids.take(order), words.take(pa.array(used)).cast(pa.string()), pa.array(found_in[used])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([np.count_nonzero(lengths)]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
            pa.array([grid.height], pa.int32()), pa.array([grid.quadrants.tobytes()]), pa.array([grid.best.tobytes()]),
        ],
        ["documents", "ids", "terms", "found_in", "height", "quadrants", "best"],
    )


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A stored index of all terms of all documents, a row for every few megabytes of text.

    A term is a run of ASCII letters and digits and of characters beyond ASCII, with A-Z
    in lower case. Its impact on a document grows with its number there and falls
    with the document's length against the mean. Null and empty texts have none.
    """
    documents, terms = _totals(docs.select(text))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = rows.select(
        F.lit(0).cast("long").alias("documents"), F.array("id").alias("ids"), F.array(F.lit("")).alias("terms"),
        F.array(F.lit(0)).cast("array<long>").alias("found_in"), F.lit(0).alias("height"),
        F.lit(b"").alias("quadrants"), F.lit(b"").alias("best"),
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=GRID_BYTES):
                grid = _grid(part.column("id"), part.column("text"), documents, terms)
                if grid is not None:
                    yield grid

    return written(rows.mapInArrow(run, schema), "lexical-index", large_rows=True)


def _terms(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(_TERM), F.lit(0))


def search(index: DataFrame, items: DataFrame, text: str = "text", count: int = 20) -> DataFrame:
    """``items`` without their text, each with its ``count`` best documents: ``rank``, ``doc_id`` and ``score``.

    A document's score is the sum of the impacts of the item's terms on it, repeats
    included, weighted by how rare they are. Scores are positive whole numbers; equal
    ones rank by id. Items are searched in passes over the index whose terms fit
    every task; each task keeps its best documents only. An item without known terms
    has no rows; repeated items have theirs each. Columns of ``items`` that are named
    like those of the result are replaced.
    """
    rest = [c for c in items.columns if c not in (text, "rank", "doc_id", "score")]
    asked = written(
        items.select(F.struct(*rest).alias("item"), F.col(text).alias("text")).withColumn("number", F.monotonically_increasing_id()), "asked"
    )
    wanted = asked.select("number", F.explode(_terms(F.col("text"))).alias("term")).groupBy("number", "term").agg(F.count("*").alias("times"))
    spread = index.select(F.inline(F.arrays_zip("terms", "found_in"))).toDF("term", "found_in")
    documents = index.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    known = written(
        wanted.join(
            spread.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.sum("found_in").alias("found_in")), "term"
        ), "asked-terms",
    )
    passes = max(math.ceil(known.count() / PASS_TERMS), 1)
    found = [
        _searched(index, known.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == part), documents, count)
        for part in range(passes)
    ]
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    best = written(reduce(DataFrame.union, found), "found", large_rows=True).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return asked.select("number", "item").join(best, "number").select("item.*", "rank", "doc_id", "score")


def _searched(index: DataFrame, known: DataFrame, documents: int, count: int) -> DataFrame:
    """Each task's best documents for the items in ``known``."""
    questions: dict[int, dict[str, int]] = defaultdict(dict)
    for number, term, times, found_in in known.select("number", "term", "times", "found_in").toLocalIterator():
        weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * found_in + 1)))
        if weight:
            questions[number][term] = times * weight
    terms = sorted({term for question in questions.values() for term in question})
    at = {term: i for i, term in enumerate(terms)}
    asked = [
        (number, np.array([at[term] for term in question], np.int64), np.array(list(question.values()), np.int64))
        for number, question in questions.items()
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, pa.Table] = {}
        least: dict[int, int] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                grid = ImpactGrid(
                    row["height"][0].as_py(), np.frombuffer(row["quadrants"][0].as_buffer(), np.uint8),
                    np.frombuffer(row["best"][0].as_buffer(), np.int32),
                ).opened()
                places = pc.fill_null(pc.index_in(pa.array(terms, pa.string()), row["terms"].flatten()), -1).to_numpy().astype(np.int64)
                for number, mine, weights in asked:
                    here = places[mine] >= 0
                    if not here.any():
                        continue
                    found, scores = grid.top(places[mine][here], weights[here], count, least.get(number, 1))
                    if len(found):
                        new = pa.table({"doc_id": row["ids"].flatten().take(pa.array(found)), "score": scores})
                        held = pa.concat_tables([best[number], new]) if number in best else new
                        order = pc.sort_indices(held, [("score", "descending"), ("doc_id", "ascending")], null_placement="at_start")
                        best[number] = held.take(order[:count])
                        if len(best[number]) == count:
                            least[number] = best[number]["score"][-1].as_py()
        for number, held in best.items():
            yield from held.add_column(0, "number", pa.array([number] * len(held))).combine_chunks().to_batches()

    schema = index.select(F.lit(0).cast("long").alias("number"), F.element_at("ids", 1).alias("doc_id"), F.lit(0).cast("long").alias("score")).schema
    return index.select("ids", "terms", "height", "quadrants", "best").mapInArrow(run, schema)


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    index = build_index(load_table(spark, tables_dir, "documents"))
    items = load_table(spark, tables_dir, "benchmark").select("item_id", "text")
    return search(index, items, count=20).select("item_id", "rank", "doc_id", "score")
