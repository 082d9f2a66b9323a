"""Prepare a corpus for language-model training, from raw documents to token sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. ``run`` writes every result as Parquet and hands it to the next.
Stages return the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import written
from shopfloor.llm.decontamination import contamination
from shopfloor.llm.line_dedup import CORPUS_EDITS, drop_repeated_lines
from shopfloor.llm.packing import pack, token_pieces
from shopfloor.llm.quality_rules import judge
from shopfloor.llm.simhash import near_duplicates
from shopfloor.session import load_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from an accepted source.

    Null and empty texts have too few words and go; a null source is never refused.
    Copies are judged alike.
    """
    return judge(docs.select("text", "source", F.struct(*docs.columns).alias("_document"))).where("kept").select("_document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus.

    The line stays where the smallest id has it, and rows that repeat an id and text are
    cut alike. Null texts stay null; a document keeps its row if nothing is left of it.
    """
    return drop_repeated_lines(docs, **CORPUS_EDITS).withColumn("n_chars", F.length("text").cast("long"))


def _numbered(docs: DataFrame) -> DataFrame:
    """The ``text`` of each ``document`` with a number for its ``row``, the same whenever the written table is read."""
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.struct(*docs.columns).alias("document"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, the first row if ids tie.

    Texts without words, null ones too, are near-duplicates of each other.
    """
    rows = _numbered(docs)
    marked = rows.select(F.struct("doc_id", "row").alias("key"), "text")
    found = near_duplicates(marked, doc_id="key", shingle_words=3, max_bits=2)
    return rows.join(found.where("key = component_id").select("key.row"), "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark passage occurs. Null and empty texts have none and stay, as do repeated rows."""
    rows = _numbered(docs)
    found = contamination(rows.select("row", "text"), load_table(spark, tables_dir, "benchmark"), doc_id="row")
    return rows.join(found.where("n_hit = 0"), "row", "left_semi").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every token of the documents, placed in sequences of 2048. A null or empty text is one end token; copies are packed apart."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(written(token_pieces(docs.select("doc_id", "text"), tokenizer, end_id=1), "pieces"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
