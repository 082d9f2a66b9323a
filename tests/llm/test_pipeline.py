"""The corpus pipeline, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from shopfloor.llm.common import written
from shopfloor.session import load_table


def test_stages_keep_whole_documents_and_pack_all(spark, sf0001):
    docs = load_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns and docs.count() == docs.select("doc_id").distinct().count()
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_accept_no_documents(spark, sf0001):
    docs = load_table(spark, sf0001, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf0001), "stage")
        assert docs.count() == 0


def test_stages_keep_columns_of_any_name(spark, sf0001):
    """Made-up documents: a null text, repeated rows, a null source and columns named like inner ones."""
    text = "\n".join(f"Line {i} says that part {i * 37} of press {i * i} was made on day {i + 3}." for i in range(12))
    rows = [(1, text, "a", 5), (1, text, "a", 6), (2, None, None, 7), (3, "", "a", 8), (4, text.replace("press", "lathe"), None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row long")
    docs = docs.withColumns({name: F.col("_row") for name in ("row", "key", "document", "n_hit", "_document")})
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001).collect()
        kept[name] = sorted(r["_row"] for r in found)
        assert all(r[c] == r["_row"] for r in found for c in ("row", "key", "document", "n_hit", "_document"))
    assert kept["quality rules"] == [5, 6, 9] and kept["line deduplication"] == [5, 6, 7, 8, 9]
    assert len(kept["near-duplicate removal"]) in (2, 3) and 6 not in kept["near-duplicate removal"]
    assert kept["benchmark decontamination"] == [5, 6, 7, 8, 9]
