"""Property test: the CSV field splitter agrees with a plain-Python splitter."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopfloor.functions.parsing import split_csv, unquote
from tests.test_ingest import py_split

plain = st.text(alphabet="ab1. -:Tn/", max_size=6)
quoted = st.text(alphabet="ab1, ", max_size=6).map(lambda s: f'"{s}"')
line = st.lists(st.one_of(plain, quoted), min_size=1, max_size=10).map(",".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_split_matches_python(spark, lines):
    frame = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {
        r["i"]: r["f"]
        for r in frame.select("i", F.transform(split_csv("s"), lambda x: unquote(x)).alias("f")).collect()
    }
    for i, s in enumerate(lines):
        assert got[i] == py_split(s), s
