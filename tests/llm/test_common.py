"""Rows of megabytes pass through a task a few at a time."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopfloor.llm.common import written


def _large(spark):
    """Thirty rows of one megabyte in a single partition."""
    parts = F.transform(F.sequence(F.lit(1), F.lit(16_000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256))
    return spark.range(0, 30, 1, 1).select("id", F.encode(F.array_join(parts, ""), "UTF-8").alias("data"))


def test_large_rows_are_stored_in_small_groups(spark):
    stored = written(_large(spark), "test", large_rows=True)
    files = [pq.ParquetFile(path.removeprefix("file://")) for path in stored.inputFiles()]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 30
    assert max(g.total_byte_size for g in groups) < 20_000_000


def test_large_rows_go_to_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    found = [r["rows"] for r in written(_large(spark).mapInArrow(sizes, "rows long"), "test", large_rows=True).collect()]
    assert sum(found) == 30 and max(found) <= 10
    assert spark.conf.get(setting) == before
