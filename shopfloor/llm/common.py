"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.session import fresh_dir

#: Texts are handled in slices of about this many bytes, so that the working
#: memory of a task does not depend on how many rows a batch holds.
SLICE_BYTES = 4_000_000


#: Parquet looks at the size of what it has gathered every hundred rows only, and reads
#: a row group at once. With rows of several megabytes, that has to be every row.
LARGE_ROWS = {"parquet.block.size": "16000000", "parquet.page.size.row.check.min": "1"}

#: Bytes that a task hands to Python at once, and how many with large rows.
_BATCH, _LARGE_ROWS_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def written(frame: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Write a frame to a new folder under the shared root and read it back.

    Later steps then read finished files: nothing before them is computed twice,
    and a lost executor costs only the tasks it was running. With ``large_rows``, for
    frames that write or read rows of megabytes, a task holds a few at a time, however
    many it gets.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, purpose)
    if large_rows:
        before = spark.conf.get(_BATCH)
        spark.conf.set(_BATCH, _LARGE_ROWS_BATCH)
        try:
            frame.write.options(**LARGE_ROWS).parquet(path)
        finally:
            spark.conf.set(_BATCH, before)
    else:
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def bundled(columns: list[str]) -> Column:
    """``columns`` as one struct, so that their names can't clash with those of a job's own columns."""
    return F.struct(*(columns or [F.lit(0).alias("_")]))


#: As many partial sums are added up in one place.
SUMS = 32


def placed(partial: DataFrame) -> DataFrame:
    """``partial`` with the ``SUMS`` nearest values of ``_place`` brought to one."""
    return partial.withColumn("_place", F.floor(F.col("_place") / SUMS).cast("int"))


def added_up(partial: DataFrame, key: str, sums: str, kind: type) -> DataFrame:
    """``(key, sums)``: the arrays of numbers in ``sums``, as bytes, added up for each key.

    Those of neighbouring partitions are added first, ``SUMS`` at a time, then their
    sums in the same way, and are read one by one. So no task reads very many, and
    little is shuffled twice.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = first = None
        for batch in batches:
            first = batch.slice(0, 1) if first is None else first
            for value in batch.column(sums):
                values = np.frombuffer(value.as_buffer(), kind)
                total = values.copy() if total is None else np.add(total, values, out=total)
        yield pa.RecordBatch.from_arrays(
            [first.column(key), first.column("_place"), pa.array([total.tobytes()], pa.binary())], [key, "_place", sums]
        )

    found = partial.select(key, F.spark_partition_id().alias("_place"), sums)
    for _ in range(2):
        found = placed(found)
        found = found.groupBy(key, "_place").applyInArrow(add, found.schema)
    return found.groupBy(key).applyInArrow(add, found.schema).select(key, sums)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // size
    edges = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *edges], [*edges, len(sizes)]):
        if end > start:
            yield batch.slice(start, end - start)


#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = bytes(range(256)).lower()


def split_words(texts: pa.Array, table: bytes | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space: ``(codes, offsets, words)``.

    The words of text ``i`` are ``words[codes[offsets[i]:offsets[i + 1]]]``, where
    ``words`` holds each distinct word once. A null text has no words. ``table``
    maps each UTF-8 byte to another first; it must keep bytes from 0x80 as they are.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if table is not None:
        data = b"".join(texts.cast(pa.large_binary()).to_pylist()).translate(table)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
        texts = pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
        )
    split = pc.ascii_split_whitespace(texts)
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
    coded = split.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    blank = pc.index(words, pa.scalar("", words.type)).as_py()
    if blank >= 0:  # white space at an end of a text
        real = codes != blank
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return codes, offsets.astype(np.int64), words
