"""SimHash near-duplicates, found with covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import written
from shopfloor.llm.components import connected_components
from shopfloor.session import load_table

BITS = 64
SEED = 42
_CHUNK = 100_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time. A bit is set if more than half of the shingle hashes have
    it. Fewer words than a shingle make one shingle; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(len(words) - shingle_words + 1, 1)
    first, last = (ends - lengths)[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _CHUNK):
        spans = zip(first[at : at + _CHUNK], last[at : at + _CHUNK])
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` without its text, with a ``fingerprint`` (the 64 bits as a signed long)."""
    rest = [c for c in docs.columns if c not in (text, "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(0)), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(marks.view(np.int64))], [*rest, "fingerprint"]
            )

    kept = docs.select(F.col(text).cast("binary").alias("_text"), *rest)
    schema = kept.select(*rest, F.lit(0).cast("long").alias("fingerprint")).schema
    return kept.mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks of which at least one misses any ``max_bits`` chosen bits.

    Each bit gets a non-zero vector of ``max_bits + 1`` binary coordinates, and
    each non-zero vector v a mask of the bits whose vector has an odd product with
    v. So few vectors leave some v at right angles to all of them: that mask holds
    none of the bits in which two fingerprints differ, and they agree under it.
    """
    size = (1 << (max_bits + 1)) - 1
    return [
        _signed(sum(1 << i for i in range(BITS) if ((i % size + 1) & v).bit_count() % 2))
        for v in range(1, size + 1)
    ]


def _flips(most: int) -> list[int]:
    """Every mask of up to ``most`` bits."""
    return [_signed(sum(1 << i for i in bits)) for n in range(most + 1) for bits in combinations(range(BITS), n)]


def fingerprint_links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that join exactly the fingerprints at ``max_bits`` or fewer differing bits.

    ``marks`` has one column of distinct fingerprints. Those that agree with no
    other under any covering mask have no partner. Two of the rest are close
    enough if some value lies within half the distance of each, so every such
    value links the fingerprints around it to one of them. A value has a bounded
    number of neighbours: there are no large groups and no lists of all pairs.
    """
    (mark,) = marks.columns
    tables = F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col(mark).bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(covering_masks(max_bits))
    ))
    keyed = marks.select(mark, F.inline(tables))
    shared = keyed.groupBy("mask", "bits").count().where("count > 1")
    colliding = keyed.join(shared, ["mask", "bits"], "left_semi").select(mark).distinct()
    near, far = len(_flips(max_bits // 2)), _flips((max_bits + 1) // 2)
    around = colliding.select(mark, F.posexplode(F.array(*map(F.lit, far)).cast("array<bigint>")).alias("n", "flip")).select(
        mark, F.col(mark).bitwiseXOR(F.col("flip")).alias("value"), (F.col("n") < near).alias("near")
    )
    return (
        around.groupBy("value")
        .agg(F.min(F.when(F.col("near"), F.col(mark))).alias("a"), F.collect_set(mark).alias("all"))
        .where("a is not null and size(all) > 1")
        .select("a", F.explode("all").alias("b"))
        .where("a != b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the own one included.
    Null and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay repeated; a null id never names a component that has
    another. Equal fingerprints are one node of the graph, however many
    documents have them.
    """
    marked = written(fingerprints(docs.select(doc_id, text), text, shingle_words), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("lowest"))
    roots = connected_components(fingerprint_links(nodes.select("fingerprint"), max_bits))
    rooted = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        doc_id, "fingerprint", "component_id"
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
