"""Long byte strings that repeat anywhere in a corpus, found by sorting suffixes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import slices
from shopfloor.session import load_table

#: Bytes of text that a task holds with all its suffixes, about 100 bytes for each.
BLOCK_BYTES = 1_000_000
#: Bytes of text whose suffixes share a bucket, on average.
BUCKET_BYTES = 16_000_000
#: Suffixes drawn for the splitters: from so many documents, so many each.
SAMPLE_DOCS, SAMPLE_SUFFIXES = 2000, 50
GRAM = 32
_PRIME = 0x9E3779B97F4A7C15


def _grouped(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(distinct, example, which, counts)``; ``example`` is a place of each distinct value."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[starts], order[starts], which, np.diff(starts, append=len(values))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes ^ (hashes >> np.uint64(29))
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


class Keys(NamedTuple):
    """Distinct fingerprints of strings: ``keys[which]`` are those at ``places``."""

    places: np.ndarray
    keys: np.ndarray
    leads: np.ndarray
    which: np.ndarray
    counts: np.ndarray


class Block:
    """The suffixes of some documents: ``data`` is their bytes in a row."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        self.data, self.ends, self.length = data, ends, length
        doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        n = max(len(data) - length + 1, 0)
        #: Suffixes with at least ``length`` bytes left in their document.
        self.starts = np.flatnonzero(doc[:n] == doc[length - 1 :]) if n else np.zeros(0, np.int64)
        self._hashed: dict[int, np.ndarray] = {}

    def hashes(self, length: int) -> np.ndarray:
        """Rolling hash of the ``length`` bytes from every place on, put together from halves."""
        if length == 1:
            return self.data.astype(np.uint64) + np.uint64(1)
        if length not in self._hashed:
            half = 1 << ((length - 1).bit_length() - 1)
            left, right = self.hashes(half), self.hashes(length - half)
            n = len(self.data) - length + 1
            self._hashed[length] = left[:n] * np.uint64(pow(_PRIME, length - half, 1 << 64)) + right[half : half + n]
        return self._hashed[length]

    def lead(self, at: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Sort key of suffixes: their first four bytes, then their fingerprint."""
        first = np.zeros(len(at), np.uint64)
        for i in range(4):
            first = (first << np.uint64(8)) | self.data[at + i]
        return (first << np.uint64(32)) | (prints >> np.uint64(32))

    def anchors(self) -> np.ndarray:
        """For each suffix in ``starts``, the place of the least 32-byte hash in its first bytes.

        Equal strings have it at the same offset, so a string can only repeat if
        the 32 bytes there do.
        """
        if not len(self.starts):
            return self.starts
        grams = _mixed(self.hashes(GRAM))
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width, have = self.length - GRAM + 1, 1
        while have < width:
            step = min(have, width - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        return (least[self.starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def _keys(self, *places: tuple[np.ndarray, int]) -> Keys:
        """Keys of the strings of the given lengths at the given places."""
        prints = [_mixed(self.hashes(size)[at]) if len(at) else np.zeros(0, np.uint64) for at, size in places]
        at = np.concatenate([at for at, _ in places])
        keys, example, which, counts = _grouped(np.concatenate(prints))
        return Keys(at, keys, self.lead(at[example], keys), which, counts)

    def outline(self) -> Keys:
        """The 32 bytes at each distinct anchor, then the long strings from the anchors.

        A long string has twice ``length`` bytes. If it repeats, so do all the
        suffixes that begin in its first half.
        """
        anchors = self.anchors()
        # Anchors never go back from one suffix to the next, so equal ones are neighbours.
        new = np.diff(anchors, prepend=-1) != 0
        places, self._anchor_of = anchors[new], np.cumsum(new) - 1
        left = self.ends[np.searchsorted(self.ends, places, side="right")] - places
        return self._keys((places, GRAM), (places[left >= 2 * self.length], 2 * self.length))

    def _first_halves(self, places: np.ndarray) -> np.ndarray:
        """For each byte, whether a suffix there begins in the first half of a long string."""
        edges = np.zeros(len(self.data) + 1, np.int32)
        edges[places] += 1
        edges[places + self.length + 1] -= 1
        return np.cumsum(edges[:-1]) > 0

    def details(self, splitters: np.ndarray, answers: list[dict] | None) -> tuple[Keys, np.ndarray]:
        """Keys of the suffixes still to be compared, and the places known to repeat.

        Of the copies of a long string only those in the first block that has it
        send their suffixes: one is enough for other texts to be compared with.
        """
        outline = self.outline()
        elsewhere, earlier = _flags(outline, splitters, answers)
        repeats, earlier = (elsewhere | (outline.counts > 1))[outline.which], earlier[outline.which]
        n = self._anchor_of[-1] + 1 if len(self._anchor_of) else 0
        longs = outline.places[n:]
        unsettled = self.starts[repeats[:n][self._anchor_of]]
        unsettled = unsettled[~self._first_halves(longs[earlier[n:]])[unsettled]]
        return self._keys((unsettled, self.length)), np.flatnonzero(self._first_halves(longs[repeats[n:]]))


def _flags(sent: Keys, splitters: np.ndarray, answers: list[dict] | None) -> np.ndarray:
    """For each key that was sent: whether another block has it, and whether an earlier one has."""
    parts = np.searchsorted(splitters, sent.leads, side="right")
    flags = np.zeros((2, len(parts)), bool)
    for answer in answers or []:
        own = np.flatnonzero(parts == answer["part"])
        flags[:, own] = np.unpackbits(np.frombuffer(answer["flags"], np.uint8), count=2 * len(own)).reshape(2, -1)
    return flags


def _blocks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents packed into blocks of about ``BLOCK_BYTES``; the same on every read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_text", BLOCK_BYTES)):
            texts = [t or b"" for t in batch.column("_text").to_pylist()]
            lists = [batch.column("_id"), pa.array(np.cumsum([len(t) for t in texts]), pa.int64())]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([b"".join(texts)], pa.binary())], ["ids", "ends", "data"])

    kept = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("binary").alias("_text"))
    packed = kept.mapInArrow(run, f"ids array<{kept.schema['_id'].dataType.simpleString()}>, ends array<long>, data binary")
    return packed.withColumn("block", F.monotonically_increasing_id())


def _each_block(frame: DataFrame, length: int, work: Callable, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            data = np.frombuffer(row.column("data")[0].as_buffer(), np.uint8)
            ends = row.column("ends")[0].values.to_numpy()
            yield from work(Block(data, ends, length), row)

    return frame.mapInArrow(run, schema)


def _splitters(docs: DataFrame, text: str, length: int, total: int) -> np.ndarray:
    """Bounds of suffix buckets of like size, from the sort keys of sampled suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(3)
        for value in (value for batch in batches for value in batch.column(0)):
            data = np.frombuffer(value.as_py(), np.uint8)
            block = Block(data, np.array([len(data)]), length)
            at = random.choice(block.starts, SAMPLE_SUFFIXES)
            yield pa.RecordBatch.from_arrays([pa.array(block.lead(at, _mixed(block.hashes(length))[at]).view(np.int64))], ["lead"])

    long = docs.select(F.col(text).cast("binary").alias("text")).where(F.octet_length("text") >= length)
    share = min(1.0, SAMPLE_DOCS / max(long.count(), 1))
    drawn = np.sort(np.array([r[0] for r in long.sample(share, 5).mapInArrow(run, "lead long").collect()], np.int64).view(np.uint64))
    n = math.ceil(total / BUCKET_BYTES)
    return drawn[[len(drawn) * i // n for i in range(1, n)]] if len(drawn) else drawn


def _repeats(blocks: DataFrame, length: int, splitters: np.ndarray, before: str | None) -> DataFrame:
    """Per block, the buckets' answers: which of the keys sent to each occur in another block.

    Keys go to buckets by the leading bytes of their suffixes; equal ones never
    part. Each bucket sorts its keys and compares neighbours. A block sends a key
    once, however often it has it, so that mass copies do not pile up.
    """

    def send(block: Block, row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = block.outline() if before is None else block.details(splitters, row.column(before)[0].as_py())[0]
        parts = np.searchsorted(splitters, keys.leads, side="right")
        sent = [(int(p), keys.keys[parts == p].tobytes()) for p in np.unique(parts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row.column("block")[0].as_py()] * len(sent), pa.int64()), pa.array([p for p, _ in sent], pa.int32()), pa.array([k for _, k in sent], pa.binary())],
            ["block", "part", "keys"],
        )

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("block")
        parts = [np.frombuffer(keys, np.uint64) for keys in bucket["keys"]]
        every = np.concatenate(parts)
        order = np.argsort(every, kind="stable")
        same = every[order[1:]] == every[order[:-1]]
        flags = np.zeros((2, len(every)), bool)
        flags[:, order[1:]] = same
        flags[0, order[:-1]] |= same
        cut = np.split(flags, np.cumsum([len(p) for p in parts])[:-1], axis=1)
        return bucket[["block", "part"]].assign(flags=[np.packbits(f).tobytes() for f in cut])

    sent = _each_block(blocks, length, send, "block long, part int, keys binary")
    answers = sent.groupBy("part").applyInPandas(compare, "block long, part int, flags binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("part", "flags")).alias("answers"))


def repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a string of ``length`` bytes
    (at least 32) that also starts anywhere else in the corpus, the same document
    included; all strings are judged on the texts as given. ``n_spans`` counts the
    runs removed. Null texts are empty. Repeated rows are copies of each other and
    lose all strings of that length. ``docs`` must read the same each time.

    Suffixes are compared by fingerprints of their first ``length`` bytes. A first
    pass sorts only one place in each stretch. It rules out most suffixes that are
    unique, and settles most of those in long copies; the second sorts the rest.
    """
    blocks = _blocks(docs, doc_id, text)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 1
    splitters = _splitters(docs, text, length, total)
    first = _repeats(blocks, length, splitters, None).withColumnRenamed("answers", "anchors")
    marked = blocks.join(first, "block", "left")
    second = _repeats(marked, length, splitters, "anchors")

    def cut(block: Block, row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, known = block.details(splitters, row.column("anchors")[0].as_py())
        repeats = _flags(keys, splitters, row.column("answers")[0].as_py())[0] | (keys.counts > 1)
        edges = np.zeros(len(block.data) + 1, np.int32)
        for found in (keys.places[repeats[keys.which]], known):  # no place twice in either
            edges[found] += 1
            edges[found + length] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        sizes, removed, spans, kept = [], [], [], []
        for a, b in zip([0, *block.ends[:-1]], block.ends):
            own = gone[a:b]
            sizes.append(b - a)
            removed.append(int(own.sum()))
            spans.append(int((np.diff(own.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(block.data[a:b][~own].tobytes())
        yield pa.RecordBatch.from_arrays(
            [row.column("ids")[0].values, *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            [doc_id, "n_bytes", "n_removed", "n_spans", "kept"],
        )

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return _each_block(marked.join(second, "block", "left"), length, cut, schema)


def repeated_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that repeat."""
    found = repeated_bytes(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
