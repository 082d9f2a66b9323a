"""Token sequences of fixed length, packed by best-fit decreasing."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.common import LOWER, slices, split_words, written
from shopfloor.session import load_table

#: Pieces that are packed together: enough for windows to fill up, few for a task.
GROUP_PIECES = 4096

_PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that never join words over white space.

    The tokenizer must also ignore the case of A-Z. Each word is encoded once and
    remembered, which gives the same ids as encoding the texts and takes a fraction
    of the time. Most rare words never come back,
    so all are forgotten whenever ``most`` have gathered.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        self._tokenizer, self._most = Tokenizer.from_file(path), most
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids, self._starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_run(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that are letters with at most one full stop or comma, and where each word ends.

        They are encoded in one string, which is faster. Letters make one part
        and a stop another, and each part has one token that ends it. A letter
        that turns into more parts shows in their number; then each is encoded alone.
        """
        (coded,) = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(coded.ids, np.uint32)
        parts = np.cumsum([1 if word.isalpha() else 2 for word in words])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends[parts - 1]) if len(ends) == parts[-1] else self._encode_each(words)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = np.cumsum([len(ids) for ids in coded], dtype=np.int64)
        return np.fromiter(chain.from_iterable(coded), np.uint32, int(ends[-1])), ends

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha() or (w[-1:] in (".", ",") and w[:-1].isalpha())]
        rest = list(set(words).difference(plain))
        coded = [self._encode_run(plain[at : at + 1000]) for at in range(0, len(plain), 1000)]
        coded += [self._encode_each(rest)] if rest else []
        self._number.update(zip(plain + rest, range(len(self._number), len(self._number) + len(words))))
        starts = [self._starts]
        for _, ends in coded:
            starts.append(starts[-1][-1] + ends)
        self._starts = np.concatenate(starts)
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in coded)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        # The tokenizer lower-cases all but its special tokens; done first, fewer words differ.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        codes, offsets, words = split_words(texts, None if special else LOWER)
        words = words.to_pylist()
        if len(self._number) > self._most:
            self._forget()
        if new := [w for w in words if w not in self._number]:
            self._learn(new)
        numbers = np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))
        starts = self._starts[numbers]
        lengths = (self._starts[numbers + 1] - starts)[codes]
        starts = starts[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        taken = np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])
        return self._ids[taken], ends[offsets]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that its words last from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, text: str = "text") -> DataFrame:
    """``docs`` without its text, one row per piece of at most ``window`` tokens.

    A document's ids end with ``end_id``, so that a null or empty text is one
    piece of one token. Long documents are cut into full windows and a rest.
    """
    added = [part.split()[0] for part in _PIECE.split(", ")]
    rest = [c for c in docs.columns if c != text and c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, "_text")):
            ids, offsets = encoder.encode(batch.column("_text"))
            rows, pieces = [], []
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own = np.append(ids[a:b], end_id).astype("<u4")
                for start in range(0, len(own), window):
                    piece = own[start : start + window]
                    rows.append(row)
                    pieces.append((start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
            kept = batch.select(rest).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(c, pa.int64()) for c in zip(*pieces))], [*rest, *added]
            )

    kept = docs.select(*rest, F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1]), _PIECE])
    return kept.mapInArrow(run, schema)


class OpenWindows:
    """The open windows by the room they have left, with the tightest fit found fast.

    A segment tree over the amounts of room: each leaf lists the windows with
    just that much left, each inner node counts the windows below it.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def _add(self, room: int, n: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += n
            node >>= 1

    def put(self, room: int, number: int) -> None:
        self._windows[room].append(number)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove a window with the least room that is at least ``length``."""
        node = length + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: go on right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return room, self._windows[room].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset of each piece; ``lengths`` must not increase."""
    open_windows, numbers, offsets, opened = OpenWindows(window), [], [], 0
    for length in lengths:
        found = open_windows.take(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        room, number = found
        numbers.append(number)
        offsets.append(window - room)
        if room > length:
            open_windows.put(room - length, number)
    return numbers, offsets


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and their ``offset`` in that sequence.

    Pieces (column ``length``, 1 to ``window``) are dealt into groups of about
    ``GROUP_PIECES``, whatever document they come from, and each group is packed
    by itself: longest first, each into the fullest sequence that has room.
    ``pieces`` should be a written table, so that a repeated task packs the same.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "_row"], ascending=[False, True])
        numbers, offsets = best_fit_decreasing(part["length"].tolist(), window)
        first = int(part["_group"].iloc[0]) << 32
        return part[columns].assign(sequence_id=np.array(numbers, np.int64) + first, offset=np.array(offsets, np.int64))

    schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    dealt = pieces.select(*columns, F.monotonically_increasing_id().alias("_row"))
    return dealt.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).groupBy("_group").applyInPandas(run, schema)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(written(token_pieces(docs, tokenizer, end_id=1), "pieces"))
