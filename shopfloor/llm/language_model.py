"""Language-model scores of texts: a log-bilinear model over corpus-wide word counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import LOWER, added_up, bundled, slices, split_words, written
from shopfloor.session import load_table

#: Words, most frequent first, that the neural model tells apart and whose counts every task holds.
FREQUENT = 1 << 18
#: Classes of words of like frequency. A word's probability is that of its class, times its own within it.
CLASSES = 512
SIZE = 16
CONTEXT = 4
NOISE = 64
BATCH = 4096
#: Tokens after which the vectors of single words are adjusted.
ROUND = 8 * BATCH
#: Contexts scored at once: their scores for all classes stay in a core's cache.
SCORED = 512
#: A task learns from this many tokens or more, as its model takes the same room however few there are.
TASK_TOKENS = 4_000_000
#: Values of a partial model that are added up together.
PIECE = 1 << 16

#: The token that ends each text; no word is empty.
END = np.uint64(xxhash.xxh64_intdigest(b"")).astype(np.int64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, offsets, hashes)`` of the tokens of texts: their words, then one end.

    Text ``i`` has the tokens ``hashes[codes[offsets[i]:offsets[i + 1]]]``. A-Z are
    lower-cased and words end at ASCII white space.
    """
    codes, offsets, words = split_words(texts, LOWER)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words)).view(np.int64)
    return np.insert(codes, offsets[1:], len(hashes)), offsets + np.arange(len(offsets)), np.append(hashes, END)


def token_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(token, n)``: how often each token, by its hash, occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "_text")):
            codes, _, hashes = tokens(batch.column("_text"))
            every = np.concatenate([seen, hashes])
            more = np.concatenate([n, np.bincount(codes, minlength=len(hashes))])
            seen, where = np.unique(every, return_inverse=True)
            n = np.bincount(where, more, len(seen)).astype(np.int64)
            if len(seen) > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["token", "n"])
                seen, n = seen[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["token", "n"])

    counted = docs.select(F.col(text).alias("_text")).mapInArrow(run, "token long, n long")
    return counted.groupBy("token").agg(F.sum("n").alias("n")).where("n > 0")


def _gathered(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the ``values`` of each of ``n`` rows."""
    rows = rows.ravel()
    columns = np.ascontiguousarray(values.reshape(len(rows), -1).T, float)
    return np.stack([np.bincount(rows, column, n) for column in columns], axis=1)


@dataclass
class Model:
    """Counts of the frequent tokens, and a log-bilinear model over them in two levels.

    Words are numbered by frequency; one more number stands for all rarer and unseen
    tokens, and the last one for the start of a text. A context is the sum over its
    places of weight * (left vector of the word's class + that of the word). Classes
    have the score context . right vector + bias, and so have the words of a class
    among themselves, with their log counts as biases.
    """

    hashes: np.ndarray  # of the frequent tokens, sorted
    counts: np.ndarray
    words: np.ndarray
    n_tokens: int
    n_distinct: int
    classes: np.ndarray  # of each word
    starts: np.ndarray  # first word of each class, and the number of words
    noise: np.ndarray  # probability of each class by counts alone
    bias: np.ndarray  # of each word in its class
    other_weight: float  # of all tokens that are not frequent, and one unseen, with 0.5 added to each count
    parts: list[np.ndarray] = field(default_factory=list)

    @staticmethod
    def start(frequent: list[tuple[int, int]], n_tokens: int, n_distinct: int) -> "Model":
        """A model that knows the counts (most frequent first) and no contexts yet.

        Half of the classes have one word. The others share the rest so that each has
        the same sum of square roots of counts, which takes the fewest comparisons.
        """
        top = np.array(frequent, np.int64).reshape(-1, 2)
        other = n_tokens - top[:, 1].sum() + 0.5 * (n_distinct - len(top)) + 0.5
        alone = CLASSES // 2
        roots = np.cumsum(np.sqrt(top[alone:, 1]))
        shared = np.ceil(roots / max(roots[-1:], default=1) * (CLASSES - alone - 1)).astype(np.int64) + alone
        group = np.concatenate([np.arange(min(alone, len(top))), shared, [CLASSES]])
        starts = np.flatnonzero(np.diff(group, prepend=-1, append=CLASSES + 1))
        classes = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        weight = np.append(top[:, 1] + 0.5, other)
        noise = np.bincount(classes, weight) / weight.sum()
        order, random, n = np.argsort(top[:, 0]), np.random.default_rng(1), len(noise)
        parts = [
            random.normal(0, 0.5, (n + 1, SIZE)),  # left vectors of classes; the last stands before a text
            np.zeros((n, SIZE)),  # right vectors of classes
            np.ones((CONTEXT, SIZE)) / CONTEXT,  # weights by place
            np.log(noise)[:, None],  # biases of classes
            random.normal(0, 0.1, (len(weight) + 1, SIZE)),  # left vectors of words
            np.zeros((len(weight), SIZE)),  # right vectors of words
        ]
        return Model(
            top[order, 0], top[order, 1], order, n_tokens, n_distinct, np.append(classes, n), starts, noise,
            np.log(weight).astype(np.float32), other, [part.astype(np.float32) for part in parts],
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not a frequent token) and number of each token."""
        rest = len(self.hashes)
        if not rest:
            return np.full(len(hashes), -1), np.full(len(hashes), rest)
        at = np.minimum(np.searchsorted(self.hashes, hashes), rest - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.counts[at], -1), np.where(known, self.words[at], rest)

    def contexts(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The words before each token, nearest first."""
        place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
        before = np.full((len(words), CONTEXT), len(self.hashes) + 1)
        for back in range(1, CONTEXT + 1):
            there = place >= back
            before[there, back - 1] = words[np.flatnonzero(there) - back]
        return before

    def _by_class(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """The places of the tokens of each class with several words, and these words."""
        classes = self.classes[words]
        order = np.argsort(classes.astype(np.int16), kind="stable")
        ends = np.searchsorted(classes[order], np.arange(len(self.noise) + 1))
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.starts) > 1)):
            yield order[ends[c] : ends[c + 1]], slice(self.starts[c], self.starts[c + 1])

    def learn(self, words: np.ndarray, before: np.ndarray, random: np.random.Generator, past: list[np.ndarray]) -> None:
        """One round of training with Adagrad (``past``: squared gradients).

        Classes learn by noise-contrastive estimation, the words in them by their
        exact likelihood.
        """
        slopes = np.concatenate([
            self._learn_classes(words[at : at + BATCH], before[at : at + BATCH], random, past)
            for at in range(0, len(words), BATCH)
        ])
        _, _, weights, _, left, right = self.parts
        hidden = self._hidden(before)
        for places, members in self._by_class(words):
            own, context = right[members], hidden.take(places, axis=0)
            wanted = words[places] - members.start
            scores = context @ own.T + self.bias[members]
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            scores /= -scores.sum(axis=1, keepdims=True)
            scores[np.arange(len(wanted)), wanted] += 1
            slopes[places] += scores @ own
            gradient = scores.T @ context
            # One step size for the class, so that a word moves by what was seen of it.
            squares = past[5][members.start]
            squares += (gradient**2).mean()
            own += 0.1 * gradient / np.sqrt(squares + 1e-10)
        met, at = np.unique(before, return_inverse=True)
        gradient = _gathered(at, slopes[:, None, :] * weights, len(met))
        past[4][met] += gradient**2
        left[met] += 0.1 * gradient / np.sqrt(past[4][met] + 1)

    def _learn_classes(
        self, words: np.ndarray, before: np.ndarray, random: np.random.Generator, past: list[np.ndarray]
    ) -> np.ndarray:
        """One step for the classes; returns the gradients by context."""
        left, right, weights, bias, own, _ = self.parts
        classes, places, n = self.classes[words], self.classes[before], len(self.noise)
        noise = random.choice(n, NOISE, p=self.noise)
        vectors = left.take(places, axis=0) + own.take(before, axis=0)
        hidden = np.einsum("bcs,cs->bs", vectors, weights)
        log_noise = np.log(NOISE * self.noise).astype(np.float32)
        wanted = right.take(classes, axis=0)
        true = np.einsum("bs,bs->b", hidden, wanted) + bias[classes, 0] - log_noise[classes]
        false = hidden @ right[noise].T + bias[noise, 0] - log_noise[noise]
        up, down = 1 / (1 + np.exp(true)), -1 / (1 + np.exp(-false))
        slope = up[:, None] * wanted + down @ right[noise]
        gradients = [
            _gathered(places, slope[:, None, :] * weights, n + 1),
            _gathered(np.append(classes, noise), np.concatenate([up[:, None] * hidden, down.T @ hidden]), n),
            np.einsum("bs,bcs->cs", slope, vectors),
            _gathered(np.append(classes, noise), np.append(up, down.sum(axis=0))[:, None], n),
        ]
        for part, gradient, squares in zip(self.parts, gradients, past):
            gradient = gradient / len(classes)
            squares += gradient**2
            part += (0.1 * gradient / np.sqrt(squares + 1e-10)).astype(np.float32)
        return slope

    def _hidden(self, before: np.ndarray) -> np.ndarray:
        """The vector of each context."""
        left, _, weights, _, own, _ = self.parts
        vectors = left.take(self.classes, axis=0) + own
        hidden = vectors.take(before[:, 0], axis=0) * weights[0]
        for place in range(1, CONTEXT):
            hidden += vectors.take(before[:, place], axis=0) * weights[place]
        return hidden

    def log_probabilities(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word after its context, normalised over all words."""
        _, right, _, bias, _, own = self.parts
        # The last value of a context is a one, which meets the bias.
        hidden, found = np.insert(self._hidden(before), SIZE, 1, axis=1), np.zeros(len(words))

        def add(places: np.ndarray, wanted: np.ndarray, vectors: np.ndarray, bias: np.ndarray) -> None:
            columns, size = np.vstack([vectors.T, bias]), max(1, SCORED * CLASSES // len(vectors))
            longest, ones = np.sqrt((vectors**2).sum(axis=1).max()), np.ones(len(vectors), np.float32)
            for at in range(0, len(places), size):
                part = places[at : at + size]
                context = hidden.take(part, axis=0)
                scores = context @ columns
                if longest * np.sqrt((context**2).sum(axis=1).max()) + bias.max() > 40:  # else exp can't overflow
                    scores -= scores.max(axis=1, keepdims=True)
                chosen = scores[np.arange(len(part)), wanted[at : at + size]]
                found[part] += chosen - np.log(np.exp(scores, out=scores) @ ones)

        add(np.arange(len(words)), self.classes[words], right, bias[:, 0])
        for places, members in self._by_class(words):
            add(places, words[places] - members.start, own[members], self.bias[members])
        return found


def _most_frequent(counts: DataFrame) -> list[tuple[int, int]]:
    """Up to ``FREQUENT`` tokens with their counts, most frequent first.

    They are the tokens above a count that a histogram of fixed size gives, so that
    no more than these ever reach the driver.
    """
    binned = counts.withColumn("bin", F.floor(F.log2("n") * 16))
    held, lowest = 0, None
    for row in sorted(binned.groupBy("bin").agg(F.count("*").alias("tokens")).collect(), reverse=True):
        held += row["tokens"]
        if held > FREQUENT:
            break
        lowest = row["bin"]
    rows = binned.where(F.col("bin") >= lowest).collect() if lowest is not None else []
    return sorted(((row["token"], row["n"]) for row in rows), key=lambda pair: (-pair[1], pair[0]))


def train(docs: DataFrame, counts: DataFrame, text: str = "text") -> Model:
    """Fit the model to all texts of ``docs``, whose ``token_counts`` are ``counts``.

    Each task runs through its own texts from the same start. The models are averaged
    by the tokens that they saw, and the vectors of a word by how often they saw it.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = Model.start(_most_frequent(counts), *total)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random = sent.value, np.random.default_rng(2)
        own = Model(**{**own.__dict__, "parts": [part.copy() for part in own.parts]})
        past = [np.zeros(part.shape, np.float32) for part in own.parts]
        # Words that a task never sees are sent as zeros, which take little room.
        seen = np.zeros(len(own.classes))
        for batch in (part for whole in batches for part in slices(whole, "_text")):
            codes, offsets, hashes = tokens(batch.column("_text"))
            words = own.look_up(hashes)[1][codes]
            before = own.contexts(words, offsets)
            # Neighbours are alike, so a step takes tokens from all over the slice.
            order = random.permutation(len(words))
            for at in range(0, len(order), ROUND):
                own.learn(words[order[at : at + ROUND]], before[order[at : at + ROUND]], random, past)
            seen += np.bincount(words, minlength=len(seen))
            seen[-1] += batch.num_rows
        weights = [*[np.full(1, seen[:-1].sum())] * 4, seen, seen[:-1]]
        flat = np.concatenate([seen, *((part * w[:, None]).ravel() for part, w in zip(own.parts, weights))]).astype(np.float32)
        for piece, at in enumerate(range(0, len(flat), PIECE)):
            values = pa.array([flat[at : at + PIECE].tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([piece]), values], ["piece", "sums"])

    tasks = max(model.n_tokens // TASK_TOKENS, docs.sparkSession.sparkContext.defaultParallelism)
    trained = docs.select(F.col(text).alias("_text")).coalesce(tasks).mapInArrow(run, "piece long, sums binary")
    rows = sorted(added_up(trained, "piece", "sums", np.float32).collect())
    if rows:
        flat = np.concatenate([np.frombuffer(row["sums"], np.float32) for row in rows])
        seen, at = flat[: len(model.classes)], len(model.classes)
        weights = [*[np.full(1, seen[:-1].sum())] * 4, seen, seen[:-1]]
        for i, (part, weight) in enumerate(zip(model.parts, weights)):
            mean = flat[at : at + part.size].reshape(part.shape) / np.maximum(weight, 1)[:, None]
            model.parts[i] = np.where(weight[:, None] > 0, mean, part).astype(np.float32)
            at += part.size
    return model


def score(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the log10 probabilities of each whole text.

    Adds ``n_tokens``, ``n_known`` (tokens that ``counts`` has), ``train_tokens``,
    ``base_score`` (every token by its count alone) and ``score`` (by the model; a
    token that is not frequent is one of all such, then its share of them by count).
    Null texts are one end token. Columns of these names are replaced. The counts of rare tokens are joined, not sent.
    """
    added = ["n_tokens", "n_sent", "base", "model"]
    rest = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in (part for whole in batches for part in slices(whole, "_text")):
            codes, offsets, hashes = tokens(batch.column("_text"))
            n, words = own.look_up(hashes)
            rare = n[codes] < 0
            weight = np.where(n < 0, 0, np.log10(np.maximum(n, 0) + 0.5))[codes]
            words = words[codes]
            modelled = own.log_probabilities(words, own.contexts(words, offsets)) / np.log(10)
            starts = offsets[:-1]
            sums = [np.add.reduceat(x, starts, dtype=kind) for x, kind in ((~rare, np.int64), (weight, float), (modelled, float))]
            ends = np.concatenate([[0], np.cumsum(rare)])[offsets]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[codes[rare]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(np.diff(offsets)), *map(pa.array, sums), lists], ["document", *added, "rare"]
            )

    kept = docs.select(bundled(rest).alias("document"), F.col(text).alias("_text"))
    kinds = ["long", "long", "double", "double"]
    schema = kept.select("document", *(F.lit(0).cast(k).alias(c) for c, k in zip(added, kinds)), F.array().cast("array<long>").alias("rare")).schema
    scored = written(kept.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    summed = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_weight"), F.count("n").alias("n_rare_known")
    )
    whole = np.log10(model.n_tokens + 0.5 * (model.n_distinct + 1))
    joined = scored.join(summed, "row", "left").withColumn("rare_weight", F.coalesce("rare_weight", F.lit(0.0)))
    return joined.select(
        *(F.col("document")[c].alias(c) for c in rest),
        "n_tokens",
        (F.col("n_sent") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_weight") - F.col("n_tokens") * float(whole)).alias("base_score"),
        (F.col("model") + F.col("rare_weight") - (F.col("n_tokens") - F.col("n_sent")) * float(np.log10(model.other_weight))).alias("score"),
    )


def score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = load_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    learned = docs.where(~F.col("held_out"))
    counts = written(token_counts(learned), "counts")
    return score(docs, train(learned, counts), counts)
