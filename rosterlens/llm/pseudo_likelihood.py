"""Pseudo-log-likelihood of documents under a bidirectional window network.

Each word is predicted from the two words before and the two after it. Frequent
words are classes of their own; the others share classes by frequency, and
their probability within a class comes from counts over the whole corpus. The
table of counts has a row for every word and stays distributed. Tasks know only the most
frequent words by name; the others are one class, and their counts are joined to
the texts that have them. The network is trained where the texts are: every
partition improves its own copy on its own documents, and the copies are
averaged by the words they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.words import word_hashes
from rosterlens.session import materialize
from rosterlens.sources.tables import read_table

# Words that every task knows by name, the most frequent ones.
KNOWN_WORDS = 1 << 17
# Classes: one for each of the most frequent words, bands of the other known words, and one for all the rest.
FREQUENT, BANDS = 48, 15
CLASSES = FREQUENT + BANDS + 1
HIDDEN = 24
SIDES = (-2, -1, 1, 2)
STEP_WORDS = 2048
# In each pass a document trains on every fourth of its words; after four passes all were a target.
PASSES = 4
LEARNING_RATE = 0.1


class Vocabulary(NamedTuple):
    """The known words in ascending order of their hashes; the last class and chance are those of any other word."""

    words: np.ndarray
    classes: np.ndarray
    chances: np.ndarray

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where each word stands in ``classes`` and ``chances``."""
        if not len(self.words):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word (its hash), times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, times = np.unique(word_hashes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    return (docs.select("text").mapInArrow(count, "word long, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


def known_words(counts: DataFrame, most: int = KNOWN_WORDS) -> Vocabulary:
    """The ``most`` frequent words with their classes and their log-probabilities within these.

    For all other words the chance is that of one occurrence; the log of a word's count comes on top.
    """
    # Written first: collected at once, every partition would send its own top words to the driver.
    top = (materialize(counts.orderBy(F.desc("times"), "word").limit(most), "known").toPandas()
           .sort_values(["times", "word"], ascending=[False, True]))
    times = top["times"].to_numpy(np.float64)
    others = (counts.agg(F.sum("times")).first()[0] or 0) - times.sum()
    classes = np.arange(len(times))
    mass = np.cumsum(times[FREQUENT:])
    if len(mass):
        classes[FREQUENT:] = FREQUENT + np.minimum(BANDS - 1, (mass / mass[-1] * BANDS).astype(np.int64))
    chances = np.log(times / np.bincount(classes, times, CLASSES)[classes])
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], np.append(classes[order], CLASSES - 1), np.append(chances[order], -np.log(max(others, 1))))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per text: doc_id, classes (a byte per word), known (the summed chances within classes) and the others' hashes."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(batch.column(1))
            at = vocabulary.places(words)
            classes = pa.py_buffer(vocabulary.classes[at].astype(np.uint8))
            sums = np.concatenate([[0.0], np.cumsum(vocabulary.chances[at])])
            others = np.flatnonzero(at == len(vocabulary.words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()),
                 pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(offsets.astype(np.int32)), classes]),
                 pa.array(np.diff(sums[offsets])),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(others, offsets), pa.int32()), pa.array(words[others].view(np.int64)))],
                ["doc_id", "classes", "known", "others"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, classes binary, known double, others array<long>")


def _class_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all words of a batch, and for each text the offset of its first word."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]].astype(np.int64), offsets - offsets[0]


class WindowNetwork:
    """Class probabilities of a token from the classes around it; all weights in one flat array."""

    def __init__(self, weights: np.ndarray | None = None):
        shapes = [(len(SIDES), CLASSES + 1, HIDDEN), (HIDDEN, CLASSES), (CLASSES,)]
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        if weights is None:
            weights = np.random.default_rng(7).normal(0, 0.1, ends[-1])
        self.weights = weights.astype(np.float32)
        self.inner, self.outer, self.bias = (
            part.reshape(shape) for part, shape in zip(np.split(self.weights, ends[:-1]), shapes))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.inner[side][around[side]] for side in range(len(SIDES))))

    def log_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        scores = hidden @ self.outer + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def train(self, around: np.ndarray, target: np.ndarray, seen: np.ndarray) -> None:
        """One step by the gradient of the log-loss, scaled per weight by what it has seen (Adagrad)."""
        hidden = self.hidden(around)
        error = np.exp(self.log_probabilities(hidden))
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ self.outer.T) * (1 - hidden * hidden)
        inner = np.zeros_like(self.inner)
        for side in range(len(SIDES)):
            marks = np.zeros((CLASSES + 1, len(target)), dtype=np.float32)
            marks[around[side], np.arange(len(target))] = 1
            inner[side] = marks @ back
        slope = np.concatenate([inner.ravel(), (hidden.T @ error).ravel(), error.sum(axis=0)])
        seen += slope * slope
        self.weights -= LEARNING_RATE * slope / np.sqrt(seen + 1e-8)


def _windows(classes: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Classes around the given places; beyond the ends of a text stands the class ``CLASSES``."""
    text = np.searchsorted(offsets, places, side="right") - 1
    around = np.full((len(SIDES), len(places)), CLASSES, dtype=np.int64)
    for row, side in enumerate(SIDES):
        at = places + side
        inside = (at >= offsets[text]) & (at < offsets[text + 1])
        around[row][inside] = classes[at[inside]]
    return around


def train_network(encoded: DataFrame) -> np.ndarray:
    """Weights after averaging the partitions' networks, once per pass over all texts."""
    weights = WindowNetwork().weights
    for turn in range(PASSES):
        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights, turn: int = turn) -> Iterator[pa.RecordBatch]:
            network, windows = WindowNetwork(start.copy()), 0
            seen = np.zeros(len(start), dtype=np.float32)
            for batch in batches:
                found, offsets = _class_runs(batch.column(0))
                for begin in range(turn, len(found), PASSES * STEP_WORDS):
                    places = np.arange(begin, min(len(found), begin + PASSES * STEP_WORDS), PASSES)
                    network.train(_windows(found, offsets, places), found[places], seen)
                    windows += len(places)
            if windows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(start))), pa.array(network.weights.astype(np.float64) * windows),
                     pa.array(np.full(len(start), windows))], ["weight", "value", "windows"])

        averaged = (encoded.select("classes").mapInArrow(learn, "weight long, value double, windows long")
                    .groupBy("weight").agg((F.sum("value") / F.sum("windows")).alias("value")).toPandas())
        weights = weights.copy()
        weights[averaged["weight"].to_numpy(np.int64)] = averaged["value"]
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_tokens, log_likelihood (summed) and per_token.

    Texts without words, null ones included, have 0 tokens, a sum of 0 and a null
    per_token. Repeated texts get equal scores.
    """
    counts = materialize(count_words(docs), "words")
    # Words are looked up once; training and scoring read their classes alone.
    encoded = materialize(encode_documents(docs, known_words(counts)).withColumn("row", F.monotonically_increasing_id()), "encoded")
    weights = train_network(encoded)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(weights)
        for batch in batches:
            found, offsets = _class_runs(batch.column(3))
            chances = np.zeros(len(found))
            for begin in range(0, len(found), STEP_WORDS):
                places = np.arange(begin, min(len(found), begin + STEP_WORDS))
                logs = network.log_probabilities(network.hidden(_windows(found, offsets, places)))
                chances[places] = logs[np.arange(len(places)), found[places]]
            sums = np.concatenate([[0.0], np.cumsum(chances)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(offsets)), pa.array(np.diff(sums[offsets]))],
                ["row", "doc_id", "known", "n_tokens", "predicted"])

    scored = (encoded.select("row", "doc_id", "known", "classes")
              .mapInArrow(score, "row long, doc_id long, known double, n_tokens long, predicted double"))
    # No word here is frequent, so none gathers many rows.
    others = (encoded.select("row", F.explode("others").alias("word")).join(counts, "word")
              .groupBy("row").agg(F.sum(F.log("times")).alias("more")))
    total = F.col("known") + F.col("predicted") + F.coalesce("more", F.lit(0.0))
    return (scored.join(others, "row", "left").select("doc_id", "n_tokens", total.alias("log_likelihood"))
            .withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document; low values per token mark garbled text."""
    return score_documents(read_table(spark, tables_dir, "documents"))
