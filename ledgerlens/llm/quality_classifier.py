"""Score documents for quality with a linear model over hashed n-grams.

Words and runs of punctuation are tokens. Single tokens and pairs are hashed into a
fixed number of features; a further feature is how much of a text repeats what stands
earlier in it. The weights of a logistic regression over these are learnt by
follow-the-regularised-leader updates, one labelled document at a time; a score is a
sum of the weights that a text touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import Spans, byte_spans, in_words, lower_ascii, mixed, text_blocks
from ledgerlens.llm.tables import read_corpus

FEATURES = 1 << 18
SAMPLE = 16_000
_ALWAYS, _REPEATS = 0, 1  # features that aren't n-grams
_PUNCTUATION = np.isin(np.arange(256), [*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"])


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, without regard to the case of A-Z, and the number before each text."""
    kind = in_words(data).astype(np.int8) + _PUNCTUATION[data]
    cuts = np.ones(len(data) + 1, dtype=bool)
    cuts[1:-1] = kind[1:] != kind[:-1]
    cuts[offsets] = True
    edges = np.flatnonzero(cuts)
    starts, ends = edges[:-1], edges[1:]
    filled = kind[starts] > 0 if len(data) else np.zeros(0, dtype=bool)
    starts, ends = starts[filled], ends[filled]
    return byte_spans(lower_ascii(data)).hashes(starts, ends), np.searchsorted(starts, offsets)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of each text end to end, their values, and the number before each text."""
    tokens, before = _tokens(data, offsets)
    n = len(before) - 1
    text = np.repeat(np.arange(n), np.diff(before))
    pairs = Spans(tokens).windows(2)
    at = np.flatnonzero(text[1:] == text[:-1]) if len(text) > 1 else np.zeros(0, dtype=np.int64)
    grams = np.concatenate([tokens, pairs[at]])
    owner = np.concatenate([text, text[at]])

    triples = Spans(tokens).windows(3)
    begin = np.flatnonzero(text[2:] == text[: len(triples)]) if len(triples) else np.zeros(0, dtype=np.int64)
    own = mixed(triples[begin] + mixed(text[begin].astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(own, return_index=True)
    distinct = np.bincount(text[begin[first]], minlength=n)
    every = np.bincount(text[begin], minlength=n)
    repeats = 3.0 * (1 - distinct / np.maximum(every, 1)) * (every > 0)

    size = np.maximum(np.bincount(owner, minlength=n), 1)
    index = np.concatenate([np.full(n, _ALWAYS), np.full(n, _REPEATS), 2 + (grams % np.uint64(FEATURES - 2)).astype(np.int64)])
    value = np.concatenate([np.ones(n), repeats, 1 / np.sqrt(size[owner])])
    owner = np.concatenate([np.arange(n), np.arange(n), owner])
    order = np.argsort(owner, kind="stable")
    return index[order], value[order], np.searchsorted(owner[order], np.arange(n + 1))


class Learner:
    """Logistic regression by follow-the-regularised-leader updates."""

    def __init__(self, rate: float = 0.3, smoothing: float = 1.0, sparse: float = 0.05, small: float = 0.1) -> None:
        self._rate, self._smoothing, self._sparse, self._small = rate, smoothing, sparse, small
        self._sums, self._squares = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self._sums[index]
        step = (self._smoothing + np.sqrt(self._squares[index])) / self._rate + self._small
        return np.where(np.abs(sums) <= self._sparse, 0.0, (np.sign(sums) * self._sparse - sums) / step)

    def learn(self, index: np.ndarray, value: np.ndarray, label: int) -> None:
        """`index` must not repeat."""
        weights = self.weights(index)
        slope = (_chance(weights @ value) - label) * value
        squares = self._squares[index]
        self._sums[index] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self._rate * weights
        self._squares[index] = squares + slope**2


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _train(rounds: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for rows, data, offsets in text_blocks(batches):
            index, value, before = features(data, offsets)
            for k, label in enumerate(rows.column("label").to_pylist()):
                own, place = np.unique(index[before[k] : before[k + 1]], return_inverse=True)
                examples.append((own.astype(np.int32), np.bincount(place, value[before[k] : before[k + 1]]).astype(np.float32), label))
        learner = Learner()
        for turn in range(rounds):
            for k in np.random.Generator(np.random.PCG64(turn)).permutation(len(examples)):
                learner.learn(*examples[k])
        weights = learner.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(weights[used])], names=["feature", "weight"])

    return run


def train(examples: DataFrame, sample: int = SAMPLE, rounds: int = 4) -> np.ndarray:
    """The weight of each feature, learnt from rows with doc_id, text and label (0 or 1).

    At most `sample` rows are used, those with the least hash of doc_id; they are
    learnt in one task. Without examples all weights are 0 and every score is one half.
    """
    chosen = examples.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"), "label").limit(sample)
    learnt = chosen.select("text", "label").coalesce(1).mapInArrow(_train(rounds), "feature int, weight double").toPandas()
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[learnt["feature"].to_numpy(dtype=np.int64)] = learnt["weight"]
    return weights


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            index, value, before = features(data, offsets)
            scores = _chance(np.add.reduceat(weights[index] * value, before[:-1]))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return run


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) for each row of `documents`; a null text is empty."""
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_score(weights), "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are for testing only."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def corpus_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a model learnt from the labels that aren't held out."""
    documents = read_corpus(spark, folder).select("doc_id", "text")
    labels = read_corpus(spark, folder, "labels").where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"), F.min("quality").cast("int").alias("least")).where("label = least")
    # bounded before the texts are fetched
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("doc_id", "label")
    weights = train(documents.join(F.broadcast(labels), "doc_id"))
    scored = score(documents, weights)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
