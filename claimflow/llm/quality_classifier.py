"""A quality score for documents, learnt from labels.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's own vector is the sum of those of its neighbours over the
whole corpus.  A document is the mean and spread of its words' vectors, scored by
a two-layer network whose output is calibrated on held-back rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.fitting import fit_temperature, sample_by_hash, softmax
from claimflow.llm.hashed_text import WHITE_SPACE, byte_blocks, byte_class, word_hashes
from claimflow.session import stage

# Words share this many vectors by hash.  Case and punctuation stay: they tell of quality.
VOCABULARY = 1 << 14
DIMENSIONS = 32
NEIGHBOURS = 2
# Tables of word vectors are summed in so many parts.
PARTS = 256

SAMPLE_ROWS = 20_000
HELD_BACK = 5
HIDDEN = 32

_WORD_BYTES = byte_class(WHITE_SPACE, inside=False)
_draw = np.random.default_rng(11)
# Two entries of +1 or -1 for each word.
INDEX_PLACES = _draw.integers(0, DIMENSIONS, (VOCABULARY, 2))
INDEX_SIGNS = _draw.choice([-1.0, 1.0], (VOCABULARY, 2))


class QualityModel(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        return np.tanh((features - self.centre) / self.scale @ self.hidden + self.hidden_bias) @ self.output + self.output_bias


def _word_numbers(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, offsets in byte_blocks(texts):
        hashes, first = word_hashes(data, offsets, _WORD_BYTES)
        yield (hashes % np.uint64(VOCABULARY)).astype(np.int64), first


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(VOCABULARY * DIMENSIONS)
    for batch in batches:
        for words, first in _word_numbers(batch.column("text")):
            text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for distance in range(1, NEIGHBOURS + 1):
                together = text_of[distance:] == text_of[:-distance]
                left, right = words[:-distance][together], words[distance:][together]
                for word, other in ((left, right), (right, left)):
                    for k in range(2):
                        table += np.bincount(word * DIMENSIONS + INDEX_PLACES[other, k], INDEX_SIGNS[other, k], len(table))
    yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([
        part.astype(np.int64).tobytes() for part in np.split(table, PARTS)], pa.binary())], ["part", "sums"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
            totals[part] = totals.get(part, 0) + np.frombuffer(sums, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["part", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all words from their neighbours in every text of ``docs``; the table has a fixed size."""
    schema = "part int, sums binary"
    parts = docs.select("text").mapInArrow(_neighbour_sums, schema).repartition("part").mapInArrow(_add_up, schema).collect()
    table = np.zeros((PARTS, VOCABULARY * DIMENSIONS // PARTS))
    for row in parts:
        table[row["part"]] = np.frombuffer(row["sums"], np.int64)
    table = table.reshape(VOCABULARY, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled_features(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features``: mean and standard deviation of the word vectors of each whole text, zeros without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = []
            for words, first in _word_numbers(batch.column("text")):
                features = np.zeros((len(first) - 1, 2 * DIMENSIONS), np.float32)
                filled = np.flatnonzero(np.diff(first))
                if len(filled):
                    of_words, n = shared.value[words], np.diff(first)[filled, None]
                    mean = np.add.reduceat(of_words, first[filled]) / n
                    spread = np.add.reduceat(of_words ** 2, first[filled]) / n - mean ** 2
                    features[filled] = np.hstack([mean, np.sqrt(np.maximum(spread, 0))])
                pooled.extend(features)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pooled, pa.list_(pa.float32()))], ["doc_id", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pool, f"doc_id {id_type}, features array<float>")


def fit_quality_model(features: np.ndarray, good: np.ndarray, epochs: int = 30, seed: int = 5) -> QualityModel:
    """Trains the network on rows of features and their labels, 1 for good; logits are for (bad, good)."""
    draw = np.random.default_rng(seed)
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    inputs = (features - centre) / scale
    order = draw.permutation(len(good))
    held_back, training = np.split(order, [len(order) // HELD_BACK])
    layers = [draw.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 2)), np.zeros(2)]
    speeds = [np.zeros_like(x) for x in layers]
    batches = [b for _ in range(epochs) for b in np.array_split(draw.permutation(training), -(-len(training) // 64))]
    for i, batch in enumerate(batches):
        hidden = np.tanh(inputs[batch] @ layers[0] + layers[1])
        error = softmax(hidden @ layers[2] + layers[3])
        error[np.arange(len(batch)), good[batch]] -= 1
        error /= len(batch)
        back = error @ layers[2].T * (1 - hidden ** 2)
        for layer, speed, slope in zip(layers, speeds, (inputs[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
            speed *= 0.9
            speed -= 0.05 * (1 - i / len(batches)) * (slope + 1e-4 * layer)
            layer += speed
    model = QualityModel(centre, scale, *layers)
    temperature = fit_temperature(model.logits(features[held_back]), good[held_back])
    return model._replace(output=layers[2] / temperature, output_bias=layers[3] / temperature)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs`` (doc_id and text), from its whole text.

    ``labels`` (doc_id and quality, 0 or 1) says what to learn; about
    ``sample_rows`` of its documents at most are fitted on, while the word vectors
    come from all of ``docs``.  Labels that are null or belong to no document are
    left out; if none are left, nothing tells good from bad and every score is 0.5.
    Null and empty texts are scored as texts without words.  Repeated rows stay.
    """
    docs = docs.select("doc_id", "text")
    features = stage(pooled_features(docs, word_vectors(docs)), "quality-features")
    labelled = features.join(labels.select("doc_id", "quality").where("quality IS NOT NULL"), "doc_id")
    rows = sample_by_hash(labelled, "doc_id", sample_rows).orderBy(F.xxhash64("doc_id")).toPandas()
    if not len(rows):
        return features.select("doc_id", F.lit(0.5).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(fit_quality_model(np.stack(rows["features"]), rows["quality"].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch.column("features").flatten().to_numpy().reshape(-1, 2 * DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(softmax(model.value.logits(inputs))[:, 1], pa.float64())], ["doc_id", "score"])

    return features.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
