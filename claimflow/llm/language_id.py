"""Language identification from averaged embeddings of hashed character sequences.

A text's features are its 2- to 4-byte sequences, hashed to a fixed number of
buckets.  Their embeddings are averaged and classified by a linear softmax; both
are trained together by stochastic gradient descent on a bounded sample.  Scores
are calibrated on held-back rows, and texts that score below a threshold found
there are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.fitting import fit_temperature, softmax
from claimflow.llm.hashed_text import BLOCK_BYTES, byte_blocks, mix

BUCKETS = 1 << 14
DIMENSIONS = 16
SEQUENCE_BYTES = (2, 3, 4)
# Labelled texts that are fitted on at most, and those of them held back for calibration (one in so many).
SAMPLE_ROWS = 4000
HELD_BACK = 5
# Share of held-back texts that the rejection threshold may turn away.
REJECTED_SHARE = 0.001

UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    # Contribution of each bucket to each language's logit: embeddings times output weights.
    bucket_logits: np.ndarray
    bias: np.ndarray
    threshold: float


def _letters_only() -> np.ndarray:
    """Bytes as they are, but everything in ASCII that is no letter as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


_LETTERS = _letters_only()


def sequence_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of all byte sequences of the texts in lower case, some at a time and by text in each part.

    Runs of other characters count as one space, so that sequences show where words
    begin and end.  A long text comes in many parts.
    """
    lower = pa.array([f" {(text or '').lower()} " for text in texts.to_pylist()], pa.large_string())
    for first, data, offsets in byte_blocks(lower):
        data = _LETTERS[data]
        again = np.zeros(len(data), bool)
        again[1:] = (data[1:] == 32) & (data[:-1] == 32)
        again[offsets[:-1]] = False
        ends = np.cumsum(np.diff(offsets) - np.add.reduceat(again, offsets[:-1], dtype=np.int64))
        data = data[~again]
        for start in range(0, len(data), BLOCK_BYTES):
            part = data[start:start + BLOCK_BYTES + max(SEQUENCE_BYTES) - 1].astype(np.uint64)
            at = np.arange(start, min(start + BLOCK_BYTES, len(data)))
            text_of = np.searchsorted(ends, at, "right")
            owners, buckets = [], []
            for n in SEQUENCE_BYTES:
                inside = np.flatnonzero(at + n <= ends[text_of])
                code = np.full(len(inside), n, np.uint64)
                for i in range(n):
                    code = (code << np.uint64(8)) | part[inside + i]
                owners.append(text_of[inside])
                buckets.append((mix(code) % np.uint64(BUCKETS)).astype(np.int32))
            owners, buckets = np.concatenate(owners), np.concatenate(buckets)
            order = np.argsort(owners, kind="stable")
            yield first + owners[order], buckets[order]


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as the buckets they fill and how often: at most ``BUCKETS`` numbers, however long the text."""
    for batch in batches:
        parts = [np.unique(owners * BUCKETS + buckets, return_counts=True) for owners, buckets in sequence_buckets(batch.column("text"))]
        cells, part = np.unique(np.concatenate([np.zeros(0, np.int64), *(cells for cells, _ in parts)]), return_inverse=True)
        counts = np.bincount(part, np.concatenate([np.zeros(0, np.int64), *(n for _, n in parts)]), len(cells)).astype(np.int32)
        offsets = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * BUCKETS), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.ListArray.from_arrays(offsets, pa.array((cells % BUCKETS).astype(np.int32))),
             pa.ListArray.from_arrays(offsets, pa.array(counts))], ["lang", "buckets", "counts"])


def sample_languages(labelled: DataFrame, n_rows: int) -> DataFrame:
    """About ``n_rows`` of ``labelled`` (text and lang) at most, as many of each language as there are, drawn by hash of the text."""
    sizes = labelled.groupBy("lang").count()
    quota = n_rows / max(sizes.count(), 1)
    # One row for each language.
    key, share = F.xxhash64("text"), F.least(F.lit(1.0), F.lit(quota) / F.col("count")) * (1 << 30)
    return labelled.join(F.broadcast(sizes), "lang").where(F.pmod(key, F.lit(1 << 30)) < share).select("text", "lang", key.alias("key")).dropDuplicates(["key"]).drop("key")


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = 4, seed: int = 7) -> LanguageModel:
    """Fits a model on about ``sample_rows`` rows of ``labelled`` (text and lang) at most, divided among the languages.

    Rows without text or language are left out.  If none are left, the model knows no
    language: it gives every text ``und`` and accepts all that have letters.
    """
    sample = sample_languages(labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL"), sample_rows)
    # Partitions come in any order, and the fit should not depend on it.
    rows = sample.orderBy(F.xxhash64("text")).mapInArrow(_bucket_counts, "lang string, buckets array<int>, counts array<int>").toArrow().combine_chunks()
    labels = rows["lang"].to_pylist()
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 0.0)
    classes = np.searchsorted(languages, labels)
    # The buckets of all texts one after the other, as plain numbers: lists of them would take ten times the memory.
    buckets, counts = (pa.concat_arrays(rows[name].chunks).flatten().to_numpy() for name in ("buckets", "counts"))
    ends = np.cumsum([0, *(n.as_py() for n in pc.list_value_length(rows["buckets"]))])

    def averages(chosen: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(chosen), BUCKETS), np.float32)
        for i, row in enumerate(chosen):
            dense[i, buckets[ends[row]:ends[row + 1]]] = counts[ends[row]:ends[row + 1]]
        return dense / np.maximum(dense.sum(axis=1, keepdims=True), 1)

    draw = np.random.default_rng(seed)
    order = draw.permutation(len(classes))
    held_back, training = np.split(order, [len(order) // HELD_BACK])
    embeddings = draw.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps = [batch for _ in range(epochs) for batch in np.array_split(draw.permutation(training), -(-len(training) // 32))]
    for i, batch in enumerate(steps):
        features = averages(batch)
        pooled = features @ embeddings
        error = softmax(pooled @ weights + bias)
        error[np.arange(len(batch)), classes[batch]] -= 1
        # Averages of many sequences are small numbers, so the embeddings take long steps.
        rate = 1 - i / len(steps)
        embeddings -= rate * 20 * (features.T @ (error @ weights.T)) / len(batch) * DIMENSIONS
        weights -= rate * 2 * pooled.T @ error / len(batch)
        bias -= rate * 0.1 * error.mean(axis=0)

    logits = np.concatenate([averages(part) @ embeddings @ weights + bias for part in np.array_split(held_back, len(held_back) // 64 + 1)])
    temperature = fit_temperature(logits, classes[held_back])
    best = softmax(logits / temperature).max(axis=1)
    # Never above 0.5: a text with a clear majority for one language is accepted.
    threshold = min(0.5, float(np.quantile(best, REJECTED_SHARE))) if len(best) else 0.0
    return LanguageModel(languages, (embeddings @ weights / temperature).astype(np.float32), bias / temperature, threshold)


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Language, score and whether it is rejected, for each of the ``texts``."""
    known = np.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()], bool)
    if not model.languages:
        return pa.array([UNKNOWN] * len(texts), pa.string()), np.zeros(len(texts)), ~known
    sums, counts = np.zeros((len(texts), len(model.languages))), np.zeros((len(texts), 1))
    for owners, buckets in sequence_buckets(texts):
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sums[owners[starts]] += np.add.reduceat(model.bucket_logits[buckets], starts, dtype=np.float64)
        counts[owners[starts], 0] += np.diff(starts, append=len(owners))
    chances = softmax(sums / np.maximum(counts, 1) + model.bias)
    score = np.where(known, chances.max(axis=1), 0.0)
    languages = pa.array([model.languages[i] if k else UNKNOWN for i, k in zip(chances.argmax(axis=1), known)], pa.string())
    return languages, score, ~known | (score < model.threshold)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs`` (doc_id and text), from whole texts.

    ``score`` is the calibrated probability of the predicted language.  Null texts
    and texts without letters get ``und`` with score 0 and are rejected.  Repeated
    rows stay, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, score, rejected = _predict(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), languages, pa.array(score), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language that the model accepts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def accepted(texts: pa.Array) -> pa.Array:
        return pa.array(~_predict(shared.value, texts)[2])

    return docs.where(accepted(F.col("text")))
