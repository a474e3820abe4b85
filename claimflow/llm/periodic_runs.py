"""Finds stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period that it repeats several times and
that no neighbouring word extends.  Comparing a text with itself at every distance
would take quadratic time.  Instead, for each scale (1, 2, 4, ... words) a
synchronising set picks positions by the hash of the words that follow: the same
words pick the same position, and only highly periodic stretches have none.  Picked
positions before equal words propose their distance as a period, which an exact
comparison then extends.  Stretches without picked positions are runs of a small
period, and smaller scales have found those already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.hashed_text import mix

MIN_WORDS = 6
MIN_REPEATS = 4
# Words that are searched together; a longer text is searched alone.
BLOCK_WORDS = 1 << 17
# Rows that are answered together.
ROWS = 1024

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

_NEVER = np.uint64(2**64 - 1)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of stretches from the hashes of their halves."""
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + (second ^ (second >> np.uint64(29))))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks of that width."""
    padded = np.full(-(-len(values) // width) * width, _NEVER)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:len(values) - width + 1], after[width - 1:len(values)])


def _synchronising_set(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose hash, or the one ``scale`` later, is the least in between, leaving out ``periodic`` ones."""
    hashes = np.where(periodic, _NEVER, hashes)
    least = _window_minima(hashes, scale + 1)
    return np.flatnonzero((least != _NEVER) & ((least == hashes[:len(least)]) | (least == hashes[scale:])))


def _equal_words(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many positions from ``at`` on, going forwards (``step`` 1) or backwards (-1), equal the one ``period`` later."""
    count, length = 0, 64
    while True:
        if step > 0:
            here, there = words[at:at + length], words[at + period:at + period + length]
            here = here[:len(there)]
        else:
            low = max(0, at + 1 - length)
            here, there = words[low:at + 1][::-1], words[low + period:at + 1 + period][::-1]
        if not len(here):
            return count
        differ = here != there
        first = int(differ.argmax())
        if differ[first]:
            return count + first
        count, at, length = count + len(here), at + step * len(here), 2 * length


def find_runs(words: np.ndarray, longest: int, repeats: int = MIN_REPEATS) -> np.ndarray:
    """Start, length and smallest period of every run of at least ``repeats`` (4 or more) periods, by start.

    ``words`` are numbers, equal for equal words.  Texts may stand one after the other
    if a number that occurs nowhere else ends each; ``longest`` is the length of the longest.
    """
    n = len(words)
    # By start and length: another period of the same stretch is a multiple of the one found first.
    found: dict[tuple[int, int], int] = {}

    def extend(starts: np.ndarray, period: int) -> None:
        end = -1
        for at in starts.tolist():
            if at >= end:
                end = at + _equal_words(words, at, period, 1)
                start = at - _equal_words(words, at - 1, period, -1) if at else 0
                if end - start + period >= repeats * period:
                    found.setdefault((start, end - start + period), period)

    same = np.zeros(n, bool)
    same[:-1] = words[:-1] == words[1:]
    extend(np.flatnonzero(same & ~np.concatenate([[False], same[:-1]])), 1)

    hashes = mix(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    scale = 1
    twice = _joined(hashes[:-1], hashes[1:])
    # Periods from 2 to 4 scales are proposed at each one.
    while 2 * scale * repeats <= longest:
        context = _joined(twice[:len(twice) - 2 * scale], twice[2 * scale:])
        edges = np.zeros(len(hashes) + 1, np.int64)
        for (start, length), period in found.items():
            if 4 * period <= scale <= length:
                edges[start] += 1
                edges[start + length - scale + 1] -= 1
        picked = _synchronising_set(hashes, scale, np.cumsum(edges[:-1]) > 0)
        picked = picked[:np.searchsorted(picked, len(context))]
        order = picked[np.argsort(context[picked], kind="stable")]
        distance = np.diff(order)
        alike = (context[order[1:]] == context[order[:-1]]) & (distance >= 2 * scale) & (distance < 4 * scale)
        starts, distance = order[:-1][alike], distance[alike]
        for period in np.unique(distance).tolist():
            extend(np.sort(starts[distance == period]), period)
        hashes, twice, scale = twice, context, 2 * scale
    runs = np.array([(*place, period) for place, period in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers, each text ended by a number of its own."""
    numbers: dict = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for i, text in enumerate(texts) for word in (*text, i)), np.int64, sum(map(len, texts)) + len(texts))


def _search(texts: list[list[bytes]], min_words: int, repeats: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text, given as words, its runs and the text with every run cut to one period."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    runs = find_runs(_numbered(texts), max(map(len, texts)), repeats)
    runs = runs[runs[:, 1] >= min_words]
    bounds = np.searchsorted(runs[:, 0], np.concatenate([[0], ends]))
    for i, text in enumerate(texts):
        own = runs[bounds[i]:bounds[i + 1]] - [ends[i] - len(text) - 1, 0, 0]
        if len(own):
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            text = [text[j] for j in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield own, b" ".join(text)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs`` (doc_id and text), from whole texts.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``runs`` (start, length, period; by start, then period) holds each stretch of at
    least ``min_words`` words and ``repeats`` (4 or more) periods.  ``collapsed`` is the
    text with single spaces and only the first period of each run.  Null and empty
    texts have no runs and collapse to an empty one; repeated rows stay; other columns
    are ignored.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than 4 periods are not searched for")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                texts = part.column("text").cast(pa.large_binary())
                # Texts of like length together, so that short ones don't take part in the scales of long ones.
                order = np.argsort([len(t.as_buffer()) if t.is_valid else 0 for t in texts], kind="stable")
                answers: list = [None] * len(order)
                block, words, size = [], [], 0
                for at, row in enumerate(order.tolist()):
                    block.append(row)
                    # Without arguments, split() parts bytes at ASCII white space.
                    words.append((texts[row].as_py() or b"").split())
                    size += len(words[-1])
                    if size >= BLOCK_WORDS or at == len(order) - 1:
                        for done, answer in zip(block, _search(words, min_words, repeats)):
                            answers[done] = answer
                        block, words, size = [], [], 0
                runs = np.concatenate([found for found, _ in answers])
                offsets = pa.array(np.cumsum([0, *(len(found) for found, _ in answers)]), pa.int32())
                fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
                collapsed = pa.array([text for _, text in answers], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(offsets, fields), collapsed],
                                                 ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, runs {RUNS_TYPE}, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods for its length; the first of several, null of none."""
    more = lambda a, b: (a["length"] * b["period"] > b["length"] * a["period"])
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of every row of ``docs`` in brief: their number, the most repeated one, and hashes of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    top = F.col("top")
    return periodic_runs(docs).withColumn("top", most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"), top["period"].alias("period"),
        F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
