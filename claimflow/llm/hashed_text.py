"""Vectorised tokenising and hashing of whole Arrow text columns with NumPy.

A batch of texts is treated as one byte array.  Words are found from a table of
word bytes, and every word gets a 64-bit hash from two prefix sums, so there is
no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Bytes hashed at once, which bounds the memory taken for every byte.
BLOCK_BYTES = 256 << 10

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


BYTE_VALUES = _byte_values()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0..n and their inverses modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for slot, factor in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[slot] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (one more at the end); null texts have none."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def byte_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts as (first row, bytes, offsets into the bytes); a longer text is a block of its own."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def byte_class(members: bytes, inside: bool = True) -> np.ndarray:
    """A table of 256 flags: which bytes are in ``members`` (or, with ``inside`` false, which are not)."""
    table = np.full(256, not inside)
    table[list(members)] = inside
    return table


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the index of each text's first word (one more at the end).

    A word is a longest run of ``word_bytes`` within one text.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def word_blocks(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words of a column in order, A-Z in lower case, with the row of each.

    They come in blocks, between which only words are kept whole: a long text is in several of them.
    """
    data, offsets = text_bytes(column)
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = min(start + BLOCK_BYTES, end)
        gaps = np.flatnonzero(~word_bytes[data[start:stop]])
        if stop < end and len(gaps):
            stop = start + int(gaps[-1]) + 1
        while stop < end and word_bytes[data[stop - 1]]:
            # One word fills the block: go on to its end.
            gaps = np.flatnonzero(~word_bytes[data[stop:stop + BLOCK_BYTES]])
            stop = stop + int(gaps[0]) + 1 if len(gaps) else min(stop + BLOCK_BYTES, end)
        first, last = np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop, "left")
        inside = np.clip(offsets[first:last + 1], start, stop) - start
        hashes, starts = word_hashes(ascii_lower(data[start:stop]), inside, word_bytes)
        yield np.repeat(np.arange(first, last), np.diff(starts)), hashes
        start = stop


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]
