"""Exact token counts of a byte-level BPE vocabulary at every prefix of a text.

The last token of each prefix of a word follows from the last tokens of its
shorter prefixes: of the vocabulary entries that end there, exactly one can
stand after the encoding of what precedes it.  So one pass over a word gives the
token count of all its prefixes, and a text's table is put together from those
of its words.  How many tokens a cut text has, and how much of a text fits a
token budget, is then read from the table without encoding again.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies split a text before merging; L, N and S stand for letters, numbers and white space.
SPLIT_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Words whose tables a worker keeps; beyond that it starts afresh.
CACHED_WORDS = 500_000
LONGEST_CACHED_WORD = 64

DEFAULT_BUDGET = 1024


def _byte_alphabet() -> str:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 onwards.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def _character_class(category: str, last: int) -> str:
    """The characters up to code point ``last`` in a Unicode category, as ranges for a pattern of ``re``."""
    found = regex.finditer(rf"\p{{{category}}}+", "".join(map(chr, [*range(0xD800), *range(0xE000, last + 1)])))
    return "".join(f"\\U{ord(m[0][0]):08x}-\\U{ord(m[0][-1]):08x}" for m in found)


@functools.cache
def _splitter(last: int) -> Callable[[str], list[str]]:
    """The split for texts without code points above ``last``: the fewer ranges, the faster."""
    classes = {"L": _character_class("L", last), "N": _character_class("N", last), "S": _character_class("White_Space", last)}
    return re.compile(re.sub(r"\b[LNS]+(?=\])|(?<=\^)[LNS]+", lambda m: "".join(classes[c] for c in m[0]), SPLIT_PATTERN)).findall


class PrefixCounter(dict):
    """Token counts at all prefixes of texts; as a dict, the tables of words seen before."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {"".join(pair): pair for pair in reversed(pairs)}
        self.vocabulary = frozenset(spec["model"]["vocab"])
        self.longest = max(map(len, self.vocabulary))
        self.alphabet = _byte_alphabet()
        self.beyond_first_plane = re.compile("[\U00010000-\U0010ffff]").search
        space = _character_class("White_Space", 0xFFFF)
        self.gaps = re.compile(f"[{space}]{{2,}}(?=[^{space}])")
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.edge = functools.lru_cache(1 << 17)(self._edge)
        self.follows = functools.lru_cache(1 << 19)(self._follows)

    def split(self, text: str) -> list[str]:
        return _splitter(0x7F if text.isascii() else 0x10FFFF if self.beyond_first_plane(text) else 0xFFFF)(text)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that stand at one end of ``token`` while it is merged, each with the rank of the merge that takes it up."""
        found = [(token, len(self.ranks))]
        while (pair := self.parts.get(token)) is not None:
            token = pair[side]
            found.append((token, self.ranks[pair]))
        return found

    def _follows(self, before: str, token: str) -> bool:
        """Whether ``token`` stays apart from ``before`` when both are encoded together.

        It does unless two symbols that meet at the border are merged before
        either is taken up by its own side; of equal pairs, the left one merges first.
        """
        ranks = self.ranks
        for left, left_taken in self.edge(before, 1):
            for right, right_taken in self.edge(token, 0):
                rank = ranks.get((left, right))
                if rank is not None and rank < left_taken and rank <= right_taken:
                    return False
        return True

    def word_table(self, word: str) -> list[int]:
        """Token counts at each character end of one word of the split."""
        if word in CONTRACTIONS:
            # Cut short, a contraction is an apostrophe and letters, which are split.
            return [1, *[2] * (len(word) - 2), self._counts(word)[-1]]
        return self._counts(word)

    def _counts(self, word: str) -> list[int]:
        symbols = "".join(self.alphabet[b] for b in word.encode())
        last, count, start = [""], [0], 0

        def ends_with(start: int, end: int) -> bool:
            token = symbols[start:end]
            return token in self.vocabulary and (not start or self.follows(last[start], token))

        for end in range(1, len(symbols) + 1):
            # Only one start is right; most often the last token grows or a new one begins.
            if not ends_with(start, end):
                start = end - 1 if ends_with(end - 1, end) else next(
                    s for s in range(max(0, end - self.longest), end - 1) if ends_with(s, end))
            last.append(symbols[start:end])
            count.append(count[start] + 1)
        if len(symbols) == len(word):
            return count[1:]
        return [count[end] for end in itertools.accumulate(len(c.encode()) for c in word)]

    def __missing__(self, word: str) -> bytes:
        # Not single bytes: a character may take several tokens, so even a short word can have more than 255.
        table = array("I", self.word_table(word)).tobytes()
        if len(word) <= LONGEST_CACHED_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = table
        return table

    def _plain(self, text: str) -> np.ndarray:
        """The table of a text without special tokens."""
        words = self.split(text)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        within = np.frombuffer(b"".join(map(self.__getitem__, words)), np.uintc)
        totals = within[np.cumsum(lengths) - 1].astype(np.int64)
        table = within + np.repeat(np.cumsum(totals) - totals, lengths)
        # A text cut after white space ends with one run of it, which is split otherwise before a word.
        for gap in self.gaps.finditer(text):
            before = table[gap.start() - 1] if gap.start() else 0
            table[gap.end() - 1] = before + self.word_table(gap[0])[-1]
        return table

    def table(self, text: str) -> np.ndarray:
        """Entry i is the token count of the first i + 1 characters."""
        if not any(map(text.__contains__, self.special)):
            return self._plain(text) if text else np.zeros(0, np.int64)
        tables, total = [], 0
        parts = self.special_split.split(text)
        for plain, special in zip(parts[::2], [*parts[1::2], ""]):
            # Cut inside a special token, its first characters are ordinary text.
            whole = self._plain(plain + special) if plain + special else np.zeros(0, np.int64)
            if special:
                whole[-1] = 1 + (self._plain(plain)[-1] if plain else 0)
            tables.append(total + whole)
            total = int(tables[-1][-1]) if len(whole) else total
        return np.concatenate(tables)


@functools.lru_cache(2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int = DEFAULT_BUDGET, keep_table: bool = False) -> DataFrame:
    """Token counts of whole texts, one row per row of ``docs`` (columns doc_id and text).

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``fitting_chars``, the
    length of the longest prefix with at most ``budget`` tokens.  With
    ``keep_table``, ``prefix_tokens`` holds the count at every prefix, for
    :func:`tokens_up_to` and :func:`longest_prefix_within`.

    Strings of special tokens count as those tokens; none are added.  Null is
    taken as an empty text: 0 bytes, 0 tokens.  Repeated rows stay, other columns
    are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer.value)
        for batch in batches:
            # Slices keep the tables of a few texts in memory at a time.
            for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                n_bytes, n_tokens, fitting, tables = [], [], [], []
                for text in part.column("text").to_pylist():
                    table = counter.table(text or "")
                    within = np.flatnonzero(table <= budget)
                    n_bytes.append(len((text or "").encode()))
                    n_tokens.append(int(table[-1]) if len(table) else 0)
                    fitting.append(int(within[-1]) + 1 if len(within) else 0)
                    if keep_table:
                        tables.append(table)
                columns = [part.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(fitting, pa.int64())]
                names = ["doc_id", "n_bytes", "n_tokens", "fitting_chars"]
                if keep_table:
                    columns.append(pa.array(tables, pa.list_(pa.int32())))
                    names.append("prefix_tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, n_bytes long, n_tokens long, fitting_chars long" + ", prefix_tokens array<int>" * keep_table
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def tokens_up_to(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Tokens of a text cut after ``n_chars`` characters, from its table."""
    n = F.least(F.lit(n_chars) if isinstance(n_chars, int) else n_chars, F.size(prefix_tokens))
    return F.when(n > 0, F.get(prefix_tokens, n - 1)).otherwise(0)


def longest_prefix_within(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens, from a text's table."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(fits), F.lit(0))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
