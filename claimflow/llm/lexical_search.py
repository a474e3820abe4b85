"""Ranked search: the best documents for each item by how often they hold the item's words.

Every item is searched for in every document, exactly, without comparing them all.
Both sides form hierarchies whose nodes hold, for each term, the most that any member
could add to a score.  Where that bound for a pair of nodes is below the weakest
score that the node's items would still accept, no member needs to be looked at.
Spark spreads the documents over the tasks; the items, which are few, go to all of
them in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.hashed_text import byte_class, word_blocks
from claimflow.session import stage

# Letters and digits, and everything outside ASCII.
_TERM_BYTES = byte_class(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))

# Different terms of the items searched for together, unless one item has more.
BLOCK_TERMS = 1 << 14
# Members of the lowest nodes of the two hierarchies, and nodes in the nodes above.
ITEM_LEAF, DOCUMENT_LEAF, FAN_OUT = 8, 32, 8
# Numbers that one level of the documents' hierarchy may hold; it sets how many documents are searched together.
NODE_CELLS = 1 << 22
# Documents that are searched first, so that tasks know from the start which scores are too low.
SEED_DOCUMENTS = 1 << 20
SEED_SHARE = 1 / 16


class Node(NamedTuple):
    """Members ``first`` to ``last`` (exclusive) of a hierarchy and the nodes below, none in the lowest ones."""
    first: int
    last: int
    below: list


class ItemBlock(NamedTuple):
    """Items by number, with their terms as positions in ``vocabulary``, the sorted hashes of all terms."""
    numbers: np.ndarray
    terms: list[np.ndarray]
    vocabulary: np.ndarray


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, hashes = map(np.concatenate, zip(*word_blocks(batch.column("text"), _TERM_BYTES), (np.zeros(0, np.int64), np.zeros(0, np.uint64))))
        terms = [np.unique(part).view(np.int64) for part in np.split(hashes, np.searchsorted(rows, np.arange(1, batch.num_rows)))]
        yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """``items`` (item and text) in blocks of :data:`BLOCK_TERMS` different terms; those without terms are left out."""
    def block() -> ItemBlock:
        vocabulary = np.unique(np.concatenate(terms))
        return ItemBlock(np.array(numbers), [np.searchsorted(vocabulary, t) for t in terms], vocabulary)

    numbers, terms, known = [], [], set()
    for row in items.mapInArrow(_distinct_terms, "item long, terms array<long>").where(F.size("terms") > 0).toLocalIterator():
        own = np.array(row.terms, np.int64).view(np.uint64)
        if numbers and len(known.union(own.tolist())) > BLOCK_TERMS:
            yield block()
            numbers, terms, known = [], [], set()
        numbers.append(row.item)
        terms.append(own)
        known.update(own.tolist())
    if numbers:
        yield block()


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``length`` in terms, and ``terms`` of the vocabulary with their ``counts``, of documents with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, cells, counts = np.zeros(batch.num_rows, np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for rows, hashes in word_blocks(batch.column("text"), _TERM_BYTES):
                lengths += np.bincount(rows, minlength=batch.num_rows)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                cell, n = np.unique(rows[hit] * len(known) + place[hit], return_counts=True)
                cells.append(cell)
                counts.append(n)
            # A long text was counted in parts.
            cells, part = np.unique(np.concatenate(cells), return_inverse=True)
            totals = np.zeros(len(cells), np.int64)
            np.add.at(totals, part, np.concatenate(counts))
            offsets = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(lengths), pa.ListArray.from_arrays(offsets, pa.array(cells % len(known), pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(totals))], ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>").where("length > 0")


def _hierarchy(n: int, leaf: int) -> tuple[list[Node], list[list[Node]]]:
    """Nodes over members 0 to n: the top ones, and all by level from below."""
    levels = [[Node(i, min(i + leaf, n), []) for i in range(0, n, leaf)]]
    while len(levels[-1]) > FAN_OUT:
        parts = [levels[-1][i:i + FAN_OUT] for i in range(0, len(levels[-1]), FAN_OUT)]
        levels.append([Node(part[0].first, part[-1].last, part) for part in parts])
    return levels[-1], levels


class Search:
    """The best ``k`` documents for each item of a block, over all documents added so far."""

    def __init__(self, block: ItemBlock, weights: np.ndarray, documents: int, total_length: int, k: int, floor: np.ndarray):
        # Items with the same rare terms become neighbours, so that their nodes hold few terms.
        rarest = [t[np.argmax(weights[t])] for t in block.terms]
        self.order = np.argsort(rarest, kind="stable")
        self.terms = [block.terms[i] for i in self.order]
        self.weights, self.documents, self.total_length, self.k = weights, documents, total_length, k
        self.top, levels = _hierarchy(len(self.terms), ITEM_LEAF)
        # A node's maxima over items are 1 for every term that any of them has.
        self.node_terms = {node: np.unique(np.concatenate(self.terms[node.first:node.last])) for level in levels for node in map(self._key, level)}
        self.members = {self._key(node): np.array([np.isin(self.node_terms[self._key(node)], t) for t in self.terms[node.first:node.last]], np.float64)
                        for node in levels[0]}
        self.weakest = np.maximum(floor[self.order], 1).astype(np.float64)
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in self.terms]

    @staticmethod
    def _key(node: Node) -> Node:
        return Node(node.first, node.last, None)

    def add(self, ids: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Documents with their terms from ``offsets[i]`` to ``offsets[i + 1]``."""
        size = max(DOCUMENT_LEAF, NODE_CELLS // len(self.weights) * DOCUMENT_LEAF)
        rows = np.repeat(np.arange(len(ids)), np.diff(offsets))
        length_factor = 50 + 50 * lengths * self.documents // self.total_length
        # Whole numbers below 2**53, which doubles hold exactly.
        gains = (self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length_factor[rows]))).astype(np.float64)
        # Documents with the same strongest term become neighbours.
        strongest = np.zeros(len(ids), np.int64)
        rising = np.argsort(gains, kind="stable")
        strongest[rows[rising]] = terms[rising] + 1
        order = np.argsort(strongest, kind="stable")
        for first in range(0, len(order), size):
            self._add_tree(order[first:first + size], ids, offsets, terms, gains)

    def _add_tree(self, chosen: np.ndarray, ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, gains: np.ndarray) -> None:
        top, levels = _hierarchy(len(chosen), DOCUMENT_LEAF)
        leaves, maxima = {}, {}
        for node in levels[0]:
            dense = np.zeros((node.last - node.first, len(self.weights)))
            for row, doc in enumerate(chosen[node.first:node.last]):
                span = slice(offsets[doc], offsets[doc + 1])
                dense[row, terms[span]] = gains[span]
            maxima[node.first, node.last] = dense.max(axis=0)
            held = np.flatnonzero(maxima[node.first, node.last])
            # Only the terms that occur, and a column of zeros for all others.
            column = np.full(len(self.weights), len(held), np.int32)
            column[held] = np.arange(len(held))
            leaves[node.first] = column, np.concatenate([dense[:, held], np.zeros((len(dense), 1))], axis=1), ids[chosen[node.first:node.last]]
        for level in levels[1:]:
            for node in level:
                maxima[node.first, node.last] = np.max([maxima[below.first, below.last] for below in node.below], axis=0)

        def visit(items: Node, docs: Node) -> None:
            if bound(items, docs) < self.weakest[items.first:items.last].min():
                return
            if not items.below and not docs.below:
                self._compare(items, *leaves[docs.first])
                return
            larger_items = items.below and (not docs.below or items.last - items.first > docs.last - docs.first)
            pairs = [(below, docs) for below in items.below] if larger_items else [(items, below) for below in docs.below]
            # The most promising first, which raises the scores that others must reach.
            for pair in sorted(pairs, key=lambda p: -bound(*p)):
                visit(*pair)

        def bound(items: Node, docs: Node) -> float:
            return maxima[docs.first, docs.last][self.node_terms[self._key(items)]].sum()

        for docs in top:
            for items in self.top:
                visit(items, docs)

    def _compare(self, items: Node, column: np.ndarray, gains: np.ndarray, ids: np.ndarray) -> None:
        key = self._key(items)
        scores = self.members[key] @ gains[:, column[self.node_terms[key]]].T
        enough = scores >= self.weakest[items.first:items.last, None]
        for i in np.flatnonzero(enough.any(axis=1)):
            item, new = items.first + i, enough[i]
            score, doc = np.concatenate([self.best[item][0], scores[i, new]]), np.concatenate([self.best[item][1], ids[new]])
            kept = np.lexsort((doc, -score))[:self.k]
            self.best[item] = score[kept], doc[kept]
            if len(kept) == self.k:
                self.weakest[item] = max(self.weakest[item], score[kept[-1]])

    def results(self, block: ItemBlock) -> pa.RecordBatch:
        items = np.repeat(block.numbers[self.order], [len(score) for score, _ in self.best])
        scores, docs = (np.concatenate([best[i] for best in self.best]).astype(np.int64) for i in range(2))
        return pa.RecordBatch.from_arrays([pa.array(items), pa.array(docs), pa.array(scores)], ["item", "doc_id", "score"])


def _best(counted: DataFrame, block: ItemBlock, weights: np.ndarray, documents: int, total_length: int, k: int, floor: np.ndarray) -> DataFrame:
    shared = counted.sparkSession.sparkContext.broadcast((block, weights, floor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights, floor = shared.value
        found = Search(block, weights, documents, total_length, k, floor)
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            offsets = terms.offsets.to_numpy() - terms.offsets[0].as_py()
            found.add(batch.column("doc_id").to_numpy(), batch.column("length").to_numpy(), offsets,
                      terms.flatten().to_numpy(), counts.flatten().to_numpy())
        yield found.results(block)

    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return counted.mapInArrow(search, "item long, doc_id long, score long").withColumn("rank", rank).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id and text) for each row of ``items`` (item_id and text).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, equal scores by
    ascending doc_id.  Terms are runs of letters, digits and characters outside ASCII,
    with A-Z in lower case.  A document scores for each different term of the item that it holds: the more,
    the rarer the term is among all documents, the more often it has it and the
    shorter it is.  Only scores above 0 count, so items without terms have no
    result, and null or empty texts are in none.  Rows without doc_id are left out
    everywhere.  Repeated rows are ranked one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    numbered = stage(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "search-items")
    found = None
    for block in item_blocks(numbered.select("item", "text")):
        counted = stage(term_counts(docs, block.vocabulary), "term-counts")
        documents, total_length = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
        # One row for each term of the block.
        holders = np.zeros(len(block.vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        floor = np.zeros(len(block.numbers), np.int64)
        if documents:
            # The k-th best of some documents is no better than that of all, so it is safe to start from.
            seeds = int(min(SEED_SHARE, SEED_DOCUMENTS / documents) * (1 << 30))
            place = {number: i for i, number in enumerate(block.numbers.tolist())}
            some = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < seeds)
            for row in _best(some, block, weights, documents, total_length, k, floor).where(F.col("rank") == k).collect():
                floor[place[row.item]] = row.score
        part = stage(_best(counted, block, weights, documents, total_length, k, floor), "search-results")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return found.join(numbered.select("item", "item_id"), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
