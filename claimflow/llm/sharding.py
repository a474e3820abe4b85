"""Cuts a corpus into shards of nearly equal size that keep equal texts together.

Texts are ordered by hash and gathered into a fixed number of atoms.  The smallest
capacity that suffices for the given number of shards is found by binary search,
filling shards greedily, and the order is cut there.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import stage

# Ranges of the text hash that are placed as one; equal texts always share one.
ATOMS = 1 << 16


def cut_points(sizes: Sequence[int], n_shards: int) -> list[int]:
    """First atom of the second and every later shard, with the largest shard as small as possible.

    The atoms keep their order.  Shards at the end may be empty.
    """
    ends = [0, *itertools.accumulate(sizes)]

    def fill(capacity: int) -> list[int]:
        cuts = [0]
        while len(cuts) < n_shards:
            cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
        return cuts

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        last = fill(middle)[-1]
        if ends[-1] - ends[last] <= middle:
            high = middle
        else:
            low = middle + 1
    return fill(low)[1:]


def text_size(text: Column) -> Column:
    """Bytes of UTF-8, none for null, and one for the end of the text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_atom(text: Column) -> Column:
    """The number of the atom that a text belongs to; null and empty texts share one."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(ATOMS)).cast("int")


def _shard_of(atom: Column, cuts: Sequence[int]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<int>"), lambda first: first <= atom))


def _atom_totals(sized: DataFrame) -> DataFrame:
    return sized.groupBy("atom").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))


def _cuts(totals: Sequence, n_shards: int) -> list[int]:
    sizes = [0] * ATOMS
    for row in totals:
        sizes[row["atom"]] = row["size"]
    return cut_points(sizes, n_shards)


def with_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """``docs`` with the column ``shard``, 0 to ``n_shards`` - 1; a column of that name is replaced.

    Only the sizes of the atoms pass through the driver, and the documents are not
    shuffled.
    """
    totals = _atom_totals(docs.select(text_atom(F.col("text")).alias("atom"), text_size(F.col("text")).alias("size"))).collect()
    return docs.withColumn("shard", _shard_of(text_atom(F.col("text")), _cuts(totals, n_shards)))


def assign_slots(docs: DataFrame, n_shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs`` (doc_id and text).

    Slots count the rows of a shard from 0 without gaps.  An
    atom with many rows, such as the copies of one text, is numbered in parts.
    """
    sized = stage(docs.select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        text_atom(F.col("text")).alias("atom")), "text-sizes")
    totals = _atom_totals(sized).collect()
    cuts = _cuts(totals, n_shards)
    # As many parts in all as atoms, at most twice: small enough to be sent to every task.
    part_rows = max(1, sum(row["n"] for row in totals) // ATOMS)
    spark = docs.sparkSession
    parts = spark.createDataFrame([(row["atom"], -(-row["n"] // part_rows)) for row in totals], "atom int, parts long")
    dealt = (sized.join(F.broadcast(parts), "atom")
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).drop("parts"))
    offsets, first, shard = [], 0, 0
    for row in sorted(dealt.groupBy("atom", "part").agg(F.count(F.lit(1)).alias("n")).collect()):
        if bisect_right(cuts, row["atom"]) != shard:
            first, shard = 0, bisect_right(cuts, row["atom"])
        offsets.append((row["atom"], row["part"], shard, first))
        first += row["n"]
    placed = dealt.join(F.broadcast(spark.createDataFrame(offsets, "atom int, part int, shard int, first long")), ["atom", "part"])
    within = F.row_number().over(Window.partitionBy("atom", "part").orderBy("text_crc32", "size", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + within - 1).alias("slot"))
