"""Mixes sources to target weights by balanced sampling with the cube method.

Every document of a source has the same chance to be taken once more.  The
sampling moves these chances along directions that leave the expected totals of
words and documents unchanged until they are 0 or 1.  Large sources are balanced
in blocks; the two or so documents that each block leaves open are balanced again
among themselves.  Only the last of them are settled by lot, and other documents of
that last block then make up for the words that the lot added or took away.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.text_sql import white_space_word_count
from claimflow.session import stage, stage_result

# Documents balanced together.
BLOCK_ROWS = 4096

_CLOSE = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows with ``source`` and ``size``.

    Sources in code point order, null last, get the ``weights`` in turn.  Together
    they receive ``share`` times the size of all rows, by weight, but none more than
    ``max_repeats`` times its own size; what that leaves over goes to the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    # One row per source: ordering them all in one task is cheap.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    up_to_here = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    # What a unit of weight gets if all sources before this one are at their limits; the largest such value is right.
    level = ((F.sum("source_size").over(everything) * float(share) - (F.sum("limit").over(up_to_here) - F.col("limit")))
             / (F.sum("weight").over(everything) - (F.sum("weight").over(up_to_here) - F.col("weight"))))
    return (limited.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


class _Unit:
    """A row whose chance is still open: ``chances[row]``."""

    __slots__ = ("chances", "row", "size", "expected")

    def __init__(self, chances: list[float], row: int, size: int):
        self.chances, self.row, self.size = chances, row, size
        self.expected = chances[row] * size

    @property
    def chance(self) -> float:
        return self.chances[self.row]


def _move(units: list[_Unit], draw: random.Random) -> list[_Unit]:
    """Moves the chances of up to three units until one is 0 or 1; returns the units still open.

    Three units keep their expected number and total size, two only their number.
    """
    sizes = [u.size for u in units]
    if len(units) == 3:
        direction = [sizes[1] - sizes[2], sizes[2] - sizes[0], sizes[0] - sizes[1]]
        if not any(direction):
            direction = [1, -1, 0]
    else:
        direction = [1, -1][:len(units)]
    moved = [(u, d) for u, d in zip(units, direction) if d]
    up = min((1 - u.chance if d > 0 else u.chance) / abs(d) for u, d in moved)
    down = min((u.chance if d > 0 else 1 - u.chance) / abs(d) for u, d in moved)
    step = up if draw.random() * (up + down) < down else -down
    for unit, d in moved:
        chance = unit.chance + step * d
        unit.chances[unit.row] = float(round(chance)) if min(chance, 1 - chance) < _CLOSE else chance
    return [u for u in units if 0 < u.chance < 1]


def _land(units: list[_Unit], pending: list[_Unit], draw: random.Random) -> None:
    """Settles the ``pending`` units of a block by lot, then reverses decisions until the total size of all ``units`` is close to what was expected.

    Larger units come first.  None is reversed that would miss by more than half as much on the other side.
    """
    while pending:
        pending = _move(pending, draw)
    miss = sum(u.chance * u.size - u.expected for u in units)
    for unit in sorted(units, key=lambda u: u.size, reverse=True):
        change = -unit.size if unit.chance else unit.size
        if change * miss < 0 and unit.size <= 1.5 * abs(miss):
            unit.chances[unit.row] = 1 - unit.chance
            miss += change


def _balance_blocks(last_round: bool):
    """A task's function: settles the chances of consecutive rows of each block, holding back only batches with open rows.

    Blocks of an earlier round leave open what they can't balance exactly.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In the last round, all units of a block can still change until it ends.
        block, units, pending, draw, held = None, [], [], random.Random(), []
        for batch in batches:
            chances = batch.column("chance").to_pylist()
            held.append((batch, chances))
            keys = zip(batch.column("source").to_pylist(), batch.column("block").to_pylist())
            for row, (key, size) in enumerate(zip(keys, batch.column("size").to_pylist())):
                if key != block:
                    if last_round:
                        _land(units, pending, draw)
                    block, units, pending = key, [], []
                    draw.seed(repr(key))
                pending.append(_Unit(chances, row, size))
                if last_round:
                    units.append(pending[-1])
                if len(pending) == 3:
                    pending = _move(pending, draw)
            while held and not any(u.chances is held[0][1] for u in (units if last_round else pending)):
                yield _with_chances(*held.pop(0))
        if last_round:
            _land(units, pending, draw)
        for part in held:
            yield _with_chances(*part)
    return settle


def _with_chances(batch: pa.RecordBatch, chances: list[float]) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))


def balanced_sample(units: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``units`` (source, size, order, chance and others) with every ``chance`` turned into 0 or 1.

    Per source, the chosen units' total size comes close to what the chances promise,
    and so does their number unless one unit outweighs many.  ``order``, a hash of the unit, decides its block,
    so the result does not depend on how the rows are laid out.
    """
    columns = units.columns
    done = []
    while True:
        counts = units.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        blocks = stage(counts.select(F.col("source").alias("of"), F.ceil(F.col("n") / block_rows).alias("blocks")), "mix-blocks")
        last_round = (blocks.agg(F.max("blocks")).first()[0] or 1) == 1
        dealt = (units.join(blocks, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", F.pmod("order", "blocks")).drop("of", "blocks")
                 .repartition("source", "block").sortWithinPartitions("source", "block", "order", "size"))
        settled = stage(dealt.mapInArrow(_balance_blocks(last_round), dealt.schema).select(*columns), "mix-settled")
        if last_round:
            return _union([*done, settled])
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(settled.where(~is_open))
        units = settled.where(is_open)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def take_counts(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """How often the mix takes each row of ``sized`` (doc_id, source, size, order).

    Adds ``source_size``, ``target`` and ``copies``, 0 to ``max_repeats``.  An empty
    table gives an empty result; rows of size 0 are taken at their source's rate too.
    """
    sized = stage(sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "order"), "mix-sizes")
    targets = stage(source_targets(sized, weights, share, max_repeats).withColumnRenamed("source", "of"), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_repeats)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    rated = (sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("full", F.floor(rate + _CLOSE).cast("int")).withColumn("chance", F.greatest(F.lit(0.0), rate - F.col("full"))))
    by_lot = F.col("chance") > _CLOSE
    sampled = balanced_sample(rated.where(by_lot)).union(rated.where(~by_lot).withColumn("chance", F.lit(0.0)))
    return sampled.select("doc_id", "source", "size", "order", "source_size", "target", (F.col("full") + F.col("chance").cast("int")).alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words) and ``order`` of every row of ``docs``."""
    return docs.select("doc_id", "source", white_space_word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("order"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text and others), each as often as the mix takes it.

    Identical rows are taken alike.
    """
    units = document_sizes(docs).groupBy("doc_id", "source", "order").agg(F.sum("size").alias("size"))
    taken = stage_result(docs.sparkSession, lambda: take_counts(units, weights, share, max_repeats).where("copies > 0")
                         .select(F.xxhash64("source", "order").alias("row_key"), "copies"), "mix-copies")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("source", F.xxhash64("doc_id", "text")).alias("row_key"))
    return keyed.join(taken, "row_key").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("doc.*")
