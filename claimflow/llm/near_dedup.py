"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

One pass of hashing puts a document's 5-word shingles into bins and keeps the
smallest hash of each; empty bins borrow from others by a rule that all documents
share.  Documents that agree in a band of bins meet in a bucket.  There, all are
compared with one centre, not with each other; of those that are still apart
afterwards, only pairs are compared that share enough of what sets them apart
from the centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components, small_if_few
from claimflow.llm.hashed_text import WHITE_SPACE, ascii_lower, byte_blocks, byte_class, mix, word_hashes
from claimflow.session import stage, stage_result

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# At a similarity of 0.75, two documents share no band with a chance of 5 in a million.
BANDS = 32
BAND_BINS = 4
BINS = BANDS * BAND_BINS

# What tells one shingle set from another.
_SET = ["set_1", "set_2", "n_shingles"]

_WORD_BYTES = byte_class(WHITE_SPACE, inside=False)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) * np.uint64((1 << 64) // BINS)
# Where an empty bin looks for a value, one attempt after the other.
_BORROW_FROM = np.random.default_rng(3).integers(0, BINS, (4096, BINS))
_FACTORS = np.random.default_rng(4).integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """For blocks of texts in order, the sorted 64-bit hashes of each text's distinct shingles.

    Words are runs without white space, with A-Z in lower case.  A text of fewer
    than five words is one shingle, one without words has none.
    """
    for _, data, offsets in byte_blocks(texts):
        words, first = word_hashes(ascii_lower(data), offsets, _WORD_BYTES)
        shingles = np.zeros(len(words), np.uint64)
        for i, factor in enumerate(_FACTORS):
            shingles[:len(words) - i] += words[i:] * factor
        shingles = mix(shingles)
        block = []
        for start, end in zip(first[:-1], first[1:]):
            if end - start >= SHINGLE_WORDS:
                block.append(np.unique(shingles[start:end - SHINGLE_WORDS + 1]))
            else:
                whole = (words[start:end] * _FACTORS[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
                block.append(mix(np.array([whole] if end > start else [], np.uint64)))
        yield block


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The bucket of each band for each of the non-empty ``sets``, as rows of signed longs."""
    smallest, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    for i, hashes in enumerate(sets):
        at = np.searchsorted(hashes, _BIN_STARTS)
        filled[i] = at < np.append(at[1:], len(hashes))
        smallest[i, filled[i]] = hashes[at[filled[i]]]
    rows, bins = np.nonzero(~filled)
    for attempt in _BORROW_FROM:
        if not len(rows):
            break
        lender = attempt[bins]
        found = filled[rows, lender]
        smallest[rows[found], bins[found]] = smallest[rows[found], lender[found]]
        rows, bins = rows[~found], bins[~found]
    smallest[rows, bins] = smallest[rows, filled[rows].argmax(axis=1)]
    banded = mix(smallest + np.arange(BINS, dtype=np.uint64)).reshape(len(sets), BANDS, BAND_BINS)
    return mix((banded * _FACTORS[:BAND_BINS]).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for sets in shingle_sets(batch.column("text")):
            n = np.array(list(map(len, sets)), np.int64)
            bands = np.zeros((len(sets), BANDS), np.int64)
            some = np.flatnonzero(n)
            if len(some):
                bands[some] = band_hashes([sets[i] for i in some])
            digests = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (mix, lambda s: mix(s * _FACTORS[0]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), pa.array(n), *map(pa.array, digests),
                 pa.FixedSizeListArray.from_arrays(bands.ravel(), BANDS).cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_1", "set_2", "bands"])
            first += len(sets)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for sets in shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])
            first += len(sets)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b, ...) with their shingles as ``set_a`` and ``set_b``."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a")


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (_with_sets(pairs, sets).where(100 * shared >= min_percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _possible_pairs(apart: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """All pairs (a, b) that can be similar among nodes with one centre and different components.

    ``apart`` holds the centre as ``a``, the node as ``b``, the node's ``component``
    and whether it is ``loose``, that is, not in the centre's component.  A node's
    changes are the shingles that either it or its centre has.  Two sets differ by
    the changes that only one of them has, so a loose node can be similar only to
    one that shares enough of its changes.  Pairs meet in the rarest change that they
    share, and only if as many as needed can follow it in both.
    """
    changes = F.concat(F.array_except("set_b", "set_a"), F.array_except("set_a", "set_b"))
    changed = stage(_with_sets(apart, sets).select(F.col("a").alias("centre"), F.col("b").alias("node"), "component", "loose", F.size("set_b").alias("n"), changes.alias("changes")), "changed-texts")
    single = changed.select("centre", "node", "component", F.explode("changes").alias("change"))
    # Nodes of one component need no more links, so only changes that several components share can lead to new ones.
    shared = (single.groupBy("centre", "change").agg(F.count(F.lit(1)).alias("users"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").drop("low", "high"))
    # How many changes a node can share with one whose rarest change in common is this.
    left = F.row_number().over(Window.partitionBy("centre", "node").orderBy(F.desc("users"), "change"))
    ranked = (single.drop("component").join(stage(shared, "shared-changes"), ["centre", "change"]).withColumn("left", left)
              .join(changed.withColumn("d", F.size("changes")).drop("changes"), ["centre", "node"]))
    # What any node must share with a loose one to be similar to it.
    enough = (100 + min_percent) * F.col("left") > min_percent * F.col("d")
    ranked = stage(ranked.withColumn("enough", enough).where("loose OR enough"), "ranked-changes")
    x, y = ranked.where("loose").alias("x"), ranked.where("enough").alias("y")
    least_difference = F.col("x.d") + F.col("y.d") - 2 * F.least("x.left", "y.left")
    return (x.join(y, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.change") == F.col("y.change")) & (F.col("x.component") != F.col("y.component"))
                   & ((100 + min_percent) * least_difference <= (100 - min_percent) * (F.col("x.n") + F.col("y.n"))))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _link(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """``node`` and ``component`` of all linked nodes among the ``members`` (bucket, node) of shared buckets.

    The centre of a bucket is the node that shares most buckets with others, usually
    the text that the others were copied from.  All members are compared with it.
    Those that are still apart are compared with each other as far as what they
    differ in from the centre leaves open that they are similar.
    """
    crowd = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    rank = stage(members.join(crowd, "bucket").groupBy("node").agg(F.sum("size").alias("rank")), "node-ranks")
    centres = members.join(rank, "node").groupBy("bucket").agg(F.max(F.struct("rank", "node"))["node"].alias("a"))
    stars = stage(members.join(stage(centres, "bucket-centres"), "bucket").where("a <> node").select("bucket", "a", F.col("node").alias("b")), "bucket-stars")
    links = stage(_confirmed(stars.select("a", "b").distinct(), sets, min_percent), "near-links")
    components = stage(connected_components(links), "near-components")

    component_of = lambda node: components.select(F.col("node").alias(node), F.col("component").alias(f"component_{node}"))
    placed = (stars.join(component_of("b"), "b", "left").join(component_of("a"), "a", "left")
              .select("bucket", "a", "b", F.coalesce("component_b", "b").alias("component"), F.coalesce("component_a", "a").alias("centre_component"))
              .withColumn("loose", F.col("component") != F.col("centre_component")))
    # A bucket is settled if it has no loose nodes, or no node besides the centre and one other.
    unsettled = placed.groupBy("bucket").agg(F.max("loose").alias("loose"), F.min("b").alias("low"), F.max("b").alias("high")).where("loose AND low < high").select("bucket")
    apart = stage(placed.join(stage(unsettled, "unsettled-buckets"), "bucket").select("a", "b", "component", "loose").distinct(), "apart")
    more = _confirmed(stage(_possible_pairs(apart, sets, min_percent), "possible-pairs"), sets, min_percent)
    return connected_components(links.union(more))


def _components_of_sets(docs: DataFrame, sketches: DataFrame, min_percent: int) -> DataFrame:
    """``component_id`` of every shingle set (see ``_SET``) in ``sketches``."""
    # Documents with equal sets are one node from here on.
    nodes = stage(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*_SET)
                  .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")), "distinct-sketches")
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stage(banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket"), "shared-buckets")
    members = stage(banded.join(shared, "bucket").select("bucket", "node").distinct(), "bucket-members")
    compared = docs.join(small_if_few(stage(members.select(F.col("node").alias("doc_id")).distinct(), "compared-ids")), "doc_id", "left_semi")
    sets = stage(compared.mapInArrow(_full_sets, "node long, shingles array<long>").distinct().withColumn("n", F.size("shingles")), "full-sets")
    return nodes.join(_link(members, sets, min_percent), "node", "left").select(*_SET, F.coalesce("component", "node").alias("component_id"))


def near_duplicates(docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs`` (doc_id, a whole number, and text).

    Documents are linked if their shingle sets share at least ``min_percent`` of
    their union.  ``component_id`` is the smallest id that links lead to, and only
    the document of that id is kept.  Null texts and texts without words are linked
    with nothing.  Rows with one id are one document; rows without id are kept,
    have no ``component_id`` of their own and link no others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"), "sketches")
    placed = stage_result(docs.sparkSession, lambda: _components_of_sets(docs, sketches, min_percent), "set-components")
    return (sketches.drop("bands").join(placed, _SET, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near copies, and one row of each document."""
    found = stage_result(docs.sparkSession, lambda: near_duplicates(docs, min_percent), "near-duplicates")
    dropped = small_if_few(stage(found.where(~F.col("kept")).select("doc_id").distinct(), "dropped-ids"))
    repeated = stage(found.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    rest = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)
