"""Referential checks between claims and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_count(child: DataFrame, parent: DataFrame, key: str = "CONTRACT_ID") -> DataFrame:
    """Pairs of child and parent rows with equal ``key``, and child rows with no partner.

    Both sides are first reduced to one row per key with its multiplicity
    (partial aggregation collapses a hot key before anything is shuffled),
    so the join never materialises the pairs and no key can skew it;
    repeated rows still multiply in the count.  NULL keys never match.
    One row: ``matches``, ``unmatched_claims``.
    """
    children = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    partners = parent.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_partners"))
    joined = children.join(partners, key, "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("_rows") * F.col("_partners")), F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce(F.sum(F.when(F.col("_partners").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("unmatched_claims"),
    )
