"""De-duplication and conflict detection of incoming transactions against the store.

Transactions are compared by key (CONTRACT_SOURCE_SYSTEM,
CONTRACT_SOURCE_SYSTEM_ID, NSE_ID) and payload (every other column except
the processing time), NULL equal to NULL.

The work is done on distinct (key, payload) variants with a line count:
exact copies collapse in a map-side partial aggregation before the shuffle,
so one heavily repeated line costs one row downstream.  Key-level facts
(how many variants a key has in a batch, which batch first delivers it
unambiguously) are aggregates joined back to the variants, so that a key with
many variants can be split over tasks.  Only the stored rows whose keys occur
in the input are joined.

Outcomes per variant:

* ``NEW`` - key not stored and all its rows in the batch agree: one row is added;
* ``DUPLICATE`` - equal to the stored row (or to the row added earlier in the same load);
* ``STORED_DIFFERS`` - the key is stored with other values; the stored row wins;
* ``BATCH_RIVALS`` - key not stored, and its rows in the batch disagree; all are set aside.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow import schemas

KEY = schemas.TRANSACTION_KEY
VALUE_COLUMNS = [c for c in schemas.PAYLOAD_COLUMNS if c not in KEY]


def payload() -> Column:
    return F.struct(*[F.col(c) for c in schemas.PAYLOAD_COLUMNS])


def drop_null_keys(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("CONTRACT_SOURCE_SYSTEM_ID").isNotNull() & F.col("NSE_ID").isNotNull())


def _unchanged(df: DataFrame) -> DataFrame:
    return df


def classify_transactions(incoming: DataFrame, stored: DataFrame | None = None, batch_col: str | None = None,
                          stage: Callable[[DataFrame], DataFrame] = _unchanged, rivals: DataFrame | None = None) -> DataFrame:
    """Distinct incoming variants with ``lines``, ``outcome``, and the stored row they meet.

    With ``batch_col`` the input spans several batches that are loaded in
    ascending order, each seeing what the earlier ones added: per key, the
    first batch whose rows agree adds it, earlier batches are rivals, later
    ones are compared with the added row.

    Output columns: the ten transaction columns, the batch column if given,
    ``lines``, ``outcome``, ``_stored`` (payload struct of the row met, or
    NULL) and ``stored_batch_id``.

    ``stage``, when given, materialises what is used several times or joined
    as an aggregate: the incoming lineage, digest included, is then computed
    once, and joins on a hot key can be split.

    ``rivals`` lists keys (with their batch, given ``batch_col``) whose rows are known to
    disagree, whatever ``incoming`` holds of them.
    """
    batch = [batch_col] if batch_col else []
    variants = stage(incoming.groupBy(*KEY, *VALUE_COLUMNS, "SYSTEM_TIMESTAMP", *batch).agg(F.count(F.lit(1)).alias("lines")))
    if batch_col:
        # Per key and batch: is there one variant only?
        agreed = (variants.groupBy(*KEY, *batch).agg(F.count(F.lit(1)).alias("_variants"), F.min(payload()).alias("_added"))
                  .where("_variants = 1"))
        if rivals is not None:
            agreed = agreed.join(rivals.select(*KEY, *batch), [*KEY, *batch], "left_anti")
        agreed = (agreed.groupBy(*KEY).agg(F.min(F.struct(F.col(batch_col).alias("batch"), "_added")).alias("_f"))
                  .select(*KEY, F.col("_f.batch").alias("_first"), F.col("_f._added").alias("_added")))
        known = variants.join(stage(agreed), KEY, "left")
    else:
        # Few keys have several variants, so the list of these is short.
        differing = variants.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_variants")).where("_variants > 1").select(*KEY)
        if rivals is not None:
            differing = differing.unionByName(rivals.select(*KEY)).distinct()
        whole_key = F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull() & F.col(KEY[2]).isNotNull()
        known = (variants.join(stage(differing.withColumn("_differs", F.lit(True))), KEY, "left")
                 .withColumn("_agreed", F.col("_differs").isNull() & whole_key))
    if stored is None:
        known = known.withColumn("_s", F.lit(None).cast(variants.select(payload()).schema[0].dataType)).withColumn("_s_batch", F.lit(None).cast("bigint"))
    else:
        hits = stored.join(variants.select(*KEY), KEY, "left_semi")
        known = known.join(hits.select(*KEY, payload().alias("_s"), F.col("BATCH_ID").alias("_s_batch")), KEY, "left")

    is_stored, same_as = F.col("_s").isNotNull(), payload().eqNullSafe
    outcome = F.when(is_stored & same_as(F.col("_s")), "DUPLICATE").when(is_stored, "STORED_DIFFERS")
    met, met_batch = F.col("_s"), F.col("_s_batch")
    if batch_col:
        b, first = F.col(batch_col), F.col("_first")
        outcome = (outcome.when(first.isNull() | (b < first), "BATCH_RIVALS")
                   .when(b == first, "NEW")
                   .when(same_as(F.col("_added")), "DUPLICATE")
                   .otherwise("STORED_DIFFERS"))
        met = F.when(is_stored, met).when(b > first, F.col("_added"))
        met_batch = F.when(is_stored, met_batch).when(b > first, first)
    else:
        outcome = outcome.when(F.col("_agreed"), "NEW").otherwise("BATCH_RIVALS")
    return known.select(*schemas.TRANSACTION_COLUMNS, *batch, "lines", outcome.alias("outcome"),
                        met.alias("_stored"), met_batch.alias("stored_batch_id"))


def new_rows(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One transaction per key that is added."""
    return classified.where(F.col("outcome") == "NEW").select(*schemas.TRANSACTION_COLUMNS, *(extra or []))


def conflict_rows(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every conflicting input row, repeats restored, with ``conflict_reason``."""
    conflicts = classified.where(F.col("outcome").isin("STORED_DIFFERS", "BATCH_RIVALS"))
    # In two steps, so that no array is as long as a line is repeated.
    step = 10_000
    return (conflicts
            .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lines") - 1, F.lit(step).cast("bigint"))))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.least(F.lit(step), F.col("lines") - F.col("_from")).cast("int"))))
            .select(*schemas.TRANSACTION_COLUMNS, *(extra or []), F.col("outcome").alias("conflict_reason")))


def new_transactions(incoming: DataFrame, stored: DataFrame, **join) -> DataFrame:
    """Incoming transactions whose key is not stored, exact repeats collapsed; rival keys excluded.

    ``join`` passes the store-join options of :func:`classify_transactions`.
    """
    return new_rows(classify_transactions(drop_null_keys(incoming), stored, **join))


def find_conflicts(incoming: DataFrame, stored: DataFrame, **join) -> DataFrame:
    """Incoming rows whose key is stored with other values, or has rival values in the batch."""
    return conflict_rows(classify_transactions(drop_null_keys(incoming), stored, **join))
