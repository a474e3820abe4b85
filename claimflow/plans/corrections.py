"""Changes to batches that are already in the store: lines that landed late, and batches delivered by mistake."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import batches as bt
from claimflow.operators import dedup
from claimflow.plans import common
from claimflow.plans.batches import conflicts_of, load_pending, open_log, open_store, plan_lines
from claimflow.plans.checks import InputCheckError, input_quality_report, require_passed
from claimflow.plans.store import ACTIVE, ARCHIVED, CONFLICTS, REJECTED, WITHDRAWN, RunLog, TransactionStore
from claimflow.session import scratch, stage
from claimflow.sources import feeds

logger = logging.getLogger(__name__)


def _batch_list(spark: SparkSession, batch_ids) -> DataFrame:
    # One row per batch: bounded, so broadcast.
    return F.broadcast(spark.createDataFrame([(int(b),) for b in batch_ids], "BATCH_ID bigint"))


def log_additions(store: TransactionStore, log: RunLog) -> None:
    """Log the additions to batches that the store holds and the run log does not know yet."""
    added = store.tables.state()["notes"].get("additions", {})
    known = {r.BATCH_ID: r.last_attempt for r in bt.batch_states(log.read()).collect()} if added else {}
    log.record([(int(b), attempt, "COMMITTED", f"claim_feed/BATCH_ID={b}") for b, attempt in added.items() if attempt > known.get(int(b), 0)])


def add_late_lines(feed: DataFrame, contracts: DataFrame, store: TransactionStore, log: RunLog,
                   run_ts: datetime | str | None = None) -> DataFrame:
    """Add to loaded batches the lines of ``feed`` that landed after their load; returns the appended rows.

    The lines are treated as in a load, in batch order, after all rows that the
    store holds.  A key on which a batch's earlier lines disagreed stays a conflict,
    whatever its late lines say.  Rows, rejected lines and conflicts are added to what
    the store has of each batch with one commit, and each addition is logged as a
    further attempt.  Calling it again adds nothing.
    """
    spark = store.spark
    require_passed(input_quality_report(contracts))
    log_additions(store, log)
    until = store.tables.state()["notes"].get("received_until", {})
    loaded = F.broadcast(spark.createDataFrame([(int(b), t) for b, t in until.items()], "BATCH_ID bigint, _until bigint"))
    late = feed.join(loaded, "BATCH_ID").where(F.unix_micros("RECEIVED_AT") > F.col("_until")).select(feed.columns)
    # One row per batch: a bounded list.
    landed = {str(r.BATCH_ID): r.received_until for r in
              late.groupBy("BATCH_ID").agg(F.unix_micros(F.max("RECEIVED_AT")).alias("received_until")).collect()}
    if not landed:
        return spark.createDataFrame([], schemas.STORE_SCHEMA)
    attempts = {str(r.BATCH_ID): r.last_attempt for r in bt.batch_states(log.read()).collect()}
    with scratch(spark), store.tables.change() as change:
        rivals = store.tables.read(CONFLICTS).where("conflict_reason = 'BATCH_RIVALS'").select(*dedup.KEY, "BATCH_ID")
        rejected, classified = plan_lines(feeds.conform_claim_feed(late, keep_text=True), contracts, store.history(), run_ts,
                                          contracts_unique=True, rivals=rivals)
        staged = stage(classified, "late-classified")
        change.add(REJECTED, rejected, "BATCH_ID")
        change.add(CONFLICTS, conflicts_of(staged), "BATCH_ID")
        added = change.add(ACTIVE, dedup.new_rows(staged, extra=["BATCH_ID"]), "BATCH_ID")
        notes = change.state["notes"]
        notes["received_until"].update(landed)
        notes.setdefault("additions", {}).update({b: attempts.get(b, 0) + 1 for b in landed})
    log_additions(store, log)
    return added


def withdraw(batch_id: int, feed: DataFrame, contracts: DataFrame, store: TransactionStore, log: RunLog,
             run_ts: datetime | str | None = None) -> None:
    """Take a batch out of the store and let other loaded batches supply the transactions that it had displaced.

    Its rows move, unchanged, to the withdrawn ones.  Lines of other batches with a
    key that this frees are treated again as in a load, in batch order, whether they were
    duplicates or conflicts.  The batch is remembered, so that no load or retry brings
    it back, and a second call changes nothing.  All of it is one commit.
    """
    spark = store.spark
    require_passed(input_quality_report(contracts))
    withdrawn = store.tables.state()["notes"].get("withdrawn", [])
    if batch_id in withdrawn:
        return
    with scratch(spark):
        rows = store.history().where(F.col("BATCH_ID") == F.lit(batch_id))
        freed = stage(rows.select(*dedup.KEY), "freed-keys")
        not_loaded = [r.BATCH_ID for r in bt.pending_batches(feed, log.read()).select("BATCH_ID").collect()]
        others = feed.join(_batch_list(spark, {*not_loaded, *withdrawn, batch_id}), "BATCH_ID", "left_anti").select(feed.columns)
        # Lines on other contracts can't have a freed key: they go before anything is hashed.
        contract_ids = freed.select(F.col("CONTRACT_SOURCE_SYSTEM_ID").alias("CONTRACT_ID")).distinct()
        typed = feeds.conform_claim_feed(others, keep_text=True)
        lines = typed.join(contract_ids, "CONTRACT_ID", "left_semi").select(typed.columns)
        _, classified = plan_lines(lines, contracts, store.history(exclude_batches=[batch_id]), run_ts, contracts_unique=True, only_keys=freed)
        staged = stage(classified, "freed-classified")
        conflicts = conflicts_of(staged)
        known = store.tables.read(CONFLICTS, conflicts.schema)
        outdated = known.join(freed, dedup.KEY, "left_semi").select("BATCH_ID").union(conflicts.select("BATCH_ID"))
        touched = {r.BATCH_ID for r in outdated.distinct().collect()} - {batch_id}
        kept = known.join(_batch_list(spark, touched), "BATCH_ID", "left_semi").join(freed, dedup.KEY, "left_anti").select(conflicts.columns)
        with store.tables.change() as change:
            change.add(WITHDRAWN, rows.select(*schemas.STORE_COLUMNS), "BATCH_ID")
            for table in (ACTIVE, ARCHIVED, REJECTED, CONFLICTS):
                change.drop(table, [batch_id])
            change.drop(CONFLICTS, sorted(touched))
            change.add(CONFLICTS, kept.unionByName(conflicts), "BATCH_ID")
            change.add(ACTIVE, dedup.new_rows(staged, extra=["BATCH_ID"]), "BATCH_ID")
            store.take_over(change, [batch_id])
            change.state["notes"]["withdrawn"] = sorted({*withdrawn, batch_id})


def withdraw_batch(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = "2025-04-03 02:00:00", batch_id: int | None = None,
                   store_root: str | None = None, log_root: str | None = None) -> DataFrame:
    """Load the pending batches, then withdraw ``batch_id``, by default the latest of the posted ones.

    Returns every transaction held afterwards with its ``layer``, ACTIVE or WITHDRAWN.
    Nothing is changed, and no row returned, if the contracts repeat a key.
    """
    store, log = open_store(spark, data_dir, store_root), open_log(spark, data_dir, log_root)
    feed, contracts = common.claim_feed(spark, data_dir), common.contracts(spark, data_dir)
    layer = lambda rows, name: rows.withColumn("layer", F.lit(name))
    try:
        load_pending(feed, contracts, store, log, run_ts)
    except InputCheckError as err:
        logger.error("nothing loaded or withdrawn: %s", err)
        return layer(spark.createDataFrame([], schemas.STORE_SCHEMA), "ACTIVE")
    batch_id = common.store(spark, data_dir).agg(F.max("BATCH_ID")).first()[0] if batch_id is None else batch_id
    if batch_id is not None:
        withdraw(batch_id, feed, contracts, store, log, run_ts)
    return layer(store.read(), "ACTIVE").unionByName(layer(store.withdrawn(), "WITHDRAWN"))
