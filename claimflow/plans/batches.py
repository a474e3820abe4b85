"""Batch lifecycle over a data folder: incoming feed batches, the store, the run log and the archive.

All pending batches of a load are planned together.  Outcomes depend only on
each key's own history, so the sequential rule "batches run in ascending
BATCH_ID, each seeing the store as left by the earlier ones" is evaluated per
key with window functions (see :mod:`claimflow.operators.dedup`) in one
distributed pass, instead of one job per batch.  Each batch is still written
as its own partition and logged with its own entries.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import batches as bt
from claimflow.operators import dedup, quality, rejects
from claimflow.operators import transform as tx
from claimflow.plans import common
from claimflow.plans.checks import InputCheckError, input_quality_report, require_passed
from claimflow.plans.reports import CONFORM_CLAIM_FEED_SQL
from claimflow.plans.store import ACTIVE, ARCHIVED, CONFLICTS, REJECTED, RunLog, TransactionStore
from claimflow.plans.transform import SOURCE_SYSTEM_ID_SQL, TRANSACTIONS_SQL
from claimflow.session import new_work_dir, scratch, stage
from claimflow.sources import feeds, sinks, tables


logger = logging.getLogger(__name__)


def feed_transactions(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Every readable feed line mapped as in the transform, rows without a complete key dropped."""
    typed = feeds.conform_claim_feed(common.claim_feed(spark, data_dir))
    clean = typed.where(F.col("bad_column").isNull()).select(*[f.name for f in schemas.CLAIM_SCHEMA.fields])
    return dedup.drop_null_keys(tx.build_transactions(clean, common.contracts(spark, data_dir), run_ts=run_ts))


def _staged(variants: DataFrame) -> DataFrame:
    return stage(variants, "incoming-variants")


def new_transactions(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Feed transactions whose key is not yet stored, exact repeats collapsed."""
    stored = common.store(spark, data_dir)
    return dedup.new_transactions(feed_transactions(spark, data_dir, run_ts), stored, stage=_staged)


def find_conflicts(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                   quarantine_dir: str | None = None) -> DataFrame:
    """Conflicting feed transactions, written to a quarantine folder with their reason and read back."""
    stored = common.store(spark, data_dir)
    conflicts = dedup.find_conflicts(feed_transactions(spark, data_dir, run_ts), stored, stage=_staged)
    path = quarantine_dir or new_work_dir(spark, "conflicts")
    sinks.write_parquet(conflicts, path)
    return sinks.read_parquet(spark, path, conflicts.schema)


def conflict_review(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Each distinct conflicting incoming row beside the stored row it collides with, field by field."""
    stored = common.store(spark, data_dir)
    classified = dedup.classify_transactions(feed_transactions(spark, data_dir, run_ts), stored, stage=_staged)
    rows = classified.where(F.col("outcome") == "STORED_DIFFERS")
    compared = ["SOURCE_SYSTEM_ID", "TRANSACTION_TYPE", "TRANSACTION_DIRECTION", "CONFORMED_VALUE", "BUSINESS_DATE", "CREATION_DATE"]
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_stored.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull())
    grouped = rows.groupBy(*dedup.KEY, *dedup.VALUE_COLUMNS, "_stored", "stored_batch_id").agg(
        F.sum("lines").cast("bigint").alias("incoming_lines"))
    return grouped.select(
        "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID",
        F.col("stored_batch_id"),
        F.col("_stored.TRANSACTION_TYPE").alias("stored_type"), F.col("TRANSACTION_TYPE").alias("incoming_type"),
        F.col("_stored.CONFORMED_VALUE").alias("stored_value"), F.col("CONFORMED_VALUE").alias("incoming_value"),
        F.col("_stored.BUSINESS_DATE").alias("stored_business_date"), F.col("BUSINESS_DATE").alias("incoming_business_date"),
        changed.alias("changed"), "incoming_lines")


def open_store(spark: SparkSession, data_dir: str, root: str | None = None) -> TransactionStore:
    """The posted transactions of a data folder as the read-only base of a store appending to ``root``."""
    return TransactionStore(spark, root=root or new_work_dir(spark, "store"),
                            sources=[tables.table_path(data_dir, "posted_transactions")])


def append_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                 run_ts: datetime | str | None = None, store_root: str | None = None) -> DataFrame:
    """Append the new feed transactions as batch ``batch_id``; a batch id already stored changes nothing.

    Without ``batch_id`` the next id after the largest stored one is used.
    Returns the whole store afterwards.
    """
    store = open_store(spark, data_dir, store_root)
    current = store.history()
    if batch_id is None:
        top = current.agg(F.max("BATCH_ID")).first()[0]
        batch_id = 1 if top is None else int(top) + 1
    if current.where(F.col("BATCH_ID") == F.lit(batch_id)).limit(1).count() == 0:
        added = dedup.new_transactions(feed_transactions(spark, data_dir, run_ts), current, stage=_staged)
        store.append(bt.tag_batch(added, batch_id))
    return store.read()


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed batches the next load must process: never started, failed, or started and never finished."""
    return bt.pending_batches(common.claim_feed(spark, data_dir), common.batch_log(spark, data_dir)).drop("last_attempt", "last_received")


def batch_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch of the run log: attempts, failures, first start, commit time and current state."""
    return bt.batch_turnaround(common.batch_log(spark, data_dir))


def plan_pending(feed: DataFrame, contracts: DataFrame, history: DataFrame, pending_ids: DataFrame,
                 run_ts: datetime | str | None = None, contracts_unique: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """Classify the lines of the pending batches (see :func:`plan_lines`).

    ``pending_ids`` holds one row per pending batch (a bounded list), so it is
    broadcast.
    """
    lines = feeds.conform_claim_feed(feed.join(F.broadcast(pending_ids.select("BATCH_ID")), "BATCH_ID", "left_semi"), keep_text=True)
    return plan_lines(lines, contracts, history, run_ts, contracts_unique)


def plan_lines(lines: DataFrame, contracts: DataFrame, history: DataFrame,
               run_ts: datetime | str | None = None, contracts_unique: bool | None = None,
               only_keys: DataFrame | None = None, rivals: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Classify typed feed lines, batch after batch, against the rows already stored.

    The screened lines are written once (see
    :func:`claimflow.plans.jobs.stage_screened`).  Returns (rejected lines with
    their reason, transaction variants with their outcome per batch).  A claim
    matching k copies of its contract key yields k transactions;
    ``contracts_unique`` (checked when not given) skips that step.  With ``only_keys``
    all other transaction keys are left out; ``rivals`` lists keys and batches whose
    lines are known to disagree.
    """
    from claimflow.plans.jobs import stage_screened

    screened = rejects.classify_claims(lines, None, bad_column="bad_column", systems=common.contract_systems(contracts))
    rejected, txs = stage_screened(screened, run_ts, extra=["BATCH_ID", "_claimed_system"])
    if contracts_unique is None:
        contracts_unique = not quality.repeated_key_rows(contracts, schemas.CONTRACT_KEY).first()["value"]
    if not contracts_unique:
        # A claim matching k copies of its contract yields k transaction rows, as the plain transform does.
        copies = (contracts.groupBy(*schemas.CONTRACT_KEY).agg(F.count(F.lit(1)).alias("_copies"))
                  .where(F.col("_copies") > 1))
        cond = (F.col("_claimed_system") == F.col("SOURCE_SYSTEM")) & (F.col("CONTRACT_SOURCE_SYSTEM_ID") == F.col("CONTRACT_ID"))
        txs = (txs.join(copies, cond, "left")
               .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce(F.col("_copies"), F.lit(1)).cast("int")))))
    txs = txs.select(*schemas.TRANSACTION_COLUMNS, "BATCH_ID")
    if only_keys is not None:
        txs = txs.join(only_keys, dedup.KEY, "left_semi").select(txs.columns)
    classified = dedup.classify_transactions(txs, history, batch_col="BATCH_ID", stage=_staged, rivals=rivals)
    return rejected, classified


def reconcile(lines: DataFrame, rejected: DataFrame, classified: DataFrame) -> DataFrame:
    """Per batch: lines, rejected, duplicates, conflicts, accepted."""
    per_batch = lines.groupBy("BATCH_ID").agg(F.count(F.lit(1)).alias("lines"))
    per_line = rejected.groupBy("BATCH_ID").agg(F.count(F.lit(1)).alias("rejected"))
    o = F.col("outcome")
    per_tx = classified.groupBy("BATCH_ID").agg(
        F.sum(F.when(o == "DUPLICATE", F.col("lines")).when(o == "NEW", F.col("lines") - 1).otherwise(0)).alias("duplicates"),
        F.sum(F.when(o.isin("STORED_DIFFERS", "BATCH_RIVALS"), F.col("lines")).otherwise(0)).alias("conflicts"),
        F.count_if(o == "NEW").alias("accepted"))
    joined = per_batch.join(per_line, "BATCH_ID", "left").join(per_tx, "BATCH_ID", "left")
    return joined.select("BATCH_ID", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("lines", "rejected", "duplicates", "conflicts", "accepted")])


def reconcile_batch_outcomes(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Account for every line of each pending batch as rejected, duplicate, conflict or accepted, without loading."""
    contracts = common.contracts(spark, data_dir)
    feed = common.claim_feed(spark, data_dir)
    # One row per pending batch: a bounded list, made a literal so it is computed once.
    ids = [(r.BATCH_ID,) for r in bt.pending_batches(feed, common.batch_log(spark, data_dir)).select("BATCH_ID").collect()]
    pending = spark.createDataFrame(ids, "BATCH_ID bigint")
    history = common.store(spark, data_dir).join(F.broadcast(pending), "BATCH_ID", "left_anti")
    rejected, classified = plan_pending(feed, contracts, history, pending, run_ts)
    lines = feed.select("BATCH_ID").join(F.broadcast(pending), "BATCH_ID", "left_semi")
    return reconcile(lines, rejected, classified)


def open_log(spark: SparkSession, data_dir: str, root: str | None = None) -> RunLog:
    """The run log of a data folder, continued in ``root``."""
    return RunLog(spark, root=root or new_work_dir(spark, "batch-log"), sources=[tables.table_path(data_dir, "batch_log")])


def conflicts_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome").isin("STORED_DIFFERS", "BATCH_RIVALS")).withColumnRenamed("outcome", "conflict_reason")


def finish_log(store: TransactionStore, log: RunLog) -> None:
    """Log batches as COMMITTED that the store holds from an attempt which stopped before it could say so."""
    held = store.tables.state()["notes"].get("attempts", {})
    open_attempts = [r for r in bt.batch_states(log.read()).where("state = 'STARTED'").collect() if held.get(str(r.BATCH_ID)) == r.last_attempt]
    log.record([(r.BATCH_ID, r.last_attempt, "COMMITTED", f"claim_feed/BATCH_ID={r.BATCH_ID}") for r in open_attempts])


def load_pending(feed: DataFrame, contracts: DataFrame, store: TransactionStore, log: RunLog,
                 run_ts: datetime | str | None = None, held_back: list[int] | None = None) -> DataFrame:
    """Load every pending batch of ``feed`` into ``store`` once, in batch order; returns the appended rows.

    Batches already committed are skipped; batches left STARTED or FAILED are
    loaded anew, and what the store held of them is replaced.  Each batch gets a
    STARTED and then a COMMITTED or FAILED entry in the run log.  Transactions,
    rejected lines and conflicts reach the store with one commit, with the time up to
    which each batch's lines had landed.  Batches in ``held_back`` stay pending, and
    withdrawn ones are never loaded.
    """
    spark = feed.sparkSession
    require_passed(input_quality_report(contracts))
    finish_log(store, log)
    pending = bt.pending_batches(feed, log.read())
    sources = log.read().groupBy("BATCH_ID").agg(F.max_by("SOURCE_FILE", "LOGGED_AT").alias("SOURCE_FILE"))
    skipped = {*(held_back or []), *store.tables.state()["notes"].get("withdrawn", [])}
    # One row per batch: a bounded list.
    plan = [r for r in pending.join(sources, "BATCH_ID", "left")
            .select("BATCH_ID", "last_attempt", "SOURCE_FILE", F.unix_micros("last_received").alias("received_until")).collect()
            if r.BATCH_ID not in skipped]
    if not plan:
        return spark.createDataFrame([], schemas.STORE_SCHEMA)
    entries = [(r.BATCH_ID, r.last_attempt + 1, r.SOURCE_FILE or f"claim_feed/BATCH_ID={r.BATCH_ID}") for r in plan]
    batch_ids = [b for b, _, _ in entries]
    pending_ids = spark.createDataFrame([(b,) for b in batch_ids], "BATCH_ID bigint")
    log.record([(b, a, "STARTED", f) for b, a, f in entries])
    try:
        with scratch(spark), store.tables.change() as change:
            rejected, classified = plan_pending(feed, contracts, store.history(exclude_batches=batch_ids), pending_ids,
                                                run_ts, contracts_unique=True)
            staged = stage(classified, "load-classified")
            for table in (ACTIVE, ARCHIVED, REJECTED, CONFLICTS):
                change.drop(table, batch_ids)
            appended = change.add(ACTIVE, dedup.new_rows(staged, extra=["BATCH_ID"]), "BATCH_ID")
            change.add(REJECTED, rejected, "BATCH_ID")
            change.add(CONFLICTS, conflicts_of(staged), "BATCH_ID")
            store.take_over(change, batch_ids)
            change.state["notes"].setdefault("attempts", {}).update({str(b): a for b, a, _ in entries})
            change.state["notes"].setdefault("received_until", {}).update({str(r.BATCH_ID): r.received_until for r in plan})
    except Exception:
        log.record([(b, a, "FAILED", f) for b, a, f in entries])
        raise
    log.record([(b, a, "COMMITTED", f) for b, a, f in entries])
    return appended


def load_claim_batches(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                       store_root: str | None = None, log_root: str | None = None) -> DataFrame:
    """Load every pending feed batch of a data folder into the store (see :func:`load_pending`); returns the appended rows."""
    return load_pending(common.claim_feed(spark, data_dir), common.contracts(spark, data_dir),
                        open_store(spark, data_dir, store_root), open_log(spark, data_dir, log_root), run_ts)


# Reasons that end when the contract master learns of a contract.
RETRIED_REASONS = ("UNKNOWN_CONTRACT", "SOURCE_MISMATCH")


def retry_quarantined(store: TransactionStore, contracts: DataFrame, run_ts: datetime | str | None = None) -> DataFrame:
    """Load the quarantined lines whose contract is known by now; returns the appended rows.

    Lines rejected for want of their contract are taken from quarantine and treated
    as in a load, in batch order, after all rows that the store holds.  Their
    transactions join their batches, conflicts are set aside, and lines that are
    still rejected stay in quarantine.  All of it is one commit.
    """
    spark = store.spark
    require_passed(input_quality_report(contracts))
    nothing = spark.createDataFrame([], schemas.STORE_SCHEMA)
    if REJECTED not in store.tables.state()["tables"]:
        return nothing
    with scratch(spark):
        quarantined = store.tables.read(REJECTED)
        waiting = F.col("reason").isin(*RETRIED_REASONS)
        rejected, classified = plan_lines(quarantined.where(waiting).drop("reason"), contracts, store.history(), run_ts, contracts_unique=True)
        staged = stage(classified, "retry-classified")
        # One row per batch: a bounded list.
        batch_ids = [r.BATCH_ID for r in staged.select("BATCH_ID").distinct().collect()]
        if not batch_ids:
            return nothing
        touched = F.broadcast(spark.createDataFrame([(b,) for b in batch_ids], "BATCH_ID bigint"))
        kept = quarantined.where(~waiting).unionByName(rejected).join(touched, "BATCH_ID", "left_semi").select(quarantined.columns)
        with store.tables.change() as change:
            change.drop(REJECTED, batch_ids)
            change.add(REJECTED, kept, "BATCH_ID")
            change.add(CONFLICTS, conflicts_of(staged), "BATCH_ID")
            return change.add(ACTIVE, dedup.new_rows(staged, extra=["BATCH_ID"]), "BATCH_ID")


def quarantine_summary(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Load the pending batches into a fresh store and summarise what the load set aside.

    One row per (BATCH_ID, category, reason): category 'rejected' counts the
    feed lines rejected with that reason, category 'conflict' the lines whose
    transaction conflicted (STORED_DIFFERS or BATCH_RIVALS).
    """
    root = store_root or new_work_dir(spark, "store")
    load_claim_batches(spark, data_dir, run_ts, store_root=root)
    quarantine = TransactionStore(spark, root).tables
    rejected = quarantine.read(REJECTED, "reason string, BATCH_ID bigint").select(
        "BATCH_ID", F.lit("rejected").alias("category"), "reason", F.lit(1).cast("bigint").alias("lines"))
    conflicts = quarantine.read(CONFLICTS, "conflict_reason string, lines bigint, BATCH_ID bigint").select(
        "BATCH_ID", F.lit("conflict").alias("category"), F.col("conflict_reason").alias("reason"), "lines")
    return rejected.unionByName(conflicts).groupBy("BATCH_ID", "category", "reason").agg(F.sum("lines").cast("bigint").alias("lines"))


def archive_batches(store: TransactionStore, cutoff: datetime, log: RunLog | None = None) -> DataFrame:
    """Move whole batches whose latest processing time is before ``cutoff`` from the active rows to the archive.

    The archive is written partitioned by BATCH_ID and its row count per batch is
    verified; one commit then moves the batches.  With a run log, batches whose last
    attempt did not commit stay where they are, because their retry replaces them.
    Returns the rows moved.
    """
    spark, rows = store.spark, store.read()
    per_batch = rows.groupBy("BATCH_ID").agg(F.max("SYSTEM_TIMESTAMP").alias("latest"), F.count(F.lit(1)).alias("rows"))
    if log is not None:
        unfinished = bt.batch_states(log.read()).where("state <> 'COMMITTED'").select("BATCH_ID")
        per_batch = per_batch.join(F.broadcast(unfinished), "BATCH_ID", "left_anti")
    # One row per batch: a bounded list, safe to broadcast.
    old = {r.BATCH_ID: r.rows for r in per_batch.where(F.col("latest") < F.lit(cutoff).cast("timestamp")).select("BATCH_ID", "rows").collect()}
    if not old:
        return spark.createDataFrame([], schemas.STORE_SCHEMA)
    ids = spark.createDataFrame([(b,) for b in old], "BATCH_ID bigint")
    with store.tables.change() as change:
        archived = change.add(ARCHIVED, rows.join(F.broadcast(ids), "BATCH_ID", "left_semi").select(*schemas.STORE_COLUMNS), "BATCH_ID")
        written = {r.BATCH_ID: r["count"] for r in archived.groupBy("BATCH_ID").count().collect()}
        if written != old:
            wrong = sorted(b for b in old if written.get(b) != old[b])
            raise RuntimeError(f"the archive does not hold all rows of the batches {wrong}")
        change.drop(ACTIVE, list(old))
        store.take_over(change, list(old))
    return archived


def default_cutoff(posted: DataFrame, retention_days: int = 365) -> datetime | None:
    """``retention_days`` before the latest processing time; None without rows."""
    newest = posted.agg(F.max("SYSTEM_TIMESTAMP")).first()[0]
    return newest and newest - timedelta(days=retention_days)


def archive_old_batches(spark: SparkSession, data_dir: str, cutoff: datetime | str | None = None,
                        retention_days: int = 365, store_root: str | None = None) -> DataFrame:
    """Archive the posted batches older than ``cutoff``; returns the archived rows.

    Without ``cutoff``, batches processed more than ``retention_days`` before the
    newest batch are archived.
    """
    from claimflow.functions.temporal import resolve_run_ts

    store = open_store(spark, data_dir, store_root)
    cutoff = default_cutoff(store.read(), retention_days) if cutoff is None else resolve_run_ts(cutoff)
    return spark.createDataFrame([], schemas.STORE_SCHEMA) if cutoff is None else archive_batches(store, cutoff)


def archive_and_load_job(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = None, cutoff: datetime | str | None = None,
                         store_root: str | None = None, log_root: str | None = None) -> DataFrame:
    """Nightly run on a kept store: archive old batches, then load the pending ones.

    Archived transactions still count as stored.  Returns every transaction held
    afterwards with its ``layer``, ARCHIVED or ACTIVE.  Nothing is moved, and no row
    returned, if the contracts repeat a key.
    """
    from claimflow.functions.temporal import resolve_run_ts

    store, log, contracts = open_store(spark, data_dir, store_root), open_log(spark, data_dir, log_root), common.contracts(spark, data_dir)
    layer = lambda rows, name: rows.withColumn("layer", F.lit(name))
    try:
        require_passed(input_quality_report(contracts))
    except InputCheckError as err:
        logger.error("nothing archived or loaded: %s", err)
        return layer(spark.createDataFrame([], schemas.STORE_SCHEMA), "ACTIVE")
    cutoff = default_cutoff(common.store(spark, data_dir)) if cutoff is None else resolve_run_ts(cutoff)
    finish_log(store, log)
    if cutoff is not None:
        archive_batches(store, cutoff, log)
    load_pending(common.claim_feed(spark, data_dir), contracts, store, log, run_ts)
    return layer(store.archived(), "ARCHIVED").unionByName(layer(store.read(), "ACTIVE"))


# Reference SQL (DuckDB).  ``{run_ts}`` marks the processing time; the
# transaction CTEs need the md4_hex macro.
_PAYLOAD_SAME = " AND ".join(
    f"i.{c} IS NOT DISTINCT FROM p.{c}" for c in
    ("SOURCE_SYSTEM_ID", "TRANSACTION_TYPE", "TRANSACTION_DIRECTION", "CONFORMED_VALUE", "BUSINESS_DATE", "CREATION_DATE"))
_KEY_JOIN = ("i.CONTRACT_SOURCE_SYSTEM = p.CONTRACT_SOURCE_SYSTEM AND i.CONTRACT_SOURCE_SYSTEM_ID = p.CONTRACT_SOURCE_SYSTEM_ID "
             "AND i.NSE_ID = p.NSE_ID")

INCOMING_SQL = f"""
WITH typed AS ({CONFORM_CLAIM_FEED_SQL}),
clean AS (SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT, CREATION_DATE
          FROM typed WHERE bad_column IS NULL),
inc AS (SELECT * FROM ({TRANSACTIONS_SQL.replace("FROM claims cl", "FROM clean cl")})
        WHERE CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL AND NSE_ID IS NOT NULL),
variants AS (SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID, count(*) AS n
             FROM (SELECT DISTINCT * FROM inc) GROUP BY ALL)
"""

NEW_TRANSACTIONS_SQL = INCOMING_SQL + f"""
SELECT DISTINCT i.* FROM inc i JOIN variants v USING (CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID)
WHERE v.n = 1 AND NOT EXISTS (SELECT 1 FROM posted_transactions p WHERE {_KEY_JOIN})
"""

FIND_CONFLICTS_SQL = INCOMING_SQL + f"""
SELECT i.*, CASE WHEN p.NSE_ID IS NOT NULL THEN 'STORED_DIFFERS' ELSE 'BATCH_RIVALS' END AS conflict_reason
FROM inc i JOIN variants v USING (CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID)
LEFT JOIN posted_transactions p ON {_KEY_JOIN}
WHERE (p.NSE_ID IS NOT NULL AND NOT ({_PAYLOAD_SAME})) OR (p.NSE_ID IS NULL AND v.n > 1)
"""

_CHANGED = ", ".join(
    f"CASE WHEN i.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in
    ("SOURCE_SYSTEM_ID", "TRANSACTION_TYPE", "TRANSACTION_DIRECTION", "CONFORMED_VALUE", "BUSINESS_DATE", "CREATION_DATE"))

CONFLICT_REVIEW_SQL = INCOMING_SQL.replace("{run_ts}", "2025-01-01 00:00:00") + f"""
SELECT i.CONTRACT_SOURCE_SYSTEM_ID, i.NSE_ID, p.BATCH_ID AS stored_batch_id,
       p.TRANSACTION_TYPE AS stored_type, i.TRANSACTION_TYPE AS incoming_type,
       p.CONFORMED_VALUE AS stored_value, i.CONFORMED_VALUE AS incoming_value,
       p.BUSINESS_DATE AS stored_business_date, i.BUSINESS_DATE AS incoming_business_date,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed, count(*) AS incoming_lines
FROM inc i JOIN posted_transactions p ON {_KEY_JOIN}
WHERE NOT ({_PAYLOAD_SAME})
GROUP BY i.CONTRACT_SOURCE_SYSTEM, i.CONTRACT_SOURCE_SYSTEM_ID, i.NSE_ID, i.SOURCE_SYSTEM_ID, i.TRANSACTION_TYPE,
         i.TRANSACTION_DIRECTION, i.CONFORMED_VALUE, i.BUSINESS_DATE, i.CREATION_DATE,
         p.BATCH_ID, p.TRANSACTION_TYPE, p.CONFORMED_VALUE, p.BUSINESS_DATE, p.SOURCE_SYSTEM_ID, p.TRANSACTION_DIRECTION,
         p.CREATION_DATE
"""

APPEND_BATCH_SQL = NEW_TRANSACTIONS_SQL.replace("SELECT DISTINCT i.* FROM inc i", "SELECT DISTINCT i.*, (SELECT max(BATCH_ID) + 1 FROM posted_transactions) AS BATCH_ID FROM inc i") + """
UNION ALL SELECT * FROM posted_transactions
"""

_LOG_STATE_SQL = """
state AS (SELECT BATCH_ID, STATUS FROM (
            SELECT *, row_number() OVER (PARTITION BY BATCH_ID ORDER BY LOGGED_AT DESC, ATTEMPT DESC,
              CASE STATUS WHEN 'COMMITTED' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END DESC) AS rn
            FROM batch_log) WHERE rn = 1),
log AS (SELECT BATCH_ID, count(DISTINCT ATTEMPT)::INTEGER AS attempts,
               count(DISTINCT ATTEMPT) FILTER (WHERE STATUS = 'FAILED')::INTEGER AS failed_attempts,
               min(LOGGED_AT) FILTER (WHERE STATUS = 'STARTED') AS first_started,
               min(LOGGED_AT) FILTER (WHERE STATUS = 'COMMITTED') AS committed_at
        FROM batch_log GROUP BY BATCH_ID)
"""

PENDING_BATCHES_SQL = "WITH " + _LOG_STATE_SQL + """,
lines AS (SELECT BATCH_ID, count(*) AS lines, min(RECEIVED_AT) AS first_received FROM claim_feed GROUP BY BATCH_ID)
SELECT l.BATCH_ID, coalesce(s.STATUS, 'NEW') AS state, coalesce(g.attempts, 0)::INTEGER AS attempts, l.lines, l.first_received
FROM lines l LEFT JOIN state s USING (BATCH_ID) LEFT JOIN log g USING (BATCH_ID)
WHERE s.STATUS IS NULL OR s.STATUS <> 'COMMITTED'
"""

BATCH_TURNAROUND_SQL = "WITH " + _LOG_STATE_SQL + """
SELECT g.BATCH_ID, g.attempts, g.failed_attempts, g.first_started, g.committed_at, s.STATUS AS state,
       floor(date_diff('microsecond', g.first_started, g.committed_at) / 60000000)::BIGINT AS minutes_to_commit
FROM log g JOIN state s USING (BATCH_ID)
"""

ARCHIVE_OLD_BATCHES_SQL = """
WITH b AS (SELECT BATCH_ID, max(SYSTEM_TIMESTAMP) AS latest FROM posted_transactions GROUP BY BATCH_ID),
cut AS (SELECT max(SYSTEM_TIMESTAMP) - INTERVAL 365 DAY AS cutoff FROM posted_transactions)
SELECT p.* FROM posted_transactions p JOIN b USING (BATCH_ID), cut WHERE b.latest < cut.cutoff
"""

_PAYLOAD = ("SOURCE_SYSTEM_ID, TRANSACTION_TYPE, TRANSACTION_DIRECTION, CONFORMED_VALUE, BUSINESS_DATE, CREATION_DATE")

RECONCILE_BATCH_OUTCOMES_SQL = f"""
WITH pending AS (SELECT BATCH_ID FROM ({PENDING_BATCHES_SQL})),
typed AS (SELECT * FROM ({CONFORM_CLAIM_FEED_SQL}) WHERE BATCH_ID IN (SELECT BATCH_ID FROM pending)),
ids AS (SELECT CONTRACT_ID, list(DISTINCT SOURCE_SYSTEM) FILTER (WHERE SOURCE_SYSTEM IS NOT NULL) AS systems
        FROM contracts WHERE CONTRACT_ID IS NOT NULL GROUP BY CONTRACT_ID),
screened AS (
  SELECT t.*, CASE
      WHEN t.SOURCE_SYSTEM IS NULL OR t.CLAIM_ID IS NULL OR t.CONTRACT_SOURCE_SYSTEM IS NULL OR t.CONTRACT_ID IS NULL THEN 'NULL_KEY'
      WHEN t.bad_column IS NOT NULL THEN 'BAD_VALUE'
      WHEN ({SOURCE_SYSTEM_ID_SQL.replace('CLAIM_ID', 't.CLAIM_ID')}) IS NULL THEN 'BAD_CLAIM_ID'
      WHEN ids.CONTRACT_ID IS NULL THEN 'UNKNOWN_CONTRACT'
      WHEN NOT list_contains(coalesce(ids.systems, []), t.CONTRACT_SOURCE_SYSTEM) THEN 'SOURCE_MISMATCH' END AS reason
  FROM typed t LEFT JOIN ids ON t.CONTRACT_ID = ids.CONTRACT_ID),
copies AS (SELECT SOURCE_SYSTEM, CONTRACT_ID, count(*) AS n FROM contracts GROUP BY ALL),
tx AS (
  SELECT s.BATCH_ID, 'Europe 3' AS CONTRACT_SOURCE_SYSTEM, s.CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID,
         md4_hex(regexp_replace(s.CLAIM_ID, '^[A-Z_]+', '')) AS NSE_ID,
         {SOURCE_SYSTEM_ID_SQL.replace('CLAIM_ID', 's.CLAIM_ID')} AS SOURCE_SYSTEM_ID,
         CASE WHEN s.CLAIM_TYPE = '2' THEN 'Corporate' WHEN s.CLAIM_TYPE = '1' THEN 'Private' ELSE 'Unknown' END AS TRANSACTION_TYPE,
         CASE WHEN starts_with(s.CLAIM_ID, 'CL') THEN 'COINSURANCE' WHEN starts_with(s.CLAIM_ID, 'RX') THEN 'REINSURANCE'
              ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION,
         s.AMOUNT AS CONFORMED_VALUE, s.DATE_OF_LOSS AS BUSINESS_DATE, date_trunc('second', s.CREATION_DATE) AS CREATION_DATE
  FROM screened s JOIN copies c ON s.CONTRACT_SOURCE_SYSTEM = c.SOURCE_SYSTEM AND s.CONTRACT_ID = c.CONTRACT_ID,
       range(c.n) AS r(copy)
  WHERE s.reason IS NULL),
stored AS (SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID, ({_PAYLOAD}) AS s_payload
           FROM posted_transactions WHERE BATCH_ID NOT IN (SELECT BATCH_ID FROM pending)),
v AS (SELECT BATCH_ID, CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID, ({_PAYLOAD}) AS payload, count(*) AS lines
      FROM tx GROUP BY ALL),
v2 AS (SELECT *, count(*) OVER (PARTITION BY CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID, BATCH_ID) AS variants FROM v),
v3 AS (SELECT *, min(CASE WHEN variants = 1 THEN BATCH_ID END)
                   OVER (PARTITION BY CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID) AS first_batch FROM v2),
v4 AS (SELECT *, max(CASE WHEN BATCH_ID = first_batch THEN payload END)
                   OVER (PARTITION BY CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID) AS added FROM v3),
o AS (
  SELECT v4.BATCH_ID, v4.lines, CASE
      WHEN st.NSE_ID IS NOT NULL AND v4.payload IS NOT DISTINCT FROM st.s_payload THEN 'DUPLICATE'
      WHEN st.NSE_ID IS NOT NULL THEN 'CONFLICT'
      WHEN v4.first_batch IS NULL OR v4.BATCH_ID < v4.first_batch THEN 'CONFLICT'
      WHEN v4.BATCH_ID = v4.first_batch THEN 'NEW'
      WHEN v4.payload IS NOT DISTINCT FROM v4.added THEN 'DUPLICATE'
      ELSE 'CONFLICT' END AS outcome
  FROM v4 LEFT JOIN stored st ON v4.CONTRACT_SOURCE_SYSTEM = st.CONTRACT_SOURCE_SYSTEM
       AND v4.CONTRACT_SOURCE_SYSTEM_ID = st.CONTRACT_SOURCE_SYSTEM_ID AND v4.NSE_ID = st.NSE_ID),
per_tx AS (SELECT BATCH_ID,
                  sum(CASE WHEN outcome = 'DUPLICATE' THEN lines WHEN outcome = 'NEW' THEN lines - 1 ELSE 0 END) AS duplicates,
                  sum(CASE WHEN outcome = 'CONFLICT' THEN lines ELSE 0 END) AS conflicts,
                  count_if(outcome = 'NEW') AS accepted
           FROM o GROUP BY BATCH_ID),
per_line AS (SELECT BATCH_ID, count(*) AS lines, count_if(reason IS NOT NULL) AS rejected FROM screened GROUP BY BATCH_ID)
SELECT l.BATCH_ID, l.lines, l.rejected, coalesce(t.duplicates, 0)::BIGINT AS duplicates,
       coalesce(t.conflicts, 0)::BIGINT AS conflicts, coalesce(t.accepted, 0)::BIGINT AS accepted
FROM per_line l LEFT JOIN per_tx t USING (BATCH_ID)
"""
