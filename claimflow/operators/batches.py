"""Batch bookkeeping: tagging rows with a batch id and reading the loader's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tie-break among log entries written at the same instant by the same attempt.
STATUS_RANK = {"STARTED": 0, "FAILED": 1, "COMMITTED": 2}


def tag_batch(df: DataFrame, batch_id: int, column: str = "BATCH_ID") -> DataFrame:
    """Mark every row with a caller-supplied batch id."""
    if batch_id is None:
        raise ValueError("batch_id must not be NULL")
    return df.withColumn(column, F.lit(int(batch_id)).cast("bigint"))


def _status_rank() -> F.Column:
    rank = F.lit(-1)
    for status, r in STATUS_RANK.items():
        rank = F.when(F.col("STATUS") == status, F.lit(r)).otherwise(rank)
    return rank


def batch_states(log: DataFrame) -> DataFrame:
    """One row per BATCH_ID of the run log with its attempts, times and current state.

    Repeated entries count once.  The state is the STATUS of the latest entry
    by LOGGED_AT; on equal times the higher ATTEMPT wins, then COMMITTED over
    FAILED over STARTED.  Partial aggregation keeps this cheap for any log size.
    """
    order = F.struct(F.col("LOGGED_AT"), F.col("ATTEMPT"), _status_rank())
    return log.groupBy("BATCH_ID").agg(
        F.count_distinct("ATTEMPT").cast("int").alias("attempts"),
        F.count_distinct(F.when(F.col("STATUS") == "FAILED", F.col("ATTEMPT"))).cast("int").alias("failed_attempts"),
        F.min(F.when(F.col("STATUS") == "STARTED", F.col("LOGGED_AT"))).alias("first_started"),
        F.min(F.when(F.col("STATUS") == "COMMITTED", F.col("LOGGED_AT"))).alias("committed_at"),
        F.max_by("STATUS", order).alias("state"),
        F.max("ATTEMPT").alias("last_attempt"),
    )


def batch_turnaround(log: DataFrame) -> DataFrame:
    states = batch_states(log)
    minutes = F.floor((F.unix_micros("committed_at") - F.unix_micros("first_started")) / F.lit(60_000_000))
    return states.select("BATCH_ID", "attempts", "failed_attempts", "first_started", "committed_at", "state",
                         minutes.cast("bigint").alias("minutes_to_commit"))


def pending_batches(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Feed batches whose latest log entry is not COMMITTED, or that have none ('NEW')."""
    lines = feed.groupBy("BATCH_ID").agg(F.count(F.lit(1)).alias("lines"), F.min("RECEIVED_AT").alias("first_received"),
                                         F.max("RECEIVED_AT").alias("last_received"))
    states = batch_states(log).select("BATCH_ID", "state", "attempts", "last_attempt")
    joined = lines.join(states, "BATCH_ID", "left")
    return (joined.where(F.col("state").isNull() | (F.col("state") != "COMMITTED"))
            .select("BATCH_ID",
                    F.coalesce(F.col("state"), F.lit("NEW")).alias("state"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
                    F.col("lines").cast("bigint").alias("lines"),
                    "first_received",
                    "last_received",
                    F.coalesce(F.col("last_attempt"), F.lit(0)).alias("last_attempt")))
