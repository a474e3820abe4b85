"""Structured Streaming over landed claim lines.

Both jobs read the feed location as a file stream with its declared schema
and keep their progress in a checkpoint folder, so a stopped job restarts
from the last processed files.  No watermark is set: late lines are counted
like any other, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow import schemas
from claimflow.operators import rejects
from claimflow.plans.reports import CONFORM_CLAIM_FEED_SQL
from claimflow.plans.transform import SOURCE_SYSTEM_ID_SQL
from claimflow.session import new_work_dir, path_is_file, stage
from claimflow.sources import feeds

HOUR_SECONDS = 3600


def read_feed_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the claim lines landing in ``location``."""
    return read_lines(spark, location, schemas.CLAIM_FEED_SCHEMA, max_files_per_trigger)


def read_lines(spark: SparkSession, location: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a declared schema that land in ``location``.

    A location ending in ``.parquet`` that names a single file is watched as
    its folder, restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_file(spark, location):
        folder, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def quarantine_stream(lines: DataFrame, contracts: DataFrame | None = None, systems: DataFrame | None = None) -> DataFrame:
    """Rejected lines of a stream with reason and, for unreadable text, the first failing column.

    The contracts are a static side: each micro-batch joins its lines with one
    row per contract id (``systems``, see :func:`rejects.contract_systems`).
    """
    screened = rejects.classify_claims(feeds.conform_claim_feed(lines), contracts, bad_column="bad_column", systems=systems)
    return screened.where(F.col("reason").isNotNull()).select(
        "BATCH_ID", "LINE_NO", "RECEIVED_AT", "CLAIM_ID", "reason",
        F.when(F.col("reason") == "BAD_VALUE", F.col("bad_column")).alias("bad_column"))


def run_quarantine(spark: SparkSession, location: str, contracts: DataFrame, output_dir: str,
                   checkpoint_dir: str, available_now: bool = True):
    """Start the quarantine stream into a Parquet folder; returns the streaming query.

    The per-contract-id table is computed and written once before the stream
    starts, so micro-batches read that small table instead of re-aggregating
    the contract master each time.
    """
    systems = stage(rejects.contract_systems(contracts), "contract-systems")
    writer = (quarantine_stream(read_feed_stream(spark, location), systems=systems).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def hour_of(ts: F.Column) -> F.Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / HOUR_SECONDS) * HOUR_SECONDS)


def run_received_counts(spark: SparkSession, location: str, counts_dir: str, checkpoint_dir: str,
                        available_now: bool = True):
    """Start the arrival counter: each micro-batch writes its line counts per (BATCH_ID, RECEIVED_AT).

    Each micro-batch replaces only its own ``epoch=`` partition, so a batch
    replayed after a failure is written once.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        partial = batch.groupBy("BATCH_ID", "RECEIVED_AT").agg(F.count(F.lit(1)).alias("lines"))
        (partial.withColumn("epoch", F.lit(epoch_id)).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(counts_dir))

    writer = (read_feed_stream(spark, location).select("BATCH_ID", "RECEIVED_AT").writeStream
              .foreachBatch(write_epoch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def received_counts(spark: SparkSession, counts_dir: str, late_after_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Current totals per (BATCH_ID, hour): lines, and lines landing over an hour after the batch's first line."""
    counts = spark.read.schema("BATCH_ID bigint, RECEIVED_AT timestamp, lines bigint, epoch bigint").parquet(counts_dir).groupBy("BATCH_ID", "RECEIVED_AT").agg(F.sum("lines").alias("lines"))
    first = counts.groupBy("BATCH_ID").agg(F.min("RECEIVED_AT").alias("_first"))
    late = F.col("RECEIVED_AT") > F.col("_first") + F.expr(f"INTERVAL {late_after_seconds} SECONDS")
    return counts.join(first, "BATCH_ID").groupBy("BATCH_ID", hour_of(F.col("RECEIVED_AT")).alias("hour")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)).cast("bigint").alias("late_lines"))


def stream_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarantine stream over a folder's claim feed until caught up; returns the quarantined lines."""
    from claimflow.plans import common
    from claimflow.sources.tables import table_path

    out, ckpt = new_work_dir(spark, "stream-quarantine"), new_work_dir(spark, "stream-quarantine-ckpt")
    query = run_quarantine(spark, table_path(data_dir, "claim_feed"), common.contracts(spark, data_dir), out, ckpt)
    query.awaitTermination()
    return spark.read.schema(
        "BATCH_ID bigint, LINE_NO int, RECEIVED_AT timestamp, CLAIM_ID string, reason string, bad_column string").parquet(out)


def stream_received_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the arrival counter over a folder's claim feed until caught up; returns the counts."""
    from claimflow.sources.tables import table_path

    counts, ckpt = new_work_dir(spark, "stream-counts"), new_work_dir(spark, "stream-counts-ckpt")
    run_received_counts(spark, table_path(data_dir, "claim_feed"), counts, ckpt).awaitTermination()
    return received_counts(spark, counts)


# Reference SQL (DuckDB) of the final results of both streams.
STREAM_RECEIVED_COUNTS_SQL = """
WITH f AS (SELECT BATCH_ID, RECEIVED_AT, min(RECEIVED_AT) OVER (PARTITION BY BATCH_ID) AS first FROM claim_feed)
SELECT BATCH_ID, date_trunc('hour', RECEIVED_AT) AS hour, count(*) AS lines,
       count_if(RECEIVED_AT > first + INTERVAL 1 HOUR) AS late_lines
FROM f GROUP BY ALL
"""

STREAM_FEED_QUARANTINE_SQL = f"""
WITH typed AS ({CONFORM_CLAIM_FEED_SQL}),
ids AS (SELECT CONTRACT_ID, list(DISTINCT SOURCE_SYSTEM) FILTER (WHERE SOURCE_SYSTEM IS NOT NULL) AS systems
        FROM contracts WHERE CONTRACT_ID IS NOT NULL GROUP BY CONTRACT_ID),
screened AS (
  SELECT t.*, CASE
      WHEN t.SOURCE_SYSTEM IS NULL OR t.CLAIM_ID IS NULL OR t.CONTRACT_SOURCE_SYSTEM IS NULL OR t.CONTRACT_ID IS NULL THEN 'NULL_KEY'
      WHEN t.bad_column IS NOT NULL THEN 'BAD_VALUE'
      WHEN ({SOURCE_SYSTEM_ID_SQL.replace('CLAIM_ID', 't.CLAIM_ID')}) IS NULL THEN 'BAD_CLAIM_ID'
      WHEN ids.CONTRACT_ID IS NULL THEN 'UNKNOWN_CONTRACT'
      WHEN NOT list_contains(coalesce(ids.systems, []), t.CONTRACT_SOURCE_SYSTEM) THEN 'SOURCE_MISMATCH' END AS reason
  FROM typed t LEFT JOIN ids ON t.CONTRACT_ID = ids.CONTRACT_ID)
SELECT BATCH_ID, LINE_NO, RECEIVED_AT, CLAIM_ID, reason, CASE WHEN reason = 'BAD_VALUE' THEN bad_column END AS bad_column
FROM screened WHERE reason IS NOT NULL
"""
