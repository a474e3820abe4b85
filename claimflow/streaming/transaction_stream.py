"""Turning claims into transactions as claim and contract lines land, in either order.

Both feeds are read as one stream.  Contract keys seen so far, claims whose contract
has not landed yet, and the transactions made are kept as tables that change with one
commit per micro-batch (see :mod:`claimflow.sources.committed`).  A micro-batch that
is run again after a stop finds its number in the last commit and changes nothing.
Only waiting claims are carried along, however long they wait, and Spark plans every
micro-batch's joins by size, so a contract with very many claims is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow import schemas
from claimflow.functions import claim_ids
from claimflow.operators import transform as tx
from claimflow.plans.reports import CONFORM_CLAIM_FEED_SQL, CONFORM_CONTRACT_FEED_SQL
from claimflow.plans.transform import SOURCE_SYSTEM_ID_SQL
from claimflow.session import new_work_dir
from claimflow.sources import feeds
from claimflow.sources.committed import WHOLE, CommittedTables
from claimflow.streaming.feed_stream import read_lines

KNOWN, WAITING, MATCHED = "known_contracts", "waiting_claims", "transactions"
LINE = ["BATCH_ID", "LINE_NO", "RECEIVED_AT"]
# Folders of contract keys after which they are written together again.
MOST_FOLDERS = 64


def _columns() -> list[F.Column]:
    """A matched claim line as a transaction, without a processing time."""
    columns = zip(schemas.TRANSACTION_COLUMNS, tx.transaction_columns(contract_id="CONTRACT_ID"))
    return [*map(F.col, LINE), *[column for name, column in columns if name != "SYSTEM_TIMESTAMP"]]


def match_lines(tables: CommittedTables, claims: DataFrame, contracts: DataFrame, epoch: int) -> None:
    """Add the lines of one micro-batch: match claims whose contract has landed, keep the others waiting."""
    state = tables.state()
    if state["notes"].get("epoch", -1) >= epoch:
        return
    typed = feeds.conform_claim_feed(claims).where("bad_column IS NULL").dropna(subset=schemas.CLAIM_KEY)
    usable = typed.where(claim_ids.source_system_id("CLAIM_ID").isNotNull()).drop("bad_column")
    keys = feeds.conform_contract_feed(contracts).where("bad_column IS NULL").dropna(subset=schemas.CONTRACT_KEY)
    keys = keys.select(F.col("SOURCE_SYSTEM").alias("CONTRACT_SOURCE_SYSTEM"), "CONTRACT_ID").distinct()
    known = tables.read(KNOWN, keys.schema, state)
    with tables.change() as change:
        full = len(state["tables"].get(KNOWN, {"folders": {}})["folders"].get(WHOLE, [])) >= MOST_FOLDERS
        if full:
            change.drop(KNOWN)
        added = change.add(KNOWN, known.union(keys).distinct() if full else keys.join(known, keys.columns, "left_anti"))
        known = added if full else known.union(added)
        waiting = usable.unionByName(tables.read(WAITING, usable.schema, state))
        change.add(MATCHED, waiting.join(known, keys.columns, "left_semi").select(*_columns()))
        change.drop(WAITING)
        change.add(WAITING, waiting.join(known, keys.columns, "left_anti").select(usable.columns))
        change.state["notes"]["epoch"] = epoch


def run_matching(spark: SparkSession, claim_location: str, contract_location: str, root: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that adds transactions to the tables in ``root``; returns the streaming query.

    Start it again with the same ``root`` and ``checkpoint_dir`` to go on after a stop.
    """
    def lines(location: str, schema: StructType, feed: str) -> DataFrame:
        return read_lines(spark, location, schema, max_files_per_trigger).select(F.lit(feed).alias("feed"), F.struct(*schema.fieldNames()).alias(feed))

    claims = lines(claim_location, schemas.CLAIM_FEED_SCHEMA, "claims")
    both = claims.unionByName(lines(contract_location, schemas.CONTRACT_FEED_SCHEMA, "contracts"), allowMissingColumns=True)

    def match(batch: DataFrame, epoch: int) -> None:
        of = lambda feed: batch.where(F.col("feed") == feed).select(f"{feed}.*")
        match_lines(CommittedTables(batch.sparkSession, root), of("claims"), of("contracts"), epoch)

    writer = both.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_feeds_to_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over a folder's two feeds until caught up; returns the transactions."""
    from claimflow.sources.tables import table_path

    root = new_work_dir(spark, "transaction-stream")
    run_matching(spark, table_path(data_dir, "claim_feed"), table_path(data_dir, "contract_feed"), root, new_work_dir(spark, "transaction-stream-ckpt")).awaitTermination()
    return CommittedTables(spark, root).read(MATCHED, spark.createDataFrame([], schemas.CLAIM_FEED_SCHEMA).select(*_columns()).schema)


STREAM_FEEDS_TO_TRANSACTIONS_SQL = f"""
WITH claims AS (SELECT * FROM ({CONFORM_CLAIM_FEED_SQL}) WHERE bad_column IS NULL AND SOURCE_SYSTEM IS NOT NULL),
contracts AS (SELECT DISTINCT SOURCE_SYSTEM, CONTRACT_ID FROM ({CONFORM_CONTRACT_FEED_SQL}) WHERE bad_column IS NULL),
mapped AS (SELECT BATCH_ID, LINE_NO, RECEIVED_AT, CONTRACT_SOURCE_SYSTEM AS claimed, CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID, {SOURCE_SYSTEM_ID_SQL} AS SOURCE_SYSTEM_ID,
  CASE CLAIM_TYPE WHEN '2' THEN 'Corporate' WHEN '1' THEN 'Private' ELSE 'Unknown' END AS TRANSACTION_TYPE,
  CASE WHEN starts_with(CLAIM_ID, 'CL') THEN 'COINSURANCE' WHEN starts_with(CLAIM_ID, 'RX') THEN 'REINSURANCE' ELSE 'UNKNOWN' END AS TRANSACTION_DIRECTION,
  AMOUNT AS CONFORMED_VALUE, DATE_OF_LOSS AS BUSINESS_DATE, date_trunc('second', CREATION_DATE) AS CREATION_DATE,
  md4_hex(regexp_replace(CLAIM_ID, '^[A-Z_]+', '')) AS NSE_ID FROM claims)
SELECT BATCH_ID, LINE_NO, RECEIVED_AT, 'Europe 3' AS CONTRACT_SOURCE_SYSTEM, m.* EXCLUDE (BATCH_ID, LINE_NO, RECEIVED_AT, claimed)
FROM mapped m JOIN contracts c ON m.claimed = c.SOURCE_SYSTEM AND m.CONTRACT_SOURCE_SYSTEM_ID = c.CONTRACT_ID
WHERE SOURCE_SYSTEM_ID IS NOT NULL
"""
