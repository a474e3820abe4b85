"""The transaction store and the loader's run log.

A store is read from earlier locations (read-only, e.g. the rows posted by previous
systems) and from its own tables, which change by commits (see
:mod:`claimflow.sources.committed`): active rows, archived rows, rows of withdrawn batches,
and in quarantine the rejected lines and the conflicts of each batch.  One commit records
all that a load, an archive run, a retry or a withdrawal changes, so whatever step fails, every row is held
once, and rows of an attempt that did not finish are never seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.session import path_exists
from claimflow.sources.committed import Change, CommittedTables

ACTIVE, ARCHIVED, WITHDRAWN, REJECTED, CONFLICTS = "active", "archived", "withdrawn", "rejected", "conflicts"


def _union(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    # The declared schema also reads a folder that holds no data file yet.
    frames = [spark.read.schema(schema).parquet(p).select(*[f.name for f in schema.fields])
              for p in paths if path_exists(spark, p)]
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class TransactionStore:
    spark: SparkSession
    root: str
    sources: list[str] = field(default_factory=list)

    @property
    def tables(self) -> CommittedTables:
        return CommittedTables(self.spark, self.root)

    def _without(self, rows: DataFrame, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return rows
        # One row per batch: bounded, so broadcast.
        ids = self.spark.createDataFrame([(int(b),) for b in batch_ids], "BATCH_ID bigint")
        return rows.join(F.broadcast(ids), "BATCH_ID", "left_anti").select(*schemas.STORE_COLUMNS)

    def read(self, state: dict | None = None) -> DataFrame:
        """Active rows: this store's own, and those of earlier locations whose batches it has not taken over."""
        state = state or self.tables.state()
        own = self.tables.read(ACTIVE, schemas.STORE_SCHEMA, state)
        if not self.sources:
            return own
        return self._without(_union(self.spark, self.sources, schemas.STORE_SCHEMA), state["notes"].get("taken_over", [])).unionByName(own)

    def archived(self) -> DataFrame:
        return self.tables.read(ARCHIVED, schemas.STORE_SCHEMA)

    def withdrawn(self) -> DataFrame:
        return self.tables.read(WITHDRAWN, schemas.STORE_SCHEMA)

    def history(self, exclude_batches: list[int] | None = None) -> DataFrame:
        """Every row held, archived ones included, optionally without some batches' own rows."""
        return self._without(self.read().unionByName(self.archived()), exclude_batches or [])

    def take_over(self, change: Change, batch_ids: list[int]) -> None:
        """From this change on, the store alone says what it holds of these batches."""
        notes = change.state["notes"]
        notes["taken_over"] = sorted({*notes.get("taken_over", []), *map(int, batch_ids)})

    def append(self, rows: DataFrame) -> None:
        """Write rows as what this store itself holds of their batches."""
        with self.tables.change() as change:
            batches = [r.BATCH_ID for r in change.add(ACTIVE, rows.select(*schemas.STORE_COLUMNS), "BATCH_ID").select("BATCH_ID").distinct().collect()]
            folders = change.state["tables"][ACTIVE]["folders"]
            folders.update({str(b): folders[str(b)][-1:] for b in batches})

    def append_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Add the new transactions of ``rows`` as batch ``batch_id``; a batch id already stored changes nothing.

        ``rows`` are incoming transactions (ten columns); repeats collapse, keys
        already stored (archives included) and keys with rival values are left
        out.  Returns whether anything was written.
        """
        from claimflow.operators import batches, dedup

        history = self.history()
        if history.where(F.col("BATCH_ID") == F.lit(batch_id)).limit(1).count():
            return False
        self.append(batches.tag_batch(dedup.new_transactions(rows, history), batch_id))
        return True


@dataclass
class RunLog:
    spark: SparkSession
    root: str
    sources: list[str] = field(default_factory=list)

    def read(self) -> DataFrame:
        return _union(self.spark, self.sources + [self.root], schemas.BATCH_LOG_SCHEMA)

    def record(self, entries: list[tuple[int, int, str, str]]) -> None:
        """Append (BATCH_ID, ATTEMPT, STATUS, SOURCE_FILE) entries stamped with the current time."""
        now = datetime.now(timezone.utc)
        rows = [(int(b), int(a), s, now, f) for b, a, s, f in entries]
        if rows:
            self.spark.createDataFrame(rows, schemas.BATCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.root)
