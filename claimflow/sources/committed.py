"""Tables in one folder that change together and never half.

Rows are first written to folders of their own.  They count from the moment a commit
lists them: a small file that names all folders of all tables, numbered one higher
than the commit before.  A run that fails leaves at most folders that no commit
lists, so readers see the tables as the last commit left them, and a second writer
that started from the same commit is refused.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflow import session

# The only part of a table that is not partitioned.
WHOLE = ""


class ConcurrentCommit(RuntimeError):
    """Somebody else changed the tables since this change began."""


@dataclass
class CommittedTables:
    """Each table is a set of parts, by the value of its partition column; a part may have several folders."""

    spark: SparkSession
    root: str

    def _version(self) -> int:
        return max((int(name.removesuffix(".json")) for name in session.folder_names(self.spark, f"{self.root}/_commits") if name.endswith(".json") and name[0] != "."), default=0)

    def state(self) -> dict:
        """What the last commit lists: ``tables`` (schema and folders of each) and ``notes``."""
        version = self._version()
        state = {"tables": {}, "notes": {}} if not version else json.loads(session.read_text(self.spark, f"{self.root}/_commits/{version:010d}.json"))
        return state | {"version": version}

    def read(self, table: str, schema: StructType | None = None, state: dict | None = None, parts: list | None = None) -> DataFrame:
        """The rows of a table, or of some of its ``parts``; ``schema`` is that of a table never written."""
        known = (state or self.state())["tables"].get(table)
        if known is None:
            return self.spark.createDataFrame([], schema)
        folders = [f for part, found in known["folders"].items() if parts is None or part in map(str, parts) for f in found]
        return self._rows(table, folders, StructType.fromJson(known["schema"]))

    def _rows(self, table: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*[f"{self.root}/{table}/{f}" for f in folders])
        return rows.select(*schema.fieldNames())

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Collects changes and commits them together at the end of the ``with`` block, unless it fails."""
        change = Change(self, copy.deepcopy(self.state()))
        try:
            yield change
        except BaseException:
            change.undo()
            raise
        before = change.state.pop("version")
        if not session.write_new_text(self.spark, f"{self.root}/_commits/{before + 1:010d}.json", json.dumps(change.state)):
            change.undo()
            raise ConcurrentCommit(f"{self.root} was changed since commit {before}")


@dataclass
class Change:
    tables: CommittedTables
    # The state that the commit will record.
    state: dict
    written: list[str] = field(default_factory=list)

    def add(self, table: str, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write rows as a further folder of their parts; returns them read back."""
        spark, name = self.tables.spark, f"part={uuid.uuid4().hex[:12]}"
        path = f"{self.tables.root}/{table}/{name}"
        session.own(path)
        self.written.append(path)
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(path)
        known = self.state["tables"].setdefault(table, {"folders": {}})
        known["schema"] = json.loads(rows.schema.json())
        if partition_by:
            found = {part.split("=", 1)[1]: f"{name}/{part}" for part in session.folder_names(spark, path) if part.startswith(f"{partition_by}=")}
        else:
            found = {WHOLE: name}
        for part, folder in found.items():
            known["folders"].setdefault(part, []).append(folder)
        return self.tables._rows(table, list(found.values()), rows.schema)

    def drop(self, table: str, parts: list | None = None) -> None:
        """Leave parts, or all of a table, out of the next commit; their files stay for those who still read them."""
        folders = self.state["tables"].get(table, {"folders": {}})["folders"]
        for part in list(folders) if parts is None else map(str, parts):
            folders.pop(part, None)

    def undo(self) -> None:
        """Remove what was written for a change that is not committed."""
        for folder in self.written:
            session.remove_owned(self.tables.spark, folder)
