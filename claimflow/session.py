"""Session settings and the shared work folder of a run.

Intermediate tables, quarantine areas and stream checkpoints live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the
session.  Only a local session with no such setting gets a fresh temporary
folder of its own, because on a cluster a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs of this package at any scale: adaptive execution
# re-plans joins and partition counts at run time and splits skewed join
# partitions (one master contract may carry a large share of all claims);
# sessions in UTC make day boundaries and text renderings of instants stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # The digest UDF has a fixed cost per Arrow batch; larger batches amortise it.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "65536",
}

_owned_paths: set[str] = set()


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="claimflow-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one step of one run.

    The path is remembered as made by this process, which is what allows
    :func:`remove_owned` to delete inside it later in the same run.
    """
    path = f"{checkpoint_root(spark)}/claimflow/{name}-{uuid.uuid4().hex[:12]}"
    _owned_paths.add(path)
    return path


# Folders staged in the innermost open scope; each thread has scopes of its own.
_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def stage(df, name: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet to a fresh work folder and return it read back.

    Later steps read the written files instead of recomputing the lineage
    (here: the digest UDF and the joins before it), and a lost executor
    costs only the tasks after this point.  Inside :func:`scratch` the folder
    is removed when the scope ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if (scope := _scratch_scope.get()) is not None:
        scope.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession):
    """Remove the folders staged inside the ``with`` block when it ends.

    For eager jobs only: nothing returned from the block may still read a
    staged folder.
    """
    paths: list[str] = []
    outer = _scratch_scope.set(paths)
    try:
        yield paths
    finally:
        _scratch_scope.reset(outer)
        for path in paths:
            remove_owned(spark, path)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """:func:`stage` what ``build`` returns, and remove the folders that it staged on the way."""
    with scratch(spark) as paths:
        result = stage(build(), name)
        kept = paths.pop()
    if (scope := _scratch_scope.get()) is not None:
        scope.append(kept)
    return result


def spread(df: DataFrame, columns: list[str]) -> DataFrame:
    """Deal the rows over all shuffle partitions by ``columns``, for a ``distinct()`` on them that follows a join.

    Right after the join, one task would collect the distinct rows of a hot join key in its memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def own(path: str) -> None:
    """Remember a folder that this run is about to make, which allows :func:`remove_owned` to delete it."""
    _owned_paths.add(path.rstrip("/"))


def is_owned(path: str) -> bool:
    path = path.rstrip("/")
    return any(path == root or path.startswith(root + "/") for root in _owned_paths)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def path_is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def remove_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder this run made itself; any other path is refused."""
    if not is_owned(path):
        raise PermissionError(f"refusing to delete {path}: it was not created by this run")
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, sorted; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, read by the driver."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that is there whole or not at all; false if the path is taken."""
    fs, target = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex[:12]}.draft")
    stream = fs.create(draft, False)
    stream.write(text.encode())
    stream.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False
