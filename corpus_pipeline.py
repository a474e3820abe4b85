"""Turns raw documents into shards of training text.

Each stage takes the session, the documents that the one before it kept, and the
data folder, and returns a DataFrame.  All but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm.decontamination import drop_contaminated
from claimflow.llm.language_id import drop_unidentified, train_language_model
from claimflow.llm.near_dedup import drop_near_duplicates
from claimflow.llm.sharding import with_shards
from claimflow.llm.source_mix import mix_documents
from claimflow.session import stage_result
from claimflow.sources.tables import table_path

SHARDS = 16


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are in no language the labelled ones are in."""
    return drop_unidentified(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents with passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources get their target weights."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard of each document."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("language", identify),
    ("near_duplicates", deduplicate),
    ("benchmark", decontaminate),
    ("mix", mix),
    ("shards", shard),
]


def _kept_by(stages: list, spark: SparkSession, data_dir: str) -> DataFrame:
    """What the ``stages`` leave of the documents.  Only the last one's result stays on disk."""
    if not stages:
        return spark.read.parquet(table_path(data_dir, "documents"))
    *before, (name, function) = stages
    return stage_result(spark, lambda: function(spark, _kept_by(before, spark, data_dir), data_dir), f"corpus-{name}")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next one reads it."""
    name, function = STAGES[-1]
    return function(spark, _kept_by(STAGES[:-1], spark, data_dir), data_dir)
