"""Typed loads: schema checked before reading, extra columns dropped, no shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimflow import schemas, session
from claimflow.session import new_work_dir, path_exists, stage, stage_result
from claimflow.sources import sinks, tables
from claimflow.sources.extracts import import_extract


def test_load_fails_on_missing_or_retyped_column(spark, sf0001):
    claims = spark.read.parquet(tables.table_path(sf0001, "claims"))
    missing = new_work_dir(spark, "t-missing-col")
    claims.drop("CLAIM_TYPE").write.parquet(missing)
    with pytest.raises(tables.SchemaMismatch, match="CLAIM_TYPE: missing"):
        tables.load_claims(spark, missing)
    retyped = new_work_dir(spark, "t-retyped-col")
    claims.withColumn("AMOUNT", F.col("AMOUNT").cast("double")).write.parquet(retyped)
    with pytest.raises(tables.SchemaMismatch, match="AMOUNT: double instead of decimal"):
        tables.load_claims(spark, retyped)


def test_load_drops_extra_columns_and_keeps_text(spark, sf0001):
    claims = spark.read.parquet(tables.table_path(sf0001, "claims"))
    extra = new_work_dir(spark, "t-extra-col")
    claims.withColumn("NOTE", F.lit("x")).write.parquet(extra)
    loaded = tables.load_claims(spark, extra)
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in schemas.CLAIM_SCHEMA]
    assert loaded.count() == claims.count()
    assert loaded.where(F.col("CLAIM_TYPE") == "").count() == claims.where(F.col("CLAIM_TYPE") == "").count()


def test_csv_source_is_read_with_declared_schema(spark, sf0001):
    contracts = spark.read.parquet(tables.table_path(sf0001, "contracts"))
    folder = new_work_dir(spark, "t-csv-contracts")
    contracts.write.option("header", "true").csv(folder)
    loaded = tables.load_contracts(spark, folder, fmt="csv", options={"header": "true"})
    assert [f.dataType for f in loaded.schema] == [f.dataType for f in schemas.CONTRACT_SCHEMA]
    assert loaded.count() == contracts.count()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_sources_are_checked_and_matched_by_name(spark, fmt):
    rows = [(" A", 1, "", "2020-01-31"), ("B\n\"b\"", 2, None, None), (None, None, 'x,"y', "2021-02-01")]
    contracts = (spark.createDataFrame(rows, "SOURCE_SYSTEM string, CONTRACT_ID long, CONTRACT_TYPE string, day string")
                 .select("*", F.to_date("day").alias("INSURED_PERIOD_FROM"), F.to_date("day").alias("INSURED_PERIOD_TO"),
                         F.lit("2021-03-28 02:30:00.123456").cast("timestamp").alias("CREATION_DATE")).drop("day"))

    def written(df):
        folder = new_work_dir(spark, "t-text")
        df.coalesce(1).write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").format(fmt).save(folder)
        return folder

    loaded = tables.load_contracts(spark, written(contracts.select(*reversed(contracts.columns))), fmt=fmt)
    assert loaded.schema.names == contracts.columns
    assert sorted(map(str, loaded.collect())) == sorted(map(str, contracts.collect()))
    with pytest.raises(tables.SchemaMismatch, match="CONTRACT_TYPE: missing"):
        tables.load_contracts(spark, written(contracts.drop("CONTRACT_TYPE")), fmt=fmt)
    unreadable = written(contracts.withColumn("CONTRACT_ID", F.concat(F.lit("C-"), "CONTRACT_ID")))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        tables.load_contracts(spark, unreadable, fmt=fmt).collect()


def test_loading_does_not_shuffle(spark, sf0001):
    plan = tables.load_claims(spark, tables.table_path(sf0001, "claims"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_only_the_result_of_a_staged_step_stays(spark):
    on_the_way = []

    def build():
        inner = stage_result(spark, lambda: stage(spark.range(5), "t-first"), "t-second")
        on_the_way.extend(inner.inputFiles())
        return inner.where("id > 2")

    result = stage_result(spark, build, "t-third")
    assert sorted(r.id for r in result.collect()) == [3, 4]
    assert on_the_way and not any(path_exists(spark, path) for path in on_the_way)


def test_refused_extract_leaves_no_copy(spark, monkeypatch):
    table = spark.createDataFrame([("S", 1, "Direct", None, None, None)], schemas.CONTRACT_SCHEMA)
    source, target = session.new_work_dir(spark, "t-extract"), session.new_work_dir(spark, "t-imported")
    sinks.write_csv(table.withColumn("CONTRACT_ID", F.lit("C-1")), source, **sinks.GZIP_OPTIONS)
    made = []
    monkeypatch.setattr(session, "new_work_dir", lambda spark, name, make=session.new_work_dir: made.append(name) or make(spark, name))
    assert import_extract(spark, source, "csv", schemas.CONTRACT_SCHEMA, target) == ("REFUSED", [], 1, 0)
    assert not made and not session.path_exists(spark, target)
