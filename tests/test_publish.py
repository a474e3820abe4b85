"""Sinks: lossless round trips in JSON, Parquet and CSV, and replacement of the target folder."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from claimflow import schemas
from claimflow.plans import publish as q
from claimflow.session import new_work_dir
from claimflow.sources import sinks
from tests.conftest import assert_same, duck_for, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query", [q.write_transactions_json, q.write_transactions_parquet, q.write_transactions_csv],
                         ids=["json", "parquet", "csv"])
def test_round_trip_equals_store(spark, request, folder, query):
    path = request.getfixturevalue(folder)
    out = query(spark, path)
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in schemas.STORE_SCHEMA.fields]
    assert_same(out, duck_for(path), q.STORED_ROWS_SQL)


# Made-up rows covering empty text, NULLs, extreme money and sub-second instants.
EDGE_ROWS = [
    ("", 1, 7, "Private", "", Decimal("99999999999.99999"), date(2020, 2, 29),
     datetime(2021, 3, 28, 1, 30, 0, 123456), datetime(2025, 1, 1, 0, 0, 0, 1), "", 1),
    (None, None, None, None, None, None, None, None, None, None, None),
    ("Europe 3", -5, -2147483648, "Unknown", "UNKNOWN", Decimal("-0.00001"), date(1, 1, 1),
     datetime(1970, 1, 1), datetime(2099, 12, 31, 23, 59, 59, 999999), "a,b\"c\n", 2),
    ("Direct ", 3, 0, " 2", " ", Decimal("0"), None, None, None, "N", 3),
]


@pytest.mark.parametrize("writer,reader", [(sinks.write_json, sinks.read_json), (sinks.write_csv, sinks.read_csv),
                                           (sinks.write_parquet, sinks.read_parquet)], ids=["json", "csv", "parquet"])
def test_edge_rows_survive(spark, writer, reader):
    df = spark.createDataFrame(EDGE_ROWS, schemas.STORE_SCHEMA)
    out = new_work_dir(spark, "t-edge")
    writer(df, out)
    writer(df, out)
    back = reader(spark, out, schemas.STORE_SCHEMA)
    assert spark_rows(back) == spark_rows(df)
