"""MD4 kernel against RFC 1320 and published vectors, in Python and in Spark."""

from __future__ import annotations

import pyarrow as pa
import pytest

from claimflow.functions.digest import md4_hex, md4_hex_array, md4_hex_col

RFC_1320 = {
    "": "31d6cfe0d16ae931b73c59d7e0c089c0",
    "a": "bde52cb31de33e46245e05fbdbd6fb24",
    "abc": "a448017aaf21d8525fc10ae87aa6729d",
    "message digest": "d9130a8164549fe818874806e1c7014b",
    "abcdefghijklmnopqrstuvwxyz": "d79e1c308aa5bbcdeea8ed63df412da9",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "043f8582f241db351ce627e153e7f0e4",
    "1234567890" * 8: "e33b4ddc9c38f2199c3e7b164fcc0536",
}
# Digests of zero-padded and plain claim numbers.
CLAIM_NUMBERS = {"007": "7a2f0fd06a0e6979e4bb4317184b2306", "7": "a625dc5810d8b724dd57df6f78426fe8"}


@pytest.mark.parametrize("text,digest", list(RFC_1320.items()) + list(CLAIM_NUMBERS.items()))
def test_vectors(text, digest):
    assert md4_hex(text) == digest


def test_block_boundaries_agree_with_one_at_a_time():
    values = ["x" * n for n in range(0, 140)] + ["héllo wörld €", None]
    batch = md4_hex_array(pa.array(values)).to_pylist()
    assert batch == [md4_hex(v) for v in values]
    assert batch[-1] is None
    assert len(set(batch[:-1])) == len(batch) - 1


def test_sliced_arrow_input():
    arr = pa.array(["abc", "", None, "a"])[1:]
    assert md4_hex_array(arr).to_pylist() == [RFC_1320[""], None, RFC_1320["a"]]


def test_spark_column(spark):
    df = spark.createDataFrame([(k,) for k in list(RFC_1320)] + [(None,)], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", md4_hex_col("s").alias("d")).collect()}
    assert got[None] is None
    assert all(got[k] == v for k, v in RFC_1320.items())


def test_inline_sql_matches_kernel():
    import duckdb

    from claimflow.functions.digest import inline_md4

    values = ["", "abc", "x" * 56, "x" * 119, "héllo", "a'b(c)"]
    con = duckdb.connect()
    con.execute("CREATE TABLE v AS SELECT * FROM (VALUES " + ", ".join("(?)" for _ in values) + ") t(s)", values)
    sql = inline_md4("SELECT s, md4_hex(concat(s, '')) AS d, 'md4_hex(' AS note FROM v")
    rows = dict((s, d) for s, d, _ in con.execute(sql).fetchall())
    assert rows == {v: md4_hex(v) for v in values}
