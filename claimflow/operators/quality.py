"""Data-quality checks that return small report DataFrames instead of asserting on the driver.

Each check is computed by one aggregation over the data (several statistics
share one pass), and its report is unpivoted on the cluster.  Only schema
checks look at metadata alone and scan nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from claimflow import schemas


def _stack(df: DataFrame, label: str, pairs: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one aggregate row of per-column figures into one row per column."""
    rows = [F.struct(F.lit(key).alias(label), *[c.alias(n) for c, n in zip(values, names)]) for key, values in pairs]
    return df.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def check_row_count(tables: dict[str, DataFrame], expected: dict[str, int | None]) -> DataFrame:
    """Row count of each table beside its control total; passed when no total is given or they agree."""
    parts = []
    for name, df in tables.items():
        exp = expected.get(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(exp).cast("bigint").alias("expected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("expected").isNull() | (F.col("expected") == F.col("row_count")))


def count_blanks(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per text column: values that are exactly '' and values that are NULL."""
    agg = df.agg(*[F.count_if(F.col(c) == "").alias(f"b_{i}") for i, c in enumerate(columns)],
                 *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)])
    pairs = [(c, [F.col(f"b_{i}"), F.col(f"n_{i}")]) for i, c in enumerate(columns)]
    return _stack(agg, "column_name", pairs, ["blanks", "nulls"]).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("blanks").cast("bigint"), F.col("nulls").cast("bigint"))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def check_unique_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key tuples that occur in two or more rows, with their row count and number of distinct full rows.

    NULL is an ordinary key value here, as in ``distinct()``.  Exact copies are
    collapsed by a map-side partial aggregation before anything is shuffled,
    so a key repeated by a large share of the rows does not flood one task.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1)


def repeated_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows minus distinct key tuples (NULL counted as a value)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("value"))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows holding NULL; passed when there are none."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)])
    out = _stack(agg, "column_name", [(c, [F.col(f"n_{i}")]) for i, c in enumerate(columns)], ["null_rows"])
    return out.select("column_name", F.col("null_rows").cast("bigint"), (F.col("null_rows") == 0).alias("passed"))


def profile_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per nullable column: NULL rows and all rows; a warning (never a failure) where there is no NULL."""
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)])
    out = _stack(agg, "column_name", [(c, [F.col(f"n_{i}"), F.col("_total")]) for i, c in enumerate(columns)], ["null_rows", "total_rows"])
    return out.select("column_name", F.col("null_rows").cast("bigint"), F.col("total_rows").cast("bigint"),
                      (F.col("null_rows") == 0).alias("warning"))


SCHEMA_REPORT = StructType([
    StructField("table_name", StringType(), True),
    StructField("column_name", StringType(), True),
    StructField("expected_type", StringType(), True),
    StructField("actual_type", StringType(), True),
    StructField("passed", BooleanType(), True),
])


def check_schema(spark: SparkSession, actual: dict[str, StructType], expected: dict[str, StructType]) -> DataFrame:
    """Every declared column present with exactly the declared type; order and extra columns are ignored.

    Full types are compared, so a decimal of another precision or scale fails.
    Only metadata is read.
    """
    rows = []
    for table, schema in expected.items():
        have = schemas.field_types(actual[table])
        for f in schema.fields:
            got = schemas.type_name(have.get(f.name))
            want = schemas.type_name(f.dataType)
            rows.append((table, f.name, want, got, got == want))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def check_decimal_scale(df: DataFrame, column: str = "CONFORMED_VALUE", scale: int = 5) -> DataFrame:
    """One row over all values: NULLs, values with more than ``scale`` places, and whether the type fits."""
    dtype = df.schema[column].dataType
    type_ok = getattr(dtype, "scale", None) == scale and dtype.typeName() == "decimal"
    c = F.col(column)
    agg = df.agg(
        F.count(c).alias("checked_rows"),
        F.count_if(c.isNull()).alias("null_rows"),
        F.count_if(c != F.round(c, scale)).alias("off_scale_rows"),
    )
    return agg.select(
        F.lit(schemas.type_name(dtype)).alias("column_type"),
        F.col("checked_rows").cast("bigint"),
        F.col("null_rows").cast("bigint"),
        F.col("off_scale_rows").cast("bigint"),
        (F.lit(type_ok) & (F.col("off_scale_rows") == 0)).alias("passed"),
    )


def _date_text(e: Column) -> Column:
    return F.date_format(e, "yyyy-MM-dd")


def _plain_text(e: Column) -> Column:
    return e.cast("string")


def check_temporal(df: DataFrame, expected: dict[str, str] | None = None) -> DataFrame:
    """Per date or time column: type, distinct values, NULLs (warnings only) and the value range as text.

    Dates render as ``yyyy-MM-dd`` and instants as ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    from claimflow.functions.temporal import utc_text

    expected = expected or {"BUSINESS_DATE": "date", "CREATION_DATE": "timestamp"}
    aggs, pairs = [], []
    for i, (name, want) in enumerate(expected.items()):
        dtype = df.schema[name].dataType
        got = schemas.type_name(dtype)
        c = F.col(name)
        text = _date_text if got == "date" else utc_text if got == "timestamp" else _plain_text
        aggs += [F.count_distinct(c).alias(f"d_{i}"), F.count_if(c.isNull()).alias(f"n_{i}"),
                 text(F.min(c)).alias(f"lo_{i}"), text(F.max(c)).alias(f"hi_{i}")]
        pairs.append((name, [F.lit(got), F.lit(got == want), F.col(f"d_{i}"), F.col(f"n_{i}"), F.col(f"lo_{i}"), F.col(f"hi_{i}")]))
    out = _stack(df.agg(*aggs), "column_name", pairs,
                 ["column_type", "type_ok", "distinct_values", "null_rows", "min_value", "max_value"])
    return out.select("column_name", "column_type", "type_ok", F.col("distinct_values").cast("bigint"),
                      F.col("null_rows").cast("bigint"), "min_value", "max_value", F.col("type_ok").alias("passed"))


GATE_REPORT = StructType([
    StructField("check_name", StringType(), True),
    StructField("column_name", StringType(), True),
    StructField("failing_rows", LongType(), True),
    StructField("severity", StringType(), True),
    StructField("passed", BooleanType(), True),
])


def not_null_rows(columns: list[str], severity: str = "error"):
    """A gate check: rows holding NULL, per column."""
    def check(df: DataFrame) -> list[Column]:
        return [F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                         F.count_if(F.col(c).isNull()).cast("bigint").alias("failing_rows"),
                         F.lit(severity).alias("severity")) for c in columns]
    return check


def decimal_scale_rows(column: str, scale: int = 5, severity: str = "error"):
    """A gate check: non-NULL values with more than ``scale`` decimal places."""
    def check(df: DataFrame) -> list[Column]:
        c = F.col(column)
        return [F.struct(F.lit("decimal_scale").alias("check_name"), F.lit(column).alias("column_name"),
                         F.count_if(c.isNotNull() & (c != F.round(c, scale))).cast("bigint").alias("failing_rows"),
                         F.lit(severity).alias("severity"))]
    return check


def validated_write(df: DataFrame, checks, write, keys: list[str] | None = None, severity: str = "error") -> DataFrame:
    """Write ``df`` with ``write`` only if every error-level check passes; return the check report.

    ``checks`` are column-builder checks (:func:`not_null_rows`,
    :func:`decimal_scale_rows`) evaluated together in one aggregation; with
    ``keys`` a uniqueness check (rows minus distinct key tuples, NULL as a
    value) is added.  ``df`` should already be materialised, so the rows
    checked are the rows written.
    """
    figures = [f for check in checks for f in check(df)]
    rows = [tuple(r) for r in df.agg(F.array(*figures).alias("_r")).first()["_r"]] if figures else []
    if keys:
        repeated = repeated_key_rows(df, keys).first()["value"]
        rows.append(("unique_key", ",".join(keys), int(repeated), severity))
    report = [(name, col, int(n), sev, int(n) == 0) for name, col, n, sev in rows]
    if all(passed for *_, sev, passed in report if sev == severity):
        write(df)
    return df.sparkSession.createDataFrame(report, GATE_REPORT)
