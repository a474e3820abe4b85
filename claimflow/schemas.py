"""Declared schemas and keys of the claim, contract and transaction tables.

Every input column is nullable, keys included: the source systems deliver NULLs
everywhere and the checks in :mod:`claimflow.operators.quality` report them
instead of relying on the storage layer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(16, 5)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONTRACT_SCHEMA = _schema(
    ("SOURCE_SYSTEM", StringType()),
    ("CONTRACT_ID", LongType()),
    ("CONTRACT_TYPE", StringType()),
    ("INSURED_PERIOD_FROM", DateType()),
    ("INSURED_PERIOD_TO", DateType()),
    ("CREATION_DATE", TimestampType()),
)

CLAIM_SCHEMA = _schema(
    ("SOURCE_SYSTEM", StringType()),
    ("CLAIM_ID", StringType()),
    ("CONTRACT_SOURCE_SYSTEM", StringType()),
    ("CONTRACT_ID", LongType()),
    ("CLAIM_TYPE", StringType()),
    ("DATE_OF_LOSS", DateType()),
    ("AMOUNT", MONEY),
    ("CREATION_DATE", TimestampType()),
)

TRANSACTION_SCHEMA = _schema(
    ("CONTRACT_SOURCE_SYSTEM", StringType()),
    ("CONTRACT_SOURCE_SYSTEM_ID", LongType()),
    ("SOURCE_SYSTEM_ID", IntegerType()),
    ("TRANSACTION_TYPE", StringType()),
    ("TRANSACTION_DIRECTION", StringType()),
    ("CONFORMED_VALUE", MONEY),
    ("BUSINESS_DATE", DateType()),
    ("CREATION_DATE", TimestampType()),
    ("SYSTEM_TIMESTAMP", TimestampType()),
    ("NSE_ID", StringType()),
)

# The transaction store: the ten transaction columns plus the load that wrote the row.
STORE_SCHEMA = StructType(TRANSACTION_SCHEMA.fields + [StructField("BATCH_ID", LongType(), True)])

# Raw text feeds: every business column arrives as text.
CONTRACT_FEED_SCHEMA = _schema(*[(f.name, StringType()) for f in CONTRACT_SCHEMA.fields])
CLAIM_FEED_SCHEMA = StructType(
    [
        StructField("BATCH_ID", LongType(), True),
        StructField("RECEIVED_AT", TimestampType(), True),
        StructField("LINE_NO", IntegerType(), True),
    ]
    + [StructField(f.name, StringType(), True) for f in CLAIM_SCHEMA.fields]
)

BATCH_LOG_SCHEMA = _schema(
    ("BATCH_ID", LongType()),
    ("ATTEMPT", IntegerType()),
    ("STATUS", StringType()),
    ("LOGGED_AT", TimestampType()),
    ("SOURCE_FILE", StringType()),
)

# Row counts announced by the senders, per claim batch or full extract.
CONTROL_TOTALS_SCHEMA = _schema(
    ("TABLE_NAME", StringType()),
    ("BATCH_ID", LongType()),
    ("EXPECTED_ROWS", LongType()),
    ("SENT_AT", TimestampType()),
)

CONTRACT_KEY = ["SOURCE_SYSTEM", "CONTRACT_ID"]
CLAIM_KEY = ["SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM", "CONTRACT_ID"]
TRANSACTION_KEY = ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID"]

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
# Columns whose values decide whether two transactions with one key agree; the
# processing time differs between runs and never makes a conflict.
PAYLOAD_COLUMNS = [c for c in TRANSACTION_COLUMNS if c != "SYSTEM_TIMESTAMP"]
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]


def type_name(dtype: DataType | None) -> str | None:
    """Short SQL notation of a type, e.g. ``decimal(16,5)``; ``None`` for a missing column."""
    return None if dtype is None else dtype.simpleString()


def field_types(schema: StructType) -> dict[str, DataType]:
    return {f.name: f.dataType for f in schema.fields}
