"""Schemas of the raw feeds, the silver tables and the break tables, plus the break labels."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

# Reason labels written on break rows. The two "other" labels only appear when a rule's
# labelling runs on rows that its filter would have kept out.
MISSING_IN_INTERNAL = "Missing in Internal"
MISSING_IN_GATEWAY = "Missing in Gateway"
AMOUNT_MISMATCH = "Amount Mismatch"
OTHER_DISCREPANCY = "Other Discrepancy"
OTHER = "Other"

RAW_LEDGER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

RAW_SETTLEMENT = T.StructType(
    [
        T.StructField("settlement_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("settled_amount", T.StringType()),
        T.StructField("fee", T.StringType()),
        T.StructField("timestamp_est", T.StringType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

SILVER_LEDGER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

SILVER_SETTLEMENT = T.StructType(
    [
        T.StructField("settlement_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("settled_amount", MONEY),
        T.StructField("fee", MONEY),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# The fixed warehouse tables: the ledger table keeps four columns, the settlement table five.
INTERNAL_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("timestamp_utc", T.TimestampType()),
    ]
)

GATEWAY_SETTLEMENTS = T.StructType(
    [
        T.StructField("settlement_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("settled_amount", MONEY),
        T.StructField("fee", MONEY),
        T.StructField("timestamp_utc", T.TimestampType()),
    ]
)

KEY_RULE_BREAKS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("internal_amount", MONEY),
        T.StructField("gateway_amount", MONEY),
        T.StructField("gateway_fee", MONEY),
        T.StructField("discrepancy_reason", T.StringType()),
        T.StructField("reconciled_at", T.TimestampType()),
    ]
)

# The merged pairing of both feeds, which is also the layout of the break snapshot.
MERGED_PAIRS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("settlement_id", T.StringType()),
        T.StructField("settled_amount", MONEY),
        T.StructField("fee", MONEY),
        T.StructField("settlement_timestamp", T.TimestampType()),
    ]
)

SNAPSHOT_ORDER = [
    "order_id",
    "settlement_id",
    "amount",
    "settled_amount",
    "fee",
    "user_id",
    "order_timestamp",
    "settlement_timestamp",
]


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
