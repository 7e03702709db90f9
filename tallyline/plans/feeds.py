"""Test feeds generated from real ledger and settlement tables.

Controls can then be tested on production-sized data with faults whose number and kind are
known: every injected fault should come back as a break of the matching reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions.times import format_utc_z
from tallyline.operators import synth
from tallyline.plans.pipeline import Layout
from tallyline.plans.tables import silver_ledger, silver_settlements
from tallyline.schemas import MONEY
from tallyline.session import new_work_dir
from tallyline.sources.files import read_feed_csv, write_feed_csv

SEED = 42

MOCK_SETTLEMENT_FEED = T.StructType(
    [
        T.StructField("settlement_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("settled_amount", MONEY),
        T.StructField("fee", MONEY),
        T.StructField("timestamp_est", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)


def derive_settlements(spark: SparkSession, root: str) -> DataFrame:
    """The expected settlement for every usable ledger row, in the raw feed layout."""
    return synth.expected_settlement_feed(silver_ledger(spark, root), seed=SEED)


def inject_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The normalized settlement feed with the three faults injected at 5%."""
    cols = ["settlement_id", "order_id", "settled_amount", "fee", "timestamp_utc"]
    return synth.inject_anomalies(silver_settlements(spark, root).select(*cols), seed=SEED)


def write_mock_feeds(ledger: DataFrame, out: Layout, rate: float, seed: int) -> None:
    """Write the usable ledger rows and their faulted settlement feed as CSV with headers."""
    usable = ledger.filter(
        F.col("order_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("timestamp_utc").isNotNull()
    )
    write_feed_csv(
        usable.select(
            "order_id",
            "user_id",
            F.col("amount").cast("string").alias("amount"),
            format_utc_z("timestamp_utc").alias("timestamp_utc"),
        ),
        out.bronze_ledger,
    )
    write_feed_csv(synth.mock_settlement_feed(ledger, rate, seed), out.bronze_settlements)


def mock_feed_generation(spark: SparkSession, root: str) -> DataFrame:
    """Mock feeds made from the ledger and written as CSV; the settlement feed as read back."""
    out = Layout(new_work_dir(spark, "mock-feeds"))
    write_mock_feeds(silver_ledger(spark, root), out, synth.DEFAULT_RATE, SEED)
    return read_feed_csv(spark, out.bronze_settlements, MOCK_SETTLEMENT_FEED, multi_line=True)
