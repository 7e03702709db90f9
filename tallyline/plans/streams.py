"""Streaming jobs over landed feed files, each run as a sequence of restarts.

The feeds land in two deliveries (files covering the first twenty business days, then the rest),
and each streaming query is started, run until it has read all landed files, stopped, and
started again from its checkpoint after the next delivery. A last start after a heartbeat row
lets event time pass every row. The result is what the query's sink holds at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.tables import (
    NORMALIZED_FEEDS_SQL,
    NORMALIZED_SETTLEMENTS_SQL,
    feed_batches,
    raw_ledger,
    raw_settlements,
)
from tallyline.session import new_work_dir
from tallyline.streaming import corrections
from tallyline.streaming import reconcile as rs

FIRST_DELIVERY_DAYS = 20


def _deliveries(spark: SparkSession, root: str, feed: DataFrame) -> list[DataFrame]:
    """The feed split into two deliveries by the business date in each row's batch id."""
    first_day = feed_batches(spark, root).agg(F.min("business_date")).first()[0]
    cut = F.lit(first_day).cast("date") + F.expr(f"INTERVAL {FIRST_DELIVERY_DAYS} DAYS")
    cut_number = F.date_format(cut, "yyyyMMdd").cast("long")
    file_day = F.floor(F.col("batch_id") / 100)
    return [feed.filter(file_day < cut_number), feed.filter(~(file_day < cut_number))]


def _land(df: DataFrame, landing: str) -> None:
    df.write.mode("append").parquet(landing)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class _Landing:
    """Landing folders and query folders of one streaming run."""

    def __init__(self, spark: SparkSession, name: str):
        base = new_work_dir(spark, name)
        self.ledger = f"{base}/landing/ledger"
        self.settlements = f"{base}/landing/settlements"
        self.out = f"{base}/out"
        self.view = f"{base}/view"
        self.checkpoint = f"{base}/checkpoints/main"
        self.view_checkpoint = f"{base}/checkpoints/view"


def streaming_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Settlements streamed into silver over two deliveries and three starts."""
    run = _Landing(spark, "stream-ingest")
    for part in _deliveries(spark, root, raw_settlements(spark, root)):
        _land(part, run.settlements)
        _run(rs.ingest_settlements(
            rs.read_settlement_stream(spark, run.settlements), run.out, run.checkpoint
        ))
    _run(rs.ingest_settlements(
        rs.read_settlement_stream(spark, run.settlements), run.out, run.checkpoint
    ))
    return spark.read.parquet(run.out)


def _reconcile_stream(spark: SparkSession, root: str, run: _Landing) -> None:
    ledger_parts = _deliveries(spark, root, raw_ledger(spark, root))
    settlement_parts = _deliveries(spark, root, raw_settlements(spark, root))
    at = rs.all_decided_at(feed_batches(spark, root))
    deliveries = list(zip(ledger_parts, settlement_parts)) + [
        (rs.heartbeat_ledger_row(spark, at), rs.heartbeat_settlement_row(spark, at))
    ]
    for ledger, settlements in deliveries:
        _land(ledger, run.ledger)
        _land(settlements, run.settlements)
        breaks = rs.streaming_breaks(
            rs.read_ledger_stream(spark, run.ledger),
            rs.read_settlement_stream(spark, run.settlements),
        )
        _run(rs.write_stream(breaks, run.out, run.checkpoint))


def streaming_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Key-rule breaks from both feeds streamed with an 8-day pairing bound."""
    run = _Landing(spark, "stream-reconcile")
    _reconcile_stream(spark, root, run)
    return spark.read.parquet(run.out).drop("batch")


def streaming_break_counts(spark: SparkSession, root: str) -> DataFrame:
    """The live per-reason view kept over the streamed break table."""
    run = _Landing(spark, "stream-counts")
    _reconcile_stream(spark, root, run)
    breaks = spark.readStream.schema(spark.read.parquet(run.out).schema).parquet(run.out)
    _run(rs.live_break_counts(breaks, run.view, run.view_checkpoint))
    return spark.read.parquet(run.view)


def streaming_gateway_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Closed settlement hours per gateway, from the settlement feed streamed in file order."""
    run = _Landing(spark, "stream-hourly")
    parts = _deliveries(spark, root, raw_settlements(spark, root))
    at = rs.all_decided_at(feed_batches(spark, root))
    for part in parts + [rs.heartbeat_settlement_row(spark, at)]:
        _land(part, run.settlements)
        hourly = rs.gateway_hourly_totals(rs.read_settlement_stream(spark, run.settlements))
        _run(rs.write_stream(hourly, run.out, run.checkpoint))
    return spark.read.parquet(run.out)


def late_partner_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Breaks published after a wait of three days and withdrawn by late partners, over two deliveries."""
    run, manifest = _Landing(spark, "stream-corrections"), feed_batches(spark, root)
    ledger_parts = _deliveries(spark, root, raw_ledger(spark, root))
    settlement_parts = _deliveries(spark, root, raw_settlements(spark, root))
    for ledger, settlements in zip(ledger_parts, settlement_parts):
        _land(ledger, run.ledger)
        _land(settlements, run.settlements)
        rows = corrections.landed_rows(
            rs.read_ledger_stream(spark, run.ledger), rs.read_settlement_stream(spark, run.settlements), manifest
        )
        _run(corrections.publish_breaks(rows, run.out, run.checkpoint))
    return corrections.published_breaks(spark, run.out)


STREAM_INGEST_SQL = NORMALIZED_SETTLEMENTS_SQL

STREAMING_BREAKS_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
l AS (SELECT * FROM ledger WHERE timestamp_utc IS NOT NULL),
s AS (SELECT * FROM settlements WHERE timestamp_utc IS NOT NULL),
pairs AS (
  SELECT l.order_id AS lid, l.amount, s.settled_amount, s.fee
  FROM l JOIN s ON l.order_id = s.order_id
   AND s.timestamp_utc >= l.timestamp_utc - INTERVAL 8 DAY
   AND s.timestamp_utc <= l.timestamp_utc + INTERVAL 8 DAY),
breaks AS (
  SELECT lid AS order_id, amount AS internal_amount, settled_amount AS gateway_amount,
         fee AS gateway_fee, 'Amount Mismatch' AS discrepancy_reason
  FROM pairs WHERE amount <> settled_amount
  UNION ALL
  SELECT l.order_id, l.amount, NULL, NULL,
         CASE WHEN l.order_id IS NULL THEN 'Missing in Internal' ELSE 'Missing in Gateway' END
  FROM l WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE s.order_id = l.order_id
     AND s.timestamp_utc >= l.timestamp_utc - INTERVAL 8 DAY
     AND s.timestamp_utc <= l.timestamp_utc + INTERVAL 8 DAY)
  UNION ALL
  SELECT s.order_id, NULL, s.settled_amount, s.fee, 'Missing in Internal'
  FROM s WHERE NOT EXISTS (
    SELECT 1 FROM l WHERE s.order_id = l.order_id
     AND s.timestamp_utc >= l.timestamp_utc - INTERVAL 8 DAY
     AND s.timestamp_utc <= l.timestamp_utc + INTERVAL 8 DAY))"""

STREAMING_RECONCILIATION_SQL = STREAMING_BREAKS_SQL + " SELECT * FROM breaks"

STREAMING_BREAK_COUNTS_SQL = (
    STREAMING_BREAKS_SQL
    + """ SELECT discrepancy_reason, count(*)::BIGINT AS break_count
FROM breaks GROUP BY discrepancy_reason"""
)

LATE_PARTNER_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
f AS (SELECT batch_id, timezone('UTC', landed_at) AS landed FROM feed_batches),
l AS (SELECT ledger.*, landed FROM ledger JOIN f USING (batch_id)),
s AS (SELECT settlements.*, landed FROM settlements JOIN f USING (batch_id)),
lf AS (SELECT order_id, min(landed) AS first FROM l GROUP BY order_id),
sf AS (SELECT order_id, min(landed) AS first FROM s GROUP BY order_id)
SELECT l.order_id, amount AS internal_amount, NULL AS gateway_amount, NULL AS gateway_fee,
       CASE WHEN l.order_id IS NULL THEN 'Missing in Internal' ELSE 'Missing in Gateway' END AS discrepancy_reason,
       landed + INTERVAL 3 DAY AS published_at, first AS withdrawn_at
FROM l LEFT JOIN sf ON sf.order_id = l.order_id WHERE first IS NULL OR first > landed + INTERVAL 3 DAY
UNION ALL
SELECT s.order_id, NULL, settled_amount, fee, 'Missing in Internal', landed + INTERVAL 3 DAY, first
FROM s LEFT JOIN lf ON lf.order_id = s.order_id WHERE first IS NULL OR first > landed + INTERVAL 3 DAY
UNION ALL
SELECT l.order_id, amount, settled_amount, fee, 'Amount Mismatch', greatest(l.landed, s.landed), NULL
FROM l JOIN s ON l.order_id = s.order_id WHERE amount <> settled_amount"""
