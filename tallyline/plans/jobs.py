"""Jobs that write and read back: feed files, bronze and silver layers, warehouse tables, gold.

Each job takes the session and the folder holding the feed tables, writes its outputs under a
fresh folder of the cluster's shared root (``spark.checkpoint.dir``), and returns what a reader
of those outputs would see. Run times default to the landing time of the newest file in the
manifest, so reruns over the same files agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import metrics, rules
from tallyline.operators.pairing import pair_feeds
from tallyline.plans import pipeline
from tallyline.plans.pipeline import Layout
from tallyline.plans.reports import KEY_BREAKS_CTE_SQL, KEY_RULE_BREAKS_SQL, SNAPSHOT_SQL
from tallyline.plans.tables import (
    NORMALIZED_LEDGER_SQL,
    NORMALIZED_SETTLEMENTS_SQL,
    latest_landing,
    local_ts_sql,
    money_sql,
    raw_ledger,
    raw_settlements,
    utc_ts_sql,
)
from tallyline.schemas import RAW_SETTLEMENT
from tallyline.session import new_work_dir
from tallyline.sources.files import (
    all_text,
    read_breaks_with_fallback,
    read_feed_csv,
    read_ledger_csv,
    read_parquet_folder,
    read_settlement_csv,
    replace_table,
    scan_table,
    write_feed_csv,
    write_parquet,
)


def _layout(spark: SparkSession, name: str) -> Layout:
    return Layout(new_work_dir(spark, name))


def read_ledger_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger feed written as CSV with a header, then read against the declared schema."""
    layout = _layout(spark, "ledger-csv")
    write_feed_csv(raw_ledger(spark, root), layout.bronze_ledger)
    return read_ledger_csv(spark, layout.bronze_ledger, multi_line=True)


def read_settlement_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The settlement feed written as CSV with a header, then read against the declared schema."""
    layout = _layout(spark, "settlement-csv")
    write_feed_csv(raw_settlements(spark, root), layout.bronze_settlements)
    return read_settlement_csv(spark, layout.bronze_settlements, multi_line=True)


def write_feed_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The settlement feed written twice to one place, read back as text."""
    layout = _layout(spark, "feed-csv")
    feed = raw_settlements(spark, root)
    write_feed_csv(feed, layout.bronze_settlements)
    write_feed_csv(feed, layout.bronze_settlements)
    return read_feed_csv(spark, layout.bronze_settlements, all_text(RAW_SETTLEMENT), multi_line=True)


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds landed twice as bronze; the ledger as read back, one copy."""
    layout = _layout(spark, "bronze")
    ledger, settlements = raw_ledger(spark, root), raw_settlements(spark, root)
    pipeline.land_bronze(ledger, settlements, layout)
    pipeline.land_bronze(ledger, settlements, layout)
    return pipeline.read_bronze(spark, layout)[0]


def load_internal_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver ledger loaded into the fixed four-column ledger table."""
    layout = _layout(spark, "warehouse")
    write_parquet(pipeline.normalize_ledger(raw_ledger(spark, root)), layout.silver_ledger)
    return pipeline.load_ledger_table(spark, layout)


def load_gateway_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Silver settlements loaded into the fixed five-column settlement table."""
    layout = _layout(spark, "warehouse")
    settlements = pipeline.normalize_settlements(raw_settlements(spark, root))
    write_parquet(settlements, layout.silver_settlements)
    return pipeline.load_settlement_table(spark, layout)


def _own_table() -> str:
    """A table name for one run, so that the daily job's gold table stays as it is."""
    return f"{pipeline.BREAK_TABLE}_{uuid.uuid4().hex[:12]}"


def _gold_breaks(spark: SparkSession, root: str) -> DataFrame:
    ledger = pipeline.normalize_ledger(raw_ledger(spark, root))
    settlements = pipeline.normalize_settlements(raw_settlements(spark, root))
    return rules.key_rule_breaks(pair_feeds(ledger, settlements), as_of=latest_landing(spark, root))


def replace_break_table(spark: SparkSession, root: str) -> DataFrame:
    """The gold table after saves of: the breaks, an empty result, the breaks twice.

    The empty save must leave an existing table with no rows; the two saves after it must leave
    the rows of one run, not two.
    """
    layout = _layout(spark, "gold")
    name = _own_table()
    path = layout.table(name)
    breaks = _gold_breaks(spark, root)
    replace_table(breaks, name, path)
    replace_table(breaks.limit(0), name, path)
    if spark.table(name).limit(1).count() != 0:
        raise AssertionError(f"an empty save left rows in {name}")
    replace_table(_gold_breaks(spark, root), name, path)
    replace_table(_gold_breaks(spark, root), name, path)
    return spark.table(name)


def scan_break_table(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the saved gold table, with lower-case column names."""
    layout = _layout(spark, "gold")
    name = _own_table()
    replace_table(_gold_breaks(spark, root), name, layout.table(name))
    return scan_table(spark, name)


def _write_snapshot(spark: SparkSession, root: str, layout: Layout) -> None:
    ledger = pipeline.normalize_ledger(raw_ledger(spark, root))
    settlements = pipeline.normalize_settlements(raw_settlements(spark, root))
    pipeline.write_snapshot(ledger, settlements, layout)


def read_parquet_folder_job(spark: SparkSession, root: str) -> DataFrame:
    """The break snapshot written as several part files beside marker files, read as one table."""
    layout = _layout(spark, "snapshot")
    ledger = pipeline.normalize_ledger(raw_ledger(spark, root))
    settlements = pipeline.normalize_settlements(raw_settlements(spark, root))
    # The snapshot holds at most 1,000 rows, so spreading it over four files is cheap.
    write_parquet(pipeline.snapshot_of(ledger, settlements).repartition(4), layout.snapshot)
    marker = spark.createDataFrame([("written by the snapshot job",)], "note string")
    marker.coalesce(1).write.mode("overwrite").text(layout.path("snapshot", "breaks", "_notes"))
    return read_parquet_folder(spark, layout.snapshot)


def read_breaks_with_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    """Gold unresolvable, snapshot present: the snapshot's rows labelled, source ``snapshot``."""
    layout = _layout(spark, "fallback")
    _write_snapshot(spark, root, layout)
    return read_breaks_with_fallback(spark, _own_table(), layout.snapshot)[0]


def break_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Break total and counts per reason from gold, else the snapshot, with the answering source.

    The gold table is one of this run's own, so the daily job's table stays as it is.
    """
    layout = _layout(spark, "dashboard")
    name = _own_table()
    replace_table(_gold_breaks(spark, root), name, layout.table(name))
    _write_snapshot(spark, root, layout)
    breaks, source = read_breaks_with_fallback(spark, name, layout.snapshot)
    return dashboard_counts(breaks, source)


def dashboard_counts(breaks: DataFrame, source: str) -> DataFrame:
    """One row per reason present: its count and the source's total, with the source named."""
    counts = metrics.breaks_by_reason(breaks)
    # The grouped result has one row per reason, so this window runs over a handful of rows.
    total = F.sum("break_count").over(Window.partitionBy()).cast("bigint")
    return counts.select(
        F.lit(source).alias("source"),
        "discrepancy_reason",
        "break_count",
        total.alias("total_breaks"),
    )


def validate_ledger_feed(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows quarantined for unparseable amount or time; the rest loaded strictly."""
    layout = _layout(spark, "validate-ledger")
    quarantine = layout.path("quarantine", "ledger")
    pipeline.validate_and_load_ledger(raw_ledger(spark, root), quarantine, layout.silver_ledger)
    return spark.read.parquet(quarantine)


def validate_settlement_feed(spark: SparkSession, root: str) -> DataFrame:
    """Settlement rows quarantined for unparseable amount, fee or time; the rest loaded strictly."""
    layout = _layout(spark, "validate-settlements")
    quarantine = layout.path("quarantine", "settlements")
    pipeline.validate_and_load_settlements(
        raw_settlements(spark, root), quarantine, layout.silver_settlements
    )
    return spark.read.parquet(quarantine)


def silver_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver written for both feeds, then the snapshot built from silver; the snapshot read back."""
    layout = _layout(spark, "silver")
    pipeline.write_silver(raw_ledger(spark, root), raw_settlements(spark, root), layout)
    pipeline.write_snapshot(*pipeline.read_silver(spark, layout), layout)
    return pipeline.read_snapshot(spark, layout)


def warehouse_break_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver loaded into the fixed tables, then the gold break table built from them."""
    layout = _layout(spark, "warehouse")
    pipeline.write_silver(raw_ledger(spark, root), raw_settlements(spark, root), layout)
    ledger, settlements = pipeline.load_warehouse_tables(spark, layout)
    as_of = latest_landing(spark, root)
    return spark.table(pipeline.replace_gold(ledger, settlements, layout, as_of, table=_own_table()))


def nightly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The daily job run twice with one run time; the gold table it leaves."""
    layout = _layout(spark, "nightly")
    as_of = latest_landing(spark, root)
    for _ in range(2):
        gold = pipeline.run_nightly(
            spark, raw_ledger(spark, root), raw_settlements(spark, root), layout, as_of
        )
    return gold


# --- reference SQL -------------------------------------------------------------------------
# DuckDB statements of what each job returns, over the raw tables registered as views. A CSV
# round trip turns empty text into NULL and keeps every other value as written.

LEDGER_CSV_ROUND_TRIP_SQL = """SELECT nullif(order_id, '') AS order_id,
       nullif(user_id, '') AS user_id, nullif(amount, '') AS amount,
       nullif(timestamp_utc, '') AS timestamp_utc, batch_id FROM ledger_feed"""

SETTLEMENT_CSV_ROUND_TRIP_SQL = """SELECT nullif(settlement_id, '') AS settlement_id,
       nullif(order_id, '') AS order_id, nullif(settled_amount, '') AS settled_amount,
       nullif(fee, '') AS fee, nullif(timestamp_est, '') AS timestamp_est,
       nullif(gateway, '') AS gateway, batch_id FROM settlement_feed"""

SETTLEMENT_CSV_AS_TEXT_SQL = """SELECT nullif(settlement_id, '') AS settlement_id,
       nullif(order_id, '') AS order_id, nullif(settled_amount, '') AS settled_amount,
       nullif(fee, '') AS fee, nullif(timestamp_est, '') AS timestamp_est,
       nullif(gateway, '') AS gateway, batch_id::VARCHAR AS batch_id FROM settlement_feed"""

INTERNAL_ORDERS_SQL = (
    f"SELECT order_id, user_id, amount, timestamp_utc FROM ({NORMALIZED_LEDGER_SQL})"
)

GATEWAY_SETTLEMENTS_SQL = (
    "SELECT settlement_id, order_id, settled_amount, fee, timestamp_utc "
    f"FROM ({NORMALIZED_SETTLEMENTS_SQL})"
)

GOLD_BREAKS_SQL = KEY_RULE_BREAKS_SQL

SNAPSHOT_FILES_SQL = SNAPSHOT_SQL

SNAPSHOT_FALLBACK_SQL = f"""SELECT *,
       CASE WHEN amount IS NULL THEN 'Missing in Internal'
            WHEN settled_amount IS NULL THEN 'Missing in Gateway'
            WHEN amount <> settled_amount THEN 'Amount Mismatch'
            ELSE 'Other' END AS discrepancy_reason,
       'snapshot' AS source
FROM ({SNAPSHOT_SQL})"""

DASHBOARD_SQL = (
    KEY_BREAKS_CTE_SQL
    + """ SELECT 'gold' AS source, discrepancy_reason, count(*)::BIGINT AS break_count,
       (sum(count(*)) OVER ())::BIGINT AS total_breaks
FROM breaks GROUP BY discrepancy_reason"""
)


def _bad(col: str, parsed: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND {parsed} IS NULL)"


LEDGER_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT *, nullif(concat_ws(',',
      CASE WHEN {_bad('amount', money_sql('amount'))} THEN 'bad_amount' END,
      CASE WHEN {_bad('timestamp_utc', utc_ts_sql('timestamp_utc'))} THEN 'bad_timestamp' END
  ), '') AS error
  FROM ledger_feed) WHERE error IS NOT NULL"""

SETTLEMENT_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT *, nullif(concat_ws(',',
      CASE WHEN {_bad('settled_amount', money_sql('settled_amount'))}
           THEN 'bad_settled_amount' END,
      CASE WHEN {_bad('fee', money_sql('fee'))} THEN 'bad_fee' END,
      CASE WHEN {_bad('timestamp_est', local_ts_sql('timestamp_est'))} THEN 'bad_timestamp' END
  ), '') AS error
  FROM settlement_feed) WHERE error IS NOT NULL"""
