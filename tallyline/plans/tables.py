"""Reading the feed tables of one folder, raw and normalized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.normalize import normalize_ledger, normalize_settlements


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_feed")


def raw_settlements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "settlement_feed")


def feed_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_batches")


def silver_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger feed normalized: exact money, UTC instants, every row kept."""
    return normalize_ledger(raw_ledger(spark, root))


def silver_settlements(spark: SparkSession, root: str) -> DataFrame:
    """The settlement feed normalized, its UTC-5 wall-clock time converted to UTC."""
    return normalize_settlements(raw_settlements(spark, root))


def latest_landing(spark: SparkSession, root: str) -> Column:
    """When the newest file of the manifest landed, as a scalar subquery.

    Jobs stamp this as their run time by default: a run happens once the day's files are in, and
    a rerun over the same files stamps the same value.
    """
    return feed_batches(spark, root).agg(F.max("landed_at")).scalar()


# Reference SQL (DuckDB) for the normalized feeds, used by tests as an independent statement of
# what normalization computes. Money text must fully match a plain or exponent-form number before
# it is cast; times must fully match the ISO layout before they are parsed.
_EDGE = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"
_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _money_sql(col: str) -> str:
    trimmed = f"regexp_replace({col}, {_EDGE}, '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, {_NUM}) "
        f"THEN try_cast({trimmed} AS DECIMAL(10,2)) END"
    )


_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def money_sql(col: str) -> str:
    """DuckDB: money text to DECIMAL(10,2), NULL when it is not a plain or exponent number."""
    return _money_sql(col)


def utc_ts_sql(col: str) -> str:
    """DuckDB: ISO text with ``Z`` or an offset to a UTC timestamp, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_ISO}(Z|[+-][0-9]{{2}}:[0-9]{{2}})') "
        f"THEN timezone('UTC', try_strptime(regexp_replace({col}, 'Z$', '+00:00'), "
        f"'%Y-%m-%dT%H:%M:%S%z')) END"
    )


def local_ts_sql(col: str, offset: str = "-05:00") -> str:
    """DuckDB: zone-less ISO text at a fixed offset to a UTC timestamp, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_ISO}') "
        f"THEN timezone('UTC', try_strptime({col} || '{offset}', '%Y-%m-%dT%H:%M:%S%z')) END"
    )


NORMALIZED_FEEDS_SQL = f"""
ledger AS (
  SELECT nullif(order_id, '') AS order_id,
         nullif(user_id, '') AS user_id,
         {_money_sql('amount')} AS amount,
         {utc_ts_sql('timestamp_utc')} AS timestamp_utc,
         batch_id
  FROM ledger_feed),
settlements AS (
  SELECT nullif(settlement_id, '') AS settlement_id,
         nullif(order_id, '') AS order_id,
         {_money_sql('settled_amount')} AS settled_amount,
         {_money_sql('fee')} AS fee,
         {local_ts_sql('timestamp_est')} AS timestamp_utc,
         nullif(gateway, '') AS gateway,
         batch_id
  FROM settlement_feed)"""

NORMALIZED_LEDGER_SQL = f"WITH {NORMALIZED_FEEDS_SQL} SELECT * FROM ledger"
NORMALIZED_SETTLEMENTS_SQL = f"WITH {NORMALIZED_FEEDS_SQL} SELECT * FROM settlements"
LATEST_LANDING_SQL = "(SELECT timezone('UTC', max(landed_at)) FROM feed_batches)"
