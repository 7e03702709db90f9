"""Daily totals of orders, settled cash and fees that never change once a day's books are closed.

The books of a UTC day stay open for some days after it. What lands later is booked on the earliest day that is still
open, beside the day on which it really happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import sum_money
from tallyline.functions.times import utc_date
from tallyline.plans.tables import NORMALIZED_FEEDS_SQL, feed_batches, silver_ledger, silver_settlements
from tallyline.session import new_work_dir

GRACE_DAYS = 2

_BOOKS = (
    "posting_date date, transaction_date date, feed string, gateway string, row_count long, "
    "amount_total decimal(20,2), fee_total decimal(20,2)"
)
COLUMNS = [c.split()[0] for c in _BOOKS.split(", ")]


def first_landings(ledger: DataFrame, settlements: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every order record and settlement once, as it first landed: feed, gateway, at, amount, fee, landed_at."""
    files = manifest.select("batch_id", "landed_at")
    record = ["order_id", "user_id", "amount", "timestamp_utc"]
    orders = ledger.join(files, "batch_id").groupBy(*record).agg(F.min("landed_at").alias("landed_at"))
    orders = orders.select(F.lit("orders").alias("feed"), F.col("timestamp_utc").alias("at"), "amount", "landed_at")
    # rows with one id in one file are identical
    first = F.min(F.struct("landed_at", "batch_id", "gateway", "timestamp_utc", "settled_amount", "fee")).alias("first")
    paid = settlements.join(files, "batch_id").groupBy("settlement_id").agg(first)
    paid = paid.select(
        F.lit("settlements").alias("feed"),
        "first.gateway",
        F.col("first.timestamp_utc").alias("at"),
        F.col("first.settled_amount").alias("amount"),
        "first.fee",
        "first.landed_at",
    )
    return paid.unionByName(orders, allowMissingColumns=True)


def post_books(
    ledger: DataFrame, settlements: DataFrame, manifest: DataFrame, store: str, until: dt.date, grace: int = GRACE_DAYS
) -> None:
    """Book all files that landed up to the date ``until``.

    Every posting date has a folder of its own. A run writes only the dates that were open after the run before, so the
    folders of closed dates stay as they are. A run that breaks off is simply repeated.
    """
    spark = manifest.sparkSession
    landed = manifest.where(utc_date("landed_at") <= F.lit(until))
    rows = first_landings(ledger, settlements, landed).withColumn("transaction_date", utc_date("at"))
    earliest_open = F.date_sub(utc_date("landed_at"), grace)
    rows = rows.withColumn("posting_date", F.greatest("transaction_date", earliest_open))
    closed = closed_through(spark, store)
    if closed is not None:
        rows = rows.where(F.col("posting_date") > F.lit(closed))
    totals = rows.groupBy(*COLUMNS[:4]).agg(
        F.count(F.lit(1)).alias("row_count"), sum_money("amount").alias("amount_total"), sum_money("fee").alias("fee_total")
    )
    by_date = totals.repartition("posting_date")  # a few rows for each date
    by_date.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("posting_date").parquet(f"{store}/books")
    through = spark.range(1).select(F.lit(until - dt.timedelta(days=grace)).alias("closed_through"))
    through.write.mode("append").parquet(f"{store}/runs")


def closed_through(spark: SparkSession, store: str) -> dt.date | None:
    """The last date whose books are closed; None before the first run."""
    runs = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/runs")
    if not runs.getFileSystem(spark._jsc.hadoopConfiguration()).exists(runs):
        return None
    return spark.read.schema("closed_through date").parquet(f"{store}/runs").agg(F.max("closed_through")).first()[0]


def read_books(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_BOOKS).parquet(f"{store}/books").select(*COLUMNS)


def closed_day_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """The books after two runs: one half-way through the landing dates, one at their end."""
    store, manifest = new_work_dir(spark, "books"), feed_batches(spark, root)
    days = sorted(r.day for r in manifest.select(utc_date("landed_at").alias("day")).distinct().collect())
    if not days:
        return spark.createDataFrame([], _BOOKS)
    for until in (days[len(days) // 2], days[-1]):
        post_books(silver_ledger(spark, root), silver_settlements(spark, root), manifest, store, until)
    return read_books(spark, store)


CLOSED_DAY_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
f AS (SELECT batch_id, timezone('UTC', landed_at) AS landed FROM feed_batches),
l AS (SELECT 'orders' AS feed, NULL AS gateway, timestamp_utc AS happened, amount, NULL AS fee, landed
      FROM ledger JOIN f USING (batch_id)
      QUALIFY row_number() OVER (PARTITION BY order_id, user_id, amount, timestamp_utc ORDER BY landed, batch_id) = 1),
s AS (SELECT 'settlements', gateway, timestamp_utc, settled_amount, fee, landed FROM settlements JOIN f USING (batch_id)
      QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY landed, batch_id) = 1),
x AS (SELECT *, happened::DATE AS transaction_date FROM (SELECT * FROM l UNION ALL SELECT * FROM s))
SELECT CASE WHEN transaction_date > landed::DATE - 2 THEN transaction_date ELSE landed::DATE - 2 END AS posting_date,
       transaction_date, feed, gateway, count(*)::BIGINT AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_total, coalesce(sum(fee), 0)::DECIMAL(20,2) AS fee_total
FROM x GROUP BY ALL"""
