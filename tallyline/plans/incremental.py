"""The gold break table kept current day by day, from the orders that new files touch.

A store is one folder with four parts:

* ``ledger`` and ``settlements``: normalized rows of all landed files, a folder for each landing day;
* ``touched``: the order ids in the files of each run's day, a folder for each run;
* ``gold``: the breaks of these orders, a folder for each run;
* ``runs``: one row for each finished run, with the key buckets that it renewed.

A run takes the files that landed on one day, and pairs all rows so far of the order ids in them. The latest run that
touched an order speaks for it, so a run writes nothing about other orders. Runs that are due together share one pass
over the rows. Landed files are sorted by key bucket, so a run of few orders skips the rest of a file. A run counts from
the moment its row is written, so one that breaks off leaves nothing behind, and a repeated run takes the place of its
earlier self.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyline.functions.times import utc_date, utc_midnight
from tallyline.operators.pairing import full_outer_pairs, ledger_side, settlement_side
from tallyline.operators.rules import key_rule_breaks
from tallyline.plans.tables import NORMALIZED_FEEDS_SQL, feed_batches, silver_ledger, silver_settlements
from tallyline.schemas import KEY_RULE_BREAKS, SILVER_LEDGER, SILVER_SETTLEMENT, ddl
from tallyline.session import new_work_dir

BUCKETS = 16
NO_ID = -1  # the bucket of rows without an order id
# Landing days whose runs share one pass; each order is paired anew for every one of them that touches it.
DAYS_AT_ONCE = 8

_RUNS = "run_date date, attempt string, buckets array<int>, finished_at timestamp"


def key_bucket(order_id: str, buckets: int) -> Column:
    """The bucket that an order's rows and breaks are kept in."""
    kept_apart = F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")
    return F.when(F.col(order_id).isNull(), NO_ID).otherwise(kept_apart)


def land_files(
    ledger: DataFrame, settlements: DataFrame, manifest: DataFrame, store: str, buckets: int = BUCKETS
) -> None:
    """Add normalized rows of landed files to the store; a day that is landed again replaces its rows.

    ``manifest`` gives the landing time of each file; rows of files that it does not list are left out. ``buckets``
    must stay the same for the life of a store.
    """
    files = manifest.select("batch_id", utc_date("landed_at").alias("run_date"))
    for rows, name in ((ledger, "ledger"), (settlements, "settlements")):
        dated = rows.join(files, "batch_id").withColumn("bucket", key_bucket("order_id", buckets))
        # even-sized files, also where one order id holds much of a day
        even = dated.hint("rebalance", "run_date").sortWithinPartitions("run_date", "bucket")
        even.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(
            f"{store}/{name}"
        )


def finished_runs(spark: SparkSession, store: str) -> dict[dt.date, tuple[str, list[int]]]:
    """The attempt that counts for each finished run, and the buckets that it renewed."""
    try:
        rows = spark.read.schema(_RUNS).parquet(f"{store}/runs").orderBy("finished_at", "attempt").collect()
    except AnalysisException as err:
        if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return {}
        raise
    return {r.run_date: (r.attempt, r.buckets) for r in rows}


def current_breaks(spark: SparkSession, store: str, before: dt.date | None = None) -> DataFrame:
    """The gold table after the latest finished run, or after the last one before a date, with each row's bucket."""
    live = [attempt for day, (attempt, _) in finished_runs(spark, store).items() if before is None or day < before]
    schema = f"{ddl(KEY_RULE_BREAKS)}, bucket int"
    if not live:
        return spark.createDataFrame([], schema)

    def written(name: str, columns: str) -> DataFrame:
        rows = spark.read.schema(f"{columns}, attempt string").parquet(f"{store}/{name}")
        return rows.where(F.col("attempt").isin(live))

    # names of attempts begin with their day
    last = written("touched", "order_id string").groupBy(F.col("order_id").alias("id")).agg(F.max("attempt").alias("last"))
    renewed_later = (F.col("order_id") == F.col("id")) & (F.col("attempt") < F.col("last"))
    return written("gold", schema).join(last, renewed_later, "left_anti").drop("attempt")


def renew_breaks(spark: SparkSession, store: str, run_date: dt.date, buckets: int = BUCKETS) -> None:
    """Run one landing day: replace the breaks of all orders that its files touch."""
    renew_days(spark, store, [run_date], buckets)


def renew_days(spark: SparkSession, store: str, days: list[dt.date], buckets: int = BUCKETS) -> None:
    """Run landing days in one pass over the store; each gives the breaks that it gives alone."""
    rows = {
        name: _landed(spark, f"{store}/{name}", schema).where(F.col("run_date") <= F.lit(max(days)))
        for name, schema in (("ledger", SILVER_LEDGER), ("settlements", SILVER_SETTLEMENT))
    }
    due = F.col("run_date").isin(days)
    token = uuid.uuid4().hex
    attempt = F.concat(F.col("run").cast("string"), F.lit(f"-{token}")).alias("attempt")

    ids = [x.where(due & (F.col("bucket") != NO_ID)).select("order_id", F.col("run_date").alias("run")) for x in rows.values()]
    ids = ids[0].unionByName(ids[1]).distinct()
    ids.select("*", attempt).write.mode("append").partitionBy("attempt").parquet(f"{store}/touched")
    touched = spark.read.schema("order_id string, run date, attempt string").parquet(f"{store}/touched")
    touched = touched.where(F.col("attempt").isin([f"{day}-{token}" for day in days])).drop("attempt")
    found = touched.groupBy("run").agg(F.collect_set(key_bucket("order_id", buckets)).alias("buckets")).collect()
    renewed = {r.run: sorted(r.buckets) for r in found}

    def so_far(name: str, run: str, *amounts: str) -> DataFrame:
        """For each run all rows of its orders up to its day, and that day's rows without an id."""
        some = F.col("bucket").isin(sorted({b for x in renewed.values() for b in x}))
        known = rows[name].where(some).join(touched, "order_id").where(F.col("run_date") <= F.col("run"))
        nameless = rows[name].where(due & (F.col("bucket") == NO_ID)).withColumn("run", F.col("run_date"))
        # days have one length as text, so no two orders and runs share a key
        key = F.concat("order_id", F.col("run").cast("string")).alias(f"{run}_key")
        return known.unionByName(nameless.select(known.columns)).select("order_id", *amounts, F.col("run").alias(run), key)

    # pairing reads each side several times, but the search through all rows is done once
    ledger = so_far("ledger", "ledger_run", "amount").persist()
    settlements = so_far("settlements", "settlement_run", "settled_amount", "fee").persist()
    pairs = full_outer_pairs(
        ledger_side(ledger), settlement_side(settlements), "ledger_run_key", "settlement_run_key"
    ).withColumn("run", F.coalesce("ledger_run", "settlement_run"))
    breaks = key_rule_breaks(pairs, as_of=utc_midnight(F.date_add("run", 1)), carry=["run"])
    gold = breaks.withColumn("bucket", key_bucket("order_id", buckets)).select("*", attempt).drop("run")
    gold.write.mode("append").partitionBy("attempt").parquet(f"{store}/gold")
    ledger.unpersist()
    settlements.unpersist()
    done = spark.createDataFrame(
        [(day, f"{day}-{token}", renewed.get(day, [])) for day in days], "run_date date, attempt string, buckets array<int>"
    )
    done.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def _landed(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(f"{ddl(schema)}, bucket int, run_date date").parquet(path)


def run_landed_days(
    spark: SparkSession,
    store: str,
    manifest: DataFrame,
    most: int | None = None,
    buckets: int = BUCKETS,
    at_once: int = DAYS_AT_ONCE,
) -> list[dt.date]:
    """Run all landing days of the manifest that are not finished, in order; return those that ran.

    ``most`` ends the series early; ``at_once`` days are run in one pass and recorded together. Days must run in order, so
    a day that landed again has to be run again with all later ones: :func:`renew_breaks`.
    """
    days = sorted(r.day for r in manifest.select(utc_date("landed_at").alias("day")).distinct().collect())
    done = finished_runs(spark, store)
    todo = [day for day in days if day not in done][:most]
    for at in range(0, len(todo), at_once):
        renew_days(spark, store, todo[at : at + at_once], buckets)
    return todo


def incremental_gold_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The gold break table after one run for each landing day, the last of them repeated."""
    store, manifest = new_work_dir(spark, "gold-by-day"), feed_batches(spark, root)
    land_files(silver_ledger(spark, root), silver_settlements(spark, root), manifest, store)
    days = run_landed_days(spark, store, manifest)
    for day in days[-1:]:
        renew_breaks(spark, store, day)
    return current_breaks(spark, store).select(*KEY_RULE_BREAKS.names)


# Breaks over all landed rows, each stamped with the day after the last landing of its order id, or of its
# own file where it has none.
INCREMENTAL_GOLD_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
l AS (SELECT ledger.*, timezone('UTC', f.landed_at)::DATE AS day FROM ledger JOIN feed_batches f USING (batch_id)),
s AS (SELECT settlements.*, timezone('UTC', f.landed_at)::DATE AS day
      FROM settlements JOIN feed_batches f USING (batch_id)),
last AS (SELECT order_id, max(day) AS day FROM (SELECT order_id, day FROM l UNION ALL SELECT order_id, day FROM s)
         WHERE order_id IS NOT NULL GROUP BY order_id),
pairs AS (SELECT l.order_id AS lo, l.amount, l.day AS l_day, s.order_id AS so, s.settled_amount, s.fee, s.day AS s_day
          FROM l FULL OUTER JOIN s ON l.order_id = s.order_id)
SELECT coalesce(lo, so) AS order_id, amount AS internal_amount, settled_amount AS gateway_amount, fee AS gateway_fee,
       CASE WHEN lo IS NULL THEN 'Missing in Internal' WHEN so IS NULL THEN 'Missing in Gateway'
            ELSE 'Amount Mismatch' END AS discrepancy_reason,
       (coalesce(last.day, l_day, s_day) + 1)::TIMESTAMP AS reconciled_at
FROM pairs LEFT JOIN last ON last.order_id = coalesce(lo, so)
WHERE lo IS NULL OR so IS NULL OR amount <> settled_amount"""
