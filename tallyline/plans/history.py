"""Dated outputs: a break table per business date, and silver loaded from landed files.

Break history keeps, for every business date D, the key-rule breaks over all rows whose files
cover D or earlier. Running the reconciliation once per date would read everything once per
date. Instead each break is computed once with the span of dates over which it is open:

* a matched pair exists from the later of its two files' dates, and is a break from then on if
  its amounts differ;
* a ledger row is missing in the gateway from its file's date until the first date on which a
  settlement with its id lands, and likewise a settlement is missing in the ledger until the
  first ledger row with its id;
* a row with no id never pairs, so it breaks from its file's date on.

Each span then meets the (small) list of dates, and the result is written partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import sum_money
from tallyline.functions.times import utc_midnight
from tallyline.operators.rules import amounts_differ
from tallyline.plans.file_store import load_files, read_files
from tallyline.plans.tables import (
    NORMALIZED_FEEDS_SQL,
    feed_batches,
    silver_ledger,
    silver_settlements,
)
from tallyline.schemas import AMOUNT_MISMATCH, MISSING_IN_GATEWAY, MISSING_IN_INTERNAL, SILVER_LEDGER
from tallyline.session import new_work_dir
from tallyline.sources.files import write_parquet

BREAK_COLUMNS = [
    "order_id",
    "internal_amount",
    "gateway_amount",
    "gateway_fee",
    "discrepancy_reason",
]


def _dated(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows with the business date of the file that carried them."""
    files = manifest.select("batch_id", F.col("business_date").alias("file_date"))
    return rows.join(files, "batch_id")


def open_break_spans(
    ledger: DataFrame, settlements: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Every key-rule break with the first date it is open and the date it closes (NULL: never)."""
    led = _dated(ledger, manifest).select(
        F.col("order_id").alias("lid"), "amount", F.col("file_date").alias("l_date")
    )
    sett = _dated(settlements, manifest).select(
        F.col("order_id").alias("sid"),
        "settled_amount",
        "fee",
        F.col("file_date").alias("s_date"),
    )
    led_keyed, sett_keyed = led.filter("lid IS NOT NULL"), sett.filter("sid IS NOT NULL")

    # First date on which each id appears on either side; one row per id, combined map-side.
    first_s = sett_keyed.groupBy(F.col("sid").alias("fid")).agg(F.min("s_date").alias("until"))
    first_l = led_keyed.groupBy(F.col("lid").alias("fid")).agg(F.min("l_date").alias("until"))

    def span(df, order_id, amount, settled, fee, reason, start, until):
        return df.select(
            order_id.alias("order_id"),
            amount.alias("internal_amount"),
            settled.alias("gateway_amount"),
            fee.alias("gateway_fee"),
            F.lit(reason).alias("discrepancy_reason"),
            start.alias("start"),
            until.alias("until"),
        )

    none_money = F.lit(None).cast("decimal(10,2)")
    none_date = F.lit(None).cast("date")
    mismatched = led_keyed.join(sett_keyed, F.col("lid") == F.col("sid")).filter(
        amounts_differ()
    )
    unpaid = led_keyed.join(first_s, F.col("lid") == F.col("fid"), "left").filter(
        F.col("until").isNull() | (F.col("until") > F.col("l_date"))
    )
    orphaned = sett_keyed.join(first_l, F.col("sid") == F.col("fid"), "left").filter(
        F.col("until").isNull() | (F.col("until") > F.col("s_date"))
    )
    parts = [
        span(
            mismatched, F.col("lid"), F.col("amount"), F.col("settled_amount"), F.col("fee"),
            AMOUNT_MISMATCH, F.greatest("l_date", "s_date"), none_date,
        ),
        span(
            unpaid, F.col("lid"), F.col("amount"), none_money, none_money,
            MISSING_IN_GATEWAY, F.col("l_date"), F.col("until"),
        ),
        span(
            orphaned, F.col("sid"), none_money, F.col("settled_amount"), F.col("fee"),
            MISSING_IN_INTERNAL, F.col("s_date"), F.col("until"),
        ),
        span(
            led.filter("lid IS NULL"), F.col("lid"), F.col("amount"), none_money, none_money,
            MISSING_IN_INTERNAL, F.col("l_date"), none_date,
        ),
        span(
            sett.filter("sid IS NULL"), F.col("sid"), none_money, F.col("settled_amount"),
            F.col("fee"), MISSING_IN_INTERNAL, F.col("s_date"), none_date,
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def break_history(
    ledger: DataFrame, settlements: DataFrame, manifest: DataFrame, run_date: str | None = None
) -> DataFrame:
    """Key-rule breaks as of every business date of the manifest, stamped at the next midnight.

    Each break is repeated once per date on which it is open, which is the size of the result:
    its span is expanded into calendar days, which are joined with the business dates. With
    ``run_date`` only that date's breaks are computed.
    """
    dates = manifest.select(F.col("business_date").alias("run_date")).distinct()
    spans = open_break_spans(ledger, settlements, manifest)
    if run_date is not None:
        day = F.lit(run_date).cast("date")
        dates = dates.where(F.col("run_date") == day)
        open_then = (F.col("start") <= day) & (F.col("until").isNull() | (F.col("until") > day))
        spans = spans.where(open_then).withColumns({"start": day, "until": F.date_add(day, 1)})
    last = F.lit(dates.agg(F.max("run_date")).first()[0]).cast("date")
    final = F.least(last, F.coalesce(F.date_sub("until", 1), last))
    dated = (
        spans.where(F.col("start") <= final)
        .withColumn("run_date", F.explode(F.sequence(F.col("start"), final)))
        .join(dates, "run_date")
    )
    return dated.select(
        "run_date",
        *BREAK_COLUMNS,
        utc_midnight(F.date_add("run_date", 1)).alias("reconciled_at"),
    )


def write_break_history(history: DataFrame, path: str) -> None:
    """Write the breaks of all dates; a date that has none any more loses its old ones."""
    (
        history.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("run_date")
        .parquet(path)
    )


def rebuild_history_date(history: DataFrame, path: str, run_date: str) -> None:
    """Replace only the folder of one date by its ``history``, even when it now has no breaks."""
    write_parquet(history.drop("run_date"), f"{path.rstrip('/')}/run_date={run_date}")


def read_break_history(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    run_date = F.col("run_date").cast("date").alias("run_date")
    return df.select(run_date, *BREAK_COLUMNS, "reconciled_at")


def break_history_job(spark: SparkSession, root: str) -> DataFrame:
    """History for every date, then one date rebuilt; the history as read back."""
    path = new_work_dir(spark, "break-history")
    ledger, settlements = silver_ledger(spark, root), silver_settlements(spark, root)
    manifest = feed_batches(spark, root)
    history = break_history(ledger, settlements, manifest)
    write_break_history(history, path)
    # Rebuild the earliest date, as a correction run would; other dates stay as written.
    first = manifest.agg(F.min("business_date").cast("string")).first()[0]
    rebuild_history_date(break_history(ledger, settlements, manifest, first), path, first)
    return read_break_history(spark, path)


# Age bands of an open break, in whole days since it was first open: (lowest age, label).
AGE_BANDS = [
    (0, "0-1 days"),
    (2, "2-3 days"),
    (4, "4-7 days"),
    (8, "8-14 days"),
    (15, "15-30 days"),
    (31, "over 30 days"),
]


def age_band(age: F.Column) -> tuple[F.Column, F.Column]:
    """The band label and its lowest age for an age in days."""
    label, low = F.lit(None).cast("string"), F.lit(None).cast("int")
    for lowest, name in AGE_BANDS:
        label = F.when(age >= lowest, F.lit(name)).otherwise(label)
        low = F.when(age >= lowest, F.lit(lowest)).otherwise(low)
    return label, low


def break_aging(spans: DataFrame, as_of) -> DataFrame:
    """Breaks open on ``as_of`` per reason and age band, with their value and oldest open date.

    Each break keeps the date it was first open, so its age needs no earlier runs; the result
    is a grouped aggregate (partial, map-side) of the spans open on that day.
    """
    day = F.lit(as_of).cast("date")
    open_now = (F.col("start") <= day) & (F.col("until").isNull() | (F.col("until") > day))
    label, low = age_band(F.datediff(day, F.col("start")))
    return (
        spans.filter(open_now)
        .select(
            "discrepancy_reason",
            label.alias("age_band"),
            low.alias("min_age_days"),
            "internal_amount",
            "gateway_amount",
            "start",
        )
        .groupBy("discrepancy_reason", "age_band", "min_age_days")
        .agg(
            F.count(F.lit(1)).alias("break_count"),
            sum_money("internal_amount").alias("internal_total"),
            sum_money("gateway_amount").alias("gateway_total"),
            F.min("start").alias("oldest_open_date"),
        )
        .select(day.alias("as_of_date"), "*")
    )


def break_aging_by_reason(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Breaks open on the last business date (or ``as_of``) per reason and age band.

    This is the list an operations team works down: the oldest unexplained breaks first.
    """
    manifest = feed_batches(spark, root)
    if as_of is None:
        as_of = manifest.agg(F.max("business_date")).first()[0]
    spans = open_break_spans(silver_ledger(spark, root), silver_settlements(spark, root), manifest)
    return break_aging(spans, as_of)


# --- silver loaded from landed files ---------------------------------------------------------


def incremental_silver_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Silver ledger rows loaded by file: stopped after ten files, resumed, then the first file loaded again."""
    store, rows = new_work_dir(spark, "silver-by-file"), silver_ledger(spark, root)
    files = feed_batches(spark, root).where("feed = 'orders'")
    first = load_files(rows, files, store, most=10)[:1]
    load_files(rows, files, store)
    load_files(rows, files, store, redo=tuple(first))
    return read_files(spark, store, SILVER_LEDGER)


INCREMENTAL_SILVER_SQL = f"""WITH {NORMALIZED_FEEDS_SQL}
SELECT order_id, user_id, amount, timestamp_utc, batch_id, business_date, landed_at
FROM ledger JOIN feed_batches f USING (batch_id) WHERE f.feed = 'orders'"""


BREAK_HISTORY_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
dates AS (SELECT DISTINCT business_date AS run_date FROM feed_batches),
l AS (SELECT dates.run_date, ledger.* FROM ledger JOIN feed_batches f USING (batch_id)
      JOIN dates ON f.business_date <= dates.run_date),
s AS (SELECT dates.run_date, settlements.* FROM settlements
      JOIN feed_batches f USING (batch_id) JOIN dates ON f.business_date <= dates.run_date),
pairs AS (
  SELECT coalesce(l.run_date, s.run_date) AS run_date, l.order_id AS lid, l.amount,
         s.order_id AS sid, s.settled_amount, s.fee
  FROM l FULL OUTER JOIN s ON l.run_date = s.run_date AND l.order_id = s.order_id),
labelled AS (
  SELECT *, CASE WHEN lid IS NULL THEN 'Missing in Internal'
                 WHEN sid IS NULL THEN 'Missing in Gateway'
                 WHEN amount <> settled_amount THEN 'Amount Mismatch' END AS reason
  FROM pairs)
SELECT run_date, coalesce(lid, sid) AS order_id, amount AS internal_amount,
       settled_amount AS gateway_amount, fee AS gateway_fee, reason AS discrepancy_reason,
       (run_date + 1)::TIMESTAMP AS reconciled_at
FROM labelled WHERE reason IS NOT NULL"""

# Breaks open on the last business date, each dated by when it first opened: a mismatch when its
# later file landed, a missing row when its own file landed.
BREAK_AGING_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
d AS (SELECT max(business_date) AS as_of FROM feed_batches),
l AS (SELECT ledger.*, f.business_date AS l_date FROM ledger JOIN feed_batches f USING (batch_id)),
s AS (SELECT settlements.*, f.business_date AS s_date
      FROM settlements JOIN feed_batches f USING (batch_id)),
pairs AS (
  SELECT l.order_id AS lid, l.amount, l.l_date, s.order_id AS sid, s.settled_amount, s.s_date
  FROM l FULL OUTER JOIN s ON l.order_id = s.order_id),
labelled AS (
  SELECT *, CASE WHEN lid IS NULL THEN 'Missing in Internal'
                 WHEN sid IS NULL THEN 'Missing in Gateway'
                 WHEN amount <> settled_amount THEN 'Amount Mismatch' END AS reason,
         CASE WHEN l_date IS NULL THEN s_date WHEN s_date IS NULL THEN l_date
              ELSE greatest(l_date, s_date) END AS opened
  FROM pairs),
aged AS (SELECT *, (SELECT as_of FROM d) - opened AS age FROM labelled WHERE reason IS NOT NULL)
SELECT (SELECT as_of FROM d) AS as_of_date, reason AS discrepancy_reason,
       CASE WHEN age >= 31 THEN 'over 30 days' WHEN age >= 15 THEN '15-30 days'
            WHEN age >= 8 THEN '8-14 days' WHEN age >= 4 THEN '4-7 days'
            WHEN age >= 2 THEN '2-3 days' WHEN age >= 0 THEN '0-1 days' END AS age_band,
       CASE WHEN age >= 31 THEN 31 WHEN age >= 15 THEN 15 WHEN age >= 8 THEN 8
            WHEN age >= 4 THEN 4 WHEN age >= 2 THEN 2 WHEN age >= 0 THEN 0 END AS min_age_days,
       count(*)::BIGINT AS break_count,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS internal_total,
       coalesce(sum(settled_amount), 0)::DECIMAL(20,2) AS gateway_total,
       min(opened) AS oldest_open_date
FROM aged GROUP BY ALL"""
