"""Controls around the daily job: payouts against the bank, whole files only, and what became of each break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import causes
from tallyline.operators.completeness import file_completeness, split_by_completeness
from tallyline.operators.dedup import deduplicated_ledger, one_row_per_settlement
from tallyline.operators.normalize import normalize_ledger, normalize_settlements
from tallyline.operators.payouts import reconcile_payouts
from tallyline.plans.audits import DEDUP_LEDGER_SQL, DEDUP_SETTLEMENTS_SQL, RECONCILE_DEDUP_SQL
from tallyline.plans.history import BREAK_HISTORY_SQL, open_break_spans
from tallyline.plans.pipeline import Layout
from tallyline.plans.tables import (
    LATEST_LANDING_SQL,
    NORMALIZED_FEEDS_SQL,
    feed_batches,
    latest_landing,
    money_sql,
    raw_ledger,
    raw_settlements,
    read_table,
    silver_ledger,
    silver_settlements,
)
from tallyline.session import new_work_dir
from tallyline.sources.files import write_parquet


def payout_bank_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payouts that never arrived, arrived short or belong to nobody, beside those that match."""
    settlements = one_row_per_settlement(silver_settlements(spark, root))
    return reconcile_payouts(settlements, read_table(spark, root, "payout_items"), read_table(spark, root, "bank_statement"))


def load_complete_files(
    ledger_raw: DataFrame, settlements_raw: DataFrame, batches: DataFrame, trailers: DataFrame, layout: Layout
) -> DataFrame:
    """Load the files that arrived whole into silver, hold all others in quarantine, and return each file's status.

    Both layers are written anew, so a file that is sent again whole moves from quarantine to silver. Quarantine keeps
    the raw text, with the status that holds a row back.
    """
    ledger, settlements = normalize_ledger(ledger_raw), normalize_settlements(settlements_raw)
    path = layout.path("control", "files")
    write_parquet(file_completeness(ledger, settlements, batches, trailers), path)
    files = batches.sparkSession.read.parquet(path)
    feeds = (
        (ledger_raw, normalize_ledger, layout.silver_ledger, "ledger"),
        (settlements_raw, normalize_settlements, layout.silver_settlements, "settlements"),
    )
    for raw, normalize, silver, name in feeds:
        whole, held = split_by_completeness(raw, files)
        write_parquet(normalize(whole), silver)
        write_parquet(held, layout.path("quarantine", name))
    return files


def landed_file_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with its declared and landed rows and totals, once the gate has let the complete ones through."""
    layout = Layout(new_work_dir(spark, "complete-files"))
    trailers = read_table(spark, root, "file_trailers")
    return load_complete_files(raw_ledger(spark, root), raw_settlements(spark, root), feed_batches(spark, root), trailers, layout)


def break_lifecycle(spans: DataFrame, dates: DataFrame) -> DataFrame:
    """When each break opened and cleared, and under which reason its order stayed open.

    ``spans`` are open breaks as in :func:`~tallyline.plans.history.open_break_spans`, ``dates`` the business dates
    (column business_date). All spans of an order id and reason end on the same date, so together they are one span,
    from the earliest start. Positions in the list of dates give its length, without a row for each open day.
    An order id has at most one row per reason, and the next reason is the one that is open on the date the last one cleared.
    """
    ends = F.when(F.count("until") == F.count(F.lit(1)), F.max("until"))
    breaks = (
        spans.where("order_id is not null")
        .groupBy("order_id", "discrepancy_reason")
        .agg(F.min("start").alias("opened_date"), ends.alias("cleared_date"))
    )
    # one row per business date
    place = F.row_number().over(Window.orderBy("business_date"))
    dates = dates.select("business_date").distinct().withColumn("place", place)
    days = dates.agg(F.count(F.lit(1)).alias("days")).withColumn("none", F.lit(True))
    at = lambda date: dates.select(F.col("business_date").alias(date), F.col("place").alias(f"{date}_place"))
    placed = (
        breaks.join(at("opened_date"), "opened_date")
        .join(at("cleared_date"), "cleared_date", "left")
        .join(days, F.col("cleared_date_place").isNull() == F.col("none"), "left")
    )
    order = Window.partitionBy("order_id").orderBy("opened_date", "discrepancy_reason")
    later = lambda c: F.lead(c).over(order)
    still = later("cleared_date").isNull() | (later("cleared_date") > F.col("cleared_date"))
    follows = (later("opened_date") <= F.col("cleared_date")) & still
    length = F.coalesce("cleared_date_place", F.col("days") + 1) - F.col("opened_date_place")
    return placed.select(
        "order_id",
        "discrepancy_reason",
        "opened_date",
        length.cast("long").alias("open_dates"),
        "cleared_date",
        F.when(follows, later("discrepancy_reason")).alias("next_reason"),
    )


def break_lifecycles(spark: SparkSession, root: str) -> DataFrame:
    """How long each order's breaks stayed open, and into what they cleared."""
    manifest = feed_batches(spark, root)
    return break_lifecycle(open_break_spans(silver_ledger(spark, root), silver_settlements(spark, root), manifest), manifest)


def _without_repeats(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ledger = deduplicated_ledger(silver_ledger(spark, root)).drop("first_batch_id", "copies")
    return ledger, one_row_per_settlement(silver_settlements(spark, root))


def split_payment_resolution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Breaks without the mismatches of orders that several payouts cover; each such order is one settled row."""
    as_of = latest_landing(spark, root) if as_of is None else as_of
    return causes.resolve_split_payments(*_without_repeats(spark, root), as_of=as_of)


def break_causes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every break of the deduplicated feeds with its likely cause."""
    as_of = latest_landing(spark, root) if as_of is None else as_of
    folder = new_work_dir(spark, "break-causes")

    def written(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # several steps read both feeds; repeated rows are looked for once
    ledger, settlements = _without_repeats(spark, root)
    return causes.break_causes(written(ledger, "ledger"), written(settlements, "settlements"), as_of, written)


# --- reference SQL -------------------------------------------------------------------------

PAYOUT_BANK_SQL = f"""WITH one AS ({DEDUP_SETTLEMENTS_SQL}),
g AS (SELECT payout_id, count(*) AS items, count(*) FILTER (WHERE settled_amount IS NULL) AS unreported,
             coalesce(sum(settled_amount), 0) AS expected
      FROM payout_items LEFT JOIN one USING (settlement_id) GROUP BY payout_id),
b AS (SELECT payout_id, CASE WHEN payout_id IS NULL THEN entry_id END AS entry_id,
             coalesce(sum({money_sql('amount')}), 0) AS booked
      FROM bank_statement GROUP BY ALL)
SELECT coalesce(g.payout_id, b.payout_id) AS payout_id, entry_id, coalesce(items, 0)::BIGINT AS item_count,
       coalesce(unreported, 0)::BIGINT AS unreported_items, coalesce(expected, 0)::DECIMAL(20,2) AS expected_total,
       coalesce(booked, 0)::DECIMAL(20,2) AS bank_total,
       CASE WHEN items IS NULL THEN 'Missing in Gateway' WHEN booked IS NULL THEN 'Missing in Bank'
            WHEN expected <> booked THEN 'Amount Mismatch' ELSE 'Matched' END AS status
FROM g FULL OUTER JOIN b ON g.payout_id = b.payout_id"""

FILE_COMPLETENESS_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
r AS (SELECT batch_id, true AS orders, amount AS a FROM ledger
      UNION ALL SELECT batch_id, false, settled_amount FROM settlements),
landed AS (SELECT b.batch_id, b.file_name, count(r.batch_id)::BIGINT AS landed_rows,
                  coalesce(sum(r.a), 0)::DECIMAL(20,2) AS landed_total
           FROM feed_batches b LEFT JOIN r ON r.batch_id = b.batch_id AND r.orders = (b.feed = 'orders')
           GROUP BY b.batch_id, b.file_name),
declared AS (SELECT batch_id,
                    CASE WHEN count(declared_rows) = count(*) THEN sum(declared_rows)::BIGINT END AS declared_rows,
                    CASE WHEN count(declared_total) = count(*)
                         THEN sum(declared_total::DECIMAL(38,2))::DECIMAL(20,2) END AS declared_total
             FROM file_trailers GROUP BY batch_id)
SELECT batch_id, file_name, declared_rows, landed_rows, declared_total, landed_total,
       CASE WHEN declared_rows IS NULL OR declared_total IS NULL THEN 'undeclared'
            WHEN landed_rows < declared_rows THEN 'rows_missing' WHEN landed_rows > declared_rows THEN 'rows_surplus'
            WHEN landed_total <> declared_total THEN 'total_differs' ELSE 'complete' END AS status
FROM landed LEFT JOIN declared USING (batch_id)"""

# Counted from the break table of every date.
BREAK_LIFECYCLE_SQL = f"""WITH h AS (SELECT DISTINCT run_date, order_id, discrepancy_reason FROM ({BREAK_HISTORY_SQL})
           WHERE order_id IS NOT NULL),
d AS (SELECT DISTINCT business_date AS day FROM feed_batches),
b AS (SELECT order_id, discrepancy_reason, min(run_date) AS opened_date, count(*)::BIGINT AS open_dates,
             (SELECT min(day) FROM d WHERE day > max(run_date)) AS cleared_date
      FROM h GROUP BY order_id, discrepancy_reason)
SELECT b.*, h.discrepancy_reason AS next_reason
FROM b LEFT JOIN h ON h.order_id = b.order_id AND h.run_date = b.cleared_date"""


SPLIT_PAYMENT_SQL = f"""WITH l AS ({DEDUP_LEDGER_SQL}), s AS ({DEDUP_SETTLEMENTS_SQL}), r AS ({RECONCILE_DEDUP_SQL}),
lo AS (SELECT order_id, min(amount) AS amount FROM l WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1),
so AS (SELECT order_id, count(*) AS n, sum(settled_amount) AS paid, sum(fee) AS fees FROM s
       WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1 AND count(settled_amount) = count(*)),
p AS (SELECT order_id, amount, paid, fees, n FROM lo JOIN so USING (order_id) WHERE amount = paid)
SELECT order_id, amount AS internal_amount, paid::DECIMAL(20,2) AS gateway_amount, fees::DECIMAL(20,2) AS gateway_fee,
       'Settled in Parts' AS discrepancy_reason, n::BIGINT AS payout_count, {LATEST_LANDING_SQL} AS reconciled_at FROM p
UNION ALL
SELECT order_id, internal_amount, gateway_amount, gateway_fee, discrepancy_reason, NULL, reconciled_at
FROM r WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM p)"""
