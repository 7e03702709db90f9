"""Reconciliation reports over a folder of feed tables.

Each job takes the session and the folder holding ``ledger_feed``, ``settlement_feed`` and
``feed_batches``, normalizes the feeds and returns a lazy DataFrame. Run times default to the
landing time of the newest file in the manifest, so reruns over the same files agree.
Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import metrics, rules
from tallyline.operators.normalize import normalize_ledger, normalize_settlements
from tallyline.operators.pairing import keyed_pairs, merged_pairs, pair_feeds
from tallyline.plans.pipeline import snapshot_of
from tallyline.plans.tables import (
    LATEST_LANDING_SQL,
    NORMALIZED_FEEDS_SQL,
    NORMALIZED_LEDGER_SQL,
    NORMALIZED_SETTLEMENTS_SQL,
    latest_landing,
    silver_ledger,
    silver_settlements,
)
from tallyline.session import new_work_dir
from tallyline.sources.files import write_parquet


def paired_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Normalized ledger and settlement rows paired on the exact order id."""
    return pair_feeds(silver_ledger(spark, root), silver_settlements(spark, root))


def _as_of(spark, root, as_of):
    return latest_landing(spark, root) if as_of is None else as_of


def normalize_ledger_feed(spark: SparkSession, root: str) -> DataFrame:
    """The ledger feed as typed silver rows."""
    return silver_ledger(spark, root)


def normalize_settlement_feed(spark: SparkSession, root: str) -> DataFrame:
    """The settlement feed as typed silver rows."""
    return silver_settlements(spark, root)


def reconciliation_join_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Full outer pairing keeping both sides' ids."""
    return keyed_pairs(paired_feeds(spark, root))


def reconciliation_join_merged(spark: SparkSession, root: str) -> DataFrame:
    """Full outer pairing with one merged id and renamed side timestamps."""
    return merged_pairs(paired_feeds(spark, root))


def key_rule_breaks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The gold break table under the key rule."""
    return rules.key_rule_breaks(paired_feeds(spark, root), as_of=_as_of(spark, root, as_of))


def tolerance_reconciliation(
    spark: SparkSession, root: str, tolerance="0.01", as_of=None
) -> DataFrame:
    """Key-rule breaks that ignore amount differences within ``tolerance``."""
    return rules.key_rule_breaks(
        paired_feeds(spark, root), as_of=_as_of(spark, root, as_of), tolerance=tolerance
    )


def amount_rule_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Every amount-rule break with full detail of both sides."""
    return rules.amount_rule_breaks(merged_pairs(paired_feeds(spark, root)))


def match_status_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every pair labelled in the key rule's order, matches included."""
    return rules.match_status(paired_feeds(spark, root))


def rule_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Pairs on which the two rules give different results."""
    return rules.rule_disagreements(paired_feeds(spark, root))


def total_breaks(spark: SparkSession, root: str) -> DataFrame:
    return metrics.total_breaks(key_rule_breaks(spark, root))


def breaks_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return metrics.breaks_by_reason(key_rule_breaks(spark, root))


def reasons_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    return metrics.reasons_by_frequency(key_rule_breaks(spark, root))


def revenue_leakage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_leakage(key_rule_breaks(spark, root))


def orphaned_payments(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orphaned_payments(key_rule_breaks(spark, root))


def financial_slippage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.financial_slippage(key_rule_breaks(spark, root))


def fee_transparency(spark: SparkSession, root: str) -> DataFrame:
    return metrics.fee_transparency(silver_settlements(spark, root))


def business_metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.business_metrics_summary(
        key_rule_breaks(spark, root), silver_settlements(spark, root)
    )


def _breaks_with_side_columns(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    pairs = paired_feeds(spark, root)
    reason = rules.key_rule_reason()
    return pairs.filter(rules.key_rule_filter()).select(
        F.col("amount").alias("internal_amount"),
        F.col("settled_amount").alias("gateway_amount"),
        reason.alias("discrepancy_reason"),
        *extra,
    )


def leakage_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid and mispaid value per customer account."""
    breaks = _breaks_with_side_columns(
        spark, root, "user_id", F.col("ledger_batch_id").isNotNull().alias("has_ledger_row")
    )
    return metrics.leakage_by_user(breaks)


def top_leakage_users(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most unpaid order value."""
    return metrics.top_leakage_users(leakage_by_user(spark, root), n=n)


def largest_mismatches(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` mismatches with the largest absolute difference."""
    return metrics.largest_mismatches(key_rule_breaks(spark, root), n=n)


def multi_gateway_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Key-rule break counts and totals per gateway and reason."""
    breaks = _breaks_with_side_columns(spark, root, "gateway")
    return breaks.groupBy("gateway", "discrepancy_reason").agg(
        F.count(F.lit(1)).alias("break_count"),
        metrics.sum_money("internal_amount").alias("internal_total"),
        metrics.sum_money("gateway_amount").alias("gateway_total"),
    )


def break_snapshot_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Write the first ``n`` amount-rule breaks in a total order, without their label; read back."""
    path = new_work_dir(spark, "break-snapshot")
    write_parquet(snapshot_of(silver_ledger(spark, root), silver_settlements(spark, root), n), path)
    return spark.read.parquet(path)


# --- reference SQL -------------------------------------------------------------------------

PAIRS_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
pairs AS (
  SELECT l.order_id AS ledger_order_id, l.user_id, l.amount, l.timestamp_utc AS order_timestamp,
         l.batch_id AS ledger_batch_id,
         s.settlement_id, s.order_id AS settlement_order_id, s.settled_amount, s.fee,
         s.timestamp_utc AS settlement_timestamp, s.gateway, s.batch_id AS settlement_batch_id
  FROM ledger l FULL OUTER JOIN settlements s ON l.order_id = s.order_id)"""

_KEY_REASON_SQL = """CASE WHEN ledger_order_id IS NULL THEN 'Missing in Internal'
            WHEN settlement_order_id IS NULL THEN 'Missing in Gateway'
            WHEN amount <> settled_amount THEN 'Amount Mismatch' END"""

_AMOUNT_REASON_SQL = """CASE WHEN amount IS NULL THEN 'Missing in Internal'
            WHEN settled_amount IS NULL THEN 'Missing in Gateway'
            WHEN amount <> settled_amount THEN 'Amount Mismatch' END"""

KEYED_PAIRS_SQL = (
    PAIRS_SQL
    + " SELECT ledger_order_id, amount, settlement_order_id, settled_amount, fee FROM pairs"
)

MERGED_PAIRS_SQL = (
    PAIRS_SQL
    + """ SELECT coalesce(ledger_order_id, settlement_order_id) AS order_id, user_id, amount,
       order_timestamp, settlement_id, settled_amount, fee, settlement_timestamp FROM pairs"""
)

KEY_BREAKS_CTE_SQL = (
    PAIRS_SQL
    + f""",
breaks AS (
  SELECT coalesce(ledger_order_id, settlement_order_id) AS order_id, amount AS internal_amount,
         settled_amount AS gateway_amount, fee AS gateway_fee,
         {_KEY_REASON_SQL} AS discrepancy_reason,
         {LATEST_LANDING_SQL} AS reconciled_at,
         user_id, gateway, ledger_batch_id
  FROM pairs WHERE ({_KEY_REASON_SQL}) IS NOT NULL)"""
)

KEY_RULE_BREAKS_SQL = (
    KEY_BREAKS_CTE_SQL
    + """ SELECT order_id, internal_amount, gateway_amount, gateway_fee, discrepancy_reason,
       reconciled_at FROM breaks"""
)

TOLERANCE_BREAKS_SQL = (
    PAIRS_SQL
    + f""" SELECT coalesce(ledger_order_id, settlement_order_id) AS order_id,
       amount AS internal_amount, settled_amount AS gateway_amount, fee AS gateway_fee,
       CASE WHEN ledger_order_id IS NULL THEN 'Missing in Internal'
            WHEN settlement_order_id IS NULL THEN 'Missing in Gateway'
            ELSE 'Amount Mismatch' END AS discrepancy_reason,
       {LATEST_LANDING_SQL} AS reconciled_at
FROM pairs WHERE ledger_order_id IS NULL OR settlement_order_id IS NULL
   OR abs(amount - settled_amount) > 0.01"""
)

AMOUNT_RULE_BREAKS_SQL = (
    PAIRS_SQL
    + f""" SELECT coalesce(ledger_order_id, settlement_order_id) AS order_id, user_id, amount,
       order_timestamp, settlement_id, settled_amount, fee, settlement_timestamp,
       {_AMOUNT_REASON_SQL} AS discrepancy_reason
FROM pairs WHERE amount IS NULL OR settled_amount IS NULL OR amount <> settled_amount"""
)

MATCH_STATUS_SQL = (
    PAIRS_SQL
    + f""" SELECT coalesce(ledger_order_id, settlement_order_id) AS order_id,
       amount AS internal_amount, settled_amount AS gateway_amount,
       coalesce({_KEY_REASON_SQL}, 'Other Discrepancy') AS status FROM pairs"""
)

RULE_DISAGREEMENTS_SQL = (
    PAIRS_SQL
    + f""", labelled AS (
  SELECT coalesce(ledger_order_id, settlement_order_id) AS order_id, amount, settled_amount,
         {_KEY_REASON_SQL} AS key_reason, {_AMOUNT_REASON_SQL} AS amount_reason FROM pairs)
SELECT * FROM labelled WHERE key_reason IS DISTINCT FROM amount_reason"""
)

TOTAL_BREAKS_SQL = KEY_BREAKS_CTE_SQL + " SELECT count(*)::BIGINT AS total_breaks FROM breaks"

BREAKS_BY_REASON_SQL = (
    KEY_BREAKS_CTE_SQL
    + " SELECT discrepancy_reason, count(*)::BIGINT AS break_count FROM breaks GROUP BY 1"
)

REASONS_BY_FREQUENCY_SQL = (
    KEY_BREAKS_CTE_SQL
    + """, counts AS (SELECT discrepancy_reason, count(*)::BIGINT AS break_count FROM breaks
                      GROUP BY 1)
SELECT row_number() OVER (ORDER BY break_count DESC, discrepancy_reason)::INTEGER AS rank,
       discrepancy_reason, break_count FROM counts"""
)

REVENUE_LEAKAGE_SQL = (
    KEY_BREAKS_CTE_SQL
    + """ SELECT count(*) FILTER (WHERE discrepancy_reason = 'Missing in Gateway')::BIGINT
             AS order_count,
       coalesce(sum(internal_amount) FILTER (WHERE discrepancy_reason = 'Missing in Gateway'),
                0)::DECIMAL(20,2) AS leaked_amount FROM breaks"""
)

ORPHANED_PAYMENTS_SQL = (
    KEY_BREAKS_CTE_SQL
    + """ SELECT count(*) FILTER (WHERE discrepancy_reason = 'Missing in Internal')::BIGINT
             AS payment_count,
       coalesce(sum(gateway_amount) FILTER (WHERE discrepancy_reason = 'Missing in Internal'),
                0)::DECIMAL(20,2) AS orphaned_amount FROM breaks"""
)

FINANCIAL_SLIPPAGE_SQL = (
    KEY_BREAKS_CTE_SQL
    + """ SELECT count(*) FILTER (WHERE discrepancy_reason = 'Amount Mismatch')::BIGINT
             AS mismatch_count,
       coalesce(sum(internal_amount - gateway_amount)
                FILTER (WHERE discrepancy_reason = 'Amount Mismatch'), 0)::DECIMAL(20,2)
             AS net_slippage,
       coalesce(sum(abs(internal_amount - gateway_amount))
                FILTER (WHERE discrepancy_reason = 'Amount Mismatch'), 0)::DECIMAL(20,2)
             AS gross_slippage FROM breaks"""
)

FEE_TRANSPARENCY_SQL = f"""WITH {NORMALIZED_FEEDS_SQL}
SELECT count(*)::BIGINT AS settlement_count,
       coalesce(sum(settled_amount), 0)::DECIMAL(20,2) AS total_settled,
       coalesce(sum(fee), 0)::DECIMAL(20,2) AS total_fees FROM settlements"""

BUSINESS_METRICS_SQL = (
    KEY_BREAKS_CTE_SQL
    + """, b AS (
  SELECT count(*) FILTER (WHERE discrepancy_reason = 'Missing in Gateway')::BIGINT AS order_count,
         coalesce(sum(internal_amount) FILTER (WHERE discrepancy_reason = 'Missing in Gateway'),
                  0)::DECIMAL(20,2) AS leaked_amount,
         count(*) FILTER (WHERE discrepancy_reason = 'Missing in Internal')::BIGINT
             AS payment_count,
         coalesce(sum(gateway_amount) FILTER (WHERE discrepancy_reason = 'Missing in Internal'),
                  0)::DECIMAL(20,2) AS orphaned_amount,
         count(*) FILTER (WHERE discrepancy_reason = 'Amount Mismatch')::BIGINT AS mismatch_count,
         coalesce(sum(internal_amount - gateway_amount)
                  FILTER (WHERE discrepancy_reason = 'Amount Mismatch'), 0)::DECIMAL(20,2)
             AS net_slippage,
         coalesce(sum(abs(internal_amount - gateway_amount))
                  FILTER (WHERE discrepancy_reason = 'Amount Mismatch'), 0)::DECIMAL(20,2)
             AS gross_slippage FROM breaks),
f AS (SELECT count(*)::BIGINT AS settlement_count,
             coalesce(sum(settled_amount), 0)::DECIMAL(20,2) AS total_settled,
             coalesce(sum(fee), 0)::DECIMAL(20,2) AS total_fees FROM settlements)
SELECT * FROM b, f"""
)

LEAKAGE_BY_USER_SQL = (
    KEY_BREAKS_CTE_SQL
    + """ SELECT user_id,
       count(*) FILTER (WHERE discrepancy_reason = 'Missing in Gateway')::BIGINT AS unpaid_count,
       coalesce(sum(internal_amount) FILTER (WHERE discrepancy_reason = 'Missing in Gateway'),
                0)::DECIMAL(20,2) AS unpaid_amount,
       count(*) FILTER (WHERE discrepancy_reason = 'Amount Mismatch')::BIGINT AS mismatch_count,
       coalesce(sum(internal_amount - gateway_amount)
                FILTER (WHERE discrepancy_reason = 'Amount Mismatch'), 0)::DECIMAL(20,2)
             AS net_slippage
FROM breaks
WHERE ledger_batch_id IS NOT NULL
  AND discrepancy_reason IN ('Missing in Gateway', 'Amount Mismatch')
GROUP BY user_id"""
)

TOP_LEAKAGE_USERS_SQL = (
    "WITH u AS ("
    + LEAKAGE_BY_USER_SQL
    + """)
SELECT row_number() OVER (ORDER BY unpaid_amount DESC, user_id ASC NULLS LAST)::INTEGER AS rank,
       user_id, unpaid_count, unpaid_amount
FROM u WHERE unpaid_count > 0
ORDER BY unpaid_amount DESC, user_id ASC NULLS LAST LIMIT 20"""
)

LARGEST_MISMATCHES_SQL = (
    KEY_BREAKS_CTE_SQL
    + """, ranked AS (
  SELECT row_number() OVER (ORDER BY abs(internal_amount - gateway_amount) DESC,
                                     order_id ASC NULLS LAST, internal_amount ASC NULLS LAST,
                                     gateway_amount ASC NULLS LAST, gateway_fee ASC NULLS LAST)
           AS rank,
         order_id, internal_amount, gateway_amount, gateway_fee,
         (internal_amount - gateway_amount)::DECIMAL(11,2) AS difference
  FROM breaks WHERE discrepancy_reason = 'Amount Mismatch')
SELECT rank::INTEGER AS rank, order_id, internal_amount, gateway_amount, gateway_fee, difference
FROM ranked WHERE rank <= 100"""
)

MULTI_GATEWAY_SQL = (
    KEY_BREAKS_CTE_SQL
    + """ SELECT gateway, discrepancy_reason, count(*)::BIGINT AS break_count,
       coalesce(sum(internal_amount), 0)::DECIMAL(20,2) AS internal_total,
       coalesce(sum(gateway_amount), 0)::DECIMAL(20,2) AS gateway_total
FROM breaks GROUP BY gateway, discrepancy_reason"""
)

SNAPSHOT_SQL = (
    PAIRS_SQL
    + """ SELECT coalesce(ledger_order_id, settlement_order_id) AS order_id, user_id, amount,
       order_timestamp, settlement_id, settled_amount, fee, settlement_timestamp
FROM pairs WHERE amount IS NULL OR settled_amount IS NULL OR amount <> settled_amount
ORDER BY order_id ASC NULLS LAST, settlement_id ASC NULLS LAST, amount ASC NULLS LAST,
         settled_amount ASC NULLS LAST, fee ASC NULLS LAST, user_id ASC NULLS LAST,
         order_timestamp ASC NULLS LAST, settlement_timestamp ASC NULLS LAST
LIMIT 1000"""
)

NORMALIZE_LEDGER_SQL = NORMALIZED_LEDGER_SQL
NORMALIZE_SETTLEMENTS_SQL = NORMALIZED_SETTLEMENTS_SQL


def feed_break_counts(ledger_raw: DataFrame, settlements_raw: DataFrame) -> DataFrame:
    """Break counts per rule and reason for any pair of raw feeds, normalized first."""
    pairs = pair_feeds(normalize_ledger(ledger_raw), normalize_settlements(settlements_raw))
    return metrics.rule_break_counts(pairs)


def feed_finance_metrics(ledger_raw: DataFrame, settlements_raw: DataFrame) -> DataFrame:
    """The key-rule finance metrics for any pair of raw feeds, normalized first."""
    settlements = normalize_settlements(settlements_raw)
    pairs = pair_feeds(normalize_ledger(ledger_raw), settlements)
    return metrics.finance_metrics(rules.key_rule_breaks(pairs), settlements)
