"""Where the money is: deposits that lost their reference, and each order's way to the bank account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import parse_money
from tallyline.operators.dedup import deduplicated_ledger, one_row_per_settlement
from tallyline.operators.deposits import match_lost_deposits
from tallyline.operators.payouts import open_payouts, reconcile_payouts, trace_order_cash
from tallyline.plans.audits import DEDUP_LEDGER_SQL, DEDUP_SETTLEMENTS_SQL
from tallyline.plans.controls import PAYOUT_BANK_SQL
from tallyline.plans.tables import feed_batches, money_sql, read_table, silver_ledger, silver_settlements


def lost_reference_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Bank deposits without a reference, each with the payout that it pays where only one fits."""
    settlements = one_row_per_settlement(silver_settlements(spark, root))
    items, bank = read_table(spark, root, "payout_items"), read_table(spark, root, "bank_statement")
    lost = bank.where("payout_id is null").select("entry_id", "value_date", parse_money("amount").alias("amount"))
    return match_lost_deposits(lost, open_payouts(settlements, items, bank, feed_batches(spark, root)))


def order_cash_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the cash that was settled and received for it, and where the rest got stuck."""
    settlements = one_row_per_settlement(silver_settlements(spark, root))
    items, bank = read_table(spark, root, "payout_items"), read_table(spark, root, "bank_statement")
    payouts = reconcile_payouts(settlements, items, bank)
    return trace_order_cash(deduplicated_ledger(silver_ledger(spark, root)), settlements, items, payouts)


# --- reference SQL -------------------------------------------------------------------------

# Lists every solution, one by one.
LOST_DEPOSITS_SQL = f"""WITH s AS ({DEDUP_SETTLEMENTS_SQL}), b AS ({PAYOUT_BANK_SQL}),
days AS (SELECT payout_id, max(business_date) AS day
         FROM payout_items JOIN s USING (settlement_id) JOIN feed_batches USING (batch_id) GROUP BY payout_id),
p AS (SELECT b.payout_id, expected_total - bank_total AS due, day FROM b JOIN days USING (payout_id)
      WHERE item_count > 0 AND expected_total > bank_total),
e AS (SELECT entry_id, value_date, {money_sql('amount')} AS amount FROM bank_statement WHERE payout_id IS NULL),
fit AS (SELECT * FROM p JOIN e ON amount > 0 AND value_date BETWEEN day AND day + 5 AND amount <= due),
one AS (SELECT payout_id, entry_id FROM fit WHERE amount = due),
f AS (SELECT * FROM fit WHERE payout_id NOT IN (SELECT payout_id FROM one) AND entry_id NOT IN (SELECT entry_id FROM one)),
sol AS (SELECT payout_id, [entry_id] AS entries FROM one
        UNION ALL SELECT x.payout_id, [x.entry_id, y.entry_id]
        FROM f x JOIN f y ON x.payout_id = y.payout_id AND x.entry_id < y.entry_id AND x.amount + y.amount = x.due),
part AS (SELECT payout_id, entries, unnest(entries) AS entry_id FROM sol),
pn AS (SELECT payout_id, count(*) AS n FROM sol GROUP BY payout_id),
en AS (SELECT entry_id, count(*) AS n FROM part GROUP BY entry_id),
good AS (SELECT payout_id, entries FROM part JOIN en USING (entry_id) JOIN pn USING (payout_id)
         GROUP BY payout_id, entries HAVING max(en.n) = 1 AND max(pn.n) = 1),
held AS (SELECT payout_id, len(entries) AS k, unnest(entries) AS entry_id FROM good)
SELECT entry_id, value_date, amount, held.payout_id,
       CASE WHEN k = 1 THEN 'One Entry' WHEN k = 2 THEN 'Two Entries' WHEN en.n > 0 THEN 'Ambiguous' ELSE 'None' END AS match
FROM e LEFT JOIN held USING (entry_id) LEFT JOIN en USING (entry_id)"""

ORDER_CASH_SQL = f"""WITH l AS ({DEDUP_LEDGER_SQL}), s AS ({DEDUP_SETTLEMENTS_SQL}), b AS ({PAYOUT_BANK_SQL}),
x AS (SELECT s.order_id, s.settled_amount AS a, i.payout_id, b.status
      FROM s LEFT JOIN payout_items i USING (settlement_id) LEFT JOIN b ON b.payout_id = i.payout_id),
g AS (SELECT order_id, count(*) AS n, sum(a) AS settled, sum(a) FILTER (WHERE status = 'Matched') AS received,
             count(*) FILTER (WHERE payout_id IS NULL) AS loose, count(*) FILTER (WHERE status = 'Missing in Bank') AS unpaid,
             count(*) FILTER (WHERE status = 'Amount Mismatch') AS short
      FROM x WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT l.order_id, user_id, amount, timestamp_utc, coalesce(settled, 0)::DECIMAL(20,2) AS settled_total,
       coalesce(received, 0)::DECIMAL(20,2) AS received_total,
       CASE WHEN n IS NULL THEN 'Missing in Gateway' WHEN loose > 0 THEN 'Missing in Payout'
            WHEN unpaid > 0 THEN 'Missing in Bank' WHEN short > 0 THEN 'Payout Mismatch' ELSE 'Received' END AS stage
FROM l LEFT JOIN g ON g.order_id = l.order_id"""
