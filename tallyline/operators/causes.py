"""One likely cause for every break, found in steps: what one step explains, the next ones don't see."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import hygiene_key
from tallyline.operators.pairing import pair_feeds
from tallyline.operators.rematch import DEFAULT_WINDOW_DAYS, kept_links
from tallyline.operators.rules import as_of_column, key_rule_breaks, key_rule_filter, key_rule_reason
from tallyline.schemas import AMOUNT_MISMATCH, MISSING_IN_GATEWAY

SETTLED_IN_PARTS = "Settled in Parts"


def orders_settled_in_parts(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Orders whose several payouts add up to exactly their amount.

    Such an order has one ledger row and two or more settlement rows, all with an amount. Both inputs are free of
    repeated rows. Returns order_id, amount, settled_total, fee_total (NULL without any fee) and payout_count.
    """
    all_known = lambda c: F.count(c) == F.count(F.lit(1))
    orders = (
        ledger.where("order_id is not null")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("ledger_rows"), F.max("amount").alias("amount"))
        .where("ledger_rows = 1 and amount is not null")
    )
    paid = (
        settlements.where("order_id is not null")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payout_count"),
            F.when(all_known("settled_amount"), F.sum("settled_amount")).cast("decimal(20,2)").alias("settled_total"),
            F.sum("fee").cast("decimal(20,2)").alias("fee_total"),
        )
        .where("payout_count >= 2")
    )
    both = orders.join(paid, "order_id").where(F.col("amount") == F.col("settled_total"))
    return both.select("order_id", "amount", "settled_total", "fee_total", "payout_count")


def resolve_split_payments(ledger: DataFrame, settlements: DataFrame, as_of=None) -> DataFrame:
    """Key-rule breaks, with one row ``Settled in Parts`` for each order that its payouts cover together.

    Such an order's rows are taken out before pairing, so no order is both settled and a break.
    """
    settled = orders_settled_in_parts(ledger, settlements)
    ids = settled.select("order_id")
    rest = (rows.join(ids, "order_id", "left_anti") for rows in (ledger, settlements))
    money = lambda c: F.col(c).cast("decimal(20,2)").alias(c)
    breaks = key_rule_breaks(pair_feeds(*rest), as_of=as_of).select(
        "order_id", "internal_amount", money("gateway_amount"), money("gateway_fee"), "discrepancy_reason",
        F.lit(None).cast("long").alias("payout_count"), "reconciled_at",
    )
    in_parts = settled.select(
        "order_id",
        F.col("amount").alias("internal_amount"),
        F.col("settled_total").alias("gateway_amount"),
        F.col("fee_total").alias("gateway_fee"),
        F.lit(SETTLED_IN_PARTS).alias("discrepancy_reason"),
        "payout_count",
        as_of_column(as_of).alias("reconciled_at"),
    )
    return in_parts.unionByName(breaks)


def break_causes(
    ledger: DataFrame, settlements: DataFrame, as_of, written, waiting_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Key-rule breaks of feeds without repeated rows, each with its cause.

    Amounts that differ: ``Paid in Parts``, ``Order Id Reused`` (several ledger rows have the id), ``Cent Difference`` or
    ``Wrong Amount``. Rows without a partner: ``Order Id Altered`` (a lone row of the other feed has the same id but for
    case and outer white space), ``Order Id Lost`` (re-matching by amount and time links it with another row that is
    still unexplained), ``Awaiting Settlement`` (an order of the last ``waiting_days``) or ``Unexplained``.

    ``written`` stores a DataFrame under a name and returns it as read back. The breaks are stored once, with a
    number for each row, so equal rows can get different causes and no step repeats the pairing.
    """
    pairs = pair_feeds(ledger.withColumn("from_ledger", F.lit(True)), settlements).where(key_rule_filter())
    breaks = written(pairs.withColumn("order_row", F.monotonically_increasing_id()), "break-pairs")
    unequal = F.col("ledger_order_id").isNotNull() & F.col("settlement_order_id").isNotNull()

    in_parts = orders_settled_in_parts(ledger, settlements).select(F.col("order_id").alias("ledger_order_id"), F.lit(True).alias("in_parts"))
    reused = ledger.groupBy(F.col("order_id").alias("ledger_order_id")).agg((F.count(F.lit(1)) > 1).alias("reused")).where("reused")
    gap = F.abs(F.col("amount") - F.col("settled_amount"))
    mismatches = (
        breaks.where(unequal)
        .join(in_parts, "ledger_order_id", "left")
        .join(reused, "ledger_order_id", "left")
        .withColumn(
            "cause",
            F.when(F.col("in_parts"), "Paid in Parts")
            .when(F.col("reused"), "Order Id Reused")
            .when(gap == F.lit(Decimal("0.01")), "Cent Difference")
            .otherwise("Wrong Amount"),
        )
    )

    alone = breaks.where(~unequal).withColumn("from_ledger", F.coalesce("from_ledger", F.lit(False)))
    alone = alone.withColumn("alike", hygiene_key(F.coalesce("ledger_order_id", "settlement_order_id")))
    sides = alone.where("alike is not null").groupBy("alike").agg(
        (F.max("from_ledger") & ~F.min("from_ledger")).alias("altered")
    )
    alone = written(alone.join(sides.where("altered"), "alike", "left"), "lone-rows")
    rest = alone.where("altered is null")
    links = written(
        kept_links(
            rest.where("from_ledger").select(
                F.col("ledger_order_id").alias("order_id"), "amount", F.col("order_timestamp").alias("timestamp_utc"), "order_row"
            ),
            rest.where("not from_ledger").select(
                "settlement_id", F.col("settlement_order_id").alias("order_id"), "settled_amount", "fee",
                F.col("settlement_timestamp").alias("timestamp_utc"),
            ),
            waiting_days,
        ),
        "lost-ids",
    )
    lost_rows = links.select("order_row").unionByName(
        rest.join(links.select("settlement_id"), "settlement_id", "left_semi").select("order_row")
    )
    recent = F.col("order_timestamp") > as_of_column(as_of) - F.expr(f"INTERVAL {int(waiting_days)} DAYS")
    awaited = (key_rule_reason() == MISSING_IN_GATEWAY) & F.coalesce(recent, F.lit(False))
    lone = alone.join(lost_rows.withColumn("lost", F.lit(True)), "order_row", "left").withColumn(
        "cause",
        F.when(F.col("altered"), "Order Id Altered")
        .when(F.col("lost"), "Order Id Lost")
        .when(awaited, "Awaiting Settlement")
        .otherwise("Unexplained"),
    )
    columns = [*breaks.columns, "cause"]
    both = mismatches.select(columns).unionByName(lone.select(columns))
    reason = F.when(unequal, AMOUNT_MISMATCH).otherwise(key_rule_reason())
    return both.select(
        F.coalesce("ledger_order_id", "settlement_order_id").alias("order_id"),
        F.col("amount").alias("internal_amount"),
        F.col("settled_amount").alias("gateway_amount"),
        F.col("fee").alias("gateway_fee"),
        reason.alias("discrepancy_reason"),
        as_of_column(as_of).alias("reconciled_at"),
        "cause",
    )
