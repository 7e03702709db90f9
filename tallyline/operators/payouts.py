"""Payouts (bank transfers that group settlements) against the company's bank statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import parse_money, sum_money
from tallyline.schemas import AMOUNT_MISMATCH, MISSING_IN_GATEWAY

MISSING_IN_BANK = "Missing in Bank"
MATCHED = "Matched"
MISSING_IN_PAYOUT = "Missing in Payout"
PAYOUT_MISMATCH = "Payout Mismatch"
RECEIVED = "Received"


def announced_payouts(settlements: DataFrame, items: DataFrame) -> DataFrame:
    """What each payout should bring: payout_id, item_count, unreported_items, expected_total.

    ``settlements`` has one row per settlement_id. An item is unreported while its settlement is unknown or has no
    readable amount. Fees are not subtracted: settled amounts are cash.
    """
    paid = settlements.select("settlement_id", "settled_amount")
    return (
        items.join(paid, "settlement_id", "left")
        .groupBy("payout_id")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.count_if(F.col("settled_amount").isNull()).alias("unreported_items"),
            sum_money("settled_amount").alias("expected_total"),
        )
    )


def reconcile_payouts(settlements: DataFrame, items: DataFrame, bank: DataFrame) -> DataFrame:
    """Every payout with what the gateway announced, what the bank booked, and whether they agree.

    ``items`` (settlement_id, payout_id) says which payout holds a settlement; ``bank`` has entry_id, payout_id and
    amount as text, negative for a reversal. All entries of a payout add up, so a payment that was booked, reversed
    and booked again matches. An entry whose payout is unknown to the bank matches nothing and is listed by itself, with
    its entry_id. Both sides have one row per payout before they meet, so no payout is large there.
    """
    entries = bank.select("entry_id", "payout_id", parse_money("amount").alias("amount"))
    booked = entries.where("payout_id is not null").groupBy("payout_id").agg(sum_money("amount").alias("bank_total"))
    booked = booked.withColumn("entry_id", F.lit(None).cast("long"))
    lost = entries.where("payout_id is null").select(
        "payout_id", F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("bank_total"), "entry_id"
    )
    announced = announced_payouts(settlements, items)
    both = announced.join(booked, "payout_id", "full").unionByName(lost, allowMissingColumns=True)
    status = (
        F.when(F.col("item_count").isNull(), MISSING_IN_GATEWAY)
        .when(F.col("bank_total").isNull(), MISSING_IN_BANK)
        .when(F.col("expected_total") != F.col("bank_total"), AMOUNT_MISMATCH)
        .otherwise(MATCHED)
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    total = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(20,2)").alias(name)
    return both.select(
        "payout_id",
        "entry_id",
        count("item_count"),
        count("unreported_items"),
        total("expected_total"),
        total("bank_total"),
        status.alias("status"),
    )


def open_payouts(settlements: DataFrame, items: DataFrame, bank: DataFrame, files: DataFrame) -> DataFrame:
    """Payouts that brought less than announced: payout_id, due (what is missing) and day (of their latest file)."""
    dated = settlements.join(files.select("batch_id", "business_date"), "batch_id").select("settlement_id", "business_date")
    days = items.join(dated, "settlement_id").groupBy("payout_id").agg(F.max("business_date").alias("day"))
    short = reconcile_payouts(settlements, items, bank).where("item_count > 0 and expected_total > bank_total")
    due = (F.col("expected_total") - F.col("bank_total")).cast("decimal(20,2)")
    return short.join(days, "payout_id").select("payout_id", due.alias("due"), "day")


def trace_order_cash(ledger: DataFrame, settlements: DataFrame, items: DataFrame, payouts: DataFrame) -> DataFrame:
    """How far each order's money came: through the gateway, into a payout, to the bank account.

    ``ledger`` has one row per order record and ``settlements`` one per settlement; ``payouts`` is the result of
    :func:`reconcile_payouts`. The stage is the first place where any of an order's settlements got stuck. Settlements
    are added up per order before they meet the ledger, so ledger rows that share an id multiply nothing.
    """
    status = payouts.where("payout_id is not null").select("payout_id", F.col("status").alias("payout_status"))
    paid = settlements.where("order_id is not null").select("settlement_id", "order_id", "settled_amount")
    placed = paid.join(items.join(status, "payout_id", "left"), "settlement_id", "left")
    any_with = lambda condition: F.coalesce(F.max(condition), F.lit(False))
    received = F.when(F.col("payout_status") == MATCHED, F.col("settled_amount"))
    by_order = placed.groupBy("order_id").agg(
        sum_money("settled_amount").alias("settled_total"),
        sum_money(received).alias("received_total"),
        F.when(any_with(F.col("payout_id").isNull()), MISSING_IN_PAYOUT)
        .when(any_with(F.col("payout_status") == MISSING_IN_BANK), MISSING_IN_BANK)
        .when(any_with(F.col("payout_status") == AMOUNT_MISMATCH), PAYOUT_MISMATCH)
        .otherwise(RECEIVED)
        .alias("stage"),
    )
    total = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(20,2)").alias(name)
    return ledger.join(by_order, "order_id", "left").select(
        "order_id",
        "user_id",
        "amount",
        "timestamp_utc",
        total("settled_total"),
        total("received_total"),
        F.coalesce("stage", F.lit(MISSING_IN_GATEWAY)).alias("stage"),
    )
