"""Finance metrics and break counts.

All of these are single-pass aggregations: Spark computes partial aggregates map-side, so only
one row per group and map task crosses the shuffle, whatever the skew of the grouping key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.money import sum_money
from tallyline.schemas import AMOUNT_MISMATCH, MISSING_IN_GATEWAY, MISSING_IN_INTERNAL


def _is(reason: str):
    return F.col("discrepancy_reason") == F.lit(reason)


def total_breaks(breaks: DataFrame) -> DataFrame:
    """Count of break rows, NULL ids and repeats included."""
    return breaks.agg(F.count(F.lit(1)).alias("total_breaks"))


def breaks_by_reason(breaks: DataFrame) -> DataFrame:
    """Break rows per reason; a reason with no rows has no row."""
    return breaks.groupBy("discrepancy_reason").agg(F.count(F.lit(1)).alias("break_count"))


def reasons_by_frequency(breaks: DataFrame) -> DataFrame:
    """Reasons ranked by break count, most frequent first, ties by reason.

    There are at most a handful of reasons, so the ranking window runs over a tiny input.
    """
    counts = breaks_by_reason(breaks)
    w = Window.orderBy(F.desc("break_count"), F.asc("discrepancy_reason"))
    return counts.select(
        F.row_number().over(w).cast("int").alias("rank"), "discrepancy_reason", "break_count"
    )


def revenue_leakage(breaks: DataFrame) -> DataFrame:
    """Orders the gateway never paid: count and ledger value of Missing in Gateway breaks."""
    mg = _is(MISSING_IN_GATEWAY)
    return breaks.agg(
        F.count_if(mg).cast("long").alias("order_count"),
        sum_money(F.when(mg, F.col("internal_amount"))).alias("leaked_amount"),
    )


def orphaned_payments(breaks: DataFrame) -> DataFrame:
    """Money with no ledger order: count and settled value of Missing in Internal breaks."""
    mi = _is(MISSING_IN_INTERNAL)
    return breaks.agg(
        F.count_if(mi).cast("long").alias("payment_count"),
        sum_money(F.when(mi, F.col("gateway_amount"))).alias("orphaned_amount"),
    )


def financial_slippage(breaks: DataFrame) -> DataFrame:
    """Amount mismatches: count, net and gross ledger-minus-gateway difference."""
    am = _is(AMOUNT_MISMATCH)
    diff = F.col("internal_amount") - F.col("gateway_amount")
    return breaks.agg(
        F.count_if(am).cast("long").alias("mismatch_count"),
        sum_money(F.when(am, diff)).alias("net_slippage"),
        sum_money(F.when(am, F.abs(diff))).alias("gross_slippage"),
    )


def fee_transparency(settlements: DataFrame) -> DataFrame:
    """Count, settled total and fee total over every settlement row, not only breaks."""
    return settlements.agg(
        F.count(F.lit(1)).alias("settlement_count"),
        sum_money("settled_amount").alias("total_settled"),
        sum_money("fee").alias("total_fees"),
    )


def break_metrics(breaks: DataFrame) -> DataFrame:
    """Leakage, orphaned payments and slippage in one pass over the breaks."""
    mg, mi, am = _is(MISSING_IN_GATEWAY), _is(MISSING_IN_INTERNAL), _is(AMOUNT_MISMATCH)
    diff = F.col("internal_amount") - F.col("gateway_amount")
    return breaks.agg(
        F.count_if(mg).cast("long").alias("order_count"),
        sum_money(F.when(mg, F.col("internal_amount"))).alias("leaked_amount"),
        F.count_if(mi).cast("long").alias("payment_count"),
        sum_money(F.when(mi, F.col("gateway_amount"))).alias("orphaned_amount"),
        F.count_if(am).cast("long").alias("mismatch_count"),
        sum_money(F.when(am, diff)).alias("net_slippage"),
        sum_money(F.when(am, F.abs(diff))).alias("gross_slippage"),
    )


def business_metrics_summary(breaks: DataFrame, settlements: DataFrame) -> DataFrame:
    """The four finance metrics in one row.

    Both inputs reduce to one row each; the two rows are stacked and folded into one with a
    global aggregate, so nothing is joined and nothing grows with the data.
    """
    left, right = break_metrics(breaks), fee_transparency(settlements)

    def nulls(df: DataFrame):
        return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]

    stacked = left.select("*", *nulls(right)).unionByName(right.select(*nulls(left), "*"))
    return stacked.agg(*[F.max(c).alias(c) for c in left.columns + right.columns])


def leakage_by_user(breaks_with_user: DataFrame) -> DataFrame:
    """Unpaid and mispaid ledger value per customer account.

    Takes key-rule breaks that carry the ledger row's ``user_id`` and a ``has_ledger_row`` flag;
    breaks with no ledger row are left out. Grouping uses partial aggregation, so one account
    holding a large share of rows does not land whole in one task.
    """
    mg, am = _is(MISSING_IN_GATEWAY), _is(AMOUNT_MISMATCH)
    diff = F.col("internal_amount") - F.col("gateway_amount")
    return (
        breaks_with_user.filter(F.col("has_ledger_row") & (mg | am))
        .groupBy("user_id")
        .agg(
            F.count_if(mg).cast("long").alias("unpaid_count"),
            sum_money(F.when(mg, F.col("internal_amount"))).alias("unpaid_amount"),
            F.count_if(am).cast("long").alias("mismatch_count"),
            sum_money(F.when(am, diff)).alias("net_slippage"),
        )
    )


def top_leakage_users(by_user: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most unpaid value: a top-k, planned as a bounded sort."""
    ranked = by_user.filter(F.col("unpaid_count") > 0).orderBy(
        F.desc("unpaid_amount"), F.asc_nulls_last("user_id")
    ).limit(n)
    w = Window.orderBy(F.desc("unpaid_amount"), F.asc_nulls_last("user_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "unpaid_count",
        "unpaid_amount",
    )


def largest_mismatches(breaks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` Amount Mismatch breaks with the largest absolute difference."""
    order = [
        F.desc("abs_difference"),
        F.asc_nulls_last("order_id"),
        F.asc_nulls_last("internal_amount"),
        F.asc_nulls_last("gateway_amount"),
        F.asc_nulls_last("gateway_fee"),
    ]
    top = (
        breaks.filter(_is(AMOUNT_MISMATCH))
        .withColumn("difference", (F.col("internal_amount") - F.col("gateway_amount")).cast("decimal(11,2)"))
        .withColumn("abs_difference", F.abs("difference"))
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "order_id",
        "internal_amount",
        "gateway_amount",
        "gateway_fee",
        "difference",
    )


def zero_money() -> F.Column:
    return F.lit(Decimal("0.00")).cast("decimal(20,2)")


def rule_break_counts(pairs: DataFrame) -> DataFrame:
    """Break rows per rule (``key``, ``amount``) and reason, from one pass over the pairing.

    Each pair carries both rules' labels; the two are stacked and counted together, so both
    rules are checked over the same rows with a single aggregation.
    """
    from tallyline.operators.rules import amount_rule_filter, amount_rule_reason, key_rule_reason

    labels = F.array(
        F.struct(F.lit("key").alias("rule"), key_rule_reason().alias("reason")),
        F.struct(
            F.lit("amount").alias("rule"),
            F.when(amount_rule_filter(), amount_rule_reason()).alias("reason"),
        ),
    )
    return (
        pairs.select(F.inline(labels))
        .filter(F.col("reason").isNotNull())
        .groupBy("rule", F.col("reason").alias("discrepancy_reason"))
        .agg(F.count(F.lit(1)).alias("break_count"))
    )


def finance_metrics(breaks: DataFrame, settlements: DataFrame) -> DataFrame:
    """Leaked, orphaned, net and gross slipped value of key-rule breaks, and all fees."""
    return business_metrics_summary(breaks, settlements).select(
        "leaked_amount", "orphaned_amount", "net_slippage", "gross_slippage", "total_fees"
    )
