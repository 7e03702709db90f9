"""The two break rules and their labels.

The key rule feeds the gold break table. It keeps a pair when either id is NULL or both amounts
are present and differ, so it misses matched pairs whose amount is NULL on one side. The amount
rule keeps a pair when either amount is NULL or they differ, so it cannot tell a missing id from
a missing amount. The two agree whenever no id or amount is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.schemas import (
    AMOUNT_MISMATCH,
    MISSING_IN_GATEWAY,
    MISSING_IN_INTERNAL,
    OTHER,
    OTHER_DISCREPANCY,
)


def amounts_differ(amount: str = "amount", settled: str = "settled_amount", tolerance=None) -> Column:
    """True when both amounts are present and differ (by more than ``tolerance`` if given)."""
    a, s = F.col(amount), F.col(settled)
    if tolerance is None:
        return F.coalesce(a != s, F.lit(False))
    return F.coalesce(F.abs(a - s) > F.lit(Decimal(str(tolerance))), F.lit(False))


def key_rule_reason(
    ledger_key: str = "ledger_order_id",
    settlement_key: str = "settlement_order_id",
    tolerance=None,
    otherwise: str | None = None,
) -> Column:
    """Key-rule label: Missing in Internal, else Missing in Gateway, else Amount Mismatch.

    The first condition that holds wins. A pair that none holds gets ``otherwise``.
    """
    expr = (
        F.when(F.col(ledger_key).isNull(), F.lit(MISSING_IN_INTERNAL))
        .when(F.col(settlement_key).isNull(), F.lit(MISSING_IN_GATEWAY))
        .when(amounts_differ(tolerance=tolerance), F.lit(AMOUNT_MISMATCH))
    )
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def key_rule_filter(
    ledger_key: str = "ledger_order_id",
    settlement_key: str = "settlement_order_id",
    tolerance=None,
) -> Column:
    """Key rule as a predicate: either id missing, or both amounts present and different.

    Written as a plain OR (not as "has a label") so that the optimizer can fold it to true on
    rows where one id is known to be missing.
    """
    return (
        F.col(ledger_key).isNull()
        | F.col(settlement_key).isNull()
        | amounts_differ(tolerance=tolerance)
    )


def amount_rule_reason(otherwise: str | None = None) -> Column:
    """Amount-rule label: NULL amount is Missing in Internal, NULL settled amount Missing in Gateway."""
    expr = (
        F.when(F.col("amount").isNull(), F.lit(MISSING_IN_INTERNAL))
        .when(F.col("settled_amount").isNull(), F.lit(MISSING_IN_GATEWAY))
        .when(F.col("amount") != F.col("settled_amount"), F.lit(AMOUNT_MISMATCH))
    )
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def as_of_column(as_of) -> Column:
    """The run time stamped on breaks: a Column, a datetime, ISO text, or now when None."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def key_rule_breaks(pairs: DataFrame, as_of=None, tolerance=None, carry: Sequence[str] = ()) -> DataFrame:
    """The gold break table from paired rows under the key rule.

    A pair is kept when its ledger id is NULL, its settlement id is NULL, or both amounts are
    present and differ (by more than ``tolerance`` when one is given). The fee is never compared
    and matched pairs with a NULL amount are not breaks. Columns named in ``carry`` follow the usual ones.
    """
    reason = key_rule_reason(tolerance=tolerance)
    return pairs.filter(key_rule_filter(tolerance=tolerance)).select(
        F.coalesce("ledger_order_id", "settlement_order_id").alias("order_id"),
        F.col("amount").alias("internal_amount"),
        F.col("settled_amount").alias("gateway_amount"),
        F.col("fee").alias("gateway_fee"),
        reason.alias("discrepancy_reason"),
        as_of_column(as_of).alias("reconciled_at"),
        *carry,
    )


def amount_rule_filter() -> Column:
    """Amount rule: either amount NULL, or the two differ."""
    return (
        F.col("amount").isNull()
        | F.col("settled_amount").isNull()
        | (F.col("amount") != F.col("settled_amount"))
    )


def amount_rule_breaks(merged: DataFrame) -> DataFrame:
    """Amount-rule breaks of the merged pairing, labelled, with every column of both sides."""
    return merged.filter(amount_rule_filter()).withColumn(
        "discrepancy_reason", amount_rule_reason()
    )


def label_snapshot(snapshot: DataFrame) -> DataFrame:
    """Label snapshot rows by the amount rule, with ``Other`` for rows that no longer break."""
    return snapshot.withColumn("discrepancy_reason", amount_rule_reason(otherwise=OTHER))


def match_status(pairs: DataFrame) -> DataFrame:
    """Every pair, breaks and matches, labelled in the key rule's order."""
    return pairs.select(
        F.coalesce("ledger_order_id", "settlement_order_id").alias("order_id"),
        F.col("amount").alias("internal_amount"),
        F.col("settled_amount").alias("gateway_amount"),
        key_rule_reason(otherwise=OTHER_DISCREPANCY).alias("status"),
    )


def rule_disagreements(pairs: DataFrame) -> DataFrame:
    """Pairs where the key rule and the amount rule give different labels (NULL meaning no break)."""
    key_reason = key_rule_reason()
    amount_reason = F.when(amount_rule_filter(), amount_rule_reason())
    return pairs.select(
        F.coalesce("ledger_order_id", "settlement_order_id").alias("order_id"),
        "amount",
        "settled_amount",
        key_reason.alias("key_reason"),
        amount_reason.alias("amount_reason"),
    ).filter(~F.col("key_reason").eqNullSafe(F.col("amount_reason")))
