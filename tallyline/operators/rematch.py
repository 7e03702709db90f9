"""Re-matching orphaned settlements to unsettled orders by amount and time.

A blanked or mistyped order id turns one payment into two breaks: an order missing in the
gateway and a settlement missing in the ledger. Re-matching proposes links between such
leftovers: same amount, settled 0 to 8 days after the order. Links are taken greedily, smallest
gap first (then ledger order id, then settlement id, NULLs last), each end used at most once.

Within one amount, lay the orders and settlements on one time line, an order as an opening
bracket and a settlement as a closing one. The pair with the smallest gap is always an order
directly followed by a settlement, and taking it leaves the others as they were; so the greedy
pass pairs the brackets exactly as bracket matching does, keeping the pairs at most 8 days apart.
Equal times are ordered so that the tie-breaks pick the inner pair: orders before settlements,
the preferred order last among its equals and the preferred settlement first.

Bracket matching needs no candidate pairs. A running total of +1 per order and -1 per
settlement gives each order the level it opens and each settlement the level it closes; on one
level the brackets alternate (after at most one leading settlement that closes below every
earlier level), so each order's partner is the next row in (amount, level, time-line) order.
Both running totals are global scans (``tallyline.operators.prefix``), so an amount that holds a
third of all rows is still spread over the whole cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import hours_between
from tallyline.operators.prefix import running_totals
from tallyline.operators.synth import number_copies
from tallyline.session import use_checkpoint_dir

DEFAULT_WINDOW_DAYS = 8
_DAY_US = 86_400_000_000


def candidates(
    ledger: DataFrame, settlements: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Ledger and settlement rows with amount and time whose id has no partner on the other side.

    A column ``order_row`` of the ledger stays with its row, for callers that have to tell equal orders apart.
    """
    row = F.col("order_row") if "order_row" in ledger.columns else F.lit(None).cast("long")
    led = ledger.select("order_id", "amount", F.col("timestamp_utc").alias("order_time"), row.alias("order_row"))
    fee = F.col("fee") if "fee" in settlements.columns else F.lit(None).cast("decimal(10,2)")
    sett = settlements.select(
        "settlement_id",
        F.col("order_id").alias("s_order_id"),
        F.col("settled_amount").alias("s_amount"),
        F.col("timestamp_utc").alias("settled_time"),
        fee.alias("s_fee"),
    )
    s_ids = settlements.select(F.col("order_id").alias("pid")).where("pid IS NOT NULL").distinct()
    l_ids = ledger.select(F.col("order_id").alias("pid")).where("pid IS NOT NULL").distinct()
    led_c = led.where("amount IS NOT NULL AND order_time IS NOT NULL").join(
        s_ids, F.col("order_id") == F.col("pid"), "left_anti"
    )
    sett_c = sett.where("s_amount IS NOT NULL AND settled_time IS NOT NULL").join(
        l_ids, F.col("s_order_id") == F.col("pid"), "left_anti"
    )
    return led_c, sett_c


def _time_line(led: DataFrame, sett: DataFrame) -> DataFrame:
    """Orders and settlements as one set of bracket rows with their sort columns."""
    none_text = F.lit(None).cast("string")
    none_money = F.lit(None).cast("decimal(10,2)")
    none_time = F.lit(None).cast("timestamp")
    orders = led.select(
        F.col("amount").alias("amt"),
        F.unix_micros("order_time").alias("t"),
        F.lit(0).alias("side"),
        # Preferred order (non-NULL id, then smallest id) sorts last among equal times.
        F.col("order_id").isNotNull().alias("k1"),
        F.col("order_id").alias("k2"),
        F.lit(1).alias("step"),
        "order_id", "order_row", "amount", "order_time",
        none_text.alias("settlement_id"), none_text.alias("s_order_id"),
        none_money.alias("s_fee"), none_time.alias("settled_time"),
    )
    settles = sett.select(
        F.col("s_amount").alias("amt"),
        F.unix_micros("settled_time").alias("t"),
        F.lit(1).alias("side"),
        # Preferred settlement (non-NULL id, then smallest id) sorts first among equal times.
        F.col("settlement_id").isNull().alias("k1"),
        F.col("settlement_id").alias("k2"),
        F.lit(-1).alias("step"),
        none_text.alias("order_id"), F.lit(None).cast("long").alias("order_row"), F.col("s_amount").alias("amount"), none_time.alias("order_time"),
        "settlement_id", "s_order_id", "s_fee", "settled_time",
    )
    # Row numbers are taken from stored rows, so a task that runs again numbers them as before.
    use_checkpoint_dir(led.sparkSession)
    return orders.unionByName(settles).checkpoint().withColumn("tie", F.monotonically_increasing_id())


def kept_links(
    ledger: DataFrame, settlements: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """The greedy links with both ends' columns (order, settlement, amount, times, fee)."""
    led, sett = candidates(ledger, settlements)
    line = _time_line(led, sett)
    is_order = F.col("side") == 0
    # Orders: k1 descending puts NULL ids first and the id order is reversed; settlements keep
    # both ascending. The row tie-breaker lets the range partitioner split repeated rows.
    order = [
        F.col("amt"), F.col("t"), F.col("side"),
        F.when(is_order, F.col("k1")).asc_nulls_first(),
        F.when(is_order, F.col("k2")).desc_nulls_last(),
        F.when(~is_order, F.col("k1")).asc_nulls_first(),
        F.when(~is_order, F.col("k2")).asc_nulls_last(),
        F.col("tie"),
    ]
    leveled = running_totals(line, order, ["step"], position="line_pos").withColumn(
        "level", F.when(is_order, F.col("cum_step") - 1).otherwise(F.col("cum_step"))
    ).drop("cum_step", "k1", "k2", "tie")
    by_level = running_totals(
        leveled.withColumn("one", F.lit(1)),
        [F.col("amt"), F.col("level"), F.col("line_pos")],
        ["one"],
        position="level_pos",
    )
    opens = by_level.where(is_order).select(
        "amt", "level", F.col("level_pos").alias("next_pos"),
        "order_id", "order_row", "amount", "order_time",
    )
    closes = by_level.where(~is_order).select(
        "amt", "level", (F.col("level_pos") - 1).alias("next_pos"),
        "settlement_id", "s_order_id", "s_fee", "settled_time",
    )
    pairs = opens.join(closes, ["next_pos", "amt", "level"])
    gap_us = F.unix_micros("settled_time") - F.unix_micros("order_time")
    return pairs.where(gap_us <= F.lit(window_days * _DAY_US)).select(
        "order_id", "order_row", "settlement_id", "s_order_id", "s_fee", "amount", "order_time", "settled_time"
    )


def orphan_rematch(
    ledger: DataFrame, settlements: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Proposed one-to-one links between unpaired orders and unpaired settlements.

    Returns the ledger ``order_id``, the ``settlement_id``, the shared ``amount`` and the gap in
    hours from order to settlement.
    """
    return kept_links(ledger, settlements, window_days).select(
        "order_id",
        "settlement_id",
        "amount",
        hours_between("settled_time", "order_time").alias("gap_hours"),
    )


def breaks_after_rematch(breaks: DataFrame, links: DataFrame) -> DataFrame:
    """Key-rule break rows less the two breaks that each re-matching link explains.

    A link joins an unpaired order (a Missing in Gateway row, or Missing in Internal when its id
    is NULL) and an unpaired settlement (a Missing in Internal row). Such break rows carry no
    time or row id, so rows equal in every column are interchangeable: per distinct break row,
    as many copies are removed as links point at it. Both sides are counted with map-side
    combining, and copies are numbered in chunks, so a repeated row never lands whole in one task.
    """
    ledger_ends = links.groupBy("order_id", "amount").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("order_id"),
        F.col("amount").alias("internal_amount"),
        F.lit(None).cast("decimal(10,2)").alias("gateway_amount"),
        F.lit(None).cast("decimal(10,2)").alias("gateway_fee"),
        F.when(F.col("order_id").isNull(), F.lit("Missing in Internal"))
        .otherwise(F.lit("Missing in Gateway"))
        .alias("discrepancy_reason"),
        "n",
    )
    settlement_ends = links.groupBy("s_order_id", "amount", "s_fee").agg(
        F.count(F.lit(1)).alias("n")
    ).select(
        F.col("s_order_id").alias("order_id"),
        F.lit(None).cast("decimal(10,2)").alias("internal_amount"),
        F.col("amount").alias("gateway_amount"),
        F.col("s_fee").alias("gateway_fee"),
        F.lit("Missing in Internal").alias("discrepancy_reason"),
        "n",
    )
    keys = ["order_id", "internal_amount", "gateway_amount", "gateway_fee", "discrepancy_reason"]
    removed = ledger_ends.unionByName(settlement_ends).groupBy(*keys).agg(F.sum("n").alias("n"))
    numbered = number_copies(breaks)
    match = None
    for k in keys:
        cond = numbered[k].eqNullSafe(removed[k])
        match = cond if match is None else match & cond
    return (
        numbered.join(removed, match, "left")
        .where(F.col("copy_no") > F.coalesce(removed["n"], F.lit(0)))
        .select(*[numbered[c] for c in breaks.columns])
    )
