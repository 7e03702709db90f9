"""Controls that look past the two break rules: lags, fees, keys, payouts, files and totals.

Inputs are normalized feeds. Joins are equi-joins on the order id (NULL ids drop out before the
shuffle), and groupings aggregate map-side, so none of these collects a group in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.functions.money import fee_at_rate, is_bad_money, sum_money
from tallyline.functions.text import hygiene_key
from tallyline.functions.times import (
    hours_between,
    parse_fixed_offset_local,
    parse_utc_instant,
    utc_date,
    utc_midnight,
    whole_days_between,
)
from tallyline.operators.dedup import one_row_per_settlement
from tallyline.operators.pairing import matched_pairs
from tallyline.operators.rules import as_of_column


def late_settlements(ledger: DataFrame, settlements: DataFrame, threshold_hours: float = 24.0):
    """Matched pairs settled more than ``threshold_hours`` after the order."""
    pairs = matched_pairs(ledger, settlements)
    lag = hours_between("settlement_timestamp", "order_timestamp")
    return (
        pairs.filter(F.col("order_timestamp").isNotNull() & F.col("settlement_timestamp").isNotNull())
        .select(
            F.col("ledger_order_id").alias("order_id"),
            "settlement_id",
            "order_timestamp",
            "settlement_timestamp",
            lag.alias("lag_hours"),
        )
        .filter(F.col("lag_hours") > F.lit(float(threshold_hours)))
    )


def fee_audit(
    ledger: DataFrame, settlements: DataFrame, rate="0.02", tolerance="0.01"
) -> DataFrame:
    """Matched pairs whose fee is missing or off the expected ``amount x rate`` by > tolerance."""
    pairs = matched_pairs(ledger, settlements).filter(F.col("amount").isNotNull())
    expected = fee_at_rate("amount", Decimal(str(rate)))
    gap = (F.col("fee") - F.col("expected_fee")).cast("decimal(11,2)")
    return (
        pairs.select(
            F.col("ledger_order_id").alias("order_id"),
            "settlement_id",
            "amount",
            "fee",
            expected.alias("expected_fee"),
        )
        .withColumn("fee_gap", gap)
        .filter(F.col("fee").isNull() | (F.abs("fee_gap") > F.lit(Decimal(str(tolerance)))))
    )


def _unmatched(side: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    ids = other.filter(F.col(other_key).isNotNull()).select(F.col(other_key).alias("__other_id"))
    return side.filter(F.col(key).isNotNull()).join(
        ids.distinct(), F.col(key) == F.col("__other_id"), "left_anti"
    )


def key_hygiene_matches(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Rows unmatched on the exact id that would pair once case and edge spaces are ignored."""
    lonely_l = _unmatched(ledger, "order_id", settlements, "order_id").select(
        F.col("order_id").alias("ledger_order_id"),
        "amount",
        hygiene_key("order_id").alias("__hk"),
    )
    lonely_s = _unmatched(settlements, "order_id", ledger, "order_id").select(
        F.col("order_id").alias("settlement_order_id"),
        "settled_amount",
        "settlement_id",
        hygiene_key("order_id").alias("__shk"),
    )
    return lonely_l.join(lonely_s, F.col("__hk") == F.col("__shk"), "inner").select(
        "ledger_order_id", "settlement_order_id", "amount", "settled_amount", "settlement_id"
    )


def unsettled_order_aging(ledger: DataFrame, settlements: DataFrame, as_of) -> DataFrame:
    """Ledger rows with an id that no settlement carries, and whole days waited as of ``as_of``."""
    lonely = _unmatched(ledger, "order_id", settlements, "order_id")
    return lonely.select(
        "order_id",
        "user_id",
        "amount",
        "timestamp_utc",
        whole_days_between(as_of_column(as_of), "timestamp_utc").alias("age_days"),
    )


def multi_payout_orders(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Order ids paid under two or more settlement ids, classed as split, double or unexplained.

    Both sides reduce to one row per order id before they meet, so the join is one-to-one.
    """
    payouts = one_row_per_settlement(settlements).filter(F.col("order_id").isNotNull())
    per_order = payouts.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payout_count"),
        F.sum("settled_amount").alias("settled_total"),
        F.min("settled_amount").alias("__min_paid"),
        F.max("settled_amount").alias("__max_paid"),
        F.count("settled_amount").alias("__paid_rows"),
    ).filter(F.col("payout_count") >= 2)
    ledger_amounts = (
        ledger.filter(F.col("order_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy(F.col("order_id").alias("__lid"))
        .agg(F.min("amount").alias("__lmin"), F.max("amount").alias("__lmax"))
        .select("__lid", F.when(F.col("__lmin") == F.col("__lmax"), F.col("__lmin")).alias("ledger_amount"))
    )
    joined = per_order.join(ledger_amounts, F.col("order_id") == F.col("__lid"), "left")
    all_equal = (
        (F.col("__paid_rows") == F.col("payout_count"))
        & (F.col("__min_paid") == F.col("ledger_amount"))
        & (F.col("__max_paid") == F.col("ledger_amount"))
    )
    kind = (
        F.when(F.col("ledger_amount") == F.col("settled_total"), F.lit("split"))
        .when(F.coalesce(all_equal, F.lit(False)), F.lit("double_paid"))
        .otherwise(F.lit("unexplained"))
    )
    return joined.select(
        "order_id",
        "payout_count",
        F.col("settled_total").cast("decimal(20,2)").alias("settled_total"),
        F.col("ledger_amount").cast("decimal(10,2)").alias("ledger_amount"),
        kind.alias("kind"),
    )


def gateway_daily_totals(settlements: DataFrame) -> DataFrame:
    """Per gateway and UTC settlement day: rows, distinct payouts, cash settled and fees."""
    return (
        settlements.filter(F.col("timestamp_utc").isNotNull())
        .groupBy("gateway", utc_date("timestamp_utc").alias("settlement_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("settlement_id").alias("payout_count"),
            sum_money("settled_amount").alias("settled_total"),
            sum_money("fee").alias("fee_total"),
        )
    )


def daily_control_totals(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per UTC day: ledger value against cash settled and fees, before any row-level pairing.

    Each feed is reduced to one row per day first; only those small results are joined.
    """
    led = (
        ledger.filter(F.col("timestamp_utc").isNotNull())
        .groupBy(utc_date("timestamp_utc").alias("day"))
        .agg(F.count(F.lit(1)).alias("ledger_rows"), sum_money("amount").alias("ledger_total"))
    )
    sett = (
        settlements.filter(F.col("timestamp_utc").isNotNull())
        .groupBy(utc_date("timestamp_utc").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("settlement_rows"),
            sum_money("settled_amount").alias("settled_total"),
            sum_money("fee").alias("fee_total"),
        )
    )
    zero = F.lit(Decimal("0.00")).cast("decimal(20,2)")
    out = led.join(sett, "day", "full")
    return out.select(
        "day",
        F.coalesce("ledger_rows", F.lit(0).cast("long")).alias("ledger_rows"),
        F.coalesce("ledger_total", zero).alias("ledger_total"),
        F.coalesce("settlement_rows", F.lit(0).cast("long")).alias("settlement_rows"),
        F.coalesce("settled_total", zero).alias("settled_total"),
        F.coalesce("fee_total", zero).alias("fee_total"),
    ).withColumn(
        "gap",
        (F.col("ledger_total") - F.col("settled_total") - F.col("fee_total")).cast("decimal(22,2)"),
    )


def feed_file_audit(ledger: DataFrame, settlements: DataFrame, batches: DataFrame) -> DataFrame:
    """Per landed file: rows, rows dated before the file's day, unreadable times, landing delay.

    Each feed is first reduced to one row per (file, event day), a few rows per file, and only
    that is joined to the manifest.
    """

    def per_file(rows: DataFrame, feed: str) -> DataFrame:
        return rows.groupBy(
            "batch_id", F.lit(feed).alias("feed"), utc_date("timestamp_utc").alias("__day")
        ).agg(F.count(F.lit(1)).alias("__rows"))

    counts = per_file(ledger, "orders").unionByName(per_file(settlements, "settlements"))
    m = batches.select("batch_id", "feed", "gateway", "business_date", "landed_at")
    joined = m.join(counts, ["batch_id", "feed"], "left")
    out = joined.groupBy("batch_id", "feed", "gateway", "business_date", "landed_at").agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("__day") < F.col("business_date"), F.col("__rows"))), F.lit(0))
        .cast("long")
        .alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("__rows").isNotNull() & F.col("__day").isNull(), F.col("__rows"))), F.lit(0))
        .cast("long")
        .alias("bad_time_rows"),
    )
    next_day = utc_midnight(F.date_add("business_date", 1))
    return out.select(
        "batch_id",
        "feed",
        "gateway",
        "business_date",
        "row_count",
        "late_rows",
        "bad_time_rows",
        hours_between("landed_at", next_day).alias("landing_delay_hours"),
    )


def normalization_quality(raw_ledger: DataFrame, raw_settlements: DataFrame) -> DataFrame:
    """Per feed and raw column: rows, values missing in the text, and values lost in parsing.

    One aggregation pass per feed; the per-column counts are then unpivoted into rows.
    """

    def missing(c):
        return F.col(c).isNull() | (F.col(c) == "")

    def column_stats(feed, specs):
        aggs = []
        for name, failed in specs:
            aggs.append(F.count_if(missing(name)).cast("long").alias(f"m_{name}"))
            aggs.append(F.count_if(~missing(name) & failed).cast("long").alias(f"f_{name}"))
        return feed, specs, aggs

    ledger_specs = [
        ("order_id", F.lit(False)),
        ("user_id", F.lit(False)),
        ("amount", is_bad_money("amount")),
        ("timestamp_utc", parse_utc_instant("timestamp_utc").isNull()),
    ]
    settlement_specs = [
        ("settlement_id", F.lit(False)),
        ("order_id", F.lit(False)),
        ("settled_amount", is_bad_money("settled_amount")),
        ("fee", is_bad_money("fee")),
        ("timestamp_est", parse_fixed_offset_local("timestamp_est").isNull()),
    ]
    parts = []
    for label, raw, specs in (("ledger", raw_ledger, ledger_specs), ("settlement", raw_settlements, settlement_specs)):
        _, _, aggs = column_stats(label, specs)
        stats = raw.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
        stack = ", ".join(f"'{n}', m_{n}, f_{n}" for n, _ in specs)
        parts.append(
            stats.selectExpr(
                f"'{label}' AS feed",
                f"stack({len(specs)}, {stack}) AS (column_name, raw_missing, parse_failed)",
                "row_count",
            ).select("feed", "column_name", "row_count", "raw_missing", "parse_failed")
        )
    return parts[0].unionByName(parts[1])


def daily_match_rate(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per order day: ledger rows, rows that paired cleanly, rows that broke, and the rate.

    A row is clean when its id has at least one settlement and none of them carries a different
    non-NULL amount. The settlement side is reduced to one row per id (count, least and greatest
    amount), so the join never multiplies ledger rows and a hot id stays one row.
    """
    per_id = (
        settlements.filter(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").alias("__sid"))
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.min("settled_amount").alias("__lo"),
            F.max("settled_amount").alias("__hi"),
        )
    )
    rows = ledger.filter(F.col("timestamp_utc").isNotNull()).select(
        "order_id", "amount", utc_date("timestamp_utc").alias("order_date")
    )
    joined = rows.join(per_id, F.col("order_id") == F.col("__sid"), "left")
    differs = F.col("amount").isNotNull() & F.col("__lo").isNotNull() & (
        (F.col("__lo") != F.col("amount")) | (F.col("__hi") != F.col("amount"))
    )
    clean = F.col("__sid").isNotNull() & ~differs
    return (
        joined.groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("ledger_rows"), F.count_if(clean).cast("long").alias("matched_rows"))
        .withColumn("broken_rows", F.col("ledger_rows") - F.col("matched_rows"))
        .withColumn("match_rate", F.col("matched_rows").cast("double") / F.col("ledger_rows"))
    )


def approx_daily_customers(ledger: DataFrame, lg_size: int = 15) -> DataFrame:
    """Approximate distinct accounts and order ids per UTC order day (HyperLogLog).

    A sketch has 2 ** ``lg_size`` registers, for a standard error of about half a percent at 15.
    Sketches are merged map-side, so memory per day is fixed whatever the volume.
    """
    count = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(lg_size)))
    return (
        ledger.filter(F.col("timestamp_utc").isNotNull())
        .groupBy(utc_date("timestamp_utc").alias("order_date"))
        .agg(count("user_id").alias("customers"), count("order_id").alias("orders"))
    )


def approx_lag_quantiles(
    ledger: DataFrame, settlements: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of settlement lag in hours per gateway over matched pairs."""
    pairs = matched_pairs(ledger, settlements).filter(
        F.col("order_timestamp").isNotNull() & F.col("settlement_timestamp").isNotNull()
    )
    lag = hours_between("settlement_timestamp", "order_timestamp")
    per_gw = pairs.groupBy("gateway").agg(
        F.percentile_approx(lag, list(qs), accuracy).alias("__v")
    )
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return per_gw.select(
        "gateway", F.explode(F.arrays_zip(q_arr.alias("q"), F.col("__v").alias("lag_hours"))).alias("z")
    ).select("gateway", F.col("z.q").alias("q"), F.col("z.lag_hours").alias("lag_hours"))


def gateway_fee_rates(settlements: DataFrame) -> DataFrame:
    """Per gateway and UTC settlement day: fees charged over the cash they were charged on.

    Only rows with both a fee and a settled amount count, so a missing value cannot bend the
    rate. The rate is exact decimal division rounded to six places, half away from zero, and NULL
    on a day with nothing settled. ``rate_change`` is the move from the gateway's previous day
    with priced rows: a processor changing its pricing shows as a step here before single rows
    fail the fee audit. The window runs over the daily totals (one row per gateway and day),
    never over settlement rows.
    """
    priced = settlements.filter(
        F.col("timestamp_utc").isNotNull()
        & F.col("fee").isNotNull()
        & F.col("settled_amount").isNotNull()
    )
    daily = priced.groupBy("gateway", utc_date("timestamp_utc").alias("settlement_date")).agg(
        F.count(F.lit(1)).alias("priced_rows"),
        sum_money("settled_amount").alias("settled_total"),
        sum_money("fee").alias("fee_total"),
    )
    rate = F.when(
        F.col("settled_total") != 0, F.round(F.col("fee_total") / F.col("settled_total"), 6)
    ).cast("decimal(12,6)")
    previous = Window.partitionBy("gateway").orderBy("settlement_date")
    with_rate = daily.withColumn("fee_rate", rate)
    return with_rate.withColumn(
        "rate_change",
        (F.col("fee_rate") - F.lag("fee_rate").over(previous)).cast("decimal(13,6)"),
    )


def settlement_lag_profile(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per gateway and UTC order day: how long matched orders took to settle.

    Counts pairs settled within 2 hours (the normal case), within a day, later than a day, and
    before the order (a clock or key fault), with the mean and the longest lag in hours. Every
    figure is a count, sum or maximum, so a gateway-day holding most pairs still aggregates in
    many tasks; no exact median is taken because it would gather a whole group in one place.
    """
    pairs = matched_pairs(ledger, settlements).filter(
        F.col("order_timestamp").isNotNull() & F.col("settlement_timestamp").isNotNull()
    )
    lag = hours_between("settlement_timestamp", "order_timestamp")

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (
        pairs.select("gateway", utc_date("order_timestamp").alias("order_date"), lag.alias("lag"))
        .groupBy("gateway", "order_date")
        .agg(
            F.count(F.lit(1)).alias("pair_count"),
            count_if(F.col("lag") < 0).alias("settled_before_order"),
            count_if((F.col("lag") >= 0) & (F.col("lag") <= 2)).alias("within_2h"),
            count_if((F.col("lag") > 2) & (F.col("lag") <= 24)).alias("within_24h"),
            count_if(F.col("lag") > 24).alias("after_24h"),
            F.avg("lag").alias("mean_lag_hours"),
            F.max("lag").alias("max_lag_hours"),
        )
    )
