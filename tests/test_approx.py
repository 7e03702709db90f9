"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tallyline.functions.times import hours_between, utc_date
from tallyline.operators.pairing import matched_pairs
from tallyline.plans import audits
from tallyline.plans.tables import silver_ledger, silver_settlements


def test_daily_distinct_counts_within_two_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.order_date: (r.customers, r.orders)
           for r in audits.approx_daily_customers(spark, root).collect()}
    exact = (
        silver_ledger(spark, root)
        .filter(F.col("timestamp_utc").isNotNull())
        .groupBy(utc_date("timestamp_utc").alias("d"))
        .agg(F.countDistinct("user_id").alias("c"), F.countDistinct("order_id").alias("o"))
        .collect()
    )
    assert set(got) == {r.d for r in exact}
    for r in exact:
        customers, orders = got[r.d]
        assert abs(customers - r.c) <= 0.02 * r.c
        assert abs(orders - r.o) <= 0.02 * r.o


def test_lag_quantiles_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    pairs = matched_pairs(silver_ledger(spark, root), silver_settlements(spark, root))
    lags = (
        pairs.filter(F.col("order_timestamp").isNotNull() & F.col("settlement_timestamp").isNotNull())
        .select("gateway", hours_between("settlement_timestamp", "order_timestamp").alias("h"))
        .collect()
    )
    by_gateway: dict[str, list[float]] = {}
    for r in lags:
        by_gateway.setdefault(r.gateway, []).append(r.h)
    rows = audits.approx_settlement_lag_quantiles(spark, root).collect()
    assert {(r.gateway, r.q) for r in rows} == {
        (g, q) for g in by_gateway for q in (0.5, 0.9, 0.99)
    }
    for r in rows:
        values = sorted(by_gateway[r.gateway])
        n = len(values)
        lo, hi = bisect.bisect_left(values, r.lag_hours), bisect.bisect_right(values, r.lag_hours)
        # Some rank of the returned value lies within 1% of n from q x n.
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
