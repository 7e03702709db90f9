"""Feed generation: expected settlements, injected faults, copy numbering."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators import synth
from tallyline.plans.tables import silver_ledger, silver_settlements


def _ledger(spark):
    rows = [
        ("A", Decimal("100.00"), "2026-11-01 10:00:00"),
        ("A", Decimal("100.00"), "2026-11-01 10:00:00"),  # an exact repeat
        ("B", Decimal("0.25"), "2026-11-02 23:30:00"),
        ("C", Decimal("12.345"), "2026-11-03 00:00:00"),
        (None, Decimal("5.00"), "2026-11-03 00:00:00"),
        ("D", None, "2026-11-03 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "order_id string, amount decimal(10,3), ts string")
    return df.select(
        "order_id",
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        F.to_timestamp("ts").alias("timestamp_utc"),
    )


def test_number_copies_counts_repeats(spark):
    df = spark.createDataFrame([("x",), ("x",), ("x",), ("y",), (None,), (None,)], "v string")
    got = Counter((r.v, r.copy_no) for r in synth.number_copies(df).collect())
    assert got == Counter({("x", 1): 1, ("x", 2): 1, ("x", 3): 1, ("y", 1): 1, (None, 1): 1,
                           (None, 2): 1})


def test_number_copies_spreads_a_hot_row(spark, monkeypatch):
    monkeypatch.setattr(synth, "COPY_CHUNK", 3)
    df = spark.createDataFrame([("hot",)] * 10, "v string")
    assert sorted(r.copy_no for r in synth.number_copies(df).collect()) == list(range(1, 11))


def test_expected_settlements(spark):
    out = synth.derive_settlements(_ledger(spark), seed=7).collect()
    assert len(out) == 4  # rows without id or amount have nothing to settle
    assert len({r.settlement_id for r in out}) == 4
    for r in out:
        assert r.settled_amount is not None
        assert r.fee == (r.settled_amount * Decimal("0.02")).quantize(Decimal("0.01"),
                                                                       rounding="ROUND_HALF_UP")
        lag = (r.settled_at - r.order_time).total_seconds()
        assert lag in (3600, 7200)


def test_expected_settlement_text_is_unconverted(spark):
    out = synth.expected_settlement_feed(_ledger(spark), seed=7).where("order_id = 'B'").first()
    assert out.timestamp_est in ("2026-11-03T00:30:00", "2026-11-03T01:30:00")


def test_fee_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("0.25"),), (Decimal("10.25"),)], "amount decimal(10,2)")
    fees = [r.fee for r in df.select(synth.fee_at_rate("amount").alias("fee")).collect()]
    assert fees == [Decimal("0.01"), Decimal("0.21")]


def test_injected_faults_are_repeatable_and_at_rate(spark, data_root):
    root = f"{data_root}/sf0.01"
    cols = ["settlement_id", "order_id", "settled_amount", "fee", "timestamp_utc"]
    base = silver_settlements(spark, root).select(*cols)
    a = synth.inject_anomalies(base, seed=3)
    b = synth.inject_anomalies(base.repartition(11), seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = base.count()
    counts = {r.anomaly_type: r["count"] for r in a.groupBy("anomaly_type").count().collect()}
    assert sum(counts.values()) == n
    for kind in synth.ANOMALY_KINDS:
        p = 0.05 / 3
        assert abs(counts.get(kind, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_faults_change_only_their_column(spark, data_root):
    root = f"{data_root}/sf0.001"
    cols = ["settlement_id", "order_id", "settled_amount", "fee", "timestamp_utc"]
    base = silver_settlements(spark, root).select(*cols).dropDuplicates(["settlement_id"])
    out = synth.inject_anomalies(base, rate=1.0, seed=5)
    before = base.select([F.col(c).alias("b_" + c) for c in cols])
    joined = out.join(before, F.col("settlement_id") == F.col("b_settlement_id"))
    rows = joined.select(
        "anomaly_type",
        F.col("order_id").eqNullSafe(F.col("b_order_id")).alias("same_id"),
        (F.col("settled_amount") - F.col("b_settled_amount")).alias("diff"),
        ((F.unix_seconds("timestamp_utc") - F.unix_seconds("b_timestamp_utc")) / 86400)
        .alias("days"),
        F.col("fee").eqNullSafe(F.col("b_fee")).alias("same_fee"),
    ).collect()
    assert len(rows) == base.count()
    for r in rows:
        assert r.same_fee
        if r.anomaly_type == "missing_order_id":
            assert r.diff in (0, None) and r.days in (0, None)
        elif r.anomaly_type == "decimal_mismatch":
            assert r.same_id and r.diff in (Decimal("-0.01"), None)
        else:
            assert r.same_id and (r.days is None or r.days in (3, 4, 5, 6, 7))


def test_mock_feed_faults_become_breaks(spark, data_root):
    from tallyline.operators.pairing import pair_feeds
    from tallyline.operators.rules import key_rule_breaks

    ledger = silver_ledger(spark, f"{data_root}/sf0.01")
    usable = ledger.where("order_id IS NOT NULL AND amount IS NOT NULL AND timestamp_utc IS NOT NULL")
    # Unique ids only, so every fault shows as exactly its own breaks.
    unique = usable.dropDuplicates(["order_id"]).join(
        usable.groupBy("order_id").count().where("count = 1"), "order_id"
    ).drop("count")
    feed = synth.mock_settlement_feed(unique, seed=11).cache()
    kinds = Counter(r.anomaly_type for r in feed.select("anomaly_type").collect())
    settled = feed.select(
        "order_id", "settled_amount", "fee", F.lit(None).cast("timestamp").alias("timestamp_utc")
    )
    breaks = key_rule_breaks(pair_feeds(unique, settled))
    got = Counter(r.discrepancy_reason for r in breaks.collect())
    assert got["Amount Mismatch"] == kinds["decimal_mismatch"]
    assert got["Missing in Internal"] == kinds["missing_order_id"]
    assert got["Missing in Gateway"] == kinds["missing_order_id"]
    feed.unpersist()


def test_faults_do_not_depend_on_the_session_zone(spark):
    at = [dt.datetime(2026, 11, 1, hour, 30, tzinfo=dt.timezone.utc) for hour in range(4, 8)]
    rows = [("O1", Decimal("5.00"), t) for t in at]
    schema = "order_id string, settled_amount decimal(10,2), timestamp_utc timestamp"
    seen = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            feed = spark.createDataFrame(rows, schema)
            faulty = synth.inject_anomalies(feed, rate=1.0, seed=3).selectExpr("*", "unix_micros(timestamp_utc) AS us")
            ids = synth.derive_settlements(feed.withColumnRenamed("settled_amount", "amount"), seed=3)
            seen.append(
                (
                    sorted((r.anomaly_type, r.us) for r in faulty.collect()),
                    sorted(r.settlement_id for r in ids.collect()),
                )
            )
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen[0] == seen[1]
    assert len(set(seen[0][1])) == len(rows)
