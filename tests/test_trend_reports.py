"""Fee rates, settlement lag bands and break aging on small hand-made feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tallyline.operators import audits
from tallyline.plans import history
from tallyline.schemas import SILVER_LEDGER, SILVER_SETTLEMENT

D = Decimal
UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, minute, tzinfo=UTC)


def settlement(sid, oid, settled, fee, when, gateway="gw_a", batch=1):
    return (sid, oid, settled, fee, when, gateway, batch)


def test_fee_rate_is_exact_and_tracks_the_previous_day(spark):
    rows = [
        settlement("S1", "A", D("100.00"), D("2.00"), ts(1, 10)),
        settlement("S2", "B", D("50.00"), D("1.00"), ts(1, 11)),
        # A row without a fee does not count towards the rate.
        settlement("S3", "C", D("70.00"), None, ts(1, 12)),
        settlement("S4", "D", D("30.00"), D("1.00"), ts(2, 9)),
        # Only zero cash settled on this day: the rate is undefined.
        settlement("S5", "E", D("0.00"), D("0.50"), ts(3, 9)),
        settlement("S6", "F", D("10.00"), D("0.20"), ts(1, 9), gateway="gw_b"),
        # No time: cannot be placed on a day.
        settlement("S7", "G", D("10.00"), D("9.00"), None),
    ]
    got = {
        (r.gateway, r.settlement_date.day): r
        for r in audits.gateway_fee_rates(spark.createDataFrame(rows, SILVER_SETTLEMENT)).collect()
    }
    assert set(got) == {("gw_a", 1), ("gw_a", 2), ("gw_a", 3), ("gw_b", 1)}
    day1 = got[("gw_a", 1)]
    assert (day1.priced_rows, day1.settled_total, day1.fee_total) == (2, D("150.00"), D("3.00"))
    assert day1.fee_rate == D("0.020000") and day1.rate_change is None
    # 1.00 / 30.00 = 0.0333333...
    assert got[("gw_a", 2)].fee_rate == D("0.033333")
    assert got[("gw_a", 2)].rate_change == D("0.013333")
    assert got[("gw_a", 3)].fee_rate is None and got[("gw_a", 3)].rate_change is None
    assert got[("gw_b", 1)].fee_rate == D("0.020000")


def test_fee_rate_rounds_half_away_from_zero(spark):
    # 0.01 / 16.00 = 0.000625 exactly; 0.01 / 32.00 = 0.0003125, a tie at the sixth place.
    rows = [
        settlement("S1", "A", D("32.00"), D("0.01"), ts(1, 10)),
    ]
    got = audits.gateway_fee_rates(spark.createDataFrame(rows, SILVER_SETTLEMENT)).first()
    assert got.fee_rate == D("0.000313")


def test_lag_bands_include_their_upper_edge(spark):
    ledger = [
        ("A", "U", D("10.00"), ts(1, 0), 1),
        ("B", "U", D("10.00"), ts(1, 0), 1),
        ("C", "U", D("10.00"), ts(1, 0), 1),
        ("D", "U", D("10.00"), ts(1, 0), 1),
        ("E", "U", D("10.00"), ts(1, 5), 1),
        # No order time: the lag is unknown, so the pair is not counted.
        ("F", "U", D("10.00"), None, 1),
        (None, "U", D("10.00"), ts(1, 0), 1),
    ]
    settlements = [
        settlement("S1", "A", D("10.00"), D("0.20"), ts(1, 2)),
        settlement("S2", "B", D("10.00"), D("0.20"), ts(2, 0)),
        settlement("S3", "C", D("10.00"), D("0.20"), ts(2, 0, 1)),
        settlement("S4", "D", D("10.00"), D("0.20"), ts(1, 2, 1)),
        # Settled an hour before the order was placed.
        settlement("S5", "E", D("10.00"), D("0.20"), ts(1, 4)),
        settlement("S6", "F", D("10.00"), D("0.20"), ts(1, 4)),
        settlement("S7", None, D("10.00"), D("0.20"), ts(1, 4)),
    ]
    out = audits.settlement_lag_profile(
        spark.createDataFrame(ledger, SILVER_LEDGER),
        spark.createDataFrame(settlements, SILVER_SETTLEMENT),
    ).collect()
    assert len(out) == 1
    r = out[0]
    assert r.order_date == dt.date(2026, 11, 1)
    assert (r.pair_count, r.settled_before_order, r.within_2h, r.within_24h, r.after_24h) == (
        5, 1, 1, 2, 1,
    )
    assert r.max_lag_hours == pytest.approx(24 + 1 / 60)
    assert r.mean_lag_hours == pytest.approx((2 + 24 + 24 + 1 / 60 + 2 + 1 / 60 - 1) / 5)


SPANS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("internal_amount", T.DecimalType(10, 2)),
        T.StructField("gateway_amount", T.DecimalType(10, 2)),
        T.StructField("gateway_fee", T.DecimalType(10, 2)),
        T.StructField("discrepancy_reason", T.StringType()),
        T.StructField("start", T.DateType()),
        T.StructField("until", T.DateType()),
    ]
)


def day(n: int) -> dt.date:
    return dt.date(2026, 11, n)


def test_break_aging_counts_only_breaks_open_on_the_day(spark):
    mg, mi, am = "Missing in Gateway", "Missing in Internal", "Amount Mismatch"
    spans = [
        ("A", D("10.00"), None, None, mg, day(20), None),      # age 0
        ("B", D("20.00"), None, None, mg, day(19), None),      # age 1
        ("C", D("5.00"), None, None, mg, day(18), None),       # age 2
        ("D", None, D("7.00"), D("0.14"), mi, day(1), None),   # age 19
        ("E", D("9.00"), D("8.00"), D("0.18"), am, day(13), None),  # age 7
        ("F", D("9.00"), None, None, mg, day(10), day(15)),    # closed before the day
        ("G", D("9.00"), None, None, mg, day(10), day(21)),    # still open, age 10
        ("H", D("9.00"), None, None, mg, day(21), None),       # not open yet
        ("I", D("9.00"), None, None, mg, day(10), day(20)),    # closes on the day
        (None, D("3.00"), None, None, mi, day(20), None),      # NULL id, age 0
    ]
    out = {
        (r.discrepancy_reason, r.age_band): r
        for r in history.break_aging(spark.createDataFrame(spans, SPANS), "2026-11-20").collect()
    }
    assert set(out) == {
        (mg, "0-1 days"), (mg, "2-3 days"), (mg, "8-14 days"), (mi, "0-1 days"),
        (mi, "15-30 days"), (am, "4-7 days"),
    }
    fresh = out[(mg, "0-1 days")]
    assert (fresh.break_count, fresh.internal_total, fresh.gateway_total) == (
        2, D("30.00"), D("0.00"),
    )
    assert fresh.oldest_open_date == day(19) and fresh.min_age_days == 0
    assert out[(mg, "8-14 days")].break_count == 1
    assert out[(mi, "15-30 days")].gateway_total == D("7.00")
    assert {r.as_of_date for r in out.values()} == {day(20)}


def test_age_bands_have_no_gaps():
    lows = [low for low, _ in history.AGE_BANDS]
    assert lows[0] == 0 and lows == sorted(lows)
