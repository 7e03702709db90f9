"""Orphan re-matching against a one-at-a-time greedy pass written in plain Python."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from tallyline.operators.rematch import orphan_rematch
from tallyline.plans.tables import silver_ledger, silver_settlements


def _greedy(ledger, settlements, days=8):
    s_ids = {r.order_id for r in settlements if r.order_id is not None}
    l_ids = {r.order_id for r in ledger if r.order_id is not None}
    lc = [(i, r) for i, r in enumerate(ledger) if r.amount is not None
          and r.timestamp_utc is not None and (r.order_id is None or r.order_id not in s_ids)]
    sc = [(j, r) for j, r in enumerate(settlements) if r.settled_amount is not None
          and r.timestamp_utc is not None and (r.order_id is None or r.order_id not in l_ids)]
    links = []
    for i, l in lc:
        for j, s in sc:
            gap = (s.timestamp_utc - l.timestamp_utc).total_seconds()
            if l.amount == s.settled_amount and 0 <= gap <= days * 86400:
                links.append(((gap, l.order_id is None, l.order_id or "", s.settlement_id is None,
                               s.settlement_id or ""), i, j, l, s, gap))
    links.sort(key=lambda x: x[0])
    used_l, used_s, out = set(), set(), []
    for _, i, j, l, s, gap in links:
        if i in used_l or j in used_s:
            continue
        used_l.add(i)
        used_s.add(j)
        out.append((l.order_id, s.settlement_id, l.amount, round(gap / 3600, 6)))
    return Counter(out)


def _got(df):
    return Counter((r.order_id, r.settlement_id, r.amount, round(r.gap_hours, 6))
                   for r in df.collect())


def test_small_cases(spark):
    t0 = datetime(2026, 11, 1, 10, 0, 0)
    d = Decimal
    ledger = spark.createDataFrame(
        [
            ("A", d("10.00"), t0),
            ("B", d("10.00"), t0 + timedelta(hours=1)),
            (None, d("20.00"), t0),
            ("C", d("30.00"), t0),
            ("C2", d("30.00"), t0),  # identical amount and time: two ends
            ("PAID", d("40.00"), t0),
            ("LATE", d("50.00"), t0),
        ],
        "order_id string, amount decimal(10,2), timestamp_utc timestamp",
    )
    settlements = spark.createDataFrame(
        [
            ("S1", None, d("10.00"), t0 + timedelta(hours=2)),
            ("S2", "x", d("10.00"), t0 + timedelta(hours=3)),
            ("S3", None, d("20.00"), t0 + timedelta(days=8)),  # exactly on the bound
            ("S4", None, d("30.00"), t0 + timedelta(hours=1)),
            ("S5", "PAID", d("40.00"), t0),
            ("S6", None, d("50.00"), t0 + timedelta(days=8, seconds=1)),  # past the bound
            ("S7", None, d("10.00"), t0 - timedelta(hours=1)),  # before the order
        ],
        "settlement_id string, order_id string, settled_amount decimal(10,2), "
        "timestamp_utc timestamp",
    )
    got = _got(orphan_rematch(ledger, settlements))
    assert got == _greedy(ledger.collect(), settlements.collect())
    assert got == Counter({("B", "S1", d("10.00"), 1.0): 1, ("A", "S2", d("10.00"), 3.0): 1,
                           (None, "S3", d("20.00"), 192.0): 1, ("C", "S4", d("30.00"), 1.0): 1})


def test_odd_tables(spark, data_root):
    root = f"{data_root}/odd"
    ledger = silver_ledger(spark, root).select("order_id", "amount", "timestamp_utc")
    settlements = silver_settlements(spark, root).select(
        "settlement_id", "order_id", "settled_amount", "timestamp_utc"
    )
    got = _got(orphan_rematch(ledger, settlements))
    assert got == _greedy(ledger.collect(), settlements.collect())


def _greedy_rows(ledger, settlements, days=8):
    """The ledger and settlement rows each greedy link joins, in plain Python."""
    s_ids = {r.order_id for r in settlements if r.order_id is not None}
    l_ids = {r.order_id for r in ledger if r.order_id is not None}
    lc = [(i, r) for i, r in enumerate(ledger) if r.amount is not None
          and r.timestamp_utc is not None and (r.order_id is None or r.order_id not in s_ids)]
    sc = [(j, r) for j, r in enumerate(settlements) if r.settled_amount is not None
          and r.timestamp_utc is not None and (r.order_id is None or r.order_id not in l_ids)]
    links = []
    for i, l in lc:
        for j, s in sc:
            gap = (s.timestamp_utc - l.timestamp_utc).total_seconds()
            if l.amount == s.settled_amount and 0 <= gap <= days * 86400:
                links.append(((gap, l.order_id is None, l.order_id or "", s.settlement_id is None,
                               s.settlement_id or ""), i, j, l, s))
    links.sort(key=lambda x: x[0])
    used_l, used_s, out = set(), set(), []
    for _, i, j, l, s in links:
        if i not in used_l and j not in used_s:
            used_l.add(i)
            used_s.add(j)
            out.append((l, s))
    return out


def _break_tuple(r):
    return (r.order_id, r.internal_amount, r.gateway_amount, r.gateway_fee, r.discrepancy_reason)


def _expected_after(breaks, ledger, settlements):
    left = Counter(_break_tuple(r) for r in breaks)
    for l, s in _greedy_rows(ledger, settlements):
        reason = "Missing in Internal" if l.order_id is None else "Missing in Gateway"
        left[(l.order_id, l.amount, None, None, reason)] -= 1
        left[(s.order_id, None, s.settled_amount, s.fee, "Missing in Internal")] -= 1
    assert all(n >= 0 for n in left.values())
    return +left


def test_breaks_after_rematch_small(spark):
    from tallyline.operators.pairing import pair_feeds
    from tallyline.operators.rematch import breaks_after_rematch, kept_links
    from tallyline.operators.rules import key_rule_breaks

    t0 = datetime(2026, 11, 1, 10, 0, 0)
    d = Decimal
    ledger = spark.createDataFrame(
        [
            ("A", "u1", d("10.00"), t0),
            ("A", "u1", d("10.00"), t0),  # repeated row: two ends, two breaks
            (None, "u2", d("20.00"), t0),
            ("M", "u3", d("30.00"), t0),
            ("N", "u4", None, t0),
        ],
        "order_id string, user_id string, amount decimal(10,2), timestamp_utc timestamp",
    )
    settlements = spark.createDataFrame(
        [
            ("S1", None, d("10.00"), d("0.20"), t0 + timedelta(hours=2)),
            ("S2", "x", d("10.00"), d("0.20"), t0 + timedelta(hours=3)),
            ("S3", "x", d("10.00"), d("0.20"), t0 + timedelta(hours=3)),
            ("S4", None, d("20.00"), None, t0 + timedelta(days=1)),
            ("S5", "M", d("31.00"), d("0.62"), t0),
        ],
        "settlement_id string, order_id string, settled_amount decimal(10,2), "
        "fee decimal(10,2), timestamp_utc timestamp",
    )
    breaks = key_rule_breaks(pair_feeds(ledger, settlements))
    got = breaks_after_rematch(breaks, kept_links(ledger, settlements))
    want = _expected_after(breaks.collect(), ledger.collect(), settlements.collect())
    assert Counter(_break_tuple(r) for r in got.collect()) == want
    # Both copies of A are linked, to S1 and S2; S3, the amount mismatch on M and the
    # unpriced order N (no amount, so no link) stay.
    assert want == Counter({("x", None, d("10.00"), d("0.20"), "Missing in Internal"): 1,
                            ("M", d("30.00"), d("31.00"), d("0.62"), "Amount Mismatch"): 1,
                            ("N", None, None, None, "Missing in Gateway"): 1})


def test_rematched_breaks_job(spark, data_root):
    from tallyline.plans.audits import rematched_breaks
    from tallyline.plans.reports import key_rule_breaks

    for root in (f"{data_root}/odd", f"{data_root}/sf0.001"):
        ledger = silver_ledger(spark, root).collect()
        settlements = silver_settlements(spark, root).collect()
        breaks = key_rule_breaks(spark, root).collect()
        got = rematched_breaks(spark, root)
        assert got.columns == ["order_id", "internal_amount", "gateway_amount", "gateway_fee",
                               "discrepancy_reason", "reconciled_at"]
        assert Counter(_break_tuple(r) for r in got.collect()) == _expected_after(
            breaks, ledger, settlements
        )


def test_random_ties_match_greedy(spark):
    """Many equal amounts, equal times, repeated rows and NULL ids: still the greedy pairs."""
    import random

    rng = random.Random(7)
    t0 = datetime(2026, 11, 1, 0, 0, 0)
    d = Decimal
    for _ in range(3):
        ledger_rows, settlement_rows = [], []
        for i in range(60):
            oid = rng.choice([None, f"O{rng.randrange(40)}", f"O{i}"])
            row = (oid, "u", d(rng.choice(["5.00", "7.00"])),
                   t0 + timedelta(days=rng.choice([0, 1, 2, 9, 10]), hours=rng.choice([0, 0, 6])))
            ledger_rows.append(row)
            if rng.random() < 0.1:
                ledger_rows.append(row)  # an exact repeat
        for j in range(60):
            sid = rng.choice([None, f"S{rng.randrange(40)}", f"S{j}"])
            row = (sid, rng.choice([None, f"X{j}", f"O{rng.randrange(80)}"]),
                   d(rng.choice(["5.00", "7.00"])), d("0.10"),
                   t0 + timedelta(days=rng.choice([0, 1, 3, 8, 12]), hours=rng.choice([0, 6, 6])))
            settlement_rows.append(row)
            if rng.random() < 0.1:
                settlement_rows.append(row)
        ledger = spark.createDataFrame(
            ledger_rows,
            "order_id string, user_id string, amount decimal(10,2), timestamp_utc timestamp",
        ).repartition(5)
        settlements = spark.createDataFrame(
            settlement_rows,
            "settlement_id string, order_id string, settled_amount decimal(10,2), "
            "fee decimal(10,2), timestamp_utc timestamp",
        ).repartition(5)
        got = _got(orphan_rematch(ledger, settlements))
        assert got == _greedy(ledger.collect(), settlements.collect())


def test_gaps_and_far_dates_do_not_depend_on_the_session_zone(spark):
    # One pair across the end of daylight saving time in New York, one at the end of time.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ledger = spark.sql("""SELECT * FROM VALUES
            ('A', 10.00BD, timestamp'2026-11-01T05:30:00Z'), ('B', 20.00BD, timestamp'9999-12-30T00:00:00Z')
            AS t(order_id, amount, timestamp_utc)""")
        settlements = spark.sql("""SELECT * FROM VALUES
            ('S1', 'x', 10.00BD, timestamp'2026-11-01T06:30:00Z'), ('S2', 'y', 20.00BD, timestamp'9999-12-30T02:00:00Z')
            AS t(settlement_id, order_id, settled_amount, timestamp_utc)""")
        links = orphan_rematch(ledger, settlements).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(r.order_id, r.settlement_id, float(r.gap_hours)) for r in links} == {("A", "S1", 1.0), ("B", "S2", 2.0)}
