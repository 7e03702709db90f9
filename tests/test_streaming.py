"""Streaming queries on small landed files: restarts, bounds, late rows and heartbeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from tallyline.schemas import RAW_LEDGER, RAW_SETTLEMENT
from tallyline.streaming import reconcile as rs

LATER = dt.datetime(2026, 12, 1, tzinfo=dt.UTC)


def _dirs():
    base = tempfile.mkdtemp(prefix="tallyline-stream-")
    return {k: os.path.join(base, k) for k in ("ledger", "settlements", "out", "ckpt")}


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_restart_adds_each_file_once(spark):
    d = _dirs()
    first = spark.createDataFrame(
        [("S1", "O1", "10.00", "0.20", "2026-11-01T10:00:00", "gw", 1)], RAW_SETTLEMENT
    )
    second = spark.createDataFrame(
        [("S2", "O2", "5.5", "0.11", "2026-11-02T10:00:00", "gw", 2),
         ("S2", "O2", "5.5", "0.11", "2026-11-02T10:00:00", "gw", 2)],  # an exact repeat
        RAW_SETTLEMENT,
    )
    for part in (first, second, None):
        if part is not None:
            part.write.mode("append").parquet(d["settlements"])
        _run(rs.ingest_settlements(rs.read_settlement_stream(spark, d["settlements"]), d["out"],
                                   d["ckpt"]))
    rows = spark.read.parquet(d["out"]).collect()
    assert sorted(r.settlement_id for r in rows) == ["S1", "S2", "S2"]
    assert {r.settled_amount for r in rows} == {Decimal("10.00"), Decimal("5.50")}


def test_bounded_pairing_and_heartbeat(spark):
    d = _dirs()
    ledger = spark.createDataFrame(
        [
            ("A", "U", "10.00", "2026-11-01T10:00:00Z", 1),  # paid in time
            ("B", "U", "10.00", "2026-11-01T10:00:00Z", 1),  # paid 9 days later: outside bound
            ("C", "U", "10.00", "2026-11-01T10:00:00Z", 1),  # paid short
            (None, "U", "7.00", "2026-11-01T10:00:00Z", 1),  # no id
            ("D", "U", "1.00", None, 1),  # no time: left out
        ],
        RAW_LEDGER,
    )
    settlements = spark.createDataFrame(
        [
            ("S1", "A", "10.00", "0.20", "2026-11-01T06:00:00", "gw", 1),
            ("S2", "B", "10.00", "0.20", "2026-11-10T06:00:00", "gw", 1),
            ("S3", "C", "9.99", "0.20", "2026-11-01T07:00:00", "gw", 1),
            ("S4", None, "3.00", "0.06", "2026-11-01T07:00:00", "gw", 1),
        ],
        RAW_SETTLEMENT,
    )
    beats = [(ledger, settlements), (rs.heartbeat_ledger_row(spark, LATER),
                                     rs.heartbeat_settlement_row(spark, LATER))]
    for led, sett in beats:
        led.write.mode("append").parquet(d["ledger"])
        sett.write.mode("append").parquet(d["settlements"])
        breaks = rs.streaming_breaks(rs.read_ledger_stream(spark, d["ledger"]),
                                     rs.read_settlement_stream(spark, d["settlements"]))
        _run(rs.write_stream(breaks, d["out"], d["ckpt"]))
    got = sorted((r.order_id or "", r.discrepancy_reason)
                 for r in spark.read.parquet(d["out"]).collect())
    assert got == [
        ("", "Missing in Internal"),
        ("", "Missing in Internal"),
        ("B", "Missing in Gateway"),
        ("B", "Missing in Internal"),
        ("C", "Amount Mismatch"),
    ]


def test_hourly_totals_drop_late_rows(spark):
    d = _dirs()
    on_time = spark.createDataFrame(
        [("S1", "O1", "10.00", "0.20", "2026-11-01T05:10:00", "gw", 1),
         ("S2", "O2", "5.00", "0.10", "2026-11-01T05:50:00", "gw", 1),
         ("S3", "O3", "1.00", "0.02", "2026-11-01T09:00:00", "gw", 1)],
        RAW_SETTLEMENT,
    )
    late = spark.createDataFrame(
        [("S4", "O4", "100.00", "2.00", "2026-11-01T05:20:00", "gw", 2)], RAW_SETTLEMENT
    )
    for part in (on_time, late, rs.heartbeat_settlement_row(spark, LATER)):
        part.write.mode("append").parquet(d["settlements"])
        hourly = rs.gateway_hourly_totals(rs.read_settlement_stream(spark, d["settlements"]))
        _run(rs.write_stream(hourly, d["out"], d["ckpt"]))
    rows = {str(r.hour_start): (r.settlement_count, r.settled_total)
            for r in spark.read.parquet(d["out"]).collect()}
    # 05:00 UTC-5 is 10:00 UTC; the late row for that hour arrived after 14:00 UTC was seen.
    assert rows == {
        "2026-11-01 10:00:00": (2, Decimal("15.00")),
        "2026-11-01 14:00:00": (1, Decimal("1.00")),
    }


def test_rows_after_a_heartbeat_count(spark):
    """An unpaid order that lands after a quiet spell still becomes a break."""
    d = _dirs()
    steps = [("A", "2026-11-01T10:00:00Z", dt.datetime(2026, 11, 20, tzinfo=dt.UTC)),
             ("B", "2026-11-20T10:00:00Z", dt.datetime(2026, 12, 20, tzinfo=dt.UTC))]
    none = spark.createDataFrame([], RAW_SETTLEMENT)
    for order_id, time, quiet in steps:
        order = spark.createDataFrame([(order_id, "U", "10.00", time, 1)], RAW_LEDGER)
        for led, sett in ((order, none), (rs.heartbeat_ledger_row(spark, quiet), rs.heartbeat_settlement_row(spark, quiet))):
            led.write.mode("append").parquet(d["ledger"])
            sett.write.mode("append").parquet(d["settlements"])
            breaks = rs.streaming_breaks(rs.read_ledger_stream(spark, d["ledger"]),
                                         rs.read_settlement_stream(spark, d["settlements"]))
            _run(rs.write_stream(breaks, d["out"], d["ckpt"]))
    assert sorted(r.order_id for r in spark.read.parquet(d["out"]).collect()) == ["A", "B"]


def test_a_replayed_batch_adds_no_breaks_and_rows_wait_on_disk(spark):
    """The checkpoint forgets that the last micro-batch was done, as after a crash, and it runs again."""
    d = _dirs()
    for order_id, time in (("A", "2026-11-01T10:00:00Z"), ("B", "2026-11-20T10:00:00Z")):
        spark.createDataFrame([(order_id, "U", "10.00", time, 1)], RAW_LEDGER).write.mode("append").parquet(d["ledger"])
        paid = spark.createDataFrame([(f"S{order_id}", None, "1.00", "0.02", time[:-1], "gw", 1)], RAW_SETTLEMENT)
        paid.write.mode("append").parquet(d["settlements"])

        def run():
            breaks = rs.streaming_breaks(rs.read_ledger_stream(spark, d["ledger"]), rs.read_settlement_stream(spark, d["settlements"]))
            query = rs.write_stream(breaks, d["out"], d["ckpt"])
            _run(query)
            assert not any(p.stateOperators for p in query.recentProgress)

        run()
    files = lambda: sorted(r.file for r in spark.read.parquet(d["out"]).selectExpr("_metadata.file_path AS file").collect())
    first = files()
    commits = os.path.join(d["ckpt"], "commits")
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    run()
    assert files() == first
    assert sorted(r.order_id or "" for r in spark.read.parquet(d["out"]).collect()) == ["", "", "A"]


def test_live_counts_follow_breaks_of_all_batches(spark):
    d = _dirs()
    view, seen = d["out"] + "-view", []
    for order_id, day in (("A", 1), ("B", 20)):
        order = spark.createDataFrame([(order_id, "U", "10.00", f"2026-11-{day:02d}T10:00:00Z", 1)], RAW_LEDGER)
        order.write.mode("append").parquet(d["ledger"])
        rs.heartbeat_settlement_row(spark, LATER).write.mode("append").parquet(d["settlements"])
        rs.heartbeat_ledger_row(spark, dt.datetime(2026, 11, day + 10, tzinfo=dt.UTC)).write.mode("append").parquet(d["ledger"])
        breaks = rs.streaming_breaks(rs.read_ledger_stream(spark, d["ledger"]), rs.read_settlement_stream(spark, d["settlements"]))
        query = rs.write_stream(breaks, d["out"], d["ckpt"])
        _run(query)
        assert not any(p.stateOperators for p in query.recentProgress)
        stream = spark.readStream.schema(spark.read.parquet(d["out"]).schema).parquet(d["out"])
        _run(rs.live_break_counts(stream, view, d["ckpt"] + "-view"))
        seen.append([tuple(r) for r in spark.read.parquet(view).collect()])
    # B, of the 20th, is still waiting on the 30th
    assert seen == [[], [("Missing in Gateway", 1)]]


def test_live_counts_keep_no_streaming_state_and_count_a_replayed_batch_once(spark):
    """The checkpoint forgets that the last micro-batch was done, as after a crash, and it runs again."""
    d = _dirs()

    def run():
        query = rs.live_break_counts(spark.readStream.schema("discrepancy_reason string").parquet(d["ledger"]), d["out"], d["ckpt"])
        _run(query)
        assert not any(p.stateOperators for p in query.recentProgress)
        return {r.discrepancy_reason: r.break_count for r in spark.read.parquet(d["out"]).collect()}

    for reasons, want in ((["a", "a", "b"], {"a": 2, "b": 1}), (["b"], {"a": 2, "b": 2})):
        spark.createDataFrame([(r,) for r in reasons], "discrepancy_reason string").write.mode("append").parquet(d["ledger"])
        assert run() == want
    commits = os.path.join(d["ckpt"], "commits")
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert run() == {"a": 2, "b": 2}


def test_partners_of_later_batches(spark):
    """Each pair is judged once, in whichever micro-batch its later row comes; only rows still alone are carried on."""
    d = _dirs()
    day = lambda n: f"2026-11-{n:02d}T10:00:00"
    order = lambda name, amount, n: (name, "U", amount, day(n) + "Z", 1)
    payment = lambda name, amount, n: (f"S{name}{n}", name, amount, "0.10", day(n), "gw", 1)
    batches = [
        ([order("late", "5.00", 1), order("twice", "5.00", 1), order("short", "5.00", 1), order("never", "5.00", 1)],
         [payment("twice", "5.00", 1), payment("early", "5.00", 1)]),
        ([order("early", "5.00", 3)],
         [payment("late", "5.00", 3), payment("twice", "4.00", 3), payment("short", "4.00", 3)]),
        ([], []),
    ]
    for orders, paid in batches:
        spark.createDataFrame(orders, RAW_LEDGER).write.mode("append").parquet(d["ledger"])
        spark.createDataFrame(paid, RAW_SETTLEMENT).write.mode("append").parquet(d["settlements"])
        if not orders:
            rs.heartbeat_ledger_row(spark, LATER).write.mode("append").parquet(d["ledger"])
            rs.heartbeat_settlement_row(spark, LATER).write.mode("append").parquet(d["settlements"])
        breaks = rs.streaming_breaks(rs.read_ledger_stream(spark, d["ledger"]), rs.read_settlement_stream(spark, d["settlements"]))
        _run(rs.write_stream(breaks, d["out"], d["ckpt"]))
    got = sorted((r.order_id, r.discrepancy_reason, r.batch) for r in spark.read.parquet(d["out"]).collect())
    assert got == [("never", "Missing in Gateway", 2), ("short", "Amount Mismatch", 1), ("twice", "Amount Mismatch", 1)]
    carried = spark.read.parquet(d["ckpt"] + "-waiting/found").where("open_at is not null").collect()
    assert sorted((r.order_id, r.batch) for r in carried if r.batch) == [("never", 1), ("never", 2)]
