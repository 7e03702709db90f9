"""Controls around the daily job, on rows written by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from tallyline import daily
from tallyline.operators.causes import break_causes, resolve_split_payments
from tallyline.operators.completeness import file_completeness
from tallyline.operators.payouts import reconcile_payouts
from tallyline.plans import controls, incremental
from tallyline.plans.pipeline import Layout, reconcile_files
from tallyline.schemas import RAW_LEDGER, RAW_SETTLEMENT, SILVER_LEDGER, SILVER_SETTLEMENT

NOON = dt.datetime(2026, 11, 1, 12)
DAYS = [dt.date(2026, 11, d) for d in (1, 2, 3, 4)]
FILES = "batch_id long, feed string, gateway string, business_date date, file_name string, landed_at timestamp"


def _ledger(spark, *rows):
    """(order_id, amount, time, batch) as silver rows."""
    rows = [(i, f"U-{i}", amount and D(amount), at, batch) for i, amount, at, batch in rows]
    return spark.createDataFrame(rows, SILVER_LEDGER)


def _settlements(spark, *rows):
    """(settlement_id, order_id, amount, time, batch) as silver rows."""
    rows = [(s, o, amount and D(amount), D("0.10"), at, "g", batch) for s, o, amount, at, batch in rows]
    return spark.createDataFrame(rows, SILVER_SETTLEMENT)


def _manifest(spark):
    """A ledger and a settlement file for each day, landed the next morning; settlement files have ids from 10."""
    rows = []
    for i, day in enumerate(DAYS):
        landed = dt.datetime.combine(day, dt.time(2)) + dt.timedelta(days=1)
        rows += [(i, "orders", None, day, f"l{i}", landed), (10 + i, "settlements", "g", day, f"s{i}", landed)]
    return spark.createDataFrame(rows, FILES)


def test_payouts_against_the_bank(spark):
    settlements = _settlements(spark, *((f"S{i}", "O", a, NOON, 0) for i, a in enumerate(["10.00", "5.50", None, "7.00", "1.00"])))
    items = [("S0", 1), ("S1", 1), ("S2", 2), ("S3", 2), ("never reported", 2), ("S4", 3)]
    # payout 1 is booked, reversed and booked again; the entry of 7.00 lost its reference
    bank = [(1, 1, "15.50"), (2, 1, "-15.50"), (3, 1, " 15.50"), (4, 2, "6.90"), (5, None, "7.00"), (6, None, None), (7, 9, "2.00"), (8, 9, "n/a")]
    got = reconcile_payouts(
        settlements,
        spark.createDataFrame(items, "settlement_id string, payout_id long"),
        spark.createDataFrame(bank, "entry_id long, payout_id long, amount string"),
    ).collect()
    assert {tuple(r) for r in got} == {
        (1, None, 2, 0, D("15.50"), D("15.50"), "Matched"),
        (2, None, 3, 2, D("7.00"), D("6.90"), "Amount Mismatch"),
        (3, None, 1, 0, D("1.00"), D("0.00"), "Missing in Bank"),
        (9, None, 0, 0, D("0.00"), D("2.00"), "Missing in Gateway"),
        (None, 5, 0, 0, D("0.00"), D("7.00"), "Missing in Gateway"),
        (None, 6, 0, 0, D("0.00"), D("0.00"), "Missing in Gateway"),
    }
    assert sum(r.item_count for r in got) == len(items)


def test_status_of_landed_files(spark):
    ledger = _ledger(spark, ("A", "1.00", NOON, 0), ("A", "1.00", NOON, 0), ("B", None, NOON, 1), ("C", "3.00", NOON, 2))
    settlements = _settlements(spark, ("S1", "A", "2.00", NOON, 10), ("S2", "B", "2.00", NOON, 11))
    declared = [
        (0, 1, "1.00"), (0, 1, "1.00"), (1, 2, "0.00"), (2, 0, "0.00"), (3, 0, "0.00"), (3, None, "0.00"), (10, 1, "2.01"), (11, 1, "2.00"), (12, 0, "0.00"),
    ]
    trailers = spark.createDataFrame(declared, "batch_id long, declared_rows long, declared_total string")
    got = {r.batch_id: r.status for r in file_completeness(ledger, settlements, _manifest(spark), trailers).collect()}
    assert got == {
        0: "complete", 1: "rows_missing", 2: "rows_surplus", 3: "undeclared", 10: "total_differs", 11: "complete", 12: "complete", 13: "undeclared",
    }


def test_a_file_sent_again_leaves_quarantine(spark):
    layout, manifest = Layout(tempfile.mkdtemp(prefix="gate-")), _manifest(spark)
    trailers = spark.createDataFrame([(0, 2, "3.00"), (1, 1, "9.00")], "batch_id long, declared_rows long, declared_total string")
    none = spark.createDataFrame([], RAW_SETTLEMENT)
    first = [("A", "U", "1.00", "2026-11-01T10:00:00Z", 0), ("B", "U", "9.00", "2026-11-02T10:00:00Z", 1)]
    ids = lambda path: sorted(r.order_id for r in spark.read.parquet(path).collect())
    for rows, silver, held in ((first, ["B"], ["A"]), ([*first, ("C", "U", "2.00", "junk", 0)], ["A", "B", "C"], [])):
        controls.load_complete_files(spark.createDataFrame(rows, RAW_LEDGER), none, manifest, trailers, layout)
        assert (ids(layout.silver_ledger), ids(layout.path("quarantine", "ledger"))) == (silver, held)


def test_life_of_breaks(spark):
    from tallyline.plans.history import open_break_spans

    ledger = _ledger(spark, ("late", "5.00", NOON, 0), ("late", "5.00", NOON, 1), ("wrong", "5.00", NOON, 0), ("lost", "5.00", NOON, 2), (None, "5.00", NOON, 0))
    settlements = _settlements(spark, ("S1", "late", "5.00", NOON, 12), ("S2", "wrong", "4.00", NOON, 11), ("S3", "early", "1.00", NOON, 10))
    life = controls.break_lifecycle(open_break_spans(ledger, settlements, _manifest(spark)), _manifest(spark))
    assert "Generate" not in life._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in life.collect()} == {
        ("late", "Missing in Gateway", DAYS[0], 2, DAYS[2], None),
        ("wrong", "Missing in Gateway", DAYS[0], 1, DAYS[1], "Amount Mismatch"),
        ("wrong", "Amount Mismatch", DAYS[1], 3, None, None),
        ("lost", "Missing in Gateway", DAYS[2], 2, None, None),
        ("early", "Missing in Internal", DAYS[0], 4, None, None),
    }


def test_split_payments(spark):
    ledger = _ledger(spark, ("split", "10.00", NOON, 0), ("short", "10.00", NOON, 0), ("twice", "5.00", NOON, 0), ("twice", "9.00", NOON, 0))
    parts = [("split", "6.00"), ("split", "4.00"), ("short", "6.00"), ("short", None), ("twice", "2.00"), ("twice", "3.00"), (None, "1.00")]
    got = resolve_split_payments(ledger, _settlements(spark, *((f"S{i}", o, a, NOON, 0) for i, (o, a) in enumerate(parts)))).collect()
    settled = [r for r in got if r.discrepancy_reason == "Settled in Parts"]
    assert [tuple(r)[:6] for r in settled] == [("split", D("10.00"), D("10.00"), D("0.20"), "Settled in Parts", 2)]
    assert sorted(str(r.order_id) for r in got if r.payout_count is None) == ["None", "short", *["twice"] * 4]


def test_every_break_has_one_cause(spark):
    hour, old = dt.timedelta(hours=1), NOON - dt.timedelta(days=20)
    ledger = _ledger(
        spark, ("parts", "10.00", NOON, 0), ("cent", "1.00", NOON, 0), ("wrong", "1.00", NOON, 0), ("reused", "1.00", NOON, 0), ("reused", "2.00", NOON, 0),
        ("ord-1", "3.00", NOON, 0), ("lost", "4.00", old, 0), ("new", "6.00", NOON, 0), ("old", "7.00", old, 0), ("no time", "8.00", None, 0), (None, "9.00", NOON, 0),
    )
    paid = [
        ("parts", "6.00", NOON), ("parts", "4.00", NOON), ("cent", "0.99", NOON), ("wrong", "0.90", NOON), ("reused", "1.00", NOON), ("ORD-1 ", "3.00", NOON),
        # two equal payments; one order has lost its id
        (None, "4.00", old + hour), (None, "4.00", old + hour),
    ]
    folder = tempfile.mkdtemp(prefix="causes-")

    def written(df, name):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    settlements = _settlements(spark, *((f"S{i}", o, a, at, 0) for i, (o, a, at) in enumerate(paid)))
    got = sorted((r.order_id or "", r.cause) for r in break_causes(ledger, settlements, NOON + hour, written).collect())
    assert got == sorted(
        [("parts", "Paid in Parts")] * 2
        + [("cent", "Cent Difference"), ("wrong", "Wrong Amount"), ("reused", "Order Id Reused"), ("ord-1", "Order Id Altered"), ("ORD-1 ", "Order Id Altered")]
        + [("lost", "Order Id Lost"), ("", "Order Id Lost"), ("", "Unexplained"), ("", "Unexplained")]
        + [("new", "Awaiting Settlement"), ("old", "Unexplained"), ("no time", "Unexplained")]
    )


def test_gold_is_renewed_for_touched_orders_only(spark):
    store, manifest = tempfile.mkdtemp(prefix="gold-"), _manifest(spark)
    ledger = _ledger(spark, *((f"O{i}", "5.00", NOON, 0) for i in range(40)), ("late", "1.00", NOON, 1), (None, "2.00", NOON, 1))
    settlements = _settlements(spark, ("S0", "O0", "5.00", NOON, 11), ("S1", "O1", "4.00", NOON, 12), ("S2", "nobody", "1.00", NOON, 13))
    incremental.land_files(ledger, settlements, manifest, store)

    def gold():
        rows = incremental.current_breaks(spark, store).selectExpr("order_id", "discrepancy_reason", "reconciled_at", "bucket", "_metadata.file_path AS file")
        return {r.order_id: r for r in rows.collect()}

    assert len(incremental.run_landed_days(spark, store, manifest, most=1)) == 1
    first = gold()
    assert len(first) == 40
    # the series goes on where it stopped
    assert [d.day for d in incremental.run_landed_days(spark, store, manifest)] == [3, 4, 5]
    last = gold()
    assert set(last) == set(first) - {"O0"} | {"late", "nobody", None}
    assert last["O1"].discrepancy_reason == "Amount Mismatch" and last["O1"].reconciled_at == dt.datetime(2026, 11, 5)
    assert last["O2"].reconciled_at == dt.datetime(2026, 11, 3) and last[None].reconciled_at == dt.datetime(2026, 11, 4)
    renewed = {b for day, (_, buckets) in incremental.finished_runs(spark, store).items() if day.day > 2 for b in buckets}
    untouched = [i for i, r in first.items() if r.bucket not in renewed]
    assert untouched and all(last[i].file == first[i].file for i in untouched)
    incremental.renew_breaks(spark, store, dt.date(2026, 11, 5))
    assert {i: r[:3] for i, r in gold().items()} == {i: r[:3] for i, r in last.items()}


def test_runs_due_together_share_a_pass_and_write_touched_orders_only(spark):
    """All orders lie in one key bucket, and still each break stays in the file of the last run that touched it."""
    ledger = _ledger(spark, ("quiet", "5.00", NOON, 0), ("paid", "5.00", NOON, 0), ("short", "5.00", NOON, 0))
    settlements = _settlements(spark, ("S0", "paid", "5.00", NOON, 11), ("S1", "short", "4.00", NOON, 12), ("S2", "short", "3.00", NOON, 13))
    found = []
    for at_once in (1, 8):
        store, manifest = tempfile.mkdtemp(prefix="gold-"), _manifest(spark)
        incremental.land_files(ledger, settlements, manifest, store, buckets=1)
        assert len(incremental.run_landed_days(spark, store, manifest, buckets=1, at_once=at_once)) == 4
        rows = incremental.current_breaks(spark, store).selectExpr("order_id", "gateway_amount", "reconciled_at", "_metadata.file_path AS file").collect()
        days = {r.order_id: r.file.split("attempt=")[1][:10] for r in rows}
        assert days == {"quiet": "2026-11-02", "short": "2026-11-05"}
        found.append(sorted((r.order_id, str(r.gateway_amount), r.reconciled_at) for r in rows))
    assert found[0] == found[1] and len(found[0]) == 3


def test_breaks_name_their_files(spark, capsys):
    base = tempfile.mkdtemp(prefix="sent-")

    def send(path: str, text: str) -> None:
        os.makedirs(os.path.dirname(f"{base}/{path}"), exist_ok=True)
        with open(f"{base}/{path}", "w") as file:
            file.write(text)

    head = "order_id,user_id,amount,timestamp_utc\n"
    send("ledger/day 1+2.csv", head + 'A,U,5.00,2026-11-01T10:00:00Z\n" B,""x""\nend",U,6.00,\n')
    send("ledger/day3.csv/part-0.csv", head + "C,U,7.00,\n")
    send("ledger/day3.csv/part-1.csv", head + ",U,8.00,\n")
    send("paid/gw.csv", "settlement_id,order_id,settled_amount,fee,timestamp_est\nS1,A,4.00,0.1,\nS2,C,7.00,,\nS3,Z,1.00,,\n")
    want = {
        ("A", "day 1+2.csv", "gw.csv"), (' B,"x"\nend', "day 1+2.csv", None), (None, "day3.csv", None), ("Z", None, "gw.csv"),
    }
    for _ in range(2):
        gold = reconcile_files(spark, f"{base}/ledger", f"{base}/paid", Layout(f"{base}/out"), "2026-11-05", "traced_breaks")
        rows = gold.collect()
        assert len(rows) == 4 and {(r.order_id, r.ledger_file, r.settlement_file) for r in rows} == want
    daily.main(["--ledger", f"{base}/ledger", "--settlement", f"{base}/paid", "--output", f"{base}/script", "--table", "script_breaks"])
    assert "Missing in Gateway" in capsys.readouterr().out
    assert spark.table("script_breaks").count() == 4
