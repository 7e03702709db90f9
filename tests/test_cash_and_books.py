"""Lost deposits, traced cash, closed books, corrected breaks and files loaded again, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import pytest

from tallyline.operators.dedup import latest_order_rows, latest_settlements
from tallyline.operators.deposits import match_lost_deposits
from tallyline.operators.payouts import trace_order_cash
from tallyline.plans import books, cash, file_store, streams
from tallyline.schemas import SILVER_LEDGER, SILVER_SETTLEMENT
from tallyline.streaming import corrections
from tests.conftest import duck_over
from tests.helpers import duck_bag, spark_bag

JOBS = [
    (cash.lost_reference_deposits, cash.LOST_DEPOSITS_SQL),
    (cash.order_cash_trace, cash.ORDER_CASH_SQL),
    (books.closed_day_adjustments, books.CLOSED_DAY_SQL),
    (streams.late_partner_corrections, streams.LATE_PARTNER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_statement(spark, data_root, folder, job, sql):
    df = job(spark, f"{data_root}/{folder}")
    cols, want = duck_bag(duck_over(f"{data_root}/{folder}"), sql)
    assert df.columns == cols
    assert spark_bag(df) == want


def _day(n: int) -> dt.date:
    return dt.date(2026, 11, n)


def _plain_matches(deposits, payouts):
    """All solutions one by one, then those that share nothing with another."""
    fits = lambda p, e: e[2] is not None and e[2] > 0 and 0 <= (e[1] - p[2]).days <= 5
    ones = [(p[0], (e[0],)) for p in payouts for e in deposits if fits(p, e) and e[2] == p[1]]
    used_p, used_e = {p for p, _ in ones}, {e for _, es in ones for e in es}
    rest = [e for e in deposits if e[0] not in used_e]
    twos = [
        (p[0], (a[0], b[0]))
        for p in payouts
        if p[0] not in used_p
        for a, b in combinations([e for e in rest if fits(p, e)], 2)
        if a[2] + b[2] == p[1]
    ]
    solutions = ones + twos
    of_p, of_e = Counter(p for p, _ in solutions), Counter(e for _, es in solutions for e in es)
    out = {e[0]: (None, "Ambiguous" if of_e[e[0]] else "None") for e in deposits}
    for p, es in solutions:
        if of_p[p] == 1 and all(of_e[e] == 1 for e in es):
            out |= {e: (p, "One Entry" if len(es) == 1 else "Two Entries") for e in es}
    return out


def test_lost_deposits_against_every_combination(spark):
    draw, seen = random.Random(1), set()
    for most in (12, 60, 400):
        money = lambda: D(draw.randint(1, most))
        deposits = [(i, _day(draw.randint(1, 28)), draw.choice([None, D(-3), *(money() for _ in range(8))])) for i in range(60)]
        payouts = [(100 + i, money() + (i % 2) * money(), _day(draw.randint(1, 28))) for i in range(30)]
        got = match_lost_deposits(
            spark.createDataFrame(deposits, "entry_id long, value_date date, amount decimal(10,2)"),
            spark.createDataFrame(payouts, "payout_id long, due decimal(20,2), day date"),
        )
        want = _plain_matches(deposits, payouts)
        assert {r.entry_id: (r.payout_id, r.match) for r in got.collect()} == want
        seen |= {match for _, match in want.values()}
    assert seen == {"One Entry", "Two Entries", "Ambiguous", "None"}


def test_each_stage_of_an_orders_cash(spark):
    at = dt.datetime(2026, 11, 1, 12)
    orders = ["received", "part in no payout", "not at the bank", "short", "unpaid", None]
    ledger = spark.createDataFrame([(o, "U", D("10.00"), at, 1) for o in orders], SILVER_LEDGER)
    paid = [("a", orders[0], 1), ("b", orders[1], 1), ("c", orders[1], None), ("d", orders[2], 2), ("e", orders[3], 3), ("f", None, 1)]
    settlements = spark.createDataFrame([(s, o, D("5.00"), D("0.10"), at, "g", 1) for s, o, _ in paid], SILVER_SETTLEMENT)
    items = spark.createDataFrame([(s, p) for s, _, p in paid if p], "settlement_id string, payout_id long")
    status = [(1, "Matched"), (2, "Missing in Bank"), (3, "Amount Mismatch"), (None, "Missing in Gateway")]
    got = trace_order_cash(ledger, settlements, items, spark.createDataFrame(status, "payout_id long, status string"))
    assert {r.order_id: (r.settled_total, r.received_total, r.stage) for r in got.collect()} == {
        "received": (D("5.00"), D("5.00"), "Received"),
        "part in no payout": (D("10.00"), D("5.00"), "Missing in Payout"),
        "not at the bank": (D("5.00"), D("0.00"), "Missing in Bank"),
        "short": (D("5.00"), D("0.00"), "Payout Mismatch"),
        "unpaid": (D("0.00"), D("0.00"), "Missing in Gateway"),
        None: (D("0.00"), D("0.00"), "Missing in Gateway"),
    }


def _files(spark, feed: str, *landed):
    """Files 0, 1, ... of a feed, each with its landing time."""
    rows = [(i, feed, None, _day(1), f"f{i}", at) for i, at in enumerate(landed)]
    return spark.createDataFrame(
        rows, "batch_id long, feed string, gateway string, business_date date, file_name string, landed_at timestamp"
    )


def test_closed_books_keep_their_files(spark):
    store = tempfile.mkdtemp(prefix="tallyline-books-")
    noon = lambda n: dt.datetime(2026, 11, n, 12)
    manifest = _files(spark, "orders", noon(2), noon(9))
    ledger = spark.createDataFrame(
        [("A", "U", D("1.00"), noon(1), 0), ("A", "U", D("1.00"), noon(1), 1), ("B", "U", D("2.00"), noon(1), 1)], SILVER_LEDGER
    )
    none = spark.createDataFrame([], SILVER_SETTLEMENT)
    files = lambda: {f: os.stat(f"{store}/books/posting_date=2026-11-01/{f}").st_mtime_ns for f in os.listdir(f"{store}/books/posting_date=2026-11-01")}
    books.post_books(ledger, none, manifest, store, _day(5))
    before = files()
    for _ in range(2):
        books.post_books(ledger, none, manifest, store, _day(9))
    assert files() == before
    got = {(r.posting_date, r.transaction_date, r.row_count, r.amount_total) for r in books.read_books(spark, store).collect()}
    assert got == {(_day(1), _day(1), 1, D("1.00")), (_day(7), _day(1), 1, D("2.00"))}


def test_corrections_in_any_order_and_again(spark):
    """The order files are read in, and a batch taken in twice, change nothing."""
    at = lambda n: dt.datetime(2026, 11, n)
    rows = [
        (True, "late", D("5.00"), None, at(1)),
        (False, "late", D("5.00"), D("0.10"), at(9)),
        (True, "soon", D("5.00"), None, at(1)),
        (False, "soon", D("5.00"), D("0.10"), at(4)),
        (True, "never", D("5.00"), None, at(1)),
        (False, "short", D("4.00"), None, at(2)),
        (True, "short", D("5.00"), None, at(1)),
        (True, None, D("1.00"), None, at(1)),
    ]
    frame = lambda part: spark.createDataFrame(part, corrections._ROWS)
    results = []
    for order in (rows, rows[::-1]):
        store = tempfile.mkdtemp(prefix="tallyline-corrections-")
        for batch, part in enumerate([order[:3], order[3:5], order[5:], order[5:]]):
            corrections.correct_breaks(frame(part), min(batch, 2), store)
        results.append(sorted((r.order_id or "", r.discrepancy_reason, r.published_at, r.withdrawn_at) for r in corrections.published_breaks(spark, store).collect()))
    assert results[0] == results[1] == [
        ("", "Missing in Internal", at(4), None),
        ("late", "Missing in Gateway", at(4), at(9)),
        ("never", "Missing in Gateway", at(4), None),
        ("short", "Amount Mismatch", at(2), None),
    ]
    known = corrections.published_breaks(spark, store, at(3)).collect()
    assert [r.order_id for r in known] == ["short"]


def test_files_load_once_and_again(spark):
    store = tempfile.mkdtemp(prefix="tallyline-files-")
    at = [dt.datetime(2026, 11, n) for n in (3, 1, 2)]
    manifest = _files(spark, "orders", *at)
    row = lambda i, amount, batch: (i, "U", D(amount), at[0], batch)
    rows = spark.createDataFrame([row("A", "1.00", 0), row("A", "2.00", 1), row("B", "3.00", 1), row("B", "3.00", 1)], SILVER_LEDGER)
    assert file_store.load_files(rows, manifest, store, most=1) == [1]
    assert file_store.load_files(rows, manifest, store, at_once=1) == [2, 0]  # file 2 has no rows
    assert file_store.load_files(rows, manifest, store) == []
    amounts = lambda: sorted((r.order_id, str(r.amount)) for r in latest_order_rows(file_store.read_files(spark, store, SILVER_LEDGER)).collect())
    assert amounts() == [("A", "1.00"), ("B", "3.00"), ("B", "3.00")]
    # the first file comes again, now without its row
    assert file_store.load_files(rows.where("batch_id > 0"), manifest, store, redo=(0,)) == [0]
    assert amounts() == [("A", "2.00"), ("B", "3.00"), ("B", "3.00")]


def test_a_feed_without_files(spark):
    store = tempfile.mkdtemp(prefix="tallyline-files-")
    none = spark.createDataFrame([], SILVER_SETTLEMENT)
    assert file_store.load_files(none, _files(spark, "orders").limit(0), store) == []
    assert latest_settlements(file_store.read_files(spark, store, SILVER_SETTLEMENT)).collect() == []


def test_orders_paid_in_time_are_not_paired_again(spark, tmp_path):
    """Only orders that can have breaks are looked at row by row, and only ids known before get a row that they are settled."""
    day = lambda n: dt.datetime(2026, 11, n, tzinfo=dt.UTC)
    row = lambda is_order, name, amount, n: (is_order, name, D(amount), None, day(n))
    parts = [
        [row(True, "fine", "5.00", 1), row(False, "fine", "5.00", 2), row(True, "late", "5.00", 1), row(False, "short", "4.00", 4), row(True, "short", "5.00", 1)],
        [row(False, "late", "5.00", 9), row(True, "fresh", "1.00", 9), row(False, "fresh", "1.00", 9)],
    ]
    store = str(tmp_path / "store")
    for batch, rows in enumerate(parts):
        corrections.correct_breaks(spark.createDataFrame(rows, corrections._ROWS), batch, store)
    concerned = spark.read.parquet(f"{store}/concerned").select("batch", "order_id").distinct().collect()
    assert sorted(map(tuple, concerned)) == [(0, "late"), (0, "short"), (1, "late")]
    got = sorted((r.order_id, r.discrepancy_reason, r.withdrawn_at is not None) for r in corrections.published_breaks(spark, store).collect())
    assert got == [("late", "Missing in Gateway", True), ("short", "Amount Mismatch", False)]
