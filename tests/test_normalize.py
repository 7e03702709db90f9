"""Parsing money, ids and times from feed text."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyline.operators.normalize import (
    ledger_errors,
    normalize_ledger,
    normalize_settlements,
    settlement_errors,
)
from tallyline.schemas import RAW_LEDGER, RAW_SETTLEMENT


def _ledger(spark, rows):
    return spark.createDataFrame([r + (1,) for r in rows], RAW_LEDGER)


def _settlements(spark, rows):
    return spark.createDataFrame([r + ("gw", 1) for r in rows], RAW_SETTLEMENT)


def test_reference_order_row(spark):
    out = normalize_ledger(_ledger(spark, [("O1", "U1", "100.5", "2023-01-01T10:00:00Z")]))
    row = out.collect()[0]
    assert row.amount == Decimal("100.50")
    assert out.select(F.unix_seconds("timestamp_utc")).first()[0] == 1672567200


def test_reference_settlement_row(spark):
    raw = _settlements(spark, [("S1", "O1", "100.5", "2.01", "2023-01-01T10:00:00")])
    out = normalize_settlements(raw)
    assert "timestamp_est" not in out.columns
    assert out.columns.index("timestamp_utc") == 4
    row = out.select("settled_amount", "fee", F.hour("timestamp_utc").alias("h")).first()
    assert (row.settled_amount, row.fee, row.h) == (Decimal("100.50"), Decimal("2.01"), 15)


@pytest.mark.parametrize(
    "text, want",
    [
        ("1.005", Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("1e2", Decimal("100.00")),
        ("1.23450e+02", Decimal("123.45")),
        (" 12.50 ", Decimal("12.50")),
        ("99999999.99", Decimal("99999999.99")),
        ("abc", None),
        ("NaN", None),
        ("1,000.00", None),
        ("12.5 USD", None),
        ("100000000.00", None),
        ("99999999.995", None),
        ("", None),
        (None, None),
    ],
)
def test_money_text(spark, text, want):
    out = normalize_ledger(_ledger(spark, [("O", "U", text, None)]))
    assert out.first().amount == want


@pytest.mark.parametrize("text", ["abc", "NaN", "1,000.00", "100000000.00", "99999999.995"])
def test_strict_money_raises(spark, text):
    with pytest.raises(PySparkException):
        normalize_ledger(_ledger(spark, [("O", "U", text, None)]), strict=True).collect()


def test_strict_accepts_missing_values(spark):
    out = normalize_ledger(_ledger(spark, [("O", "U", None, ""), ("P", "U", "", None)]), strict=True)
    assert [r.amount for r in out.collect()] == [None, None]


def test_ids_keep_their_text(spark):
    out = normalize_ledger(_ledger(spark, [("007", " u1 ", "1", None), ("", "", "1", None)]))
    rows = out.collect()
    assert (rows[0].order_id, rows[0].user_id) == ("007", " u1 ")
    assert (rows[1].order_id, rows[1].user_id) == (None, None)


@pytest.mark.parametrize(
    "text, epoch",
    [
        ("2023-07-01T10:00:00", 1688223600),  # 15:00 UTC all year, no daylight saving
        ("2023-12-31T22:00:00", 1704078000),  # 2024-01-01 03:00 UTC
        ("2023-07-01 10:00:00", None),
        ("2023-02-30T10:00:00", None),
        ("junk", None),
    ],
)
def test_settlement_times(spark, text, epoch):
    out = normalize_settlements(_settlements(spark, [("S", "O", "1", "0", text)]))
    assert out.select(F.unix_seconds("timestamp_utc")).first()[0] == epoch


@pytest.mark.parametrize(
    "text, epoch",
    [
        ("2023-01-01T10:00:00Z", 1672567200),
        ("2023-01-01T10:00:00+00:00", 1672567200),
        ("2023-01-01T12:00:00+02:00", 1672567200),
        ("2023-01-01 10:00:00", None),
        ("not a time", None),
    ],
)
def test_order_times(spark, text, epoch):
    out = normalize_ledger(_ledger(spark, [("O", "U", "1", text)]))
    assert out.select(F.unix_seconds("timestamp_utc")).first()[0] == epoch


def test_times_do_not_depend_on_session_zone(spark):
    raw = _settlements(spark, [("S", "O", "1", "0", "2023-07-01T10:00:00")])
    ledger = _ledger(spark, [("O", "U", "1", "2023-07-01T10:00:00Z")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for zone in ["UTC", "Asia/Tokyo", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            s = normalize_settlements(raw).select(F.unix_seconds("timestamp_utc")).first()[0]
            o = normalize_ledger(ledger).select(F.unix_seconds("timestamp_utc")).first()[0]
            seen.add((s, o))
        assert seen == {(1688223600, 1688205600)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_error_labels(spark):
    raw = _ledger(
        spark,
        [("A", "U", "abc", "junk"), ("B", "U", "1", "junk"), ("C", "U", "", None), ("D", "U", "1",
         "2023-01-01T10:00:00Z")],
    )
    got = {r.order_id: r.error for r in ledger_errors(raw).collect()}
    assert got == {"A": "bad_amount,bad_timestamp", "B": "bad_timestamp", "C": None, "D": None}
    sraw = _settlements(spark, [("S", "O", "x", "y", "2023-01-01 10:00:00")])
    assert settlement_errors(sraw).first().error == "bad_settled_amount,bad_fee,bad_timestamp"
