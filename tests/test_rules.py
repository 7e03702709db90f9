"""Both break rules on small hand-made feeds, including every NULL and repeat case."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tallyline.operators import rules
from tallyline.operators.pairing import merged_pairs, pair_feeds

D = Decimal

LEDGER = T.StructType(
    [T.StructField("order_id", T.StringType()), T.StructField("amount", T.DecimalType(10, 2))]
)
SETTLEMENTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("settled_amount", T.DecimalType(10, 2)),
        T.StructField("fee", T.DecimalType(10, 2)),
    ]
)

MG, MI, AM = "Missing in Gateway", "Missing in Internal", "Amount Mismatch"

# (case, ledger rows, settlement rows, key-rule labels, amount-rule labels)
CASES = [
    ("match", [("A", D("10.00"))], [("A", D("10.00"))], [], []),
    ("cent short", [("B", D("10.00"))], [("B", D("9.99"))], [AM], [AM]),
    ("overpaid", [("C", D("10.00"))], [("C", D("12.00"))], [AM], [AM]),
    ("unsettled", [("D", D("10.00"))], [], [MG], [MG]),
    ("orphan", [], [("E", D("10.00"))], [MI], [MI]),
    ("blank settlement key", [("F", D("11.00"))], [(None, D("11.00"))], [MG, MI], [MG, MI]),
    ("null ledger key", [(None, D("12.00"))], [], [MI], [MG]),
    ("null ledger amount", [("G", None)], [("G", D("10.00"))], [], [MI]),
    ("null settled amount", [("H", D("10.00"))], [("H", None)], [], [MG]),
    ("both amounts null", [("I", None)], [("I", None)], [], [MI]),
    ("unsettled null amount", [("J", None)], [], [MG], [MI]),
    ("paid twice", [("K", D("10.00"))], [("K", D("10.00")), ("K", D("10.00"))], [], []),
    ("split payment", [("L", D("100.00"))], [("L", D("60.00")), ("L", D("40.00"))], [AM, AM],
     [AM, AM]),
    ("id collision", [("M", D("1.00")), ("M", D("2.00"))], [("M", D("1.00")), ("M", D("2.00"))],
     [AM, AM], [AM, AM]),
    ("key case differs", [("N", D("10.00"))], [("n", D("10.00"))], [MG, MI], [MG, MI]),
]


def _frames(spark, ledger_rows, settlement_rows):
    ledger = spark.createDataFrame(ledger_rows, LEDGER)
    settlements = spark.createDataFrame(
        [(k, a, D("0.20")) for k, a in settlement_rows], SETTLEMENTS
    )
    return ledger, settlements


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_each_case_alone(spark, case):
    _, ledger_rows, settlement_rows, key_want, amount_want = case
    ledger, settlements = _frames(spark, ledger_rows, settlement_rows)
    pairs = pair_feeds(ledger, settlements)
    key = rules.key_rule_breaks(pairs, as_of="2026-12-01 00:00:00")
    amount = rules.amount_rule_breaks(merged_pairs(pairs))
    assert Counter(r.discrepancy_reason for r in key.collect()) == Counter(key_want)
    assert Counter(r.discrepancy_reason for r in amount.collect()) == Counter(amount_want)


def test_all_cases_loaded_together(spark):
    ledger_rows = [r for c in CASES for r in c[1]]
    settlement_rows = [r for c in CASES for r in c[2]]
    ledger, settlements = _frames(spark, ledger_rows, settlement_rows)
    pairs = pair_feeds(ledger, settlements)
    key = rules.key_rule_breaks(pairs).collect()
    amount = rules.amount_rule_breaks(merged_pairs(pairs)).collect()
    # The NULL ledger key (12.00) and the blank settlement key (11.00) never pair with each other.
    assert len(key) == sum(len(c[3]) for c in CASES)
    assert len(amount) == sum(len(c[4]) for c in CASES)


def test_gold_row_layout(spark):
    ledger, settlements = _frames(
        spark, [("O2", D("200.00")), ("O3", D("300.00"))], [("O2", D("199.99")), ("O4", D("400.00"))]
    )
    rows = rules.key_rule_breaks(pair_feeds(ledger, settlements), as_of="2026-12-01 00:00:00")
    assert rows.columns == [
        "order_id", "internal_amount", "gateway_amount", "gateway_fee", "discrepancy_reason",
        "reconciled_at",
    ]
    got = {(r.order_id, r.internal_amount, r.gateway_amount, r.discrepancy_reason)
           for r in rows.collect()}
    assert got == {
        ("O2", D("200.00"), D("199.99"), AM),
        ("O3", D("300.00"), None, MG),
        ("O4", None, D("400.00"), MI),
    }
    assert {str(r.reconciled_at) for r in rows.collect()} == {"2026-12-01 00:00:00"}


def test_fee_is_never_compared(spark):
    ledger = spark.createDataFrame([("O1", D("100.00"))], LEDGER)
    settlements = spark.createDataFrame([("O1", D("100.00"), D("2.00"))], SETTLEMENTS)
    assert rules.key_rule_breaks(pair_feeds(ledger, settlements)).count() == 0


def test_reference_amount_rule_case_on_doubles(spark):
    ledger = spark.createDataFrame([("O1", 100.0), ("O2", 200.0)], "order_id string, amount double")
    settlements = spark.createDataFrame(
        [("O1", 100.0), ("O2", 199.0)], "order_id string, settled_amount double"
    )
    breaks = rules.amount_rule_breaks(merged_pairs(pair_feeds(ledger, settlements))).collect()
    assert [r.order_id for r in breaks] == ["O2"]


def test_labels_on_unfiltered_rows_use_other(spark):
    ledger, settlements = _frames(spark, [("A", D("1.00"))], [("A", D("1.00"))])
    status = rules.match_status(pair_feeds(ledger, settlements)).collect()
    assert [r.status for r in status] == ["Other Discrepancy"]


def test_pairing_ignores_partitioning(spark):
    ledger_rows = [r for c in CASES for r in c[1]]
    settlement_rows = [r for c in CASES for r in c[2]]
    ledger, settlements = _frames(spark, ledger_rows, settlement_rows)
    one = rules.key_rule_breaks(pair_feeds(ledger, settlements), as_of="2026-12-01 00:00:00")
    many = rules.key_rule_breaks(
        pair_feeds(ledger.repartition(7), settlements.repartition(5)), as_of="2026-12-01 00:00:00"
    )
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
