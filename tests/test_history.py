"""Break history: reruns of all dates and of one, over a few hand-made breaks."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from tallyline.plans import history

DAYS = [dt.date(2026, 11, d) for d in (1, 2, 3)]
FILES = "batch_id long, feed string, gateway string, business_date date"
LEDGER = "order_id string, user_id string, amount decimal(10,2), timestamp_utc timestamp, batch_id long"
SETTLEMENTS = (
    "settlement_id string, order_id string, settled_amount decimal(10,2), fee decimal(10,2), "
    "timestamp_utc timestamp, gateway string, batch_id long"
)


def _tables(spark, paid_on: int | None):
    """One order of the first day, paid by the file of day ``paid_on``."""
    manifest = spark.createDataFrame(
        [(i, "orders", None, d) for i, d in enumerate(DAYS)] + [(i + 10, "settlements", "g", d) for i, d in enumerate(DAYS)],
        FILES,
    )
    at = dt.datetime(2026, 11, 1, 12)
    ledger = spark.createDataFrame([("O1", "U1", Decimal("5.00"), at, 0)], LEDGER)
    paid = [] if paid_on is None else [("S1", "O1", Decimal("5.00"), Decimal("0.10"), at, "g", 10 + paid_on)]
    return ledger, spark.createDataFrame(paid, SETTLEMENTS), manifest


def _dates(spark, path: str) -> list[dt.date]:
    return sorted(r.run_date for r in history.read_break_history(spark, path).collect())


def test_full_rerun_clears_dates_without_breaks(spark):
    path = tempfile.mkdtemp(prefix="tallyline-history-")
    history.write_break_history(history.break_history(*_tables(spark, None)), path)
    assert _dates(spark, path) == DAYS
    history.write_break_history(history.break_history(*_tables(spark, 1)), path)
    assert _dates(spark, path) == DAYS[:1]


def test_one_date_is_rebuilt_alone(spark):
    path = tempfile.mkdtemp(prefix="tallyline-history-")
    history.write_break_history(history.break_history(*_tables(spark, None)), path)
    day = str(DAYS[1])
    history.rebuild_history_date(history.break_history(*_tables(spark, 1), day), path, day)
    assert _dates(spark, path) == [DAYS[0], DAYS[2]]


def test_history_has_no_nested_loop_join(spark):
    plan = history.break_history(*_tables(spark, 1))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
