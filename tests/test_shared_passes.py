"""Jobs whose outputs need the same pairing or deduplication do that step once."""

from __future__ import annotations

import glob
import tempfile

from tallyline.operators import causes
from tallyline.plans import controls, pipeline
from tallyline.schemas import RAW_LEDGER, RAW_SETTLEMENT

LEDGER = [("A", "U", "10.00", "2026-11-01T10:00:00Z", 1), ("B", "U", "5.00", "2026-11-01T10:00:00Z", 1), ("C", "U", None, "2026-11-01T10:00:00Z", 1)]
PAID = [("S1", "A", "9.00", "0.20", "2026-11-01T06:00:00", "gw", 1), ("S3", "C", "1.00", "0.02", "2026-11-01T06:00:00", "gw", 1)]


def _counted(monkeypatch) -> list:
    """Each pairing of two feeds by the daily jobs adds an entry."""
    calls, pair = [], pipeline.pair_feeds
    monkeypatch.setattr(pipeline, "pair_feeds", lambda *feeds: calls.append(1) or pair(*feeds))
    return calls


def test_the_daily_job_pairs_once_and_compresses_bronze(spark, monkeypatch):
    calls, layout = _counted(monkeypatch), pipeline.Layout(tempfile.mkdtemp(prefix="daily-"))
    feeds = spark.createDataFrame(LEDGER, RAW_LEDGER), spark.createDataFrame(PAID, RAW_SETTLEMENT)
    gold = pipeline.run_nightly(spark, *feeds, layout, "2026-11-05")
    assert {r.order_id for r in gold.collect()} == {"A", "B"}
    # the snapshot's rule also keeps a pair without an amount
    assert {r.order_id for r in pipeline.read_snapshot(spark, layout).collect()} == {"A", "B", "C"}
    assert len(calls) == 1
    parts = glob.glob(f"{layout.bronze_ledger}/part-*")
    assert parts and all(x.endswith(".gz") for x in parts)


def test_sent_files_are_paired_once(spark, monkeypatch):
    calls, base = _counted(monkeypatch), tempfile.mkdtemp(prefix="sent-")
    for rows, schema, name in ((LEDGER, RAW_LEDGER, "ledger"), (PAID, RAW_SETTLEMENT, "paid")):
        columns = (pipeline.SENT_LEDGER if name == "ledger" else pipeline.SENT_SETTLEMENT).names
        pipeline.write_feed_csv(spark.createDataFrame(rows, schema).select(columns), f"{base}/{name}/day.csv", compression="gzip")
    gold = pipeline.reconcile_files(spark, f"{base}/ledger", f"{base}/paid", pipeline.Layout(f"{base}/out"), "2026-11-05", "paired_once_breaks")
    assert {(r.order_id, r.ledger_file, r.settlement_file) for r in gold.collect()} == {("A", "day.csv", "day.csv"), ("B", "day.csv", None)}
    assert len(calls) == 1


def test_causes_read_feeds_without_repeats_from_storage(spark, monkeypatch):
    root, seen, find = tempfile.mkdtemp(prefix="feeds-"), [], causes.break_causes
    spark.createDataFrame(LEDGER * 2, RAW_LEDGER).write.parquet(f"{root}/ledger_feed.parquet")
    spark.createDataFrame(PAID * 2, RAW_SETTLEMENT).write.parquet(f"{root}/settlement_feed.parquet")
    monkeypatch.setattr(causes, "break_causes", lambda *a: seen.extend(a[:2]) or find(*a))
    got = controls.break_causes(spark, root, "2026-12-05")
    assert sorted((r.order_id, r.cause) for r in got.collect()) == [("A", "Wrong Amount"), ("B", "Unexplained")]
    assert len(seen) == 2 and not any("Aggregate" in x._jdf.queryExecution().executedPlan().toString() for x in seen)
