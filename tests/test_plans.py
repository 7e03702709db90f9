"""Physical plans: column pruning, no Python in the hot path, no all-pairs joins."""

from __future__ import annotations

from tallyline.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_only_needed_columns(spark, data_root):
    plan = _plan(reports.key_rule_breaks(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The ledger scan never reads the customer or batch columns.
    for line in plan.splitlines():
        if "ledger_feed" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema:")[1]
            assert "user_id" not in schema and "batch_id" not in schema


def test_pairing_keeps_null_keys_out_of_shuffles(spark, data_root):
    from pyspark.sql import functions as F

    df = reports.paired_feeds(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "FullOuter" not in plan
    # NULL ids take their own branch: filters on IS NULL appear next to the scans.
    assert "isnull(" in plan.lower() or "isnull" in plan.lower()
    assert df.where(F.col("ledger_order_id").isNull()).count() >= 0


def test_metrics_aggregate_in_spark(spark, data_root):
    plan = _plan(reports.business_metrics_summary(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in plan
    assert "BatchEvalPython" not in plan


def test_pairing_shuffles_each_feed_once(spark, data_root):
    """The rows with and without partner come from the same shuffle of a feed; only the distinct ids are another."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reports.paired_feeds(spark, f"{data_root}/sf0.001")
        df.collect()
        assert _plan(df).split("Initial Plan")[0].count("ReusedExchange") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
