"""Global running totals: positions and sums follow the sort order across partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.operators.prefix import running_totals


def test_running_totals_with_a_hot_key(spark):
    # Key 0 holds most rows, so it must be spread over several range partitions.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id") % 10).alias("k"),
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.lit(1)).alias("step"),
    ).repartition(6)
    # Small input: keep adaptive execution from merging the range partitions into one.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = running_totals(df, [F.col("k"), F.col("id")], ["step"])
        assert out.select(F.spark_partition_id()).distinct().count() > 1
        rows = out.orderBy("pos").collect()
    finally:
        spark.conf.set(key, before)
    expected = sorted(((r.k, r.id, r.step) for r in df.collect()))
    total = 0
    for i, (row, (k, id_, step)) in enumerate(zip(rows, expected)):
        total += step
        assert (row.pos, row.k, row.id, row.cum_step) == (i + 1, k, id_, total)
    assert len(rows) == len(expected)
