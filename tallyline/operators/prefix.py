"""Running totals over a global sort order, computed without gathering any group in one task.

A running sum over ``Window.partitionBy(key).orderBy(...)`` puts every row of one key in one
task. Here the rows are range-partitioned on the whole sort order instead, so a key that holds a
third of all rows is spread over many partitions, and the sum is taken in two passes: totals per
partition (one small row each), then a window over every partition, plus its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import use_checkpoint_dir


def running_totals(
    df: DataFrame, order: list[Column], values: list[str], position: str = "pos"
) -> DataFrame:
    """``df`` with inclusive running sums ``cum_<v>`` of ``values`` and a 1-based ``position``.

    Both follow the global order ``order``, which should end in a tie-breaker so that the range
    partitioner can split runs of equal keys. The sorted rows are checkpointed into the cluster's
    checkpoint folder, so both passes, and any task rerun after a lost executor, see the same
    partitions in the same order.
    """
    use_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    tagged = ranged.withColumn("__pid", F.spark_partition_id())
    # One row per partition: the offsets are bounded by the partition count, not by the data.
    totals = tagged.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(v).alias(v) for v in values]
    )
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("__off_n"),
        *[
            F.coalesce(F.sum(v).over(before), F.lit(0)).cast("long").alias(f"__off_{v}")
            for v in values
        ],
    )
    # Each window is one range partition, so its size does not depend on how often a key repeats.
    within = Window.partitionBy("__pid").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tagged.join(F.broadcast(offsets), "__pid").select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__off_{v}") + F.sum(v).over(so_far)).alias(f"cum_{v}") for v in values],
        (F.col("__off_n") + F.row_number().over(within)).alias(position),
    )
