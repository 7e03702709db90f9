"""Repeated rows: finding them, collapsing them, and merging files by key.

Every operator here is a grouping with partial (map-side) aggregation, so a repeated record or a
hot id contributes one partial row per map task to the shuffle, not one row per copy. None of
them ranks rows with a window, which would put every row of a hot key into one sorted task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_RECORD = ["order_id", "user_id", "amount", "timestamp_utc"]
SETTLEMENT_VALUES = ["order_id", "settled_amount", "fee", "timestamp_est", "gateway"]


def ledger_repeated_rows(raw: DataFrame) -> DataFrame:
    """Raw ledger records sent more than once, with copy and file counts.

    Records are equal when the four text values are equal, NULL equal to NULL, which is how
    ``groupBy`` compares keys.
    """
    return (
        raw.groupBy(*LEDGER_RECORD)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("batch_id").alias("file_count"),
            F.min("batch_id").alias("first_batch_id"),
        )
        .filter(F.col("copies") >= 2)
    )


def _all_equal(name: str) -> Column:
    """Within a group: the column is NULL on every row, or the same non-NULL text on every row."""
    c = F.col(name)
    return ((F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))))


def repeated_settlement_rows(raw: DataFrame) -> DataFrame:
    """Settlement ids on two or more raw rows, and whether all their copies agree.

    ``identical`` compares every column but ``batch_id``; it is decided from per-column counts,
    minima and maxima, which aggregate map-side instead of collecting the copies.
    """
    identical = _all_equal(SETTLEMENT_VALUES[0])
    for name in SETTLEMENT_VALUES[1:]:
        identical = identical & _all_equal(name)
    return (
        raw.groupBy("settlement_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("batch_id").alias("file_count"),
            F.min("batch_id").alias("first_batch_id"),
            identical.alias("identical"),
        )
        .filter(F.col("row_count") >= 2)
    )


def deduplicated_ledger(silver: DataFrame) -> DataFrame:
    """One row per distinct normalized ledger record, with its first file and copy count.

    Id collisions (different records under one order id) stay as separate rows.
    """
    return silver.groupBy(*LEDGER_RECORD).agg(
        F.min("batch_id").alias("first_batch_id"),
        F.count(F.lit(1)).alias("copies"),
    )


def deduplicated_settlements(silver: DataFrame) -> DataFrame:
    """One row per settlement id: the copy from the smallest batch_id, and the copy count.

    Rows with one id in one file are identical, so the row is the minimum of a struct led by
    ``batch_id`` (then ``settled_amount``), a partial aggregate rather than a ranking window.
    """
    rest = [c for c in silver.columns if c not in ("settlement_id", "batch_id", "settled_amount")]
    best = F.min(F.struct("batch_id", "settled_amount", *rest)).alias("__best")
    out = silver.groupBy("settlement_id").agg(best, F.count(F.lit(1)).alias("copies"))
    cols = [c for c in silver.columns if c != "settlement_id"]
    return out.select("settlement_id", *[F.col(f"__best.{c}").alias(c) for c in cols], "copies")


def one_row_per_settlement(silver: DataFrame) -> DataFrame:
    """The normalized settlement rows with one row per settlement id (smallest batch, amount)."""
    return deduplicated_settlements(silver).drop("copies")


# ---- merging landed files by key ---------------------------------------------------------

# Files are merged in this order. The latest one that holds a key speaks for it, so the order in which files are loaded,
# and loading one again, change nothing.
MERGE_ORDER = ["landed_at", "batch_id"]


def latest_settlements(rows: DataFrame) -> DataFrame:
    """One row per settlement id, from the latest file that holds it; ``rows`` have the landed_at of their file."""
    cols = [c for c in rows.columns if c not in ("settlement_id", *MERGE_ORDER)]
    best = F.max(F.struct(*MERGE_ORDER, *cols)).alias("__best")
    return rows.groupBy("settlement_id").agg(best).select("settlement_id", "__best.*")


def latest_order_rows(rows: DataFrame) -> DataFrame:
    """For each order id all rows of the latest file that holds it; ``rows`` have the landed_at of their file.

    Rows with a NULL order id are all kept. The latest file per id is a partial aggregate joined back to the rows, so a hot
    id is split by adaptive skew handling rather than ranked inside one task.
    """
    keyed = rows.where("order_id is not null")
    latest = keyed.groupBy("order_id").agg(F.max(F.struct(*MERGE_ORDER)).alias("__latest")).select("order_id", "__latest.*")
    return keyed.join(latest, ["order_id", *MERGE_ORDER], "left_semi").unionByName(rows.where("order_id is null"))
