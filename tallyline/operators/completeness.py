"""Landed files against what their senders declared, as a gate before the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import sum_money

COMPLETE = "complete"


def file_completeness(
    ledger: DataFrame, settlements: DataFrame, batches: DataFrame, trailers: DataFrame
) -> DataFrame:
    """One row per landed file: declared and landed rows and totals, and a status.

    ``trailers`` has batch_id, declared_rows and declared_total (text) for each section of a file; sections add up, and a
    file with an undeclared section is undeclared as a whole. Landed rows count repeats; amounts that can't be
    read are no part of a total. The first status that holds is taken: undeclared, rows_missing,
    rows_surplus, total_differs, complete.
    """
    per_file = lambda rows, amount: rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), sum_money(amount).alias("landed_total")
    )
    is_ledger = F.col("feed") == "orders"
    files = batches.select("batch_id", "file_name", is_ledger.alias("of_ledger"))
    landed = (
        per_file(ledger, "amount").withColumn("of_ledger", F.lit(True))
        .unionByName(per_file(settlements, "settled_amount").withColumn("of_ledger", F.lit(False)))
    )
    total = F.btrim("declared_total").try_cast("decimal(38,2)")
    all_known = lambda c: F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
    declared = trailers.select("batch_id", "declared_rows", total.alias("declared_total")).groupBy("batch_id").agg(
        all_known("declared_rows").alias("declared_rows"),
        all_known("declared_total").try_cast("decimal(20,2)").alias("declared_total"),
    )
    rows = files.join(landed, ["batch_id", "of_ledger"], "left").join(declared, "batch_id", "left")
    rows = rows.withColumns(
        {
            "landed_rows": F.coalesce("landed_rows", F.lit(0)).cast("long"),
            "landed_total": F.coalesce("landed_total", F.lit(0)).cast("decimal(20,2)"),
        }
    )
    status = (
        F.when(F.col("declared_rows").isNull() | F.col("declared_total").isNull(), "undeclared")
        .when(F.col("landed_rows") < F.col("declared_rows"), "rows_missing")
        .when(F.col("landed_rows") > F.col("declared_rows"), "rows_surplus")
        .when(F.col("landed_total") != F.col("declared_total"), "total_differs")
        .otherwise(COMPLETE)
    )
    return rows.select(
        "batch_id", "file_name", "declared_rows", "landed_rows", "declared_total", "landed_total", status.alias("status")
    )


def split_by_completeness(rows: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of complete files, and all others with their file's status; unlisted files count as ``unlisted``."""
    known = rows.join(files.select("batch_id", "status"), "batch_id", "left").select(*rows.columns, "status")
    whole = F.col("status") == COMPLETE
    held = known.where(~F.coalesce(whole, F.lit(False))).withColumn("status", F.coalesce("status", F.lit("unlisted")))
    return known.where(whole).drop("status"), held
