"""A reproducible shuffle of all rows into shards.

A Feistel network permutes the global row numbers. Its domain is a power of four that may be larger
than the table; a number that lands beyond the last row is permuted again until it does not (cycle
walking). Shard and slot follow from the permuted number alone, so the place of any row can be
computed without moving the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.stored import stored
from tallyline.llm.texts import mixed

ROUNDS = 4


def permuted(rows: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where each of the rows 0..total-1 goes in the shuffle with this seed."""
    half = max(1, -(-max(total - 1, 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    half = np.uint64(half)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64))
    out = rows.astype(np.uint64)
    away = np.arange(len(out))
    while len(away):
        left, right = out[away] >> half, out[away] & low
        for key in keys:
            left, right = right, left ^ (mixed(right ^ key) & low)
        out[away] = (left << half) | right
        away = away[out[away] >= total]
    return out.astype(np.int64)


def shard_rows(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all documents into ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law ("rows"), shard, slot
    (0 and up without gaps in each shard) and grown_shard (null: this law moves rows when shards are
    added). Row numbers follow doc_id, then size and checksum, so the same rows and seed give
    the same places in any order of input; equal rows swap places without effect. A null text has size 16
    and checksum 0; null ids come first. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    rows = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    order = ["doc_id", "size", "text_crc32"]
    # monotonically_increasing_id counts within each sorted part; the parts are written before it is used
    numbered = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "numbered-rows",
    ).withColumn("part", F.shiftright("place", 33))
    before, offsets = 0, []
    for part, n in sorted(map(tuple, numbered.groupBy("part").count().collect())):
        offsets.append((part, before))
        before += n
    total = before
    # one row for each partition, whatever the size of the table
    starts = spark.createDataFrame(offsets, "part long, before long")
    ranked = numbered.join(F.broadcast(starts), "part").withColumn(
        "row", F.col("before") + F.col("place").bitwiseAND(2**33 - 1)
    )

    @F.pandas_udf("long")
    def moved(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(permuted(batch.to_numpy(), total, seed))

    return ranked.withColumn("to", moved("row")).select(
        *order,
        F.lit("rows").alias("law"),
        (F.col("to") % shards).cast("int").alias("shard"),
        F.expr(f"to div {int(shards)}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
