"""Breaks published soon from streamed feeds, and withdrawn when the missing partner lands after all.

A row without partner is published as a break once it has waited for a while. If the partner lands later, the break
stays in the table with the time at which it was withdrawn. What is published depends on when files landed, never on
the order in which they are read.

The store is one folder. Each micro-batch adds its rows and, for every order id in them, all breaks of that id so far;
the latest micro-batch that knows an id speaks for it. All parts lie in a folder of the batch's number, so a batch that
is replayed puts the same files in the same place. Most orders are paid in time with the right amount. A summary of each
id tells them apart, so that only the rows of the others are paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.normalize import normalize_ledger, normalize_settlements
from tallyline.schemas import AMOUNT_MISMATCH, MISSING_IN_GATEWAY, MISSING_IN_INTERNAL

DEFAULT_WAIT = "3 days"

_ROWS = "is_order boolean, order_id string, amount decimal(10,2), fee decimal(10,2), landed_at timestamp"
_BREAKS = (
    "order_id string, internal_amount decimal(10,2), gateway_amount decimal(10,2), gateway_fee decimal(10,2), "
    "discrepancy_reason string, published_at timestamp, withdrawn_at timestamp"
)
COLUMNS = [c.split()[0] for c in _BREAKS.split(", ")]


def landed_rows(ledger_raw: DataFrame, settlements_raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Both raw feeds in one table or stream, each row with the landing time of its file.

    ``manifest`` must list a file before its rows are read; rows of files that it does not list are left out.
    """
    files = manifest.select("batch_id", "landed_at")
    orders = normalize_ledger(ledger_raw).select(
        F.lit(True).alias("is_order"), "order_id", "amount", F.lit(None).cast("decimal(10,2)").alias("fee"), "batch_id"
    )
    paid = normalize_settlements(settlements_raw).select(
        F.lit(False).alias("is_order"), "order_id", F.col("settled_amount").alias("amount"), "fee", "batch_id"
    )
    return orders.unionByName(paid).join(files, "batch_id").drop("batch_id")


def dated_breaks(rows: DataFrame, wait: str = DEFAULT_WAIT) -> DataFrame:
    """The breaks of landed rows, with when each is published and withdrawn.

    A row waits for its first partner. Each pair whose amounts differ is a break from the later landing on.
    """
    keyed = rows.where("order_id is not null")
    firsts = keyed.groupBy("order_id").agg(
        F.min(F.when(F.col("is_order"), F.col("landed_at"))).alias("first_order"),
        F.min(F.when(~F.col("is_order"), F.col("landed_at"))).alias("first_payment"),
    )
    partner = F.when(F.col("is_order"), F.col("first_payment")).otherwise(F.col("first_order"))
    published = F.col("landed_at") + F.expr(f"INTERVAL {wait}")
    waiting = keyed.join(firsts, "order_id").withColumn("withdrawn_at", partner)
    nameless = rows.where("order_id is null").withColumn("withdrawn_at", F.lit(None).cast("timestamp"))
    alone = waiting.select(*nameless.columns).unionByName(nameless).withColumn("published_at", published)
    unpaid = F.col("is_order") & F.col("order_id").isNotNull()
    alone = alone.where("withdrawn_at is null or withdrawn_at > published_at").select(
        "order_id",
        F.when(F.col("is_order"), F.col("amount")).alias("internal_amount"),
        F.when(~F.col("is_order"), F.col("amount")).alias("gateway_amount"),
        F.col("fee").alias("gateway_fee"),
        F.when(unpaid, MISSING_IN_GATEWAY).otherwise(MISSING_IN_INTERNAL).alias("discrepancy_reason"),
        "published_at",
        "withdrawn_at",
    )
    orders = keyed.where("is_order").select("order_id", F.col("amount").alias("internal_amount"), F.col("landed_at").alias("at"))
    paid = keyed.where("not is_order").select("order_id", F.col("amount").alias("gateway_amount"), F.col("fee").alias("gateway_fee"), "landed_at")
    differ = orders.join(paid, "order_id").where("internal_amount <> gateway_amount")
    return alone.unionByName(
        differ.select(
            *COLUMNS[:4],
            F.lit(AMOUNT_MISMATCH).alias("discrepancy_reason"),
            F.greatest("at", "landed_at").alias("published_at"),
            F.lit(None).cast("timestamp").alias("withdrawn_at"),
        )
    )


def _may_break(wait: str) -> Column:
    """Whether the rows of an order id can have any break: a side is missing or late, or not all amounts are equal."""
    order, payment = (F.min(F.when(side, F.col("landed_at"))) for side in (F.col("is_order"), ~F.col("is_order")))
    late = F.greatest(order, payment) > F.least(order, payment) + F.expr(f"INTERVAL {wait}")
    differ = F.min("amount") < F.max("amount")
    return order.isNull() | payment.isNull() | late | F.coalesce(differ, F.lit(False))


def correct_breaks(rows: DataFrame, batch: int, store: str, wait: str = DEFAULT_WAIT) -> None:
    """Take in one micro-batch of landed rows, and renew the breaks of the order ids in it."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{store}/rows/batch={batch}")
    known = spark.read.schema(f"{_ROWS}, batch long").parquet(f"{store}/rows").where(F.col("batch") <= batch)
    new = F.col("batch") == batch
    named = known.where("order_id is not null")
    # ids of this micro-batch that may have breaks, or may have had some that are gone
    ids = named.groupBy("order_id").agg(
        F.bool_or(new).alias("now"), F.bool_or(~new).alias("before"), _may_break(wait).alias("may_break")
    )
    ids = ids.where("now and (before or may_break)").select("order_id", "before")
    named.join(ids, "order_id").drop("batch").write.mode("overwrite").parquet(f"{store}/concerned/batch={batch}")
    concerned = spark.read.schema(f"{_ROWS}, before boolean").parquet(f"{store}/concerned/batch={batch}")
    nameless = known.where(new & F.col("order_id").isNull()).drop("batch")
    # an id whose breaks are all gone needs a row to say so
    touched = concerned.where("before").select("order_id").distinct()
    settled = touched.select("order_id", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in _BREAKS.split(", ")[1:]))
    breaks = dated_breaks(concerned.drop("before").unionByName(nameless), wait).unionByName(settled)
    breaks.write.mode("overwrite").parquet(f"{store}/breaks/batch={batch}")


def publish_breaks(
    rows: DataFrame, store: str, checkpoint: str, wait: str = DEFAULT_WAIT, available_now: bool = True
) -> StreamingQuery:
    """Keep the store up to date with a stream of :func:`landed_rows`."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda part, batch: correct_breaks(part, batch, store, wait)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def published_breaks(spark: SparkSession, store: str, at=None) -> DataFrame:
    """All published breaks, withdrawn ones included, or what was known of them at the time ``at``."""
    stored = spark.read.schema(f"{_BREAKS}, batch long").parquet(f"{store}/breaks")
    latest = stored.where("order_id is not null").groupBy("order_id").agg(F.max("batch").alias("batch"))
    current = stored.join(latest, ["order_id", "batch"], "left_semi").unionByName(stored.where("order_id is null"))
    current = current.where("discrepancy_reason is not null").select(*COLUMNS)
    if at is None:
        return current
    seen = F.when(F.col("withdrawn_at") <= F.lit(at), F.col("withdrawn_at"))
    return current.where(F.col("published_at") <= F.lit(at)).withColumn("withdrawn_at", seen)
