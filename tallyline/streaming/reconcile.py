"""Structured Streaming versions of ingest, reconciliation and the live views.

Feeds arrive as Parquet files in landing folders. Each query keeps its progress in a checkpoint
folder, so a stopped query restarts where it left off: file sources remember which files they
have read, and the Parquet sink commits each micro-batch once, so nothing is lost or doubled.

Event time bounds all state. A ledger row and a settlement row pair only when their times are
within ``bound`` of each other, so once the watermark is past a row's time plus the bound, no
partner can still arrive: the row is emitted as a break (if unpaired) and no longer read.

Reconciliation keeps its state as Parquet files beside the checkpoint and pairs each micro-batch with batch joins. Rows
that wait for a partner so take disk, not executor memory, and a hot order id can be split over tasks. A row is paired
once, when it arrives; after that only the few rows still without partner are carried on. Each micro-batch
has folders of its own number and counts from the moment its row is logged, so one that is replayed changes nothing.

Control rows: a heartbeat is a row with ``batch_id`` = ``HEARTBEAT_BATCH`` that tells a quiet feed what
time it is. It moves the watermark as any row of that time would, so open rows are decided once they
are older than bound and lateness, and rows that land afterwards still count. It is filtered out right
after the watermark is taken, so it never reaches state or output.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tallyline.operators.normalize import normalize_ledger, normalize_settlements
from tallyline.schemas import (
    AMOUNT_MISMATCH,
    MISSING_IN_GATEWAY,
    MISSING_IN_INTERNAL,
    RAW_LEDGER,
    RAW_SETTLEMENT,
)

HEARTBEAT_BATCH = -1
DEFAULT_BOUND = "8 days"
DEFAULT_LATENESS = "5 days"


def read_ledger_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw ledger rows from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(RAW_LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def read_settlement_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw settlement rows from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(RAW_SETTLEMENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def all_decided_at(manifest: DataFrame, bound: str = DEFAULT_BOUND, lateness: str = DEFAULT_LATENESS) -> dt.datetime:
    """The time from which all rows of the landed files are decided: bound and lateness after the last landing."""
    at = F.max("landed_at") + F.expr(f"INTERVAL {bound}") + F.expr(f"INTERVAL {lateness}")
    return dt.datetime.fromtimestamp(manifest.agg(F.unix_seconds(at)).first()[0] + 1, dt.UTC)


def heartbeat_ledger_row(spark: SparkSession, at: dt.datetime) -> DataFrame:
    """One ledger control row that only says that it is ``at`` (a time with zone)."""
    text = at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return spark.createDataFrame([(None, None, None, text, HEARTBEAT_BATCH)], RAW_LEDGER)


def heartbeat_settlement_row(spark: SparkSession, at: dt.datetime) -> DataFrame:
    """One settlement control row that only says that it is ``at`` (a time with zone)."""
    text = at.astimezone(dt.timezone(dt.timedelta(hours=-5))).strftime("%Y-%m-%dT%H:%M:%S")
    return spark.createDataFrame([("heartbeat", None, None, None, text, "heartbeat", HEARTBEAT_BATCH)], RAW_SETTLEMENT)


def _data_rows(df: DataFrame, time_col: str = "timestamp_utc") -> DataFrame:
    """Drop heartbeat rows.

    The test also names the event-time column: the optimizer moves filters that do not use it
    below the watermark, where the heartbeat would be dropped before it could move event time.
    """
    return df.filter((F.col("batch_id") != F.lit(HEARTBEAT_BATCH)) | F.col(time_col).isNull())


def ingest_settlements(
    raw_stream: DataFrame, silver_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Normalize the settlement stream and append it to silver Parquet, exactly once."""
    rows = _data_rows(normalize_settlements(raw_stream))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


_ROWS = "is_order boolean, order_id string, amount decimal(10,2), fee decimal(10,2), at timestamp, beat boolean, in_time boolean"
_BREAKS = (
    "order_id string, internal_amount decimal(10,2), gateway_amount decimal(10,2), gateway_fee decimal(10,2), "
    "discrepancy_reason string"
)
# Breaks beside the time of the row that has no partner so far; differing amounts and rows without id are final, and have none.
_FOUND = f"{_BREAKS}, open_at timestamp"
_DECIDED = "batch long, ledger_until timestamp, settlements_until timestamp, decided timestamp"


@dataclass(frozen=True)
class BreakStream:
    """Both feeds as one stream of timed rows, and how to pair them; :func:`write_stream` runs it."""

    rows: DataFrame
    bound: str
    lateness: str


def streaming_breaks(
    ledger_raw: DataFrame,
    settlements_raw: DataFrame,
    bound: str = DEFAULT_BOUND,
    lateness: str = DEFAULT_LATENESS,
) -> BreakStream:
    """Key-rule breaks of two raw streams, pairing rows whose times are within ``bound``.

    Rows without a time are left out: they cannot be placed in event time. ``lateness`` is how
    far behind the newest time a row may still arrive; older rows are dropped as late.
    """
    beat = F.coalesce(F.col("batch_id") == HEARTBEAT_BATCH, F.lit(False)).alias("beat")
    time = F.col("timestamp_utc").alias("at")
    orders = normalize_ledger(ledger_raw).select(
        F.lit(True).alias("is_order"), "order_id", "amount", F.lit(None).cast("decimal(10,2)").alias("fee"), time, beat
    )
    paid = normalize_settlements(settlements_raw).select(
        F.lit(False).alias("is_order"), "order_id", F.col("settled_amount").alias("amount"), "fee", time, beat
    )
    return BreakStream(orders.unionByName(paid), bound, lateness)


def _last_decided(spark: SparkSession, log: str):
    """The log's row of the latest finished micro-batch, None before the first."""
    try:
        return spark.read.schema(_DECIDED).parquet(log).orderBy(F.desc("batch")).first()
    except AnalysisException as err:
        if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return None
        raise


def _pair(near: DataFrame, alone: DataFrame | None, bound: Column) -> DataFrame:
    """What new rows bring: pairs whose amounts differ, and the rows that have no partner yet.

    ``near`` has the new rows and all older ones that can be their partners, ``alone`` the older rows without partner,
    as breaks. Every row of ``alone`` that can still have a partner is in ``near`` too, so it gives no pairs here.
    """
    fresh = F.when(F.col("new"), "new").otherwise("old")
    orders = near.where("is_order").select(
        F.col("order_id").alias("lid"), F.col("at").alias("order_time"), F.col("amount").alias("internal_amount"), fresh.alias("order_is")
    )
    paid = near.where("not is_order").select(
        F.col("order_id").alias("sid"), F.col("at").alias("settled_time"), F.col("amount").alias("gateway_amount"),
        F.col("fee").alias("gateway_fee"), fresh.alias("paid_is"),
    )
    partners = (
        (F.col("lid") == F.col("sid"))
        & (F.col("settled_time") >= F.col("order_time") - bound)
        & (F.col("settled_time") <= F.col("order_time") + bound)
    )
    asking_orders, asking_paid = orders, paid.where("paid_is = 'new'")
    if alone is not None:
        of_order, still = F.col("discrepancy_reason") == MISSING_IN_GATEWAY, F.lit("alone")
        asking_orders = orders.union(alone.where(of_order).select("order_id", "open_at", "internal_amount", still))
        asking_paid = asking_paid.union(alone.where(~of_order).select("order_id", "open_at", "gateway_amount", "gateway_fee", still))

    # one join gives both the pairs and the orders without payment
    no_payment = F.col("sid").isNull()
    differ = (F.col("internal_amount") != F.col("gateway_amount")) & (
        (F.col("order_is") == "new") | ((F.col("order_is") == "old") & (F.col("paid_is") == "new"))
    )
    of_orders = asking_orders.join(paid, partners, "left").where((no_payment & (F.col("order_is") != "old")) | differ)
    of_orders = of_orders.select(
        F.col("lid").alias("order_id"), "internal_amount", "gateway_amount", "gateway_fee",
        F.when(no_payment, MISSING_IN_GATEWAY).otherwise(AMOUNT_MISMATCH).alias("discrepancy_reason"),
        F.when(no_payment, F.col("order_time")).alias("open_at"),
    )
    of_paid = asking_paid.join(orders, partners, "left_anti").select(
        F.col("sid").alias("order_id"), F.lit(None).cast("decimal(10,2)").alias("internal_amount"), "gateway_amount", "gateway_fee",
        F.lit(MISSING_IN_INTERNAL).alias("discrepancy_reason"), F.col("settled_time").alias("open_at"),
    )
    return of_orders.unionByName(of_paid)


def decide_breaks(stream: BreakStream, rows: DataFrame, batch: int, path: str, state: str) -> None:
    """Take in one micro-batch of the stream's rows, and write the breaks that it decides to ``path``.

    A pair is a break at once if its amounts differ. A row without partner is one when the time of both feeds, less
    lateness, is past its own time plus the bound; until then it is carried on from one micro-batch to the next.
    """
    spark = rows.sparkSession
    last = _last_decided(spark, f"{state}/log")
    if last and last.batch >= batch:
        return
    bound = F.expr(f"INTERVAL {stream.bound}")
    before = F.lit(last.decided if last else None).cast("timestamp")
    # a column, as a filter here would parse each time twice
    in_time = F.col("at").isNotNull() & (F.col("order_id").isNull() | before.isNull() | (F.col("at") > before))
    rows.withColumn("in_time", in_time).write.mode("overwrite").parquet(f"{state}/rows/batch={batch}")

    stored = spark.read.schema(f"{_ROWS}, batch long").parquet(f"{state}/rows").where((F.col("batch") <= batch) & F.col("in_time"))
    new, named = F.col("batch") == batch, ~F.col("beat") & F.col("order_id").isNotNull()
    seen = stored.where(new).agg(
        F.max(F.when(F.col("is_order"), F.col("at"))).alias("ledger"),
        F.max(F.when(~F.col("is_order"), F.col("at"))).alias("settlements"),
        F.coalesce(F.bool_or(named), F.lit(False)).alias("any"),
    )
    # greatest() passes over nulls; a feed without any row yet leaves all open
    until = [F.greatest(f, F.lit(last[f"{f}_until"] if last else None).cast("timestamp")) for f in ("ledger", "settlements")]
    both = until[0].isNotNull() & until[1].isNotNull()
    time = F.greatest(before, F.when(both, F.least(*until)) - F.expr(f"INTERVAL {stream.lateness}"))
    names = [c.split()[0] for c in _DECIDED.split(", ")]
    now = seen.select(F.lit(batch).cast("long"), *until, time, "any").toDF(*names, "any").first()

    nameless = stored.where(new & ~F.col("beat") & F.col("order_id").isNull())
    found = nameless.select(
        "order_id",
        F.when(F.col("is_order"), F.col("amount")).alias("internal_amount"),
        F.when(~F.col("is_order"), F.col("amount")).alias("gateway_amount"),
        F.col("fee").alias("gateway_fee"),
        F.lit(MISSING_IN_INTERNAL).alias("discrepancy_reason"),
        F.lit(None).cast("timestamp").alias("open_at"),
    )
    alone = None
    if last:
        alone = spark.read.schema(_FOUND).parquet(f"{state}/found/batch={last.batch}").where("open_at is not null")
        if last.decided:
            alone = alone.where(F.col("open_at") >= before - bound)
    if now["any"]:
        # partners of new rows are at most the bound older than the time up to which all was decided
        near = stored.where(named & (F.col("at") >= before - bound)) if last and last.decided else stored.where(named)
        found = found.unionByName(_pair(near.withColumn("new", new), alone, bound))
    elif alone is not None:
        found = found.unionByName(alone)
    found.write.mode("overwrite").parquet(f"{state}/found/batch={batch}")

    decided = F.col("open_at").isNull() | (F.col("open_at") < F.lit(now.decided).cast("timestamp") - bound)
    breaks = spark.read.schema(_FOUND).parquet(f"{state}/found/batch={batch}").where(decided).drop("open_at")
    breaks.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    line = [F.lit(now[c.split()[0]]).cast(c.split()[1]).alias(c.split()[0]) for c in _DECIDED.split(", ")]
    spark.range(0, 1, 1, 1).select(*line).write.mode("append").parquet(f"{state}/log")


def write_stream(
    df: DataFrame | BreakStream, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to Parquet at ``path`` with its progress in ``checkpoint``.

    Breaks get a folder for each micro-batch, which readers see as a column ``batch``.
    """
    if isinstance(df, BreakStream):
        state = f"{checkpoint.rstrip('/')}-waiting"
        writer = df.rows.writeStream.foreachBatch(lambda rows, batch: decide_breaks(df, rows, batch, path, state))
    else:
        writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def gateway_hourly_totals(settlements_raw: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Settled cash and fees per gateway and settlement hour, each hour emitted once it closes.

    Rows that arrive after the watermark has passed their hour are dropped, so each hour's
    figures are final when written.
    """
    rows = _data_rows(
        normalize_settlements(settlements_raw)
        .filter(F.col("timestamp_utc").isNotNull())
        .withWatermark("timestamp_utc", lateness)
    )
    return (
        rows.groupBy("gateway", F.window("timestamp_utc", "1 hour").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("settlement_count"),
            F.sum("settled_amount").cast("decimal(20,2)").alias("settled_total"),
            F.sum("fee").cast("decimal(20,2)").alias("fee_total"),
        )
        .select(
            "gateway",
            F.col("hour.start").alias("hour_start"),
            F.col("hour.end").alias("hour_end"),
            "settlement_count",
            "settled_total",
            "fee_total",
        )
    )


def live_break_counts(
    breaks_stream: DataFrame, view_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a small table of break counts per reason, replaced after every micro-batch.

    The counts of each micro-batch lie in a folder of its number beside the checkpoint, and the view is their sum, so
    a replayed micro-batch counts once.
    """
    parts = f"{checkpoint.rstrip('/')}-counts"

    def replace_view(rows: DataFrame, batch: int) -> None:
        counts = rows.groupBy("discrepancy_reason").agg(F.count(F.lit(1)).alias("break_count"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{parts}/batch={batch}")
        known = rows.sparkSession.read.schema("discrepancy_reason string, break_count long, batch long").parquet(parts)
        total = known.where(F.col("batch") <= batch).groupBy("discrepancy_reason").agg(F.sum("break_count").alias("break_count"))
        total.coalesce(1).write.mode("overwrite").parquet(view_path)

    writer = breaks_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(replace_view)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
