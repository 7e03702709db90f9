"""Test feeds with known faults: a ledger, its expected settlements, and injected anomalies.

Everything here is deterministic. Draws are hashes of a seed, a purpose and the row (see
``tallyline.functions.draws``), so the same seed marks the same rows however the data is
partitioned, and a rerun on another cluster layout reproduces the feed exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.draws import draw_int, draw_unit
from tallyline.functions.money import fee_at_rate
from tallyline.functions.times import format_local, format_utc_z
from tallyline.schemas import MONEY

# Fault labels, as the generator writes them.
DELAYED = "delayed"
MISSING_ORDER_ID = "missing_order_id"
DECIMAL_MISMATCH = "decimal_mismatch"
ANOMALY_KINDS = (DELAYED, MISSING_ORDER_ID, DECIMAL_MISMATCH)

DEFAULT_RATE = 0.05
DEFAULT_FEE_RATE = Decimal("0.02")
ONE_CENT = Decimal("0.01")

# Copies of one row are numbered in chunks of this many, each chunk in its own task, so a row
# repeated a billion times is spread over the cluster instead of landing in one task.
COPY_CHUNK = 1_000_000


def number_copies(df: DataFrame, name: str = "copy_no") -> DataFrame:
    """Every row with ``name`` = 1..n among the n rows identical to it.

    Identical rows are interchangeable, so the result is the same multiset whatever the input
    partitioning. Rows are first counted per distinct value (combined map-side, so a hot value
    crosses the shuffle once per map task), then re-expanded in chunks of ``COPY_CHUNK``.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    chunks = counted.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / COPY_CHUNK)))
    )
    spread = chunks.repartition(F.xxhash64(*cols, F.col("__chunk")))
    first = F.col("__chunk") * COPY_CHUNK + 1
    last = F.least(F.col("__n"), (F.col("__chunk") + 1) * COPY_CHUNK)
    return spread.select(*cols, F.explode(F.sequence(first, last)).alias(name))


def row_key(df: DataFrame, copy_col: str = "copy_no") -> Column:
    """Text that identifies a numbered row of ``df``: its values and its copy number.

    Times count as microseconds, so the session's time zone has no part in it.
    """
    texts = [
        (F.unix_micros(c) if kind == "timestamp" else F.col(c)).cast("string")
        for c, kind in df.dtypes
    ]
    return F.concat_ws("\u001f", *[F.coalesce(t, F.lit("\u0000")) for t in texts], copy_col)


def days_later(time: Column, days: Column) -> Column:
    """``time`` and so many times 24 hours, across clock changes too."""
    return F.timestamp_micros(F.unix_micros(time) + days.cast("long") * 86_400_000_000)


def unique_id(prefix: str, seed: int, key: Column) -> Column:
    """``prefix`` and 32 hex digits (128 bits) of a SHA-256 of seed and key: ids do not collide."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit("id"), key)
    return F.concat(F.lit(prefix), F.substring(F.sha2(text, 256), 1, 32))


def generate_ledger(
    spark: SparkSession, n: int, seed: int, as_of: str, days: int = 30
) -> DataFrame:
    """``n`` raw ledger rows: amounts 10.00 to 500.00, times in the ``days`` before ``as_of``.

    Ids are the row number, so they never collide; users are ``USR-1000`` to ``USR-9999``.
    """
    i = F.col("id")
    cents = F.lit(1000) + draw_int(seed, "amount", i) % F.lit(49001)
    back = draw_int(seed, "time", i) % F.lit(days * 86400)
    at = F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=back.cast("decimal(18,6)"))
    return spark.range(n).select(
        F.concat(F.lit("ORD-"), F.lpad(F.hex(i), 12, "0")).alias("order_id"),
        F.concat(F.lit("USR-"), (F.lit(1000) + draw_int(seed, "user", i) % 9000)).alias("user_id"),
        (cents.cast("decimal(12,0)") / 100).cast(MONEY).cast("string").alias("amount"),
        format_utc_z(at).alias("timestamp_utc"),
    )


def derive_settlements(
    ledger: DataFrame, rate: Decimal | str = DEFAULT_FEE_RATE, seed: int = 0
) -> DataFrame:
    """The expected settlement of each ledger row: same amount, fee at ``rate``, 1-2 hours later.

    ``ledger`` holds normalized rows (``order_id``, ``amount``, ``timestamp_utc``). Rows with a
    NULL id, amount or time are left out, since there is nothing to settle; repeats are kept and
    each gets its own settlement. ``timestamp_est`` is the order time plus the lag written as
    zone-less text without conversion, as the gateway's files carry it.
    """
    cols = ["order_id", "amount", "timestamp_utc"]
    base = ledger.select(*cols).filter(
        F.col("order_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("timestamp_utc").isNotNull()
    )
    numbered = number_copies(base)
    key = row_key(base)
    lag_hours = (F.lit(1) + draw_int(seed, "lag", key) % F.lit(2)).cast("int")
    return numbered.select(
        unique_id("SET-", seed, key).alias("settlement_id"),
        "order_id",
        F.col("amount").alias("settled_amount"),
        fee_at_rate("amount", rate).alias("fee"),
        F.col("timestamp_utc").alias("order_time"),
        (F.col("timestamp_utc") + F.make_dt_interval(hours=lag_hours)).alias("settled_at"),
        key.alias("row_key"),
    )


def anomaly_type(seed: int, key: Column, rate: float = DEFAULT_RATE) -> Column:
    """With probability ``rate`` one of the three fault kinds, each equally likely; else NULL."""
    marked = draw_unit(seed, "mark", key) < F.lit(float(rate))
    kind = draw_int(seed, "kind", key) % F.lit(3)
    kinds = F.array(*[F.lit(k) for k in ANOMALY_KINDS])
    return F.when(marked, F.element_at(kinds, (kind + 1).cast("int")))


def delay_days(seed: int, key: Column) -> Column:
    """3 to 7 whole days, equally likely."""
    return (F.lit(3) + draw_int(seed, "delay", key) % F.lit(5)).cast("int")


def inject_anomalies(
    settlements: DataFrame, rate: float = DEFAULT_RATE, seed: int = 0
) -> DataFrame:
    """Normalized settlement rows with the three faults injected at ``rate``, and ``anomaly_type``.

    ``delayed`` adds 3 to 7 whole days to ``timestamp_utc``; ``missing_order_id`` blanks the
    order id; ``decimal_mismatch`` settles one cent short. Fees and other columns are unchanged,
    and every input row appears once, repeats included.
    """
    cols = settlements.columns
    numbered = number_copies(settlements)
    key = row_key(settlements)
    kind = anomaly_type(seed, key, rate)
    out = numbered.withColumn("anomaly_type", kind)
    t = F.col("anomaly_type")
    return out.select(
        *[
            _faulted(c, t, seed, key) if c in ("order_id", "settled_amount", "timestamp_utc")
            else F.col(c)
            for c in cols
        ],
        "anomaly_type",
    )


def _faulted(name: str, kind: Column, seed: int, key: Column) -> Column:
    col = F.col(name)
    if name == "order_id":
        blank = F.lit(None).cast("string")
        return F.when(kind == MISSING_ORDER_ID, blank).otherwise(col).alias(name)
    if name == "settled_amount":
        return (
            F.when(kind == DECIMAL_MISMATCH, (col - F.lit(ONE_CENT)).cast(MONEY))
            .otherwise(col)
            .alias(name)
        )
    delayed = days_later(col, delay_days(seed, key))
    return F.when(kind == DELAYED, delayed).otherwise(col).alias(name)


def mock_settlement_feed(
    ledger: DataFrame,
    rate: float = DEFAULT_RATE,
    seed: int = 0,
    fee_rate: Decimal | str = DEFAULT_FEE_RATE,
) -> DataFrame:
    """The settlement feed the generator writes for a normalized ledger, faults included.

    One row per usable ledger row: the expected settlement, except that a marked row is
    delayed (order time plus 3 to 7 days instead of the usual lag), loses its order id, or is
    settled one cent short. ``timestamp_est`` is zone-less text; ``anomaly_type`` names the fault.
    """
    expected = derive_settlements(ledger, fee_rate, seed)
    key = F.col("row_key")
    kind = anomaly_type(seed, key, rate)
    delayed_at = days_later(F.col("order_time"), delay_days(seed, key))
    return expected.withColumn("anomaly_type", kind).select(
        "settlement_id",
        F.when(F.col("anomaly_type") == MISSING_ORDER_ID, F.lit(None).cast("string"))
        .otherwise(F.col("order_id"))
        .alias("order_id"),
        F.when(
            F.col("anomaly_type") == DECIMAL_MISMATCH,
            (F.col("settled_amount") - F.lit(ONE_CENT)).cast(MONEY),
        )
        .otherwise(F.col("settled_amount"))
        .alias("settled_amount"),
        "fee",
        format_local(
            F.when(F.col("anomaly_type") == DELAYED, delayed_at).otherwise(F.col("settled_at"))
        ).alias("timestamp_est"),
        "anomaly_type",
    )


def expected_settlement_feed(
    ledger: DataFrame, rate: Decimal | str = DEFAULT_FEE_RATE, seed: int = 0
) -> DataFrame:
    """``derive_settlements`` in the raw feed layout, with ``timestamp_est`` as text."""
    return derive_settlements(ledger, rate, seed).select(
        "settlement_id",
        "order_id",
        "settled_amount",
        "fee",
        format_local("settled_at").alias("timestamp_est"),
    )
