"""Full outer pairing of the ledger and settlement feeds on the exact order id.

A pair is a ledger row and a settlement row whose ids are equal text; NULL never matches.
Repeated ids multiply (every equal combination is one pair) and a row without partner appears
once with the other side NULL. That is ``FULL OUTER JOIN ON l.order_id = s.order_id``.

It is not planned as one full outer join, because that plan does not scale:

* every NULL id hashes to the same shuffle partition, so the rows with no key (a few percent of
  settlements) all land in one task;
* adaptive execution cannot split a skewed partition of a full outer join, so one hot id would
  also stay in one task.

Instead the pairing is the union of

1. ledger rows INNER JOIN settlement rows (the matched pairs); adaptive skew handling can split a
   hot id on either side of an inner join;
2. ledger rows LEFT JOIN the distinct settlement ids, where that finds none (ledger-only rows);
3. settlement rows LEFT JOIN the distinct ledger ids, where that finds none (settlement-only rows);
4. the rows without an id, which match nothing and are never shuffled.

The distinct ids are pre-aggregated map-side, so a hot id crosses the shuffle once per map task,
not once per row. Each side's rows are shuffled once on the key and that shuffle is reused by its
two joins. No step depends on the order or place of a row, so a task that runs again
after a lost executor gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_SIDE = {
    "order_id": "ledger_order_id",
    "timestamp_utc": "order_timestamp",
    "batch_id": "ledger_batch_id",
}
SETTLEMENT_SIDE = {
    "order_id": "settlement_order_id",
    "timestamp_utc": "settlement_timestamp",
    "batch_id": "settlement_batch_id",
    "gateway": "gateway",
}


def ledger_side(ledger: DataFrame) -> DataFrame:
    """Rename the ledger's key, time and batch so they cannot clash with the settlement side."""
    return ledger.withColumnsRenamed({k: v for k, v in LEDGER_SIDE.items() if k in ledger.columns})


def settlement_side(settlements: DataFrame) -> DataFrame:
    """Rename the settlement's key, time and batch for pairing."""
    return settlements.withColumnsRenamed(
        {k: v for k, v in SETTLEMENT_SIDE.items() if k in settlements.columns and k != v}
    )


def full_outer_pairs(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """``left FULL OUTER JOIN right ON left_key = right_key``, planned to survive skew.

    Column names of the two inputs must be disjoint. The output has all columns of ``left`` then
    all of ``right``.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"pairing inputs share column names: {sorted(clash)}")
    lk, rk = F.col(left_key), F.col(right_key)
    keyed_left, keyed_right = left.where(lk.isNotNull()), right.where(rk.isNotNull())
    ids = lambda rows, key: rows.select(key.alias("__pair_key")).distinct()
    # not written as anti joins: Spark moves those below the renaming of columns, and then shuffles the same rows anew
    alone = lambda rows, key, others: rows.join(others, key == F.col("__pair_key"), "left").where("__pair_key is null")
    left_only = alone(keyed_left, lk, ids(keyed_right, rk))
    right_only = alone(keyed_right, rk, ids(keyed_left, lk))
    out = keyed_left.join(keyed_right, lk == rk)
    for rows in (left_only, left.where(lk.isNull())):
        out = out.unionByName(rows.select(*left.columns, *_nulls(right)))
    for rows in (right_only, right.where(rk.isNull())):
        out = out.unionByName(rows.select(*_nulls(left), *right.columns))
    return out


def _nulls(df: DataFrame):
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]


def pair_feeds(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Pair normalized ledger and settlement rows on the exact order id.

    Output columns: the ledger's columns with ``ledger_order_id``, ``order_timestamp`` and
    ``ledger_batch_id`` in place of its id, time and batch, then the settlement's with
    ``settlement_order_id``, ``settlement_timestamp`` and ``settlement_batch_id``.
    """
    return full_outer_pairs(
        ledger_side(ledger), settlement_side(settlements), "ledger_order_id", "settlement_order_id"
    )


def keyed_pairs(pairs: DataFrame) -> DataFrame:
    """The pairing with both sides' ids kept apart."""
    return pairs.select("ledger_order_id", "amount", "settlement_order_id", "settled_amount", "fee")


def merged_pairs(pairs: DataFrame) -> DataFrame:
    """The pairing with one merged id: the ledger's, else the settlement's.

    Side columns that the inputs did not carry (user, settlement id, times) are left out, so
    feeds with only ids and amounts pair and label the same way.
    """
    side = [
        "user_id",
        "amount",
        "order_timestamp",
        "settlement_id",
        "settled_amount",
        "fee",
        "settlement_timestamp",
    ]
    return pairs.select(
        F.coalesce("ledger_order_id", "settlement_order_id").alias("order_id"),
        *[c for c in side if c in pairs.columns],
    )


def matched_pairs(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Inner pairing only: every ledger/settlement combination with equal non-NULL ids.

    An inner equi-join drops NULL keys before the shuffle, and adaptive execution can split a
    hot id on either side.
    """
    left, right = ledger_side(ledger), settlement_side(settlements)
    return left.join(right, F.col("ledger_order_id") == F.col("settlement_order_id"), "inner")
