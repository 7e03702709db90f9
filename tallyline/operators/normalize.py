"""Raw feed text to typed silver rows.

Every input row gives one output row; nothing is filtered or deduplicated here, so row-level
controls downstream see exactly what the sources sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import is_bad_money, parse_money
from tallyline.functions.text import blank_to_null
from tallyline.functions.times import parse_fixed_offset_local, parse_utc_instant

SETTLEMENT_OFFSET = "-05:00"


def normalize_ledger(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Ledger text to ``order_id, user_id, amount decimal(10,2), timestamp_utc timestamp, ...``.

    Ids keep their exact text (empty text becomes NULL). ``amount`` is parsed as exact money and
    ``timestamp_utc`` as a zoned ISO instant; unparseable values become NULL, or fail the query
    when ``strict``. Columns other than these pass through unchanged.
    """
    cols = {
        "order_id": blank_to_null("order_id"),
        "amount": parse_money("amount", strict=strict, name="amount"),
        "timestamp_utc": parse_utc_instant("timestamp_utc", strict=strict),
    }
    if "user_id" in raw.columns:
        cols["user_id"] = blank_to_null("user_id")
    return raw.withColumns({k: v for k, v in cols.items() if k in raw.columns})


def normalize_settlements(
    raw: DataFrame, strict: bool = False, offset: str = SETTLEMENT_OFFSET
) -> DataFrame:
    """Settlement text to typed rows, with ``timestamp_est`` replaced by ``timestamp_utc``.

    ``timestamp_est`` is zone-less wall-clock text at a fixed offset (UTC-5 by default, all year)
    and is converted to an instant. The new ``timestamp_utc`` takes the place of
    ``timestamp_est``; other columns keep their order.
    """
    out = []
    for name in raw.columns:
        if name in ("settlement_id", "order_id", "gateway"):
            out.append(blank_to_null(name).alias(name))
        elif name in ("settled_amount", "fee"):
            out.append(parse_money(name, strict=strict, name=name).alias(name))
        elif name == "timestamp_est":
            out.append(
                parse_fixed_offset_local(name, offset=offset, strict=strict).alias("timestamp_utc")
            )
        else:
            out.append(F.col(name))
    return raw.select(*out)


def ledger_errors(raw: DataFrame) -> DataFrame:
    """Raw ledger rows with an ``error`` column naming what fails to parse, NULL when nothing.

    A value fails when it is present, not empty, and parses to NULL. Errors are listed in a
    fixed order and joined by commas.
    """
    checks = [
        ("bad_amount", is_bad_money("amount")),
        ("bad_timestamp", _present("timestamp_utc") & parse_utc_instant("timestamp_utc").isNull()),
    ]
    return raw.withColumn("error", _join_errors(checks))


def settlement_errors(raw: DataFrame, offset: str = SETTLEMENT_OFFSET) -> DataFrame:
    """Raw settlement rows with an ``error`` column for unparseable amount, fee or time."""
    checks = [
        ("bad_settled_amount", is_bad_money("settled_amount")),
        ("bad_fee", is_bad_money("fee")),
        (
            "bad_timestamp",
            _present("timestamp_est")
            & parse_fixed_offset_local("timestamp_est", offset=offset).isNull(),
        ),
    ]
    return raw.withColumn("error", _join_errors(checks))


def _present(name: str):
    return F.col(name).isNotNull() & (F.col(name) != "")


def _join_errors(checks):
    parts = [F.when(cond, F.lit(label)) for label, cond in checks]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)
