"""Exact money: text or numbers to decimal(10,2), and fees at a rate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.schemas import MONEY

# A plain or exponent-form decimal number: optional sign, digits with an optional point, an
# optional exponent. Anything else (NaN, thousands separators, currency marks) is not money.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EDGE_SPACE_PATTERN = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


EDGE_SPACE_CHARS = " \t\n\x0b\f\r"


def money_text(c: Column | str) -> Column:
    """The value with surrounding white space removed, which money parsing ignores."""
    return F.btrim(_col(c).cast("string"), F.lit(EDGE_SPACE_CHARS))


def parse_money(c: Column | str, strict: bool = False, name: str = "amount") -> Column:
    """Parse money text into decimal(10,2), rounding half away from zero to cents.

    NULL or empty text gives NULL. Text that is not a number, or whose rounded magnitude reaches
    100,000,000.00, gives NULL when ``strict`` is false and fails the query when it is true, so a
    strict load cannot silently turn a bad value into a missing one.
    """
    text = money_text(c)
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY))
    if not strict:
        return parsed
    return F.when((text.isNull()) | (text == ""), F.lit(None).cast(MONEY)).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {name}: "), _col(c).cast("string"))),
    ).otherwise(parsed)


def is_bad_money(c: Column | str) -> Column:
    """True where money text is present and not empty but does not parse."""
    raw = _col(c)
    return raw.isNotNull() & (raw != "") & parse_money(raw).isNull()


def fee_at_rate(amount: Column | str, rate: Decimal | str = Decimal("0.02")) -> Column:
    """Fee as ``amount x rate`` in exact decimal, rounded half up to cents."""
    rate_lit = F.lit(Decimal(str(rate)))
    return F.round(_col(amount) * rate_lit, 2).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Sum of money that skips NULLs and is 0.00, not NULL, over no rows."""
    return F.coalesce(F.sum(_col(c)), F.lit(Decimal("0.00"))).cast("decimal(20,2)")
