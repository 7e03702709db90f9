"""Column expressions: money and time parsing, key handling, fees and repeatable draws."""

from tallyline.functions.draws import draw_int, draw_unit
from tallyline.functions.money import fee_at_rate, parse_money
from tallyline.functions.text import blank_to_null, hygiene_key
from tallyline.functions.times import (
    format_local,
    format_utc_z,
    hours_between,
    parse_fixed_offset_local,
    parse_utc_instant,
    utc_date,
)

__all__ = [
    "blank_to_null",
    "draw_int",
    "draw_unit",
    "fee_at_rate",
    "format_local",
    "format_utc_z",
    "hours_between",
    "hygiene_key",
    "parse_fixed_offset_local",
    "parse_money",
    "parse_utc_instant",
    "utc_date",
]
