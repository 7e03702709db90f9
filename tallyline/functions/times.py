"""Time parsing and formatting that give the same instants in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
UTC_TEXT_PATTERN = "^" + ISO_SECONDS + r"(Z|[+-]\d{2}:\d{2})$"
LOCAL_TEXT_PATTERN = "^" + ISO_SECONDS + "$"
ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_instant(c: Column | str, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or an offset such as ``+00:00``.

    Any other text, including impossible dates, gives NULL, or fails the query when ``strict``.
    """
    text = _col(c)
    parsed = F.when(text.rlike(UTC_TEXT_PATTERN), F.try_to_timestamp(text, F.lit(ZONED_FORMAT)))
    return _strict(text, parsed, "timestamp_utc") if strict else parsed


def parse_fixed_offset_local(
    c: Column | str, offset: str = "-05:00", strict: bool = False
) -> Column:
    """Parse zone-less ``yyyy-MM-ddTHH:mm:ss`` wall-clock text taken at a fixed UTC offset.

    The offset holds all year: there is no daylight saving, so with the default ``-05:00``,
    2023-07-01T10:00:00 is 15:00 UTC. The offset is appended to the text and parsed as a zoned
    instant, so the session zone plays no part.
    """
    text = _col(c)
    parsed = F.when(
        text.rlike(LOCAL_TEXT_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit(ZONED_FORMAT)),
    )
    return _strict(text, parsed, "timestamp_est") if strict else parsed


def _strict(text: Column, parsed: Column, name: str) -> Column:
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {name}: "), text)))
        .otherwise(parsed)
    )


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    days = F.floor(F.unix_seconds(_col(c)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: Column | str) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, as a double."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def whole_days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (negative when ``later`` is first)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def format_utc_wall_clock(c: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss``, the UTC wall clock, with no zone mark.

    Built from epoch seconds, so the result never depends on the session zone, not even in
    hours that daylight saving repeats.
    """
    secs = F.unix_seconds(_col(c))
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        day.cast("string"),
        F.lit("T"),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
    )


def format_utc_z(c: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    return F.concat(format_utc_wall_clock(c), F.lit("Z"))


def format_local(c: Column | str) -> Column:
    """Render a wall-clock value as ``yyyy-MM-ddTHH:mm:ss`` with no zone and no conversion."""
    return format_utc_wall_clock(c)
