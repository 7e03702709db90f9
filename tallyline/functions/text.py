"""Key handling: ids stay exact text, with empty text read as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space in the Unicode sense: ASCII tab to carriage return, next
# line U+0085, and every space separator (\p{Z}, which includes the no-break space U+00A0).
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
UNICODE_EDGE_SPACE = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; any other text, spaces and case included, is kept as it is."""
    col = _col(c)
    return F.when(col != "", col)


def hygiene_key(c: Column | str) -> Column:
    """An id with surrounding Unicode white space removed and letters upper-cased.

    Used only to suggest matches that exact keys miss; the reconciliation key stays exact.
    """
    return F.upper(F.regexp_replace(_col(c), UNICODE_EDGE_SPACE, ""))
