"""Comparing result rows as unordered bags, with values put in one canonical form."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return f"{v:.6f}"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.6g}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return str(v)


def bag(rows) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(df.collect())


def duck_bag(con, sql: str):
    rel = con.execute(sql)
    return [d[0] for d in rel.description], bag(rel.fetchall())
