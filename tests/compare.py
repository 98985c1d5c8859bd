"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _json_norm(v):
    if v is None:
        return None
    return _norm(json.loads(v))


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_json_norm(r[c]) if c in json_cols else _norm(r[c]) for c in cols))
    return out


def duck_rows(con, sql, cols, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    out = []
    for r in rel.fetchall():
        out.append(tuple(_json_norm(r[i]) if c in json_cols else _norm(r[i])
                         for c, i in zip(cols, idx)))
    return out


def assert_same(df, con, sql, json_cols=()):
    """Equal as multisets of rows (column order taken from the Spark result)."""
    got = Counter(spark_rows(df, json_cols))
    exp = Counter(duck_rows(con, sql, df.columns, json_cols))
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(exp.values())} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
    return sum(got.values())
