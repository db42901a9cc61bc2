"""Row comparison helpers for tests."""

import collections
import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def bag(rows):
    """Multiset of normalised row tuples."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_bag(df):
    return bag(df.collect())
