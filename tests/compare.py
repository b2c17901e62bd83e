"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, columns):
    a = normalise(spark_rows)
    b = normalise(duck_rows)
    assert len(a) == len(b), f"row count differs: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for col, va, vb in zip(columns, ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, abs_tol=1e-6), f"{col}: {va} != {vb} in {ra} / {rb}"
            else:
                assert va == vb, f"{col}: {va!r} != {vb!r} in {ra} / {rb}"
