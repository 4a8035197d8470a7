"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["sale_messages", "export_lines", "sale_details", "user_summary", "user_sales_cells"]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> list:
    """Rows as sorted tuples of plain values; floats to ``digits`` significant digits."""
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str) -> list:
    """Run reference SQL over the landed tables of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _key(row) -> str:
    return repr(tuple(None if isinstance(v, float) else v for v in row))


def differences(actual, expected, rel: float = 1e-9) -> list:
    """Rows that differ after normalising; floats compare with a relative tolerance.

    Rows are matched by their non-float values, so floating sums computed in
    another order still match.
    """
    a, e = normalise(actual, 17), normalise(expected, 17)
    if len(a) != len(e):
        from collections import Counter
        ca = Counter(_key(r) for r in a)
        ce = Counter(_key(r) for r in e)
        return [("count", len(a), len(e))] + [("extra", k) for k in (ca - ce)][:3] + \
            [("missing", k) for k in (ce - ca)][:3]
    a = sorted(a, key=_key)
    e = sorted(e, key=_key)
    return [("differs", x, y) for x, y in zip(a, e) if not _close(x, y, rel)][:5]
