"""Helpers for checking query results: DuckDB views over the tables and an
order-insensitive, float-tolerant comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path
from typing import Any

# Decimal places doubles are rounded to before comparing.
PLACES = 9


def duckdb_connection(tables_dir: str):
    """A DuckDB connection with every ``*.parquet`` table of ``tables_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value: Any, places: int = PLACES) -> Any:
    """A hashable, comparable form: doubles rounded, NaN marked, times in naive UTC."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        rounded = round(value, places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(tuple(value), places)
    return value


def bag_normalize(value: Any, places: int = PLACES) -> Any:
    """Like ``normalize``, but lists of lists compare as unordered bags."""
    if isinstance(value, (list, tuple)) and value and isinstance(value[0], (list, tuple)):
        return tuple(sorted((normalize(v, places) for v in value), key=repr))
    return normalize(value, places)


def row_counter(rows, places: int = PLACES) -> Counter:
    """Multiset of normalized rows."""
    return Counter(tuple(bag_normalize(v, places) for v in row) for row in rows)


def close(a: Any, b: Any, rel: float = 1e-9, abs_tol: float = 2 * 10.0 ** -PLACES) -> bool:
    """True when two normalized values agree, doubles within a tolerance.

    The absolute tolerance covers one rounding step of ``normalize``.
    """
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff_rows(left, right, places: int = PLACES, limit: int = 5) -> list[str]:
    """Describe the rows found on one side only (empty when the results agree).

    Rows are first matched exactly after rounding; rows left over are paired
    when every double agrees within a relative tolerance, since summation
    order can move a value across a rounding boundary.
    """
    a, b = row_counter(left, places), row_counter(right, places)
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    unmatched = []
    for row in only_a:
        for i, other in enumerate(only_b):
            if close(row, other):
                del only_b[i]
                break
        else:
            unmatched.append(row)
    out = [f"left only: {r!r}"[:400] for r in unmatched[:limit]]
    out += [f"right only: {r!r}"[:400] for r in only_b[:limit]]
    if unmatched or only_b:
        out.insert(0, f"{len(unmatched)} left-only and {len(only_b)} right-only rows")
    return out
