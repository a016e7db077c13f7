"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import re

import duckdb


def duck_rows(base_dir: str, sql: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or sorted(set(re.findall(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b", sql, re.I)))
    for name in names:
        path = f"{base_dir}/{name}.parquet"
        try:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.Error:
            pass
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, int):
        return float(v)
    return v


def normalise(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    return x == y


def assert_matches(df, base_dir: str, sql: str, places: int = 6):
    """Same columns and the same multiset of rows, numbers equal to ``places`` decimals.

    Rows are paired after sorting on values rounded to fewer places, then compared
    with a tolerance, so a value on a rounding boundary does not count as a miss.
    """
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_cols, duck = duck_rows(base_dir, sql)
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    a = [tuple(_norm(v, 12) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, 12) for v in r) for r in duck]
    assert len(a) == len(b), (len(a), len(b))

    def key(r):
        return repr(tuple(_norm(v, places - 2) for v in r))

    a.sort(key=key)
    b.sort(key=key)
    tol = 10.0 ** -places
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not mismatches, mismatches[:5]
