"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

RAW = ("source_files", "run_metadata", "profile_samples", "impedance_samples", "cell_samples", "cell_specs", "life_cycles")


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b)) + 1e-12
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, drop=(), rel: float = 1e-9) -> int:
    """Compare a Spark result with DuckDB's result of ``sql`` as multisets of rows (columns by name)."""
    names, drows = duck_rows(sql, root)
    cols = [c for c in spark_df.columns if c not in drop]
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    idx = [names.index(c) for c in cols]
    drows = [tuple(_norm(r[i]) for i in idx) for r in drows]
    assert len(srows) == len(drows), f"row count {len(srows)} != reference {len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for s, d in zip(srows, drows):
        ok = all(_close(a, b, rel) for a, b in zip(s, d))
        assert ok, f"row differs:\n spark {s}\n ref   {d}\n cols  {cols}"
    return len(srows)
