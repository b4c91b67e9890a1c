"""Comparison helpers for checking Spark results against SQL run in DuckDB.

Used by the test suite: DuckDB runs a query's SQL over the same Parquet tables
(as views named after the tables), and the two results are compared as
multisets, with doubles rounded to a relative tolerance.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

TABLES = ("order_lines", "stock_export", "sku_names", "warehouse_sites")


def duckdb_rows(sql: str, data_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``data_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "as_tuple"):
        return _norm(float(v), digits)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_cols, spark_rows, sql_cols, sql_rows, digits: int = 9, rel: float = 1e-9) -> str | None:
    """None when equal as multisets (column names compared case-sensitively), else a short report.

    Rows are matched exactly after rounding doubles to ``digits`` significant
    digits; rows left over are then paired in sorted order and compared with a
    relative tolerance, so values on a rounding boundary still match.
    """
    if list(spark_cols) != list(sql_cols):
        return f"columns differ: {list(spark_cols)} vs {list(sql_cols)}"
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    if a == b:
        return None
    raw_a = sorted((tuple(_norm(v, 17) for v in r) for r in spark_rows), key=_sort_key)
    raw_b = sorted((tuple(_norm(v, 17) for v in r) for r in sql_rows), key=_sort_key)
    if len(raw_a) == len(raw_b) and all(
            len(x) == len(y) and all(_close(u, v, rel) for u, v in zip(x, y)) for x, y in zip(raw_a, raw_b)):
        return None
    rest_a, rest_b = list((a - b).elements()), list((b - a).elements())
    return (f"{sum(a.values())} vs {sum(b.values())} rows; "
            f"only in Spark: {rest_a[:5]}; only in SQL: {rest_b[:5]}")
