"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

import math
import os

import duckdb

TABLES = ("suppliers", "products", "purchase_orders", "deliveries", "inventory", "holidays",
          "po_feed", "order_scenarios")


def duck(data_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (0, "nan")
        return (1, float(v))
    return (2, str(v))


def _close(a, b, tol, abs_tol=None):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol if abs_tol is None else abs_tol)
    return str(a) == str(b)


def rows_equal(spark_rows, duck_rows, tol=1e-6, ordered=False, abs_tol=None):
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    if not ordered:
        left = sorted(left, key=lambda r: [_norm(v) for v in r])
        right = sorted(right, key=lambda r: [_norm(v) for v in r])
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    bad = 0
    first = None
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, tol, abs_tol) for x, y in zip(a, b)):
            bad += 1
            first = first or (a, b)
    if bad:
        return False, f"{bad} rows differ, first: {first}"
    return True, ""


def assert_matches_sql(df, sql: str, data_dir: str, tol=1e-6, ordered=False, abs_tol=None):
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    ok, msg = rows_equal(df.collect(), expected, tol=tol, ordered=ordered, abs_tol=abs_tol)
    assert ok, msg
