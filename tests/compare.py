"""Compare a Spark result with the DuckDB result of the same query in SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("phone_orders", "products", "product_prices", "buyers", "messages", "blocklist")


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables; ``TEST_DATA_DIR`` must name their parent."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _key(row):
    return tuple((x[0], round(x[1], 6)) if x[0] == "n" and not math.isnan(x[1]) else x for x in row)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare_rows(spark_rows, duck_rows, columns) -> list[str]:
    """Problems found when matching the two row lists (empty when they agree)."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=lambda r: repr(_key(r)))
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: repr(_key(r)))
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) > 5:
                break
    return problems


def assert_same(df, con, sql: str) -> None:
    columns = df.columns
    rows = df.collect()
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == columns, f"columns differ: spark {columns} vs sql {names}"
    problems = compare_rows(rows, res.fetchall(), columns)
    assert not problems, "\n".join(problems)
