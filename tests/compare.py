"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "coin_registry", "coin_history", "history_responses", "fetch_runs", "market_chart", "metric_requests",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff(spark_rows, sql_rows, ordered: bool = False, rel: float = 1e-9) -> list[str]:
    """Differences between two row lists (as multisets unless ``ordered``)."""
    a = list(spark_rows) if ordered else sorted(spark_rows, key=_sort_key)
    b = list(sql_rows) if ordered else sorted(sql_rows, key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(u, v, rel) for u, v in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems


def assert_same(df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    cols, srows = rows_of_spark(df)
    qcols, qrows = rows_of_sql(con, sql)
    assert cols == qcols, f"columns {cols} != {qcols}"
    problems = diff(srows, qrows, ordered, rel)
    assert not problems, "\n".join(problems)
