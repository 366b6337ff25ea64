"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of_duckdb(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_spark(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    s_names, s_rows = rows_of_spark(spark_df)
    d_names, d_rows = rows_of_duckdb(con, sql)
    problems = []
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        problems.append(f"columns differ: {s_names} vs {d_names}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_rows = sorted(s_rows, key=_sort_key)
    d_rows = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_rows, d_rows):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"first differing row: spark {a} vs sql {b}")
            break
    return problems
