"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets: column names and order must match, values
are normalized (dates and timestamps to ISO text, arrays and structs to
tuples, doubles to a fixed number of significant digits, NaN to NULL) and
both sides are sorted before the comparison.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

SIGNIFICANT = 9


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        if f == 0:
            return 0.0
        return float(f"{f:.{SIGNIFICANT}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_convert(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), normalized_rows(df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), normalized_rows(rel.fetchall())


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    s_cols, s_rows = spark_rows(spark_df)
    o_cols, o_rows = sql_rows(con, sql)
    if s_cols != o_cols:
        return f"columns differ: spark {s_cols} vs sql {o_cols}"
    if s_rows == o_rows:
        return None
    from collections import Counter

    sc, oc = Counter(s_rows), Counter(o_rows)
    only_s = list((sc - oc).elements())[:limit]
    only_o = list((oc - sc).elements())[:limit]
    return (
        f"rows differ: spark {len(s_rows)} vs sql {len(o_rows)}\n"
        f"  only in spark: {only_s}\n  only in sql:   {only_o}"
    )
