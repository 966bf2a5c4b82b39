"""Row-set comparison between a Spark DataFrame and a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "countries", "cities", "gazetteer", "addresses", "staff", "stores", "renters", "films",
    "film_cast", "inventory", "rentals", "payments",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        v = float(v)
        if math.isnan(v):
            return "NaN"
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return round(f, places) + 0.0
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, places) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, places=6):
    out = [tuple(norm(v, places) for v in r) for r in records]
    return sorted(out, key=repr)


def spark_rows(df, places=6):
    return rows_of([tuple(r) for r in df.collect()], places)


def duck_rows(con, sql, places=6):
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall(), places)


def assert_same(df, con, sql, places=6, check_columns=True):
    cols, expected = duck_rows(con, sql, places)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df, places)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        diff = [(a, b) for a, b in zip(got, expected) if a != b][:5]
        raise AssertionError(f"{len(diff)}+ differing rows, first: {diff}")
