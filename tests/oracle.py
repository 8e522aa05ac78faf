"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

from shelfdocs.sources.tables import SCHEMAS, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _cell(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    if isinstance(x, (float, decimal.Decimal)) or (isinstance(x, int) and not isinstance(x, bool)):
        return round(float(x), 6)
    if isinstance(x, datetime.date) and not isinstance(x, datetime.datetime):
        return datetime.datetime.combine(x, datetime.time())
    if hasattr(x, "tolist"):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return tuple(_cell(v) for v in x)
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime().replace(tzinfo=None)
    return x


def rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return [tuple(_cell(v) for v in r) for r in df.itertuples(index=False)]


def same_bag(a: pd.DataFrame, b: pd.DataFrame) -> tuple[bool, str]:
    if list(a.columns) != list(b.columns):
        return False, f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra, rb = sorted(rows(a), key=repr), sorted(rows(b), key=repr)
    if ra == rb:
        return True, ""
    sa, sb = set(ra), set(rb)
    return False, (f"{len(ra)} vs {len(rb)} rows; only spark: {list(sa - sb)[:3]}; "
                   f"only duckdb: {list(sb - sa)[:3]}")


def assert_matches(spark_df, con, sql: str, ordered: bool = False):
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    ok, why = same_bag(a, b)
    assert ok, why
    if ordered:
        assert rows(a) == rows(b), "same rows, different order"
