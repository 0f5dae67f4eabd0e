"""Test tables, and comparing a Spark result with what a SQL statement returns."""

import math
import os

import duckdb
import pandas as pd

TABLES = ("web_events", "order_records", "dining_sessions", "click_rules", "inbox_files",
          "menu_events", "menu_titles")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.6g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same multiset of rows."""
    cols = columns or spark_df.columns
    got = sorted(rows_of_spark(spark_df.select(*cols)), key=_key)
    want = sorted(rows_of_duck(con, f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})"), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
