"""Comparing Spark results with DuckDB statements and with expected rows."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["train", "test", "listing_info", "user_info", "user_taglist", "user_behavior_logs", "user_repay_logs"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        x = df[c]
        if x.dtype.kind in "fciub":
            out[c] = x.astype(float)
        else:
            out[c] = x.map(
                lambda v: None
                if v is None or (not isinstance(v, (list, np.ndarray)) and pd.isna(v))
                else (str(v)[:10] if hasattr(v, "year") else str(v))
            )
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, rtol: float = 1e-9):
    """The two tables hold the same multiset of rows; floats within ``rtol``."""
    a = _norm(spark_df.toPandas())
    b = _norm(expected[list(a.columns)])
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f":
            xv, yv = x.to_numpy(), y.to_numpy(dtype=float)
            same = np.isclose(xv, yv, rtol=rtol, atol=1e-12, equal_nan=True) | (xv == yv)
            assert same.all(), f"column {c}: {int((~same).sum())} values differ"
        else:
            assert (x.fillna("<null>").to_numpy() == y.fillna("<null>").to_numpy()).all(), f"column {c} differs"


def assert_matches_sql(spark_df, data_dir: str, sql: str, rtol: float = 1e-9):
    assert_same_rows(spark_df, duck(data_dir).sql(sql).df(), rtol)
