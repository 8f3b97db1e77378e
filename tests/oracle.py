"""Compare a Spark job's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        # Maps and structs alike: compare as sorted (key, value) pairs.
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=lambda kv: str(kv[0])))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, bool):
        return int(v)
    return v


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert set(cols) <= set(expected.columns), (cols, list(expected.columns))
    expected = expected[cols]
    assert len(got) == len(expected), (len(got), len(expected))

    def rows(frame):
        out = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
        idx = [cols.index(k) for k in key]
        return sorted(out, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in idx)))

    for g, e in zip(rows(got), rows(expected)):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b))), (c, g, e)
            else:
                if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
                    a, b = pd.Timestamp(a), pd.Timestamp(b)
                assert a == b, (c, g, e)
