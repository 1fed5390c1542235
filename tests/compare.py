"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}") + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql, columns=None):
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
