"""Row-set comparison of a Spark result with an expected pandas frame."""

import math

import duckdb
import pandas as pd

INPUT_TABLES = ["sensor_messages", "readings_history", "turbine_messages", "aqi_scales"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if pd.isna(v) if not isinstance(v, (list, tuple, dict, bytes)) else False:
        return None
    return v


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return a == b or math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except TypeError:
            return False
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, *, rel=0.0, ordered_by=None):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a_rows = rows_of(actual, cols)
    e_rows = rows_of(expected, cols)
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows, expected {len(e_rows)}"
    if ordered_by is not None:
        i = cols.index(ordered_by)
        seq = [r[i] for r in a_rows]
        assert seq == sorted(seq, reverse=True), "rows not in the required order"
    a_rows.sort(key=_key)
    e_rows.sort(key=_key)
    for a, e in zip(a_rows, e_rows):
        assert all(_close(x, y, rel) for x, y in zip(a, e)), f"row differs:\n  got      {a}\n  expected {e}"


def spark_pandas(df):
    return df.toPandas()
