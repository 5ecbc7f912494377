"""Run DuckDB cross-check statements over a source folder and compare them with Spark results."""

import datetime as dt
import glob
import math
import os

import duckdb


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def render(sql: str, at: dt.datetime, as_of: dt.date) -> str:
    return sql.replace("__AT__", f"TIMESTAMP '{at.isoformat(sep=' ')}'").replace("__AS_OF__", f"DATE '{as_of.isoformat()}'")


def run(source_dir: str, sql: str, at: dt.datetime, as_of: dt.date):
    con = connect(source_dir)
    cur = con.execute(render(sql, at, as_of))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("", None)
    return (type(v).__name__ if not isinstance(v, (int,)) else "i", v)


def _key(row):
    return tuple((v[0] if v[1] is not None else "", "" if v[1] is None else v[1]) for v in row)


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(df, source_dir: str, sql: str, at: dt.datetime, as_of: dt.date, ordered: bool = False):
    """The Spark DataFrame and the DuckDB statement give the same columns and rows."""
    cols, expected = run(source_dir, sql, at, as_of)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalize([tuple(r) for r in df.collect()])
    want = normalize(expected)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark  {g}\n duckdb {w}"
