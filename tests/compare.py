"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import collections
import glob
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pylist()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows: list[dict], columns: list[str]) -> collections.Counter:
    return collections.Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def assert_same_rows(df, expected: list[dict]) -> None:
    columns = df.columns
    got = as_multiset([r.asDict() for r in df.collect()], columns)
    want = as_multiset(expected, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
