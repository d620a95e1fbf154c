"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if isinstance(value, (date, datetime)):
        return value.isoformat()
    return value


def rows_key(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


def assert_same(df, folder: str, sql: str):
    columns, expected = duckdb_rows(folder, sql)
    actual = df.collect()
    assert df.columns == columns
    got, want = rows_key(actual), rows_key(expected)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; spark only {only_got}; "
                             f"sql only {only_want}")
