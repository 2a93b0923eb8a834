"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("suppliers", "parts", "projects", "shipments", "supplier_requests",
          "supplier_changes", "removal_requests")

SPARK_OF_DUCK = {"BIGINT": "bigint", "INTEGER": "int", "SMALLINT": "smallint",
                 "VARCHAR": "string", "DOUBLE": "double", "BOOLEAN": "boolean",
                 "DATE": "date", "HUGEINT": "decimal"}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same(spark_df, sql: str, root: str, check_types: bool = True) -> None:
    con = duck(root)
    rel = con.sql(sql)
    names = list(rel.columns)
    duck_types = [SPARK_OF_DUCK.get(str(t).split("(")[0], str(t)) for t in rel.types]
    expected = rel.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    if check_types:
        spark_types = [t.split("(")[0] for _, t in spark_df.dtypes]
        assert spark_types == duck_types, (spark_types, duck_types)
    got = rows_of(spark_df.collect())
    want = rows_of(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
