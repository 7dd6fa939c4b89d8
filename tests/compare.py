"""Compare a Spark job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6, struct=False):
    """Comparable form: floats rounded, structs as value tuples, maps as
    sorted item tuples. DuckDB returns both structs and maps as dicts, so
    its column type says which."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits, struct) for x in v)
    if isinstance(v, dict):
        if struct:
            return tuple(_norm(x, digits) for x in v.values())
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_equal(spark_df, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """Multiset equality of rows, columns matched by name."""
    cols = spark_df.columns
    got = Counter(tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect())
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    want_rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    structs = [str(rel.types[i]).upper().startswith("STRUCT") for i in idx]
    want = Counter(tuple(_norm(r[i], digits, s) for i, s in zip(idx, structs)) for r in want_rows)
    if got == want:
        return True, ""
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"spark-only {extra} duckdb-only {missing} ({sum(got.values())} vs {sum(want.values())} rows)"
