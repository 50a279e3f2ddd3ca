"""Rows of Spark and of DuckDB in a form that can be compared, and the folder of the test tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from starling.sources.raw import ENTITIES


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views under their own names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for e in ENTITIES:
        con.execute(f"CREATE VIEW raw_{e} AS SELECT * FROM read_parquet('{folder}/raw_{e}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, Decimal):
        return format(v, "f") if v.as_tuple().exponent < -2 else format(v.quantize(Decimal("0.01")), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, norm_rows(cur.fetchall())
