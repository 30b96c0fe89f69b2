"""Helpers for checking jobs against reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLE_NAMES = ("workbooks", "sheet_headers", "supplier_rows", "budget_rows", "planned_rows",
               "po_rows", "contract_rows", "payment_rows", "registry_rows", "redelivered_workbooks",
               "redelivered_budget_rows")


def normalize(value, float_digits: int = 6):
    """A comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral_value() else str(value.normalize())
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, float_digits)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, float_digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, float_digits)) for k, v in value.items()))
    return value


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())
    con.close()
    return names, rows


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {sum((expected - actual).values())} e.g. {missing}; extra {sum((actual - expected).values())} e.g. {extra}"
