"""Comparing a Spark result with the DuckDB statement of what it returns."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("readings", "input_files", "point_units", "csv_texts", "workbooks")


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return value + 0.0
    if isinstance(value, decimal.Decimal):
        return normalize(float(value))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return normalize(value.item())
    return value


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) and math.isfinite(v) else v
                      for v in row))


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected):
    """True when both row lists match, floats compared with a relative tolerance."""
    return len(got) == len(expected) and all(_close(a, b) for a, b in zip(got, expected))


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return rows_of(con.execute(sql).fetchall())


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])
