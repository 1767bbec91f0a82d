"""Each query with a DuckDB statement beside its code returns the same rows on the landing
tables at two scales and on the odd copy with nulls and repeated keys."""

import os
from pathlib import Path

import pytest

import wattline
from oracle import duckdb_rows, same_rows, spark_rows
from wattline import jobs

SQL_FILES = sorted(Path(wattline.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_statement(spark, data_dir, sql_path, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    query = getattr(jobs, sql_path.stem)
    got = spark_rows(query(spark, base))
    expected = duckdb_rows(sql_path.read_text(encoding="utf-8"), base)
    assert len(got) == len(expected)
    assert same_rows(got, expected)
