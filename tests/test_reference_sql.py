"""Every job with reference SQL returns the same multiset of rows as the SQL
run by DuckDB over the same tables, on the regular and the odd tables."""

import duckdb
import pytest

from tests.conftest import data_root
from tidemark.compare import diff
from tidemark.plans import jobs
from tidemark.reference_sql import all_reference_sql
from tidemark.schemas import TABLES

SQL = all_reference_sql()
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root(scale)}/{name}.parquet')")
        cons[scale] = con
    return cons


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, name, scale):
    result = getattr(jobs, name)(spark, data_root(scale))
    left = result.toPandas()
    right = duck[scale].sql(SQL[name]).df()
    problems = diff(left, right, list(result.columns))
    assert not problems, "\n".join(problems)
