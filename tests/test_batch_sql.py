"""Batch jobs agree with their reference SQL run by DuckDB on the same tables."""

import os

import pytest

import compare
from tripflow.plans import batch, batch_sql

NAMES = sorted(n[:-4].lower() for n in dir(batch_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(folder):
    return compare.duckdb_over(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck, folder, name):
    got = compare.rows_of_spark(getattr(batch, name)(spark, folder))
    want = compare.rows_of_duckdb(duck, getattr(batch_sql, name.upper() + "_SQL"))
    problem = compare.diff(got, want)
    assert not problem, problem


def test_odd_tables_match(spark):
    """The odd copy of the tables (NULLs, repeated rows and keys) agrees too."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    duck = compare.duckdb_over(odd)
    for name in ("landed_files", "landing_mean_passengers", "unmatched_locations", "repeated_trip_ids", "zone_dimension_issues"):
        got = compare.rows_of_spark(getattr(batch, name)(spark, odd))
        want = compare.rows_of_duckdb(duck, getattr(batch_sql, name.upper() + "_SQL"))
        problem = compare.diff(got, want)
        assert not problem, (name, problem)
