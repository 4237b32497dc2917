"""Each job against its reference SQL (DuckDB) on the sf0.01 tables."""

import os

import duckdb
import pytest

from shoreline.plans import jobs
from shoreline.plans.oracle import REFERENCE_SQL
from tests.compare import assert_same_rows

TABLES = ["raw_customers", "raw_orders", "raw_payments", "raw_tickets", "raw_sessions", "location_snapshots",
          "location_changes", "method_snapshots", "method_changes", "feed_lines"]


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(name, spark, sf_dir, duck):
    df = getattr(jobs, name)(spark, sf_dir)
    expected = duck.execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)
