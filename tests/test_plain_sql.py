"""Tests that each named query returns the same result as its reference SQL, if it has any."""

import pytest

from steelyard.plans import get_named_queries, load_reference_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if load_reference_sql(query)
}

pytestmark = pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL.values(), ids=QUERIES_WITH_REFERENCE_SQL
)


def test_matches_reference_sql_on_plant_data(spark, data_dir, query):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(query(spark, folder), folder, load_reference_sql(query))


def test_matches_reference_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, load_reference_sql(query))


def test_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, load_reference_sql(query))
