"""Tests that each query with a reference SQL statement returns the same columns and rows as that statement."""

import importlib
import pkgutil

import pytest

from ratecast import queries
from tests.compare import assert_matches_sql

QUERY_MODULES = [
    importlib.import_module(info.name)
    for info in pkgutil.iter_modules(queries.__path__, "ratecast.queries.")
]
QUERIES_WITH_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if callable(query)
    and query.__module__ == module.__name__
    and hasattr(module, f"{name.upper()}_SQL")
}
SKEW_HANDLING_QUERIES = [
    "class_neighbours",
    "commodity_growth",
    "dashboard_trends",
    "decision_ordinals",
    "exploration_dataset",
    "history_join",
    "series_describe",
    "series_gap_fill",
    "series_lag_diff",
    "series_order_check",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tiny, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, tiny), sql, tiny)


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_splitting_skewed_groups_preserves_results(spark, tiny, name, tiny_pieces):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, tiny), sql, tiny)
