"""Tests that each deterministic query matches its reference SQL on edge-case and empty tables."""

import importlib
import pkgutil

import pytest

from lapsewatch import queries
from tests.odd_tables import write_empty_tables
from tests.support import assert_same_rows, run_duckdb_query


def _discover_query_sql_pairs():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            sql_module = importlib.import_module(module_info.name)
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, function in vars(query_module).items():
                sql = getattr(sql_module, f"{name.upper()}_SQL", None)
                if sql and function.__module__ == query_module.__name__:
                    yield pytest.param(function, sql, id=name)


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), list(_discover_query_sql_pairs())
)


@pytest.fixture(scope="module")
def empty_tables(tiny_tables, tmp_path_factory):
    return write_empty_tables(tiny_tables, tmp_path_factory.mktemp("empty"))


@parametrize_queries
def test_query_matches_reference_sql(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), run_duckdb_query(sql, odd_tables))


@pytest.mark.slow
@parametrize_queries
def test_query_matches_reference_sql_on_empty_tables(spark, empty_tables, query, sql):
    assert_same_rows(query(spark, empty_tables), run_duckdb_query(sql, empty_tables))
