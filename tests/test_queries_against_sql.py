"""Verify that every query expressible in SQL matches its DuckDB reference query."""

import importlib
import importlib.util

import pytest

from churnledger.queries.catalog import queries_by_name
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, settings


def find_queries_with_reference_sql():
    for name, query in queries_by_name().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            if sql := getattr(
                importlib.import_module(module_name), f"{name.upper()}_SQL", None
            ):
                yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(
    "query, sql", list(find_queries_with_reference_sql())
)


def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_matches_sql_on_edge_cases_with_large_table_config(
    spark, awkward_dir, query, sql
):
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
