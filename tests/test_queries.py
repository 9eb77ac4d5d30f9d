"""Test each catalog query against its reference SQL on sample, edge-case and empty tables."""

import importlib

import pytest

from skyalmanac.queries import deliveries
from skyalmanac.queries.catalog import all_queries
from tests.helpers import assert_matches_sql, physical_plan


def _generate_query_params():
    for name, query in all_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        yield pytest.param(query, getattr(sql_module, name.upper(), None), id=name)


@pytest.mark.parametrize("tables", ["sample_root", "odd_root", "empty_root"])
@pytest.mark.parametrize(("query", "sql"), list(_generate_query_params()))
def test_query(spark, request, query, sql, tables):
    """Queries without reference SQL are only smoke-tested here; the operator tests cover their results."""
    root = request.getfixturevalue(tables)
    result_df = query(spark, root)
    plan = physical_plan(result_df)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
    if sql:
        assert_matches_sql(result_df, root, sql)
    else:
        assert bool(result_df.collect()) == (
            tables != "empty_root" or query is deliveries.check_delivery
        )
