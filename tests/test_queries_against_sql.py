"""Compare each query that has an exactly defined result with an independent SQL reference implementation."""

from __future__ import annotations

from importlib import import_module

import pytest

from cohortlab.queries import catalog
from tests.support import assert_same_table, run_sql

QUERIES = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert len(expected) > 0
    assert_same_table(QUERIES[name](spark, data_dir), expected)
