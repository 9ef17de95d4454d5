"""Tests that every job with a reference SQL query matches that query on edge-case data."""

import pytest

from tests.support import assert_same_rows
from topcut import plain_sql
from topcut.plans.registry import JOBS


@pytest.mark.parametrize("name", [name for name in JOBS if plain_sql.exists(name)])
def test_job_matches_reference_sql(spread_out, awkward, name):
    actual = JOBS[name](spread_out, awkward.path).toArrow()
    expected = awkward.sql(plain_sql.build_statement(name))
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
