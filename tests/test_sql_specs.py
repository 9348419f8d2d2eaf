"""Test that every query with a SQL spec returns the same result as its spec."""

import pytest

from beatledger.queries import discover_queries
from beatledger.sql_specs import spec_names, build_sql_spec
from tests.comparison import assert_matches_sql
from tests.samples import EXTRACTS

QUERIES_WITH_SPECS = [name for name in discover_queries() if name in spec_names()]


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
@pytest.mark.parametrize("extract", EXTRACTS)
def test_query_matches_sql_spec(result, extracts, name, extract):
    assert_matches_sql(result, extracts[extract], build_sql_spec(name))
