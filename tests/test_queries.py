"""Check each predefined query against its reference SQL."""

import pytest

from shoptally.plans import audience, audits, ingest, jobs, products, sessions, traffic
from tests.compare import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (audience, audits, ingest, jobs, products, sessions, traffic)
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_root, odd_dir, query, sql):
    for data_dir in (odd_dir, str(data_root / "sf0.001")):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)
