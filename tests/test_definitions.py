"""Check every exact query against its SQL definition on typical, edge-case and empty tables."""

from tests.definitions import SQL_DEFINITIONS
from tests.support import assert_same_table, runs


@runs(*SQL_DEFINITIONS)
def test_query_matches_sql_definition(query, dataset, outcome):
    assert_same_table(outcome.result, dataset.sql(SQL_DEFINITIONS[query]))
