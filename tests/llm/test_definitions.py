"""Test text queries against their reference SQL. All documents and credentials here are synthetic test data."""

import pytest

from cotaste.llm import queries, queries_sql
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, write_parquet_table
from tests.support import assert_same_table, run_sql, runs

SQL_DEFINITIONS = {
    queries.document_secrets: queries_sql.DOCUMENT_SECRETS,
    queries.source_roots: queries_sql.SOURCE_ROOTS,
}
TEXTS_WITH_SECRETS = [
    "0badc0de" * 3,
    f"é🙂 Token = '{'0badc0de' * 3}' secret:short AKIA{'MADEUP00' * 2}",
    "db://me:mädeup@x",
]
EDGE_CASE_DOCUMENTS = [
    (doc_id, text, None, [None, "", "hot", "hot", f"é{doc_id}"][doc_id % 5], None)
    for doc_id, text in enumerate((EDGE_CASE_TEXTS + TEXTS_WITH_SECRETS) * 10, -20)
]


@runs(*SQL_DEFINITIONS)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_table(
        query(spark, medium_dir), run_sql(medium_dir, SQL_DEFINITIONS[query])
    )


@runs(*SQL_DEFINITIONS)
@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, query, docs):
    data_dir = write_parquet_table(
        spark, tmp_path / "documents.parquet", docs, DOCUMENT_SCHEMA
    )
    assert_same_table(query(spark, data_dir), run_sql(data_dir, SQL_DEFINITIONS[query]))
