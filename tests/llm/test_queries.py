from __future__ import annotations

import duckdb
import pytest

from homeward.llm import queries
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import read_sample_rows, write_corpus

QUERIES = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.source_mix,
    queries.nearest_vectors,
    queries.piece_ids,
    queries.page_texts,
    queries.archived_pages,
    queries.license_findings,
    queries.similar_documents,
    queries.phrase_collocations,
]
SQL_BY_QUERY = {
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.phrase_collocations: queries.PHRASE_COLLOCATIONS_SQL,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_results(spark, tmp_path, request, query):
    if query is queries.piece_ids:
        request.getfixturevalue("tokenizer_files")
    assert rows_of(query(spark, write_corpus(spark, tmp_path))) == []


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query):
    tables = {
        name: read_sample_rows(data_dir, name)
        for name in ("pages", "embeddings", "documents")
    }
    augmented_tables = {
        name: [*rows, (9000,), (9050, *rows[0][1:])] for name, rows in tables.items()
    }
    augmented_tables["documents"] += [
        (9100, "One two three four five six; two three, É É É\n" * 120)
    ]
    result_df = query(spark, write_corpus(spark, tmp_path, **augmented_tables))
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tmp_path}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result_df.columns == list(expected.columns)
        assert_same_rows(rows_of(result_df), expected.fetchall())
