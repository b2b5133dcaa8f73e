"""Test queries against their reference SQL, and run every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_tables_equal
from tests.llm.corpora import TABLE_SCHEMAS
from tickerloom.llm import queries, statements

SQL_BY_JOB = {
    queries.nearest_vectors: statements.NEAREST_VECTORS_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_components: statements.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.repeated_lines: statements.REPEATED_LINES_SQL,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.minhash_components: statements.MINHASH_COMPONENTS_SQL,
    queries.importance_sample: statements.IMPORTANCE_SAMPLE_SQL,
}
JOBS_WITHOUT_SQL = (
    corpus_pipeline.run,
    queries.token_record_digests,
    queries.packed_documents,
    queries.predicted_languages,
    queries.personal_data_spans,
    queries.quality_scores,
)


@pytest.mark.parametrize("query", SQL_BY_JOB)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = pa.table(connection.sql(SQL_BY_JOB[query]))
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, str(sample)), expected)


def test_empty_tables_give_empty_results(spark, make_corpus):
    corpus_dir = make_corpus()
    all_jobs = [*JOBS_WITHOUT_SQL, *SQL_BY_JOB]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda job: job(spark, corpus_dir).collect(), all_jobs))
    assert results == [[]] * len(all_jobs)
