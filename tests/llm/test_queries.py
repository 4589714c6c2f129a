"""Tests for the named corpus queries against reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.llm import queries
from tests.llm.corpus import write_corpus
from tests.support import assert_matches_sql, run_sql

REFERENCE_SQL_BY_QUERY = {
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.exact_dedup: queries.EXACT_DEDUP_SQL,
    queries.warc_round_trip: queries.WARC_ROUND_TRIP_BASE_SQL,
    queries.decontamination: queries.DECONTAMINATION_SQL,
    queries.near_dedup: queries.NEAR_DEDUP_SQL,
    queries.license_scan: queries.LICENSE_SCAN_BASE_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.language_id,
    queries.byte_bpe_round_trip,
    queries.html_extraction,
    queries.secret_scan,
]


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql_on_sample_tables(spark, sample_dir, query):
    result_df = query(spark, sample_dir).select(
        run_sql(sample_dir, REFERENCE_SQL_BY_QUERY[query]).columns
    )
    assert_matches_sql(result_df, sample_dir, REFERENCE_SQL_BY_QUERY[query])


def test_empty_tables_give_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    all_queries = [*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_SQL]
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda query: query(spark, corpus_dir).collect(), all_queries
        )
    assert list(results) == [[]] * 10
