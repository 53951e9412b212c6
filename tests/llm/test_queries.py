"""Test the queries on edge-case corpora and against their reference SQL."""

import pytest

from lakedeps.llm import plain_sql, queries
from lakedeps.session import run_concurrently
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None] * 8], ids=["odd", "all null"]
)
def test_every_document_gets_a_result_without_nulls(spark, tmp_path, texts):
    corpus = write_corpus(tmp_path, texts)
    per_document_queries = [
        queries.document_shards,
        queries.toxicity_scores,
        queries.model_scores,
        queries.packed_documents,
        queries.document_languages,
        queries.similar_documents,
    ]

    def collect_non_null_result_ids(query) -> set[int]:
        return {
            row.doc_id
            for row in query(spark, corpus).drop("grown_shard").dropna().collect()
        }

    assert run_concurrently(
        spark, collect_non_null_result_ids, per_document_queries
    ) == [set(range(len(texts)))] * len(per_document_queries)
    assert_matches_sql(
        queries.benchmark_leaks(spark, corpus), corpus, plain_sql.BENCHMARK_LEAKS_SQL
    )


def test_exact_queries_match_reference_sql_on_sample_data(spark, snapshot):
    assert_matches_sql(
        queries.similar_documents(spark, snapshot),
        snapshot,
        plain_sql.SIMILAR_DOCUMENTS_SQL,
    )
    assert_matches_sql(
        queries.benchmark_leaks(spark, snapshot),
        snapshot,
        plain_sql.BENCHMARK_LEAKS_SQL,
    )
