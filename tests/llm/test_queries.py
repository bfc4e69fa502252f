"""Test that the corpus jobs match their reference SQL and handle empty tables."""

import pytest

import corpus_pipeline
from oddslens.llm import queries
from oddslens.llm.tables import SCHEMAS
from tests.building import frame
from tests.comparing import assert_tables_equal, check_jobs_in_parallel, run_sql, sql_of

QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.embedding_clusters,
    queries.source_divergence,
]
QUERIES_WITHOUT_SQL = [
    queries.page_texts,
    queries.token_counts,
    queries.quality_scores,
    queries.mixture_rates,
    queries.language_model_scores,
    queries.toxicity_scores,
]


def test_jobs_match_reference_sql_on_sample_tables(spark, small):
    check_jobs_in_parallel(
        QUERIES_WITH_SQL,
        lambda job: assert_tables_equal(job(spark, small), run_sql(sql_of(job), small)),
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name, schema in SCHEMAS.items():
        frame(spark, schema, []).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_jobs_return_no_rows_on_empty_tables(spark, empty):
    def assert_empty_result(job):
        assert job(spark, empty).collect() == []

    check_jobs_in_parallel(
        [corpus_pipeline.run, *QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL],
        assert_empty_result,
    )
