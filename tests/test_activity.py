"""Early-window signals, outcomes, labels and baselines against reference SQL."""

import pytest

from seedling.plans import activity, activity_sql
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("window_event_count", ["repo_id"]),
    ("window_typed_count", ["repo_id"]),
    ("window_distinct_actors", ["repo_id"]),
    ("asof_last_revision", ["repo_id"]),
    ("owner_enrich", ["repo_id"]),
    ("outcome_refresh", ["repo_id"]),
    ("label_top_quantile", ["repo_id"]),
    ("outcome_histogram", ["bucket"]),
    ("early_signal_baselines", ["signal"]),
    ("baselines_by_language", ["segment", "signal"]),
    ("task_summary", []),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_reference_sql(spark, sf, name, key):
    job = getattr(activity, name)
    sql = getattr(activity_sql, name.upper() + "_SQL")
    assert_same(job(spark, sf), duckdb_result(sf, sql), key)


def test_embedding_lookup_matches_reference_sql(spark, sf):
    from seedling.plans import embeddings

    assert_same(embeddings.embedding_lookup(spark, sf), duckdb_result(sf, activity_sql.EMBEDDING_LOOKUP_SQL), ["repo_id"])
