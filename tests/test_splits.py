"""Splits, weights and standardisation: reference SQL where the answer is fixed, properties for folds."""

import pytest
from pyspark.sql import functions as F

from seedling.operators import splits as ops
from seedling.plans import splits, splits_sql
from tests.oracle import assert_same, duckdb_result

CASES = [("chronological_split", ["repo_id"]), ("class_weights", ["repo_id"]), ("standardize", ["repo_id"])]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_reference_sql(spark, sf, name, key):
    assert_same(getattr(splits, name)(spark, sf), duckdb_result(sf, getattr(splits_sql, name.upper() + "_SQL")), key)


def test_stratified_folds_balance_each_class(spark, sf):
    folds = splits.stratified_folds(spark, sf)
    assert folds.count() == folds.select("repo_id").distinct().count()
    sizes = folds.groupBy("is_top20", "fold").count().collect()
    by_label = {}
    for r in sizes:
        assert 0 <= r["fold"] < 5
        by_label.setdefault(r["is_top20"], []).append(r["count"])
    for counts in by_label.values():
        assert max(counts) - min(counts) <= 1


def test_random_folds_are_equal_sized(spark, sf):
    folds = splits.random_folds(spark, sf)
    counts = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_folds_do_not_depend_on_partitioning(spark, sf):
    a = splits.stratified_folds(spark, sf)
    # The same rows spread over many partitions in another order must get the same folds.
    rows = a.select("repo_id", "is_top20").repartition(13).orderBy(F.rand(3))
    b = ops.stratified_folds(rows, "repo_id", "is_top20", 5, 42)
    assert a.join(b.withColumnRenamed("fold", "fold_b"), "repo_id").filter("fold <> fold_b").count() == 0
