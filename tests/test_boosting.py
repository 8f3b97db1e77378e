"""Boosted trees: one job for all rounds and folds, the same model from one task or many, and held-out scores."""

import numpy as np
import pytest

from seedling.operators import boosting, models


def _table(spark, n, seed):
    """Made-up rows whose label follows two of three features."""
    random = np.random.default_rng(seed)
    x = random.integers(0, 20, (n, 3))
    rows = [(i, *map(int, r), int(r[0] + r[1] / 2 + random.normal(0, 2) > 18), i % 3) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "key long, a long, b long, c long, y int, fold int").cache()


def test_tasks_that_share_the_rows_fit_the_same_model_in_few_jobs(spark, monkeypatch):
    table, names, found = _table(spark, 900, 5), ["a", "b", "c"], []
    for most in (900, 450):
        monkeypatch.setattr(boosting, "TASK_ROWS", most)
        spark.sparkContext.setJobGroup(f"boosting-{most}", "")
        fitted = models.boosted_recipe(rounds=4, rate=0.5, depth=2)(table, names, "y")
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{most}")) < 10
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        found.append([r["score"] for r in fitted.score(table).orderBy("key").collect()])
        assert sum(fitted.importances()) == pytest.approx(1) and np.argmax(fitted.importances()) == 0
    assert np.allclose(*found, atol=1e-6)


def test_boosting_follows_numbers_and_scores_held_out_rows(spark):
    table, names = _table(spark, 900, 6), ["a", "b", "c"]
    held = models.out_of_fold(table, names, "y", "key", models.boosted_recipe(rounds=40)).toPandas()
    assert sorted(held["key"]) == list(range(900)) and held["score"].between(0, 1).all()
    assert held[held["y"] == 1]["score"].mean() > held[held["y"] == 0]["score"].mean() + 0.4
    numbers = table.selectExpr("key", "a", "b", "c", "a * b + 0.0D as y")
    scored = models.boosted_regressor_recipe()(numbers, names, "y").score(numbers, "regressor").toPandas()
    assert ((scored["score"] - scored["y"]) ** 2).mean() < 0.02 * scored["y"].var()


def test_boosted_scores_match_an_independent_implementation(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    table, names = _table(spark, 900, 7), ["a", "b", "c"]
    weighted = VectorAssembler(inputCols=names, outputCol="features").transform(table).selectExpr("*", "IF(y = 1, 4.0D, 1.0D) AS w").cache()
    other = GBTClassifier(labelCol="y", weightCol="w", maxIter=10, stepSize=0.05, maxDepth=4, seed=1).fit(weighted).transform(weighted)
    expected = [r[0] for r in other.orderBy("key").select(vector_to_array("probability")[1]).collect()]
    found = [r["score"] for r in models.boosted_recipe(rounds=10)(table, names, "y").score(table).orderBy("key").collect()]
    assert np.allclose(found, expected, atol=0.01)
