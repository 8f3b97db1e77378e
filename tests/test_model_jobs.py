"""Models and the feature table they read, checked against independent solutions."""

import numpy as np

from seedling.operators import features, models


def test_columns_follow_the_saved_feature_list(spark):
    df = spark.createDataFrame([("x", 1, 7, 2)], "_full_name string, is_top20 int, other int, issues_30d long")
    wanted = ["commits_30d", "issues_30d", "prs_per_issue_30d"]
    assert features.schema_align(df, wanted).first().asDict() == {
        "_full_name": "x", "is_top20": 1, "commits_30d": 0, "issues_30d": 2, "prs_per_issue_30d": 0.0
    }
    assert features.schema_align(df, wanted, predict=True).columns == ["_full_name", *wanted]


def test_logistic_scores_are_at_the_optimum(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(300, 3))
    y = (x[:, 0] - x[:, 1] + random.normal(size=300) > 1).astype(int)
    rows = [(i, *map(float, values), int(label)) for i, (values, label) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "key long, a double, b double, c double, y int")
    scored = models.logistic_recipe()(df, ["a", "b", "c"], "y").score(df)
    found = [r["score"] for r in scored.orderBy("key").collect()]

    z = np.c_[(x - x.mean(axis=0)) / x.std(axis=0), np.ones(300)]
    weight = 150 / np.where(y == 1, y.sum(), 300 - y.sum())
    b, penalty = np.zeros(4), np.diag([1.0, 1, 1, 0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ b))
        b -= np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + penalty, z.T @ (weight * (p - y)) + penalty @ b)
    assert np.allclose(found, 1 / (1 + np.exp(-z @ b)), atol=1e-4)


def test_logistic_folds_are_fitted_together_in_few_jobs(spark):
    random = np.random.default_rng(9)
    x = random.normal(size=(300, 2)) * [1, 50] + [0, 1000]
    rows = [(i, float(a), float(b), 7.1, int(a + random.normal() > 1), i % 5) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "key long, a double, b double, same double, y int, fold int").cache()
    names = ["a", "b", "same"]
    spark.sparkContext.setJobGroup("logistic", "")
    held = {r["key"]: r["score"] for r in models.out_of_fold(df, names, "y", "key", models.logistic_recipe()).collect()}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("logistic")) < 30
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    alone = models.logistic_recipe()(df.filter("fold != 2"), names, "y").score(df.filter("fold = 2")).collect()
    assert len(held) == 300 and np.allclose([held[r["key"]] for r in alone], [r["score"] for r in alone], atol=1e-9)
    one_class = models.logistic_recipe()(df.filter("y = 1"), names, "y").score(df).select("score").distinct().collect()
    assert [r["score"] for r in one_class] == [1.0]
