"""Cross-validation invariants: one held-out score per row, planted signal found, shuffled labels near chance."""

import numpy as np
from pyspark.sql import functions as F

from seedling.operators import features as feat
from seedling.operators import models, ranking, splits
from seedling.plans import snapshots


def test_every_row_gets_one_held_out_score(spark, sf):
    table = snapshots.feature_table(spark, sf)
    folded = splits.stratified_folds(table, "line_id", feat.LABEL, 5, 42).cache()
    oof = models.out_of_fold(folded, feat.FEATURES, feat.LABEL, "line_id", models.forest_recipe(num_trees=10, max_depth=8))
    joined = oof.join(folded.select("line_id", F.col("fold").alias("own_fold")), "line_id")
    assert oof.count() == folded.count() == oof.select("line_id").distinct().count()
    assert joined.filter(F.col("fold") != F.col("own_fold")).count() == 0
    metrics = {(r["metric"]): r["mean"] for r in models.cv_metrics(oof, feat.LABEL, "line_id").collect()}
    assert all(0.0 <= v <= 1.0 for v in metrics.values())
    assert metrics["auc"] > 0.5


def test_planted_signal_is_found_and_noise_is_not(spark):
    # Made-up rows: the label follows feature a; feature b is noise. A second label is shuffled.
    rng = np.random.default_rng(11)
    a = rng.normal(size=600)
    b = rng.normal(size=600)
    y = (a + rng.normal(scale=0.3, size=600) > 0).astype(int)
    shuffled = rng.permutation(y)
    rows = [(i, float(a[i]), float(b[i]), int(y[i]), int(shuffled[i])) for i in range(600)]
    df = spark.createDataFrame(rows, "key bigint, a double, b double, y int, noise int")
    for label, low, high in (("y", 0.85, 1.0), ("noise", 0.35, 0.65)):
        folded = splits.stratified_folds(df, "key", label, 5, 42).cache()
        oof = models.out_of_fold(folded, ["a", "b"], label, "key", models.logistic_recipe())
        auc = ranking.auc_ap(oof, label, "score", ["fold"]).agg(F.avg("auc")).first()[0]
        assert low <= auc <= high, (label, auc)
