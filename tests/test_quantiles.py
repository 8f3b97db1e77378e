"""Exact quantiles by rank against Spark's own exact percentile, and the report beside the top-quantile label."""

import glob

from pyspark.sql import functions as F

from seedling.operators.diagnostics import feature_quantiles
from seedling.operators.ranking import exact_quantiles
from seedling.plans import activity
from seedling.session import checkpoint_root


def test_quantiles_match_percentile(spark):
    rows = [(g, None if i % 11 == 0 else float(i * 37 % 101) / 7) for g, n in (("a", 400), ("b", 3), (None, 50)) for i in range(n)]
    df = spark.createDataFrame([*rows, ("none", None)], "g string, v double")
    qs = [0.0, 0.4, 0.5, 0.9, 1.0]
    found = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "v", qs, ["g"]).collect()}
    expected = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(q) for q in qs])).alias("q")).collect()}
    assert found.pop("none") == [None] * 5 and expected.pop("none") is None
    assert found.keys() == expected.keys()
    for group, values in expected.items():
        assert all(abs(a - b) < 1e-12 for a, b in zip(found[group], values, strict=True))


def test_features_without_values_keep_their_row(spark):
    empty = spark.createDataFrame([], "x double, y int")
    assert sorted(map(tuple, feature_quantiles(empty, ["x", "y"]).collect())) == [("x", None, None, None), ("y", None, None, None)]


def test_label_report_counts_the_positives(spark, tiny):
    labelled = activity.label_top_quantile(spark, tiny)
    path = checkpoint_root(spark).removeprefix("file:") + "/runs/label-report-*"
    reports = [spark.read.json(p).first() for p in glob.glob(path)]
    positives = labelled.filter("is_top20 = 1").count()
    assert any(r["positives"] == positives and r["rows"] == labelled.count() for r in reports)
