"""Hot keys are spread over several tasks without changing any result."""

from pyspark.sql import functions as F

from seedling.operators import joins, ranking, windows
from seedling.plans import activity
from seedling.sources.tables import read_table


def test_salted_join_equals_plain_join(spark, sf):
    ents = activity.entities(spark, sf)
    commits = read_table(spark, sf, "commits")
    # A tiny per-task budget makes every busy repository hot, so the salted path carries most rows.
    hot = joins.hot_keys(commits.select("repo_id"), "repo_id", rows_per_task=5)
    assert hot.count() > 0
    salted = windows.commit_signals(ents, commits, rows_per_task=5)
    plain = windows.commit_signals(ents, commits)
    cols = ["repo_id", "commits_30d", "contributors_30d", "readme_ref_sha", "contributors", "latest_sha"]
    assert salted.select(cols).exceptAll(plain.select(cols)).count() == 0
    assert plain.select(cols).exceptAll(salted.select(cols)).count() == 0


def test_salts_split_a_hot_key(spark):
    # Made-up events: key 1 holds 40 rows, key 2 holds 1.
    events = spark.createDataFrame([(1, f"e{i}") for i in range(40)] + [(2, "x")], "k bigint, item string")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, name string")
    joined = joins.split_hot_join(events, dim, "k", rows_per_task=10, spread_by=["item"])
    assert joined.count() == 41
    assert joined.groupBy("k").agg(F.count_distinct("item").alias("n")).orderBy("k").collect()[0]["n"] == 40


def test_a_large_group_is_ranked_in_many_tasks(spark):
    """One of two labels holds nearly all rows; whether cut points are broadcast is decided while the job runs."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "20"}
    rows = spark.range(20_000).select((F.col("id") % 50 == 0).cast("int").alias("label"), (F.col("id") * 7919 % 20_011).alias("h"), F.lit(1).alias("one"))
    before = {k: spark.conf.get(k) for k in settings}
    for threshold in ("10MB", "-1"):
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", threshold)
            ranked = ranking.cumulative_before(rows, ["label"], "h", ["one"])
            in_task = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
            wrong = ranked.groupBy("label").agg(F.max("one_before").alias("last"), F.count_distinct("one_before").alias("n")).filter("last + 1 <> n")
            assert max(in_task) < 4_000 and wrong.count() == 0
        finally:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
            for k, v in before.items():
                spark.conf.set(k, v)
