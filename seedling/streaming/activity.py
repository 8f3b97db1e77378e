"""Early-window commit, issue and PR counts maintained from late, out-of-order event streams.

Commits and issues stream in; repositories are a static table. Each event is joined to its
repository's window, events outside the window are dropped first, repeats are removed with
streaming deduplication (its state holds only in-window event keys), and the rest is counted.

The counts are one catalog table with one row per repository. Every micro-batch writes them
whole to a new folder, then points the table there, so readers see either the old counts or the
new ones. A replayed batch writes the same counts once more. Nothing is ever deleted: folders of
earlier batches can go when nobody reads them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators.windows import window_bounds

COUNTS = ["commits_30d", "issues_30d", "prs_30d"]
#: A repository's events are dealt to so many tasks where they meet its window.
SPREAD = 16


def event_stream(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """One stream of ``repo_id, kind, item, at`` from the commit and issue streams."""
    c = commits.select("repo_id", F.lit("commit").alias("kind"), F.col("sha").alias("item"), F.col("committed_at").alias("at"))
    i = issues.select(
        "repo_id",
        F.when(F.col("pull_request").isNotNull(), F.lit("pr")).otherwise(F.lit("issue")).alias("kind"),
        F.col("issue_id").cast("string").alias("item"),
        F.col("created_at").alias("at"),
    )
    return c.unionByName(i)


def window_counts_stream(events: DataFrame, entities: DataFrame, days: int = 30) -> DataFrame:
    """Streaming per-repository counts of distinct in-window commits, issues and PRs."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    bounds = window_bounds(entities, days).select("repo_id", "window_since", "window_until", parts)
    dealt = events.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(SPREAD)).cast("int"))
    inside = dealt.join(bounds, ["repo_id", "part"]).filter(
        (F.col("at") >= F.col("window_since")) & (F.col("at") <= F.col("window_until"))
    )
    distinct = inside.dropDuplicates(["repo_id", "kind", "item"])
    return distinct.groupBy("repo_id").agg(
        F.count_if(F.col("kind") == "commit").cast("bigint").alias("commits_30d"),
        F.count_if(F.col("kind") == "issue").cast("bigint").alias("issues_30d"),
        F.count_if(F.col("kind") == "pr").cast("bigint").alias("prs_30d"),
    )


def run_window_counts(counts: DataFrame, entities: DataFrame, table: str, folder: str, checkpoint: str) -> None:
    """Bring the catalog table ``table`` up to date with everything available now.

    Its rows are those of ``entities``, with 0 for repositories without in-window events, and lie under ``folder``.
    A session whose catalog does not know the table yet finds its last version there.
    """
    spark = counts.sparkSession

    def point_to(path: str) -> None:
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path, "parquet")

    def publish(found: DataFrame, batch: int) -> None:
        path = f"{folder}/batch={batch}/attempt=a{uuid.uuid4().hex}"
        entities.select("repo_id").join(found, "repo_id", "left").fillna(0, COUNTS).write.parquet(path)
        point_to(path)

    query = (
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(publish).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not spark.catalog.tableExists(table):
        last = _last_version(spark, folder)
        if last:
            point_to(last)
        else:  # no event has ever come
            publish(spark.createDataFrame([], "repo_id long, " + ", ".join(f"{c} long" for c in COUNTS)), -1)


def _last_version(spark: SparkSession, folder: str) -> str | None:
    try:
        written = spark.read.parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = written.agg(F.max(F.struct("batch", "attempt"))).first()[0]
    return last and f"{folder}/batch={last['batch']}/attempt={last['attempt']}"
