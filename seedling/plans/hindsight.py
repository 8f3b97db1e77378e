"""Jobs that look back: stored snapshots, past shortlists and early signals against what the logs show later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import hindsight, labels, windows
from seedling.plans import snapshots
from seedling.plans.activity import early_activity, entities
from seedling.plans.cohort import label_maturity
from seedling.session import materialise, run_folder
from seedling.sources.tables import read_table


def snapshot_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Stored early counts against the event logs, per batch and field.

    Counts above the true ones hint at events from outside the window. Every differing line goes to a run folder
    with its stored and its true value. A name that several repositories share means the smallest ``repo_id``.
    """
    records = materialise(snapshots.records(spark, base).select("line_id", "full_name", "batch", *hindsight.EARLY_COUNTS))
    listed = read_table(spark, base, "repos").join(records.select("full_name").distinct(), "full_name", "left_semi")
    repos = materialise(
        listed.groupBy("full_name").agg(F.min(F.struct("repo_id", "created_at")).alias("repo")).select("full_name", "repo.*")
    )
    commits = windows.commit_signals(repos, read_table(spark, base, "commits")).select("repo_id", "commits_30d", "contributors_30d")
    typed = windows.window_typed_count(repos, read_table(spark, base, "issues"))
    truth = repos.join(commits, "repo_id").join(typed, "repo_id")
    compared = materialise(hindsight.compare_counts(records, truth))
    compared.filter("verdict IN ('above', 'below')").write.parquet(f"{run_folder(spark, 'snapshot-reconcile')}/differences")
    return hindsight.count_verdicts(compared)


def shortlist_followup(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """For every past month, whether its most active young repositories later gained more stars than the rest."""
    mature = materialise(label_maturity(spark, base).filter("stars IS NOT NULL").select("repo_id", "created_at", "stars"))
    active = early_activity(spark, base, repos=mature).select("repo_id", "activity_30d")
    rows = mature.select("repo_id", hindsight.creation_month("created_at").alias("cohort"), "stars").join(active, "repo_id")
    return hindsight.shortlist_followup(materialise(labels.label_top_quantile(materialise(rows), "stars", by=["cohort"])), size)


def maintenance_outlook(spark: SparkSession, base: str, as_of: dt.date = dt.date(2026, 5, 30)) -> DataFrame:
    """Whether early contributors and pull requests foretell that a repository is maintained in its second year."""
    return hindsight.maintenance_outlook(
        entities(spark, base), read_table(spark, base, "commits"), read_table(spark, base, "issues"), as_of
    )
