"""Jobs that select a cohort and collect its point-in-time snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import cohort, labels, snapshot
from seedling.plans.activity import entities
from seedling.session import materialise, run_folder
from seedling.sources import snapshots
from seedling.sources.tables import read_table


def cohort_keyword_filter(spark: SparkSession, base: str) -> DataFrame:
    """Repositories matching the language, date, star and keyword filter."""
    out = cohort.keyword_filter(read_table(spark, base, "repos"), read_table(spark, base, "search_terms"))
    return out.select("repo_id", "full_name", "language", "stars", "keyword_rank")


def broad_candidates(spark: SparkSession, base: str) -> DataFrame:
    return cohort.broad_filter(read_table(spark, base, "repos"), read_table(spark, base, "search_terms"))


def cohort_broad_filter(spark: SparkSession, base: str) -> DataFrame:
    """Keyword selection with the broad TypeScript override."""
    return broad_candidates(spark, base).select("repo_id", "language", "stars", "keyword_rank", "policy")


def unseen_candidates(spark: SparkSession, base: str) -> DataFrame:
    seen = snapshots.seen_keys(read_table(spark, base, "snapshot_lines"))
    return cohort.exclude_seen(broad_candidates(spark, base), seen)


def cohort_exclude_seen(spark: SparkSession, base: str) -> DataFrame:
    """Candidates not collected before."""
    return unseen_candidates(spark, base).select("repo_id", "full_name", "keyword_rank", "policy")


def quota_cohort(spark: SparkSession, base: str, target: int = 500) -> DataFrame:
    return cohort.quota_sample(unseen_candidates(spark, base), target)


def cohort_quota_sample(spark: SparkSession, base: str, target: int = 500) -> DataFrame:
    """Top candidates per language up to the quota, cut to the target size."""
    return quota_cohort(spark, base, target).select("pick_rank", "repo_id", "language", "keyword_rank", "stars", "policy")


def cohort_age_window(
    spark: SparkSession, base: str, as_of: dt.date = dt.date(2025, 6, 30), min_age: int = 30, max_age: int = 45
) -> DataFrame:
    """Repositories aged ``min_age`` to ``max_age`` days on ``as_of``."""
    return cohort.age_window(entities(spark, base), as_of, min_age, max_age).select(
        "repo_id", "full_name", "created_at", "age_days"
    )


def label_maturity(spark: SparkSession, base: str, as_of: dt.date = dt.date(2026, 5, 30), min_age: int = 395) -> DataFrame:
    """Repositories old enough for their later stars to count as a label, with the observation that gives it."""
    return labels.mature_outcomes(entities(spark, base), read_table(spark, base, "outcomes"), as_of, min_age)


def snapshot_reject_report(spark: SparkSession, base: str) -> DataFrame:
    """What a collection could not assemble, and why; what it appended, per batch, policy and language."""
    picks, fetches = read_table(spark, base, "picks"), read_table(spark, base, "fetches")
    return snapshot.reject_report(materialise(snapshot.judged_picks(picks, fetches, entities(spark, base))))


def assemble_cohort(spark: SparkSession, base: str, picked: DataFrame, batch: str = "unknown", days: int = 30) -> DataFrame:
    """Snapshots of the picked repositories (``repo_id, policy, language``)."""
    tables = {name: read_table(spark, base, name) for name in ("commits", "issues", "revisions", "owners", "outcomes")}
    return snapshot.assemble(
        picked, entities(spark, base), tables["commits"], tables["issues"], tables["revisions"], tables["owners"],
        tables["outcomes"], days, batch,
    )


def collect_into(spark: SparkSession, base: str, target: str, batch: str = "unknown", target_size: int = 500) -> DataFrame:
    """Collect the quota cohort into ``target``, skipping names already there.

    The target is read first, so a restart assembles only what is missing.
    Writes the rejects and the per-batch, per-policy and per-language counts
    into a new folder of this run; returns the rows appended by this run.
    """
    picked, existing = quota_cohort(spark, base, target_size), snapshot.read_target(spark, target)
    if existing is not None:
        picked = picked.join(existing.select("full_name"), "full_name", "left_anti")
    # Assembled once: both the appended rows and the rejects are read from this checkpoint.
    built = materialise(assemble_cohort(spark, base, picked, batch))
    good, rejects = snapshot.split_rejects(built)
    _, appended = snapshot.append_new(spark, good, target)
    report = run_folder(spark, "collection-report")
    rejects.write.parquet(f"{report}/rejects")
    snapshot.collection_report(appended).write.json(f"{report}/counts")
    return appended


def snapshot_collect(spark: SparkSession, base: str, batch: str = "unknown") -> DataFrame:
    """First collection run into a new snapshot table."""
    target = f"{run_folder(spark, 'snapshot-collect')}/snapshots"
    return collect_into(spark, base, target, batch)


def resume_report(spark: SparkSession, target: str) -> DataFrame:
    """``full_name, copies, batch`` of a snapshot table."""
    return spark.read.parquet(target).groupBy("full_name").agg(
        F.count(F.lit(1)).alias("copies"), F.first("batch").alias("batch")
    )
