"""Jobs that split and weight the repository cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import splits
from seedling.plans import activity


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five stratified folds of the labelled repositories."""
    lab = activity.label_top_quantile(spark, base).select("repo_id", "is_top20")
    return splits.stratified_folds(lab, "repo_id", "is_top20", k, seed).select("repo_id", "is_top20", "fold")


def random_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five equal folds of the repositories, regardless of class."""
    ents = activity.entities(spark, base).select("repo_id")
    return splits.random_folds(ents, "repo_id", k, seed).select("repo_id", "fold")


def chronological_split(spark: SparkSession, base: str) -> DataFrame:
    """Earliest 80% of repositories by creation time train, the rest test."""
    ents = activity.entities(spark, base).select("repo_id", "created_at")
    return splits.chronological_split(ents, "created_at", "repo_id").select("repo_id", "part", "split_at")


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced and fixed class weights of every labelled repository."""
    lab = activity.label_top_quantile(spark, base).select("repo_id", "is_top20")
    return splits.class_weights(lab, "is_top20").select("repo_id", "is_top20", "weight", "fixed_weight")


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Early counts as z-scores fitted on the chronological training rows."""
    counts = activity.early_activity(spark, base).select("repo_id", "commits_30d", "issues_30d", "prs_30d")
    parts = chronological_split(spark, base).select("repo_id", "part")
    rows = counts.join(parts, "repo_id")
    z = splits.standardize(rows, ["commits_30d", "issues_30d", "prs_30d"], F.col("part") == "train", "_z")
    return z.select(
        "repo_id", F.col("commits_30d_z").alias("commits_z"), F.col("issues_30d_z").alias("issues_z"),
        F.col("prs_30d_z").alias("prs_z"),
    )
