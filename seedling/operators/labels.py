"""Top-quantile labels: is an entity in the later top 20% of its cohort?

The threshold is the exact linearly interpolated 0.8 quantile of the outcome,
rounded to 6 places (to drop interpolation noise) and truncated; ties at the
threshold are positive, so the positive share can exceed 20%. Spark's exact
``percentile`` keeps one counter per distinct value, which suits integer
outcomes such as star counts; ``approx_top_quantile`` covers cohorts whose
distinct values do not fit one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedling.operators.joins import join_by


def quantile_threshold(df: DataFrame, col: str, q: float = 0.8, by: list[str] | None = None) -> DataFrame:
    """``by..., threshold`` = floor(round(exact q-quantile, 6))."""
    by = by or []
    value = F.floor(F.round(F.percentile(F.col(col).cast("double"), F.lit(q)), 6)).cast("bigint")
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(value.alias("threshold"))


def label_top_quantile(
    df: DataFrame, outcome: str, q: float = 0.8, by: list[str] | None = None, label: str = "is_top20"
) -> DataFrame:
    """Adds ``threshold`` and ``label`` (1 when outcome >= threshold) to every row."""
    by = by or []
    thr = quantile_threshold(df, outcome, q, by)
    joined = join_by(df, F.broadcast(thr), by)
    return joined.withColumn(label, (F.col(outcome) >= F.col("threshold")).cast("int"))


def label_report(labelled: DataFrame, by: list[str] | None = None, label: str = "is_top20") -> DataFrame:
    """Rows, threshold, positives and positive share per group."""
    by = by or []
    grouped = labelled.groupBy(*by) if by else labelled.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("threshold").alias("threshold"),
        F.sum(label).cast("bigint").alias("positives"),
    ).withColumn("positive_share", F.col("positives") / F.col("rows"))


def approx_top_quantile(df: DataFrame, col: str, q: float = 0.8, rank_error: float = 0.005) -> DataFrame:
    """Integer threshold whose rank lies within ``rank_error * n`` of the exact q-quantile's rank.

    Uses Greenwald-Khanna ``percentile_approx`` with accuracy ``1/rank_error``,
    a bounded-memory summary merged across partitions. The approximate value is
    an order statistic, so its floor keeps the rank bound for integer data.
    """
    accuracy = int(round(1.0 / rank_error)) * 2
    thr = df.agg(
        F.floor(F.percentile_approx(F.col(col), F.lit(q), F.lit(accuracy))).cast("bigint").alias("threshold"),
        F.count(F.lit(1)).alias("rows"),
    )
    counted = df.crossJoin(F.broadcast(thr)).agg(
        F.first("threshold").alias("threshold"),
        F.count_if(F.col(col) >= F.col("threshold")).cast("bigint").alias("positives"),
        F.first("rows").alias("rows"),
    )
    return counted


def mature_outcomes(repos: DataFrame, outcomes: DataFrame, as_of: dt.date, min_age: int = 395) -> DataFrame:
    """Repositories at least ``min_age`` days old on ``as_of``, with the outcome that may label them.

    An observation counts when it has stars, falls on or before ``as_of`` and was made when the
    repository was ``min_age`` days old: earlier stars are unfinished growth. The latest one gives
    ``observed_at`` and ``stars``, both null when there is none. ``repos`` has one row per
    repository. Ages are whole days between UTC dates.
    """
    day = lambda c: F.floor(F.unix_seconds(c) / 86400)
    last_day = F.lit((as_of - dt.date(1970, 1, 1)).days)
    old = repos.select("repo_id", "full_name", "created_at", (last_day - day("created_at")).cast("int").alias("age_days"))
    old = old.filter(F.col("age_days") >= min_age)
    observed = outcomes.filter(F.col("stars").isNotNull() & (day("observed_at") <= last_day)).select("repo_id", "observed_at", "stars")
    usable = observed.join(old.select("repo_id", "created_at"), "repo_id").filter(day("observed_at") - day("created_at") >= min_age)
    latest = usable.groupBy("repo_id").agg(F.max(F.struct("observed_at", "stars")).alias("latest"))
    return old.join(latest, "repo_id", "left").select(*old.columns, "latest.observed_at", "latest.stars")
