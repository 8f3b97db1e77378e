"""Jobs over the repository tables: early-window signals, outcomes and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import labels, ranking, windows
from seedling.session import materialise, run_folder
from seedling.sources.tables import distinct_repos, read_table


def entities(spark: SparkSession, base: str) -> DataFrame:
    """One row per repository."""
    return distinct_repos(read_table(spark, base, "repos"))


def window_event_count(spark: SparkSession, base: str, days: int = 30, cap: int | None = None) -> DataFrame:
    """Commits in each repository's first ``days`` days."""
    return windows.window_event_count(entities(spark, base), read_table(spark, base, "commits"), days, cap)


def window_typed_count(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Issues and pull requests opened in each repository's first days."""
    return windows.window_typed_count(entities(spark, base), read_table(spark, base, "issues"), days)


def window_distinct_actors(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Distinct commit authors in each repository's first days."""
    return windows.window_distinct_actors(entities(spark, base), read_table(spark, base, "commits"), days)


def window_distinct_actors_approx(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Estimated distinct early commit authors (HyperLogLog)."""
    return windows.window_distinct_actors_approx(entities(spark, base), read_table(spark, base, "commits"), days)


def asof_last_revision(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Latest commit at or before each repository's window end."""
    return windows.asof_last_revision(entities(spark, base), read_table(spark, base, "commits"), days)


def asof_document_signals(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """README signals at each repository's as-of revision."""
    return windows.asof_document_signals(
        entities(spark, base), read_table(spark, base, "commits"), read_table(spark, base, "revisions"), days
    )


def current_state_audit(spark: SparkSession, base: str) -> DataFrame:
    """All-time contributors and the latest README of each repository."""
    return windows.current_state_audit(
        entities(spark, base), read_table(spark, base, "commits"), read_table(spark, base, "revisions")
    )


def owner_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Owner account details of each repository."""
    return windows.owner_enrich(entities(spark, base), read_table(spark, base, "owners"))


def outcome_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Latest observed stars, forks and push time of each repository."""
    return windows.outcome_refresh(entities(spark, base), read_table(spark, base, "outcomes"))


def labelled_outcomes(spark: SparkSession, base: str, q: float = 0.8) -> DataFrame:
    """``repo_id, stars, threshold, is_top20`` from the refreshed star counts."""
    stars = outcome_refresh(spark, base).select("repo_id", F.col("current_stars").alias("stars"))
    return labels.label_top_quantile(stars, "stars", q)


def label_top_quantile(spark: SparkSession, base: str) -> DataFrame:
    """Top-20% label of each repository by later stars; the threshold and the positives go to a run folder as a report."""
    labelled = materialise(labelled_outcomes(spark, base).select("repo_id", "stars", "threshold", "is_top20"))
    labels.label_report(labelled).write.json(run_folder(spark, "label-report"))
    return labelled


def label_threshold_approx(spark: SparkSession, base: str, rank_error: float = 0.005) -> DataFrame:
    """Top-20% star threshold within a rank error, for very large cohorts."""
    stars = outcome_refresh(spark, base).select(F.col("current_stars").alias("stars"))
    return labels.approx_top_quantile(stars, "stars", 0.8, rank_error).select("threshold", "positives", "rows")


def early_activity(spark: SparkSession, base: str, days: int = 30, repos: DataFrame | None = None) -> DataFrame:
    """``repo_id, commits_30d, issues_30d, prs_30d, activity_30d`` per repository, of ``repos`` if given."""
    ents = repos if repos is not None else entities(spark, base)
    commits = windows.window_event_count(ents, read_table(spark, base, "commits"), days)
    typed = windows.window_typed_count(ents, read_table(spark, base, "issues"), days)
    return commits.join(typed, "repo_id").withColumn(
        "activity_30d", F.col("commits_30d") + F.col("issues_30d") + F.col("prs_30d")
    )


def labelled_activity(spark: SparkSession, base: str) -> DataFrame:
    """Early activity with the later top-20% label, one row per repository."""
    return early_activity(spark, base).join(labelled_outcomes(spark, base), "repo_id")


SIGNALS = ["commits", "issues", "prs", "activity"]


def _signal_rows(labelled: DataFrame, extra: list[str]) -> DataFrame:
    """One row per (repository, signal) with the signal value as score."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"{s}_30d").cast("double").alias("score")) for s in SIGNALS])
    )
    return labelled.select("repo_id", "is_top20", *extra, stacked.alias("_s")).select(
        "repo_id", "is_top20", *extra, "_s.signal", "_s.score"
    )


def materialised_activity(spark: SparkSession, base: str) -> DataFrame:
    """Labelled early activity, checkpointed: the ranking metrics read it several times, the event logs once."""
    return materialise(labelled_activity(spark, base))


def early_signal_baselines(spark: SparkSession, base: str) -> DataFrame:
    """How well each raw early signal ranks the later top 20% by stars."""
    rows = _signal_rows(materialised_activity(spark, base), [])
    report = ranking.ranking_report(rows, "is_top20", "score", "repo_id", ["signal"], short_groups="null")
    return report.select("signal", "rows", "positives", "auc", "ap", "p_at_10", "p_at_20")


def baselines_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Early-signal baselines within each raw language segment (null is its own segment)."""
    langs = entities(spark, base).select("repo_id", F.col("language").alias("segment"))
    rows = _signal_rows(materialised_activity(spark, base).join(langs, "repo_id"), ["segment"])
    report = ranking.ranking_report(rows, "is_top20", "score", "repo_id", ["segment", "signal"], short_groups="null")
    return report.select("segment", "signal", "rows", "positives", "auc", "ap", "p_at_10", "p_at_20")


def task_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, positives, rate, threshold, lowest positive stars and per-language counts of the labelled task."""
    lab = labelled_outcomes(spark, base).join(entities(spark, base).select("repo_id", "language"), "repo_id")
    lang = F.coalesce(F.col("language"), F.lit("unknown"))
    per_lang = lab.groupBy(lang.alias("_lang")).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.map_from_entries(F.collect_list(F.struct("_lang", "_n"))).alias("language_counts")
    )
    totals = lab.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_top20").cast("bigint").alias("positives"),
        F.first("threshold").alias("threshold"),
        F.min(F.when(F.col("is_top20") == 1, F.col("stars"))).alias("min_positive_stars"),
    )
    return totals.crossJoin(per_lang).select(
        "rows", "positives", (F.col("rows") - F.col("positives")).alias("negatives"),
        (F.col("positives") / F.col("rows")).alias("positive_rate"), "threshold", "min_positive_stars", "language_counts",
    )


def outcome_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Repositories per later star bucket, empty buckets included."""
    from seedling.operators.diagnostics import outcome_histogram as histogram

    return histogram(outcome_refresh(spark, base))
