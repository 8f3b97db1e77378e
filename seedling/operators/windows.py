"""Point-in-time joins: what was known about each entity at the end of its first days.

* interval joins: events in ``[created_at, created_at + days]`` per entity
  (commits, issues and pull requests, distinct authors);
* a backward as-of join: the latest commit at or before the cutoff, with no
  lower bound, and the README document at that revision;
* dimension lookups: owner account, latest outcome observation.

Every per-entity aggregate is computed from the event log *before* it meets the
other per-entity tables, so each skewed log is shuffled once, partially
aggregated, and joined back at one row per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedling.functions.text import author_identity, decode_base64_text, document_signals
from seedling.operators.joins import DEFAULT_ROWS_PER_TASK, split_hot_join


def window_bounds(entities: DataFrame, days: int = 30, key: str = "repo_id", created: str = "created_at") -> DataFrame:
    """``key, created_at, window_since, window_until`` with both ends inclusive."""
    return entities.select(
        F.col(key),
        F.col(created).alias("created_at"),
        F.col(created).alias("window_since"),
        (F.col(created) + F.make_dt_interval(F.lit(days))).alias("window_until"),
    )


def _in_window(ts: str) -> F.Column:
    return (F.col(ts) >= F.col("window_since")) & (F.col(ts) <= F.col("window_until"))


def commit_signals(
    entities: DataFrame,
    commits: DataFrame,
    days: int = 30,
    contributor_cap: int = 100,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """All commit-derived signals of each entity in one pass over the commit log.

    Columns: ``repo_id, commits_30d, contributors_30d, readme_ref_sha, ref_at,
    contributors, latest_sha, latest_at``. Unreferenced columns are pruned by
    Catalyst, so callers that need one signal pay for one.
    """
    bounds = window_bounds(entities, days)
    events = commits.select(
        "repo_id",
        "sha",
        "committed_at",
        author_identity(F.col("login"), F.col("email"), F.col("author_name")).alias("identity"),
    )
    joined = split_hot_join(events, bounds, "repo_id", rows_per_task=rows_per_task, spread_by=["sha"])
    inside = _in_window("committed_at")
    by_cutoff = F.col("committed_at") <= F.col("window_until")
    stamp = F.struct(F.col("committed_at").alias("at"), F.col("sha").alias("sha"))
    agg = joined.groupBy("repo_id").agg(
        F.count_distinct(F.when(inside, F.col("sha"))).alias("commits_30d"),
        F.count_distinct(F.when(inside, F.col("identity"))).alias("contributors_30d"),
        F.max(F.when(by_cutoff, stamp)).alias("_ref"),
        F.count_distinct(F.col("identity")).alias("_contributors_all"),
        F.max(stamp).alias("_latest"),
    )
    signals = agg.select(
        "repo_id",
        "commits_30d",
        "contributors_30d",
        F.col("_ref.sha").alias("readme_ref_sha"),
        F.col("_ref.at").alias("ref_at"),
        F.least(F.col("_contributors_all"), F.lit(contributor_cap)).alias("contributors"),
        F.col("_latest.sha").alias("latest_sha"),
        F.col("_latest.at").alias("latest_at"),
    )
    return (
        entities.select("repo_id")
        .join(signals, "repo_id", "left")
        .fillna(0, ["commits_30d", "contributors_30d", "contributors"])
    )


def window_event_count(entities: DataFrame, commits: DataFrame, days: int = 30, cap: int | None = None) -> DataFrame:
    """Distinct commits per entity in its first ``days`` days; 0 when none."""
    out = commit_signals(entities, commits, days).select("repo_id", "commits_30d")
    if cap is not None:
        out = out.withColumn("commits_30d", F.least("commits_30d", F.lit(cap)))
    return out


def window_distinct_actors(entities: DataFrame, commits: DataFrame, days: int = 30) -> DataFrame:
    """Distinct commit authors per entity in its first days; 0 when none."""
    return commit_signals(entities, commits, days).select("repo_id", "contributors_30d")


def window_distinct_actors_approx(entities: DataFrame, commits: DataFrame, days: int = 30, lg_k: int = 14) -> DataFrame:
    """Estimated distinct early authors from one HyperLogLog sketch per repository.

    With ``2**14`` registers small counts are exact in practice and large ones well inside a 5% error.
    """
    bounds = window_bounds(entities, days)
    events = commits.select(
        "repo_id",
        "committed_at",
        author_identity(F.col("login"), F.col("email"), F.col("author_name")).alias("identity"),
    )
    joined = split_hot_join(events, bounds, "repo_id", spread_by=["identity", "committed_at"]).filter(_in_window("committed_at"))
    agg = joined.groupBy("repo_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("identity", lg_k)).alias("contributors_30d"))
    return entities.select("repo_id").join(agg, "repo_id", "left").fillna(0, ["contributors_30d"])


def window_typed_count(entities: DataFrame, issues: DataFrame, days: int = 30) -> DataFrame:
    """Issues and pull requests opened in each entity's first days, split by kind."""
    bounds = window_bounds(entities, days)
    events = issues.select(
        "repo_id", "issue_id", "created_at", F.col("pull_request").isNotNull().alias("is_pr")
    ).withColumnRenamed("created_at", "opened_at")
    joined = split_hot_join(events, bounds, "repo_id", spread_by=["issue_id"])
    inside = _in_window("opened_at")
    agg = joined.groupBy("repo_id").agg(
        F.count_distinct(F.when(inside & ~F.col("is_pr"), F.col("issue_id"))).alias("issues_30d"),
        F.count_distinct(F.when(inside & F.col("is_pr"), F.col("issue_id"))).alias("prs_30d"),
    )
    return entities.select("repo_id").join(agg, "repo_id", "left").fillna(0, ["issues_30d", "prs_30d"])


def asof_last_revision(entities: DataFrame, commits: DataFrame, days: int = 30) -> DataFrame:
    """Latest commit at or before each entity's window end; ties to the greatest sha."""
    return commit_signals(entities, commits, days).select("repo_id", "readme_ref_sha", "ref_at")


def document_at(refs: DataFrame, revisions: DataFrame, sha_col: str, prefix: str = "", suffix: str = "") -> DataFrame:
    """README signals of the revision named by ``sha_col`` per entity; missing gives 0/false.

    The content is decoded only for the joined rows.
    """
    docs = revisions.select("repo_id", F.col("sha").alias(sha_col), "content")
    joined = refs.select("repo_id", sha_col).join(docs, ["repo_id", sha_col], "left")
    text = decode_base64_text(F.col("content"))
    return joined.select("repo_id", *document_signals(text, prefix, suffix))


def asof_document_signals(entities: DataFrame, commits: DataFrame, revisions: DataFrame, days: int = 30) -> DataFrame:
    """README presence, length, image and demo-link flags at the as-of revision."""
    refs = asof_last_revision(entities, commits, days)
    return document_at(refs, revisions, "readme_ref_sha", suffix="_30d")


def current_state_audit(entities: DataFrame, commits: DataFrame, revisions: DataFrame, contributor_cap: int = 100) -> DataFrame:
    """The same signals with no cutoff: all-time contributors (capped) and the latest README."""
    sig = commit_signals(entities, commits, contributor_cap=contributor_cap).select("repo_id", "contributors", "latest_sha")
    docs = document_at(sig, revisions, "latest_sha")
    return sig.join(docs, "repo_id").select(
        "repo_id", "contributors", "latest_sha", "has_readme", "readme_len", "readme_has_image", "readme_has_demo_url"
    )


def owner_enrich(entities: DataFrame, owners: DataFrame) -> DataFrame:
    """Owner followers, public repositories and type; defaults 0, 0 and 'User'."""
    o = owners.select(
        F.col("login").alias("owner_login"),
        F.col("followers").alias("_followers"),
        F.col("public_repos").alias("_public_repos"),
        F.col("type").alias("_type"),
    )
    joined = entities.select("repo_id", "owner_login").join(o, "owner_login", "left")
    author_type = F.coalesce(F.col("_type"), F.lit("User"))
    return joined.select(
        "repo_id",
        "owner_login",
        F.coalesce(F.col("_followers"), F.lit(0)).cast("bigint").alias("author_followers"),
        F.coalesce(F.col("_public_repos"), F.lit(0)).cast("bigint").alias("author_public_repos"),
        author_type.alias("author_type"),
        (author_type == F.lit("Organization")).alias("is_org"),
    )


def outcome_refresh(entities: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Latest observed stars, forks and push time, each field from its latest non-null row.

    Falls back to the values seen at selection, then 0 for counts.
    """

    def latest(c: str) -> F.Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("observed_at"))).alias(f"_o_{c}")

    obs = outcomes.groupBy("repo_id").agg(latest("stars"), latest("forks"), latest("pushed_at"))
    joined = entities.select("repo_id", "stars", "forks", "pushed_at").join(obs, "repo_id", "left")
    return joined.select(
        "repo_id",
        F.coalesce("_o_stars", "stars", F.lit(0)).cast("bigint").alias("current_stars"),
        F.coalesce("_o_forks", "forks", F.lit(0)).cast("bigint").alias("current_forks"),
        F.coalesce("_o_pushed_at", "pushed_at").alias("last_push_at"),
    )
