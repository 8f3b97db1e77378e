"""Point-in-time snapshot assembly and resumable append.

Every signal is aggregated per repository from its own log first (commits once,
issues once, the README table twice at two revisions), then the one-row-per-
repository results are joined on ``repo_id``. The append is resumable: rows
whose key is already in the target are skipped with an anti-join, so a restart
after a stop adds only what is missing and a second restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import windows
from seedling.session import materialise

# The ids of a cohort of up to this many repositories (some megabytes) are broadcast to narrow the logs.
BROADCAST_COHORT = 1_000_000

# What a collection asks for about each repository, in order, and the parts that may be absent (404).
PARTS = ["commits", "issues", "readme", "owner"]
OPTIONAL_PARTS = ["readme", "owner"]

SNAPSHOT_COLUMNS = [
    "full_name", "repo_id", "language", "created_at", "window_since", "window_until",
    "commits_30d", "issues_30d", "prs_30d", "contributors_30d",
    "readme_ref_sha", "has_readme_30d", "readme_len_30d", "readme_has_image_30d", "readme_has_demo_url_30d",
    "contributors", "has_readme", "readme_len",
    "author_followers", "author_public_repos", "author_type",
    "current_stars", "current_forks", "batch", "sampling_policy", "query_language",
]


def assemble(
    cohort: DataFrame, repos: DataFrame, commits: DataFrame, issues: DataFrame, revisions: DataFrame,
    owners: DataFrame, outcomes: DataFrame, days: int = 30, batch: str = "unknown",
) -> DataFrame:
    """One nested-free snapshot row per cohort repository.

    ``cohort`` has ``repo_id, policy, language`` (the search language); the
    remaining repository fields come from ``repos`` (one row per repo_id). The
    cohort is picked once, and every log is narrowed to it before anything else.
    """
    ents = materialise(repos.join(cohort.select("repo_id", "policy", F.col("language").alias("query_language")), "repo_id"))
    ids = ents.select("repo_id")
    if ents.count() <= BROADCAST_COHORT:
        ids = F.broadcast(ids)

    def of_cohort(log: DataFrame) -> DataFrame:
        return log.join(ids, "repo_id", "left_semi")

    sig = materialise(windows.commit_signals(ents, of_cohort(commits), days))
    typed = windows.window_typed_count(ents, of_cohort(issues), days)
    documents = of_cohort(revisions)
    early_doc = windows.document_at(sig, documents, "readme_ref_sha", suffix="_30d")
    latest_doc = windows.document_at(sig, documents, "latest_sha")
    owner = windows.owner_enrich(ents, owners).drop("owner_login", "is_org")
    outcome = windows.outcome_refresh(ents, of_cohort(outcomes))
    bounds = windows.window_bounds(ents, days).drop("created_at")
    joined = (
        ents.join(bounds, "repo_id")
        .join(sig, "repo_id")
        .join(typed, "repo_id")
        .join(early_doc, "repo_id")
        .join(latest_doc, "repo_id")
        .join(owner, "repo_id")
        .join(outcome, "repo_id")
    )
    return joined.select(
        *[c for c in SNAPSHOT_COLUMNS if c not in ("batch", "sampling_policy")],
        F.lit(batch).alias("batch"),
        F.when(F.col("policy") == "ts_broad", F.lit("ts_broad")).otherwise(F.lit("keyword")).alias("sampling_policy"),
    ).select(*SNAPSHOT_COLUMNS)


def split_rejects(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that can be written, and rows that could not be assembled (no name or creation time)."""
    ok = F.col("full_name").isNotNull() & F.col("created_at").isNotNull()
    return snapshots.filter(ok), snapshots.filter(~ok)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The existing snapshot table, or an empty one when nothing was written yet."""
    try:
        return spark.read.parquet(target)
    except Exception as err:  # an absent target is the first run
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append_new(spark: SparkSession, snapshots: DataFrame, target: str) -> tuple[int, DataFrame]:
    """Append snapshots whose full_name is not yet in ``target``; returns the appended count and rows.

    The target is read before anything is written; the append is one write job,
    whose commit protocol publishes all of its files or none.
    """
    existing = read_target(spark, target)
    fresh = snapshots if existing is None else snapshots.join(existing.select("full_name"), "full_name", "left_anti")
    staged = materialise(fresh)
    count = staged.count()
    if count or existing is None:
        staged.write.mode("append").parquet(target)
    return count, staged


def collection_report(snapshots: DataFrame) -> DataFrame:
    """Counts per batch, policy and language of a set of snapshots."""
    def unknown(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("unknown")).otherwise(F.col(c))

    pairs = F.explode(F.array(
        F.struct(F.lit("batch").alias("dimension"), unknown("batch").alias("value")),
        F.struct(F.lit("policy").alias("dimension"), unknown("sampling_policy").alias("value")),
        F.struct(F.lit("language").alias("dimension"), unknown("language").alias("value")),
    ))
    return snapshots.select(pairs.alias("p")).groupBy("p.dimension", "p.value").agg(F.count(F.lit(1)).alias("records"))


def judged_picks(picks: DataFrame, fetches: DataFrame, repos: DataFrame) -> DataFrame:
    """Every pick with ``full_name``, and the ``reason`` and ``status`` of its rejection (null when it can be assembled).

    A part of a repository is obtained when any request for it succeeded, or found that an optional
    part does not exist. A pick is rejected as ``unlisted`` when ``repos`` (one row per repository)
    lacks it, else for the first part that was not obtained; ``status`` is then the answer to that
    part's latest request. Requests delivered twice change nothing. The request log is reduced to
    one row per pick before it meets the picks.
    """
    got = (F.col("status") == 200) | ((F.col("status") == 404) & F.col("part").isin(OPTIONAL_PARTS))
    asked = fetches.filter(F.col("part").isin(PARTS))
    of_part = lambda part, value: F.when(F.col("part") == part, value)
    last = F.struct("fetched_at", "fetch_id", "status")
    parts = asked.groupBy("pick_id").agg(
        *[F.max(of_part(p, F.coalesce(got, F.lit(False)))).alias(f"_got_{p}") for p in PARTS],
        *[F.max(of_part(p, last)).alias(f"_last_{p}") for p in PARTS],
    )
    listed = repos.select("repo_id", "full_name", F.lit(True).alias("_listed"))
    missing = F.array_compact(F.array(*[
        F.when(~F.coalesce(f"_got_{p}", F.lit(False)), F.struct(F.lit(p).alias("reason"), F.col(f"_last_{p}.status").alias("status")))
        for p in PARTS
    ]))
    unlisted = F.struct(F.lit("unlisted").alias("reason"), F.lit(None).cast("int").alias("status"))
    verdict = F.when(F.col("_listed").isNull(), unlisted).otherwise(F.get(missing, F.lit(0)))
    judged = picks.join(listed, "repo_id", "left").join(parts, "pick_id", "left").withColumn("_verdict", verdict)
    return judged.select(*picks.columns, "full_name", "_verdict.reason", "_verdict.status")


def reject_report(judged: DataFrame) -> DataFrame:
    """``section, item, full_name, reason, status, records`` of a collection.

    One row for each rejected pick; the assembled picks per batch, policy and language, null and empty
    as ``unknown``; and both totals.
    """
    nothing = {"full_name": "string", "reason": "string", "status": "int"}
    rejected, appended = F.col("reason").isNotNull(), F.col("reason").isNull()
    rows = judged.filter(rejected).select(
        F.lit("rejected").alias("section"), F.col("pick_id").cast("string").alias("item"), *nothing, F.lit(1).cast("bigint").alias("records")
    )
    known = lambda c: F.when(F.col(c) != "", F.col(c)).otherwise(F.lit("unknown"))
    groups = F.explode(F.array(*[
        F.struct(F.lit(name).alias("section"), known(c).alias("item"))
        for name, c in (("batch", "batch"), ("policy", "sampling_policy"), ("language", "query_language"))
    ]))
    counts = judged.filter(appended).select(groups.alias("g")).groupBy("g.section", "g.item").agg(F.count("*").alias("records"))
    totals = judged.agg(F.count_if(appended).alias("appended"), F.count_if(rejected).alias("rejected"))
    totals = totals.unpivot([], ["appended", "rejected"], "item", "records").select(F.lit("total").alias("section"), "item", "records")
    blank = [F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()]
    return rows.unionByName(counts.unionByName(totals).select("section", "item", *blank, "records"))
