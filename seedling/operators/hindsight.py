"""Checks made afterwards: do stored counts, shortlists and early signals hold up against what came later?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedling.functions.text import author_identity
from seedling.operators.joins import split_hot_join
from seedling.operators.windows import window_bounds, window_typed_count

EARLY_COUNTS = ["commits_30d", "issues_30d", "prs_30d", "contributors_30d"]


def compare_counts(records: DataFrame, truth: DataFrame) -> DataFrame:
    """Each snapshot's stored early counts beside the true ones, one row per line and field.

    ``records`` has ``line_id, full_name, batch`` and the counts as stored; ``truth`` has one row per
    ``full_name`` with the counts of the event logs. ``verdict`` is ``unmatched`` for a name that is null or
    not in ``truth``, else ``missing`` for a null stored count, else ``equal``, ``above`` or ``below``
    (the stored count against the true one). A name that fills many lines is spread over several tasks.
    """
    true = truth.select("full_name", *[F.col(c).alias(f"_true_{c}") for c in EARLY_COUNTS])
    named = split_hot_join(records.filter("full_name IS NOT NULL"), true, "full_name", "left", spread_by=["line_id"])
    rows = named.unionByName(records.filter("full_name IS NULL"), allowMissingColumns=True)
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("stored"), F.col(f"_true_{c}").alias("true")) for c in EARLY_COUNTS
    ]))
    stored, known = F.col("stored"), F.col("true")
    verdict = (
        F.when(known.isNull(), "unmatched").when(stored.isNull(), "missing")
        .when(stored == known, "equal").when(stored > known, "above").otherwise("below")
    )
    batch = F.coalesce("batch", F.lit("unknown")).alias("batch")
    return rows.select("line_id", "full_name", batch, pairs).withColumn("verdict", verdict)


def count_verdicts(compared: DataFrame) -> DataFrame:
    """Snapshots per batch and field, and how many of them fall under each verdict."""
    verdicts = ["unmatched", "missing", "equal", "above", "below"]
    return compared.groupBy("batch", "field").agg(
        F.count(F.lit(1)).alias("snapshots"), *[F.count_if(F.col("verdict") == v).alias(v) for v in verdicts]
    )


def creation_month(created: str) -> F.Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(created) / 86400).cast("int")), "month")


def shortlist_followup(labelled: DataFrame, size: int = 10) -> DataFrame:
    """How the ``size`` most active repositories of each cohort fared against the rest of it.

    ``labelled`` has one row per repository: ``repo_id, cohort, activity_30d, stars, threshold, is_top20``. It is read
    twice, so pass a checkpointed table. Only early activity decides who is shortlisted; ties go to the smaller
    ``repo_id``. The shortlists hold ``size`` rows per cohort, which bounds the table that is broadcast.
    """
    order = Window.partitionBy("cohort").orderBy(F.desc("activity_30d"), "repo_id")
    ranked = labelled.select("repo_id", "cohort", "activity_30d").withColumn("place", F.row_number().over(order))
    chosen = ranked.filter(F.col("place") <= size).select("repo_id", F.lit(True).alias("chosen"))
    judged = labelled.join(F.broadcast(chosen), "repo_id", "left").withColumn("chosen", F.coalesce("chosen", F.lit(False)))
    median = lambda which: F.percentile(F.when(which, F.col("stars")), F.lit(0.5))
    counts = judged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("repositories"),
        F.first("threshold").alias("threshold"),
        (F.sum("is_top20") / F.count(F.lit(1))).alias("top_rate"),
        F.count_if("chosen").alias("shortlisted"),
        F.count_if(F.col("chosen") & (F.col("is_top20") == 1)).alias("hits"),
        median(F.col("chosen")).alias("shortlist_median"),
        median(~F.col("chosen")).alias("rest_median"),
    )
    hit_rate = F.col("hits") / F.col("shortlisted")
    return counts.select(
        "cohort", "repositories", "threshold", "top_rate", "shortlisted", "hits", hit_rate.alias("hit_rate"),
        (hit_rate / F.col("top_rate")).alias("lift"), "shortlist_median", "rest_median",
    )


def maintenance_outlook(repos: DataFrame, commits: DataFrame, issues: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Share of repositories with a commit in their second year, by early contributors and pull requests.

    ``repos`` has one row per repository; those two years old on ``as_of`` (00:00 UTC) take part. ``solo``: at most one
    distinct author in the first ``days`` days; ``has_prs``: a pull request in them. One pass over each log.
    """
    after = lambda n: F.col("created_at") + F.make_dt_interval(F.lit(n))
    today = F.timestamp_seconds(F.lit((as_of - dt.date(1970, 1, 1)).days * 86400))
    old = repos.filter(after(730) <= today).select("repo_id", "created_at")
    author = author_identity(F.col("login"), F.col("email"), F.col("author_name")).alias("author")
    events = split_hot_join(
        commits.select("repo_id", "sha", "committed_at", author), window_bounds(old, days), "repo_id", spread_by=["sha"]
    )
    at = F.col("committed_at")
    early = F.when(at.between(F.col("window_since"), F.col("window_until")), F.col("author"))
    # one author at most: the least and the greatest name are the same, or there is none
    signs = events.groupBy("repo_id").agg(
        F.min(early).eqNullSafe(F.max(early)).alias("solo"), F.bool_or((at > after(365)) & (at <= after(730))).alias("maintained")
    )
    pulls = window_typed_count(old, issues.filter("pull_request IS NOT NULL"), days).select("repo_id", (F.col("prs_30d") > 0).alias("has_prs"))
    rows = pulls.join(signs, "repo_id", "left").fillna({"solo": True, "maintained": False})
    groups = rows.groupBy("solo", "has_prs").agg(F.count(F.lit(1)).alias("repositories"), F.count_if("maintained").alias("maintained"))
    everyone = Window.partitionBy()  # over four rows at most
    rate = F.col("maintained") / F.col("repositories")
    overall = F.sum("maintained").over(everyone) / F.sum("repositories").over(everyone)
    return groups.select("*", rate.alias("maintained_rate"), (rate - overall).alias("rate_diff"))
