"""Cohort selection over a repository table.

Keyword search becomes a whole-token match of a ranked term list against topics
and description tokens; the broad override, exclusion of already collected
names and per-language quotas follow. Term lists are small fixed tables, so they
are folded into one array row that is crossed into the scan (no shuffle).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedling.functions.text import strip_ws, word_tokens

DEFAULT_LANGUAGES = ["Python", "JavaScript", "Go", "Rust", "TypeScript"]
DEFAULT_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def _created_in(start: dt.date, end: dt.date) -> F.Column:
    lo = F.lit(dt.datetime.combine(start, dt.time.min, tzinfo=dt.timezone.utc)).cast("timestamp")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time.min, tzinfo=dt.timezone.utc)).cast("timestamp")
    return (F.col("created_at") >= lo) & (F.col("created_at") < hi)


def keyword_rank(repos: DataFrame, terms: DataFrame) -> DataFrame:
    """Adds ``keyword_rank``: the smallest rank of a term matching a topic or a description token.

    Terms are looked up for the few tokens that match any. The other way round, Spark would
    cut the description into tokens again for each term.
    """
    term_row = terms.agg(F.collect_list(F.struct(F.lower("term").alias("term"), F.col("term_rank").cast("int").alias("rank"))).alias("_terms"))
    tokens = F.concat(
        F.coalesce(word_tokens(F.col("description")), F.array().cast("array<string>")),
        F.coalesce(F.transform(F.col("topics"), lambda t: F.lower(strip_ws(t))), F.array().cast("array<string>")),
    )
    matched = F.array_intersect(tokens, F.col("_terms.term"))
    ranks = F.transform(matched, lambda token: F.array_min(F.filter(F.col("_terms"), lambda t: t["term"] == token)["rank"]))
    return (
        repos.crossJoin(F.broadcast(term_row))
        .withColumn("keyword_rank", F.array_min(ranks))
        .drop("_terms")
    )


def keyword_filter(
    repos: DataFrame, terms: DataFrame, languages: list[str] | None = None,
    created: tuple[dt.date, dt.date] = DEFAULT_RANGE, min_stars: int = 1,
) -> DataFrame:
    """Repositories of the languages, created in range, with stars >= min and a matching keyword."""
    languages = languages if languages is not None else DEFAULT_LANGUAGES
    base = repos.filter(F.col("language").isin(languages) & _created_in(*created) & (F.col("stars") >= min_stars))
    ranked = keyword_rank(base, terms).filter(F.col("keyword_rank").isNotNull())
    return ranked.dropDuplicates(["repo_id"])


def broad_filter(
    repos: DataFrame, terms: DataFrame, languages: list[str] | None = None,
    created: tuple[dt.date, dt.date] = DEFAULT_RANGE, broad_language: str = "TypeScript",
    star_band: tuple[int, int] = (5, 500),
) -> DataFrame:
    """Keyword selection, with a thin language taken broadly: no keyword, stars within a band."""
    languages = languages if languages is not None else DEFAULT_LANGUAGES
    keyword = keyword_filter(repos, terms, [x for x in languages if x != broad_language], created).withColumn(
        "policy", F.lit("keyword")
    )
    broad = (
        repos.filter(
            (F.col("language") == broad_language) & _created_in(*created)
            & F.col("stars").between(star_band[0], star_band[1])
        )
        .dropDuplicates(["repo_id"])
        .withColumn("keyword_rank", F.lit(None).cast("int"))
        .withColumn("policy", F.lit("ts_broad"))
    )
    if broad_language not in languages:
        return keyword
    return keyword.unionByName(broad.select(*keyword.columns))


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop candidates whose full_name was collected before; one row per repository, first hit kept."""
    fresh = candidates.join(seen.select("full_name"), "full_name", "left_anti")
    first = Window.partitionBy("repo_id").orderBy(F.col("keyword_rank").asc_nulls_first())
    return fresh.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1).drop("_r")


def quota_sample(
    candidates: DataFrame, target: int = 500, languages: list[str] | None = None,
    quotas: dict[str, int] | None = None,
) -> DataFrame:
    """Top candidates per language up to its quota, then the first ``target`` in language order.

    Per-language ranking is a window group limit (each task keeps at most the
    largest quota per language before the shuffle); the final cut works on at
    most ``sum(quotas)`` rows.
    """
    languages = languages if languages is not None else DEFAULT_LANGUAGES
    if quotas is None:
        quotas = {x: max(1, math.ceil(target / 5)) for x in languages}
    quota_of = F.create_map(*[v for x in languages for v in (F.lit(x), F.lit(int(quotas.get(x, 0))))])
    position = F.create_map(*[v for i, x in enumerate(languages) for v in (F.lit(x), F.lit(i))])
    order = [F.col("keyword_rank").asc_nulls_first(), F.col("stars").desc(), F.col("repo_id").asc()]
    within = Window.partitionBy("language").orderBy(*order)
    largest = max([0, *quotas.values()])
    kept = (
        candidates.filter(F.col("language").isin(languages))
        .withColumn("_r", F.row_number().over(within))
        .filter(F.col("_r") <= largest)
        .filter(F.col("_r") <= quota_of[F.col("language")])
        .withColumn("_pos", position[F.col("language")])
    )
    final_order = [F.col("_pos").asc(), *order]
    top = kept.orderBy(*final_order).limit(target)
    return top.withColumn("pick_rank", F.row_number().over(Window.orderBy(*final_order)).cast("int")).drop("_r", "_pos")


def age_window(repos: DataFrame, as_of: dt.date = dt.date(2025, 6, 30), min_age: int = 30, max_age: int = 45) -> DataFrame:
    """Repositories whose age in whole days on ``as_of`` lies in ``[min_age, max_age]``."""
    utc_day = F.floor(F.unix_seconds("created_at") / 86400)  # whatever the session's time zone
    age = F.lit((as_of - dt.date(1970, 1, 1)).days) - utc_day
    return repos.withColumn("age_days", age.cast("int")).filter(F.col("age_days").between(min_age, max_age))
