"""Cohort selection and collection against reference SQL, and the quota rule on a small made-up cohort."""

import datetime as dt

import pytest

from seedling.operators import cohort as ops
from seedling.operators import labels, snapshot
from seedling.plans import cohort, cohort_sql
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("cohort_keyword_filter", ["repo_id"]),
    ("cohort_broad_filter", ["repo_id"]),
    ("cohort_exclude_seen", ["repo_id"]),
    ("cohort_quota_sample", ["repo_id"]),
    ("cohort_age_window", ["repo_id"]),
    ("label_maturity", ["repo_id"]),
    ("snapshot_reject_report", ["section", "item"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_reference_sql(spark, sf, name, key):
    job = getattr(cohort, name)
    sql = getattr(cohort_sql, name.upper() + "_SQL")
    assert_same(job(spark, sf), duckdb_result(sf, sql), key)


@pytest.mark.parametrize("name,key", CASES)
def test_odd_rows_match_reference_sql(spark, odd, name, key):
    job = getattr(cohort, name)
    sql = getattr(cohort_sql, name.upper() + "_SQL")
    assert_same(job(spark, odd), duckdb_result(odd, sql), key)


def test_whole_token_keyword_match(spark):
    # Made-up repositories: only whole tokens match, case is ignored, topics are trimmed.
    repos = spark.createDataFrame(
        [(1, "Parser for X", None), (2, "(parser)", None), (3, "parsers galore", None), (4, None, [" Parser\t"]),
         (5, None, None), (6, "a cli tool", ["parser"])],
        "repo_id bigint, description string, topics array<string>",
    )
    terms = spark.createDataFrame([(1, "cli"), (2, "parser")], "term_rank int, term string")
    got = {r["repo_id"]: r["keyword_rank"] for r in ops.keyword_rank(repos, terms).collect()}
    assert got == {1: 2, 2: 2, 3: None, 4: 2, 5: None, 6: 1}


def test_keyword_rank_of_odd_terms_and_texts(spark):
    # Made-up rows: nulls, repeated terms with other ranks, a term without a rank, repeated repositories.
    rows = [(1, "a Parser, a cli", ["x", None]), (1, "a Parser, a cli", ["x", None]), (2, None, None), (3, "", [" WEB "]), (4, "norank", []), (5, "norank cli", None)]
    repos = spark.createDataFrame(rows, "repo_id bigint, description string, topics array<string>")
    terms = spark.createDataFrame([(4, "parser"), (2, "PARSER"), (3, "cli"), (None, "norank"), (1, None), (7, "web")], "term_rank int, term string")
    got = sorted((r["repo_id"], r["keyword_rank"]) for r in ops.keyword_rank(repos, terms).fillna(-1).collect())
    assert got == [(1, 2), (1, 2), (2, -1), (3, 7), (4, -1), (5, 3)]
    assert {r["keyword_rank"] for r in ops.keyword_rank(repos, terms.limit(0)).collect()} == {None}


def test_descriptions_are_not_cut_into_tokens_for_each_term(spark):
    repos = spark.createDataFrame([(1, "a parser", ["x"])], "repo_id bigint, description string, topics array<string>")
    found = ops.keyword_rank(repos, spark.createDataFrame([(1, "parser")], "term_rank int, term string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" in plan
    for part in plan.split("lambdafunction(")[1:]:
        depth, end = 1, 0
        while depth and end < len(part):
            depth += {"(": 1, ")": -1}.get(part[end], 0)
            end += 1
        assert "regexp_extract_all" not in part[:end]


def test_quota_cut_keeps_language_order(spark):
    # Made-up candidates: three languages, quota 2 each, target 5.
    rows = [(i, lang, None, 100 - i, "keyword") for i, lang in enumerate(["Go"] * 3 + ["Python"] * 3 + ["Rust"] * 3)]
    cands = spark.createDataFrame(rows, "repo_id bigint, language string, keyword_rank int, stars bigint, policy string")
    got = ops.quota_sample(cands, target=5, languages=["Python", "Go", "Rust"], quotas={"Python": 2, "Go": 2, "Rust": 2})
    picked = [(r["pick_rank"], r["repo_id"]) for r in got.orderBy("pick_rank").collect()]
    assert picked == [(1, 3), (2, 4), (3, 0), (4, 1), (5, 6)]


def test_only_grown_stars_label(spark):
    # Made-up repositories and observations: too early, without stars, after the as-of date, and usable ones.
    day = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    repos = spark.createDataFrame(
        [(1, "a/a", day("2024-01-01T23:00")), (2, "b/b", day("2024-01-01T00:00")), (3, "c/c", day("2025-05-01T00:00"))],
        "repo_id bigint, full_name string, created_at timestamp",
    )
    rows = [(1, "2025-01-29T23:59", 5), (1, "2025-01-30T00:00", 7), (1, "2025-02-01T00:00", None), (1, "2026-05-31T00:00", 99),
            (1, "2025-01-30T00:00", 7), (2, "2024-06-01T00:00", 3), (3, "2026-05-01T00:00", 4)]
    outcomes = spark.createDataFrame([(r, day(t), s) for r, t, s in rows], "repo_id bigint, observed_at timestamp, stars bigint")
    of = lambda seen: {r["repo_id"]: (r["age_days"], r["stars"]) for r in labels.mature_outcomes(repos, seen, dt.date(2026, 5, 30)).collect()}
    assert of(outcomes) == {1: (880, 7), 2: (880, None)}
    assert of(outcomes.filter("stars is null or stars < 99")) == of(outcomes)


def test_reasons_for_rejects(spark):
    # Made-up request log: retries, copies, absent optional parts, an unlisted pick and one without requests.
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    log = {
        1: [("commits", 500), ("commits", 200), ("commits", 503), ("issues", 200), ("readme", 404), ("owner", 404), ("stars", 500)],
        2: [("commits", 200), ("issues", 404), ("issues", None), ("readme", 500), ("owner", 200)],
        3: [("commits", 200), ("issues", 200), ("readme", 200), ("owner", 200)],
    }
    rows = [(10 * pick + i, pick, part, status, at + dt.timedelta(minutes=i)) for pick, asked in log.items() for i, (part, status) in enumerate(asked)]
    fetches = spark.createDataFrame(rows + rows[:3], "fetch_id bigint, pick_id bigint, part string, status int, fetched_at timestamp")
    picks = spark.createDataFrame([(1, 1, "x"), (2, 2, ""), (3, 9, None), (4, 1, "x")], "pick_id bigint, repo_id bigint, batch string")
    repos = spark.createDataFrame([(1, "a/a"), (2, "b/b")], "repo_id bigint, full_name string")
    got = {r["pick_id"]: (r["reason"], r["status"]) for r in snapshot.judged_picks(picks, fetches, repos).collect()}
    assert got == {1: (None, None), 2: ("issues", None), 3: ("unlisted", None), 4: ("commits", None)}
