"""Jobs that look back, against reference SQL and on small made-up histories."""

import datetime as dt

import pytest

from seedling.operators import hindsight
from seedling.plans import hindsight as jobs
from seedling.plans import hindsight_sql
from tests.oracle import assert_same, duckdb_result

CASES = [("snapshot_reconcile", ["batch", "field"]), ("shortlist_followup", ["cohort"]), ("maintenance_outlook", ["solo", "has_prs"])]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, name, key):
    base = request.getfixturevalue(folder)
    expected = duckdb_result(base, getattr(hindsight_sql, name.upper() + "_SQL"))
    assert len(expected)
    assert_same(getattr(jobs, name)(spark, base), expected, key)


def test_every_stored_count_gets_one_verdict(spark):
    # Made-up snapshots: one repository is known, with 5 commits, 1 issue, no pull request and 2 contributors.
    counts = "commits_30d long, issues_30d long, prs_30d long, contributors_30d long"
    truth = spark.createDataFrame([("a/a", 5, 1, 0, 2)], f"full_name string, {counts}")
    records = spark.createDataFrame(
        [(1, "a/a", "x", 6, 1, None, 1), (2, "A/a", "x", 5, 1, 0, 2), (3, None, None, 5, None, 0, 2)],
        f"line_id long, full_name string, batch string, {counts}",
    )
    compared = hindsight.compare_counts(records, truth)
    verdicts = {(r["line_id"], r["field"]): r["verdict"] for r in compared.collect()}
    assert [verdicts[1, c] for c in hindsight.EARLY_COUNTS] == ["above", "equal", "missing", "below"]
    assert {v for (line, _), v in verdicts.items() if line > 1} == {"unmatched"}
    rows = hindsight.count_verdicts(compared).collect()
    assert {(r["batch"], r["snapshots"], r["unmatched"]) for r in rows} == {("x", 2, 1), ("unknown", 1, 1)}


def test_only_the_first_month_and_the_second_year_matter(spark):
    # Made-up repositories, all created on the same day; days are counted from then.
    start = dt.datetime(2023, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    repos = spark.createDataFrame([(i, start) for i in range(1, 5)], "repo_id long, created_at timestamp")
    commits = spark.createDataFrame(
        [(1, "a", "ann", day(0)), (1, "b", "bob", day(30)), (1, "c", "ann", day(366)),  # two authors, kept up
         (2, "d", "ann", day(1)), (2, "e", "bob", day(31)), (2, "f", "ann", day(365)),  # alone, stopped after a year
         (3, "g", "ann", day(730)), (3, "h", "bob", day(731))],  # nothing early, kept up to the last day
        "repo_id long, sha string, login string, committed_at timestamp",
    ).selectExpr("*", "CAST(NULL AS string) AS email", "CAST(NULL AS string) AS author_name")
    issues = spark.createDataFrame(
        [(1, 1, day(2), ("u",)), (2, 2, day(2), None), (2, 3, day(40), ("u",))],
        "repo_id long, issue_id long, created_at timestamp, pull_request struct<url: string>",
    )
    found = hindsight.maintenance_outlook(repos, commits, issues, dt.date(2025, 1, 1)).collect()
    assert {(r["solo"], r["has_prs"], r["repositories"], r["maintained"]) for r in found} == {(False, True, 1, 1), (True, False, 3, 1)}
    assert hindsight.maintenance_outlook(repos, commits, issues, dt.date(2024, 12, 30)).count() == 0
