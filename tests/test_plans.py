"""Plan checks: the table jobs stay in the JVM and never form a cartesian product."""

import contextlib
import io

import pytest

from seedling.plans import activity, cohort, snapshots, splits

JOBS = [
    activity.window_event_count, activity.window_distinct_actors, activity.asof_document_signals,
    activity.label_top_quantile, activity.outcome_refresh, cohort.cohort_quota_sample, snapshots.feature_extract,
    snapshots.feature_correlations, splits.stratified_folds, splits.chronological_split,
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, tiny, job):
    plan = physical_plan(job(spark, tiny))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_event_scans_prune_columns(spark, tiny):
    plan = physical_plan(activity.window_event_count(spark, tiny))
    commit_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "committed_at" in line]
    assert commit_scans
    # Only the key, the hash and the time of a commit are read to count commits.
    assert all("email" not in line and "author_name" not in line for line in commit_scans)
