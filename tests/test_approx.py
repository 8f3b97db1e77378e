"""Approximate jobs stay within their stated error of the exact answers."""

from seedling.plans import activity


def test_label_threshold_within_rank_error(spark, sf):
    stars = sorted(r["stars"] for r in activity.label_top_quantile(spark, sf).select("stars").collect())
    n = len(stars)
    got = activity.label_threshold_approx(spark, sf).first()
    t = got["threshold"]
    below = sum(1 for s in stars if s < t)
    at_or_below = sum(1 for s in stars if s <= t)
    target = 0.8 * n
    # Some position the threshold value occupies lies within half a percent of n of the 0.8 quantile's rank.
    assert below - 0.005 * n <= target <= at_or_below + 0.005 * n
    assert got["rows"] == n
    assert got["positives"] == sum(1 for s in stars if s >= t)


def test_distinct_actor_estimates_within_five_percent(spark, sf):
    exact = {r["repo_id"]: r["contributors_30d"] for r in activity.window_distinct_actors(spark, sf).collect()}
    approx = {r["repo_id"]: r["contributors_30d"] for r in activity.window_distinct_actors_approx(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    for key, true in exact.items():
        if true <= 10:
            assert approx[key] == true, key
        else:
            assert abs(approx[key] - true) <= round(0.05 * true), key
