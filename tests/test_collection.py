"""Snapshot collection: every picked repository once, restarts that add only what is missing, right signals."""

from collections import Counter

from pyspark.sql import functions as F

from seedling.operators import snapshot
from seedling.plans import activity, cohort


def test_a_restart_collects_only_what_is_missing(spark, sf, tmp_path, monkeypatch):
    target, sizes, assemble = f"{tmp_path}/snapshots", [], snapshot.assemble

    def counted(picked, *tables):
        sizes.append(picked.count())
        return assemble(picked, *tables)

    monkeypatch.setattr(snapshot, "assemble", counted)
    picked = cohort.quota_cohort(spark, sf)
    names = [r["full_name"] for r in picked.select("full_name").collect()]
    half = len(names) // 2
    assert half > 0
    cohort.assemble_cohort(spark, sf, picked.filter(F.col("pick_rank") <= half), batch="stopped").write.parquet(target)
    assert cohort.collect_into(spark, sf, target, batch="restarted").count() == len(names) - half
    assert cohort.collect_into(spark, sf, target, batch="again").count() == 0
    assert sizes == [half, len(names) - half, 0]

    rows = spark.read.parquet(target).collect()
    assert sorted(r["full_name"] for r in rows) == sorted(names)
    assert Counter(r["batch"] for r in rows) == {"stopped": half, "restarted": len(names) - half}

    # narrowing the logs to the cohort changes no signal
    commits = {r["repo_id"]: r["commits_30d"] for r in activity.window_event_count(spark, sf).collect()}
    typed = {r["repo_id"]: (r["issues_30d"], r["prs_30d"]) for r in activity.window_typed_count(spark, sf).collect()}
    stars = {r["repo_id"]: r["current_stars"] for r in activity.outcome_refresh(spark, sf).collect()}
    documents = {r["repo_id"]: r["readme_len_30d"] for r in activity.asof_document_signals(spark, sf).collect()}
    for r in rows:
        key = r["repo_id"]
        assert (r["commits_30d"], (r["issues_30d"], r["prs_30d"])) == (commits[key], typed[key])
        assert (r["current_stars"], r["readme_len_30d"]) == (stars[key], documents[key])


def test_first_collection_writes_one_row_per_repository(spark, sf):
    rows = cohort.snapshot_collect(spark, sf)
    assert rows.columns == snapshot.SNAPSHOT_COLUMNS
    assert rows.count() == rows.select("full_name").distinct().count() == cohort.quota_cohort(spark, sf).count()
