"""Streaming jobs: final results equal the batch answers, and a restart from the checkpoint changes nothing."""

import datetime as dt

from seedling.plans import activity_sql, snapshots_sql, streams
from seedling.streaming import activity as stream_activity
from seedling.streaming import ingest
from tests.oracle import assert_same, duckdb_result


def test_window_counts_match_reference_sql(spark, sf):
    got = streams.stream_window_activity(spark, sf)
    assert_same(got, duckdb_result(sf, activity_sql.STREAM_WINDOW_ACTIVITY_SQL), ["repo_id"])


def test_many_small_files_share_a_micro_batch(spark, tiny, tmp_path):
    for table in ("repos", "commits", "issues"):
        spark.read.parquet(f"{tiny}/{table}.parquet").repartition(9).write.parquet(f"{tmp_path}/{table}.parquet")
    got = streams.stream_window_activity(spark, str(tmp_path))
    assert_same(got, duckdb_result(tiny, activity_sql.STREAM_WINDOW_ACTIVITY_SQL), ["repo_id"])
    assert {"batch=0"} == {part for path in got.inputFiles() for part in path.split("/") if part.startswith("batch=")}


def test_snapshot_ingest_matches_reference_sql(spark, sf):
    got = streams.stream_snapshot_ingest(spark, sf)
    assert_same(got, duckdb_result(sf, snapshots_sql.STREAM_SNAPSHOT_INGEST_SQL), ["line_id"])


def test_one_current_table_through_late_events_and_restarts(spark, tmp_path):
    # Made-up events, in three deliveries: the second repeats one and brings a late one, the third brings nothing new.
    repos = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 1))], "repo_id long, created_at timestamp")
    events = "repo_id long, kind string, item string, at timestamp"
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    source = str(tmp_path / "events")

    def deliver(rows, table="early_counts"):
        if rows:
            spark.createDataFrame(rows, events).coalesce(1).write.mode("append").parquet(source)
        counts = stream_activity.window_counts_stream(spark.readStream.schema(events).parquet(source), repos)
        stream_activity.run_window_counts(counts, repos, table, str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
        return sorted(tuple(r) for r in spark.table(table).collect())

    try:
        assert deliver([(1, "commit", "a", day(3)), (1, "pr", "7", day(30)), (2, "commit", "b", day(31))]) == [(1, 1, 0, 1), (2, 0, 0, 0)]
        assert deliver([(1, "commit", "a", day(3)), (1, "commit", "c", day(1)), (2, "issue", "8", day(0))]) == [(1, 2, 0, 1), (2, 0, 1, 0)]
        assert deliver([]) == [(1, 2, 0, 1), (2, 0, 1, 0)]
        # a session whose catalog has forgotten the table
        assert deliver([], "early_counts_again") == [(1, 2, 0, 1), (2, 0, 1, 0)]
    finally:
        for table in ("early_counts", "early_counts_again"):
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_snapshot_ingest_restart_keeps_each_line_once(spark, tiny, tmp_path):
    source = ingest.stream_source_path(tiny, "snapshot_lines")
    out = tmp_path / "ingest"
    for _ in range(2):
        ingest.ingest_snapshot_lines(spark, source, str(out / "table"), str(out / "quarantine"), str(out / "checkpoint"))
    table = ingest.read_ingested(spark, str(out / "table"))
    assert table.count() == table.select("line_id").distinct().count()
