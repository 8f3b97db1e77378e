"""Streaming jobs over a collection folder, run until every available row is processed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seedling.plans.activity import entities
from seedling.session import materialise, run_folder
from seedling.sources.tables import read_table
from seedling.streaming import activity, ingest

#: Of each source's files in one micro-batch. Every batch writes all counts, so their number must not follow that of the files.
BATCH_BYTES = 512 << 20


def stream_snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the snapshot lines into a typed table and a quarantine, then read the table."""
    out = run_folder(spark, "snapshot-stream")
    source = ingest.stream_source_path(base, "snapshot_lines")
    ingest.ingest_snapshot_lines(spark, source, f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint")
    return ingest.read_ingested(spark, f"{out}/table")


def stream_window_activity(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Maintain a table of early-window counts from the commit and issue streams, then read it."""
    out = run_folder(spark, "activity-stream")
    commits_schema = read_table(spark, base, "commits").schema
    issues_schema = read_table(spark, base, "issues").schema
    commits = spark.readStream.schema(commits_schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(
        ingest.stream_source_path(base, "commits")
    )
    issues = spark.readStream.schema(issues_schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(
        ingest.stream_source_path(base, "issues")
    )
    ents = materialise(entities(spark, base).select("repo_id", "created_at"))  # every micro-batch reads them
    counts = activity.window_counts_stream(activity.event_stream(commits, issues), ents, days)
    table = f"window_activity_{uuid.uuid4().hex[:12]}"
    activity.run_window_counts(counts, ents, table, f"{out}/counts", f"{out}/checkpoint")
    return spark.table(table)
