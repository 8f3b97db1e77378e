"""Snapshot lines as a stream into a typed table and a quarantine table.

Two file-sink queries read the same source: parsed rows and malformed lines.
The file sink records committed files in its own log and the source records
processed files in the checkpoint, so a stopped job restarts without losing or
repeating a line. Readers of the sinks see only committed files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from seedling.sources import snapshots

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])


def stream_source_path(base: str, table: str) -> str:
    """Path a file stream can watch for one table: its folder, or a one-file pattern for a single file."""
    path = f"{base.rstrip('/')}/{table}.parquet"
    if "://" not in path and os.path.isfile(path):
        return f"{base.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"
    return path


def ingest_snapshot_lines(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, files_per_trigger: int = 1,
) -> None:
    """Process every line available now into ``table`` (parsed) and ``quarantine`` (malformed).

    Safe to call again after a stop: only lines of unprocessed source files are read.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    parsed = snapshots.classify_lines(lines)
    good = snapshots.typed_records(parsed).select(
        "line_id", "file", "full_name", "language", "commits_30d", "contributors_30d", "current_stars", "created_at", "batch",
    )
    bad = snapshots.quarantined(parsed)
    queries = [
        good.writeStream.format("parquet").option("path", table).option("checkpointLocation", f"{checkpoint}/table")
        .trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)
