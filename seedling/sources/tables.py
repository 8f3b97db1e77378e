"""Loading the source tables of a collection folder.

Each table is one Parquet dataset ``<base>/<name>.parquet``. The loaders only
declare the scan; Catalyst prunes columns and pushes filters into it. The
``distinct_*`` helpers remove the redelivered copies the sources promise to be
exact copies, so keeping any one row per key is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of a collection folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def distinct_repos(repos: DataFrame) -> DataFrame:
    """One row per repo_id; rows sharing a repo_id are copies."""
    return repos.dropDuplicates(["repo_id"])
