"""Feature tables as interchange files: CSV with a header, or Parquet, read back with a declared schema.

Reading never infers types: every column of the feature table has a declared
type, the header is checked against the schema, a table without the label is
refused when a label is required, and feature columns are told apart from
metadata by name (metadata starts with ``_``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import features as feat

KEY = "line_id"
META_TYPES = {
    "_full_name": "string", "_created_at": "timestamp", "_language": "string", "_current_stars": "bigint",
    "_batch": "string", "_readme_source": "string", "_contributors_source": "string",
}
# Microsecond timestamps survive the text round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {"header": "true", "escape": '"', "timestampFormat": TIMESTAMP_FORMAT}


class MissingLabelError(ValueError):
    """Raised when a feature table without the label is read for training."""


def column_type(name: str) -> str:
    if name == KEY:
        return "bigint"
    if name == feat.LABEL:
        return "int"
    if name in META_TYPES:
        return META_TYPES[name]
    return feat.feature_type(name)


def table_schema(columns: list[str]) -> str:
    """Declared schema (DDL) of a feature table with these columns, in this order."""
    return ", ".join(f"`{c}` {column_type(c)}" for c in columns)


def write_feature_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a feature table; CSV gets a header row."""
    writer = df.write
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of a CSV feature table (reads the header only, no type inference)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path).columns


def read_feature_table(spark: SparkSession, path: str, fmt: str = "csv", require_label: bool = True) -> DataFrame:
    """Read a feature table with declared types; fails on a malformed row or a missing label."""
    columns = header_columns(spark, path) if fmt == "csv" else spark.read.parquet(path).columns
    if require_label and feat.LABEL not in columns:
        raise MissingLabelError(f"feature table at {path} has no {feat.LABEL} column")
    schema = table_schema(columns)
    if fmt == "csv":
        reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false").option("mode", "FAILFAST")
        return reader.csv(path)
    return spark.read.parquet(path).select(*[F.col(c).cast(column_type(c)) for c in columns])


def split_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """(feature columns, metadata columns) of a feature table, by name."""
    features = feat.feature_columns(df)
    meta = [c for c in df.columns if c not in features and c != feat.LABEL]
    return features, meta
