"""Snapshot lines: raw JSON Lines records of earlier collections.

Each good line is one JSON object ``{"snapshot": {...}, "labels": {...},
"batch", "sampling_policy", "query_language"}``. Lines are parsed once into a
VARIANT; every field is then read with a lenient typed lookup, and the presence
of a key (as opposed to a null value) stays visible, which the strict-field
audit and the legacy fallback need.

Blank lines are skipped. A non-blank line that is not one JSON object is
malformed: fatal by default, or routed to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedling.functions.json_text import one_json_value
from seedling.session import materialise

SNAPSHOT_FIELDS: dict[str, str] = {
    "name": "string",
    "full_name": "string",
    "language": "string",
    "topics": "array<string>",
    "description": "string",
    "license": "string",
    "commits_30d": "bigint",
    "issues_30d": "bigint",
    "prs_30d": "bigint",
    "contributors_30d": "bigint",
    "has_readme_30d": "boolean",
    "readme_len_30d": "bigint",
    "readme_has_image_30d": "boolean",
    "readme_has_demo_url_30d": "boolean",
    "readme_ref_sha": "string",
    "has_readme": "boolean",
    "readme_len": "bigint",
    "readme_has_image": "boolean",
    "readme_has_demo_url": "boolean",
    "contributors": "bigint",
    "author_followers": "bigint",
    "author_public_repos": "bigint",
    "author_type": "string",
    "window_since": "timestamp",
    "window_until": "timestamp",
}

LABEL_FIELDS: dict[str, str] = {
    "current_stars": "bigint",
    "current_forks": "bigint",
    "created_at": "timestamp",
    "last_commit_at": "timestamp",
}

TOP_FIELDS: dict[str, str] = {"batch": "string", "sampling_policy": "string", "query_language": "string"}

# Keys whose presence decides between early-window and current-state values.
PRESENCE_KEYS = ["readme_len_30d", "has_readme_30d", "contributors_30d"]


class MalformedSnapshotLine(ValueError):
    """Raised when a malformed line is met and quarantine is off."""


def _get(v: Column, path: str, kind: str) -> Column:
    if kind == "timestamp":
        return F.try_variant_get(v, path, "string").try_cast("timestamp")
    return F.try_variant_get(v, path, kind)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_v`` (parsed VARIANT), ``_blank`` and ``_ok`` (one JSON object) to each line."""
    trimmed = F.regexp_replace(F.col("line"), r"(?U)^\s+|\s+$", "")
    v = one_json_value(F.col("line"))
    return lines.select(
        "*",
        v.alias("_v"),
        (F.length(trimmed) == 0).alias("_blank"),
    ).withColumn(
        "_ok",
        F.col("_v").isNotNull()
        & F.startswith(F.schema_of_variant(F.col("_v")), F.lit("OBJECT"))
        & F.startswith(trimmed, F.lit("{")),
    )


def typed_records(parsed: DataFrame) -> DataFrame:
    """Flatten well-formed parsed lines into typed columns plus key-presence flags."""
    v = F.col("_v")
    cols = [F.col("line_id"), F.col("file"), F.col("line_no")]
    cols += [_get(v, f"$.snapshot.{k}", t).alias(k) for k, t in SNAPSHOT_FIELDS.items()]
    cols += [_get(v, f"$.labels.{k}", t).alias(k) for k, t in LABEL_FIELDS.items()]
    cols += [_get(v, f"$.{k}", t).alias(k) for k, t in TOP_FIELDS.items()]
    cols += [F.variant_get(v, f"$.snapshot.{k}", "variant").isNotNull().alias(f"_has_{k}") for k in PRESENCE_KEYS]
    return parsed.filter(F.col("_ok")).select(*cols)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed non-blank lines with their position."""
    return parsed.filter(~F.col("_blank") & ~F.col("_ok")).select("line_id", "file", "line_no", "line")


def read_snapshots(lines: DataFrame, quarantine: bool = False, quarantine_path: str | None = None) -> DataFrame:
    """Typed snapshot records of all well-formed lines.

    With ``quarantine=False`` one malformed line fails the job. With quarantine
    on, malformed lines are written to ``quarantine_path`` (when given) and left out.
    """
    parsed = classify_lines(lines)
    if quarantine_path is not None:
        # Parsed once: the quarantine write and the typed records both read the checkpoint.
        parsed = materialise(parsed)
    bad = quarantined(parsed)
    if not quarantine:
        if bad.limit(1).count() > 0:
            first = bad.limit(1).collect()[0]
            raise MalformedSnapshotLine(f"malformed snapshot line {first['line_no']} of {first['file']}")
    elif quarantine_path is not None:
        bad.write.parquet(quarantine_path)
    return typed_records(parsed)


def snapshot_scan(lines: DataFrame, quarantine: bool = True, quarantine_path: str | None = None) -> DataFrame:
    """The typed columns of the scan: identity, two counts, stars, creation time and batch."""
    return read_snapshots(lines, quarantine, quarantine_path).select(
        "line_id", "file", "full_name", "language", "commits_30d", "contributors_30d", "current_stars",
        "created_at", "batch",
    )


def seen_keys(lines: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Distinct non-empty ``snapshot.full_name`` strings over the chosen files; bad lines are ignored."""
    chosen = lines if files is None else lines.filter(F.col("file").isin(files))
    parsed = classify_lines(chosen).filter(F.col("_ok"))
    name = F.variant_get(F.col("_v"), "$.snapshot.full_name", "variant")
    is_string = F.schema_of_variant(name) == F.lit("STRING")
    value = F.variant_get(F.col("_v"), "$.snapshot.full_name", "string")
    return (
        parsed.filter(name.isNotNull() & is_string & (F.length(value) > 0))
        .select(value.alias("full_name"))
        .distinct()
    )
