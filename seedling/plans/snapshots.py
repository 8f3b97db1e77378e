"""Jobs over snapshot lines: scans, audits, the feature table and its diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import diagnostics, features, labels, scoring
from seedling.session import run_folder
from seedling.sources import feature_io, snapshots
from seedling.sources.tables import read_table

FEATURE_EXTRACT_COLUMNS = [
    "line_id", "_full_name", "_created_at", "_language", "_current_stars", "_batch", "_readme_source",
    "_contributors_source", "is_top20", *features.FEATURES,
]


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snapshot_lines")


def records(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of the well-formed lines (malformed lines left out)."""
    return snapshots.read_snapshots(lines(spark, base), quarantine=True)


def snapshot_scan(spark: SparkSession, base: str, quarantine: bool = True) -> DataFrame:
    """Typed scan of the snapshot lines; malformed lines quarantined under the run folder."""
    out = run_folder(spark, "snapshot-scan")
    return snapshots.snapshot_scan(lines(spark, base), quarantine, f"{out}/quarantine" if quarantine else None)


def seen_keys_scan(spark: SparkSession, base: str, files: list[str] | None = None) -> DataFrame:
    """Distinct repository names already collected in the chosen snapshot files."""
    return snapshots.seen_keys(lines(spark, base), files)


def strict_field_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of records lacking early-window fields, and whether strict mode may run."""
    return features.strict_field_audit(records(spark, base))


def legacy_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Early-window or current-state README group and contributors per record."""
    chosen = features.legacy_fallback(records(spark, base))
    return chosen.select(
        "line_id",
        F.col("_f_has_readme").alias("has_readme"),
        F.col("_f_readme_len").alias("readme_len"),
        F.col("_f_readme_has_image").alias("readme_has_image"),
        F.col("_f_readme_has_demo_url").alias("readme_has_demo_url"),
        F.col("_readme_source").alias("readme_source"),
        F.col("_f_contributors").alias("contributors"),
        F.col("_contributors_source").alias("contributors_source"),
    )


def category_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Language indicators, ``_language`` and the organisation flag per record."""
    return features.category_one_hot(records(spark, base)).select(
        "line_id", "_language", *features.LANGUAGE_COLUMNS, "is_org"
    )


def derived_activity(spark: SparkSession, base: str) -> DataFrame:
    """Total activity, commits per contributor, PRs per issue and PR flag per record."""
    rows = features.feature_rows(records(spark, base))
    return rows.select("line_id", *features.DERIVED_FEATURES)


def feature_table(spark: SparkSession, base: str, allow_legacy: bool = True) -> DataFrame:
    """The labelled feature table of all well-formed snapshot lines."""
    return features.feature_table(records(spark, base), allow_legacy)


def feature_extract(spark: SparkSession, base: str, allow_legacy: bool = True) -> DataFrame:
    """Feature extraction with its side outputs.

    Quarantines malformed lines, audits strict fields (failing in strict mode),
    writes the audit's counts, the feature table, the label threshold and positive
    count, and the feature medians, p75 and p90, all under one run folder; returns the table.
    """
    out = run_folder(spark, "feature-extract")
    recs = snapshots.read_snapshots(lines(spark, base), quarantine=True, quarantine_path=f"{out}/quarantine")
    features.strict_field_audit(recs).write.json(f"{out}/strict_fields")
    table = features.feature_table(recs, allow_legacy).select(*FEATURE_EXTRACT_COLUMNS)
    table.write.parquet(f"{out}/features")
    written = spark.read.parquet(f"{out}/features")
    threshold = labels.quantile_threshold(written, "_current_stars")
    counts = written.agg(F.count(F.lit(1)).alias("rows"), F.sum("is_top20").cast("bigint").alias("positives"))
    threshold.crossJoin(counts).write.json(f"{out}/label")
    diagnostics.feature_quantiles(written).write.json(f"{out}/feature_stats")
    return written


def feature_table_io(spark: SparkSession, base: str) -> DataFrame:
    """Write the labelled feature table as CSV with a header and read it back with declared types."""
    path = f"{run_folder(spark, 'feature-table')}/features_csv"
    feature_io.write_feature_table(feature_table(spark, base).select(*FEATURE_EXTRACT_COLUMNS), path)
    return feature_io.read_feature_table(spark, path)


def label_by_batch(spark: SparkSession, base: str) -> DataFrame:
    """One top-20% threshold per collection batch, with a report per batch."""
    rows = records(spark, base).select(
        "line_id",
        F.coalesce(F.col("batch"), F.lit("unknown")).alias("batch"),
        F.coalesce(F.col("current_stars"), F.lit(0)).alias("stars"),
    )
    labelled = labels.label_top_quantile(rows, "stars", 0.8, by=["batch"])
    return labels.label_report(labelled, by=["batch"]).select("batch", "rows", "threshold", "positives", "positive_share")


def cohort_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Records per batch, policy and language, with totals and language shares."""
    return diagnostics.cohort_distribution(records(spark, base))


def one_hot_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the indicator columns of the feature table."""
    return diagnostics.one_hot_totals(feature_table(spark, base))


def feature_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Strict and fallback rows per field group."""
    return diagnostics.feature_provenance(features.legacy_fallback(records(spark, base)))


def feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Strongest Pearson correlations between features."""
    return diagnostics.feature_correlations(feature_table(spark, base))


def single_feature_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Six raw features and a random row as rankers of the label."""
    return diagnostics.single_feature_baselines(feature_table(spark, base))


def feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, p75 and p90 of every feature."""
    return diagnostics.feature_quantiles(feature_table(spark, base))


def reasons_and_risks(spark: SparkSession, base: str) -> DataFrame:
    """Reason and risk codes of every feature row."""
    table = feature_table(spark, base)
    return scoring.reasons_and_risks(table, diagnostics.feature_quantiles(table)).select("line_id", "reasons", "risks")


def threshold_explanation(spark: SparkSession, base: str) -> DataFrame:
    """Threshold explanation signals of every feature row."""
    table = feature_table(spark, base)
    return scoring.threshold_explanation(table, diagnostics.feature_quantiles(table)).select("line_id", "signals")
