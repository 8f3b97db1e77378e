"""From snapshot records to the model feature table.

The 19 features, in order: six language indicators, the organisation flag,
four early-window counts, four README signals and four derived activity
features. Metadata columns start with ``_`` and the label is ``is_top20``; a
column is a feature unless it is one of those, which guards against leakage by
naming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedling.operators.labels import label_top_quantile

LANGUAGES = ["Python", "JavaScript", "Go", "Rust", "TypeScript"]
LANGUAGE_COLUMNS = [f"lang_{x}" for x in LANGUAGES] + ["lang_Other"]
COUNT_FEATURES = ["commits_30d", "issues_30d", "prs_30d", "contributors_30d"]
README_FEATURES = ["has_readme_30d", "readme_len_30d", "readme_has_image_30d", "readme_has_demo_url_30d"]
DERIVED_FEATURES = [
    "activity_total_30d", "commits_per_contributor_30d", "prs_per_issue_30d", "has_pr_activity_30d",
]
FEATURES = LANGUAGE_COLUMNS + ["is_org"] + COUNT_FEATURES + README_FEATURES + DERIVED_FEATURES
FEATURE_VERSION = "early-window-1"
META_COLUMNS = [
    "_created_at", "_full_name", "_language", "_current_stars", "_batch", "_readme_source", "_contributors_source",
]
LABEL = "is_top20"
INDICATORS = LANGUAGE_COLUMNS + [
    "is_org", "has_readme_30d", "readme_has_image_30d", "readme_has_demo_url_30d", "has_pr_activity_30d",
]

# Nested feature groups for ablation: A language + owner type, B + early counts,
# C + README signals, D all 19, E + embedding components when present.
FEATURE_GROUPS = {
    "A": LANGUAGE_COLUMNS + ["is_org"],
    "B": LANGUAGE_COLUMNS + ["is_org"] + COUNT_FEATURES,
    "C": LANGUAGE_COLUMNS + ["is_org"] + COUNT_FEATURES + README_FEATURES,
    "D": FEATURES,
    "E": FEATURES + [f"emb_{i}" for i in range(8)],
}


class StrictModeError(ValueError):
    """Raised when strict mode meets records without early-window fields."""


def strict_field_audit(records: DataFrame) -> DataFrame:
    """Records lacking both early README keys, records lacking the early contributor key."""
    missing_readme = ~F.col("_has_readme_len_30d") & ~F.col("_has_has_readme_30d")
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(missing_readme).alias("missing_readme_30d"),
        F.count_if(~F.col("_has_contributors_30d")).alias("missing_contributors_30d"),
    ).withColumn("strict_ok", (F.col("missing_readme_30d") == 0) & (F.col("missing_contributors_30d") == 0))


def require_strict(records: DataFrame) -> None:
    """Fail when any record lacks the early-window fields."""
    row = strict_field_audit(records).first()
    if not row["strict_ok"]:
        raise StrictModeError(
            f"{row['missing_readme_30d']} records lack early README fields and "
            f"{row['missing_contributors_30d']} lack early contributors; enable the legacy fallback"
        )


def legacy_fallback(records: DataFrame) -> DataFrame:
    """Early-window or current-state README group and contributors, tagged by source.

    The four README values switch as a group on the presence of either early
    README key; contributors switch on their own key. Nulls become 0 / false.
    """
    strict_readme = F.col("_has_readme_len_30d") | F.col("_has_has_readme_30d")
    strict_contrib = F.col("_has_contributors_30d")

    def pick(flag: Column, early: str, current: str, default) -> Column:
        return F.coalesce(F.when(flag, F.col(early)).otherwise(F.col(current)), F.lit(default))

    def source(flag: Column) -> Column:
        return F.when(flag, F.lit("strict_30d")).otherwise(F.lit("legacy_fallback"))

    return records.select(
        "*",
        pick(strict_readme, "has_readme_30d", "has_readme", False).alias("_f_has_readme"),
        pick(strict_readme, "readme_len_30d", "readme_len", 0).cast("bigint").alias("_f_readme_len"),
        pick(strict_readme, "readme_has_image_30d", "readme_has_image", False).alias("_f_readme_has_image"),
        pick(strict_readme, "readme_has_demo_url_30d", "readme_has_demo_url", False).alias("_f_readme_has_demo_url"),
        source(strict_readme).alias("_readme_source"),
        pick(strict_contrib, "contributors_30d", "contributors", 0).cast("bigint").alias("_f_contributors"),
        source(strict_contrib).alias("_contributors_source"),
    )


def category_one_hot(df: DataFrame, language: str = "language", owner_type: str = "author_type") -> DataFrame:
    """Exact-match language indicators with an Other bucket, ``_language`` and ``is_org``."""
    lang = F.col(language)
    listed = [(lang == F.lit(x)) for x in LANGUAGES]
    cols = [F.coalesce(c, F.lit(False)).cast("int").alias(f"lang_{x}") for c, x in zip(listed, LANGUAGES)]
    cols.append((~F.coalesce(lang.isin(LANGUAGES), F.lit(False))).cast("int").alias("lang_Other"))
    cols.append(F.when(lang.isNull() | (lang == ""), F.lit("Other")).otherwise(lang).alias("_language"))
    cols.append(F.coalesce(F.col(owner_type) == F.lit("Organization"), F.lit(False)).cast("int").alias("is_org"))
    return df.select("*", *cols)


def derived_activity(df: DataFrame) -> DataFrame:
    """Total activity, commits per contributor, PRs per issue and a PR flag.

    Expects ``commits_30d, issues_30d, prs_30d, contributors_30d`` without nulls;
    a zero denominator counts as 1.
    """
    c, i, p, k = (F.col(x) for x in COUNT_FEATURES)
    return df.select(
        "*",
        (c + i + p).cast("bigint").alias("activity_total_30d"),
        (c / F.greatest(k, F.lit(1))).cast("double").alias("commits_per_contributor_30d"),
        (p / F.greatest(i, F.lit(1))).cast("double").alias("prs_per_issue_30d"),
        (p > 0).cast("int").alias("has_pr_activity_30d"),
    )


def feature_rows(records: DataFrame, allow_legacy: bool = True) -> DataFrame:
    """Unlabelled feature rows (metadata and 19 features) of typed snapshot records."""
    if not allow_legacy:
        require_strict(records)
    chosen = legacy_fallback(records)
    base = chosen.select(
        "line_id",
        F.col("created_at").alias("_created_at"),
        F.col("full_name").alias("_full_name"),
        F.coalesce(F.col("current_stars"), F.lit(0)).cast("bigint").alias("_current_stars"),
        F.coalesce(F.col("batch"), F.lit("unknown")).alias("_batch"),
        "_readme_source",
        "_contributors_source",
        "language",
        "author_type",
        *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in ["commits_30d", "issues_30d", "prs_30d"]],
        F.col("_f_contributors").alias("contributors_30d"),
        F.col("_f_has_readme").cast("int").alias("has_readme_30d"),
        F.col("_f_readme_len").alias("readme_len_30d"),
        F.col("_f_readme_has_image").cast("int").alias("readme_has_image_30d"),
        F.col("_f_readme_has_demo_url").cast("int").alias("readme_has_demo_url_30d"),
    )
    featured = derived_activity(category_one_hot(base))
    return featured.select("line_id", *META_COLUMNS, *FEATURES)


def feature_table(records: DataFrame, allow_legacy: bool = True) -> DataFrame:
    """The labelled feature table: top-20% label on ``_current_stars`` over all rows."""
    rows = feature_rows(records, allow_legacy)
    labelled = label_top_quantile(rows, "_current_stars", 0.8, label=LABEL)
    return labelled.select("line_id", *META_COLUMNS, LABEL, *FEATURES)


def feature_type(name: str) -> str:
    """Spark type of a feature column: counts are bigint, ratios double, indicators int."""
    if name in ("commits_per_contributor_30d", "prs_per_issue_30d") or name.startswith("emb_"):
        return "double"
    if name in COUNT_FEATURES or name in ("readme_len_30d", "activity_total_30d"):
        return "bigint"
    return "int"


def feature_columns(df: DataFrame) -> list[str]:
    """Feature columns of a table: everything that is neither metadata nor the label."""
    return [c for c in df.columns if not c.startswith("_") and c not in (LABEL, "line_id")]


def schema_align(df: DataFrame, feature_names: list[str], predict: bool = False) -> DataFrame:
    """Align a table to a saved feature list: missing features as 0, extras dropped, fixed order.

    Metadata columns come first, then the label (unless predicting), then the
    features in list order, then any ``emb_*`` columns of the list.
    """
    present = set(df.columns)
    cols = [F.col(c) for c in META_COLUMNS if c in present]
    if not predict and LABEL in present:
        cols.append(F.col(LABEL))
    for name in feature_names:
        cols.append(F.col(name) if name in present else F.lit(0).cast(feature_type(name)).alias(name))
    return df.select(*cols)


class MissingFeatureError(ValueError):
    """Raised when a table lacks a feature that a saved model needs."""


def require_features(df: DataFrame, feature_names: list[str]) -> None:
    missing = [c for c in feature_names if c not in df.columns]
    if missing:
        raise MissingFeatureError(f"missing features: {', '.join(missing)}")


def snapshot_feature_rows(snapshots: DataFrame) -> DataFrame:
    """Unlabelled feature rows of assembled snapshots (early-window fields are always present)."""
    records = snapshots.select(
        F.col("repo_id").alias("line_id"), "full_name", "language", "author_type", "created_at",
        "current_stars", "batch", "commits_30d", "issues_30d", "prs_30d", "contributors_30d",
        "has_readme_30d", "readme_len_30d", "readme_has_image_30d", "readme_has_demo_url_30d",
        "has_readme", "readme_len", F.lit(None).cast("boolean").alias("readme_has_image"),
        F.lit(None).cast("boolean").alias("readme_has_demo_url"), "contributors",
        F.lit(True).alias("_has_readme_len_30d"), F.lit(True).alias("_has_has_readme_30d"),
        F.lit(True).alias("_has_contributors_30d"),
    )
    return feature_rows(records)
