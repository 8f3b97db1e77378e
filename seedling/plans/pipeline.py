"""End-to-end runs: backtest with a saved bundle, error analysis, diagnostics and fresh-cohort scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedling.operators import diagnostics, labels, models, ranking, reports, scoring
from seedling.operators import features as feat
from seedling.operators.shortlist import explained_shortlist, mean_strength
from seedling.plans import backtest, cohort, snapshots
from seedling.plans.activity import entities
from seedling.session import materialise, run_folder
from seedling.sources.bundle import build_manifest, load_bundle, save_bundle

KEY = backtest.KEY
LABEL = feat.LABEL
ERROR_FEATURES = [
    "commits_30d", "issues_30d", "prs_30d", "contributors_30d", "readme_len_30d", "readme_has_demo_url_30d",
    "activity_total_30d", "commits_per_contributor_30d", "has_pr_activity_30d",
]
SHORTLIST_HOST = "github.com"


def fit_bundle(spark: SparkSession, table: DataFrame, folder: str, seed: int = 42):
    """Refit the forest on all rows and save it with feature order, quantiles and in-sample tier thresholds."""
    fitted = models.forest_recipe(seed=seed)(table, feat.FEATURES, LABEL)
    in_sample = fitted.score(table).select("score")
    counts = table.agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("p")).first()
    manifest = build_manifest(
        feat.FEATURES, feat.FEATURE_VERSION, diagnostics.feature_quantiles(table), scoring.score_thresholds(in_sample),
        int(counts["n"]), int(counts["p"] or 0), seed,
    )
    save_bundle(spark, fitted, manifest, folder)
    return fitted, manifest


def backtest_train(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validate LR, RF and GBT; write held-out scores, the refit forest bundle and a run document."""
    out = run_folder(spark, "backtest")
    folded = backtest.folded_features(spark, base)
    oof = backtest.backtest_scores(spark, base, folded)
    oof.write.parquet(f"{out}/oof_scores")
    results = materialise(models.cv_metrics(oof, LABEL, KEY, ["model"]).select("model", "metric", "mean", "std"))
    fit_bundle(spark, folded.drop("fold"), f"{out}/bundle")
    reports.fact_document(out.rsplit("/", 1)[-1], {"model_results": results}).write.json(f"{out}/run")
    return results


def model_bundle_io(spark: SparkSession, base: str) -> DataFrame:
    """Save the refit forest bundle, reload it, and score every row with both copies."""
    out = run_folder(spark, "bundle")
    table = materialise(snapshots.feature_table(spark, base))
    fitted, _ = fit_bundle(spark, table, out)
    bundle = load_bundle(spark, out)
    before = fitted.score(table).select(KEY, F.col("score").alias("score"))
    after = bundle.model.score(table.select(KEY, *bundle.features)).select(KEY, F.col("score").alias("reloaded_score"))
    return before.join(after, KEY).withColumn("same", F.abs(F.col("score") - F.col("reloaded_score")) < 1e-12)


def forest_oof(spark: SparkSession, base: str, folded: DataFrame | None = None) -> DataFrame:
    folded = folded if folded is not None else backtest.folded_features(spark, base)
    scores = backtest.model_scores(spark, base, "RF", folded).select(KEY, "fold", "score")
    return folded.drop("fold").join(scores, KEY)


def error_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Confident forest errors from held-out scores with their features; a profile per kind is written."""
    out = run_folder(spark, "error-analysis")
    scored = materialise(forest_oof(spark, base))
    cases = diagnostics.confident_errors(scored, KEY, LABEL, "score").select(
        "kind", "rank", KEY, "_full_name", "_language", "_current_stars", LABEL, "score", *ERROR_FEATURES
    )
    profile = diagnostics.error_profile(cases, {
        "mean_commits": "commits_30d", "mean_issues": "issues_30d", "mean_readme_len": "readme_len_30d",
        "mean_stars": "_current_stars",
    })
    profile.write.json(f"{out}/profile")
    return cases


def feature_segments(table: DataFrame, segment_cv: DataFrame) -> DataFrame:
    seg = table.withColumnRenamed("_language", "segment")
    return diagnostics.segment_summary(seg, segment_cv.select("segment", "auc"), "segment", LABEL)


def ablation_deltas(spark: SparkSession, base: str) -> DataFrame:
    """AUC change between consecutive feature groups of the ablation."""
    return reports.ablation_deltas(backtest.feature_ablation(spark, base))


def anomaly_rules(spark: SparkSession, base: str) -> DataFrame:
    """Anomalies from segment rates and sizes, fallback rows, strong correlations and the time-split gap."""
    table = materialise(snapshots.feature_table(spark, base))
    segments = feature_segments(table, spark.createDataFrame([], "segment string, auc double"))
    provenance = snapshots.feature_provenance(spark, base)
    correlations = diagnostics.feature_correlations(table)
    time_split = backtest.time_split_backtest(spark, base)
    return reports.anomaly_rules(segments, provenance, correlations, time_split)


def diagnostics_report(spark: SparkSession, base: str) -> DataFrame:
    """``section, content``: one JSON document per diagnostics section of a run, also written to the run folder."""
    out = run_folder(spark, "diagnostics")
    table = materialise(snapshots.feature_table(spark, base))
    folded = backtest.folded_features(spark, base)
    quantile_free = {
        "task_summary": table.agg(
            F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("positives"),
            (F.sum(LABEL) / F.count(F.lit(1))).alias("positive_rate"),
            F.min(F.when(F.col(LABEL) == 1, F.col("_current_stars"))).alias("min_positive_stars"),
        ),
        "baselines": diagnostics.single_feature_baselines(table),
        "correlations": diagnostics.feature_correlations(table),
        "provenance": snapshots.feature_provenance(spark, base),
    }
    segment_cv = backtest.segment_cross_validate(spark, base)
    segments = feature_segments(table, segment_cv)
    ablation = materialise(
        backtest.group_auc(spark, base, folded, {k: v for k, v in feat.FEATURE_GROUPS.items() if k != "E"})
    )
    # Group D is the forest on all features over the same folds: its CV AUC is the time split's reference.
    cv_auc = ablation.filter(F.col("grp") == "D").select(F.col("auc_mean").alias("_cv_auc"))
    time_split = backtest.time_split_backtest(spark, base, folded, cv_auc)
    sections = dict(quantile_free)
    sections["segments"] = segments
    sections["importances"] = backtest.importance_rows(spark, table)
    sections["ablation"] = reports.ablation_deltas(ablation)
    sections["time_split"] = time_split
    sections["anomalies"] = reports.anomaly_rules(segments, sections["provenance"], sections["correlations"], time_split)
    rows = None
    for name, df in sections.items():
        part = reports.nest_rows(df, "content").select(F.lit(name).alias("section"), "content")
        rows = part if rows is None else rows.unionByName(part)
    rows = materialise(rows)
    rows.write.json(f"{out}/diagnostics")
    return rows


def fresh_features(spark: SparkSession, base: str, as_of: dt.date) -> DataFrame:
    """Feature rows of the repositories that are 30 to 45 days old on ``as_of``."""
    fresh = cohort.cohort_age_window(spark, base, as_of).select("repo_id")
    picked = fresh.join(entities(spark, base).select("repo_id", "language"), "repo_id").withColumn("policy", F.lit("age_window"))
    return feat.snapshot_feature_rows(cohort.assemble_cohort(spark, base, picked, batch=f"fresh_{as_of.isoformat()}"))


def shortlist_reasons(
    spark: SparkSession, base: str, as_of: dt.date = dt.date(2025, 6, 30), top_k: int = 10, bundle_folder: str | None = None
) -> DataFrame:
    """The shortlist of the fresh cohort with the signals behind each score, also written as a document.

    Scores are the mean strength of eight early signals, or those of a saved model bundle.
    """
    score = mean_strength
    if bundle_folder:
        model = load_bundle(spark, bundle_folder).model
        score = lambda rows: model.score(rows).withColumnRenamed("score", "attention_score")
    training = materialise(snapshots.feature_table(spark, base))
    shortlist = materialise(explained_shortlist(fresh_features(spark, base, as_of), training, top_k, score))
    document = reports.fact_document(f"fresh_{as_of.isoformat()}", {"shortlist": shortlist})
    document.write.json(f"{run_folder(spark, 'shortlist')}/document")
    return shortlist


def score_cohort(
    spark: SparkSession, base: str, bundle_folder: str, as_of: dt.date = dt.date(2025, 6, 30), top_k: int = 10
) -> DataFrame:
    """Explained top-k shortlist of the fresh cohort, scored with a saved bundle."""
    bundle = load_bundle(spark, bundle_folder)
    rows = fresh_features(spark, base, as_of)
    feat.require_features(rows, bundle.features)
    scored = bundle.model.score(rows).withColumnRenamed("score", "attention_score")
    order = [F.col("attention_score").desc(), F.col("_full_name").asc()]
    top = scored.orderBy(*order).limit(top_k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    tiered = scoring.action_tiers(top, bundle.thresholds(spark), "attention_score")
    explained = scoring.reasons_and_risks(tiered, bundle.quantiles(spark))
    return explained.select(
        "rank", F.col("_full_name").alias("full_name"),
        F.concat(F.lit(f"https://{SHORTLIST_HOST}/"), F.col("_full_name")).alias("url"),
        F.col("_language").alias("language"), "attention_score", "action",
        F.col("_current_stars").alias("current_stars"), F.col("_created_at").alias("created_at"), "reasons", "risks",
    )


def cohort_scoring(spark: SparkSession, base: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Train and save the bundle from the snapshot lines, then score and shortlist the fresh cohort."""
    out = run_folder(spark, "cohort-scoring")
    table = materialise(snapshots.feature_table(spark, base))
    fit_bundle(spark, table, f"{out}/bundle")
    shortlist = materialise(score_cohort(spark, base, f"{out}/bundle", as_of))
    reports.fact_document(f"fresh_{as_of.isoformat()}", {"shortlist": shortlist}).write.json(f"{out}/shortlist")
    return shortlist


def fact_document_sink(spark: SparkSession, base: str) -> DataFrame:
    """One JSON document for a run: model results, diagnostics, error cases and the shortlist."""
    out = run_folder(spark, "facts")
    folded = backtest.folded_features(spark, base)
    oof = backtest.backtest_scores(spark, base, folded)
    results = models.cv_metrics(oof, LABEL, KEY, ["model"])
    table = folded.drop("fold")
    rf = oof.filter(F.col("model") == "RF").select(KEY, "score").join(table, KEY)
    errors = diagnostics.confident_errors(rf, KEY, LABEL, "score").select("kind", "rank", "_full_name", "score", LABEL)
    fit_bundle(spark, table, f"{out}/bundle")
    shortlist = score_cohort(spark, base, f"{out}/bundle")
    doc = materialise(reports.fact_document(out.rsplit("/", 1)[-1], {
        "model_results": results,
        "baselines": diagnostics.single_feature_baselines(table),
        "error_cases": errors,
        "shortlist": shortlist,
    }))
    doc.write.json(f"{out}/document")
    return doc


DOCUMENT_KEYS = {
    "task": [], "models": ["model", "metric"], "baselines": ["feature"], "per_language": ["segment"],
    "feature_importance": ["model", "rank"], "feature_correlations": ["feature_a", "feature_b"], "ablation": ["grp"],
    "validation": [], "feature_provenance": ["field_group"],
}


def task_facts(table: DataFrame) -> DataFrame:
    """One row about the labelled feature table: sizes, positive rate, label threshold and lowest stars of a positive."""
    facts = table.agg(
        F.count("*").alias("rows"), F.sum(LABEL).cast("bigint").alias("positives"),
        F.min(F.when(F.col(LABEL) == 1, F.col("_current_stars"))).alias("min_positive_stars"),
    ).crossJoin(labels.quantile_threshold(table, "_current_stars"))
    per_language = table.groupBy("_language").count().agg(F.map_from_entries(F.collect_list(F.struct("_language", "count"))).alias("language_counts"))
    return facts.crossJoin(per_language).select(
        "rows", "positives", (F.col("rows") - F.col("positives")).alias("negatives"), F.try_divide("positives", "rows").alias("positive_rate"),
        "threshold", "min_positive_stars", "language_counts",
    )


def run_document(spark: SparkSession, base: str) -> DataFrame:
    """Write a run's full diagnostics as one JSON document and return every number in it.

    Models are fitted once: the cross-validated forest of the model comparison is also the reference
    of the time split. The rows (section, item, metric, value) are read back from the written document.
    """
    folded = backtest.folded_features(spark, base)
    table = folded.drop("fold")
    results = materialise(models.cv_metrics(backtest.backtest_scores(spark, base, folded), LABEL, KEY, ["model"]).select("model", "metric", "mean", "std"))
    forest_auc = results.filter("model = 'RF' and metric = 'auc'").select(F.col("mean").alias("_cv_auc"))
    segments = backtest.segment_cross_validate(spark, base)
    sections = {
        "task": task_facts(table),
        "models": results,
        "baselines": diagnostics.single_feature_baselines(table),
        "per_language": segments,
        "feature_importance": backtest.top_importances(spark, table),
        "feature_correlations": diagnostics.feature_correlations(table),
        "ablation": backtest.feature_ablation(spark, base, folded),
        "validation": backtest.time_split_backtest(spark, base, folded, forest_auc),
        "feature_provenance": snapshots.feature_provenance(spark, base),
    }
    sections = {name: materialise(rows) for name, rows in sections.items()}
    anomalies = reports.anomaly_rules(
        feature_segments(table, segments), sections["feature_provenance"], sections["feature_correlations"], sections["validation"]
    )
    out = run_folder(spark, "run-document")
    reports.fact_document(out.rsplit("/", 1)[-1], sections | {"anomalies": anomalies}).select("document").write.text(f"{out}/document")
    written = spark.read.text(f"{out}/document", wholetext=True).withColumnRenamed("value", "document")
    return reports.document_numbers(written, {name: (rows.schema, DOCUMENT_KEYS[name]) for name, rows in sections.items()})
