"""Backtests over the snapshot feature table: cross-validated models and experiments."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedling.operators import features as feat
from seedling.operators.embeddings import principal_axes, project
from seedling.operators import metrics, models, ranking, splits
from seedling.plans import snapshots
from seedling.session import checkpoint_root, materialise

KEY = "line_id"
LABEL = feat.LABEL


def folded_features(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The labelled feature table with stratified folds, checkpointed once for all fits."""
    checkpoint_root(spark)
    table = snapshots.feature_table(spark, base)
    return materialise(splits.stratified_folds(table, KEY, LABEL, k, seed))


def model_scores(spark: SparkSession, base: str, model: str, folded: DataFrame | None = None) -> DataFrame:
    """Held-out scores of one classifier for every feature row."""
    folded = folded if folded is not None else folded_features(spark, base)
    oof = models.out_of_fold(folded, feat.FEATURES, LABEL, KEY, models.RECIPES[model](), folds=list(range(5)))
    return oof.select(KEY, F.col("fold").cast("int"), F.col(LABEL).cast("int"), "score")


def logistic_scores(spark: SparkSession, base: str) -> DataFrame:
    """Held-out scores of the standardized, class-balanced logistic regression."""
    return model_scores(spark, base, "LR")


def forest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Held-out scores of the class-balanced forest of 200 unpruned trees."""
    return model_scores(spark, base, "RF")


def boosted_scores(spark: SparkSession, base: str) -> DataFrame:
    """Held-out scores of the boosted trees (200 rounds, rate 0.05, depth 4, positives x4)."""
    return model_scores(spark, base, "GBT")


def _parallel(fn, items, threads: int = 4):
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(items)))) as pool:
        return list(pool.map(fn, items))


def cross_validate_oof(spark: SparkSession, base: str, model: str = "RF") -> DataFrame:
    """Fold-averaged metrics and pooled P@k of one classifier's held-out scores."""
    oof = model_scores(spark, base, model).withColumn("model", F.lit(model))
    return models.cv_metrics(oof, LABEL, KEY, ["model"]).select("model", "metric", "mean", "std")


def backtest_scores(spark: SparkSession, base: str, folded: DataFrame | None = None) -> DataFrame:
    """Held-out scores of LR, RF and GBT, checkpointed (``model, line_id, fold, is_top20, score``)."""
    folded = folded if folded is not None else folded_features(spark, base)
    parts = _parallel(lambda m: model_scores(spark, base, m, folded).withColumn("model", F.lit(m)), list(models.RECIPES), 3)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return materialise(out)


def group_auc(spark: SparkSession, base: str, folded: DataFrame, groups: dict[str, list[str]]) -> DataFrame:
    """Forest CV AUC (mean and population std over folds) per feature group."""
    def run(item):
        name, cols = item
        return models.out_of_fold(folded, cols, LABEL, KEY, models.forest_recipe(), folds=list(range(5))).withColumn("grp", F.lit(name))

    oof = reduce(DataFrame.unionByName, _parallel(run, list(groups.items()), 2))
    found = ranking.auc_ap(oof, LABEL, "score", ["grp", "fold"]).groupBy("grp").agg(
        F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_std")
    )
    names = spark.createDataFrame([(name, len(cols)) for name, cols in groups.items()], "grp string, n_features int")
    return names.join(found, "grp", "left")


def feature_ablation(spark: SparkSession, base: str, folded: DataFrame | None = None, only: list[str] | None = None) -> DataFrame:
    """Forest CV AUC on nested feature groups A (7), B (11), C (15), D (19) and E when embeddings exist.

    ``folded`` is another feature table with folds, such as one with embedding components; ``only`` names groups.
    """
    folded = folded if folded is not None else folded_features(spark, base)
    present = set(folded.columns)
    groups = {}
    for name, cols in feat.FEATURE_GROUPS.items():
        kept = [c for c in cols if c in present]
        if (name == "E" and len(kept) == len(feat.FEATURES)) or (only and name not in only):
            continue
        groups[name] = kept
    return group_auc(spark, base, folded, groups).select("grp", F.col("n_features").cast("int"), "auc_mean", "auc_std")


def time_split_backtest(
    spark: SparkSession, base: str, folded: DataFrame | None = None, cv_auc: DataFrame | None = None
) -> DataFrame:
    """Forest trained on the earliest 80% of snapshots, tested on the rest, against its CV AUC.

    ``cv_auc`` (one row, column ``_cv_auc``) reuses a forest CV AUC already computed on
    the same folds, such as the all-features ablation group, instead of fitting it again.
    """
    folded = folded if folded is not None else folded_features(spark, base)
    split = materialise(splits.chronological_split(folded, "_created_at", KEY))
    train = split.filter(F.col("part") == "train")
    test = split.filter(F.col("part") == "test")
    fitted = models.forest_recipe()(train, feat.FEATURES, LABEL)
    scored = fitted.score(test).select(KEY, LABEL, "score")
    ranked = ranking.ranking_report(scored, LABEL, "score", KEY, [], short_groups="null")
    conf = metrics.confusion_metrics(scored, LABEL, "score")
    if cv_auc is None:
        cv = models.out_of_fold(folded, feat.FEATURES, LABEL, KEY, models.forest_recipe(), folds=list(range(5)))
        cv_auc = ranking.auc_ap(cv, LABEL, "score", ["fold"]).agg(F.avg("auc").alias("_cv_auc"))
    sizes = split.agg(
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"),
        F.first("split_at").alias("split_at"),
        (F.sum(F.when(F.col("part") == "test", F.col(LABEL))) / F.count_if(F.col("part") == "test")).alias("test_positive_rate"),
    )
    return sizes.crossJoin(ranked).crossJoin(conf).crossJoin(cv_auc).select(
        "n_train", "n_test", "split_at", "test_positive_rate", "auc", "ap", "f1", "p_at_10", "p_at_20",
        (F.col("auc") - F.col("_cv_auc")).alias("auc_gap"),
    )


def segment_cross_validate(spark: SparkSession, base: str, segments: list[str] | None = None) -> DataFrame:
    """A separate forest per language segment with its CV AUC, or the reason it has none."""
    segments = segments or feat.LANGUAGES
    table = materialise(snapshots.feature_table(spark, base).filter(F.col("_language").isin(segments)))
    counts = {r["_language"]: (r["n"], r["pos"]) for r in table.groupBy("_language").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("pos")).collect()}

    def run(segment: str):
        n, pos = counts.get(segment, (0, 0))
        pos = int(pos or 0)
        neg = n - pos
        folds = max(2, min(5, pos, neg))
        if n < 30:
            return (segment, n, pos, None, "insufficient_samples", None)
        if pos == 0 or neg == 0:
            return (segment, n, pos, None, "single_class", None)
        status = "low_samples" if n < 50 else "ok"
        rows = splits.stratified_folds(table.filter(F.col("_language") == segment), KEY, LABEL, folds)
        rows = materialise(rows)
        # a fold can be scored and ranked only if both classes are inside it and outside it
        sizes = rows.groupBy("fold").agg(F.sum(LABEL).alias("pos"), F.sum(1 - F.col(LABEL)).alias("neg")).collect()
        usable = [r["fold"] for r in sizes if 0 < r["pos"] < pos and 0 < r["neg"] < neg]
        if not usable:
            return (segment, n, pos, folds, "insufficient_samples", None)
        oof = models.out_of_fold(rows, feat.FEATURES, LABEL, KEY, models.forest_recipe(), folds=sorted(usable), threads=2)
        auc = ranking.auc_ap(oof, LABEL, "score", ["fold"]).agg(F.avg("auc")).first()[0]
        return (segment, n, pos, folds, status, auc)

    rows = _parallel(run, segments, 3)
    schema = "segment string, n bigint, positives bigint, folds int, status string, auc double"
    return spark.createDataFrame(rows, schema)


def importance_rows(spark: SparkSession, table: DataFrame) -> DataFrame:
    """``model, feature, importance`` of RF and GBT importances and |LR coefficient|, refit on all rows."""
    def run(name):
        fitted = models.RECIPES[name]()(table, feat.FEATURES, LABEL)
        return [(name, f, float(v)) for f, v in zip(feat.FEATURES, fitted.importances())]

    rows = [r for part in _parallel(run, list(models.RECIPES), 3) for r in part]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def top_importances(spark: SparkSession, table: DataFrame, top: int = 10) -> DataFrame:
    """``model, rank, feature, importance``: the ``top`` features of each model refitted on ``table``."""
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = importance_rows(spark, table).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("model", "rank", "feature", "importance")


def feature_importance(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Top ten features per model by importance or absolute standardized coefficient."""
    return top_importances(spark, materialise(snapshots.feature_table(spark, base)), top)


REGRESSORS = {"ridge": models.ridge_recipe, "forest": models.forest_regressor_recipe, "boosted": models.boosted_regressor_recipe}


def regression_cv(spark: SparkSession, base: str) -> DataFrame:
    """Ridge, forest and boosted regressors on log stars; fold means of RMSE, MAE and R², best by R²."""
    checkpoint_root(spark)
    table = snapshots.feature_table(spark, base).withColumn("y", F.log1p(F.col("_current_stars").cast("double")))
    folded = materialise(splits.random_folds(table, KEY, 5, 42))

    def run(name):
        oof = models.out_of_fold(folded, feat.FEATURES, "y", KEY, REGRESSORS[name](), kind="regressor", folds=list(range(5)))
        per_fold = metrics.regression_metrics(oof.withColumnRenamed("score", "prediction"), "y", "prediction", ["fold"])
        return per_fold.agg(F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"), F.avg("r2").alias("r2")).select(
            F.lit(name).alias("model"), "rmse", "mae", "r2"
        )

    parts = _parallel(run, list(REGRESSORS), 3)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    best = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model"))
    return out.withColumn("best", F.row_number().over(best) == 1)


def standardized_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature table with every feature as an all-row population z-score (constants 0)."""
    table = snapshots.feature_table(spark, base)
    return splits.standardize(table, feat.FEATURES)


def with_clusters(table: DataFrame, k: int = 4, starts: int = 20, max_iter: int = 300) -> DataFrame:
    """Adds ``cluster``: k-means on the standardized features of ``table``, best of ``starts`` seeds, numbered by positive rate."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = materialise(VectorAssembler(inputCols=feat.FEATURES, outputCol="features").transform(table).drop(*feat.FEATURES))

    def fit(seed):
        model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||", tol=1e-6).fit(vec)
        return model.summary.trainingCost, seed, model

    fits = _parallel(fit, list(range(starts)), 4)
    best = min(fits, key=lambda t: (t[0], t[1]))[2]
    assigned = best.transform(vec).withColumnRenamed("prediction", "_orig").drop("features")
    rates = assigned.groupBy("_orig").agg((F.sum(LABEL) / F.count(F.lit(1))).alias("rate"))
    order = Window.orderBy(F.col("rate").desc(), F.col("_orig").asc())
    renumber = rates.select("_orig", (F.row_number().over(order) - 1).cast("int").alias("cluster"))
    return assigned.join(F.broadcast(renumber), "_orig").drop("_orig")


def kmeans_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Four clusters of snapshots with similar features."""
    return with_clusters(standardized_features(spark, base).select(KEY, LABEL, *feat.FEATURES)).select(KEY, "cluster")


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Two principal components of the standardized features per row."""
    z = materialise(standardized_features(spark, base))
    axes, _ = principal_axes(z, feat.FEATURES, 2)
    return project(z, feat.FEATURES, axes, ["pc1", "pc2"]).select(KEY, LABEL, "pc1", "pc2")


def cluster_map(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot in two dimensions with its cluster and label, and the share of variance each dimension shows.

    The shares are null when no feature varies. An empty table gives no rows.
    """
    z = materialise(standardized_features(spark, base).select(KEY, LABEL, *feat.FEATURES))
    if z.isEmpty():
        return spark.createDataFrame([], f"{KEY} bigint, {LABEL} int, pc1 double, pc2 double, cluster int, explained_1 double, explained_2 double")
    axes, explained = principal_axes(z, feat.FEATURES, 2)
    shares = [F.nanvl(F.lit(share), F.lit(None)).alias(f"explained_{i}") for i, share in enumerate(explained, 1)]
    placed = project(z, feat.FEATURES, axes, ["pc1", "pc2"])
    return with_clusters(placed).select(KEY, LABEL, "pc1", "pc2", "cluster", *shares)
