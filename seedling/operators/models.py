"""Cross-validated models with one held-out score per row.

A *recipe* turns a training DataFrame into a fitted transformer that adds a
``score`` column (positive-class probability, or a prediction for
regressors). :func:`out_of_fold` fits one model per fold on the other folds and
scores the held-out fold; the folds are fitted concurrently from a small pool of
Spark-driver threads, and the folded input is checkpointed once so that every
fit reads the same materialised table. Forests, boosted trees and logistic regressions are fitted for all folds in the
same jobs (:mod:`seedling.operators.forest`, :mod:`seedling.operators.boosting`, :mod:`seedling.operators.logistic`);
ridge regression is MLlib's. The scores are checkpointed, so that what reads them does not score again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedling.operators import metrics, ranking
from seedling.operators.boosting import BoostedRecipe
from seedling.operators.forest import ForestRecipe
from seedling.operators.logistic import LogisticRecipe
from seedling.session import materialise

FOLD_THREADS = 5


@dataclass
class Fitted:
    """A fitted model and the per-column preparation it needs before scoring."""

    model: PipelineModel
    features: list[str]
    means: list[float] | None = None
    stds: list[float] | None = None

    def prepare(self, df: DataFrame) -> DataFrame:
        if self.means is None:
            return df
        out = df
        for c, mu, sd in zip(self.features, self.means, self.stds):
            out = out.withColumn(c, (F.col(c).cast("double") - F.lit(mu)) / F.lit(sd) if sd > 0 else F.lit(0.0))
        return out

    def score(self, df: DataFrame, kind: str = "regressor") -> DataFrame:
        scored = self.model.transform(self.prepare(df))
        return scored.withColumn("score", F.col("prediction").cast("double")).drop("features", "prediction")


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def _population_stats(train: DataFrame, features: list[str]) -> tuple[list[float], list[float]]:
    row = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)],
    ).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(features))]
    stds = [float(row[f"s{i}"] or 0.0) for i in range(len(features))]
    return means, stds


def logistic_recipe(max_iter: int = 1000, c: float = 1.0) -> LogisticRecipe:
    """Standardized (training-row population z-scores), class-balanced L2 logistic regression."""
    return LogisticRecipe(max_iter, c)


def forest_recipe(num_trees: int = 200, max_depth: int | None = None, seed: int = 42, max_bins: int = 32) -> ForestRecipe:
    """Class-balanced random forest of unpruned trees with square-root feature sampling."""
    return ForestRecipe(num_trees, max_depth, seed, max_bins)


def boosted_recipe(rounds: int = 200, rate: float = 0.05, depth: int = 4, positive_weight: float = 4.0) -> BoostedRecipe:
    """Gradient-boosted trees on log loss with positives weighted ``positive_weight``."""
    return BoostedRecipe(rounds, rate, depth, positive_weight)


def ridge_recipe(alpha: float = 1.0):
    """Standardized ridge regression; Spark's ``regParam = alpha * sd(y) / n`` matches the unscaled penalty."""

    def fit(train: DataFrame, features: list[str], label: str) -> Fitted:
        means, stds = _population_stats(train, features)
        shell = Fitted(None, features, means, stds)
        prepared = shell.prepare(train)
        row = prepared.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
        reg = alpha * float(row["sd"] or 1.0) / max(int(row["n"]), 1)
        lin = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0, standardization=False)
        model = Pipeline(stages=[_assembler(features), lin]).fit(prepared)
        return Fitted(model, features, means, stds)

    return fit


def forest_regressor_recipe(num_trees: int = 200, max_depth: int | None = None, seed: int = 42) -> ForestRecipe:
    """Random forest of unpruned regression trees that try every feature at each split."""
    return ForestRecipe(num_trees, max_depth, seed, balanced=False)


def boosted_regressor_recipe(rounds: int = 200, rate: float = 0.05, depth: int = 4) -> BoostedRecipe:
    """Gradient-boosted trees on squared error."""
    return BoostedRecipe(rounds, rate, depth, classes=False)


RECIPES: dict[str, Callable] = {"LR": logistic_recipe, "RF": forest_recipe, "GBT": boosted_recipe}


def out_of_fold(
    folded: DataFrame, features: list[str], label: str, key: str, recipe: Callable, kind: str = "classifier",
    fold_col: str = "fold", folds: list[int] | None = None, threads: int = FOLD_THREADS,
) -> DataFrame:
    """``key, fold, label, score``: each row scored by the model fitted without its fold.

    ``folded`` should be materialised (checkpointed) by the caller. Fits run
    concurrently; the per-fold scores are unioned.
    """
    if folds is None:
        folds = sorted(r[0] for r in folded.select(fold_col).distinct().collect())
    keep = [key, fold_col, label, *features]
    if isinstance(recipe, (ForestRecipe, BoostedRecipe, LogisticRecipe)):
        scored = recipe.held_out(folded.select(*keep), features, label, folds, fold_col)
        return materialise(scored.select(key, F.col(fold_col).alias("fold"), label, "score"))

    def one(f: int) -> DataFrame:
        train = folded.filter(F.col(fold_col) != f).select(*keep)
        test = folded.filter(F.col(fold_col) == f).select(*keep)
        fitted = recipe(train, features, label)
        return fitted.score(test, kind).select(key, F.col(fold_col).alias("fold"), label, "score")

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(folds)))) as pool:
        parts = list(pool.map(one, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cv_metrics(oof: DataFrame, label: str, key: str, by: list[str] | None = None) -> DataFrame:
    """Per-fold AUC, AP, precision, recall, F1, accuracy (mean and population std) and pooled P@10/20.

    ``oof`` has ``by..., fold, label, score, key``. One row per (group, metric).
    """
    by = by or []
    per_fold = ranking.auc_ap(oof, label, "score", [*by, "fold"]).join(
        metrics.confusion_metrics(oof, label, "score", [*by, "fold"]), [*by, "fold"]
    )
    summary = metrics.fold_summary(per_fold, by, ["auc", "ap", "precision", "recall", "f1", "accuracy"])
    pooled = ranking.precision_at_k(oof, label, "score", key, by)
    pk = pooled.select(*by, F.explode(F.array(
        F.struct(F.lit("p_at_10").alias("metric"), F.col("p_at_10").alias("mean")),
        F.struct(F.lit("p_at_20").alias("metric"), F.col("p_at_20").alias("mean")),
    )).alias("_m")).select(*by, "_m.metric", "_m.mean", F.lit(0.0).alias("std"))
    return summary.unionByName(pk)
