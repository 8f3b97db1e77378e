"""An explained shortlist: the best of a scored cohort with tiers, codes and the signals behind each score.

The explanation is additive. Every signal has a strength between -1 and 1, and its contribution is
how far the row's strength lies from the mean strength of the training rows; the contributions of
all signals add up to the row's mean strength minus that of the training rows. The statistics of
the training rows fill one row and are crossed into the cohort; only the listed rows are explained.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedling.operators import diagnostics, scoring
from seedling.operators import features as feat

SIGNALS = [
    "commits_30d", "issues_30d", "prs_30d", "contributors_30d", "readme_len_30d", "has_readme_30d",
    "activity_total_30d", "has_pr_activity_30d",
]
HALF_STRENGTH = 8
LARGEST, SHOWN, LEAST_CONTRIBUTION = 5, 3, 0.005
SCORE = "attention_score"


def strength(signal: str) -> Column:
    """0 for a signal of 0, half for one of eight, towards 1 for large ones."""
    x = F.col(signal).cast("double")
    return x / (F.abs(x) + HALF_STRENGTH)


def mean_strength(rows: DataFrame) -> DataFrame:
    """The default score: the mean strength of all signals."""
    return rows.withColumn(SCORE, sum((strength(s) for s in SIGNALS), F.lit(0.0)) / len(SIGNALS))


def with_explanation(rows: DataFrame, training: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Adds ``explanation``: up to three (name, ratio) of the signals that raised the score most.

    Of the five largest contributions, those above 0.005 of signals above 0 count; ``ratio`` is the value
    over the training median, null for flags and medians of 0. Rows with none get the threshold signals.
    """
    means = training.agg(*[F.avg(strength(s)).alias(f"_mean_{s}") for s in SIGNALS])
    rows = scoring.with_stats(scoring.threshold_explanation(rows, quantiles), quantiles).crossJoin(F.broadcast(means))

    def entry(place: int, signal: str) -> Column:
        median = F.col("_median")[signal]
        ratio = F.lit(None).cast("double") if signal in feat.INDICATORS else F.when(median != 0, F.col(signal) / median)
        return F.struct(
            ((strength(signal) - F.col(f"_mean_{signal}")) / len(SIGNALS)).alias("contribution"),
            F.lit(-place).alias("order"), F.lit(signal).alias("name"), ratio.cast("double").alias("ratio"), (F.col(signal) > 0).alias("present"),
        )

    largest = F.slice(F.sort_array(F.array(*[entry(i, s) for i, s in enumerate(SIGNALS)]), asc=False), 1, LARGEST)
    raised = F.slice(F.filter(largest, lambda e: (e["contribution"] > LEAST_CONTRIBUTION) & e["present"]), 1, SHOWN)
    raised = F.transform(raised, lambda e: F.struct(e["name"].alias("name"), e["ratio"].alias("ratio")))
    explained = rows.withColumn("explanation", F.when(F.size(raised) > 0, raised).otherwise(F.col("signals")))
    return explained.drop("signals", "_median", "_p75", *means.columns)


def explained_shortlist(
    cohort: DataFrame, training: DataFrame, top_k: int = 10, score: Callable[[DataFrame], DataFrame] = mean_strength
) -> DataFrame:
    """The ``top_k`` feature rows of ``cohort`` by score, explained against the ``training`` rows.

    ``score`` adds the column ``attention_score`` to any feature rows: a saved model's scores, or by default
    the mean strength of the signals. Ties go by name, then id. Tiers come from the training scores. A
    cohort or training table that lacks a feature is an error.
    """
    for rows in (cohort, training):
        feat.require_features(rows, feat.FEATURES)
    rounded = lambda rows: score(rows).withColumn(SCORE, F.round(SCORE, 6))
    order = [F.col(SCORE).desc(), F.col("_full_name"), F.col("line_id")]
    top = rounded(cohort).orderBy(*order).limit(top_k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    quantiles = diagnostics.feature_quantiles(training)
    thresholds = scoring.score_thresholds(rounded(training), SCORE)
    thresholds = thresholds.select(*[F.round(c, 6).alias(c) for c in thresholds.columns])
    rows = with_explanation(scoring.reasons_and_risks(scoring.action_tiers(top, thresholds, SCORE), quantiles), training, quantiles)
    return rows.select(
        "rank", F.col("_full_name").alias("full_name"), F.col("_language").alias("language"), SCORE, "action",
        F.col("_current_stars").alias("current_stars"), F.col("_created_at").alias("created_at"), "reasons", "risks", "explanation",
        F.struct(*[F.col(s).cast("bigint").alias(s) for s in SIGNALS]).alias("signals"),
    )
