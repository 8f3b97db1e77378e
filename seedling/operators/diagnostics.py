"""Aggregate diagnostics of a snapshot collection and its feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedling.operators import ranking
from seedling.operators.features import FEATURES, INDICATORS, LABEL

BASELINE_FEATURES = [
    "readme_len_30d", "commits_30d", "contributors_30d", "issues_30d", "prs_30d", "activity_total_30d",
]


def _unknown(c: F.Column) -> F.Column:
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def cohort_distribution(records: DataFrame, share_target: float = 0.15) -> DataFrame:
    """Records per batch, sampling policy and language, with a total and language shares.

    One pass: every record is exploded into its three (dimension, value) pairs
    and counted with a partial aggregate.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("batch").alias("dimension"), _unknown(F.col("batch")).alias("value")),
            F.struct(F.lit("policy").alias("dimension"), _unknown(F.col("sampling_policy")).alias("value")),
            F.struct(F.lit("language").alias("dimension"), _unknown(F.col("language")).alias("value")),
            F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")),
        )
    )
    counts = records.select(pairs.alias("p")).groupBy("p.dimension", "p.value").agg(
        F.count(F.lit(1)).alias("records")
    )
    total = counts.filter(F.col("dimension") == "total").select(F.col("records").alias("_total"))
    share = F.when(F.col("dimension") == "language", F.col("records") / F.col("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "dimension", "value", "records", share.alias("share"),
        F.when(F.col("dimension") == "language", share < share_target).alias("below_target"),
    )


def one_hot_totals(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sum of each indicator column, keeping positive totals."""
    columns = columns or INDICATORS
    sums = features.agg(*[F.sum(F.col(c).try_cast("bigint")).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("total")) for c in columns]))
    return sums.select(stacked.alias("s")).select("s.column_name", F.col("s.total").cast("bigint").alias("total")).filter(
        F.col("total") > 0
    )


def feature_provenance(chosen: DataFrame) -> DataFrame:
    """Strict and fallback row counts per field group, and whether all rows are strict."""
    agg = chosen.agg(
        F.count_if(F.col("_readme_source") == "strict_30d").alias("r_s"),
        F.count_if(F.col("_readme_source") == "legacy_fallback").alias("r_f"),
        F.count_if(F.col("_contributors_source") == "strict_30d").alias("c_s"),
        F.count_if(F.col("_contributors_source") == "legacy_fallback").alias("c_f"),
    )
    all_strict = (F.col("r_f") == 0) & (F.col("c_f") == 0)
    rows = F.explode(
        F.array(
            F.struct(F.lit("readme").alias("field_group"), F.col("r_s").alias("strict_rows"), F.col("r_f").alias("fallback_rows")),
            F.struct(F.lit("contributors").alias("field_group"), F.col("c_s").alias("strict_rows"), F.col("c_f").alias("fallback_rows")),
        )
    )
    return agg.select(rows.alias("g"), all_strict.alias("all_strict_30d")).select(
        "g.field_group", F.col("g.strict_rows").cast("bigint").alias("strict_rows"),
        F.col("g.fallback_rows").cast("bigint").alias("fallback_rows"), "all_strict_30d",
    )


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every unordered pair (a before b in column order) in one aggregate pass.

    Each input row becomes one row per leading column a, carrying a and the
    columns after it; a grouped aggregate per a then holds at most ``d - 1``
    population covariances. That is the same Welford arithmetic as one aggregate
    over all ``d (d - 1) / 2`` pairs, with a far smaller generated aggregate, and
    the shuffle carries ``d`` partial rows per task. Pairs with a constant column
    are left out. Columns: ``feature_a, feature_b, r``.
    """
    width = len(columns) - 1
    entries = []
    for i, a in enumerate(columns[:-1]):
        partners = [F.col(b).cast("double") for b in columns[i + 1:]]
        partners += [F.lit(None).cast("double")] * (width - len(partners))
        entries.append(F.struct(
            F.lit(i).alias("i"), F.col(a).cast("double").alias("x"), *[y.alias(f"y{j}") for j, y in enumerate(partners)]
        ))
    rows = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    stats = [F.stddev_pop("x").alias("sx")]
    for j in range(width):
        stats += [F.covar_pop("x", f"y{j}").alias(f"c{j}"), F.stddev_pop(f"y{j}").alias(f"s{j}")]
    grouped = rows.groupBy("i").agg(*stats)
    per_pair = grouped.select("i", "sx", F.explode(F.array(*[
        F.struct(F.lit(j).alias("j"), F.col(f"c{j}").alias("c"), F.col(f"s{j}").alias("sy")) for j in range(width)
    ])).alias("p"))
    names = F.array(*[F.lit(c) for c in columns])
    denominator = F.col("sx") * F.col("p.sy")
    return per_pair.select(
        names[F.col("i")].alias("feature_a"),
        names[F.col("i") + F.col("p.j") + 1].alias("feature_b"),
        F.when((F.col("sx") > 0) & (F.col("p.sy") > 0), F.col("p.c") / denominator).alias("r"),
    ).filter(F.col("r").isNotNull())


def feature_correlations(
    features: DataFrame, columns: list[str] | None = None, top: int = 20, min_abs: float = 0.45,
    always: tuple[str, str] = ("commits_30d", "readme_len_30d"),
) -> DataFrame:
    """The strongest pairs (|r| >= min_abs, top 20, ranked), plus one pair reported whatever its value.

    The pair table comes from one aggregate pass and has at most ``d (d - 1) / 2``
    rows, so it is ranked in one small window and read once.
    """
    columns = columns or FEATURES
    pairs = pairwise_correlations(features, columns)
    strong = F.abs("r") >= min_abs
    extra = (F.col("feature_a") == always[0]) & (F.col("feature_b") == always[1])
    order = Window.orderBy(strong.desc(), F.abs("r").desc(), "feature_a", "feature_b")
    ranked = pairs.withColumn("_n", F.row_number().over(order))
    top_row = strong & (F.col("_n") <= top)
    return ranked.filter(top_row | extra).select(
        "feature_a", "feature_b", "r", F.when(top_row, F.col("_n")).cast("int").alias("rank")
    )


def single_feature_baselines(
    features: DataFrame, key: str = "line_id", columns: list[str] | None = None, label: str = LABEL
) -> DataFrame:
    """AUC, AP and P@10/20 of raw features used as scores, a random row, and the best feature."""
    columns = columns or BASELINE_FEATURES
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(0)).cast("double").alias("score"))
            for i, c in enumerate(columns)
        ])
    )
    rows = features.select(key, label, stacked.alias("s")).select(key, label, "s.*")
    report = ranking.ranking_report(rows, label, "score", key, ["ordinal", "feature"], short_groups="null")
    best = Window.orderBy(F.col("auc").desc_nulls_last(), "ordinal")
    scored = report.withColumn("best", (F.row_number().over(best) == 1) & F.col("auc").isNotNull())
    rate = features.agg((F.sum(label) / F.count(F.lit(1))).alias("rate"))
    random_row = rate.select(
        F.lit(len(columns)).alias("ordinal"), F.lit("random").alias("feature"), F.lit(0.5).alias("auc"),
        F.col("rate").alias("ap"), F.col("rate").alias("p_at_10"), F.col("rate").alias("p_at_20"), F.lit(False).alias("best"),
    )
    return scored.select("ordinal", "feature", "auc", "ap", "p_at_10", "p_at_20", "best").unionByName(random_row).select(
        "feature", "auc", "ap", "p_at_10", "p_at_20", "best"
    )


def feature_quantiles(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Interpolated median, p75 and p90 of each feature column, null for a feature without values."""
    columns = columns or FEATURES
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
    values = features.select(stacked.alias("s")).select("s.feature", "s.value")
    quantiles = ranking.exact_quantiles(values, "value", [0.5, 0.75, 0.9], ["feature"])
    names = features.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("feature"))
    return names.join(quantiles, "feature", "left").select(
        "feature", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(["median", "p75", "p90"])]
    )


def segment_summary(labelled: DataFrame, segment_auc: DataFrame, segment: str = "segment", label: str = LABEL) -> DataFrame:
    """Rows, positives, rate and difference from the overall rate per segment, with its AUC.

    ``segment_auc`` has ``segment, auc``; null segments are matched null-safely.
    """
    from seedling.operators.joins import join_by

    per = labelled.groupBy(segment).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label).cast("bigint").alias("positives")
    )
    overall = labelled.agg((F.sum(label) / F.count(F.lit(1))).alias("_overall"))
    rate = F.col("positives") / F.col("rows")
    summary = per.crossJoin(F.broadcast(overall)).select(
        segment, "rows", "positives", rate.alias("rate"), (rate - F.col("_overall")).alias("rate_diff")
    )
    return join_by(summary, segment_auc.select(segment, "auc"), [segment], "left")


def weakest_segment(summary: DataFrame, min_rows: int = 50, segment: str = "segment") -> DataFrame:
    """Lowest AUC among segments with at least ``min_rows`` rows, and its drop below the mean segment AUC.

    The mean is unweighted over all segments with an AUC. No row when no segment qualifies.
    """
    mean = summary.agg(F.avg("auc").alias("mean_auc"))
    order = Window.orderBy(F.col("auc").asc(), F.col(segment).asc_nulls_last())
    weakest = (
        summary.filter((F.col("rows") >= min_rows) & F.col("auc").isNotNull())
        .withColumn("_r", F.row_number().over(order))
        .filter(F.col("_r") == 1)
    )
    return weakest.crossJoin(mean).select(
        segment, "auc", "mean_auc", (F.col("mean_auc") - F.col("auc")).alias("drop")
    )


def confident_errors(
    scored: DataFrame, key: str, label: str = LABEL, score: str = "score", high: float = 0.65, low: float = 0.35,
    per_kind: int = 15,
) -> DataFrame:
    """High-scored negatives (FP, highest first) and low-scored positives (FN, lowest first).

    At most ``per_kind`` of each, ranked 1..; ties by key. A window group limit
    keeps each task's candidates to ``per_kind`` per kind before the shuffle.
    """
    kind = F.when((F.col(label) == 0) & (F.col(score) >= high), F.lit("FP")).when(
        (F.col(label) == 1) & (F.col(score) <= low), F.lit("FN")
    )
    ordering = F.when(F.col("kind") == "FP", -F.col(score)).otherwise(F.col(score))
    w = Window.partitionBy("kind").orderBy(ordering.asc(), F.col(key).asc())
    return (
        scored.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= per_kind)
    )


def error_profile(cases: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Count and means per kind (FP and FN always present; means 0 when a kind has no case).

    ``columns`` maps output mean names to input columns.
    """
    spark = cases.sparkSession
    kinds = spark.createDataFrame([("FP", 0), ("FN", 1)], "kind string, _o int")
    agg = cases.groupBy("kind").agg(
        F.count(F.lit(1)).alias("cases"), *[F.avg(F.col(c).cast("double")).alias(n) for n, c in columns.items()]
    )
    joined = kinds.join(agg, "kind", "left")
    return joined.orderBy("_o").select(
        "kind", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in columns],
    )


def top_k_scores(scored: DataFrame, key: str, score: str = "score", k: int = 10) -> DataFrame:
    """The k highest scores ranked 1.. (ties by key), via a distributed take-ordered."""
    top = scored.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(score).desc(), F.col(key).asc())).cast("int"))


def rate_tiers(profile: DataFrame, high: float = 0.35, mid: float = 0.18) -> F.Column:
    return F.when(F.col("rate") >= high, F.lit("high")).when(F.col("rate") >= mid, F.lit("mid")).otherwise(F.lit("low"))


def cluster_profile(
    clustered: DataFrame, cluster: str = "cluster", label: str = LABEL, means: dict[str, str] | None = None
) -> DataFrame:
    """Size, positives, rate and feature means per cluster, renumbered 0.. by rate (ties by original id)."""
    means = means or {}
    agg = clustered.groupBy(F.col(cluster).alias("_orig")).agg(
        F.count(F.lit(1)).alias("size"), F.sum(label).cast("bigint").alias("positives"),
        *[F.avg(F.col(c).cast("double")).alias(n) for n, c in means.items()],
    ).withColumn("rate", F.col("positives") / F.col("size"))
    order = Window.orderBy(F.col("rate").desc(), F.col("_orig").asc())
    return agg.withColumn("cluster", (F.row_number().over(order) - 1).cast("int")).withColumn("tier", rate_tiers(agg))


def model_tradeoffs(summary: DataFrame, precision_margin: float = 0.05, recall_margin: float = 0.20, shortlist_p10: float = 0.7) -> DataFrame:
    """Per model: precision minus recall, high-precision-low-recall flag and shortlist fitness.

    ``summary`` has ``model, precision, recall, p_at_10``.
    """
    best = summary.agg(F.max("precision").alias("_bp"), F.max("recall").alias("_br"))
    return summary.crossJoin(best).select(
        "model",
        (F.col("precision") - F.col("recall")).alias("precision_minus_recall"),
        ((F.col("precision") >= F.col("_bp") - precision_margin) & (F.col("recall") <= F.col("_br") - recall_margin)).alias(
            "high_precision_low_recall"
        ),
        (F.col("p_at_10") >= shortlist_p10).alias("good_for_shortlist"),
    )


def baseline_margin(model_auc: DataFrame, baseline_auc: DataFrame, weak_below: float = 0.03) -> DataFrame:
    """Best model AUC minus best single-signal AUC, flagged when below ``weak_below``."""
    m = model_auc.agg(F.max("auc").alias("best_model_auc"))
    b = baseline_auc.agg(F.max("auc").alias("best_baseline_auc"))
    margin = F.col("best_model_auc") - F.col("best_baseline_auc")
    return m.crossJoin(b).select("best_model_auc", "best_baseline_auc", margin.alias("margin"), (margin < weak_below).alias("weak"))


# Star buckets by inclusive lower bound, in order.
STAR_BUCKETS = [("0-9", 0), ("10-49", 10), ("50-199", 50), ("200-999", 200), ("1000+", 1000)]


def outcome_histogram(outcomes: DataFrame, col: str = "current_stars") -> DataFrame:
    """Count of entities per star bucket, every bucket present (0 when empty)."""
    spark = outcomes.sparkSession
    bucket = F.lit(STAR_BUCKETS[0][0])
    for name, lower in STAR_BUCKETS[1:]:
        bucket = F.when(F.col(col) >= lower, F.lit(name)).otherwise(bucket)
    # Later bounds wrap earlier ones, so the highest reached bound wins.
    counts = outcomes.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("_n"))
    names = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(STAR_BUCKETS)], "bucket string, _o int")
    return names.join(counts, "bucket", "left").orderBy("_o").select(
        "bucket", F.coalesce("_n", F.lit(0)).cast("bigint").alias("repositories")
    )
