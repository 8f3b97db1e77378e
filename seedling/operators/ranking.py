"""Exact ranking metrics computed without a global sort in one task.

ROC AUC, step-wise average precision and precision at k all depend on the
order of scores within a group (model, fold, segment, ...). A window over a
whole group would put every row of a large group in one task, so cumulative
counts are built in two levels:

1. rows are first reduced to one row per (group, distinct score) with positive
   and negative counts (partial aggregation before the shuffle);
2. each distinct score gets an ordered bucket from approximate quantile cut
   points of its group; bucket totals (at most ``groups x buckets`` rows) give
   running offsets, and only the rows inside one bucket are ordered together.
   Rows are dealt to tasks by group and bucket before that, whatever way the
   joins before took.

The result is exact: buckets only decide which task orders which scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedling.operators.joins import join_by

DEFAULT_BUCKETS = 256
# Rows of one group meet its cut points in this many places.
SALTS = 16


def cumulative_before(
    df: DataFrame, by: list[str], order_col: str, sums: list[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Adds ``<c>_before``: the sum of ``c`` over rows of the same group with a smaller ``order_col``.

    ``order_col`` must be distinct within a group (aggregate first). Cut points are a few
    kilobytes a group and are repeated a few times, so that no join gathers a large group in one task.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    grouped = df.groupBy(*by) if by else df.groupBy()
    cuts = grouped.agg(
        F.percentile_approx(F.col(order_col), F.array(*[F.lit(f) for f in fractions]), F.lit(10_000)).alias("_cuts")
    )
    if by:
        cuts = cuts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(order_col), F.lit(SALTS)).cast("int"))
        with_cuts = join_by(salted, cuts, [*by, "_salt"]).drop("_salt")
    else:
        with_cuts = df.crossJoin(F.broadcast(cuts))
    bucketed = with_cuts.withColumn(
        "_bucket", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(order_col)))
    ).drop("_cuts")
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(c) for c in sums])
    earlier_buckets = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket", *[F.coalesce(F.sum(c).over(earlier_buckets), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    earlier_rows = Window.partitionBy(*by, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = join_by(bucketed, offsets, [*by, "_bucket"]).repartition(*by, "_bucket")
    for c in sums:
        out = out.withColumn(
            f"{c}_before", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(earlier_rows), F.lit(0))
        )
    return out.drop("_bucket", *[f"_off_{c}" for c in sums])


def exact_quantiles(df: DataFrame, value: str, qs: list[float], by: list[str] | None = None) -> DataFrame:
    """``by..., quantiles``: the linearly interpolated quantiles of ``value`` in each group, in the order of ``qs``.

    Cumulative counts find the two order statistics around each quantile, so no task holds all
    values of a group. Null values do not count; without any others the quantiles are null.
    """
    by = by or []
    values = df.select(*by, F.col(value).cast("double").alias("_value"))
    counts = values.groupBy(*by, "_value").agg(F.count("_value").alias("_n"))
    totals = (counts.groupBy(*by) if by else counts.groupBy()).agg(F.sum("_n").alias("_total"))
    ranked = join_by(cumulative_before(counts, by, "_value", ["_n"]), totals, by)

    def value_at(rank):
        inside = (F.col("_n_before") <= rank) & (rank < F.col("_n_before") + F.col("_n"))
        return F.max(F.when(inside, F.col("_value")))

    quantiles = []
    for q in qs:
        place = (F.col("_total") - 1) * F.lit(float(q))
        low, high, share = value_at(F.floor(place)), value_at(F.ceil(place)), F.max(place - F.floor(place))
        quantiles.append(F.when(low == high, low).otherwise((1 - share) * low + share * high))
    return (ranked.groupBy(*by) if by else ranked.groupBy()).agg(F.array(*quantiles).alias("quantiles"))


def score_counts(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """One row per (group, distinct score) with positive and negative counts."""
    return scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("neg"),
    )


def auc_ap(
    scored: DataFrame, label: str = "label", score: str = "score", by: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """ROC AUC (ties count half) and step-wise average precision per group.

    Both are null when a group has one class or one distinct score. Columns:
    ``by..., rows, positives, auc, ap``.
    """
    by = by or []
    counts = score_counts(scored, by, label, score).withColumn("_desc", -F.col(score))
    cum = cumulative_before(counts, by, "_desc", ["pos", "neg"], buckets)
    tp = F.col("pos_before") + F.col("pos")
    fp = F.col("neg_before") + F.col("neg")
    grouped = cum.groupBy(*by) if by else cum.groupBy()
    agg = grouped.agg(
        F.sum("pos").alias("_P"),
        F.sum("neg").alias("_N"),
        F.count(F.lit(1)).alias("_D"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_above"),
        F.sum(F.col("pos") * tp / (tp + fp)).alias("_ap_num"),
    )
    defined = (F.col("_P") > 0) & (F.col("_N") > 0) & (F.col("_D") > 1)
    return agg.select(
        *by,
        (F.col("_P") + F.col("_N")).cast("bigint").alias("rows"),
        F.col("_P").cast("bigint").alias("positives"),
        F.when(defined, 1.0 - F.col("_above") / (F.col("_P") * F.col("_N"))).alias("auc"),
        F.when(defined, F.col("_ap_num") / F.col("_P")).alias("ap"),
    )


def precision_at_k(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    key: str = "key",
    by: list[str] | None = None,
    ks: tuple[int, ...] = (10, 20),
    short_groups: str = "divide",
) -> DataFrame:
    """Positives among the k highest scores (ties by key ascending) divided by k.

    ``short_groups='divide'`` still divides by k when a group has fewer than k
    rows; ``'null'`` returns null instead. The per-group row-number filter is
    planned as a window group limit, so each task keeps at most ``max(ks)`` rows
    per group before the shuffle.
    """
    by = by or []
    top = max(ks)
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(key).asc())
    ranked = scored.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= top)
    grouped = ranked.groupBy(*by) if by else ranked.groupBy()
    hits = grouped.agg(*[F.count_if((F.col("_r") <= k) & (F.col(label) == 1)).alias(f"_hits_{k}") for k in ks])
    sizes = (scored.groupBy(*by) if by else scored.groupBy()).agg(F.count(F.lit(1)).alias("_n"))
    joined = join_by(hits, sizes, by)
    cols = []
    for k in ks:
        value = F.col(f"_hits_{k}") / F.lit(float(k))
        if short_groups == "null":
            value = F.when(F.col("_n") >= k, value)
        cols.append(value.alias(f"p_at_{k}"))
    return joined.select(*by, *cols)


def ranking_report(
    scored: DataFrame, label: str, score: str, key: str, by: list[str] | None = None, short_groups: str = "null"
) -> DataFrame:
    """``by..., rows, positives, auc, ap, p_at_10, p_at_20`` in one table."""
    by = by or []
    a = auc_ap(scored, label, score, by)
    p = precision_at_k(scored, label, score, key, by, short_groups=short_groups)
    return join_by(a, p, by)
