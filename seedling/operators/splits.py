"""Fold assignment, chronological splits, class weights and standardization.

Folds need each row's rank in a seeded hash order, and the time split needs
the row at position floor(0.8 n) in creation order. Both are found with the
two-level cumulative counts of :mod:`seedling.operators.ranking`, never with a
window over a whole label or table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedling.operators.ranking import cumulative_before


def _seeded_order(key: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each label, fold sizes differ by at most one.

    Rows are ranked within their label by a hash of (seed, key) and dealt out
    round-robin, so the assignment depends only on seed and key.
    """
    ranked = cumulative_before(df.withColumn("_h", _seeded_order(key, seed)).withColumn("_one", F.lit(1)), [label], "_h", ["_one"])
    return ranked.withColumn("fold", F.pmod(F.col("_one_before"), F.lit(k)).cast("int")).drop("_h", "_one", "_one_before")


def random_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1 with equal sizes (within one), regardless of class."""
    ranked = cumulative_before(df.withColumn("_h", _seeded_order(key, seed)).withColumn("_one", F.lit(1)), [], "_h", ["_one"])
    return ranked.withColumn("fold", F.pmod(F.col("_one_before"), F.lit(k)).cast("int")).drop("_h", "_one", "_one_before")


def chronological_split(df: DataFrame, ts: str, key: str, train_share: float = 0.8) -> DataFrame:
    """Adds ``part`` ('train' for the earliest floor(share * n) rows by (ts, key), else 'test') and ``split_at``.

    The cut row is located from per-timestamp counts: cumulative counts find the
    timestamp holding position floor(share * n), and only the rows sharing that
    timestamp are ordered by key.
    """
    n = df.agg(F.count(F.lit(1)).alias("_n")).select(F.floor(F.col("_n") * F.lit(train_share)).cast("bigint").alias("_p"))
    per_ts = df.groupBy(F.col(ts).alias("_ts")).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_order", F.unix_micros(F.col("_ts"))
    )
    cum = cumulative_before(per_ts, [], "_order", ["_c"])
    cut_ts = cum.crossJoin(n).filter((F.col("_c_before") <= F.col("_p")) & (F.col("_p") < F.col("_c_before") + F.col("_c")))
    cut_ts = cut_ts.select("_ts", (F.col("_p") - F.col("_c_before")).alias("_offset"))
    tied = df.join(F.broadcast(cut_ts), F.col(ts) == F.col("_ts")).select(key, "_ts", "_offset")
    # Rows sharing the cut timestamp are few; order them by key to find the cut row.
    cut_row = tied.withColumn("_i", F.row_number().over(Window.partitionBy("_ts").orderBy(key)) - 1).filter(
        F.col("_i") == F.col("_offset")
    ).select(F.col("_ts").alias("split_at"), F.col(key).alias("_cut_key"))
    joined = df.crossJoin(F.broadcast(cut_row))
    before = (F.col(ts) < F.col("split_at")) | ((F.col(ts) == F.col("split_at")) & (F.col(key) < F.col("_cut_key")))
    return joined.withColumn("part", F.when(before, F.lit("train")).otherwise(F.lit("test"))).drop("_cut_key")


def class_weights(df: DataFrame, label: str, train: F.Column | None = None, positive_weight: float = 4.0) -> DataFrame:
    """Adds ``weight`` = n / (2 n_class) from training rows, and ``fixed_weight`` (positive_weight for positives)."""
    rows = df if train is None else df.filter(train)
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    w = counts.crossJoin(total).select(label, (F.col("_n") / (2.0 * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label, "left").withColumn(
        "fixed_weight", F.when(F.col(label) == 1, F.lit(positive_weight)).otherwise(F.lit(1.0))
    )


def standardize(df: DataFrame, columns: list[str], train: F.Column | None = None, suffix: str = "") -> DataFrame:
    """z-scores with training-row means and population standard deviations; constant columns become 0."""
    rows = df if train is None else df.filter(train)
    stats = rows.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{i}") for i, c in enumerate(columns)],
    )
    out = df.crossJoin(F.broadcast(stats))
    for i, c in enumerate(columns):
        z = F.when(F.col(f"_sd_{i}") > 0, (F.col(c) - F.col(f"_mu_{i}")) / F.col(f"_sd_{i}")).otherwise(F.lit(0.0))
        out = out.withColumn(c + suffix, z.cast("double"))
    return out.drop(*[f"_mu_{i}" for i in range(len(columns))], *[f"_sd_{i}" for i in range(len(columns))])
