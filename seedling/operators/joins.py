"""Skew-aware equi-join of an event log to a one-row-per-key table.

A few entities own most events (one repository may hold a third of a log). A
plain sort-merge join sends all of a hot key's rows to one task, and adaptive
skew splitting does not apply when the join output feeds an aggregate on the
same key. So hot keys are found first with a partial-aggregated count, and each
hot key's events are spread over several salts while its single dimension row is
replicated once per salt. Cold keys keep salt 0 and are joined unchanged.

The hot-key table is broadcast; its size is bounded by construction: at most
``rows / rows_per_task`` keys can exceed ``rows_per_task`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000


def hot_keys(events: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` events, with the number of splits each needs."""
    return (
        events.groupBy(key)
        .count()
        .filter(F.col("count") > rows_per_task)
        .select(key, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias("_splits"))
    )


def split_hot_join(
    events: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Join events to a table with one row per ``key``, spreading hot keys over several tasks.

    A hot key's events are dealt to salts by a hash of ``spread_by`` (default: all
    event columns). Naming one identifying column keeps the salt deterministic
    while letting Catalyst prune the other columns when a caller does not use them.
    """
    spread = spread_by or events.columns
    hot = F.broadcast(hot_keys(events.select(key), key, rows_per_task))
    salted_events = (
        events.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_splits"))
            ),
        )
        .drop("_splits")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)))
        .drop("_splits")
    )
    return salted_events.join(salted_dim, [key, "_salt"], how).drop("_salt")


def join_by(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``by`` where null matches null (segments may be null).

    With no keys the right side is a single-row (or tiny) table and is crossed in.
    """
    if not by:
        return left.crossJoin(right)
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in by], *[F.col(c) for c in right.columns if c not in by]
    )
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in by]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in by])
