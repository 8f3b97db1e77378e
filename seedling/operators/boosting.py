"""Gradient-boosted trees, fitted by tasks that keep their rows from the first tree to the last.

Each tree depends on the ones before it, so a fit is a long chain of small steps, too small for a Spark job each. Up to
``TASK_ROWS`` rows, each model of a cross-validation has one task. In larger tables the rows are shared out among the
tasks of a barrier stage. They add up their histograms before each choice of splits, and so choose the same ones; that
takes Spark about a second each time. A fitted model is ``rounds`` trees of at most ``2 ** (depth + 1)`` nodes, whatever
the number of rows.

Trees minimise the variance of the loss's negative gradient. The first tree predicts the label itself and counts in
full, the others count by ``rate``.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedling.operators.forest import NODE, _matrix, bin_cuts, packed, tree_values

# The Python workers run this module's kernels by value, so they need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows that one task keeps, at some 100 bytes each.
TASK_ROWS = 2_000_000


def binned(cuts: list[list[float]], columns: Sequence[pd.Series]) -> np.ndarray:
    """The number of each value's bin, one line per row."""
    return np.stack([np.searchsorted(c, x.to_numpy(float)) for c, x in zip(cuts, columns)], axis=1).astype(np.uint8)


def histograms(bins: np.ndarray, sizes: list[int], at: np.ndarray, weight: np.ndarray, pull: np.ndarray, who: np.ndarray) -> np.ndarray:
    """Sums of ``weight`` and ``pull`` per node and bin of every feature: ``(2, nodes, bins of all features)``.

    ``at`` has each model's row of node numbers, -1: none; ``who`` is each node's model, in ascending order.
    """
    found = np.zeros((2, len(who), sum(sizes)))
    for m, nodes in enumerate(at):
        first, end = np.searchsorted(who, [m, m + 1])
        rows = np.flatnonzero(nodes >= 0)
        node, values, start = nodes[rows] - first, (weight[m][rows], pull[m][rows]), 0
        for feature, size in zip(bins, sizes):
            place = node * size + feature[rows]
            for out, v in zip(found, values):
                out[first:end, start : start + size] = np.bincount(place, v, (end - first) * size).reshape(-1, size)
            start += size
    return found


def grow_trees(
    bins: np.ndarray, weight: np.ndarray, pull: np.ndarray, cuts: list[list[float]], depth: int, add_up: Callable[[np.ndarray], np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """One tree per model: its nodes, the variance that each feature takes away, and the value for every row.

    ``bins`` has one line per feature; ``weight`` and ``pull``, weight times target, have one per model. ``add_up`` adds
    an array to those of the tasks that have the other rows.
    """
    models, sizes = len(weight), [len(c) + 1 for c in cuts]
    feature_of = np.repeat(np.arange(len(cuts)), sizes)
    cut_of = np.concatenate([np.arange(s) for s in sizes])
    starts, last = np.cumsum([0, *sizes[:-1]]), np.array([*map(len, cuts)])[feature_of] == cut_of
    thresholds = np.concatenate([[*c, np.inf] for c in cuts])
    flat = bins.ravel()
    who, at = np.arange(models), np.where(weight > 0, np.arange(models)[:, None], -1)
    sums = add_up(histograms(bins, sizes, at, weight, pull, who))
    total = sums[:, :, : sizes[0]].sum(axis=2)
    levels, gains, ends, value = [], np.zeros((models, len(cuts))), np.ones(models, np.int64), np.zeros(weight.shape)
    while True:
        level = np.zeros(len(who), NODE)
        level["left"], level["cover"], level["value"] = -1, total[0], total[1] / np.maximum(total[0], 1e-300)
        levels.append((who, level))
        means = level["value"].copy()
        for m in range(models):
            here = np.flatnonzero(at[m] >= 0)
            value[m][here] = means[at[m][here]]
        if len(levels) > depth:
            break
        left = np.concatenate([s.cumsum(axis=2) for s in np.split(sums, starts[1:], axis=2)], axis=2)
        right, before = total[:, :, None] - left, total[1] ** 2 / np.maximum(total[0], 1e-300)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - before[:, None]
        gain[(left[0] <= 0) | (right[0] <= 0) | last] = -np.inf
        best = gain.argmax(axis=1)
        most = gain[np.arange(len(who)), best]
        split = np.flatnonzero(most > 1e-10 * before + 1e-12 * total[0])
        if not len(split):
            break
        best, owner = best[split], who[split]
        np.add.at(gains, (owner, feature_of[best]), most[split])
        level["feature"][split], level["cut"][split], level["threshold"][split] = feature_of[best], cut_of[best], thresholds[best]
        level["left"][split] = ends[owner] + 2 * (np.arange(len(split)) - np.searchsorted(owner, owner))
        ends += 2 * np.bincount(owner, minlength=models)
        place = np.full(len(who), -1)
        place[split] = np.arange(len(split))
        lefts = np.full(at.shape, -1)
        for m in range(models):
            rows = np.flatnonzero(at[m] >= 0)
            pair = place[at[m][rows]]
            at[m][rows[pair < 0]] = -1
            rows, pair = rows[pair >= 0], pair[pair >= 0]
            above = flat[(feature_of[best] * bins.shape[1])[pair] + rows] > cut_of[best][pair]
            at[m][rows] = 2 * pair + above
            lefts[m][rows[~above]] = pair[~above]
        who = np.repeat(owner, 2)
        half = left[:, split, best]
        total = np.stack([half, total[:, split] - half], axis=2).reshape(2, -1)
        if len(levels) < depth:  # a right child has what its parent has and the left child has not
            part = add_up(histograms(bins, sizes, lefts, weight, pull, owner))
            sums = np.stack([part, sums[:, split] - part], axis=2).reshape(2, len(who), -1)
    return [np.concatenate([level[w == m] for w, level in levels]) for m in range(models)], gains, value


@dataclass
class Boosted:
    """Fitted trees, added up: for each model, an array of nodes per tree and the variance each feature takes away."""

    trees: dict[int, list[np.ndarray]]
    gains: dict[int, np.ndarray]
    features: list[str]
    cuts: list[list[float]]
    classes: bool

    def score(self, df: DataFrame, kind: str = "classifier", model: str | None = None) -> DataFrame:
        """Adds ``score``: the probability of label 1, or the predicted number; ``model`` names the column that says whose trees count."""
        trees, cuts, classes = self.trees, self.cuts, self.classes

        def add(chosen: pd.Series, *columns: pd.Series) -> pd.Series:
            bins = binned(cuts, columns)
            total, chosen = np.zeros(len(bins)), chosen.to_numpy()
            for m in np.unique(chosen):
                mine = chosen == m
                total[mine] = sum(tree_values(t, bins[mine]) for t in trees[m])
            return pd.Series(1 / (1 + np.exp(-2 * total)) if classes else total)

        chosen = F.col(model).cast("int") if model else F.lit(0)
        return df.withColumn("score", F.pandas_udf(add, "double")(chosen, *[F.col(c).cast("double") for c in self.features]))

    def importances(self) -> list[float]:
        """Each feature's share of the variance that all splits take away."""
        return list(self.gains[0] / max(self.gains[0].sum(), 1e-300))


@dataclass(frozen=True)
class BoostedRecipe:
    """How to boost trees; called with training rows it fits one model, ``held_out`` cross-validates.

    With more than ``TASK_ROWS`` rows, the fit needs a core for each share of them at the same time. Spark does not grant
    that under dynamic allocation.
    """

    rounds: int = 200
    rate: float = 0.05
    depth: int = 4
    positive_weight: float = 4.0
    classes: bool = True  # log loss of labels 0 and 1; else squared error of numbers, all of weight 1
    max_bins: int = 32

    def fit(self, rows: DataFrame, features: list[str], label: str, folds: list[int] | None = None, fold: str | None = None) -> Boosted:
        """One model per fold, fitted on the rows of all other folds, or a single model 0 on all rows."""
        group = F.col(fold).cast("int") if fold else F.lit(-1)
        rows = rows.select(F.lit(0).alias("_row"), group.alias("_model"), F.col(label).cast("double").alias("_y"), *features)
        count, models, width = rows.count(), folds if fold else [0], len(features)
        cuts = bin_cuts(rows, features, self.max_bins)
        tasks = -(-max(count, 1) // TASK_ROWS)
        rounds, rate, depth, classes, positive = self.rounds, self.rate, self.depth, self.classes, self.positive_weight

        def boost(models: list[int], group: np.ndarray, y: np.ndarray, bins: np.ndarray, add_up: Callable) -> pd.DataFrame:
            bins = np.ascontiguousarray(bins.T)
            weight = np.where(y == 1, positive, 1.0) if classes else np.ones(len(y))
            weight = weight * (group != np.array(models)[:, None])
            y = 2 * y - 1 if classes else y
            total, target, found = np.zeros(weight.shape), np.broadcast_to(y, weight.shape), []
            for tree in range(rounds):
                nodes, gains, value = grow_trees(bins, weight, weight * target, cuts, depth, add_up)
                share = rate if tree else 1.0
                total += share * value
                target = 4 * y / (1 + np.exp(2 * y * total)) if classes else 2 * (y - total)
                for n in nodes:
                    n["value"] *= share
                found += [(m, tree, n.tobytes(), g) for m, n, g in zip(models, nodes, gains)]
            return pd.DataFrame(found, columns=["model", "tree", "nodes", "gains"])

        def alone(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
            group, y, bins = (b"".join(blocks[c]) for c in ("_model", "_y", "bins"))
            return boost([int(key[0])], np.frombuffer(group, "i4"), np.frombuffer(y), _matrix(bins, width), lambda part: part)

        def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def add_up(part: np.ndarray) -> np.ndarray:
                parts = BarrierTaskContext.get().allGather(base64.b64encode(part.tobytes()).decode())
                return sum(np.frombuffer(base64.b64decode(p)) for p in parts).reshape(part.shape)

            shares = [(b["_model"].to_numpy(), b["_y"].to_numpy(), binned(cuts, [b[c] for c in features])) for b in batches]
            found = boost(models, *map(np.concatenate, zip(*shares)), add_up)
            if BarrierTaskContext.get().partitionId() == 0:
                yield found

        schema = "model int, tree int, nodes binary, gains array<double>"
        if tasks == 1:
            blocks = packed(rows, features, cuts, count).withColumn("model", F.explode(F.lit(models)))
            found = blocks.repartition(8 * len(models), "model").groupBy("model").applyInPandas(alone, schema).collect()
        else:
            # dealt out in turn, rows reach every task: one without rows would not take part, and the others would wait for it
            dealt = rows.select("_model", "_y", *[F.col(c).cast("double").alias(c) for c in features]).repartition(tasks)
            found = dealt.mapInPandas(together, schema, barrier=True).collect()
        found.sort(key=lambda r: r["tree"])
        trees = {m: [np.frombuffer(r["nodes"], NODE) for r in found if r["model"] == m] for m in models}
        gains = {m: sum((np.array(r["gains"]) for r in found if r["model"] == m), np.zeros(width)) for m in models}
        return Boosted(trees, gains, features, cuts, classes)

    def __call__(self, train: DataFrame, features: list[str], label: str) -> Boosted:
        return self.fit(train, features, label)

    def held_out(self, folded: DataFrame, features: list[str], label: str, folds: list[int], fold: str) -> DataFrame:
        """``folded`` with each row of ``folds`` scored by the model fitted without its fold."""
        fitted = self.fit(folded, features, label, folds, fold)
        return fitted.score(folded.filter(F.col(fold).isin(folds)), model=fold)
