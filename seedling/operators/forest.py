"""Random forests of unpruned trees, grown tree by tree in Spark tasks.

Rows are packed into blocks with each value replaced by the number of its bin. Every block sends each tree the rows
that the tree draws from it, and the task that gets a tree's draws grows it. The trees of all folds of a
cross-validation grow in one job. A fitted forest is a table with one row per tree in shared storage; scoring brings
packs of trees and blocks of rows together and adds up the votes. Neither trees nor rows pass through Spark's driver.

A tree draws with replacement as many rows as there are, up to ``TREE_ROWS``. In larger tables each tree makes its own
draw from all rows, large enough for every row to be drawn ``ROW_TREES`` times on average over the forest.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.session import materialise

# The Python workers run this module's kernels by value, so they need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREE_ROWS = 250_000
ROW_TREES = 8
BLOCK_ROWS = 10_000
SLICE_ROWS = 250_000
PACKS = 12
TASKS = 240
# Rows that a task's trees draw at least; starting a task takes longer than growing trees from fewer.
TASK_DRAWS = 50_000
# Votes are rounded to multiples of this, so that their sum does not depend on the order of adding.
GRAIN = 2.0**-40

#: ``left`` is the place of the left child in the tree, the right child follows it; -1: a leaf.
#: Rows whose bin is at most ``cut``, or value at most ``threshold``, go left.
NODE = np.dtype([("feature", "i2"), ("cut", "u1"), ("left", "i4"), ("threshold", "f8"), ("value", "f8"), ("cover", "f8")])


def grow_tree(
    bins: np.ndarray, y: np.ndarray, drawn: np.ndarray, cuts: list[list[float]], tries: int, weights: tuple[float, float],
    max_depth: int | None, random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of one tree, level by level, and the impurity decrease that each feature brings.

    ``weights`` are those of labels 0 and 1; equal ones allow any number as label. With two classes, the variance
    that splits minimise is half the Gini impurity.
    """
    width, most = len(cuts), max(map(len, cuts), default=0) + 1
    thresholds = np.array([[*c, *[np.inf] * (most - len(c))] for c in cuts]).reshape(width, most)
    flat, start, at = bins.ravel(), np.arange(len(y)) * width, np.zeros(len(y), np.int64)
    drawn = drawn.astype(float)
    pulled, squared = drawn * y, drawn * y * y
    low, more = weights[0], weights[1] - weights[0]
    levels, gains, count, end = [], np.zeros(width), 1, 1
    while count:
        n, s, q = (np.bincount(at, v, count) for v in (drawn, pulled, squared))
        cover, total = low * n + more * s, weights[1] * s
        level = np.zeros(count, NODE)
        level["left"], level["cover"], level["value"] = -1, cover, total / np.maximum(cover, 1e-300)
        levels.append(level)
        mixed = np.flatnonzero(n * q - s * s > 1e-10 * n * q)
        if not len(mixed) or len(levels) - 1 == max_depth or most == 1:
            break
        place = np.full(count, -1)
        place[mixed] = np.arange(len(mixed))
        at = place[at]
        keep = at >= 0
        at, start, drawn, pulled, squared = (v[keep] for v in (at, start, drawn, pulled, squared))
        n, cover, total, count = n[mixed], cover[mixed], total[mixed], len(mixed)
        each, before = np.arange(count), total * total / cover
        best, feature, cut = 1e-10 * before, np.full(count, -1), np.zeros(count, np.int64)
        choice = random.random((count, width)).argsort(axis=1)[:, :tries]
        for f in choice.T:
            cell = at * most + flat[start + f[at]]
            left_n, left_s = (np.bincount(cell, v, count * most).reshape(count, most)[:, :-1].cumsum(axis=1) for v in (drawn, pulled))
            left_cover, left_total = low * left_n + more * left_s, weights[1] * left_s
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = left_total**2 / left_cover + (total[:, None] - left_total) ** 2 / (cover[:, None] - left_cover)
            gain[(left_n == 0) | (left_n == n[:, None])] = -np.inf
            pick = gain.argmax(axis=1)
            gain = gain[each, pick] - before
            better = gain > best
            best, feature, cut = np.where(better, gain, best), np.where(better, f, feature), np.where(better, pick, cut)
        split = np.flatnonzero(feature >= 0)
        gains += np.bincount(feature[split], best[split], width)
        here = mixed[split]
        level["feature"][here], level["cut"][here] = feature[split], cut[split]
        level["threshold"][here] = thresholds[feature[split], cut[split]]
        level["left"][here] = end + 2 * np.arange(len(split))
        place = np.full(count, -1)
        place[split] = 2 * np.arange(len(split))
        right = flat[start + np.maximum(feature, 0)[at]] > cut[at]
        keep = place[at] >= 0
        at = (place[at] + right)[keep]
        start, drawn, pulled, squared = (v[keep] for v in (start, drawn, pulled, squared))
        count = 2 * len(split)
        end += count
    return np.concatenate(levels), gains


def tree_values(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row falls into."""
    feature, cut, left = (np.ascontiguousarray(nodes[c]) for c in ("feature", "cut", "left"))
    flat, at, rows = bins.ravel(), np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(rows):
        here = at[rows]
        inner = left[here] >= 0
        rows, here = rows[inner], here[inner]
        at[rows] = left[here] + (flat[rows * bins.shape[1] + feature[here]] > cut[here])
    return nodes["value"][at]


def _matrix(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, width)


def bin_cuts(rows: DataFrame, features: list[str], max_bins: int) -> list[list[float]]:
    """Upper ends of each feature's bins but the last: quantiles, so that bins hold about as many rows each."""
    steps = [i / max_bins for i in range(1, max_bins)]
    numbers = rows.select(*[F.col(c).cast("double").alias(c) for c in features])
    return [sorted(set(q))[:max_bins] for q in numbers.approxQuantile(features, [0.0, *steps], 0.002)]


def packed(rows: DataFrame, features: list[str], cuts: list[list[float]], count: int) -> DataFrame:
    """Blocks of rows with columns ``_row, _model, _y`` and the features, as arrays in binary columns."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[features].to_numpy(float)
            bins = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)
            ends = {c: [batch[c].to_numpy(t).tobytes()] for c, t in (("_row", "i8"), ("_model", "i4"), ("_y", "f8"))}
            yield pd.DataFrame(ends | {"bins": [bins.tobytes()]})

    numbers = rows.select("_row", "_model", "_y", *[F.col(c).cast("double").alias(c) for c in features])
    return numbers.repartition(-(-max(count, 1) // BLOCK_ROWS)).mapInPandas(pack, "_row binary, _model binary, _y binary, bins binary")


@dataclass
class Forest:
    """Fitted trees of one or more models: ``model, tree, nodes, gains``."""

    trees: DataFrame
    features: list[str]
    cuts: list[list[float]]
    num_trees: int

    def meet(self, rows: DataFrame, kernel: Callable, schema: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
        """``kernel(trees, bins)`` gives columns for every pack of trees and slice of the rows of the same ``_model``.

        ``rows`` has ``_row, _model`` and the features. The result has one row per row and pack.
        """
        sizes = [r["count"] for r in rows.groupBy("_model").count().collect()]
        slices, width = -(-max(sizes, default=1) // slice_rows), len(self.features)
        packs = min(PACKS, self.num_trees)

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row, model, bins in zip(batch["_row"], batch["_model"], batch["bins"]):
                    row, model, bins = np.frombuffer(row, "i8"), np.frombuffer(model, "i4"), _matrix(bins, width)
                    part = (np.arange(len(row)) + TaskContext.get().partitionId()) % slices
                    for m in np.unique(model):
                        for s in np.unique(part):
                            mine = (model == m) & (part == s)
                            if mine.any():
                                data = {"model": m, "slice": s, "_row": row[mine].tobytes(), "bins": bins[mine].tobytes()}
                                yield pd.DataFrame([data | {"pack": p} for p in range(packs)])

        def meet(blocks: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
            row = np.frombuffer(b"".join(blocks["_row"]), "i8")
            found = kernel([np.frombuffer(t, NODE) for t in trees.sort_values("tree")["nodes"]], _matrix(b"".join(blocks["bins"]), width))
            return pd.DataFrame({"_row": row} | found)

        keys = ["model", "pack", "slice"]
        tasks = min(TASKS, max(1, len(sizes)) * packs * slices)
        blocks = packed(rows.withColumn("_y", F.lit(0.0)), self.features, self.cuts, sum(sizes))
        blocks = blocks.mapInPandas(deal, "model int, pack int, slice int, _row binary, bins binary").repartition(tasks, *keys)
        trees = self.trees.select(
            "model", (F.col("tree") % packs).alias("pack"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "tree", "nodes"
        ).repartition(tasks, *keys)
        return blocks.groupBy(*keys).cogroup(trees.groupBy(*keys)).applyInPandas(meet, f"_row long, {schema}")

    def score(self, df: DataFrame, kind: str = "classifier", model: str | None = None) -> DataFrame:
        """Adds ``score``, the trees' mean value; ``model`` names the column that says whose trees vote."""
        chosen = F.col(model).cast("int") if model else F.lit(0)
        rows = materialise(df.withColumns({"_row": F.monotonically_increasing_id(), "_model": chosen}))

        def votes(trees: list[np.ndarray], bins: np.ndarray) -> dict:
            return {"votes": np.round(sum(tree_values(t, bins) for t in trees) / GRAIN) * GRAIN}

        totals = self.meet(rows, votes, "votes double").groupBy("_row").agg((F.sum("votes") / self.num_trees).alias("score"))
        return rows.join(totals, "_row").drop("_row", "_model")

    def importances(self) -> list[float]:
        """Each feature's share of the impurity decrease, averaged over the trees that split at all."""
        total = F.aggregate("gains", F.lit(0.0), lambda a, b: a + b)
        shares = self.trees.select(F.posexplode(F.transform("gains", lambda g: F.try_divide(g, total))).alias("i", "share"))
        found = {r["i"]: r["share"] or 0.0 for r in shares.groupBy("i").agg(F.avg("share").alias("share")).collect()}
        return [found.get(i, 0.0) for i in range(len(self.features))]

    def save(self, folder: str) -> None:
        self.trees.write.parquet(f"{folder}/trees")
        about = json.dumps({"features": self.features, "cuts": self.cuts, "num_trees": self.num_trees})
        self.trees.sparkSession.createDataFrame([(about,)], "about string").coalesce(1).write.text(f"{folder}/about")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        about = json.loads(spark.read.text(f"{folder}/about").first()[0])
        return cls(spark.read.parquet(f"{folder}/trees"), **about)


@dataclass(frozen=True)
class ForestRecipe:
    """How to grow a forest; called with training rows it fits one, ``held_out`` cross-validates."""

    num_trees: int = 200
    max_depth: int | None = None
    seed: int = 42
    max_bins: int = 32
    balanced: bool = True  # two classes of equal total weight, and a root of the features tried at each split; else numbers, and all

    def fit(self, rows: DataFrame, features: list[str], label: str, folds: list[int] | None = None, fold: str | None = None) -> Forest:
        """One model per fold, fitted on the rows of all other folds, or a single model 0 on all rows."""
        group = F.col(fold).cast("int") if fold else F.lit(-1)
        rows = rows.select(F.lit(0).alias("_row"), group.alias("_model"), F.col(label).cast("double").alias("_y"), *features)
        found = rows.groupBy("_model").agg(F.count("*").alias("n"), F.sum("_y").alias("pos")).collect()
        count, width, models = sum(r["n"] for r in found), len(features), folds if fold else [0]
        cuts = bin_cuts(rows, features, self.max_bins)
        weights, shares = {}, {}
        for m in models:
            n, pos = (sum(r[c] or 0 for r in found if r["_model"] != m) for c in ("n", "pos"))
            weights[m] = (n / (2 * max(n - pos, 1)), n / (2 * max(pos, 1))) if self.balanced else (1.0, 1.0)
            shares[m] = min(1.0, max(TREE_ROWS, ROW_TREES * n / self.num_trees) / max(n, 1))
        tries = int(np.ceil(np.sqrt(width))) if self.balanced else width
        seed, num_trees, max_depth = self.seed, self.num_trees, self.max_depth

        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for number, batch in enumerate(batches):
                for place, (group, y, bins) in enumerate(zip(batch["_model"], batch["_y"], batch["bins"])):
                    group, y, bins = np.frombuffer(group, "i4"), np.frombuffer(y, "f8"), _matrix(bins, width)
                    random = np.random.default_rng([seed, TaskContext.get().partitionId(), number, place])
                    for m in models:
                        others = np.flatnonzero(group != m)
                        for first in range(0, num_trees, 20):
                            sent = []
                            for tree in range(first, min(first + 20, num_trees)):
                                times = random.poisson(shares[m], len(others)).astype(np.uint8)
                                mine = others[times > 0]
                                sent.append((m, tree, times[times > 0].tobytes(), y[mine].tobytes(), bins[mine].tobytes()))
                            yield pd.DataFrame(sent, columns=["model", "tree", "drawn", "y", "bins"])

        def grow(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
            drawn, y = np.frombuffer(b"".join(blocks["drawn"]), np.uint8), np.frombuffer(b"".join(blocks["y"]), "f8")
            random = np.random.default_rng([seed, *map(int, key)])
            nodes, gains = grow_tree(_matrix(b"".join(blocks["bins"]), width), y, drawn, cuts, tries, weights[key[0]], max_depth, random)
            return pd.DataFrame({"model": key[0], "tree": key[1], "nodes": [nodes.tobytes()], "gains": [gains]})

        draws = packed(rows, features, cuts, count).mapInPandas(draw, "model int, tree int, drawn binary, y binary, bins binary")
        drawn = int(count * num_trees * sum(shares.values()))
        draws = draws.repartition(min(TASKS, len(models) * num_trees, 12 + drawn // TASK_DRAWS), "model", "tree")
        trees = draws.groupBy("model", "tree").applyInPandas(grow, "model int, tree int, nodes binary, gains array<double>")
        return Forest(materialise(trees), features, cuts, num_trees)

    def __call__(self, train: DataFrame, features: list[str], label: str) -> Forest:
        return self.fit(train, features, label)

    def held_out(self, folded: DataFrame, features: list[str], label: str, folds: list[int], fold: str) -> DataFrame:
        """``folded`` with each row of ``folds`` scored by the model fitted without its fold."""
        fitted = self.fit(folded, features, label, folds, fold)
        return fitted.score(folded.filter(F.col(fold).isin(folds)), model=fold)
