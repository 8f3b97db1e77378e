"""Logistic regression fitted for all folds of a cross-validation together.

Each step of Newton's method is one pass over the rows: a task adds up the loss, its gradient and its curvature for every
model, and only these few numbers reach Spark's driver. Some ten passes find the optimum, whatever the number of folds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedling.session import materialise

# The Python workers run this module's kernels by value, so they need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Standard:
    """Means and population standard deviations of the features; constant ones become 0."""

    means: np.ndarray
    stds: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """z-scores, and a last column of ones for the intercept."""
        varies = self.stds > 0
        z = np.where(varies, (x - self.means) / np.where(varies, self.stds, 1.0), 0.0)
        return np.column_stack([z, np.ones(len(x))])


def pooled(parts: list[dict]) -> Standard:
    """The statistics of all rows from those of parts of them."""
    n = np.array([p["n"] for p in parts], float)[:, None]
    means, squares, low, high = (np.array([p[c] for p in parts]) for c in ("means", "squares", "low", "high"))
    mean = (n * means).sum(axis=0) / n.sum()
    spread = (squares + n * (means - mean) ** 2).sum(axis=0) / n.sum()
    return Standard(mean, np.where(low.min(axis=0) == high.max(axis=0), 0.0, np.sqrt(spread)))


def loss_terms(z: np.ndarray, y: np.ndarray, weight: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The weighted log loss of some rows, its gradient and its second derivatives, one after another."""
    margin = z @ b
    p = np.exp(-np.logaddexp(0, -margin))
    loss = weight @ (np.logaddexp(0, margin) - y * margin)
    return np.concatenate([[loss], z.T @ (weight * (p - y)), ((z.T * (weight * p * (1 - p))) @ z).ravel()])


@dataclass
class Logistic:
    """Fitted models: their standardization, and coefficients with the intercept last."""

    features: list[str]
    standards: dict[int, Standard]
    coefficients: dict[int, np.ndarray]

    def score(self, df: DataFrame, kind: str = "classifier", model: str | None = None) -> DataFrame:
        """Adds ``score``, the probability of label 1; ``model`` names the column that says whose coefficients count."""
        standards, coefficients = self.standards, self.coefficients

        def probability(chosen: pd.Series, *columns: pd.Series) -> pd.Series:
            x, chosen = np.column_stack([c.to_numpy(float) for c in columns]), chosen.to_numpy()
            out = np.zeros(len(x))
            for m in np.unique(chosen):
                mine, b = chosen == m, coefficients[m]
                out[mine] = np.exp(-np.logaddexp(0, -(standards[m].apply(x[mine])[:, :-1] @ b[:-1] + b[-1])))
            return pd.Series(out)

        chosen = F.col(model).cast("int") if model else F.lit(0)
        return df.withColumn("score", F.pandas_udf(probability, "double")(chosen, *[F.col(c).cast("double") for c in self.features]))

    def importances(self) -> list[float]:
        """Absolute coefficients of the standardized features."""
        return [float(b) for b in np.abs(self.coefficients[0][:-1])]


@dataclass(frozen=True)
class LogisticRecipe:
    """Standardized, class-balanced L2 logistic regression: the optimum of ``c * sum(w * logloss) + ||b||^2 / 2``.

    The weights ``w`` give both classes the same total; the intercept is free. Called with training rows it fits one
    model, ``held_out`` cross-validates.
    """

    max_iter: int = 1000
    c: float = 1.0

    def fit(self, rows: DataFrame, features: list[str], label: str, folds: list[int] | None = None, fold: str | None = None) -> Logistic:
        """One model per fold, fitted on the rows of all other folds, or a single model 0 on all rows."""
        group = F.col(fold).cast("int") if fold else F.lit(-1)
        rows = materialise(rows.select(group.alias("_model"), F.col(label).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in features]))
        models, width = folds if fold else [0], len(features) + 1

        def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for g, part in batch.groupby("_model"):
                    x = part[features].to_numpy(float)
                    found = {"means": x.mean(axis=0), "squares": x.var(axis=0) * len(x), "low": x.min(axis=0), "high": x.max(axis=0)}
                    yield pd.DataFrame({"group": [g], "n": len(x), "pos": part["_y"].sum()} | {c: [v] for c, v in found.items()})

        arrays = ", ".join(f"{c} array<double>" for c in ("means", "squares", "low", "high"))
        parts = [r.asDict() for r in rows.mapInPandas(describe, f"group int, n long, pos double, {arrays}").collect()]
        standards, weights, best, open_ = {}, {}, {}, []
        for m in models:
            others = [p for p in parts if p["group"] != m]
            n, pos = (sum(p[c] for p in others) for c in ("n", "pos"))
            standards[m] = pooled(others) if n else Standard(np.zeros(width - 1), np.zeros(width - 1))
            best[m] = np.zeros(width)
            if 0 < pos < n:
                weights[m] = (n / (2 * (n - pos)), n / (2 * pos))
                open_.append(m)
            else:  # one class only: it is certain
                best[m][-1] = np.inf if pos else -np.inf

        def passed(tried: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
            def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                sums = {m: np.zeros(1 + width + width * width) for m in tried}
                for batch in batches:
                    x, y, groups = batch[features].to_numpy(float), batch["_y"].to_numpy(), batch["_model"].to_numpy()
                    for m, b in tried.items():
                        mine = groups != m
                        sums[m] += loss_terms(standards[m].apply(x[mine]), y[mine], np.where(y[mine] == 1, *weights[m][::-1]), b)
                yield pd.DataFrame({"model": list(sums), "sums": list(sums.values())})

            found = rows.mapInPandas(add_up, "model int, sums array<double>").collect()
            return {m: sum(np.array(r["sums"]) for r in found if r["model"] == m) for m in tried}

        penalty = np.append(np.full(width - 1, 1 / self.c), 0.0)
        tried, steps, losses = {m: best[m] for m in open_}, {}, {}
        for _ in range(self.max_iter):
            if not tried:
                break
            for m, sums in passed(tried).items():
                b = tried.pop(m)
                loss = sums[0] + penalty @ b**2 / 2
                if m in losses and not loss <= losses[m] + 1e-12 * abs(losses[m]):
                    steps[m] = steps[m] / 2  # too far: half the way
                else:
                    gradient, curvature = sums[1 : width + 1] + penalty * b, sums[width + 1 :].reshape(width, width) + np.diag(penalty)
                    best[m], losses[m] = b, loss
                    steps[m] = -np.linalg.lstsq(curvature, gradient, rcond=None)[0]
                if np.abs(steps[m]).max() > 1e-9:
                    tried[m] = best[m] + steps[m]
        return Logistic(features, standards, best)

    def __call__(self, train: DataFrame, features: list[str], label: str) -> Logistic:
        return self.fit(train, features, label)

    def held_out(self, folded: DataFrame, features: list[str], label: str, folds: list[int], fold: str) -> DataFrame:
        """``folded`` with each row of ``folds`` scored by the model fitted without its fold."""
        fitted = self.fit(folded, features, label, folds, fold)
        return fitted.score(folded.filter(F.col(fold).isin(folds)), model=fold)
