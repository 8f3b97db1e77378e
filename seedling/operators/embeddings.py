"""Cached text vectors: lookup with misses, and centred PCA to a few components."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.functions.text import strip_ws


def embedding_text(description: F.Column, topics: F.Column) -> F.Column:
    """Description, a space and topics joined by ', ', trimmed; '(empty)' when nothing is left."""
    joined = F.concat_ws(" ", F.coalesce(description, F.lit("")), F.coalesce(F.array_join(topics, ", "), F.lit("")))
    text = strip_ws(joined)
    return F.when(F.length(text) > 0, text).otherwise(F.lit("(empty)"))


def embedding_lookup(entities: DataFrame, vectors: DataFrame, width: int = 16) -> DataFrame:
    """``repo_id, text, embedding, miss``: cached vector when non-null and ``width`` wide, else zeros."""
    cached = vectors.select("repo_id", F.col("embedding").alias("_vec"))
    joined = entities.select("repo_id", embedding_text(F.col("description"), F.col("topics")).alias("text")).join(
        cached, "repo_id", "left"
    )
    hit = F.col("_vec").isNotNull() & (F.size(F.col("_vec")) == width)
    return joined.select(
        "repo_id", "text",
        F.when(hit, F.col("_vec")).otherwise(F.array_repeat(F.lit(0.0), width)).alias("embedding"),
        (~hit).alias("miss"),
    )


def vector_columns(df: DataFrame, col: str, width: int, prefix: str = "v") -> DataFrame:
    return df.select("*", *[F.col(col)[i].alias(f"{prefix}{i}") for i in range(width)])


def principal_axes(df: DataFrame, cols: list[str], k: int) -> tuple[list[list[float]], list[float]]:
    """Top-k eigenvectors (sign: largest-magnitude loading positive) and explained variance of centred columns.

    The covariance is a distributed aggregate; only the ``d x k`` loadings reach the driver.
    """
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(df).select("v")
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
    pc = model.pc.toArray()
    axes = []
    for j in range(k):
        col = [float(x) for x in pc[:, j]]
        pivot = max(range(len(col)), key=lambda i: abs(col[i]))
        sign = 1.0 if col[pivot] >= 0 else -1.0
        axes.append([sign * x for x in col])
    return axes, [float(x) for x in model.explainedVariance.toArray()]


def project(df: DataFrame, cols: list[str], axes: list[list[float]], names: list[str], means: list[float] | None = None) -> DataFrame:
    """Adds one projection column per axis: sum of (x - mean) * loading, as built-in arithmetic."""
    means = means or [0.0] * len(cols)
    out = df
    for name, axis in zip(names, axes):
        expr = F.lit(0.0)
        for c, m, w in zip(cols, means, axis):
            expr = expr + (F.col(c).cast("double") - F.lit(m)) * F.lit(w)
        out = out.withColumn(name, expr)
    return out


@dataclass(frozen=True)
class Projection:
    """Fitted centring and leading principal components of a vector column; a few numbers, whatever the table."""

    means: list[float]
    components: list[list[float]]
    explained_variance: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, column: str, width: int, k: int) -> Projection:
        """Fit on every row, repeated ones too; read ``rows`` from a checkpoint, they are scanned twice."""
        names = [f"v{i}" for i in range(width)]
        wide = vector_columns(rows.select(column), column, width).select(*names)
        found = wide.agg(*[F.avg(c).alias(c) for c in names]).first()
        means = [float(found[c] or 0.0) for c in names]
        centred = wide.select(*[(F.col(c) - F.lit(m)).alias(c) for c, m in zip(names, means, strict=True)])
        return cls(means, *principal_axes(centred, names, k))

    def apply(self, rows: DataFrame, column: str, prefix: str = "emb_") -> DataFrame:
        """Adds one column for each component."""
        names = [f"_v{i}" for i in range(len(self.means))]
        wide = vector_columns(rows, column, len(self.means), "_v")
        return project(wide, names, self.components, [f"{prefix}{i}" for i in range(len(self.components))], self.means).drop(*names)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "projection string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        return cls(**json.loads(spark.read.text(path).first()[0]))
