"""Jobs over cached repository vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import embeddings
from seedling.operators.splits import stratified_folds
from seedling.plans import snapshots
from seedling.plans.activity import entities
from seedling.plans.backtest import KEY, LABEL, feature_ablation
from seedling.session import materialise, run_folder
from seedling.sources.tables import read_table

WIDTH = 16
COMPONENTS = 8


def embedding_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Cached vectors per repository, and the misses with their text written as a side output."""
    out = embeddings.embedding_lookup(entities(spark, base), read_table(spark, base, "repo_vectors"), WIDTH)
    folder = run_folder(spark, "embedding-lookup")
    out.filter("miss").select("repo_id", "text").write.parquet(f"{folder}/misses")
    return out


def embedding_pca(spark: SparkSession, base: str) -> DataFrame:
    """Eight centred principal components of the repository vectors, fitted on all rows.

    Writes the explained variance and the fitted centring and components (a
    small JSON manifest) so scoring can apply the same projection.
    """
    looked = embeddings.embedding_lookup(entities(spark, base), read_table(spark, base, "repo_vectors"), WIDTH)
    if WIDTH <= COMPONENTS:
        return looked.select("repo_id")
    looked = materialise(looked.select("repo_id", "embedding"))
    fitted = embeddings.Projection.fit(looked, "embedding", WIDTH, COMPONENTS)
    fitted.save(spark, f"{run_folder(spark, 'embedding-pca')}/projection")
    return fitted.apply(looked, "embedding").drop("embedding")


def embedded_features(spark: SparkSession, base: str) -> DataFrame:
    """The labelled feature table with eight components of each repository's text vector.

    A snapshot's vector is the cached one of the repository with its exact name (the smallest repo_id
    if several have it), else zeros (``_embedding_miss``); the components are fitted on the table's
    own rows. Writes the extended table, the fitted projection with the variance each component
    explains, and the cross-validated AUC of the feature group that holds the components.
    """
    out = run_folder(spark, "embedded-features")
    table = snapshots.feature_table(spark, base).select(*snapshots.FEATURE_EXTRACT_COLUMNS)
    repos = entities(spark, base)
    named = repos.groupBy(F.col("full_name").alias("_full_name")).agg(F.min("repo_id").alias("repo_id"))
    vectors = embeddings.embedding_lookup(repos, read_table(spark, base, "repo_vectors"), WIDTH)
    rows = table.join(named.join(vectors.select("repo_id", "embedding", "miss"), "repo_id").drop("repo_id"), "_full_name", "left")
    nothing = F.array_repeat(F.lit(0.0), WIDTH)
    rows = materialise(rows.select(
        *table.columns, F.coalesce("miss", F.lit(True)).alias("_embedding_miss"), F.coalesce("embedding", nothing).alias("embedding")
    ))
    fitted = embeddings.Projection.fit(rows, "embedding", WIDTH, COMPONENTS)
    fitted.save(spark, f"{out}/projection")
    fitted.apply(rows, "embedding").drop("embedding").write.parquet(f"{out}/features")
    written = spark.read.parquet(f"{out}/features")
    folded = materialise(stratified_folds(written, KEY, LABEL))
    feature_ablation(spark, base, folded, ["E"]).write.json(f"{out}/ablation")
    return written
