"""Model bundle: a fitted forest plus a JSON manifest of what scoring needs.

The manifest holds the feature order, schema version, per-feature quantiles,
tier thresholds, row counts and seed. It is a handful of values per feature,
so it is written and read as one small JSON document next to the model.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators.forest import Forest


@dataclass
class Bundle:
    model: Forest
    manifest: dict

    @property
    def features(self) -> list[str]:
        return list(self.manifest["feature_names"])

    def quantiles(self, spark: SparkSession) -> DataFrame:
        rows = [(k, v["median"], v["p75"], v["p90"]) for k, v in self.manifest["feature_stats"].items()]
        return spark.createDataFrame(rows, "feature string, median double, p75 double, p90 double")

    def thresholds(self, spark: SparkSession) -> DataFrame:
        t = self.manifest["action_thresholds"]
        return spark.createDataFrame([(t.get("deep_dive"), t.get("try"), t.get("watch"))], "deep_dive double, try double, watch double")


def save_bundle(spark: SparkSession, model: Forest, manifest: dict, folder: str) -> None:
    model.save(f"{folder}/model")
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.text(
        f"{folder}/manifest"
    )


def load_bundle(spark: SparkSession, folder: str) -> Bundle:
    model = Forest.load(spark, f"{folder}/model")
    text = spark.read.text(f"{folder}/manifest").agg(F.first("value")).first()[0]
    return Bundle(model, json.loads(text))


def build_manifest(
    features: list[str], version: str, quantiles: DataFrame, thresholds: DataFrame, rows: int, positives: int, seed: int
) -> dict:
    stats = {r["feature"]: {"median": r["median"], "p75": r["p75"], "p90": r["p90"]} for r in quantiles.collect()}
    t = thresholds.first().asDict()
    return {
        "feature_names": features,
        "feature_version": version,
        "feature_stats": stats,
        "action_thresholds": t,
        "n_rows": rows,
        "n_positive": positives,
        "seed": seed,
    }
