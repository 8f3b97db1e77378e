"""Jobs that check report texts against their runs' fact documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.operators import grounding
from seedling.sources.tables import read_table

LEADERBOARD_METRICS = ["auc", "ap", "p_at_10"]


def fact_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Every number of each run's fact document."""
    return grounding.fact_numbers(read_table(spark, base, "run_facts"))


def grounding_variants(spark: SparkSession, base: str) -> DataFrame:
    """Rounded and percentage forms of each fact number."""
    return grounding.grounding_variants(fact_numbers(spark, base))


def text_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Every number token of each report text."""
    return grounding.text_numbers(read_table(spark, base, "report_texts"))


def grounding_verdict(spark: SparkSession, base: str) -> DataFrame:
    """Whether each text's numbers are grounded in its run's facts."""
    texts = read_table(spark, base, "report_texts")
    return grounding.grounding_verdict(texts, grounding_variants(spark, base))


def required_sections(spark: SparkSession, base: str) -> DataFrame:
    """Missing required headings and heading count per text."""
    return grounding.required_sections(read_table(spark, base, "report_texts"))


def grounding_audit(spark: SparkSession, base: str) -> DataFrame:
    """Numbers and sections checked together: a text is accepted when both pass."""
    texts = read_table(spark, base, "report_texts")
    verdict = grounding.grounding_verdict(texts, grounding_variants(spark, base))
    sections = grounding.required_sections(texts)
    return texts.select("doc_id", "run_id").join(verdict, "doc_id").join(sections, "doc_id").select(
        "doc_id", "run_id", "numbers", "misses", F.col("ok").alias("numbers_ok"),
        F.col("missing").alias("missing_sections"), (F.col("ok") & F.col("complete")).alias("accepted"),
    )


def metric_values(spark: SparkSession, base: str) -> DataFrame:
    return grounding.model_metrics(read_table(spark, base, "run_facts"), LEADERBOARD_METRICS)


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Per run and metric, the winning model and its value."""
    runs = grounding.parsed_runs(read_table(spark, base, "run_facts"))
    return grounding.model_leaderboard(metric_values(spark, base), runs, LEADERBOARD_METRICS)


def metric_reconcile(spark: SparkSession, base: str, run_a: str | None = None, run_b: str | None = None) -> DataFrame:
    """Compare two runs' model metrics (default: the two smallest run ids); no rows without any run."""
    if run_a is None or run_b is None:
        first_two = [r[0] for r in read_table(spark, base, "run_facts").select("run_id").orderBy("run_id").limit(2).collect()] or [""]
        run_a, run_b = first_two[0], first_two[-1]
    return grounding.metric_reconcile(metric_values(spark, base), run_a, run_b)
