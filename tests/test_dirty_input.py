"""Input that breaks naive parsers: long strings, several values in one text, endless digits. All made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seedling.functions.text import word_tokens
from seedling.operators import cohort, grounding
from seedling.sources.snapshots import classify_lines


def _facts(spark, *docs):
    rows = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "run_id string, fact_json string")
    found = {str(i): set() for i in range(len(docs))}
    for row in grounding.fact_numbers(rows).collect():
        found[row["run_id"]].add(row["value"])
    return [found[str(i)] for i in range(len(docs))]


def test_fact_documents_with_long_strings_and_far_nan(spark):
    long_text = "x" * 100_000
    found = _facts(
        spark, f'{{"note": "{long_text} 7", "c": 3}}', '{"a":' + " " * 40 + 'NaN, "b": 2}', '{"c": 7} trailing', '[NaN,NaN, 4]'
    )
    assert found == [{7.0, 3.0}, {2.0}, set(), {4.0}]


def test_endless_digits_are_a_miss_not_a_failure(spark):
    texts = spark.createDataFrame([(1, "r", "Score " + "9" * 320 + " and 0.5")], "doc_id long, run_id string, text string")
    variants = spark.createDataFrame([("r", 0.5), ("r", float("inf"))], "run_id string, variant double")
    row = grounding.grounding_verdict(texts, variants).first()
    assert (row["numbers"], row["misses"]) == (2, 1)


@pytest.mark.parametrize(
    ("line", "good"),
    [
        ('{"a": 1}', True), ('  {"a": 1}\t', True), ('{"a": 1} {"b": 2}', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1} x }', False),
        ('{"a": 1}, {"b": 2}', False), ('{"a": 1}]', False), ("[1]", False), ('{"a": ', False), ('{"a": 1, "a": 2}', False),
    ],
)
def test_a_snapshot_line_is_exactly_one_object(spark, line, good):
    lines = spark.createDataFrame([(1, "f", 1, line)], "line_id long, file string, line_no int, line string")
    assert bool(classify_lines(lines).first()["_ok"]) is good


def test_words_are_cut_before_they_are_lower_cased(spark):
    words = spark.createDataFrame([("İstanbul AI-tool",)], "t string").select(word_tokens(F.col("t")).alias("w")).first()["w"]
    assert words == ["İstanbul".lower(), "ai", "tool"]


def test_age_is_counted_in_utc_days(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    repos = spark.sql("select 1 id, timestamp '2025-05-31 23:30:00 UTC' created_at")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert cohort.age_window(repos, dt.date(2025, 6, 30)).first()["age_days"] == 30
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_runs_without_models_have_rows_without_winners(spark):
    facts = spark.createDataFrame(
        [("a", '{"models": {"x": {"auc": 0.7}, "y": {"auc": {"mean": 0.8, "std": 0.1}}}}'), ("b", '{"models": {}}'), ("c", "{}")],
        "run_id string, fact_json string",
    )
    values = grounding.model_metrics(facts, ["auc", "ap"])
    rows = {(r["run_id"], r["metric"]): (r["winner"], r["value"]) for r in grounding.model_leaderboard(values, facts, ["auc", "ap"]).collect()}
    assert rows == {("a", "auc"): ("y", 0.8), **{k: (None, None) for k in [("a", "ap"), ("b", "auc"), ("b", "ap"), ("c", "auc"), ("c", "ap")]}}
    pairs = grounding.metric_reconcile(values, "a", "b").collect()
    assert {(r["model"], r["metric"]) for r in pairs} == {("x", "auc"), ("y", "auc")}
