"""Grounding jobs against a direct Python reading of the rules, over the test tables."""

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from seedling.plans import grounding, grounding_sql
from tests.oracle import assert_same, duckdb_result

EXEMPT = set(range(0, 11)) | {20, 30, 80, 100}
TOKEN = re.compile(r"-?[0-9]+(?:\.[0-9]+)?")


def walk(value, out):
    if isinstance(value, bool) or value is None:
        return
    if isinstance(value, (int, float)):
        if not (isinstance(value, float) and math.isnan(value)):
            out.add(float(value))
    elif isinstance(value, str):
        out.update(float(t) for t in TOKEN.findall(value))
    elif isinstance(value, dict):
        for v in value.values():
            walk(v, out)
    elif isinstance(value, list):
        for v in value:
            walk(v, out)


def expected_facts(base):
    facts = {}
    for row in pq.read_table(os.path.join(base, "run_facts.parquet")).to_pylist():
        try:
            doc = json.loads(row["fact_json"])
        except ValueError:
            continue
        nums = set()
        walk(doc, nums)
        facts[row["run_id"]] = nums
    return facts


def variants(nums):
    out = set()
    for v in nums:
        bases = [v] + ([v * 100] if -1 <= v <= 1 else [])
        for b in bases:
            out.add(b)
            out.update(round(b, p) for p in (4, 3, 2, 1))
            if abs(b) >= 1:
                out.add(float(round(b, 0)))
    return out


def test_fact_numbers_and_variants(spark, sf):
    facts = expected_facts(sf)
    got = {(r.run_id, r.value) for r in grounding.fact_numbers(spark, sf).collect()}
    assert got == {(k, v + 0.0) for k, vs in facts.items() for v in vs}
    got_v = {(r.run_id, r.variant) for r in grounding.grounding_variants(spark, sf).collect()}
    assert got_v == {(k, v + 0.0) for k, vs in facts.items() for v in variants(vs)}


def test_grounding_verdict_matches_rules(spark, sf):
    facts = {k: variants(v) for k, v in expected_facts(sf).items()}
    got = {r.doc_id: r for r in grounding.grounding_verdict(spark, sf).collect()}
    for row in pq.read_table(os.path.join(sf, "report_texts.parquet")).to_pylist():
        tokens = TOKEN.findall(row["text"])
        cands = facts.get(row["run_id"], set())
        misses = []
        for t in tokens:
            x = float(t)
            if x == int(x) and (int(x) in EXEMPT or 2000 <= x <= 2100):
                continue
            if not any(abs(x - c) <= max(0.05, 0.005 * abs(c)) for c in cands):
                misses.append(t)
        r = got[row["doc_id"]]
        assert (r.numbers, r.misses) == (len(tokens), len(misses))
        assert r.ok == (len(misses) <= 0.1 * len(tokens))
        assert list(r.first_misses) == misses[:6]


@pytest.mark.parametrize("text,expected", [("2025-04-18 top-5 1,234", ["2025", "-04", "-18", "-5", "1", "234"])])
def test_text_number_tokens(spark, text, expected):
    from seedling.operators.grounding import text_numbers

    df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert [r.token for r in text_numbers(df).orderBy("pos").collect()] == expected


SQL_CASES = [
    ("fact_numbers", ["run_id", "value"]),
    ("text_numbers", ["doc_id", "pos"]),
    ("required_sections", ["doc_id"]),
    ("model_leaderboard", ["run_id", "metric"]),
    ("metric_reconcile", ["model", "metric"]),
]


@pytest.mark.parametrize("name,key", SQL_CASES)
def test_matches_reference_sql(spark, sf, name, key):
    assert_same(getattr(grounding, name)(spark, sf), duckdb_result(sf, getattr(grounding_sql, name.upper() + "_SQL")), key)


@pytest.mark.parametrize("name,key", SQL_CASES)
def test_odd_rows_match_reference_sql(spark, odd, name, key):
    assert_same(getattr(grounding, name)(spark, odd), duckdb_result(odd, getattr(grounding_sql, name.upper() + "_SQL")), key)


def test_runs_that_do_not_parse_or_are_absent(spark, tmp_path):
    # Made-up fact documents: one with a winner, one without models, one cut off.
    rows = [("a", '{"models": {"RF": {"auc": 0.7, "ap": NaN}}}'), ("b", "{}"), ("c", '{"models": {"RF"')]
    facts = spark.createDataFrame(rows, "run_id string, fact_json string")
    facts.write.parquet(str(tmp_path / "some/run_facts.parquet"))
    board = {(r["run_id"], r["metric"]): r["winner"] for r in grounding.model_leaderboard(spark, str(tmp_path / "some")).collect()}
    assert set(board) == {(run, m) for run in "ab" for m in grounding.LEADERBOARD_METRICS} and board["a", "auc"] == "RF" and not board["a", "ap"]
    facts.filter("false").write.parquet(str(tmp_path / "none/run_facts.parquet"))
    assert grounding.metric_reconcile(spark, str(tmp_path / "none")).count() == 0
