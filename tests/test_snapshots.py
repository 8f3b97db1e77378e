"""Snapshot-line scans, audits and the feature table against reference SQL."""

import pytest

from seedling.plans import snapshots, snapshots_sql
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("snapshot_scan", ["line_id"]),
    ("seen_keys_scan", ["full_name"]),
    ("strict_field_audit", []),
    ("legacy_fallback", ["line_id"]),
    ("category_one_hot", ["line_id"]),
    ("derived_activity", ["line_id"]),
    ("feature_extract", ["line_id"]),
    ("label_by_batch", ["batch"]),
    ("cohort_distribution", ["dimension", "value"]),
    ("one_hot_totals", ["column_name"]),
    ("feature_provenance", ["field_group"]),
    ("feature_quantiles", ["feature"]),
    ("feature_correlations", ["feature_a", "feature_b"]),
    ("single_feature_baselines", ["feature"]),
    ("reasons_and_risks", ["line_id"]),
    ("threshold_explanation", ["line_id"]),
    ("feature_table_io", ["line_id"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_reference_sql(spark, sf, name, key):
    job = getattr(snapshots, name)
    sql = getattr(snapshots_sql, name.upper() + "_SQL")
    assert_same(job(spark, sf), duckdb_result(sf, sql), key)


@pytest.mark.parametrize("name,key", [("feature_extract", ["line_id"]), ("cohort_distribution", ["dimension", "value"])])
def test_odd_rows_match_reference_sql(spark, odd, name, key):
    job = getattr(snapshots, name)
    sql = getattr(snapshots_sql, name.upper() + "_SQL")
    assert_same(job(spark, odd), duckdb_result(odd, sql), key)


def test_feature_table_without_label_is_refused_for_training(spark, tmp_path):
    from seedling.sources import feature_io

    # A made-up two-row feature table that lacks the label column.
    rows = spark.createDataFrame([(1, "a/b", 3), (2, "a/c", 0)], "line_id bigint, _full_name string, commits_30d bigint")
    path = str(tmp_path / "unlabelled")
    feature_io.write_feature_table(rows, path)
    with pytest.raises(feature_io.MissingLabelError):
        feature_io.read_feature_table(spark, path)
    back = feature_io.read_feature_table(spark, path, require_label=False)
    assert dict(back.dtypes) == {"line_id": "bigint", "_full_name": "string", "commits_30d": "bigint"}
    assert feature_io.split_columns(back) == (["commits_30d"], ["line_id", "_full_name"])


def test_strict_mode_fails_on_legacy_records(spark, sf):
    from seedling.operators.features import StrictModeError

    audit = snapshots.strict_field_audit(spark, sf).first()
    if audit["strict_ok"]:
        pytest.skip("every record has the early-window fields")
    with pytest.raises(StrictModeError):
        snapshots.feature_table(spark, sf, allow_legacy=False).count()


def test_malformed_line_is_fatal_without_quarantine(spark):
    from seedling.sources.snapshots import MalformedSnapshotLine, read_snapshots

    # Made-up lines for the test: one good record, one blank, one truncated.
    lines = spark.createDataFrame(
        [(1, "f.jsonl", 1, '{"snapshot": {"full_name": "a/b"}, "labels": {}}'), (2, "f.jsonl", 2, "  "),
         (3, "f.jsonl", 3, '{"snapshot": {"full_name": "a/c"')],
        "line_id bigint, file string, line_no int, line string",
    )
    with pytest.raises(MalformedSnapshotLine):
        read_snapshots(lines, quarantine=False)
    kept = read_snapshots(lines, quarantine=True).select("line_id").collect()
    assert [r[0] for r in kept] == [1]
