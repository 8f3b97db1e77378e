"""Reference SQL (DuckDB dialect) for the snapshot-line jobs, used as an independent check.

Each constant computes the same table as the job of the same name over a view
``snapshot_lines``. A line is well formed when it parses as one JSON object;
key presence is tested with ``json_exists`` so that a key holding null counts as
present.
"""

RECORDS = """
good AS (
  SELECT line_id, file, line_no, line::JSON AS j FROM snapshot_lines
  WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
),
recs AS (
  SELECT line_id, file,
    j->>'$.snapshot.full_name' AS full_name,
    j->>'$.snapshot.language' AS language,
    j->>'$.snapshot.author_type' AS author_type,
    TRY_CAST(j->>'$.snapshot.commits_30d' AS BIGINT) AS commits_30d,
    TRY_CAST(j->>'$.snapshot.issues_30d' AS BIGINT) AS issues_30d,
    TRY_CAST(j->>'$.snapshot.prs_30d' AS BIGINT) AS prs_30d,
    TRY_CAST(j->>'$.snapshot.contributors_30d' AS BIGINT) AS contributors_30d,
    TRY_CAST(j->>'$.snapshot.contributors' AS BIGINT) AS contributors,
    TRY_CAST(j->>'$.snapshot.has_readme_30d' AS BOOLEAN) AS has_readme_30d,
    TRY_CAST(j->>'$.snapshot.readme_len_30d' AS BIGINT) AS readme_len_30d,
    TRY_CAST(j->>'$.snapshot.readme_has_image_30d' AS BOOLEAN) AS readme_has_image_30d,
    TRY_CAST(j->>'$.snapshot.readme_has_demo_url_30d' AS BOOLEAN) AS readme_has_demo_url_30d,
    TRY_CAST(j->>'$.snapshot.has_readme' AS BOOLEAN) AS has_readme,
    TRY_CAST(j->>'$.snapshot.readme_len' AS BIGINT) AS readme_len,
    TRY_CAST(j->>'$.snapshot.readme_has_image' AS BOOLEAN) AS readme_has_image,
    TRY_CAST(j->>'$.snapshot.readme_has_demo_url' AS BOOLEAN) AS readme_has_demo_url,
    TRY_CAST(j->>'$.labels.current_stars' AS BIGINT) AS current_stars,
    timezone('UTC', TRY_CAST(j->>'$.labels.created_at' AS TIMESTAMPTZ)) AS created_at,
    j->>'$.batch' AS batch,
    j->>'$.sampling_policy' AS sampling_policy,
    json_exists(j, '$.snapshot.readme_len_30d') OR json_exists(j, '$.snapshot.has_readme_30d') AS strict_readme,
    json_exists(j, '$.snapshot.contributors_30d') AS strict_contrib
  FROM good
),
chosen AS (
  SELECT *,
    coalesce(CASE WHEN strict_readme THEN has_readme_30d ELSE has_readme END, false) AS f_has_readme,
    coalesce(CASE WHEN strict_readme THEN readme_len_30d ELSE readme_len END, 0) AS f_readme_len,
    coalesce(CASE WHEN strict_readme THEN readme_has_image_30d ELSE readme_has_image END, false) AS f_image,
    coalesce(CASE WHEN strict_readme THEN readme_has_demo_url_30d ELSE readme_has_demo_url END, false) AS f_demo,
    CASE WHEN strict_readme THEN 'strict_30d' ELSE 'legacy_fallback' END AS readme_source,
    coalesce(CASE WHEN strict_contrib THEN contributors_30d ELSE contributors END, 0) AS f_contributors,
    CASE WHEN strict_contrib THEN 'strict_30d' ELSE 'legacy_fallback' END AS contributors_source
  FROM recs
),
feats AS (
  SELECT line_id, full_name AS _full_name, created_at AS _created_at,
    CASE WHEN language IS NULL OR language = '' THEN 'Other' ELSE language END AS _language,
    coalesce(current_stars, 0) AS _current_stars, coalesce(batch, 'unknown') AS _batch,
    readme_source AS _readme_source, contributors_source AS _contributors_source,
    (language IS NOT DISTINCT FROM 'Python')::INT AS lang_Python,
    (language IS NOT DISTINCT FROM 'JavaScript')::INT AS lang_JavaScript,
    (language IS NOT DISTINCT FROM 'Go')::INT AS lang_Go,
    (language IS NOT DISTINCT FROM 'Rust')::INT AS lang_Rust,
    (language IS NOT DISTINCT FROM 'TypeScript')::INT AS lang_TypeScript,
    (NOT coalesce(language IN ('Python', 'JavaScript', 'Go', 'Rust', 'TypeScript'), false))::INT AS lang_Other,
    (author_type IS NOT DISTINCT FROM 'Organization')::INT AS is_org,
    coalesce(commits_30d, 0) AS commits_30d, coalesce(issues_30d, 0) AS issues_30d,
    coalesce(prs_30d, 0) AS prs_30d, f_contributors AS contributors_30d,
    f_has_readme::INT AS has_readme_30d, f_readme_len AS readme_len_30d,
    f_image::INT AS readme_has_image_30d, f_demo::INT AS readme_has_demo_url_30d
  FROM chosen
),
derived AS (
  SELECT *,
    commits_30d + issues_30d + prs_30d AS activity_total_30d,
    commits_30d / greatest(contributors_30d, 1)::DOUBLE AS commits_per_contributor_30d,
    prs_30d / greatest(issues_30d, 1)::DOUBLE AS prs_per_issue_30d,
    (prs_30d > 0)::INT AS has_pr_activity_30d
  FROM feats
),
table_thr AS (
  SELECT floor(round(quantile_cont(_current_stars::DOUBLE, 0.8), 6))::BIGINT AS threshold FROM derived
),
labelled AS (
  SELECT d.*, (d._current_stars >= t.threshold)::INT AS is_top20 FROM derived d CROSS JOIN table_thr t
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


SNAPSHOT_SCAN_SQL = _with(RECORDS) + """
SELECT line_id, file, full_name, language, commits_30d, contributors_30d, current_stars, created_at, batch FROM recs"""

SEEN_KEYS_SCAN_SQL = _with(RECORDS) + """
SELECT DISTINCT j->>'$.snapshot.full_name' AS full_name FROM good
WHERE json_type(j, '$.snapshot.full_name') = 'VARCHAR' AND length(j->>'$.snapshot.full_name') > 0"""

STRICT_FIELD_AUDIT_SQL = _with(RECORDS) + """
SELECT count(*) AS records,
  count(*) FILTER (WHERE NOT strict_readme) AS missing_readme_30d,
  count(*) FILTER (WHERE NOT strict_contrib) AS missing_contributors_30d,
  count(*) FILTER (WHERE NOT strict_readme) = 0 AND count(*) FILTER (WHERE NOT strict_contrib) = 0 AS strict_ok
FROM recs"""

LEGACY_FALLBACK_SQL = _with(RECORDS) + """
SELECT line_id, f_has_readme AS has_readme, f_readme_len AS readme_len, f_image AS readme_has_image,
  f_demo AS readme_has_demo_url, readme_source, f_contributors AS contributors, contributors_source
FROM chosen"""

CATEGORY_ONE_HOT_SQL = _with(RECORDS) + """
SELECT line_id, _language, lang_Python, lang_JavaScript, lang_Go, lang_Rust, lang_TypeScript, lang_Other, is_org
FROM feats"""

DERIVED_ACTIVITY_SQL = _with(RECORDS) + """
SELECT line_id, activity_total_30d, commits_per_contributor_30d, prs_per_issue_30d, has_pr_activity_30d FROM derived"""

FEATURE_EXTRACT_SQL = _with(RECORDS) + " SELECT * FROM labelled"

LABEL_BY_BATCH_SQL = _with(RECORDS) + """,
rows_b AS (SELECT coalesce(batch, 'unknown') AS batch, coalesce(current_stars, 0) AS stars FROM recs),
thr AS (
  SELECT batch, count(*) AS rows, floor(round(quantile_cont(stars::DOUBLE, 0.8), 6))::BIGINT AS threshold
  FROM rows_b GROUP BY batch
)
SELECT t.batch, t.rows, t.threshold, count(*) FILTER (WHERE r.stars >= t.threshold) AS positives,
  count(*) FILTER (WHERE r.stars >= t.threshold) / t.rows::DOUBLE AS positive_share
FROM thr t JOIN rows_b r USING (batch) GROUP BY t.batch, t.rows, t.threshold"""

COHORT_DISTRIBUTION_SQL = _with(RECORDS) + """,
dims AS (
  SELECT 'batch' AS dimension, coalesce(nullif(batch, ''), 'unknown') AS value FROM recs
  UNION ALL SELECT 'policy', coalesce(nullif(sampling_policy, ''), 'unknown') FROM recs
  UNION ALL SELECT 'language', coalesce(nullif(language, ''), 'unknown') FROM recs
  UNION ALL SELECT 'total', 'all' FROM recs
),
counts AS (SELECT dimension, value, count(*) AS records FROM dims GROUP BY dimension, value),
total AS (SELECT count(*) AS n FROM recs)
SELECT dimension, value, records,
  CASE WHEN dimension = 'language' THEN records / n::DOUBLE END AS share,
  CASE WHEN dimension = 'language' THEN records / n::DOUBLE < 0.15 END AS below_target
FROM counts CROSS JOIN total"""

ONE_HOT_TOTALS_SQL = _with(RECORDS) + """,
totals AS (
  UNPIVOT (
    SELECT sum(lang_Python) AS lang_Python, sum(lang_JavaScript) AS lang_JavaScript, sum(lang_Go) AS lang_Go,
      sum(lang_Rust) AS lang_Rust, sum(lang_TypeScript) AS lang_TypeScript, sum(lang_Other) AS lang_Other,
      sum(is_org) AS is_org, sum(has_readme_30d) AS has_readme_30d, sum(readme_has_image_30d) AS readme_has_image_30d,
      sum(readme_has_demo_url_30d) AS readme_has_demo_url_30d, sum(has_pr_activity_30d) AS has_pr_activity_30d
    FROM derived
  ) ON COLUMNS(*) INTO NAME column_name VALUE total
)
SELECT column_name, total::BIGINT AS total FROM totals WHERE total > 0"""

FEATURE_PROVENANCE_SQL = _with(RECORDS) + """,
groups AS (
  SELECT 'readme' AS field_group, count(*) FILTER (WHERE readme_source = 'strict_30d') AS strict_rows,
    count(*) FILTER (WHERE readme_source = 'legacy_fallback') AS fallback_rows FROM chosen
  UNION ALL
  SELECT 'contributors', count(*) FILTER (WHERE contributors_source = 'strict_30d'),
    count(*) FILTER (WHERE contributors_source = 'legacy_fallback') FROM chosen
)
SELECT field_group, strict_rows, fallback_rows, bool_and(fallback_rows = 0) OVER () AS all_strict_30d FROM groups"""

# Feature columns of the feature table, in order.
FEATURES = [
    "lang_Python", "lang_JavaScript", "lang_Go", "lang_Rust", "lang_TypeScript", "lang_Other", "is_org",
    "commits_30d", "issues_30d", "prs_30d", "contributors_30d", "has_readme_30d", "readme_len_30d",
    "readme_has_image_30d", "readme_has_demo_url_30d", "activity_total_30d", "commits_per_contributor_30d",
    "prs_per_issue_30d", "has_pr_activity_30d",
]
_LONG = "long_features AS (\n  " + "\n  UNION ALL ".join(
    f"SELECT line_id, {i} AS ordinal, '{f}' AS feature, {f}::DOUBLE AS x FROM labelled" for i, f in enumerate(FEATURES)
) + "\n)"
_STATS = """
stats AS (
  SELECT feature, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90
  FROM long_features GROUP BY feature
),
smap AS (
  SELECT map_from_entries(list({'k': feature, 'v': median})) AS med, map_from_entries(list({'k': feature, 'v': p75})) AS p75
  FROM stats
)"""

FEATURE_QUANTILES_SQL = _with(RECORDS, _LONG, _STATS) + " SELECT feature, median, p75, p90 FROM stats"

FEATURE_CORRELATIONS_SQL = _with(RECORDS, _LONG) + """,
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN stddev_pop(a.x) > 0 AND stddev_pop(b.x) > 0
         THEN covar_pop(a.x, b.x) / (stddev_pop(a.x) * stddev_pop(b.x)) END AS r
  FROM long_features a JOIN long_features b ON a.line_id = b.line_id AND a.ordinal < b.ordinal
  GROUP BY a.feature, b.feature
),
strong AS (
  SELECT feature_a, feature_b, r, row_number() OVER (ORDER BY abs(r) DESC, feature_a, feature_b)::INT AS rank
  FROM pairs WHERE abs(r) >= 0.45 QUALIFY rank <= 20
)
SELECT * FROM strong
UNION ALL
SELECT feature_a, feature_b, r, NULL FROM pairs
WHERE feature_a = 'commits_30d' AND feature_b = 'readme_len_30d' AND r IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM strong s WHERE s.feature_a = 'commits_30d' AND s.feature_b = 'readme_len_30d')"""


def _high(f: str) -> str:
    return f"({f} >= smap.p75['{f}'] AND {f} > 0)"


REASONS_AND_RISKS_SQL = _with(RECORDS, _LONG, _STATS) + f"""
SELECT line_id,
  CASE WHEN len(r) = 0 THEN ['no_strong_signal'] ELSE r END AS reasons, k AS risks
FROM (
  SELECT line_id,
    list_slice(list_filter([
      CASE WHEN {_high('readme_len_30d')} THEN 'readme_long' END,
      CASE WHEN readme_has_demo_url_30d = 1 THEN 'demo_link' END,
      CASE WHEN readme_has_image_30d = 1 THEN 'readme_image' END,
      CASE WHEN {_high('commits_30d')} THEN 'commits_high' END,
      CASE WHEN {_high('activity_total_30d')} THEN 'activity_high' END,
      CASE WHEN prs_30d > 0 THEN 'has_prs' END], lambda x: x IS NOT NULL), 1, 4) AS r,
    list_slice(list_filter([
      CASE WHEN has_readme_30d = 0 AND NOT {_high('readme_len_30d')} THEN 'no_readme' END,
      CASE WHEN commits_30d <= 1 AND NOT {_high('commits_30d')} THEN 'few_commits' END,
      CASE WHEN issues_30d = 0 AND prs_30d = 0 THEN 'no_issue_activity' END,
      CASE WHEN contributors_30d <= 1 THEN 'solo' END], lambda x: x IS NOT NULL), 1, 4) AS k
  FROM labelled CROSS JOIN smap
)"""


def _signal(f: str, numeric: bool) -> str:
    if numeric:
        ratio = f"CASE WHEN smap.med['{f}'] <> 0 THEN {f} / smap.med['{f}'] END"
        return f"CASE WHEN {_high(f)} AND smap.p75['{f}'] > 0 THEN {{'name': '{f}', 'ratio': ({ratio})::DOUBLE}} END"
    return f"CASE WHEN {f} = 1 THEN {{'name': '{f}', 'ratio': NULL::DOUBLE}} END"


THRESHOLD_EXPLANATION_SQL = _with(RECORDS, _LONG, _STATS) + f"""
SELECT line_id, list_slice(list_filter([
  {_signal('commits_30d', True)},
  {_signal('contributors_30d', True)},
  {_signal('issues_30d', True)},
  {_signal('readme_len_30d', True)},
  {_signal('readme_has_demo_url_30d', False)},
  {_signal('is_org', False)},
  {_signal('has_pr_activity_30d', False)}], lambda x: x IS NOT NULL), 1, 4) AS signals
FROM labelled CROSS JOIN smap"""

_BASELINE_ROWS = """
sig AS (
  SELECT l.line_id, l.is_top20, s.ordinal, s.feature, s.score
  FROM labelled l, LATERAL (VALUES (0, 'readme_len_30d', l.readme_len_30d::DOUBLE), (1, 'commits_30d', l.commits_30d::DOUBLE),
    (2, 'contributors_30d', l.contributors_30d::DOUBLE), (3, 'issues_30d', l.issues_30d::DOUBLE),
    (4, 'prs_30d', l.prs_30d::DOUBLE), (5, 'activity_total_30d', l.activity_total_30d::DOUBLE)) s(ordinal, feature, score)
)"""


def _baselines_sql() -> str:
    from seedling.plans.activity_sql import ranking_sql

    ranked = ranking_sql(_BASELINE_ROWS, ["ordinal", "feature"], "line_id")
    return _with(RECORDS, ranked.replace("\nSELECT ", "\n, report AS (SELECT ", 1) + ")") + """
SELECT feature, auc, ap, p_at_10, p_at_20,
  auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, ordinal) = 1 AS best
FROM report
UNION ALL
SELECT 'random', 0.5, avg(is_top20), avg(is_top20), avg(is_top20), false FROM labelled"""


SINGLE_FEATURE_BASELINES_SQL = _baselines_sql()

# The streamed table, once every line has arrived, holds exactly the rows of the scan.
STREAM_SNAPSHOT_INGEST_SQL = SNAPSHOT_SCAN_SQL

# A CSV round trip of the feature table returns the feature table.
FEATURE_TABLE_IO_SQL = FEATURE_EXTRACT_SQL
