"""Reference SQL (DuckDB dialect) for the jobs that look back, used as an independent check."""

from seedling.plans.activity_sql import DAY_US, EARLY, ENTITIES
from seedling.plans.cohort_sql import LABEL_MATURITY_SQL
from seedling.plans.snapshots_sql import RECORDS

# 2026-05-30T00:00:00Z in epoch microseconds.
AS_OF_US = 1_780_099_200_000_000

SNAPSHOT_RECONCILE_SQL = f"""
WITH {ENTITIES}, {EARLY}, {RECORDS},
truth AS (
  SELECT e.full_name, a.commits_30d, a.issues_30d, a.prs_30d, coalesce(c.contributors_30d, 0) AS contributors_30d
  FROM ent e JOIN act a USING (repo_id) LEFT JOIN early_commits c USING (repo_id)
  QUALIFY row_number() OVER (PARTITION BY e.full_name ORDER BY e.repo_id) = 1
),
pairs AS (
  SELECT coalesce(r.batch, 'unknown') AS batch, v.field, v.stored, v.truth
  FROM recs r LEFT JOIN truth t USING (full_name),
  LATERAL (VALUES ('commits_30d', r.commits_30d, t.commits_30d), ('issues_30d', r.issues_30d, t.issues_30d),
    ('prs_30d', r.prs_30d, t.prs_30d), ('contributors_30d', r.contributors_30d, t.contributors_30d)) v(field, stored, truth)
)
SELECT batch, field, count(*) AS snapshots, count(*) FILTER (truth IS NULL) AS unmatched,
  count(*) FILTER (truth IS NOT NULL AND stored IS NULL) AS missing, count(*) FILTER (stored = truth) AS equal,
  count(*) FILTER (stored > truth) AS above, count(*) FILTER (stored < truth) AS below
FROM pairs GROUP BY batch, field
"""

SHORTLIST_FOLLOWUP_SQL = f"""
WITH {ENTITIES}, {EARLY}, mature AS ({LABEL_MATURITY_SQL}),
placed AS (
  SELECT date_trunc('month', m.created_at::DATE)::DATE AS cohort, m.stars,
    row_number() OVER (PARTITION BY date_trunc('month', m.created_at::DATE) ORDER BY a.activity_30d DESC, m.repo_id) <= 10 AS chosen
  FROM mature m JOIN act a USING (repo_id) WHERE m.stars IS NOT NULL
),
cut AS (
  SELECT cohort, floor(round(quantile_cont(stars::DOUBLE, 0.8), 6))::BIGINT AS threshold FROM placed GROUP BY cohort
),
counted AS (
  SELECT cohort, count(*) AS repositories, any_value(threshold) AS threshold, count(*) FILTER (stars >= threshold) / count(*) AS top_rate,
    count(*) FILTER (chosen) AS shortlisted, count(*) FILTER (chosen AND stars >= threshold) AS hits,
    quantile_cont(stars::DOUBLE, 0.5) FILTER (chosen) AS shortlist_median, quantile_cont(stars::DOUBLE, 0.5) FILTER (NOT chosen) AS rest_median
  FROM placed JOIN cut USING (cohort) GROUP BY cohort
)
SELECT *, hits / shortlisted AS hit_rate, hits / shortlisted / top_rate AS lift FROM counted
"""

MAINTENANCE_OUTLOOK_SQL = f"""
WITH {ENTITIES}, {EARLY},
later AS (
  SELECT DISTINCT c.repo_id FROM commits c JOIN win w USING (repo_id)
  WHERE epoch_us(c.committed_at) > w.since_us + 365 * {DAY_US} AND epoch_us(c.committed_at) <= w.since_us + 730 * {DAY_US}
),
signs AS (
  SELECT coalesce(c.contributors_30d, 0) <= 1 AS solo, a.prs_30d > 0 AS has_prs, l.repo_id IS NOT NULL AS maintained
  FROM win w JOIN act a USING (repo_id) LEFT JOIN early_commits c USING (repo_id) LEFT JOIN later l USING (repo_id)
  WHERE w.since_us + 730 * {DAY_US} <= {AS_OF_US}
)
SELECT solo, has_prs, count(*) AS repositories, count(*) FILTER (maintained) AS maintained, avg(maintained::INT) AS maintained_rate,
  avg(maintained::INT) - (SELECT avg(maintained::INT) FROM signs) AS rate_diff
FROM signs GROUP BY solo, has_prs
"""
