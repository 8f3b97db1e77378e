"""Reference SQL (DuckDB dialect) for the cohort-selection jobs, used as an independent check.

Each constant computes the same table as the job of the same name with its
default parameters, over views named after the source tables. Creation bounds
are whole UTC days compared as epoch microseconds.
"""

from seedling.plans.activity_sql import WS
from seedling.plans.snapshots_sql import RECORDS

# 2024-01-01T00:00:00Z and 2025-01-01T00:00:00Z in epoch microseconds: the default creation range, end exclusive.
RANGE_START_US = 1_704_067_200_000_000
RANGE_END_US = 1_735_689_600_000_000

CANDIDATES = f"""
ent AS (
  SELECT * FROM repos QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY repo_id) = 1
),
in_range AS (
  SELECT * FROM ent WHERE epoch_us(created_at) >= {RANGE_START_US} AND epoch_us(created_at) < {RANGE_END_US}
),
tokens AS (
  SELECT repo_id, unnest(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{Nd}}]+')) AS token FROM in_range
  UNION ALL
  SELECT repo_id, lower(regexp_replace(unnest(topics), '^{WS}+|{WS}+$', '', 'g')) FROM in_range
),
matched AS (
  SELECT t.repo_id, min(s.term_rank)::INT AS keyword_rank
  FROM tokens t JOIN search_terms s ON t.token = lower(s.term) GROUP BY t.repo_id
),
keyword AS (
  SELECT e.repo_id, e.full_name, e.language, e.stars, m.keyword_rank
  FROM in_range e JOIN matched m USING (repo_id)
  WHERE e.language IN ('Python', 'JavaScript', 'Go', 'Rust', 'TypeScript') AND e.stars >= 1
),
broad AS (
  SELECT repo_id, full_name, language, stars, keyword_rank, 'keyword' AS policy FROM keyword
  WHERE language <> 'TypeScript'
  UNION ALL
  SELECT repo_id, full_name, language, stars, NULL::INT, 'ts_broad' FROM in_range
  WHERE language = 'TypeScript' AND stars BETWEEN 5 AND 500
),
{RECORDS},
seen AS (
  SELECT DISTINCT j->>'$.snapshot.full_name' AS full_name FROM good
  WHERE json_type(j, '$.snapshot.full_name') = 'VARCHAR' AND length(j->>'$.snapshot.full_name') > 0
),
unseen AS (
  SELECT * FROM broad b WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.full_name = b.full_name)
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY keyword_rank NULLS FIRST) = 1
),
quota AS (
  SELECT *, CASE language WHEN 'Python' THEN 0 WHEN 'JavaScript' THEN 1 WHEN 'Go' THEN 2 WHEN 'Rust' THEN 3
                          WHEN 'TypeScript' THEN 4 END AS pos
  FROM unseen
  QUALIFY row_number() OVER (PARTITION BY language ORDER BY keyword_rank NULLS FIRST, stars DESC, repo_id) <= 100
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


COHORT_KEYWORD_FILTER_SQL = _with(CANDIDATES) + " SELECT repo_id, full_name, language, stars, keyword_rank FROM keyword"

COHORT_BROAD_FILTER_SQL = _with(CANDIDATES) + " SELECT repo_id, language, stars, keyword_rank, policy FROM broad"

COHORT_EXCLUDE_SEEN_SQL = _with(CANDIDATES) + " SELECT repo_id, full_name, keyword_rank, policy FROM unseen"

COHORT_QUOTA_SAMPLE_SQL = _with(CANDIDATES) + """
SELECT row_number() OVER (ORDER BY pos, keyword_rank NULLS FIRST, stars DESC, repo_id)::INT AS pick_rank,
  repo_id, language, keyword_rank, stars, policy
FROM quota WHERE pos IS NOT NULL
ORDER BY pick_rank LIMIT 500"""

# Age on 2025-06-30 in whole days between 30 and 45 inclusive.
COHORT_AGE_WINDOW_SQL = """
WITH ent AS (SELECT * FROM repos QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY repo_id) = 1)
SELECT repo_id, full_name, created_at, age_days FROM (
  SELECT repo_id, full_name, created_at,
    (DATE '2025-06-30' - CAST(timezone('UTC', created_at::TIMESTAMPTZ) AS DATE))::INT AS age_days
  FROM ent
) WHERE age_days BETWEEN 30 AND 45"""

LABEL_MATURITY_SQL = """
WITH ent AS (
  SELECT repo_id, full_name, created_at, date '2026-05-30' - created_at::DATE AS age_days FROM repos
  QUALIFY row_number() OVER (PARTITION BY repo_id) = 1
),
usable AS (
  SELECT o.repo_id, o.observed_at, o.stars FROM outcomes o JOIN ent e USING (repo_id)
  WHERE o.stars IS NOT NULL AND o.observed_at::DATE <= date '2026-05-30' AND o.observed_at::DATE - e.created_at::DATE >= 395
  QUALIFY row_number() OVER (PARTITION BY o.repo_id ORDER BY o.observed_at DESC, o.stars DESC) = 1
)
SELECT e.repo_id, e.full_name, e.created_at, e.age_days::INT AS age_days, u.observed_at, u.stars
FROM ent e LEFT JOIN usable u USING (repo_id) WHERE e.age_days >= 395
"""

SNAPSHOT_REJECT_REPORT_SQL = """
WITH ent AS (SELECT DISTINCT repo_id, full_name FROM repos),
part AS (SELECT * FROM (VALUES (1, 'commits'), (2, 'issues'), (3, 'readme'), (4, 'owner')) v(place, part)),
judged AS (
  SELECT p.*, e.full_name, e.repo_id IS NULL AS unlisted, (
    SELECT min(part.place) FROM part WHERE NOT EXISTS (
      SELECT 1 FROM fetches f WHERE f.pick_id = p.pick_id AND f.part = part.part
        AND (f.status = 200 OR f.status = 404 AND part.place > 2))
  ) AS lacking
  FROM picks p LEFT JOIN ent e USING (repo_id)
),
named AS (
  SELECT j.*, CASE WHEN unlisted THEN 'unlisted' ELSE part.part END AS reason
  FROM judged j LEFT JOIN part ON part.place = j.lacking
),
latest AS (
  SELECT pick_id, part, status FROM fetches
  QUALIFY row_number() OVER (PARTITION BY pick_id, part ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
good AS (SELECT * FROM named WHERE reason IS NULL)
SELECT 'rejected' AS section, n.pick_id::VARCHAR AS item, n.full_name, n.reason, l.status::INT AS status, 1 AS records
FROM named n LEFT JOIN latest l ON l.pick_id = n.pick_id AND l.part = n.reason WHERE n.reason IS NOT NULL
UNION ALL
SELECT 'batch', coalesce(nullif(batch, ''), 'unknown'), NULL, NULL, NULL, count(*) FROM good GROUP BY 2
UNION ALL
SELECT 'policy', coalesce(nullif(sampling_policy, ''), 'unknown'), NULL, NULL, NULL, count(*) FROM good GROUP BY 2
UNION ALL
SELECT 'language', coalesce(nullif(query_language, ''), 'unknown'), NULL, NULL, NULL, count(*) FROM good GROUP BY 2
UNION ALL
SELECT 'total', 'appended', NULL, NULL, NULL, count(*) FROM good
UNION ALL
SELECT 'total', 'rejected', NULL, NULL, NULL, count(*) FROM named WHERE reason IS NOT NULL
"""
