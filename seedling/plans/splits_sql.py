"""Reference SQL (DuckDB dialect) for the split and weighting jobs, used as an independent check.

Fold assignment is left to the tests' properties (its mapping from key to fold
is not fixed); the chronological split, class weights and standardisation have
one right answer and are stated here.
"""

from seedling.plans.activity_sql import EARLY, ENTITIES, OUTCOMES, _with

SPLIT = """
ordered AS (
  SELECT repo_id, created_at, row_number() OVER (ORDER BY created_at, repo_id) AS r, count(*) OVER () AS n FROM ent
),
parts AS (
  SELECT repo_id, CASE WHEN r <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS part,
    min(CASE WHEN r > floor(0.8 * n) THEN created_at END) OVER () AS split_at
  FROM ordered
)"""

CHRONOLOGICAL_SPLIT_SQL = _with(ENTITIES, SPLIT) + " SELECT repo_id, part, split_at FROM parts"

CLASS_WEIGHTS_SQL = _with(ENTITIES, OUTCOMES) + """
SELECT repo_id, is_top20, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY is_top20)) AS weight,
  CASE WHEN is_top20 = 1 THEN 4.0 ELSE 1.0 END AS fixed_weight
FROM lab"""

STANDARDIZE_SQL = _with(ENTITIES, EARLY, SPLIT) + """,
rows_s AS (SELECT a.repo_id, a.commits_30d::DOUBLE AS c, a.issues_30d::DOUBLE AS i, a.prs_30d::DOUBLE AS p, s.part
           FROM act a JOIN parts s USING (repo_id)),
fit AS (
  SELECT avg(c) AS mc, stddev_pop(c) AS sc, avg(i) AS mi, stddev_pop(i) AS si, avg(p) AS mp, stddev_pop(p) AS sp
  FROM rows_s WHERE part = 'train'
)
SELECT repo_id,
  CASE WHEN sc > 0 THEN (c - mc) / sc ELSE 0.0 END AS commits_z,
  CASE WHEN si > 0 THEN (i - mi) / si ELSE 0.0 END AS issues_z,
  CASE WHEN sp > 0 THEN (p - mp) / sp ELSE 0.0 END AS prs_z
FROM rows_s CROSS JOIN fit"""
