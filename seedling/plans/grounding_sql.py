"""Reference SQL (DuckDB dialect) for the grounding and run-comparison jobs, used as an independent check.

Fact documents are walked with a recursive query over JSON values (objects and
arrays to any depth), unlike the job, which lexes the document text; the
number token is the same ASCII pattern on both sides.
"""

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
REQUIRED = "['## Summary', '## Data', '## Models', '## Baselines', '## Errors', '## Risks', '## Next steps']"
# A bare NaN in value position; applied twice so that adjacent ones ("[NaN,NaN]") are both replaced.
_NAN = r"([:\[,]\s*)NaN(\s*[,\]}])"

FACTS = f"""
docs AS (
  SELECT run_id, regexp_replace(regexp_replace(fact_json, '{_NAN}', '\\1null\\2', 'g'), '{_NAN}', '\\1null\\2', 'g') AS doc
  FROM run_facts
),
parsed AS (SELECT run_id, doc::JSON AS j FROM docs WHERE json_valid(doc))"""

FACT_NUMBERS_SQL = f"""
WITH RECURSIVE {FACTS},
walk(run_id, j) AS (
  SELECT run_id, j FROM parsed
  UNION ALL
  SELECT run_id, unnest(CASE json_type(j) WHEN 'OBJECT' THEN json_extract(j, '$.*') ELSE json_extract(j, '$[*]') END)::JSON
  FROM walk WHERE json_type(j) IN ('OBJECT', 'ARRAY')
),
nums AS (
  SELECT run_id, CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN j::DOUBLE END AS value FROM walk
  UNION ALL
  SELECT run_id, unnest(regexp_extract_all(CASE WHEN json_type(j) = 'VARCHAR' THEN j->>'$' END, '{NUMBER}'))::DOUBLE
  FROM walk
)
SELECT DISTINCT run_id, value FROM nums WHERE value IS NOT NULL AND NOT isnan(value)"""

TEXT_NUMBERS_SQL = f"""
SELECT doc_id, i::INT AS pos, toks[i] AS token, toks[i]::DOUBLE AS value
FROM (SELECT doc_id, regexp_extract_all(text, '{NUMBER}') AS toks FROM report_texts) t, range(1, len(toks) + 1) r(i)"""

REQUIRED_SECTIONS_SQL = f"""
SELECT doc_id, missing, headings, len(missing) = 0 AS complete FROM (
  SELECT doc_id, list_filter({REQUIRED}, lambda h: NOT contains(text, h)) AS missing,
    len(list_filter(string_split(text, chr(10)), lambda l: starts_with(l, '## ')))::INT AS headings
  FROM report_texts
)"""

MODEL_VALUES = f"""
{FACTS},
model_objects AS (
  SELECT run_id, unnest(json_keys(j, '$.models')) AS model, unnest(json_extract(j, '$.models.*')) AS mj,
    generate_subscripts(json_keys(j, '$.models'), 1) AS ordinal
  FROM parsed WHERE json_type(j, '$.models') = 'OBJECT'
),
metric_json AS (
  SELECT o.run_id, o.ordinal, o.model, m.metric,
    CASE m.metric WHEN 'auc' THEN o.mj->'$.auc' WHEN 'ap' THEN o.mj->'$.ap' ELSE o.mj->'$.p_at_10' END AS v
  FROM model_objects o CROSS JOIN (VALUES ('auc'), ('ap'), ('p_at_10')) m(metric)
),
metric_values AS (
  SELECT run_id, ordinal, model, metric,
    CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE
         WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.mean') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (v->'$.mean')::DOUBLE
    END AS value
  FROM metric_json
)"""

MODEL_LEADERBOARD_SQL = f"""
WITH {MODEL_VALUES}
SELECT run_id, metric, CASE WHEN value IS NOT NULL THEN model END AS winner, value FROM metric_values
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY value DESC NULLS LAST, ordinal) = 1"""

METRIC_RECONCILE_SQL = f"""
WITH {MODEL_VALUES},
runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS r FROM (SELECT DISTINCT run_id FROM run_facts)),
a AS (SELECT model, metric, value AS a FROM metric_values JOIN runs USING (run_id) WHERE r = 1),
b AS (SELECT model, metric, value AS b FROM metric_values JOIN runs USING (run_id) WHERE r = 2),
joined AS (
  SELECT coalesce(a.model, b.model) AS model, coalesce(a.metric, b.metric) AS metric, a.a, b.b, b.b - a.a AS diff,
    coalesce(abs(b.b - a.a) < 0.002, false) AS ok
  FROM a FULL OUTER JOIN b ON a.model = b.model AND a.metric = b.metric
)
SELECT *, bool_and(ok) OVER () AS verdict FROM joined"""
