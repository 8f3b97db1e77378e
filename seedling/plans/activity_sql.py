"""Reference SQL (DuckDB dialect) for the repository-table jobs, used as an independent check.

Each constant computes the same table as the job of the same name, written as
plain set-based SQL over views named after the source tables. Timestamps are
compared as epoch microseconds so the result does not depend on a time zone.
"""

# White space as the jobs define it: ASCII white space plus the Unicode space separators.
WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DAY_US = 86_400_000_000

ENTITIES = f"""
ent AS (
  SELECT * FROM repos QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY repo_id) = 1
),
win AS (
  SELECT repo_id, epoch_us(created_at) AS since_us, epoch_us(created_at) + 30 * {DAY_US} AS until_us FROM ent
)"""

IDENTITY = f"""
CASE
  WHEN nullif(regexp_replace(login, '^{WS}+|{WS}+$', '', 'g'), '') IS NOT NULL
    THEN 'login:' || lower(regexp_replace(login, '^{WS}+|{WS}+$', '', 'g'))
  WHEN nullif(regexp_replace(email, '^{WS}+|{WS}+$', '', 'g'), '') IS NOT NULL
    THEN 'email:' || lower(regexp_replace(email, '^{WS}+|{WS}+$', '', 'g'))
  WHEN nullif(regexp_replace(author_name, '^{WS}+|{WS}+$', '', 'g'), '') IS NOT NULL
    THEN 'name:' || lower(regexp_replace(author_name, '^{WS}+|{WS}+$', '', 'g'))
END"""

EARLY = f"""
early_commits AS (
  SELECT c.repo_id, count(DISTINCT c.sha) AS commits_30d, count(DISTINCT {IDENTITY}) AS contributors_30d
  FROM commits c JOIN win w ON c.repo_id = w.repo_id
  WHERE epoch_us(c.committed_at) BETWEEN w.since_us AND w.until_us
  GROUP BY c.repo_id
),
early_issues AS (
  SELECT i.repo_id,
         count(DISTINCT i.issue_id) FILTER (WHERE i.pull_request IS NULL) AS issues_30d,
         count(DISTINCT i.issue_id) FILTER (WHERE i.pull_request IS NOT NULL) AS prs_30d
  FROM issues i JOIN win w ON i.repo_id = w.repo_id
  WHERE epoch_us(i.created_at) BETWEEN w.since_us AND w.until_us
  GROUP BY i.repo_id
),
act AS (
  SELECT e.repo_id,
         coalesce(c.commits_30d, 0) AS commits_30d,
         coalesce(i.issues_30d, 0) AS issues_30d,
         coalesce(i.prs_30d, 0) AS prs_30d,
         coalesce(c.commits_30d, 0) + coalesce(i.issues_30d, 0) + coalesce(i.prs_30d, 0) AS activity_30d
  FROM ent e LEFT JOIN early_commits c USING (repo_id) LEFT JOIN early_issues i USING (repo_id)
)"""

OUTCOMES = """
obs AS (
  SELECT repo_id,
         arg_max(stars, observed_at) FILTER (WHERE stars IS NOT NULL) AS o_stars,
         arg_max(forks, observed_at) FILTER (WHERE forks IS NOT NULL) AS o_forks,
         arg_max(pushed_at, observed_at) FILTER (WHERE pushed_at IS NOT NULL) AS o_pushed
  FROM outcomes GROUP BY repo_id
),
refreshed AS (
  SELECT e.repo_id, coalesce(o.o_stars, e.stars, 0) AS current_stars,
         coalesce(o.o_forks, e.forks, 0) AS current_forks, coalesce(o.o_pushed, e.pushed_at) AS last_push_at
  FROM ent e LEFT JOIN obs o USING (repo_id)
),
thr AS (
  SELECT floor(round(quantile_cont(current_stars::DOUBLE, 0.8), 6))::BIGINT AS threshold FROM refreshed
),
lab AS (
  SELECT r.repo_id, r.current_stars AS stars, t.threshold, (r.current_stars >= t.threshold)::INT AS is_top20
  FROM refreshed r CROSS JOIN thr t
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


WINDOW_EVENT_COUNT_SQL = _with(ENTITIES, EARLY) + " SELECT repo_id, commits_30d FROM act"
WINDOW_TYPED_COUNT_SQL = _with(ENTITIES, EARLY) + " SELECT repo_id, issues_30d, prs_30d FROM act"
WINDOW_DISTINCT_ACTORS_SQL = _with(ENTITIES, EARLY) + """
 SELECT e.repo_id, coalesce(c.contributors_30d, 0) AS contributors_30d FROM ent e LEFT JOIN early_commits c USING (repo_id)"""

ASOF_LAST_REVISION_SQL = _with(ENTITIES) + """,
ref AS (
  SELECT c.repo_id, arg_max(c.sha, (c.committed_at, c.sha)) AS readme_ref_sha, max(c.committed_at) AS ref_at
  FROM commits c JOIN win w ON c.repo_id = w.repo_id
  WHERE epoch_us(c.committed_at) <= w.until_us GROUP BY c.repo_id
)
SELECT e.repo_id, r.readme_ref_sha, r.ref_at FROM ent e LEFT JOIN ref r USING (repo_id)"""

OWNER_ENRICH_SQL = _with(ENTITIES) + """
SELECT e.repo_id, e.owner_login, coalesce(o.followers, 0) AS author_followers,
       coalesce(o.public_repos, 0) AS author_public_repos, coalesce(o.type, 'User') AS author_type,
       coalesce(o.type, 'User') = 'Organization' AS is_org
FROM ent e LEFT JOIN owners o ON o.login = e.owner_login"""

OUTCOME_REFRESH_SQL = _with(ENTITIES, OUTCOMES) + " SELECT repo_id, current_stars, current_forks, last_push_at FROM refreshed"

LABEL_TOP_QUANTILE_SQL = _with(ENTITIES, OUTCOMES) + " SELECT repo_id, stars, threshold, is_top20 FROM lab"

# Exact ranking metrics by brute force over all (positive, negative) pairs and cut-offs.
_SIGNAL_ROWS = """
sig AS (
  SELECT a.repo_id, l.is_top20, s.signal, s.score, e.language AS segment
  FROM act a JOIN lab l USING (repo_id) JOIN ent e USING (repo_id),
  LATERAL (VALUES ('commits', a.commits_30d::DOUBLE), ('issues', a.issues_30d::DOUBLE),
                  ('prs', a.prs_30d::DOUBLE), ('activity', a.activity_30d::DOUBLE)) s(signal, score)
)"""


def ranking_sql(rows_cte: str, group_cols: list[str], key: str, short_groups: str = "null") -> str:
    """Brute-force AUC, AP and P@10/20 per group of a ``(group..., key, is_top20, score)`` relation ``sig``."""
    g = ", ".join(group_cols)
    gs = ", ".join(f"s.{c}" for c in group_cols)
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in group_cols) or "TRUE"
    on_p = " AND ".join(f"p.{c} IS NOT DISTINCT FROM s.{c}" for c in group_cols) or "TRUE"
    grp = f"GROUP BY {g}" if g else ""
    sel = f"{g}," if g else ""

    def pk(k: int) -> str:
        value = f"count(*) FILTER (WHERE r <= {k} AND is_top20 = 1) / {k}.0"
        return value if short_groups == "divide" else f"CASE WHEN count(*) >= {k} THEN {value} END"

    return f"""{rows_cte},
stats AS (
  SELECT {sel} count(*) AS n, sum(is_top20) AS p, count(DISTINCT score) AS d FROM sig {grp}
),
pairs AS (
  SELECT {', '.join(f'a.{c}' for c in group_cols) + ',' if g else ''}
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM sig a JOIN sig b ON {on} AND a.is_top20 = 1 AND b.is_top20 = 0 {('GROUP BY ' + ', '.join(f'a.{c}' for c in group_cols)) if g else ''}
),
cut AS (
  SELECT {sel} score, sum(is_top20) AS pos_at FROM sig {('GROUP BY ' + g + ', score') if g else 'GROUP BY score'}
),
prec AS (
  SELECT {', '.join(f'c.{x}' for x in group_cols) + ',' if g else ''} c.score, c.pos_at,
    (SELECT count(*) FILTER (WHERE s.is_top20 = 1) * 1.0 / count(*) FROM sig s
      WHERE s.score >= c.score {''.join(f' AND s.{x} IS NOT DISTINCT FROM c.{x}' for x in group_cols)}) AS precision
  FROM cut c
),
apx AS (
  SELECT {sel} sum(pos_at * precision) AS ap_num FROM prec {grp}
),
ranked AS (
  SELECT *, row_number() OVER ({('PARTITION BY ' + g) if g else ''} ORDER BY score DESC, {key}) AS r FROM sig
),
pk AS (
  SELECT {sel} {pk(10)} AS p_at_10, {pk(20)} AS p_at_20 FROM ranked {grp}
)
SELECT {gs + ',' if g else ''} s.n AS rows, s.p AS positives,
  CASE WHEN s.p > 0 AND s.p < s.n AND s.d > 1 THEN coalesce(pr.wins, 0) / (s.p * (s.n - s.p)) END AS auc,
  CASE WHEN s.p > 0 AND s.p < s.n AND s.d > 1 THEN ap.ap_num / s.p END AS ap,
  p.p_at_10, p.p_at_20
FROM stats s
LEFT JOIN pairs pr ON {on.replace('a.', 'pr.').replace('b.', 's.')}
LEFT JOIN apx ap ON {on.replace('a.', 'ap.').replace('b.', 's.')}
LEFT JOIN pk p ON {on_p}"""


EARLY_SIGNAL_BASELINES_SQL = _with(ENTITIES, EARLY, OUTCOMES, ranking_sql(_SIGNAL_ROWS, ["signal"], "repo_id"))
BASELINES_BY_LANGUAGE_SQL = _with(
    ENTITIES, EARLY, OUTCOMES, ranking_sql(_SIGNAL_ROWS, ["segment", "signal"], "repo_id")
)

OUTCOME_HISTOGRAM_SQL = _with(ENTITIES, OUTCOMES) + """,
buckets(bucket, lo, o) AS (VALUES ('0-9', 0, 0), ('10-49', 10, 1), ('50-199', 50, 2), ('200-999', 200, 3), ('1000+', 1000, 4))
SELECT b.bucket, count(r.repo_id) AS repositories
FROM buckets b LEFT JOIN refreshed r
  ON r.current_stars >= b.lo AND r.current_stars < coalesce((SELECT min(lo) FROM buckets x WHERE x.lo > b.lo), 9223372036854775807)
GROUP BY b.bucket"""

TASK_SUMMARY_SQL = _with(ENTITIES, OUTCOMES) + """
SELECT count(*) AS rows, sum(is_top20) AS positives, count(*) - sum(is_top20) AS negatives,
       sum(is_top20) / count(*) AS positive_rate, min(threshold) AS threshold,
       min(stars) FILTER (WHERE is_top20 = 1) AS min_positive_stars
FROM lab"""

TASK_SUMMARY_SQL = _with(ENTITIES, OUTCOMES) + """,
per_lang AS (
  SELECT coalesce(e.language, 'unknown') AS lang, count(*) AS n FROM lab l JOIN ent e USING (repo_id) GROUP BY 1
)
SELECT count(*) AS rows, sum(is_top20)::BIGINT AS positives, count(*) - sum(is_top20)::BIGINT AS negatives,
  sum(is_top20) / count(*)::DOUBLE AS positive_rate, any_value(threshold) AS threshold,
  min(CASE WHEN is_top20 = 1 THEN stars END) AS min_positive_stars,
  (SELECT map_from_entries(list({'k': lang, 'v': n})) FROM per_lang) AS language_counts
FROM lab"""

EMBEDDING_LOOKUP_SQL = _with(ENTITIES) + f"""
SELECT e.repo_id,
  coalesce(nullif(regexp_replace(coalesce(e.description, '') || ' ' || coalesce(array_to_string(e.topics, ', '), ''),
                                 '^{WS}+|{WS}+$', '', 'g'), ''), '(empty)') AS text,
  CASE WHEN len(v.embedding) = 16 THEN v.embedding ELSE list_transform(range(16), lambda i: 0.0) END AS embedding,
  NOT coalesce(len(v.embedding) = 16, false) AS miss
FROM ent e LEFT JOIN repo_vectors v USING (repo_id)"""

# The streamed counts, once both logs have arrived, equal the batch window counts.
STREAM_WINDOW_ACTIVITY_SQL = _with(ENTITIES, EARLY) + " SELECT repo_id, commits_30d, issues_30d, prs_30d FROM act"
