"""README signals at the as-of revision, against a direct Python reading of the rules."""

import base64
import datetime as dt
import os
import re

import pyarrow.parquet as pq

from seedling.plans import activity

IMAGE = re.compile(r"!\[.*?\]\(.*?\)|<img\s", re.IGNORECASE)
DEMO = re.compile(r"https?://\S+demo|demo\s+\S*https?://", re.IGNORECASE)


def _rows(base, name, columns):
    return pq.read_table(os.path.join(base, f"{name}.parquet"), columns=columns).to_pylist()


def _decode(content):
    if content is None:
        return None
    packed = re.sub(r"\s", "", content)
    try:
        raw = base64.b64decode(packed, validate=True)
    except ValueError:
        return None
    return raw.decode("utf-8", errors="replace")


def expected_signals(base):
    created = {r["repo_id"]: r["created_at"] for r in _rows(base, "repos", ["repo_id", "created_at"])}
    ref = {}
    for c in _rows(base, "commits", ["repo_id", "sha", "committed_at"]):
        until = created.get(c["repo_id"])
        if until is None or c["committed_at"] > until + dt.timedelta(days=30):
            continue
        stamp = (c["committed_at"], c["sha"])
        if c["repo_id"] not in ref or stamp > ref[c["repo_id"]]:
            ref[c["repo_id"]] = stamp
    docs = {(r["repo_id"], r["sha"]): r["content"] for r in _rows(base, "revisions", ["repo_id", "sha", "content"])}
    out = {}
    for repo in created:
        sha = ref[repo][1] if repo in ref else None
        text = _decode(docs.get((repo, sha))) if sha else None
        if text is None:
            out[repo] = (False, 0, False, False)
        else:
            out[repo] = (len(text) > 0, len(text), bool(IMAGE.search(text)), bool(DEMO.search(text)))
    return out


def test_document_signals_match_python_reading(spark, sf):
    got = {
        r["repo_id"]: (r["has_readme_30d"], r["readme_len_30d"], r["readme_has_image_30d"], r["readme_has_demo_url_30d"])
        for r in activity.asof_document_signals(spark, sf).collect()
    }
    want = expected_signals(sf)
    assert got.keys() == want.keys()
    wrong = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not wrong, list(wrong.items())[:5]


def test_odd_document_signals_match_python_reading(spark, odd):
    got = {
        r["repo_id"]: (r["has_readme_30d"], r["readme_len_30d"], r["readme_has_image_30d"], r["readme_has_demo_url_30d"])
        for r in activity.asof_document_signals(spark, odd).collect()
    }
    want = expected_signals(odd)
    assert got.keys() == want.keys()
    wrong = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not wrong, list(wrong.items())[:5]


def test_invalid_bytes_become_one_replacement_each(spark):
    from pyspark.sql import functions as F

    from seedling.functions.text import decode_base64_text

    # Made-up README bytes: a stray 0xff, a truncated three-byte sequence, wrapped base64, and bad base64.
    samples = [b"ab\xffcd\xe2\x82", "héllo 世界".encode(), b"x\xc3"]
    encoded = [base64.b64encode(b).decode() for b in samples]
    encoded[1] = encoded[1][:4] + "\n" + encoded[1][4:]
    rows = [(i, e) for i, e in enumerate(encoded)] + [(9, "not base64!"), (10, None)]
    df = spark.createDataFrame(rows, "i int, content string")
    got = {r["i"]: r["t"] for r in df.select("i", decode_base64_text(F.col("content")).alias("t")).collect()}
    for i, raw in enumerate(samples):
        assert got[i] == raw.decode("utf-8", errors="replace"), (i, got[i])
    assert got[9] is None and got[10] is None


def _identity(row):
    for kind in ("login", "email", "author_name"):
        value = (row[kind] or "").strip()
        if value:
            return f"{'name' if kind == 'author_name' else kind}:{value.lower()}"
    return None


def test_current_state_audit_matches_python_reading(spark, sf):
    repos = {r["repo_id"] for r in _rows(sf, "repos", ["repo_id"])}
    authors, latest = {}, {}
    for c in _rows(sf, "commits", ["repo_id", "sha", "committed_at", "login", "email", "author_name"]):
        ident = _identity(c)
        if ident:
            authors.setdefault(c["repo_id"], set()).add(ident)
        stamp = (c["committed_at"], c["sha"])
        if c["repo_id"] not in latest or stamp > latest[c["repo_id"]]:
            latest[c["repo_id"]] = stamp
    docs = {(r["repo_id"], r["sha"]): r["content"] for r in _rows(sf, "revisions", ["repo_id", "sha", "content"])}
    got = {r["repo_id"]: tuple(r) for r in activity.current_state_audit(spark, sf).collect()}
    assert got.keys() == repos
    for repo in repos:
        sha = latest[repo][1] if repo in latest else None
        text = _decode(docs.get((repo, sha))) if sha else None
        signals = (False, 0, False, False) if text is None else (
            len(text) > 0, len(text), bool(IMAGE.search(text)), bool(DEMO.search(text)))
        want = (repo, min(len(authors.get(repo, ())), 100), sha, *signals)
        assert got[repo] == want, (got[repo], want)
