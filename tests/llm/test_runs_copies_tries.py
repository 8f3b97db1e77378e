"""Periodic runs, exact copies and conversation tries against plain readings of their rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from seedling.llm import conversation_trie, exact_copies, periodic_runs
from seedling.llm.grammar import Grammar
from seedling.llm.words import mix

SPACED = re.compile("[^\x20\x09-\x0d]+")


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x) for x in r))


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts, many of them stuck in a loop, with odd rows."""
    pick = random.Random(3)
    rows = []
    for _ in range(60):
        words = [pick.choice(["a", "b", "é", "long"]) for _ in range(pick.randint(0, 80))]
        at, period = pick.randint(0, len(words)), pick.randint(1, 9)
        words += (words[at : at + period] or ["x"]) * pick.randint(1, 9) + words[:3]
        rows.append(pick.choice([" ", "\n", " \t"]).join(words))
    rows += [None, "", " \n", "go " * 500, "a b " * 3, "a b a b a b a b", "x" * 40_000, rows[0], rows[0] + " ", " " + rows[1]]
    return [(i, t) for i, t in enumerate(rows)] + [(1, "other text"), (None, rows[2]), (None, "alone"), (2, rows[2]), (2, rows[2])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the operators also use."""
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumn("content", F.lit("x")).withColumn("start", F.lit(1)).withColumn("kept", F.lit(0)).repartition(3)


def test_extensions_on_a_grammar():
    pick = np.random.default_rng(1)
    for trial in range(60):
        words = pick.integers(0, 1 + trial % 4, pick.integers(2, 120))
        if trial % 3 == 0:
            words = np.tile(words[:7], 20)
        grammar = Grammar.of(mix(words.astype(np.uint64) + np.uint64(5)))
        x, y = np.sort(pick.integers(0, len(words), (2, 80)), axis=0)
        x, y = x[x < y], y[x < y]
        for of, order in ((grammar, words), (grammar.mirrored(), words[::-1])):
            expected = [next((k for k in range(len(order) - b) if order[a + k] != order[b + k]), len(order) - b) for a, b in zip(x, y, strict=True)]
            assert of.common(x, y).tolist() == expected


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("lot", [periodic_runs.LOT, 10])
def test_periodic_runs(docs, texts, lot, monkeypatch):
    monkeypatch.setattr(periodic_runs, "LOT", lot)
    expected = []
    for doc, text in texts:
        words = SPACED.findall(text or "")
        runs = _runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        numbers = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        expected.append((doc, len(words), len(runs), *numbers, _sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), _sha(kept), kept))
    assert sum(e[2] for e in expected) > 40
    assert _sorted(periodic_runs.collapse_runs(docs).collect()) == _sorted(expected)
    assert periodic_runs.collapse_runs(docs.filter("false")).count() == 0


@pytest.mark.parametrize("same_hash", [False, True])
def test_exact_groups(docs, texts, same_hash):
    """With one hash for all texts, only their bytes tell them apart."""
    groups = defaultdict(list)
    for doc, text in texts:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, doc))
    expected = []
    for text, rows in groups.items():
        keep = min(rows)[3]
        for i, row in enumerate(sorted(rows)):
            expected.append((row[3], keep, len(rows), i == 0, _sha(text)))
    short_hash = {"short_hash": lambda _: F.unhex(F.lit("00"))} if same_hash else {}
    assert _sorted(exact_copies.exact_groups(docs, **short_hash).collect()) == _sorted(expected)
    assert exact_copies.exact_groups(docs.filter("false")).count() == 0


def test_hot_group_of_copies_is_spread(spark):
    """A third of all rows holds one text: no task may get all of them."""
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("copy")).otherwise(F.col("id").cast("string")).alias("text"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        out = exact_copies.exact_groups(rows)
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert out.filter("group_size = 2000").count() == 2000 and out.filter("kept").count() == 4001
        assert max(sizes) < 500
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _trie(paths: dict[int, tuple]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children.update(p[:-1] for p in members if p)
    for path, convs in members.items():
        words = len(SPACED.findall(path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * words
    return [
        (min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children[p], leaves[p], saved[p],
         _sha(",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(p))))
        for p, convs in members.items()
    ]


@pytest.mark.parametrize("part_bits", [12, 2, 0])
def test_conversation_trie(spark, part_bits, monkeypatch):
    """Made-up chat turns: many conversations share beginnings, some are copies, some have no turn."""
    monkeypatch.setattr(conversation_trie, "PART_BITS", part_bits)
    pick = random.Random(8)
    rows = [(c, t, pick.choice(["user", "bot", None]), pick.choice(["hi there", "no", "", None, " a  b\tc "]))
            for c in range(40) for t in range(pick.randint(0, 4))]
    rows += [(c, t, "user", "same words here") for c in range(50, 70) for t in range(3)]
    rows += [(70, None, "user", "first"), (70, 1, "bot", "next"), (70, 1, "bot", "next"), (71, t := 0, "user", "first"), (None, 0, "user", "lost")]
    rows += [(72, t, "user", "again") for t in range(300)]
    paths = defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            paths[c].append(((t is not None, t or 0, role or ""), (role or "", text or "")))
    paths = {c: tuple(turn for _, turn in sorted(said)) for c, said in paths.items()} | {c: () for c in range(100, 103)}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("depth", F.lit("x")).withColumn("words", F.lit("y"))
    ids = spark.createDataFrame([(100,), (101,), (102,), (102,), (70,), (None,)], "conv_id long")
    assert _sorted(conversation_trie.conversation_trie(turns, ids).collect()) == _sorted(_trie(paths))
    assert conversation_trie.conversation_trie(turns.filter("false")).count() == 0


def test_conversations_without_any_turn(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert _sorted(conversation_trie.conversation_trie(turns, ids).collect()) == _trie({3: (), 12: ()})
