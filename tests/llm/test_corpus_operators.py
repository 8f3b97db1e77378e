"""The corpus operators against plain readings of their rules, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seedling.llm import (
    boilerplate,
    byte_pairs,
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    nearest_vectors,
    quality,
    repeated_windows,
    toxicity,
    web_archive,
    word_mixing,
)
from seedling.llm.components import components

SPACED = "[^\x20\x09-\x0d]+"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Documents with copies, near copies, a shared passage, a periodic text, blanks, nulls and a very long word."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice(["an", "the", "or", "Ing", "é", "st"]) for _ in range(pick.randint(1, 4)))
    passage = " ".join(word() for _ in range(60))
    plain = [" ".join(word() for _ in range(pick.randint(1, 120))) for _ in range(25)]
    near = plain[3] + " " + passage
    rows = [*plain, plain[2], plain[2], near, near + " more", passage + "\n" + plain[5], "go " * 90, "", " \t\n", None, "x" * 50_000, "a b", "A\vb"]
    return [(i, t) for i, t in enumerate(rows)] + [(3, "another text under a used id"), (None, plain[7]), (2, plain[2])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the operators also use."""
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumn("block", F.lit("x")).withColumn("score", F.lit(1)).withColumn("n_words", F.lit(0))


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("false")


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_windows(docs, none, texts):
    words = [re.findall(SPACED, t or "") for _, t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for (doc, _), w in zip(texts, words, strict=True):
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sum(e[2] for e in expected) > 100
    assert _sorted(map(tuple, repeated_windows.remove_repeated_windows(docs).collect())) == _sorted(expected)
    assert repeated_windows.remove_repeated_windows(none).count() == 0


def test_near_duplicates(docs, none, texts):
    sets = []
    for _, text in texts:
        w = re.findall(SPACED, _lower(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((d for (d, _), h in zip(texts, group, strict=True) if h == g and d is not None), default=None) for g in group}
    expected = [(d, len(s), first[g]) for (d, _), s, g in zip(texts, sets, group, strict=True)]
    assert _sorted(map(tuple, near_duplicates.near_duplicate_components(docs).collect())) == _sorted(expected)
    assert near_duplicates.near_duplicate_components(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    found = {r["vertex"]: r["root"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_benchmark_hits(spark, docs, none, texts):
    taken = re.findall(decontamination.WORD, _lower(texts[0][1] + " " + texts[5][1] + " " + texts[7][1]))
    items = [(1, " ".join(taken[:30])), (2, "A, b!"), (2, "A, b!"), (3, None), (4, "..."), (None, "a b"), (5, "nowhere at all")]
    windows = {}
    for item, text in items:
        w = re.findall(decontamination.WORD, _lower(text))
        for i in range(max(1, len(w) - 9) if w and item else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    expected = []
    for doc, text in texts:
        w = re.findall(decontamination.WORD, _lower(text))
        hits = {(i, i + len(k), item) for k, found in windows.items() for item in found for i in range(len(w)) if tuple(w[i : i + len(k)]) == k}
        expected.append((doc, len(w), len({p for a, b, _ in hits for p in range(a, b)}), len({h[2] for h in hits})))
    assert sum(e[2] > 0 for e in expected) >= 3
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", decontamination.words_hit(F.col("hits")), F.size(F.array_distinct("hits.item_id"))
    )
    assert _sorted(map(tuple, found.collect())) == _sorted(expected)
    assert decontamination.benchmark_hits(none, benchmark).count() == 0
    assert decontamination.benchmark_hits(docs, benchmark.filter("false")).filter("size(hits) > 0").count() == 0


def test_benchmark_words(spark, texts):
    odd = [None, "", "...", "?a", "a!", "--Ab--c9--", "Éa ÀB\u2160 \u00a0x", "a\x00B\x7fc", "\n"]
    table = spark.createDataFrame([(t,) for t in [*odd, *(t for _, t in texts)]], "text string")
    words = table.select("text", decontamination.benchmark_words(F.col("text")).alias("words"))
    assert all(r["words"] == re.findall(decontamination.WORD, _lower(r["text"])) for r in words.collect())
    # extracting one match after the other costs several times as much as splitting
    assert "regexp_extract_all" not in words._jdf.queryExecution().optimizedPlan().toString()


def test_language_model(docs, none, texts):
    learn = (F.col("doc_id") % 3 != 0) & F.col("doc_id").isNotNull()
    tokens = [[*re.findall(SPACED, _lower(t)), None] for _, t in texts]
    counts = Counter(w for (d, _), ws in zip(texts, tokens, strict=True) if d is not None and d % 3 for w in ws)
    total = sum(counts.values()) + len(counts) + 1
    expected = [(d, len(w), sum(counts[x] > 0 for x in w), round(sum(np.log10((counts[x] + 1) / total) for x in w), 6)) for (d, _), w in zip(texts, tokens, strict=True)]
    found = language_model.score_texts(docs.withColumn("learn", F.coalesce(learn, F.lit(False)))).collect()
    assert _sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == _sorted(expected)
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)
    assert language_model.score_texts(none.withColumn("learn", F.lit(True))).count() == 0


def test_byte_pairs_match_the_reference_encoder(docs, none, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, known = byte_pairs.Vocabulary.read(path), tokenizers.Tokenizer.from_file(path)
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary).collect()
    expected = [(d, known.encode(t or "", add_special_tokens=False).ids, t or "") for d, t in texts]
    assert _sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in decoded) == _sorted(expected)
    encoder, pick = byte_pairs.Encoder(vocabulary), random.Random(1)
    for _ in range(300):
        text = "".join(pick.choice(["a", "ab", "the", "  ", "\n", "é", "1", "<|endoftext|>", "🙂", "'s", "ing", " t"]) for _ in range(30))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
    assert byte_pairs.encode_texts(none, vocabulary).count() == 0


def test_nearest_vectors(spark):
    random_vectors = np.random.default_rng(3).normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [1.0]), (604, [None] * 16), (None, rows[0][1]), rows[5], (605, rows[5][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), 20).collect()
    every, hits = np.vstack([random_vectors, random_vectors[5]]), 0
    ids = np.r_[np.arange(600), 605]
    by_query = {q: sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"]) for q in range(0, 600, 20)}
    assert len(found) == 20 * len(by_query)
    for query, near in by_query.items():
        products = every @ random_vectors[query]
        products[ids == query] = -np.inf
        hits += len({r["vec_id"] for r in near} & set(ids[np.lexsort((ids, -products))[:20]].tolist()))
        assert [(-r["score"], r["vec_id"]) for r in near] == sorted((-r["score"], r["vec_id"]) for r in near)
        assert np.allclose([r["score"] for r in near], [random_vectors[query] @ every[np.flatnonzero(ids == r["vec_id"])[0]] for r in near])
    assert hits >= 0.9 * len(found)
    assert nearest_vectors.nearest_vectors(vectors.filter("false"), vectors, 3).count() == 0


def test_web_archive(spark, tmp_path):
    large = "<p>é</p>" * 200
    rows = [(1, "http://a", large), (9, "http://b", large), (4, None, large), (5, "u", "small"), (6, "u", "small"), (7, "u", None), (None, "u", large), (9, "http://b", large)]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archive")
    records = web_archive.read_archive(spark, f"{tmp_path}/archive")
    expected = [(p, u, (h or "").encode(), *(("revisit", 9) if h == large and p != 9 else ("response", None))) for p, u, h in rows]
    found = [(r["page_id"], r["url"], bytes(r["payload"]), r["record_type"], r["refers_to"]) for r in records.collect()]
    assert _sorted(found) == _sorted(expected)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3

    web_archive.export_warc(records, f"{tmp_path}/files")
    blocks = []
    for name in os.listdir(f"{tmp_path}/files"):
        if name.startswith("part-"):
            rest = open(f"{tmp_path}/files/{name}", "rb").read()
            while rest:
                header, _, rest = rest.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", header)[1])
                assert header.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
                blocks.append(rest[:size])
                rest = rest[size + 4 :]
    assert sorted(blocks) == sorted(b"" if r[3] == "revisit" else r[2] for r in expected)


def test_boilerplate_lines(spark):
    own = "a text of its own that is long enough to stay"
    rows = [(i, f"shared line\n{own} {i}\n\n  shared line ", f"s{i}") for i in range(8)]
    rows += [(20 + i, f"{own}\nlocal line\nlocal line", f"s{i % 7}") for i in range(30)] + [(60, "shared line", "s1"), (61, None, "s2"), (62, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in boilerplate.remove_boilerplate(docs).collect()}
    assert all(found[i] == (f"{own} {i}\n", 4, 2) for i in range(8))
    assert found[20] == (f"{own}\nlocal line\nlocal line", 3, 0)  # seven sites are too few
    assert found[60] == ("", 1, 1)  # however little is left
    assert (found[61], found[62]) == ((None, 0, 0), ("", 1, 0))
    assert boilerplate.remove_boilerplate(docs.filter("false")).count() == 0


def test_classifiers_on_unseen_texts(spark, docs, none):
    pick = random.Random(2)
    calm = lambda: " ".join(pick.choice(["stone", "river", "green", "walks", "slowly", "home"]) for _ in range(40))
    rows = []
    for i in range(400):
        junk, toxic = i % 4 == 0, i % 5 == 0
        rows.append((i, (calm().upper().replace(" ", "!! ") if junk else calm()) + (" you IDIOT!" if toxic else ""), int(not junk), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known = frame.drop("text").filter("doc_id < 300").withColumn("junk", 1 - F.col("quality"))
    good = quality.quality_scores(frame, known).join(frame.select("doc_id", "quality"), "doc_id").filter("doc_id >= 300").collect()
    assert all(r["predicted"] == r["quality"] and 0 <= r["score"] <= 1 for r in good)
    bad = toxicity.toxicity_scores(frame, known, ["junk", "toxic"]).join(frame.select("doc_id", "toxic"), "doc_id").filter("doc_id >= 300").collect()
    assert all(r["is_toxic"] == bool(r["toxic"]) for r in bad)
    for scores in (quality.quality_scores(docs, known), toxicity.toxicity_scores(docs, known, ["toxic"])):
        assert scores.count() == docs.count()
    assert quality.quality_scores(none, known).count() == toxicity.toxicity_scores(none, known, ["toxic"]).count() == 0
    nothing = known.filter("false")
    assert {r["score"] for r in quality.quality_scores(docs, nothing).collect()} == {0.5}
    assert {r["toxic_score"] for r in toxicity.toxicity_scores(docs, nothing, ["toxic"]).collect()} == {0.0}


def test_language_model_hears_word_order_and_spelling(spark):
    pick = random.Random(4)
    chain = {f"w{i}": [f"w{(i * 7 + j) % 40}" for j in (1, 3)] for i in range(40)}

    def text():
        words = [f"w{pick.randrange(40)}"]
        while len(words) < 200:
            words.append(pick.choice(chain[words[-1]]))
        return words

    rows = [(i, " ".join(text()), True) for i in range(300)]
    ordered = text()
    rows += [(1000, " ".join(ordered), False), (1001, " ".join(pick.sample(ordered, len(ordered))), False)]
    rows += [(1002, "w99", False), (1003, "zqxjkvbzzqxjkvbz", False)]
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    assert found[1000] > found[1001] + 50  # the same words, shuffled
    assert found[1002] > found[1003] + 5  # both are unknown, but one is spelled like the known words


def test_language_model_trains_its_weights_on_a_small_task():
    pick = random.Random(6)
    texts = [" ".join(f"w{pick.randrange(50_000)}" for _ in range(300)) for _ in range(200)]
    rows = [r for b in language_model._learn(iter([pa.RecordBatch.from_pydict({"text": texts})]), 0) for r in b.to_pylist()]
    weights = {r["part"]: np.frombuffer(r["counts"]) for r in rows if r["kind"] == language_model.WEIGHTS}
    for part, untrained in enumerate((word_mixing.WordMixer(), mixing.Mixer())):
        assert not np.allclose(weights[part][:-1] / weights[part][-1], untrained.weights.ravel())


def test_nearest_vectors_of_a_small_table(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(8).normal(size=(10, 16)))]
    vectors = spark.createDataFrame([*rows, (3, rows[4][1])], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(vectors, vectors, 20).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in found) == [(q, v) for q in range(10) for v in range(10) if q != v]
