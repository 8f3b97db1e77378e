"""The stages of the corpus pipeline on small made-up documents with copies, null ids and repeated rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seedling.llm import boilerplate, decontamination, quality


def _prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "re", "su", "to"]) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Benchmark items and labels for the stages that need them."""
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("item", _prose(900, 12))], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    rows = [(i, i % 2, 0) for i in range(100, 160)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_one_of_each_group_stays(spark, folder):
    t, other = _prose(1), _prose(2)
    docs = _docs(spark, [(1, t, "a"), (1, t, "a"), (2, t + " end", "b"), (None, t, "c"), (None, t, "c"), (3, other, "a"), (1, other + " more", "b"), (5, None, "a"), (6, "", "a")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 4 and sum(x is not None and x.startswith(t) for x in texts) == 1 and sum(x is not None and x.startswith(other) for x in texts) == 1


def test_contaminated_rows_go_and_namesakes_stay(spark, folder):
    clean, item = _prose(3), _prose(900, 12)
    docs = _docs(spark, [(1, clean, "a"), (1, "so " + item, "a"), (None, item, "a"), (None, clean, "b"), (2, None, "a")])
    assert sorted(str(r["text"]) for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()) == sorted([clean, clean, "None"])


def test_junk_goes_row_by_row(spark, folder):
    """Labels teach that texts of symbols are junk; a good text under the id of a junk one stays."""
    good = [(i, _prose(i), "a") for i in range(100, 160) if i % 2]
    junk = [(i, "$$ ## 11 " * 40, "a") for i in range(100, 160) if i % 2 == 0]
    docs = _docs(spark, [*good, *junk, (102, _prose(7), "b"), (None, _prose(8), "b")])
    kept = corpus_pipeline.drop_junk(spark, docs, folder)
    labels = {r["predicted"] for r in quality.quality_scores(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))).collect()}
    assert labels <= {0, 1}
    texts = [r["text"] for r in kept.collect()]
    assert _prose(7) in texts and _prose(8) in texts and not any("$$" in t for t in texts)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:4]])
def test_stages_take_empty_tables(spark, folder, stage):
    docs = _docs(spark, [(1, "x", "a")]).filter("false")
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns and out.count() == 0


def test_boilerplate_goes_even_from_short_pages_but_copies_stay(spark):
    footer, article = "All rights reserved by the makers of this page", "\n".join(_prose(s, 9) for s in range(40, 60))
    pages = [(i, f"{_prose(i, 4)}\n{footer}", f"site{i}") for i in range(12)]
    copies = [(20 + i, article, f"site{i}") for i in range(12)]
    near = [(40 + i, article.replace(_prose(41 + i, 9), "changed here"), f"site{i}") for i in range(12)]
    rows = pages + copies + near + [(70, footer, "x"), (71, None, "x"), (1, f"other words\n{footer}", "y"), *pages[:2]]
    got = boilerplate.remove_boilerplate(_docs(spark, rows)).collect()
    cleaned = sorted((r["text"] or "", r["n_removed"]) for r in got)
    expected = [((t or "").replace(f"\n{footer}", "").replace(footer, ""), int(footer in (t or ""))) for _, t, _ in rows]
    assert cleaned == sorted(expected)


def test_hits_do_not_depend_on_other_letters(spark):
    """Only A to Z are lower-cased, whatever else a text holds."""
    item = "one two three four five six seven eight nine Ⅷ"
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    docs = spark.createDataFrame([(1, item), (2, item.upper() + " Été"), (3, item.replace("Ⅷ", "ⅷ"))], "doc_id long, text string")
    assert {r["doc_id"]: len(r["hits"]) for r in decontamination.benchmark_hits(docs, items).collect()} == {1: 1, 2: 1, 3: 0}


def test_calibration_never_falls():
    pick = np.random.default_rng(2)
    for _ in range(50):
        rows = pick.integers(0, 200, 20)
        hits = pick.binomial(rows, pick.random(20))
        assert (np.diff(quality.isotonic(hits.astype(float), rows.astype(float))) >= 0).all()
    assert np.diff(quality.isotonic(np.array([99.0, 1.0]), np.array([100.0, 1.0])))[0] >= 0
