"""From raw documents to training tokens, in five stages.

1. Junk documents go (quality classifier).
2. Boilerplate lines that many sites share go (line deduplication).
3. Of near-duplicate documents only one stays (n-gram Jaccard join).
4. Documents with passages of the benchmark go (decontamination).
5. What is left becomes token ids (byte-pair encoding).

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns their tokens. A stage's result is written before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.llm.boilerplate import remove_boilerplate
from seedling.llm.byte_pairs import Vocabulary, round_trip
from seedling.llm.decontamination import benchmark_hits
from seedling.llm.exchange import stored
from seedling.llm.near_duplicates import near_duplicate_components
from seedling.llm.quality import held_out, quality_scores
from seedling.sources.tables import read_table


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each distinct pair of doc_id and text: ids may repeat or be null."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered ``docs`` whose number is not among the doc_ids of ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    docs = _numbered(docs)
    labels = read_table(spark, folder, "labels").filter(~held_out()).join(docs.select("doc_id", ROW), "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    scores = quality_scores(docs.select(F.col(ROW).alias("doc_id"), "text"), labels)
    return _without(docs, scores.filter("predicted = 0"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sources share; ``n_chars`` follows the text."""
    cleaned = remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group; of rows with the same doc_id and text, any one."""
    docs = _numbered(docs)
    others = near_duplicate_components(docs.select(F.col(ROW).alias("doc_id"), "text")).filter("doc_id <> component_id")
    repeated = docs.groupBy(ROW).count().filter("count > 1").select(ROW)
    once = docs.join(repeated, ROW, "left_anti").unionByName(docs.join(repeated, ROW, "left_semi").dropDuplicates([ROW]))
    return _without(once, others)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    docs = _numbered(docs)
    hits = benchmark_hits(docs.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return _without(docs, hits.filter(F.size("hits") > 0))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, token ``ids`` (little-endian, 32 bits each) and the digest of the text they decode to."""
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = round_trip(docs, vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
