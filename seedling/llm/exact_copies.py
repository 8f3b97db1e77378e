"""Exact deduplication: texts that are equal up to white space form a group, and one row of each group stays.

1. Every text gets a 128-bit hash of its characters other than white space.
2. Where a hash occurs more than once, the texts behind it are compared byte by byte: the least
   and the greatest of them are equal only if all are. Both are found by partial aggregation, so
   copies of one text never gather in one task.
3. Texts that share a hash but differ, should that ever happen, are grouped by their bytes.

Rows only carry their hash and a few numbers from then on. Groups with more than a small share of
all rows are spread over several tasks when their rows learn what became of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.llm.exchange import stored
from seedling.operators.joins import split_hot_join
from seedling.sources.tables import read_table

BLANKS = " \t\n\v\f\r"
#: A group with more than this share of all rows is split over several tasks.
HOT_SHARE = 1 / 1000


def without_blanks(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def _short_hash(sha256: Column) -> Column:
    return F.unhex(F.substring(sha256, 1, 32))


def exact_groups(docs: DataFrame, short_hash: Callable[[Column], Column] = _short_hash) -> DataFrame:
    """What becomes of each row of ``docs`` (doc_id, text) when one of equal texts stays.

    Of equal texts, the one with the most characters (white space included) stays, then the
    smallest doc_id; a row without a doc_id comes after all others, and of rows that are alike in
    both exactly one stays. Returns ``doc_id``, ``keep_id`` (doc_id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space) for every row.
    Null texts equal empty and blank ones. Other columns are ignored; an empty table gives an
    empty table. ``short_hash`` makes the 128-bit hash from the SHA-256 of a text.
    """
    texts = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), without_blanks(F.col("text")).alias("bare"))
    texts = texts.withColumn("text_sha256", F.sha2("bare", 256)).withColumn("content", short_hash(F.col("text_sha256")))
    row = F.monotonically_increasing_id().alias("row")
    rows = stored(texts.select(row, "doc_id", "n_chars", "text_sha256", "content"), "text-hashes")
    in_task = max(1, int(rows.count() * HOT_SHARE))

    repeated = rows.groupBy("content").count().filter("count > 1").select("content")
    behind = split_hot_join(texts.select("content", "bare"), repeated, "content", rows_per_task=in_task)
    compared = behind.groupBy("content").agg(F.min("bare").alias("least"), F.max("bare").alias("greatest"))
    ambiguous = stored(compared.filter("least <> greatest").select("content", F.lit(True).alias("ambiguous")), "ambiguous-hashes")
    if not ambiguous.isEmpty():
        whole = F.when(F.col("ambiguous"), F.concat(F.lit("text:"), "bare").cast("binary")).otherwise(F.col("content"))
        told_apart = texts.join(ambiguous, "content", "left").withColumn("content", whole)
        rows = stored(told_apart.select(row, "doc_id", "n_chars", "text_sha256", "content"), "text-hashes")

    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = rows.groupBy("content").agg(F.count("*").alias("size"), best.alias("best")).filter("size > 1")
    joined = split_hot_join(rows, groups, "content", "left", in_task, ["row"])
    alone = F.col("size").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal ``documents``, and which document of each stays."""
    return exact_groups(read_table(spark, folder, "documents"))
