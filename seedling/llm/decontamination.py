"""Benchmark decontamination: find every passage of a benchmark item inside documents.

An item is cut into windows of ten consecutive words (a shorter item is one window). A window
is a sequence of short shingles, all of which a document must hold to contain it. So it is
enough to look for one of them: the one that is rarest in the documents. Every place where it
occurs gives the only possible position of the window, which must fit into the document and
match word for word.

Everything runs as Spark expressions inside one scan; documents are never shuffled. The
benchmark is broadcast in blocks of bounded size, one scan for each.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from seedling.llm.exchange import stored
from seedling.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
#: Windows that are broadcast at once (some 200 bytes each).
BLOCK_WINDOWS = 200_000

_OTHERS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: A word, and what lies between two words.
WORD, BETWEEN_WORDS = rf"[^{_OTHERS}]+", rf"[{_OTHERS}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def benchmark_words(text: Column) -> Column:
    """Runs of letters and digits, A to Z lower-cased; other characters outside ASCII count as letters."""
    lower = F.translate(text, _UPPER, _LOWER)  # lower() would change other letters too
    # split() takes a fraction of the time of regexp_extract_all(); it leaves an empty word at an end without a word
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _shingle(words: Column, at: Column, length: int) -> Column:
    """A hash of ``length`` words from position ``at`` (from 0)."""
    return F.xxhash64(F.lit(length), *[F.get(words, at + i) for i in range(length)])


def _windows(items: DataFrame) -> DataFrame:
    """Distinct windows of all items: item_id, window (words), size."""
    words = items.filter("item_id is not null").select("item_id", benchmark_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    found = words.filter(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
    window = F.slice("words", F.col("start") + 1, WINDOW)
    return found.select("item_id", window.alias("window")).distinct().withColumn("size", F.size("window"))


def _placed(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each word position of each document, with its shingles, and one more for the document itself."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), benchmark_words(F.col("text")).alias("words")
    ).withColumn("n_words", F.size("words"))
    places = rows.select("*", F.posexplode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("place", "_word"))
    keys = [_shingle(F.col("words"), F.col("place"), n) for n in lengths]
    if len(keys) == 1:
        return places.withColumn("key", keys[0])
    return places.withColumn("key", F.explode(F.array(*keys)))


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where ``items`` (item_id, text) occur in each row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_words`` and ``hits``, an array of (start, end, item_id) in word positions,
    empty for clean documents. Null texts have no words. Items without an item_id or words are
    ignored, and an item delivered twice counts once. Rows that repeat a document are reported
    each. Other columns are ignored.
    """
    windows = stored(_windows(items), "benchmark-windows")
    sizes = [row["size"] for row in windows.select("size").distinct().collect()]
    lengths = sorted({min(SHINGLE, size) for size in sizes}) or [SHINGLE]
    blocks = max(1, math.ceil(windows.count() / BLOCK_WINDOWS))

    length = F.least(F.col("size"), F.lit(SHINGLE))
    offsets = windows.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - length)).alias("offset"))
    by_length = [F.when(length == n, _shingle(F.col("window"), F.col("offset"), n)) for n in lengths]
    offsets = offsets.withColumn("key", F.coalesce(*by_length)).withColumn("block", F.pmod(F.xxhash64("window"), F.lit(blocks)))
    offsets = stored(offsets, "benchmark-shingles")

    def in_block(table: DataFrame, block: int) -> DataFrame:
        return F.broadcast(table.filter(F.col("block") == block))

    counts = reduce(DataFrame.union, [
        _placed(docs, lengths).select("key").join(in_block(offsets.select("key", "block").distinct(), b), "key").groupBy("key", "block").count()
        for b in range(blocks)
    ])
    rarest = Window.partitionBy("item_id", "window").orderBy(F.coalesce("count", F.lit(0)), "offset")
    chosen = offsets.join(counts, ["key", "block"], "left").withColumn("_order", F.row_number().over(rarest)).filter("_order = 1")
    chosen = stored(chosen.select("key", "block", "item_id", "window", "size", "offset"), "benchmark-prefixes")

    start = F.col("place") - F.col("offset")
    matches = (
        (F.col("d.key") == F.col("w.key"))
        & (start >= 0)
        & (start + F.col("size") <= F.col("n_words"))
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("window"))
    )
    found = reduce(DataFrame.union, [
        _placed(docs, lengths).alias("d").join(in_block(chosen, b).alias("w"), matches, "left")
        .filter(F.col("item_id").isNotNull() | (F.col("place") == F.col("n_words")))
        .select("row", "doc_id", "n_words", F.when(F.col("item_id").isNotNull(), F.struct(
            start.alias("start"), (start + F.col("size")).alias("end"), "item_id")).alias("hit"))
        for b in range(blocks)
    ])
    return found.groupBy("row", "doc_id", "n_words").agg(F.array_sort(F.collect_set("hit")).alias("hits")).drop("row")


def words_hit(hits: Column) -> Column:
    """How many words lie in any of the sorted hits."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(seen: Column, hit: Column) -> Column:
        new = F.greatest(hit["end"] - F.greatest(hit["start"], seen["reach"]), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["reach"], hit["end"]).alias("reach"))

    return F.aggregate(hits, zero, add, lambda seen: seen["n"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` is in the ``benchmark``, and in which items."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    return hits.select(
        "doc_id",
        F.col("n_words").cast("long"),
        words_hit(F.col("hits")).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
