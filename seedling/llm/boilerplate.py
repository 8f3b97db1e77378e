"""Line deduplication: remove boilerplate lines that many sites share.

A line's spread is the number of distinct sites whose documents hold it. A small HyperLogLog
sketch per line is merged over all tasks; only lines whose estimate is near the threshold are
counted exactly. Lines at or above it are removed from every document.

Lines of a text that was copied to many sites as a whole are no boilerplate: the documents that hold
them are alike in everything else too, and near-duplicate removal keeps one of them. They are told
apart by two more sketches: the distinct texts that hold a line, and the distinct *companions* the
line has, one for each text (the smallest hash among its other lines). Copies, edited here and
there, share few companions; pages that only share a footer have one each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.llm.exchange import stored
from seedling.sources.tables import read_table

SITES = 8
SKETCH_ERROR = 0.1
#: Estimates within this factor of the threshold are counted exactly.
NEAR = 2
#: Texts that hold a line are copies of each other if they have more than this many texts for each companion.
ALIKE = 8


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def spread_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """The ``line`` keys of ``lines`` (line, site, text, companion) that at least ``sites`` sites hold in unlike texts."""
    sketch = lambda column, name: F.approx_count_distinct(column, SKETCH_ERROR).alias(name)
    estimated = lines.groupBy("line").agg(sketch("site", "about"), sketch("text", "texts"), sketch("companion", "companions"), F.count("site").alias("n"))
    spread = (F.col("n") >= sites) & (F.col("about") * NEAR >= sites) & (F.col("companions") * ALIKE >= F.col("texts"))
    estimated = stored(estimated.filter(spread).select("line", "about"), "line-spread")
    near = estimated.filter(F.col("about") < sites * NEAR).select("line")
    counted = lines.select("line", "site").distinct().join(near, "line", "left_semi").groupBy("line").agg(F.count("site").alias("exactly"))
    return estimated.filter(F.col("about") >= sites * NEAR).select("line").union(
        counted.filter(F.col("exactly") >= sites).select("line")
    )


def remove_boilerplate(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) without the lines that are on ``sites`` sources or more.

    Adds ``n_lines`` and ``n_removed`` (replacing columns of these names). Lines are compared without
    surrounding blanks; empty lines are never removed. Null texts stay null and have no lines; a
    null source is no site. A text may lose all its lines. Lines that many sites hold only as part
    of copies of one text stay. Repeated rows count as one text and are all cleaned alike.
    """
    docs = docs.drop("n_lines", "n_removed")
    version = F.xxhash64("text")
    key = lambda line: F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b"))
    keys = F.array_distinct(F.transform(F.filter(F.transform(_lines(F.col("text")), F.trim), lambda line: line != ""), key))
    texts = docs.select(F.col("source").alias("site"), version.alias("text"), keys.alias("keys")).withColumn("first", F.array_min("keys"))
    texts = texts.withColumn("second", F.array_min(F.array_remove("keys", F.col("first"))))
    spread = texts.select("site", "text", "first", "second", F.explode("keys").alias("line"))
    companion = F.when(F.col("line") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    common = spread_lines(spread.select("line", "site", "text", companion.alias("companion")), sites)
    placed = docs.select("doc_id", version.alias("_version"), F.posexplode(_lines(F.col("text"))).alias("at", "_line"))
    placed = placed.withColumn("_line", F.trim("_line")).filter("_line <> ''").withColumn("line", key(F.col("_line")))
    removed = (
        placed.select("doc_id", "_version", "line", "at")
        .distinct()
        .join(common, "line")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("_version").alias("_of"))
        .agg(F.collect_list("at").alias("_gone"))
    )
    joined = docs.join(removed, docs["doc_id"].eqNullSafe(F.col("_doc")) & (version == F.col("_of")), "left")
    gone = F.col("_gone")
    kept = F.filter(_lines(F.col("text")), lambda _, at: ~F.array_contains(gone, at))
    return joined.select(
        *[F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.size(_lines(F.col("text"))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the lines that eight or more sources share."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")
