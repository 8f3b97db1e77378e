"""Near-duplicate documents: an exact Jaccard join of word n-gram sets through prefix trees.

Two documents are linked when their sets of word shingles overlap by at least three
quarters of their union. The result is every document's component of links.

1. *Counts.* All blocks of documents learn in how many documents each of their shingles
   occurs. A document with too few shared shingles to reach the threshold has no partner;
   this settles almost all documents without comparing any.
2. *Candidates.* Shingles are ordered globally, rarest first. Linked documents must share one
   of the first few shared shingles of each. Equal sets are one class from here on.
3. *Homes.* Classes live in homes of bounded size, similar sets mostly together. A class
   travels only to meet homes where a candidate partner lives.
4. *Prefix trees.* At each meeting the sets, most common shingle first, form a tree. A set
   walks down it and adds up its overlap once for all sets that share a branch; it leaves a
   branch when what remains cannot reach the threshold, or when all of it is already
   connected to the set.
5. The links found connect classes into components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.llm.components import components
from seedling.llm.exchange import answers, ask_rows, block_of, blocked, stored, totals_of
from seedling.llm.prefix_tree import least_overlap, link_sets
from seedling.llm.words import words_of
from seedling.sources.tables import read_table

SHINGLE = 5
HOME_BYTES = 4 << 20

_SETS = "doc_id long, n_shingles long, set_id binary, family long, shared binary"
_SETS_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("family", pa.int64()), ("shared", pa.binary())]
)


def shingle_sets(texts: pa.ChunkedArray, length: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    sets = []
    for words in words_of(texts, lower=True):
        shingles = words.sequences(length)
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if b - a >= length:
                sets.append(np.unique(shingles[a : b - length + 1]))
            elif b > a:
                digest = hashlib.blake2b(words.hash[a:b].tobytes(), digest_size=8).digest()
                sets.append(np.frombuffer(digest, np.uint64))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


def _ask(range_bits: int):
    def ask(rows: pa.Table) -> pa.RecordBatch:
        shingles, documents = np.unique(np.concatenate(shingle_sets(rows["text"])), return_counts=True)
        return ask_rows(block_of(rows), shingles, documents.astype(np.uint32), range_bits, short=True)

    return ask


def _candidates(rows: pa.Table, found: pa.Table) -> pa.Table:
    """Each document's set size and, if it may have partners, its shared shingles, rarest first."""
    sets = shingle_sets(rows["text"])
    every = np.concatenate(sets)
    shingles, where = np.unique(every, return_inverse=True)
    documents = totals_of(found, 255)[where] if len(shingles) else np.zeros(0, np.uint8)
    ids, families, shared, sent, at = [], [], [], set(), 0
    for one in sets:
        counts = documents[at : at + len(one)]
        at += len(one)
        mine = counts > 1
        if not len(one) or mine.sum() < least_overlap(len(one)):
            ids.append(None), families.append(None), shared.append(None)
            continue
        set_id = hashlib.blake2b(one.tobytes(), digest_size=16).digest()
        ids.append(set_id)
        families.append(int(one[0].astype(np.int64)))
        # equal sets of a block are sent once
        shared.append(None if set_id in sent else one[mine][np.argsort(counts[mine], kind="stable")].tobytes())
        sent.add(set_id)
    columns = [rows["doc_id"].combine_chunks().cast(pa.int64()), [len(s) for s in sets], ids, families, shared]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, _SETS_ARROW.types, strict=True)], schema=_SETS_ARROW)


def _first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (shingle, set_id, home) for the shingles of which a linked set must share one."""
    for batch in batches:
        columns = batch.to_pydict()
        shingles = [np.frombuffer(s, np.int64) for s in columns["shared"]]
        firsts = [s[: len(s) - least_overlap(n) + 1] for s, n in zip(shingles, columns["n_shingles"], strict=True)]
        sizes = [len(f) for f in firsts]
        at = pa.array(np.repeat(np.arange(len(sizes)), sizes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(firsts)), batch.column("set_id").take(at), batch.column("home").take(at)],
            names=["shingle", "set_id", "home"],
        )


def _meet(key: tuple, rows: pa.Table) -> pa.Table:
    """Links between the sets of two homes, or within one."""
    low, high = (k.as_py() for k in key)
    ids, homes = rows["set_id"].to_pylist(), np.array(rows["home"])
    sets = [np.frombuffer(s.as_py(), np.uint64)[::-1] for s in rows["shared"]]
    here, there = np.flatnonzero(homes == low), np.flatnonzero(homes == high)
    links = link_sets(sets, rows["n_shingles"].to_pylist(), here.tolist(), there.tolist())
    return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.binary()), "b": pa.array([ids[b] for _, b in links], pa.binary())})


def _with_homes(classes: DataFrame) -> DataFrame:
    """Deal classes to homes by family (the smallest shingle hash); a large family gets several homes."""
    total = classes.agg(F.sum(F.octet_length("shared"))).first()[0] or 0
    homes = max(1, math.ceil(total / HOME_BYTES))
    dealt = classes.withColumn("_home", F.pmod("family", F.lit(homes)))
    sizes = dealt.groupBy("_home").agg(F.ceil(F.sum(F.octet_length("shared")) / (2 * HOME_BYTES)).alias("_splits"))
    split = F.pmod(F.xxhash64("set_id"), F.greatest(F.col("_splits"), F.lit(1)))
    return dealt.join(sizes, "_home").withColumn("home", F.col("_home") + split * homes).drop("_home", "_splits")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """The component of every row of ``docs`` (doc_id, text) under links of similarity 0.75 or more.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles; A to Z are lower-cased) and
    ``component_id``, the smallest doc_id that links lead to, the row's own included. Null and
    empty texts have no shingles and no links. Rows that share a doc_id are compared as
    documents of their own; rows without one link others but lend them no id.
    """
    parts = blocked(docs)
    counts = answers(parts.ask(_ask(parts.range_bits)), most=255, short=True)
    documents = stored(parts.with_answers(counts, _candidates, _SETS), "shingle-sets")

    classes = documents.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"),
        *[F.first(c, ignorenulls=True).alias(c) for c in ("n_shingles", "family", "shared")],
    )
    classes = stored(_with_homes(stored(classes, "classes")), "classes-at-home")

    firsts = classes.select("set_id", "n_shingles", "shared", "home").mapInArrow(
        _first_shingles, "shingle long, set_id binary, home long"
    )
    firsts = stored(firsts, "first-shingles")
    meeting = firsts.groupBy("shingle").agg(F.count("*").alias("sets"), F.collect_set("home").alias("homes")).filter("sets > 1")
    visits = firsts.join(meeting, "shingle").select("set_id", "home", F.explode("homes").alias("other"))
    visits = visits.select("set_id", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high")).distinct()
    links = (
        visits.join(classes.select("set_id", "n_shingles", "shared", "home"), "set_id")
        .groupBy("low", "high")
        .applyInArrow(_meet, "a binary, b binary")
    )

    found = components(links)
    named = classes.select("set_id", "first_id").join(found, F.col("set_id") == F.col("vertex"), "left")
    named = named.withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_set = named.join(smallest, "root").select("set_id", "component_id")
    return documents.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
