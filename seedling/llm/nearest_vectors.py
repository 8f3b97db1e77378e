"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves space again and again along random directions. All trees are fitted on a
bounded sample, but every vector is put into one leaf of each. A query searches all trees
through one shared priority queue: the branch whose boundaries it violates least comes
next, whichever tree it is in, until a set share of all leaves is open and they are sure to
hold as many vectors as are wanted. The vectors in open leaves are then ranked by their exact inner product with the query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from seedling.sources.tables import read_table

TREES = 4
#: Vectors that the trees are fitted on, and how many of them a leaf holds.
SAMPLE, LEAF = 20_000, 400
#: The share of all leaves that a query opens. Uniformly random vectors need this many for a recall of 0.95.
SEARCH_SHARE = 0.35
GROUP_ROWS = 20_000
QUERIES_AT_ONCE = 500

_HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclass
class Forest:
    """Perfect binary trees: ``directions`` and ``cuts`` of the inner nodes, in heap order, by tree."""

    directions: np.ndarray
    cuts: np.ndarray
    longest: float

    @property
    def depth(self) -> int:
        return (self.cuts.shape[1] + 1).bit_length() - 1

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, trees: int, leaf: int) -> Forest:
        depth = max(1, (len(sample) // leaf).bit_length())
        random = np.random.default_rng(7)
        points = _lifted(sample, longest)
        directions = random.normal(size=(trees, 2**depth - 1, points.shape[1]))
        cuts = np.zeros(directions.shape[:2])
        for tree in range(trees):
            waiting = [(0, np.arange(len(points)))]
            while waiting:
                node, inside = waiting.pop()
                if node >= 2**depth - 1 or not len(inside):
                    continue
                along = points[inside] @ directions[tree, node]
                cuts[tree, node] = np.median(along)
                right = along >= cuts[tree, node]
                waiting += [(2 * node + 1, inside[~right]), (2 * node + 2, inside[right])]
        return cls(directions, cuts, longest)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        points = _lifted(vectors, self.longest)
        out = np.zeros((len(self.cuts), len(points)), np.int64)
        for tree, node in enumerate(out):
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", points, self.directions[tree, node])
                node[:] = 2 * node + 1 + (along >= self.cuts[tree, node])
        return out

    def search(self, queries: np.ndarray, share: float, held: dict[tuple[int, int], int], least: int) -> Iterator[list[tuple[int, int]]]:
        """The (tree, leaf) pairs that each query opens, best first.

        ``held`` says how many vectors each leaf holds; those of one tree must come to ``least``, or all leaves are opened.
        """
        trees, inner = self.cuts.shape
        budget = int(np.ceil(share * trees * (inner + 1)))
        points = np.hstack([queries, np.zeros((len(queries), 1))])
        for beyond in np.einsum("qd,tnd->qtn", points, self.directions) - self.cuts:
            beyond = beyond.tolist()
            queue, found = [(0.0, tree, 0) for tree in range(trees)], []
            reached = [0] * trees
            while queue and (len(found) < budget or max(reached) < least):
                violation, tree, node = heapq.heappop(queue)
                if node >= inner:
                    found.append((tree, node))
                    reached[tree] += held.get((tree, node), 0)
                    continue
                past = beyond[tree][node]
                heapq.heappush(queue, (max(violation, past), tree, 2 * node + 1))
                heapq.heappush(queue, (max(violation, -past), tree, 2 * node + 2))
            yield found


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long, so that the nearest has the largest inner product."""
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector of doubles) that can take part: of the usual length, not zero, all components finite."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(
        "vec_id is not null and vector is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


def _rank(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of one group of vectors for each query that opened its leaf."""
    if not queries.num_rows or not vectors.num_rows:
        return _HITS.empty_table()
    ids, asking = np.array(vectors["vec_id"]), np.array(queries["vec_id"])
    points, wanted = _matrix(vectors["vector"]), _matrix(queries["vector"])
    out = []
    for low in range(0, len(asking), 256):
        products = wanted[low : low + 256] @ points.T
        products[asking[low : low + 256, None] == ids] = -np.inf
        worst = np.partition(products, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)] if len(ids) else 0
        for i, (row, least) in enumerate(zip(products, worst, strict=True), low):
            near = np.flatnonzero((row >= least - 1e-9 * max(1, abs(least))) & (row > -np.inf) if np.isfinite(least) else row > -np.inf)
            score = np.einsum("ij,j->i", points[near], wanted[i])
            best = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(best), asking[i]), ids[near][best], score[best]))
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], schema=_HITS)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, share: float = SEARCH_SHARE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, both tables (vec_id, embedding).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores are ranked by
    vec_id. A vector is never its own neighbour. Vectors that are null, zero, of unusual length or
    hold null or non-finite components take no part, and a vec_id delivered twice counts once.
    """
    spark = vectors.sparkSession
    usable, asked = usable_vectors(vectors), usable_vectors(queries)
    longest = usable.agg(F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))"))).first()[0]
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = spark.sparkContext.broadcast(Forest.fit(np.stack(sample.to_list()), longest, TREES, LEAF))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves(_matrix(batch.column("vector")))
            for tree, leaf in enumerate(leaves):
                columns = [pa.array(np.full(len(leaf), tree)), pa.array(leaf), *batch.columns]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "leaf", "vec_id", "vector"])

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a query is repeated for each leaf that it opens, so few are taken at once
        for batch in (b.slice(low, QUERIES_AT_ONCE) for b in batches for low in range(0, b.num_rows, QUERIES_AT_ONCE)):
            found = list(forest.value.search(_matrix(batch.column("vector")), share, held, k + 1))
            pairs = np.array([p for f in found for p in f], np.int64).reshape(-1, 2)
            at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            columns = [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), *(c.take(at) for c in batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=["tree", "leaf", "vec_id", "vector"])

    schema = "tree long, leaf long, vec_id long, vector array<double>"
    index = usable.mapInArrow(placed, schema)
    # a vec_id with several vectors counts in one leaf of each tree; k + 1 of them are k besides the query
    once = index.groupBy("tree", "vec_id").agg(F.min("leaf").alias("leaf")).groupBy("tree", "leaf").count()
    held = {(row["tree"], row["leaf"]): row["count"] for row in once.collect()}
    # a leaf with many vectors, such as copies of one, is ranked in several groups
    sizes = index.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    index = index.join(sizes, ["tree", "leaf"]).withColumn("group", F.pmod(F.xxhash64("vec_id"), "groups")).drop("groups")
    searches = asked.dropDuplicates(["vec_id"]).mapInArrow(opened, schema).join(sizes, ["tree", "leaf"])
    searches = searches.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).drop("groups")
    keys = ["tree", "leaf", "group"]
    hits = searches.groupBy(keys).cogroup(index.groupBy(keys)).applyInArrow(
        lambda wanted, found: _rank(wanted, found, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), 20)
