"""A prefix trie of conversations: every distinct beginning of a conversation, with who shares it.

A node stands for the first turns of one or more conversations; the root for none. Sorted by their
turns, the conversations below a node lie side by side, so the trie is a set of intervals:

1. Every conversation becomes a *path*, one fixed-size hash for each turn, and paths are sorted
   over all tasks into parts of a few thousand conversations. Equal paths are sorted by
   conv_id, so that copies of one conversation spread over as many parts as they need.
2. Neighbours share a number of first turns (their longest common prefix). A sparse table answers
   range minima over these numbers, and every prefix of every conversation searches it for its
   own left and right end, independently of all others.
3. Each part counts what lies in its piece of an interval. Only beginnings that run over the
   border of a part are added up over parts; there are few, whatever the size of a group.

All counts are sums over single conversations, which is why pieces can be added: a turn is new
where the conversation before does not share it, and a node is childless where the last of its
conversations ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedling.llm.exchange import stored
from seedling.llm.words import mix

#: Conversations sorted and searched at once, as a power of two.
PART_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"

_NODE = pa.schema(
    [("part", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("new", pa.bool_()), ("border", pa.bool_())]
    + [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.binary()), ("ends_sha256", pa.string())]
)
_NODE_SQL = (
    "part long, node binary, parent binary, new boolean, border boolean, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary, ends_sha256 string"
)
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RangeMinimum:
    """Minima of any range of ``values``, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least value from ``low`` up to, not including, ``high``."""
        size = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), self.levels[0].dtype)
        for k in np.unique(size):
            at = size == k
            out[at] = np.minimum(self.levels[k][low[at]], self.levels[k][high[at] - (1 << int(k))])
        return out

    def right_end(self, low: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``low`` on whose value is under ``bound``, or the end."""
        at = low.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            fits = at + (1 << k) <= len(self.levels[0])
            at[fits] += np.where(level[at[fits]] >= bound[fits], 1 << k, 0)
        return at

    def left_end(self, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The place after the last one before ``high`` whose value is under ``bound``, or 0."""
        at = high.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            fits = at >= 1 << k
            at[fits] -= np.where(level[at[fits] - (1 << k)] >= bound[fits], 1 << k, 0)
        return at


def _prefix_codes(turns: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 128-bit code for the first 0, 1, 2 ... turns of every path, all paths one after another."""
    first = np.cumsum(length) - length
    depth = np.arange(len(turns)) - np.repeat(first, length)
    out = np.zeros((len(turns) + len(length), 2), np.uint64)
    root = first + np.arange(len(length))
    inner = np.ones(len(out), bool)
    inner[root] = False
    for half, base in enumerate((0x2545F4914F6CDD1B, 0x369DEA0F31A53F83)):
        powers = np.full(int(length.max(initial=0)) + 1, base, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        sums = np.r_[np.uint64(0), np.cumsum(mix(turns[:, half] + np.uint64(half)) * powers[depth])]
        out[inner, half] = mix(sums[1:] - np.repeat(sums[first], length) + depth.astype(np.uint64) + np.uint64(1))
    return out


def part_nodes(part: int, ids: list[int], paths: list[bytes], words: list[list[int]], before: bytes | None, after: bytes | None) -> pa.Table:
    """The pieces of all nodes in one part; ``before`` and ``after`` are the paths next to it, if any."""
    order = sorted(range(len(ids)), key=lambda i: (paths[i], ids[i]))
    ids = np.array(ids, np.int64)[order]
    n = len(ids)
    around = [before or b"", *(paths[i] for i in order), after or b""]
    length = np.array([len(p) // 16 for p in around])
    codes = _prefix_codes(np.frombuffer(b"".join(around), np.uint64).reshape(-1, 2), length)
    base = np.cumsum(length + 1) - length - 1  # of each path in ``codes``

    # turns shared with the path before: prefixes agree up to there and nowhere after
    common = np.minimum(length[1:], length[:-1])
    owner = np.repeat(np.arange(n + 1), common)
    depth = np.arange(len(owner)) - np.repeat(np.cumsum(common) - common, common) + 1
    same = (codes[base[owner] + depth] == codes[base[owner + 1] + depth]).all(axis=1)
    shared = np.bincount(owner[same], minlength=n + 1)
    if before is None:
        shared[0] = -1
    if after is None:
        shared[n] = -1
    length, base = length[1:-1], base[1:-1]

    # every prefix of every conversation looks for its own ends; it is kept where it is the leftmost
    row = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1)
    minima = RangeMinimum(shared[1:n])
    low = minima.left_end(row, depth)
    leftmost = low == row
    row, depth = row[leftmost], depth[leftmost]
    high = minima.right_end(row, depth) + 1
    new = depth > shared[row]

    # words of a conversation's first turns; places in ``read`` match those in ``codes``
    read = np.zeros(int((length + 1).sum()), np.int64)
    start = np.cumsum(length + 1) - length - 1
    inner = np.ones(len(read), bool)
    inner[start] = False
    read[inner] = np.fromiter((w for i in order for w in words[i]), np.int64, int(length.sum()))
    total = np.cumsum(read)
    total -= np.repeat(total[start] - read[start], length + 1)
    whole, known = total[start + length], total[start + np.maximum(shared[:n], 0)]
    all_words, new_words = np.r_[0, np.cumsum(whole)], np.r_[0, np.cumsum(whole - known)]
    above = total[start[row] + np.maximum(depth - 1, 0)]
    first_known = np.maximum(above, known[row])
    distinct = new_words[high] - new_words[row + 1] + whole[row] - first_known
    saved = all_words[high] - all_words[row] - (high - row) * above - distinct

    childless = np.r_[0, np.cumsum(length > shared[1:])]
    # nodes are in the order (row, depth), so a parent is found by its own leftmost row
    key = row * (int(length.max()) + 2) + depth
    inner = np.flatnonzero(depth > 0)
    parent = np.searchsorted(key, minima.left_end(row[inner], depth[inner] - 1) * (int(length.max()) + 2) + depth[inner] - 1)
    children = np.bincount(parent[new[inner]], minlength=len(row))
    conv_id = RangeMinimum(ids).least(row, high)
    parent_id, parent_node = np.zeros(len(row), np.int64), np.arange(len(row))
    parent_id[inner], parent_node[inner] = conv_id[parent], parent

    border = ((row == 0) & ~new) | ((high == n) & (depth <= shared[n]))
    # conversations that end at a node are equal, hence side by side from its first row on
    ends = np.flatnonzero(length[row] == depth)
    stop = np.r_[row[ends][1:], n]
    digits, digests, nothing = [None] * len(row), [None] * len(row), hashlib.sha256().hexdigest()
    for at in np.flatnonzero(~border).tolist():
        digests[at] = nothing
    for at, a, b in zip(ends.tolist(), row[ends].tolist(), stop.tolist(), strict=True):
        text = ",".join(map(str, ids[a:b].tolist())).encode()
        if border[at]:
            digits[at] = text
        else:
            digests[at] = hashlib.sha256(text).hexdigest()
    node = [c.tobytes() for c in codes[base[row] + depth]]
    columns = [
        np.full(len(row), part), node, [node[p] if d else None for p, d in zip(parent_node.tolist(), depth.tolist(), strict=True)], new, border,
        conv_id, depth, pa.array(parent_id, mask=depth == 0), high - row, children, childless[high] - childless[row], saved, digits, digests,
    ]
    return pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, _NODE.types, strict=True)], schema=_NODE)


def _piece(rows: pa.Table, next_to: pa.Table) -> pa.Table:
    before, after = (next_to[c][0].as_py() for c in ("before", "after"))
    return part_nodes(rows["part"][0].as_py(), *(rows[c].to_pylist() for c in ("conv_id", "path", "words")), before, after)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces (node, text) of every node, one after another; they arrive in order and are not kept."""
    node = digest = None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for of, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if of != node:
                if node is not None:
                    yield done()
                node, digest = of, hashlib.sha256(text)
            else:
                digest.update(b"," + text)
    if node is not None:
        yield done()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path and the words of each turn, sorted over all tasks and cut into numbered parts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.struct(
        "turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("hash"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # nulls are not collected, so a conversation without turns gets an empty list
    by_id = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = by_id.select("conv_id", F.unhex(F.array_join("said.hash", "")).alias("path"), F.col("said.words").alias("words"))
    paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    place = F.monotonically_increasing_id()  # the number of the task, then 33 bits that count its rows
    return stored(paths.select("*", place.alias("place")), "conversation-paths").select(
        "conv_id", "path", "words", F.shiftright("place", 33).alias("task"), F.shiftright("place", PART_BITS).alias("part")
    )


def _neighbours(paths: DataFrame) -> DataFrame:
    """The last path before each part and the first one after it."""
    first, last = F.min("path").alias("first"), F.max("path").alias("last")
    parts = paths.groupBy("task", "part").agg(first, last)
    tasks = paths.groupBy("task").agg(first, last)  # one row for each task that sorted paths

    def beside(of: str, window) -> list[Column]:
        return [F.lag("last").over(window).alias(f"{of}_before"), F.lead("first").over(window).alias(f"{of}_after")]

    parts = parts.select("task", "part", *beside("part", Window.partitionBy("task").orderBy("part")))
    tasks = tasks.select("task", *beside("task", Window.orderBy("task")))
    return parts.join(tasks, "task").select(F.col("part").alias("beside"), *[F.coalesce(f"part_{s}", f"task_{s}").alias(s) for s in ("before", "after")])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of ``turns`` (conv_id, turn, role, text).

    A conversation is its turns in order of ``turn``, null first; turns that tie are ordered by role,
    then by a hash of the text. Null roles and texts are empty. Every row is a turn, repeated rows
    too; rows without a conv_id are ignored, as are other columns. ``conversations`` (conv_id) may
    name conversations that count although they have no turn. Without any conversation there is
    no node, not even a root.

    Returns for each node ``conv_id`` (its smallest member), ``depth`` (turns), ``parent_conv_id``
    (null for the root), ``n_convs`` (members: conversations that begin with it), ``n_children``,
    ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (words that need not be read
    again at or below it, when shared beginnings are read once) and ``ends_sha256`` (of the sorted,
    comma-joined ids of the conversations that end here). The hashes of one conversation's turns
    (16 bytes each) must fit into a task.
    """
    paths = _paths(turns, conversations)
    beside = _neighbours(paths)
    pieces = paths.select("part", "conv_id", "path", "words").groupBy("part").cogroup(beside.groupBy("beside")).applyInArrow(_piece, _NODE_SQL)
    pieces = stored(pieces, "trie-pieces")

    border = pieces.filter("border")
    ends = border.filter("ends is not null").repartition("node").sortWithinPartitions("node", "part")
    ends = ends.select("node", "ends").mapInArrow(_digests, "node binary, ends_sha256 string")
    whole = border.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS]).join(ends, "node", "left")
    whole = whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    whole = stored(border.select("part", "node").join(whole, "node"), "trie-borders")

    own = whole.select("part", "node", F.struct("conv_id", *_SUMS, "ends_sha256").alias("own"))
    above = whole.select("part", F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nodes = pieces.filter("new").join(own, ["part", "node"], "left").join(above, ["part", "parent"], "left")
    full = lambda name: F.coalesce(F.col("own")[name], F.col(name)).alias(name)
    return nodes.select(
        full("conv_id"), "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *map(full, _SUMS), full("ends_sha256")
    )
