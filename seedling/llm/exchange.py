"""Asking a whole corpus about the keys of each document, without moving documents to keys.

Several text operators need a count over all documents for every key (window,
shingle, word) of every document. One row per key would shuffle the corpus many
times over, and a frequent key would flood one task. Instead documents are dealt
into blocks of a few megabytes, and

1. each block *asks* once for each of its distinct keys, as sorted binary arrays cut
   into ranges of the key space (``ask``);
2. each range adds up what all blocks sent and *answers* every block with one number
   per key it asked for (``answers``);
3. each block meets its answers again (``with_answers``).

A key that occurs in every document is sent once per block, so no task receives more
than its share. Blocks depend only on the rows themselves, so a lost task can be
recomputed anywhere, and Spark reuses one shuffle of the texts for all steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedling.session import run_folder

BLOCK_BYTES = 2 << 20
RANGE_BYTES = 8 << 20

ASK_SCHEMA = "range long, block long, kind int, keys binary, checks binary, counts binary"
ANSWER_SCHEMA = "block long, range long, kind int, totals binary"


@dataclass(frozen=True)
class Blocked:
    """Documents with a ``block`` column, and into how many ranges (a power of two) keys are cut."""

    frame: DataFrame
    blocks: int
    range_bits: int
    total_bytes: int

    def ask(self, of_block: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
        """What each block asks; ``of_block`` gets a block's rows and returns ``ask_rows``."""
        return self.frame.groupBy("block").applyInArrow(lambda rows: pa.Table.from_batches([of_block(rows)]), ASK_SCHEMA)

    def with_answers(self, answers: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``finish(rows, answers)`` for each block."""
        return (
            self.frame.groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(lambda rows, found: finish(rows, found), schema)
        )


_ASK = pa.schema(
    [("range", pa.int64()), ("block", pa.int64()), ("kind", pa.int32())]
    + [(name, pa.binary()) for name in ("keys", "checks", "counts")]
)
_ANSWER = pa.schema(
    [("block", pa.int64()), ("range", pa.int64()), ("kind", pa.int32()), ("totals", pa.binary())]
)


def blocked(docs: DataFrame, text: str = "text", key: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> Blocked:
    """Deal the rows into blocks of about ``block_bytes`` of text by a hash of the row."""
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    frame = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    return Blocked(frame, blocks, max(0, math.ceil(math.log2(max(1, total / RANGE_BYTES)))), total)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared checkpoint folder, and read from there."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def added_up(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sum the arrays (part long, numbers binary: doubles) of each part over all rows.

    Parts have a fixed number and size whatever the data, so the sums fit on the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = total = None
        for batch in batches:
            for part, numbers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = np.frombuffer(numbers) if total is None else total + np.frombuffer(numbers)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "numbers": [total.tobytes()]})

    summed = parts.groupBy("part").applyInArrow(add, "part long, numbers binary")
    return {row["part"]: np.frombuffer(row["numbers"]) for row in summed.collect()}


def block_of(rows: pa.Table) -> int:
    return rows["block"][0].as_py()


def range_pieces(keys: np.ndarray, range_bits: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The ranges that hold any of the sorted ``keys``, and the slice of keys in each."""
    firsts = np.arange(1, 1 << range_bits, dtype=np.uint64)
    if range_bits:
        firsts <<= np.uint64(64 - range_bits)
    cuts = np.r_[0, np.searchsorted(keys, firsts), len(keys)]
    full = np.flatnonzero(np.diff(cuts))
    return full, [(int(cuts[i]), int(cuts[i + 1])) for i in full]


def ask_rows(
    block: int,
    keys: np.ndarray,
    counts: np.ndarray | None,
    range_bits: int,
    checks: np.ndarray | None = None,
    short: bool = False,
    kind: int = 0,
) -> pa.RecordBatch:
    """One row per range for sorted distinct 64-bit ``keys``.

    ``checks`` are further 32 bits of each key (keys with equal 64 bits are then told apart).
    ``short`` sends only the 32 bits after those that name the range: enough where a rare
    collision may overestimate a total. ``counts`` of None stand for ones.
    """
    full, pieces = range_pieces(keys, range_bits)
    if short:
        keys = ((keys << np.uint64(range_bits)) >> np.uint64(32)).astype(np.uint32)
    cut = lambda values: [None if values is None else values[a:b].tobytes() for a, b in pieces]
    columns = [full, np.full(len(full), block), np.full(len(full), kind), cut(keys), cut(checks), cut(counts)]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _ASK, strict=True)], schema=_ASK
    )


def answers(asked: DataFrame, most: int, short: bool = False) -> DataFrame:
    """The total count of each asked key over all blocks, at most ``most``, in the order asked.

    Totals are bytes, or integers of 32 or 64 bits, as ``most`` needs.
    """
    key_type = np.uint32 if short else np.uint64
    total_type = np.min_scalar_type(most)

    def of_range(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k.as_py(), key_type) for k in rows["keys"]]
        sizes = [len(k) for k in sent]
        keys = np.concatenate(sent)
        counts = np.concatenate(
            [np.ones(n, np.uint32) if c.as_py() is None else np.frombuffer(c.as_py(), np.uint32)
             for n, c in zip(sizes, rows["counts"], strict=True)]
        )
        checked = rows["checks"][0].as_py() is not None
        if checked:
            checks = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in rows["checks"]])
            order = np.lexsort((checks, keys))
        else:
            order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        if checked:
            checks = checks[order]
            new[1:] |= checks[1:] != checks[:-1]
        first = np.flatnonzero(new)
        sums = np.minimum(np.add.reduceat(counts[order].astype(np.uint64), first), most).astype(total_type)
        totals = np.empty(len(keys), total_type)
        totals[order] = np.repeat(sums, np.diff(np.r_[first, len(keys)]))
        ends = np.cumsum(sizes)
        return pa.Table.from_arrays(
            [rows["block"], rows["range"], rows["kind"],
             pa.array([totals[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary())],
            schema=_ANSWER,
        )

    return asked.groupBy("range").applyInArrow(of_range, ANSWER_SCHEMA)


def totals_of(found: pa.Table, most: int, kind: int = 0) -> np.ndarray:
    """A block's answers as one array, aligned with the sorted keys it asked for."""
    rows = [
        (r.as_py(), t.as_py())
        for r, k, t in zip(found["range"], found["kind"], found["totals"], strict=True)
        if k.as_py() == kind
    ]
    return np.frombuffer(b"".join(t for _, t in sorted(rows)), np.min_scalar_type(most))
