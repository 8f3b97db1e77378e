"""Substring deduplication: remove every passage that occurs more than once in a corpus.

A window is a fixed number of consecutive words of one document. Words covered by a
window that starts anywhere else too, in the same document or another, are removed.

Grouping all windows exactly would shuffle one key per word of the corpus. A count-min
sketch keeps most of them out: every window is represented by its *anchor*, the
smallest hash among the short word groups inside it, which neighbouring windows share
and which equal windows have in common. Each block of documents sketches its anchors in
a few rows of counters; merged over all blocks, the smallest counter of an anchor never
underestimates how often its windows occur. Only windows whose anchor is estimated to
occur twice are then grouped exactly, so no repeated window is lost and no unique one
is removed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.llm.exchange import ASK_SCHEMA, answers, ask_rows, block_of, blocked, totals_of
from seedling.llm.words import Words, mix, words_of
from seedling.sources.tables import read_table

WINDOW = 35
ANCHOR = 8
SKETCH_ROWS = 2
COUNTERS_PER_BYTE = 0.25

_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"
_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the anchor of each (an index), and the anchors' hashes.

    Two windows of the same words pick their anchor at the same offset, hence at two
    different places of the corpus.
    """
    starts = np.flatnonzero(words.fits(window))
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    groups = words.sequences(anchor)
    bits = np.uint64(max(20, len(groups).bit_length()))
    smallest = (groups >> bits << bits) | np.arange(len(groups), dtype=np.uint64)
    width, span = 1, window - anchor + 1
    while 2 * width <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if width < span:
        smallest = np.minimum(smallest[: width - span], smallest[span - width :])
    place = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[starts]
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    return starts, np.cumsum(new) - 1, groups[place[new]]


def _counters(hashes: np.ndarray, width_bits: int) -> np.ndarray:
    """The counter of each hash in each row of the sketch; the top bit names the row."""
    low = np.uint64(63 - width_bits)
    return np.stack(
        [(mix(hashes + np.uint64(row)) >> np.uint64(1) >> low << low) | np.uint64(row << 63) for row in range(SKETCH_ROWS)]
    )


def _grouped(keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each distinct key begins in it, and how often each occurs."""
    order = np.lexsort((checks, keys))
    keys, checks = keys[order], checks[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    first = np.flatnonzero(new)
    return order, first, np.diff(np.r_[first, len(keys)])


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the words of repeated windows.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one
    space). Every row counts as a document of its own, so a row that is delivered twice loses
    all its windows. Null and empty texts have no words; texts shorter than a window lose
    nothing. Other columns are ignored. An empty table gives an empty table.
    """
    anchor = min(ANCHOR, window)
    parts = blocked(docs)
    bits = parts.range_bits
    width_bits = min(31 + bits, max(10, math.ceil(math.log2(max(1, parts.total_bytes * COUNTERS_PER_BYTE)))))

    def anchored(rows: pa.Table) -> list[tuple]:
        return [(words, *anchors(words, window, anchor)) for words in words_of(rows["text"])]

    def sketch(rows: pa.Table) -> pa.RecordBatch:
        hashes = np.concatenate([found for *_, found in anchored(rows)])
        used, counts = np.unique(_counters(hashes, width_bits), return_counts=True)
        return ask_rows(block_of(rows), used, counts.astype(np.uint32), bits, short=True)

    def candidates(rows: pa.Table, found: pa.Table) -> tuple[list[tuple[Words, np.ndarray]], np.ndarray, np.ndarray]:
        """Each slice of words with its windows that may be repeated, and all those windows' keys."""
        slices = anchored(rows)
        counters = _counters(np.concatenate([x[-1] for x in slices]), width_bits)
        used, where = np.unique(counters, return_inverse=True)
        estimate = totals_of(found, 2)[where.reshape(counters.shape)].min(axis=0)
        out, keys, checks, at = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], 0
        for words, starts, anchor_of, hashes in slices:
            if len(starts):
                starts = starts[estimate[at : at + len(hashes)][anchor_of] > 1]
                keys.append(words.sequences(window)[starts])
                checks.append(words.sequences(window, 1)[starts])
            at += len(hashes)
            out.append((words, starts))
        return out, np.concatenate(keys), (np.concatenate(checks) >> np.uint64(32)).astype(np.uint32)

    def exact(rows: pa.Table, found: pa.Table) -> pa.Table:
        _, keys, checks = candidates(rows, found)
        order, first, counts = _grouped(keys, checks)
        one = order[first]
        batch = ask_rows(block_of(rows), keys[one], counts.astype(np.uint32), bits, checks[one], kind=1)
        return pa.Table.from_batches([batch])

    def finish(rows: pa.Table, found: pa.Table) -> pa.Table:
        slices, keys, checks = candidates(rows, found)
        order, _, counts = _grouped(keys, checks)
        repeated = np.zeros(len(keys), bool)
        repeated[order] = np.repeat(totals_of(found, 2, kind=1) > 1, counts)
        n_words, n_removed, texts, at = [], [], [], 0
        for words, starts in slices:
            hit = starts[repeated[at : at + len(starts)]]
            at += len(starts)
            removed = covered(hit, window, len(words.hash))
            n_words.append(np.diff(words.bounds))
            n_removed.append(np.diff(np.r_[0, np.cumsum(removed)][words.bounds]))
            texts += words.joined(~removed)
        columns = [rows["doc_id"], np.concatenate(n_words), np.concatenate(n_removed), pa.array(texts, pa.binary())]
        return pa.Table.from_arrays([pc.cast(c, t) if isinstance(c, pa.ChunkedArray | pa.Array) else pa.array(c, t)
                                     for c, t in zip(columns, _OUT.types, strict=True)], schema=_OUT)

    estimates = answers(parts.ask(sketch), most=2, short=True)
    counts = answers(parts.with_answers(estimates, exact, ASK_SCHEMA), most=2)
    return parts.with_answers(estimates.unionByName(counts), finish, _SCHEMA)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the runs of ``length`` words that begin at ``starts``."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change)[:n] > 0


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without repeated 35-word windows: word counts and the digest of what is kept."""
    kept = remove_repeated_windows(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
