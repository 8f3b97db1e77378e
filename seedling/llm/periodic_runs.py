"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words in which words one period apart are identical, with at
least four periods and six words, that neither neighbour extends. Generated or scraped text that is
stuck in a loop holds such runs; collapsing a run keeps its first period.

For a period p, words that equal the word p later form a stretch of at least 3p places inside every
such run. It is therefore enough to look at every 3p-th place, for each p: a harmonic grid, some
three places for each word of the text over all periods. Where the two words agree, a grammar of
the text (see ``grammar``) tells how far the agreement reaches in both directions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seedling.llm.grammar import Grammar
from seedling.llm.words import Words, words_of

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Places compared at once.
LOT = 1 << 20

_RUNS = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_runs", pa.int64()),
    *[(name, pa.int64()) for name in ("start", "length", "period", "exponent_milli")],
    ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string()), ("collapsed", pa.string()),
])
_RUNS_SQL = (
    "doc_id long, n_words long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string, collapsed string"
)


def least_length(period: int | np.ndarray) -> int | np.ndarray:
    return np.maximum(LEAST_WORDS, LEAST_PERIODS * period)


def _grid(codes: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grid that agree with the word one period later, and their periods, in bounded lots."""
    places, periods, held = [], [], 0
    for p in range(1, longest // LEAST_PERIODS + 1):
        step = int(least_length(p)) - p
        at = np.flatnonzero(codes[: len(codes) - p : step] == codes[p::step]) * step
        at = at[text[at] == text[at + p]]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), p))
            held += len(at)
        if held > LOT:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (in the slice), length and smallest period of every run, by first word, then period."""
    codes, text = words.hash, words.text_of()
    longest = int(np.diff(words.bounds).max(initial=0))
    found, forward, backward = [np.zeros((3, 0), np.int64)], None, None
    for at, period in _grid(codes, text, longest) if longest >= LEAST_WORDS else ():
        if forward is None:
            forward = Grammar.of(codes)
            backward = forward.mirrored()
        low, high = words.bounds[text[at]], words.bounds[text[at] + 1]
        after = np.minimum(forward.common(at, at + period), high - at - period)
        before = np.minimum(backward.common(len(codes) - at - period, len(codes) - at), at - low)
        run = np.stack([at - before, before + period + after, period])
        found.append(np.unique(run[:, run[1] >= least_length(period)], axis=1))
    # a run also has the multiples of its period: the smallest one counts
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    start, length, period = runs[:, new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text")):
            start, length, period = runs_of(words)
            text = words.text_of()[start]
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.subtract.at(change, start + length, 1)
            kept = words.joined(np.cumsum(change[:-1]) == 0)

            count = np.bincount(text, minlength=words.texts)
            # equal fractions give equal quotients, and different ones of texts under 2**26 words different ones
            best = np.lexsort((period, start, -(length / period), text))[np.cumsum(count)[count > 0] - count[count > 0]]
            of_text = np.zeros((4, words.texts), np.int64)
            local = start - words.bounds[text]
            of_text[:, count > 0] = local[best], length[best], period[best], 1000 * length[best] // period[best]
            lines = [f"{s},{n},{p}\n" for s, n, p in zip(local.tolist(), length.tolist(), period.tolist(), strict=True)]
            ends = np.cumsum(count)
            listed = [hashlib.sha256("".join(lines[e - n : e]).encode()).hexdigest() for e, n in zip(ends.tolist(), count.tolist(), strict=True)]
            columns = [
                batch.column("doc_id").slice(words.first_text, words.texts), np.diff(words.bounds), count,
                *[pa.array(c, mask=count == 0) for c in of_text],
                listed, [hashlib.sha256(k).hexdigest() for k in kept], pa.array(kept, pa.binary()).cast(pa.string()),
            ]
            columns = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, _RUNS.types, strict=True)]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, _RUNS.types, strict=True)], schema=_RUNS)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every row of ``docs`` (doc_id, text) and collapse each to its first period.

    Returns ``doc_id``, ``n_words``, ``n_runs``; for the run with the most periods (then the first,
    then the one with the smallest period) ``start`` (number of its first word, from 0), ``length``, ``period`` and
    ``exponent_milli`` (thousandths of periods, rounded down), null without any run; ``runs_sha256``
    of a line ``start,length,period`` for every run; and the ``collapsed`` text, its words joined by
    one space, with its digest ``collapsed_sha256``. Null and empty texts have no words and no runs.
    Each row counts on its own, repeated rows too; other columns are ignored. An empty table gives
    an empty table. A text must fit into a task some hundred times over.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapsed, _RUNS_SQL)
