"""Quality classifier: kernel ridge regression on document statistics, calibrated.

Every document becomes a few numbers about its whole text: sizes, shares of kinds of
characters, repetition. Random Fourier features approximate a Gaussian kernel over them, so
that a linear fit can follow curved boundaries. The fit needs only sums over the labelled
rows, which every partition adds up on its own; isotonic regression on binned scores then
turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.llm.exchange import added_up, stored
from seedling.llm.words import Words, words_of
from seedling.sources.tables import read_table

KERNEL_FEATURES = 256
RIDGE = 3.0
BINS = 200
THRESHOLD = 0.3
PARTS = 16

_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate(
    (range(65, 91), range(97, 123), range(48, 58), b".,;:?'\"()-", [9, 11, 12, 13, 32], [10], range(128, 256)), 1
):
    _KINDS[list(_bytes)] = _kind
#: Kind 0 are the other ASCII characters: symbols and control characters.


def statistics(words: Words, bounds: np.ndarray) -> np.ndarray:
    """A row of numbers for each text of the slice, whose byte ranges are ``bounds``."""

    def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1)
        np.cumsum(values, out=sums[1:])
        return np.diff(sums[edges])

    size, count = np.diff(bounds), np.diff(words.bounds)
    characters, tokens = np.maximum(size, 1), np.maximum(count, 1)
    kinds = _KINDS[words.data]
    shares = [per_text(kinds == k, bounds) / characters for k in range(8)]
    length = words.end - words.start
    text = words.text_of()
    repeats = np.zeros(len(words.hash), bool)
    repeats[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words.hash, text))
    first = np.ones(len(order), bool)
    first[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (text[order][1:] != text[order][:-1])
    last = kinds[words.end - 1] if len(length) else np.zeros(0, np.uint8)
    columns = [
        np.log1p(size),
        np.log1p(count),
        *shares,
        per_text(length, words.bounds) / tokens,
        per_text(length <= 3, words.bounds) / tokens,
        per_text(repeats, words.bounds) / tokens,
        per_text(first, words.bounds) / np.sqrt(tokens),
        per_text(first, words.bounds) / tokens,
        per_text(last == 0, words.bounds) / tokens,
        per_text(length == 1, words.bounds) / tokens,
    ]
    return np.stack(columns, axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for words in words_of(batch.column("text")):
            found.append(statistics(words, words.text_bytes))
        rows = np.concatenate(found) if found else np.zeros((0, 1))
        column = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], names=["doc_id", "numbers"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``numbers`` for every row of ``docs`` (doc_id, text); null texts count as empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_describe, "doc_id long, numbers array<double>")


@dataclass
class KernelRidge:
    """Standardisation, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def features(self, numbers: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        width = numbers.shape[1]
        points = np.clip((numbers - self.mean) / self.spread, -6, 6)
        angles = points @ random.normal(scale=1 / np.sqrt(width), size=(width, KERNEL_FEATURES))
        waves = np.cos(angles + random.uniform(0, 2 * np.pi, KERNEL_FEATURES)) * np.sqrt(2 / KERNEL_FEATURES)
        return np.hstack([waves, np.ones((len(numbers), 1))])

    def bins(self, numbers: np.ndarray) -> np.ndarray:
        raw = self.features(numbers) @ self.weights
        return np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1)

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; within a step of the curve, higher raw scores stay a little higher."""
        place = self.bins(numbers)
        return np.clip(0.999 * self.curve[place.astype(int)] + 0.001 * place / BINS, 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _sums(rows: DataFrame, of_batch, fixed: int = PARTS) -> np.ndarray:
    """The sum of ``of_batch(numbers, labels)`` over all rows, added up by partition and then in parts."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = of_batch(_matrix(batch.column("numbers")), np.asarray(batch.column("label"), float))
                total = found if total is None else total + found
        if total is not None:
            pieces = [p.tobytes() for p in np.array_split(total, fixed)]
            yield pa.RecordBatch.from_pydict({"part": list(range(fixed)), "numbers": pieces})

    found = added_up(rows.select("numbers", "label").mapInArrow(partition, "part long, numbers binary"))
    return np.concatenate([found[part] for part in range(fixed)]) if found else np.zeros(0)


def isotonic(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing curve closest to the hit rates of consecutive bins; empty bins take their neighbours' level."""
    levels: list[list[float]] = []
    for hit, n in zip(hits, rows, strict=True):
        levels.append([hit, n, 1])
        while len(levels) > 1 and (levels[-1][1] == 0 or levels[-2][1] == 0 or levels[-2][0] / levels[-2][1] >= levels[-1][0] / levels[-1][1]):
            hit, n, bins = levels.pop()
            levels[-1] = [levels[-1][0] + hit, levels[-1][1] + n, levels[-1][2] + bins]
    # no score is certain, and drawing all levels to the middle alike keeps their order
    caution = 1 / (rows.sum() + 1)
    return np.concatenate([np.full(int(bins), (1 - caution) * hit / max(n, 1) + caution / 2) for hit, n, bins in levels])


def fit(labelled: DataFrame) -> KernelRidge | None:
    """Fit on all rows (numbers, label 0 or 1); nothing to fit without rows."""
    moments = _sums(labelled, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)]))
    if not len(moments):
        return None
    n, width = moments[0], (len(moments) - 1) // 2
    mean = moments[1 : width + 1] / n
    spread = np.sqrt(np.maximum(moments[width + 1 :] / n - mean**2, 1e-12))
    model = KernelRidge(mean, spread, np.zeros(0), np.zeros(0))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    size = KERNEL_FEATURES + 1
    sums = _sums(labelled, equations)
    penalty = RIDGE * np.eye(size)
    penalty[-1, -1] = 1e-6  # the constant is free
    fitted = KernelRidge(mean, spread, np.linalg.solve(sums[: size**2].reshape(size, size) + penalty, sums[size**2 :]), np.zeros(0))

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        place = fitted.bins(x).astype(int)
        return np.concatenate([np.bincount(place, y, BINS), np.bincount(place, minlength=BINS)])

    counts = _sums(labelled, binned)
    fitted.curve = isotonic(counts[:BINS], counts[BINS:])
    return fitted


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A quality ``score`` from 0 to 1 for every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, quality).

    Only statistics of the text enter the score. ``predicted`` is 1 from a score of 0.3 on. Labels
    that are null teach nothing; if a doc_id has several, the best counts. Without any label
    the score is 0.5. Null and empty texts are scored as texts of size zero; repeated rows are
    scored alike.
    """
    described = stored(document_statistics(docs), "document-statistics")
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = described.sparkSession.sparkContext.broadcast(fit(described.join(known, "doc_id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch.column("numbers"))
            scores = model.value.scores(numbers) if model.value and len(numbers) else np.full(len(numbers), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = described.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out(doc_id: str = "doc_id"):
    """One document in five is never learned from: those whose id has a checksum divisible by five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from the ``labels`` that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    scores = quality_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
