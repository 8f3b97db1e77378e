"""Toxicity classifier: a chain of linear models over the words of whole texts.

Judgements are predicted one after another. Each model sees which telling words a text holds
and how likely the earlier judgements are; while training, those likelihoods come from models
that have not seen the text (out-of-fold), so later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.llm.words import PUNCTUATION, words_of
from seedling.sources.tables import read_table

#: At most this many labelled texts are learned from.
SAMPLE = 20_000
SLOT_BITS = 20
TELLING_WORDS = 400
FOLDS = 5
RARE = 4


def word_slots(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct word slots (hashed words without punctuation, lower-cased) of each text."""
    for words in words_of(texts, lower=True, separator=PUNCTUATION):
        slots = (words.hash >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield np.unique(slots[a:b])


@dataclass
class Link:
    """One model of the chain: telling slots, their weights, weights of earlier judgements, a constant and a threshold."""

    slots: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float
    threshold: float = 0.5

    def chance(self, held: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(held @ self.weights + earlier @ self.earlier + self.constant, -30, 30)))


def _holds(slots: np.ndarray, text: np.ndarray, texts: int, wanted: np.ndarray) -> np.ndarray:
    """Which texts hold which of the sorted ``wanted`` slots."""
    out = np.zeros((texts, len(wanted)), np.float32)
    if len(wanted):
        at = np.minimum(np.searchsorted(wanted, slots), len(wanted) - 1)
        found = wanted[at] == slots
        out[text[found], at[found]] = 1
    return out


def _fit_link(slots: np.ndarray, text: np.ndarray, labels: np.ndarray, earlier: np.ndarray) -> Link:
    """Ridge-penalised logistic regression on the slots that differ most between the labels."""
    yes, no = (np.bincount(slots[labels[text] == y], minlength=1 << SLOT_BITS).astype(float) for y in (1, 0))
    all_yes, all_no = max(1, labels.sum()), max(1, (1 - labels).sum())
    share = (yes + no) / (all_yes + all_no)
    apart = (yes / all_yes - no / all_no) / np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / all_yes + 1 / all_no))
    apart[yes + no < RARE] = 0
    telling = np.sort(np.argsort(-np.abs(apart), kind="stable")[:TELLING_WORDS])
    telling = telling[apart[telling] != 0]
    x = np.hstack([_holds(slots, text, len(labels), telling), earlier, np.ones((len(labels), 1))]).astype(np.float32)
    weights, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, 1.0), 1e-6]
    for _ in range(12):  # Newton steps
        chance = 1 / (1 + np.exp(-np.clip(x @ weights.astype(np.float32), -30, 30)))
        slope = x.T @ (labels - chance).astype(np.float32) - penalty * weights
        bend = (x * (chance * (1 - chance) + 1e-6)[:, None].astype(np.float32)).T @ x + np.diag(penalty)
        weights += np.linalg.solve(bend, slope)
    n = len(telling)
    return Link(telling, weights[:n], weights[n:-1], float(weights[-1]))


def fit_chain(texts: list[np.ndarray], labels: np.ndarray) -> list[Link]:
    """One link for each column of 0/1 ``labels``, in order."""
    text, slots = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    earlier, chain = np.zeros((len(texts), 0)), []
    fold = np.random.default_rng(5).permutation(len(texts)) % FOLDS
    for column in labels.T:
        out_of_fold = np.zeros(len(texts))
        for one in range(FOLDS):
            learn, number = fold != one, np.cumsum(fold != one) - 1
            inside = learn[text]
            link = _fit_link(slots[inside], number[text[inside]], column[learn], earlier[learn])
            held = _holds(slots, text, len(texts), link.slots)
            out_of_fold[~learn] = link.chance(held[~learn], earlier[~learn])
        link = _fit_link(slots, text, column, earlier)
        link.threshold = _best_threshold(out_of_fold, column)
        chain.append(link)
        earlier = np.hstack([earlier, out_of_fold[:, None]])
    return chain


def _best_threshold(chance: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the best balance (F1) of found and false alarms."""
    order = np.argsort(-chance)
    hits = np.cumsum(labels[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(order) + 1) + max(1, labels.sum()))))
    following = chance[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((chance[order[best]] + following) / 2)


def toxicity_scores(docs: DataFrame, labels: DataFrame, judgements: list[str]) -> DataFrame:
    """Probabilities of each of the ``judgements`` (0/1 columns of ``labels``) for every row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``<judgement>_score`` for each and ``is_<judgement>``, chosen by the threshold
    that separates unseen labelled texts best. Learns from at most 20,000 labelled texts, picked by
    a hash of their id; labels with a null are left out. Null and empty texts hold no words and get
    the rate of such texts. Without labels all scores are 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.select("doc_id", *judgements).dropna().dropDuplicates(["doc_id"])
    picked = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array([s.astype(np.int32).tobytes() for s in word_slots(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), held, *batch.columns[2:]], names=["doc_id", "slots", *judgements])

    held = docs.join(picked, "doc_id").select("doc_id", "text", *(F.col(j).cast("double") for j in judgements))
    learned = held.mapInArrow(slots, "doc_id long, slots binary, " + ", ".join(f"{j} double" for j in judgements)).toPandas()
    learned = learned.sort_values("doc_id", kind="stable")
    chain = fit_chain([np.frombuffer(s, np.int32) for s in learned["slots"]], learned[judgements].to_numpy()) if len(learned) else []
    shared = spark.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.num_rows
            found = list(word_slots(batch.column("text")))
            text, slots = np.repeat(np.arange(texts), [len(f) for f in found]), np.concatenate([np.zeros(0, np.int64), *found])
            earlier, columns = np.zeros((texts, 0)), [batch.column("doc_id")]
            for link in shared.value:
                chance = link.chance(_holds(slots, text, texts, link.slots), earlier)
                earlier = np.hstack([earlier, chance[:, None]])
                columns += [pa.array(chance), pa.array(chance >= link.threshold)]
            for _ in range(len(judgements) - len(shared.value)):
                columns += [pa.array(np.zeros(texts)), pa.array(np.zeros(texts, bool))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", *(n for j in judgements for n in (f"{j}_score", f"is_{j}"))]
    return docs.mapInArrow(score, "doc_id long, " + ", ".join(f"{j}_score double, is_{j} boolean" for j in judgements))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` are toxic; how likely a text is junk informs the judgement."""
    labels = read_table(spark, folder, "labels").withColumn("junk", 1 - F.col("quality"))
    return toxicity_scores(read_table(spark, folder, "documents"), labels, ["junk", "toxic"])
