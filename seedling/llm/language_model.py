"""Language-model scoring: how probable is each document's text, given a corpus?

Two scores are computed for every text, both as log10 probabilities of its lower-cased
words followed by one end token:

* the *base* score takes each token on its own, by its count in the training documents;
* the *model* score predicts each word from the words before it, the document's topic and
  the word's count, with an online logistic mix of hashed-context predictors (see ``word_mixing``).

Words that never occur in training are one outcome to the base score. The model gives them
together the share that words seen only once have in training (the Good-Turing estimate), and
then spells each of them bit by bit (see ``mixing``), so its score is that of the whole text.

Training and scoring are one pass over the texts each. Training reduces every task's words
to distinct counts and a model of fixed size; both are merged by key. Scoring asks for the
counts of each block's distinct words, so the vocabulary is never held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.llm.exchange import ANSWER_SCHEMA, BLOCK_BYTES, ask_rows, block_of, blocked, range_pieces, stored, totals_of
from seedling.llm.mixing import Mixer, spelled
from seedling.llm.word_mixing import WordMixer, code_of
from seedling.llm.words import Words, words_of
from seedling.sources.tables import read_table

#: The token after the last word of every text. Hashes of words are mixed differently.
END_KEY = np.uint64(0x7C3A_51B6_90D2_EF48)
#: Texts are learned in slices, each predicted from those before it: a small one first, then larger ones.
FIRST_SLICE, COUNTS_SLICE = 1 << 16, 8 << 20
MODEL_PARTS = 16
TOPICS = 32
#: Counts are added up as doubles, which are exact up to here.
MAX_COUNT = 1 << 53

_LEARNED = pa.schema([("kind", pa.int32()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_LEARNED_SQL = "kind int, part long, keys binary, counts binary"
VOCABULARY, BIT_COUNTS, WEIGHTS, REFINED, WORD_COUNTS = range(5)

_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"


@dataclass
class Tokens:
    """The tokens of a slice of texts in order: the words of each text, then its end.

    ``keys`` are the hashes of the distinct tokens: sorted words, then the end. Every token has its
    ``kind`` (an index of ``keys``), ``text`` and ``topic``.
    """

    keys: np.ndarray
    kind: np.ndarray
    text: np.ndarray
    topic: np.ndarray
    words: Words

    def spelled(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbols, their places and topics that spell the given tokens (by position); an end is an empty word."""
        at = tokens - self.text[tokens]  # among the words alone
        is_end = self.kind[tokens] == len(self.keys) - 1
        start = np.where(is_end, 0, np.r_[self.words.start, 0][at])
        end = np.where(is_end, 0, np.r_[self.words.end, 0][at])
        return *spelled(self.words.data, start, end), np.repeat(self.topic[tokens], end - start + 1)


def tokens_of(words: Words) -> Tokens:
    hashes, index = np.unique(words.hash, return_inverse=True)
    types, text = len(hashes) + 1, words.text_of()
    # a text's topic: its most frequent word (the smallest hash among equals), folded into a few values
    pairs, times = np.unique(text * types + index, return_counts=True)
    best = np.lexsort((pairs, -times, pairs // types))
    owner = pairs[best] // types
    first = np.ones(len(best), bool)
    first[1:] = owner[1:] != owner[:-1]
    topic = np.zeros(words.texts, np.int64)
    topic[owner[first]] = hashes[pairs[best][first] % types] % np.uint64(TOPICS)

    kind = np.insert(index, words.bounds[1:], types - 1)
    text = np.repeat(np.arange(words.texts), np.diff(words.bounds) + 1)
    return Tokens(np.r_[hashes, END_KEY], kind, text, topic[text], words)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    size = FIRST_SLICE
    for batch in batches:
        texts = batch.column(0)
        while len(texts):
            words = next(words_of(texts, lower=True, slice_bytes=size))
            yield words
            texts, size = texts.slice(words.texts), min(4 * size, COUNTS_SLICE)


def _learn(batches: Iterator[pa.RecordBatch], range_bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct word counts of each slice of training texts, then the task's models of words and of their spelling."""
    mixer, speller, learned, seen = WordMixer(), Mixer(), 0, np.zeros(0, np.uint64)

    def rows(kind: int, parts, keys, counts) -> pa.RecordBatch:
        columns = [[kind] * len(parts), parts, keys, counts]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _LEARNED.types, strict=True)], schema=_LEARNED)

    for words in _slices(batches):
        found = tokens_of(words)
        mixer.learn(found.keys[found.kind], found.topic, END_KEY)
        # unknown words are spelled like words that were new once
        somewhere = np.zeros(len(found.keys), np.int64)
        somewhere[found.kind] = np.arange(len(found.kind))
        new = ~np.isin(found.keys, seen, assume_unique=True)
        speller.learn(*found.spelled(somewhere[new]))
        seen = np.r_[seen, found.keys[new]]
        learned += len(found.kind)
        order = np.argsort(found.keys)
        keys, counts = found.keys[order], np.bincount(found.kind, minlength=len(order)).astype(np.uint32)[order]
        parts, pieces = range_pieces(keys, range_bits)
        yield rows(VOCABULARY, parts, *([v[a:b].tobytes() for a, b in pieces] for v in (keys, counts)))
    if learned:
        for kind, numbers in ((WORD_COUNTS, mixer.counts), (BIT_COUNTS, speller.counts.astype(np.float64).ravel())):
            yield rows(kind, range(MODEL_PARTS), [None] * MODEL_PARTS, [c.tobytes() for c in np.array_split(numbers, MODEL_PARTS)])
        weighted = [np.r_[m.weights.ravel() * learned, learned].tobytes() for m in (mixer, speller)]
        yield rows(WEIGHTS, [0, 1], [None] * 2, weighted)
        yield rows(REFINED, [0], [None], [speller.refined.ravel().tobytes()])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what all tasks learned about one part of the vocabulary or of the model."""
    kind = part = total = None
    keys, counts = [], []
    for batch in batches:
        for kind, part, key, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if kind == VOCABULARY:
                keys.append(np.frombuffer(key, np.uint64))
                counts.append(np.frombuffer(count, np.uint32))
            else:
                now = np.frombuffer(count, np.uint32 if kind == WORD_COUNTS else np.float64).astype(np.float64)
                total = now if total is None else total + now
    if kind == VOCABULARY:
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(where, np.concatenate(counts), len(found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([[kind], [part], [found.tobytes()], [sums.tobytes()]], _LEARNED.types, strict=True)],
            schema=_LEARNED,
        )
    elif kind is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([[kind], [part], [None], [total.tobytes()]], _LEARNED.types, strict=True)], schema=_LEARNED
        )


def _size_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [np.frombuffer(c.as_py()) for c in batch.column(0)]
        sizes = {"tokens": [int(s.sum()) for s in sums], "types": [len(s) for s in sums], "once": [int((s == 1).sum()) for s in sums]}
        yield pa.RecordBatch.from_pydict(sizes)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, learn), learning from the rows where ``learn`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte`` of the model
    (null for empty texts). Null texts count as empty: they hold only the end token. Rows are
    scored one by one, repeated rows too. Without any training row all tokens are unknown.
    """
    # a word is scored once in each block, so larger ones save work
    parts = blocked(docs, block_bytes=2 * BLOCK_BYTES)
    bits = parts.range_bits
    learned = docs.filter("learn").select("text").mapInArrow(lambda batches: _learn(batches, bits), _LEARNED_SQL)
    learned = stored(learned.groupBy("kind", "part").applyInArrow(_merge, _LEARNED_SQL), "language-model")
    vocabulary = learned.filter(F.col("kind") == VOCABULARY)
    sizes = vocabulary.select("counts").mapInArrow(_size_of, "tokens long, types long, once long")
    tokens, types, once = (x or 0 for x in sizes.agg(F.sum("tokens"), F.sum("types"), F.sum("once")).first())
    unknown = (once + 1) / (tokens + 2)
    mixer, speller = _models(learned.filter(F.col("kind") != VOCABULARY))
    shared = docs.sparkSession.sparkContext.broadcast((mixer.scorer(), speller.scorer()))

    def whole(rows: pa.Table) -> Words:
        return next(words_of(rows["text"], lower=True, slice_bytes=1 << 62))

    def ask(rows: pa.Table) -> pa.RecordBatch:
        return ask_rows(block_of(rows), np.unique(np.r_[whole(rows).hash, END_KEY]), None, bits)

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        """Counts of the asked words in one range of the vocabulary."""
        keys = np.frombuffer(known["keys"][0].as_py(), np.uint64) if known.num_rows else np.zeros(0, np.uint64)
        counts = np.r_[np.frombuffer(known["counts"][0].as_py()) if known.num_rows else np.zeros(0), 0]
        keys = np.r_[keys, np.uint64(MAX_COUNT)]
        found = []
        for sent in asked["keys"]:
            sent = np.frombuffer(sent.as_py(), np.uint64)
            at = np.minimum(np.searchsorted(keys[:-1], sent), len(keys) - 1)
            found.append(np.where(keys[at] == sent, counts[at], 0).astype(np.min_scalar_type(MAX_COUNT)).tobytes())
        return pa.table({"block": asked["block"], "range": asked["range"], "kind": asked["kind"], "totals": pa.array(found, pa.binary())})

    def finish(rows: pa.Table, found: pa.Table) -> pa.Table:
        words = whole(rows)
        here = tokens_of(words)
        order = np.argsort(here.keys)
        counts = np.zeros(len(order))
        counts[order] = totals_of(found, MAX_COUNT)
        counts = counts[here.kind]
        known = counts > 0
        mixer, speller = shared.value
        hashes = here.keys[here.kind]
        # the chance of the word's code, shared by all words of this code as they occur in training
        score = np.log10(1 - unknown) + mixer.log10(hashes, here.topic, END_KEY)
        score[known] += np.log10(counts[known] / mixer.same_code[code_of(hashes[known])])
        new = np.flatnonzero(~known)
        _, where, which = np.unique(here.kind[new] * TOPICS + here.topic[new], return_index=True, return_inverse=True)
        score[new] = np.log10(unknown) + speller.log10(*here.spelled(new[where]), len(where))[which]
        by_token = {"n_known": known, "base_score": np.log10((counts + 1) / (tokens + types + 1)), "score": score}
        out = {"doc_id": rows["doc_id"], "n_tokens": np.diff(words.bounds) + 1}
        for name, value in by_token.items():
            out[name] = np.bincount(here.text, value, words.texts)
        out["n_known"] = out["n_known"].astype(np.int64)
        out["score"] -= np.log10(TOPICS)  # for naming the topic
        size = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in rows["text"]])
        out["bits_per_byte"] = pa.array(-out["score"] * np.log2(10) / np.maximum(size, 1), mask=size == 0)
        return pa.table(out)

    asked = parts.ask(ask)
    known = vocabulary.select(F.col("part").alias("range"), "keys", "counts")
    answered = asked.groupBy("range").cogroup(known.groupBy("range")).applyInArrow(look_up, ANSWER_SCHEMA)
    return parts.with_answers(answered, finish, _SCORES).withColumn("train_tokens", F.lit(tokens).cast("long"))


def _models(learned: DataFrame) -> tuple[WordMixer, Mixer]:
    """The merged models of words and of their spelling; their size does not depend on the corpus."""
    mixer, speller = WordMixer(), Mixer()
    found = {(r["kind"], r["part"]): np.frombuffer(r["counts"]) for r in learned.collect()}
    if found:
        for part, (model, kind) in enumerate(((mixer, WORD_COUNTS), (speller, BIT_COUNTS))):
            model.counts = np.concatenate([found[kind, p] for p in range(MODEL_PARTS)]).reshape(model.counts.shape)
            weights = found[WEIGHTS, part]
            model.weights = (weights[:-1] / weights[-1]).reshape(model.weights.shape)
        speller.refined = found[REFINED, 0].reshape(speller.refined.shape)
    return mixer, speller


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs.withColumn("learn", ~held_out)).withColumn("held_out", held_out)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
