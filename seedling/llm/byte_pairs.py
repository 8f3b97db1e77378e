"""Byte-pair encoding by speculation and verification, and decoding.

Merging pairs in their learned order is slow, so each distinct word is first cut greedily
into its longest vocabulary entries. Such a guess is right exactly when every two
neighbouring tokens would also be the encoding of their joined bytes. Neighbours repeat
over and over, so the pairs of many words are checked together and each distinct pair is
worked out once. Only words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedling.sources.tables import read_table

#: How texts are cut into words before byte pairs are merged.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: An encoder forgets what it has seen beyond so many words or pairs, and every longer word at once.
KNOWN_WORDS, KNOWN_PAIRS, LONG_WORD = 400_000, 1_000_000, 200
SLICE_CHARS = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Token bytes by id, ids by bytes, the rank of each merge, and special tokens."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]
    ids: dict[bytes, int] = field(init=False)

    def __post_init__(self):
        special = set(self.special.values())
        self.ids = {t: i for i, t in enumerate(self.tokens) if i not in special}

    @cached_property
    def encoder(self) -> Encoder:
        """One encoder for all tasks of a worker process, so that words stay known from task to task."""
        return Encoder(self)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, vocabulary = _byte_letters(), content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for text, i in vocabulary.items():
            tokens[i] = bytes(letters[c] for c in text)
        for text, i in special.items():
            tokens[i] = text.encode()
        merges = {}
        for rank, (a, b) in enumerate(content["model"]["merges"]):
            merges[vocabulary[a], vocabulary[b]] = rank, vocabulary[a + b]
        return cls(tokens, merges, special)


class Encoder:
    """Encodes texts; remembers words and pairs of tokens that it has seen.

    It holds the parts of the vocabulary but not the vocabulary itself, which may hold it: without
    a cycle, a worker process frees all of it as soon as its tasks need another broadcast.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.tokens = vocabulary.ids, vocabulary.tokens
        self.merges, self.special_ids = vocabulary.merges, vocabulary.special
        self.longest = max(map(len, vocabulary.ids))
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.ranks = {pair: rank for pair, (rank, _) in vocabulary.merges.items()}
        self.made = [token for _, token in vocabulary.merges.values()]
        self.words: dict[str, bytes] = {}
        self.compatible: dict[int, bool] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        cut = [self._cut(t) for t in texts]
        if len(self.words) > KNOWN_WORDS:
            self.words = {}
        if len(self.compatible) > KNOWN_PAIRS:
            self.compatible = {}
        new = list(set().union(*cut) - self.words.keys())
        self.words.update(zip(new, self._encode_words([w.encode() for w in new]), strict=True))
        for text, i in self.special_ids.items():
            self.words[text] = np.array([i], "<u4").tobytes()
        encoded = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > LONG_WORD:
                del self.words[word]
        return encoded

    def _cut(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return WORD.findall(text)
        parts = self.special.split(text)  # texts and special tokens in turn
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORD.findall(part))]

    def _guess(self, word: bytes) -> list[int]:
        ids, found, at = self.ids, [], 0
        while at < len(word):
            for end in range(min(len(word), at + self.longest), at, -1):
                if (token := ids.get(word[at:end])) is not None:
                    break
            found.append(token)
            at = end
        return found

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        guesses = [self._guess(w) for w in words]
        sizes = np.array([len(g) for g in guesses], np.int64)
        tokens = np.array([t for g in guesses for t in g], np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        inside = word[1:] == word[:-1]
        pairs, which = np.unique((tokens[:-1] << 32 | tokens[1:])[inside], return_inverse=True)
        fits = np.array([self._fits(p) for p in pairs.tolist()], bool)
        wrong = np.zeros(len(words), bool)
        wrong[word[1:][inside][~fits[which]]] = True
        guessed, ends = tokens.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        return [
            np.array(self.merge(w), "<u4").tobytes() if bad else guessed[a:b]
            for w, bad, a, b in zip(words, wrong.tolist(), [0, *ends], ends, strict=False)
        ]

    def _fits(self, pair: int) -> bool:
        """Whether two neighbouring tokens are what merging makes of their joined bytes."""
        if (known := self.compatible.get(pair)) is None:
            a, b = pair >> 32, pair & 0xFFFFFFFF
            joined = self.tokens[a] + self.tokens[b]
            known = self.compatible[pair] = self.merge(joined) == [a, b]
        return known

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: merge the neighbours of the lowest rank, leftmost first, while there are any."""
        ids, rank_of, made = self.ids, self.ranks.get, self.made
        tokens = [ids[word[i : i + 1]] for i in range(len(word))]
        if len(tokens) > 200:
            return self._merge_long(tokens)
        never = len(made)
        ranks = [rank_of(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            tokens[i : i + 2] = [made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), never)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same with a queue of merges, for words of any length."""
        import heapq

        merges, n = self.merges, len(tokens)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        queue = [(merges[p][0], i, *p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in merges]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = merges[a, b][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (pair := (tokens[x], tokens[y])) in merges:
                    heapq.heappush(queue, (merges[pair][0], x, *pair))
        return [t for t in tokens if t >= 0]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = vocabulary.encoder
    for batch in batches:
        texts, ids, low = [t or "" for t in batch.column("text").to_pylist()], [], 0
        while low < len(texts):
            high, size = low, 0
            while high < len(texts) and (high == low or size < SLICE_CHARS):
                size += len(texts[high])
                high += 1
            ids += encoder.encode(texts[low:high])
            low = high
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    token = vocabulary.tokens.__getitem__
    for batch in batches:
        texts = [
            b"".join(map(token, np.frombuffer(ids.as_buffer(), "<u4").tolist())).decode("utf-8", "replace")
            for ids in batch.column("ids")
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit token ids) of every row of ``docs`` (doc_id, text).

    Special tokens in a text become their own ids. Null texts count as empty and have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda rows: _encode(rows, shared.value), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with the ``decoded`` text; broken characters become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return encoded.select("doc_id", "ids").mapInArrow(lambda rows: _decode(rows, shared.value), "doc_id long, ids binary, decoded string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode_texts``, then ``decode_ids``, in one pass: a task needs one Python process and one copy of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode(_encode(batches, shared.value), shared.value)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(both, "doc_id long, ids binary, decoded string")


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded and decoded again.

    ``tokenizers`` is the folder of vocabulary files (default: the environment's TOKENIZER_DIR).
    """
    vocabulary = Vocabulary.read(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = round_trip(read_table(spark, folder, "documents"), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
