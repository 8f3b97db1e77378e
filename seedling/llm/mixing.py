"""Bit-level context mixing: how likely is a word, spelled bit by bit?

Every byte of a word becomes a short bit code. For each bit, several predictors look
up what followed the same recent bytes in training texts of the same topic, each in its
own hashed table of counts. Their votes, as log odds, are added with weights chosen by a gate (how
much the longest context has seen), and the sum is refined by a table that learned what
such sums really meant. The weights are learned online, one slice of words after another.

Everything here has a fixed size whatever the corpus, so parts learned in different
tasks are merged by adding them up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Bytes with a code of five bits; all others take an escape of five zero bits and eight more.
COMMON = b"abcdefghijklmnopqrstuvwxyz.,\xc3"
END, OUTSIDE = 256, 257

#: How many preceding bytes each predictor sees, and the size of its table (as a power of two).
ORDERS = (1, 2, 3, 5)
TABLE_BITS = (14, 16, 17, 18)
GATES, BINS, NODES = 8, 33, 32 + 256
#: Steps within a bin of summed votes, for reading off probabilities.
FINER = 16
PRIOR = 0.3
LEARNING_RATE = 0.05
CHUNK = 1 << 15

_SHORT = np.zeros(257, np.uint32)
_SHORT[list(COMMON)] = np.arange(1, len(COMMON) + 1)
_SHORT[END] = 31
_FIRST_SLOT = np.r_[0, np.cumsum(1 << np.array(TABLE_BITS))]


@dataclass
class Mixer:
    """Counts of each bit by context slot, mixing weights by gate, and the refinement table."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros((int(_FIRST_SLOT[-1]), 2), np.uint32))
    weights: np.ndarray = field(default_factory=lambda: _first_weights())
    refined: np.ndarray = field(default_factory=lambda: np.zeros((NODES, BINS, 2)))

    def learn(self, symbols: np.ndarray, place: np.ndarray, topic: np.ndarray) -> None:
        """Predict words from what was learned before; adjust the weights; then count the words.

        All arrays have one entry per symbol of the words.
        """
        before, flat = self.scorer() if self.counts.any() else None, self.counts.reshape(-1)
        for slots, node, bit, _ in _bits(symbols, place, topic, place):
            if before:
                gate, votes, total = before.mixed(slots)
                chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                missed = bit - chance
                for k, vote in enumerate(votes):
                    slope = np.bincount(gate, missed * vote, GATES)
                    bend = np.bincount(gate, vote * vote, GATES) / 4  # at most
                    before.weights[:, k] += LEARNING_RATE * slope / (bend + 100)
                cell = (node * BINS + _bin(total)) * 2 + bit
                no, yes = np.bincount(cell, minlength=2 * NODES * BINS).reshape(NODES, BINS, 2).transpose(2, 0, 1)
                self.refined[..., 0] += yes
                self.refined[..., 1] += no + yes
            for slot in slots:
                np.add.at(flat, slot * 2 + bit, np.uint32(1))
        if before:
            self.weights = before.weights.astype(float)

    def scorer(self) -> Scorer:
        seen = self.counts.astype(np.float32)
        votes = np.log((seen[:, 1] + np.float32(PRIOR)) / (seen[:, 0] + np.float32(PRIOR)))
        middle = 1 / (1 + np.exp(-(np.arange(BINS) - BINS // 2) / 2))
        refined = (self.refined[..., 0] + 20 * middle) / (self.refined[..., 1] + 20)
        last = seen[_FIRST_SLOT[-2] :]
        return Scorer(votes, _gate(last.sum(axis=1)), self.weights.astype(np.float32), refined.astype(np.float32))


@dataclass
class Scorer:
    """The fitted model in the form that scoring reads."""

    votes: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def mixed(self, slots: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The gate of each bit, the predictors' votes, and their weighted sum."""
        gate = self.gates[slots[-1] - _FIRST_SLOT[-2]]
        votes = [self.votes[s] for s in slots]
        return gate, votes, sum(weight[gate] * vote for weight, vote in zip(self.weights.T.copy(), votes, strict=True))

    def log10(self, symbols: np.ndarray, place: np.ndarray, topic: np.ndarray, words: int) -> np.ndarray:
        """The log10 probability of each word, its end included."""
        out = np.zeros(words)
        fine = BINS * FINER
        middle = (np.arange(fine) - fine // 2) / (2 * FINER)
        chance = 0.5 / (1 + np.exp(-middle)) + 0.5 * np.repeat(self.refined, FINER, axis=1)
        costs = np.log10(np.stack([1 - chance, chance])).astype(np.float32).ravel()  # by bit, node and sum of votes
        for slots, node, bit, word in _bits(symbols, place, topic, np.cumsum(place == 0) - 1):
            _, _, total = self.mixed(slots)
            place_in_row = np.clip(total * (2 * FINER) + fine // 2, 0, fine - 1).astype(np.int64)
            if len(word):
                first = word[0]
                found = np.bincount(word - first, costs[(bit * NODES + node) * fine + place_in_row])
                out[first : first + len(found)] += found
        return out


def _first_weights() -> np.ndarray:
    """The more the longest context has seen, the more it is trusted alone."""
    trust = np.arange(GATES)[:, None] / (GATES - 1)
    return np.hstack([np.repeat((1 - trust) * 0.4, len(ORDERS) - 1, axis=1), 0.2 + 0.8 * trust])


def _gate(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + seen) / 2, GATES - 1).astype(np.int64)


def _bin(total: np.ndarray) -> np.ndarray:
    return (np.clip(total * 2, -(BINS // 2), BINS // 2) + (BINS // 2 + 0.5)).astype(np.int64)


def spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given words, each followed by an end symbol, and every symbol's place in its word."""
    sizes = end - start + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    at = np.repeat(start, sizes) + place
    last = first + sizes - 1
    at[last] = 0
    symbols = data[at].astype(np.uint16) if len(data) else np.zeros(len(at), np.uint16)
    symbols[last] = END
    return symbols, place


def _bits(symbols: np.ndarray, place: np.ndarray, topic: np.ndarray, carried: np.ndarray):
    """For chunks of symbols and each bit of their codes: table slots by predictor, code node, bit, ``carried``."""
    for low in range(0, len(symbols), CHUNK):
        here = symbols[low : low + CHUNK]
        context, contexts = topic[low : low + CHUNK].astype(np.uint32), []
        for back in range(1, max(ORDERS) + 1):
            before = np.full(len(here), OUTSIDE, np.uint32)
            inside = np.flatnonzero(place[low : low + CHUNK] >= back)
            before[inside] = symbols[low + inside - back]
            context = (context + before + np.uint32(1)) * np.uint32(0x9E3779B1)
            context ^= context >> np.uint32(15)
            if back in ORDERS:
                contexts.append(context)
        short = _SHORT[here]
        rare = np.flatnonzero(short == 0)
        everyone = slice(None)
        for who, code, length, base in ((everyone, short, 5, 0), (rare, here[rare].astype(np.uint32), 8, 32)):
            held = carried[low : low + CHUNK][who]
            mine = [c[who] * np.uint32(0xC2B2AE35) for c in contexts]
            for b in range(length if len(code) else 0):
                node = (code >> np.uint32(length - b)) + np.uint32(base + (1 << b))
                bit = ((code >> np.uint32(length - 1 - b)) & np.uint32(1)).astype(np.int64)
                turn = node * np.uint32(0x85EBCA6B)
                slots = [
                    ((c + turn) >> np.uint32(32 - size)).astype(np.int64) + first
                    for c, size, first in zip(mine, TABLE_BITS, _FIRST_SLOT[:-1], strict=True)
                ]
                yield slots, node.astype(np.int64), bit, held
