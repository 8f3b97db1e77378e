"""Word-level context mixing: how likely is each word after the words before it?

A word's code is the first 16 bits of its hash, predicted bit by bit. Several predictors
look up how the code went on in training: over all words (the word's plain count), in texts
of the same topic, after the same word, and after the same two words. Their votes, as log
odds, are added with weights chosen by a gate: how much the contexts of preceding words have
seen. The weights are learned online, each slice of texts being predicted before it is counted.

Whatever slots the hashed contexts share, the chances of all codes add up to one. Counts have
a fixed size whatever the corpus, so those of different tasks are merged by adding them up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Codes are read in steps of four bits. A line holds the counts of the 16 ways a step can go.
STEPS, WAYS = 4, 16
#: Hashed contexts (topic, previous word, previous two words), each with so many lines (as a power of two).
CONTEXTS, LINE_BITS = 3, 16
#: The lines of all words need no hashing: one for each beginning of a code.
_FIRST_LINE = (0, 1, 17, 273)
PLAIN_LINES = 4369
LINES = PLAIN_LINES + (CONTEXTS << LINE_BITS)
#: A context has seen nothing, little, ... or a lot.
LEVELS = 6
GATES = STEPS * LEVELS * LEVELS
PRIOR = 0.3
LEARNING_RATE = 0.05
CHUNK = 1 << 13
_ONES = np.ones(4, np.float32)


@dataclass
class WordMixer:
    """Counts by line and the weights of all predictors by gate."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros(LINES * WAYS, np.uint32))
    weights: np.ndarray = field(default_factory=lambda: np.full((1 + CONTEXTS, GATES), 1.6 / (1 + CONTEXTS)))
    moved: np.ndarray = field(default_factory=lambda: np.full((1 + CONTEXTS, GATES), 1.0))

    def learn(self, words: np.ndarray, topic: np.ndarray, end: np.uint64) -> None:
        """Predict a slice of words from what was counted before, adjusting the weights, and count it.

        ``words`` are the hashes of all words in order, with ``end`` after each text.
        """
        before = self.scorer() if self.counts.any() else None
        for _, step, lines, way in _steps(words, topic, end):
            if before:
                gate, votes, total = before.mixed(step, lines, way)
                # votes and total speak for the bit that came, so its chance should have been one
                missed = 1 / (1 + np.exp(total))
                for k, vote in enumerate(votes):
                    slope = np.bincount(gate, (missed * vote) @ _ONES, GATES)
                    self.moved[k] += slope**2
                    self.weights[k] += LEARNING_RATE * slope / np.sqrt(self.moved[k])
                before.weights = _repeated(self.weights)
            for line in lines:
                np.add.at(self.counts, line + way, np.uint32(1))

    def scorer(self) -> WordScorer:
        seen = self.counts.reshape(LINES, WAYS).astype(np.float32)
        votes = np.empty((LINES, WAYS, 4), np.float32)
        for depth in (3, 2, 1, 0):
            vote = np.log(seen + np.float32(PRIOR))
            vote = vote[:, 1::2] - vote[:, ::2]
            both = np.stack([-vote, vote], axis=2).reshape(LINES, -1)
            votes[:, :, depth] = np.repeat(both, WAYS // both.shape[1], axis=1)
            seen = seen[:, ::2] + seen[:, 1::2]
        levels = np.minimum(np.ceil(np.log2(1 + seen[:, 0]) / 2), LEVELS - 1).astype(np.int64)
        same_code = self.counts[_FIRST_LINE[-1] * WAYS : PLAIN_LINES * WAYS].astype(float)
        return WordScorer(votes.view(np.complex128).ravel(), levels, _repeated(self.weights), same_code)


@dataclass
class WordScorer:
    """The fitted model in the form that scoring reads.

    ``votes`` has one item for each way a line can go: the votes for its four bits, as four floats in
    a row that are looked up at once. ``weights`` are laid out alike. ``levels`` says how much each line
    has seen, and ``same_code`` how many words of each code occur in training.
    """

    votes: np.ndarray
    levels: np.ndarray
    weights: np.ndarray
    same_code: np.ndarray

    def mixed(self, step: int, lines: list[np.ndarray], way: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The gate of each word, and for its four bits the predictors' votes and their weighted sum."""
        gate = (step * LEVELS + self.levels[lines[-1] >> 4]) * LEVELS + self.levels[lines[-2] >> 4]
        votes = [self.votes[line + way].view(np.float32).reshape(-1, 4) for line in lines]
        total = np.zeros((len(way), 4), np.float32)
        for weight, vote in zip(self.weights, votes, strict=True):
            total += weight[gate].view(np.float32).reshape(-1, 4) * vote
        return gate, votes, np.clip(total, -20, 20, out=total)

    def log10(self, words: np.ndarray, topic: np.ndarray, end: np.uint64) -> np.ndarray:
        """The log10 probability of each word's code, given the words before it in its text."""
        out = np.zeros(len(words))
        for here, step, lines, way in _steps(words, topic, end):
            _, _, total = self.mixed(step, lines, way)
            out[here] -= np.log(1 + np.exp(-total)) @ _ONES / np.log(10)
        return out


def _repeated(weights: np.ndarray) -> np.ndarray:
    return np.repeat(weights.astype(np.float32), 4, axis=1).view(np.complex128)


def code_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


def _steps(words: np.ndarray, topic: np.ndarray, end: np.uint64):
    """For chunks of words and each step of their codes: the chunk, the step, where each predictor's line begins, the way taken."""
    before = np.r_[end, words[:-1]]
    # nothing is carried over from one text to the next
    earlier = np.where(before == end, end, np.r_[end, before[:-1]])
    after_one = before.astype(np.uint32)
    after_two = (before * np.uint64(0x9E3779B97F4A7C15) + earlier >> np.uint64(20)).astype(np.uint32)
    contexts = ((topic.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1), after_one, after_two)
    codes = code_of(words)
    for low in range(0, len(words), CHUNK):
        here = slice(low, low + CHUNK)
        code = codes[here]
        for step in range(STEPS):
            plain = (code >> (16 - 4 * step)) + _FIRST_LINE[step]
            turn = plain.astype(np.uint32) * np.uint32(0x85EBCA6B)
            lines = [plain * WAYS]
            for k, context in enumerate(contexts):
                slot = (context[here] ^ turn) * np.uint32(0xC2B2AE35)
                slot = (slot ^ (slot >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - LINE_BITS)
                lines.append((slot.astype(np.int64) + (PLAIN_LINES + (k << LINE_BITS))) * WAYS)
            yield here, step, lines, (code >> (12 - 4 * step)) & 15
