"""A run-length grammar of a sequence, by recompression, and longest common extensions on it.

The sequence is shortened in rounds. One round replaces every block of equal neighbours by one
symbol; the next deals symbols into two kinds by a hash and replaces every pair of the first kind
followed by the second. A symbol is a hash of what it stands for, so equal parts of the sequence
get equal symbols wherever they are, apart from a few at their edges. To compare two places, one
climbs the rounds over what is equal and comes down again where it ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from seedling.llm.words import mix

_PAIR, _BLOCK = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Round:
    """A sequence and how the next round reads it.

    ``parent`` is the next round's symbol that holds each symbol, ``first`` the first symbol in each
    of those. All three have an entry for the end of the sequence.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool

    @classmethod
    def of(cls, symbols: np.ndarray, begins: np.ndarray, blocks: bool) -> Round:
        first = np.flatnonzero(begins)
        size = len(symbols)
        return cls(
            np.r_[symbols, np.uint64(0)],
            np.r_[np.cumsum(begins) - 1, len(first)].astype(np.int32),
            np.r_[first, size, size].astype(np.int32),
            blocks,
        )

    def mirrored(self) -> Round:
        """The same round of the reversed sequence."""
        size, above = len(self.symbols) - 1, len(self.first) - 2
        return Round(
            np.r_[self.symbols[:size][::-1], np.uint64(0)],
            np.r_[above - 1 - self.parent[:size][::-1], above].astype(np.int32),
            np.r_[size - self.first[above::-1], size].astype(np.int32),
            self.blocks,
        )


class Grammar:
    """All rounds of a sequence of 64-bit symbols, from the sequence itself to a single symbol."""

    def __init__(self, rounds: list[Round]):
        self.rounds = rounds

    @classmethod
    def of(cls, symbols: np.ndarray) -> Grammar:
        rounds, turn = [], 0
        while len(symbols) > 1:
            turn += 1
            begins = np.ones(len(symbols), bool)
            begins[1:] = symbols[1:] != symbols[:-1]
            if not begins.all():
                first = np.flatnonzero(begins)
                length = np.diff(np.r_[first, len(symbols)]).astype(np.uint64)
                rounds.append(Round.of(symbols, begins, True))
                symbols = np.where(length > 1, mix(symbols[first] ^ (length * _BLOCK)), symbols[first])
            if len(symbols) > 1:
                kind = mix(symbols + np.uint64(turn)) >> np.uint64(63) == 1
                pairs = np.flatnonzero(kind[:-1] & ~kind[1:])
                begins = np.ones(len(symbols), bool)
                begins[pairs + 1] = False
                rounds.append(Round.of(symbols, begins, False))
                joined = symbols.copy()
                joined[pairs] = mix(symbols[pairs] * _PAIR + symbols[pairs + 1])
                symbols = joined[begins]
        return cls(rounds)

    def mirrored(self) -> Grammar:
        return Grammar([r.mirrored() for r in self.rounds])

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols agree from place ``x`` and from the later place ``y`` on, for many places at once."""
        at_x, at_y = x.astype(np.int32), y.astype(np.int32)
        going, stopped = np.arange(len(x)), []
        for r in self.rounds:
            a, b = at_x[going], at_y[going]
            inside = np.flatnonzero((r.first[r.parent[a]] != a) | (r.first[r.parent[b]] != b))
            step, ended = _step(r, a[inside], b[inside], r.parent[a[inside]], r.parent[b[inside]])
            a[inside] += step
            b[inside] += step
            on = np.ones(len(going), bool)
            on[inside[ended]] = False
            at_x[going], at_y[going] = np.where(on, r.parent[a], a), np.where(on, r.parent[b], b)
            stopped.append(going[~on])
            going = going[on]
        for r, here in zip(reversed(self.rounds), reversed(stopped), strict=True):
            above_x, above_y = at_x[going], at_y[going]
            a, b = r.first[above_x], r.first[above_y]
            step, _ = _step(r, a, b, above_x, above_y)
            at_x[going], at_y[going] = a + step, b + step
            going = np.r_[going, here]
        return at_x - x


def _step(r: Round, a: np.ndarray, b: np.ndarray, above_a: np.ndarray, above_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far equal symbols go on within their parents, and whether the places differ after that.

    Only one symbol of a pair can be left to compare, or the parents would be equal.
    """
    equal = r.symbols[a] == r.symbols[b]
    if not r.blocks:
        return equal.astype(np.int32), ~equal
    left_a, left_b = r.first[above_a + 1] - a, r.first[above_b + 1] - b
    return np.where(equal, np.minimum(left_a, left_b), 0), ~equal | (left_a != left_b)
