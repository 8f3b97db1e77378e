"""Whole texts as arrays: word boundaries and word hashes for a batch of documents at once.

The text operators that compare word sequences (repeated windows, shingle sets,
language model) need one number per word. A batch of texts arrives as one Arrow
buffer of UTF-8 bytes; here its words are found and hashed with a handful of array
operations over that buffer, with no Python object per word.

A word is a maximal run of bytes other than space and the control characters tab,
line feed, vertical tab, form feed and carriage return. UTF-8 never uses those
bytes inside a character, so splitting bytes and splitting characters agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so temporary arrays stay small.
SLICE_BYTES = 1 << 19

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits parts words: for bags of words without punctuation.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(b).isalnum() for b in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A strong 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            for name, base in (("up", self.base), ("down", _inverse(self.base))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_POWERS = _Powers(0x5851F42D4C957F2B)
_WORD_POWERS = {0: _Powers(0x2545F4914F6CDD1B), 1: _Powers(0x369DEA0F31A53F83)}


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data``, hashes, and each text's range of words and bytes."""

    first_text: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray
    text_bytes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def sequences(self, length: int, family: int = 0) -> np.ndarray:
        """A hash for the ``length`` words from each word on; the last ``length - 1`` words have none.

        Sequences that run over the end of a text are included: callers mask them with ``fits``.
        """
        n = len(self.hash)
        if n < length:
            return np.zeros(0, np.uint64)
        up, down = _WORD_POWERS[family].upto(n + 1)
        codes = self.hash if family == 0 else mix(self.hash + np.uint64(0xD1B54A32D192ED03))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * up[:n], out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * down[: n - length + 1] + np.uint64(length))

    def fits(self, length: int) -> np.ndarray:
        """Which of ``sequences(length)`` lie inside one text."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.zeros(0, bool)
        inside = np.ones(n, bool)
        for end in self.bounds[1:-1]:
            inside[max(0, end - length + 1) : end] = False
        return inside

    def text_of(self) -> np.ndarray:
        """The text (counted from this slice's first) of each word."""
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))

    def joined(self, kept: np.ndarray) -> list[bytes]:
        """The kept words of each text, joined by one space."""
        last = np.zeros(len(self.hash), bool)
        last[self.bounds[1:][np.diff(self.bounds) > 0] - 1] = True
        data = self.data.copy()
        data[self.end[~last]] = 32
        # a kept word is followed by its separator, unless its text ends with it
        start, end = self.start[kept], (self.end + ~last)[kept]
        change = np.zeros(len(data) + 1, np.int8)
        change[start] += 1
        change[end] -= 1
        out = data[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes()
        sizes = np.zeros(len(self.hash) + 1, np.int64)
        np.cumsum(np.where(kept, self.end + ~last - self.start, 0), out=sizes[1:])
        cuts = sizes[self.bounds]
        return [out[a:b].rstrip(b" ") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of an Arrow string array; null texts become empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def words_of(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False, slice_bytes: int = SLICE_BYTES, separator: np.ndarray = _SEPARATOR
) -> Iterator[Words]:
    """Words of all ``texts``, in slices of whole texts of about ``slice_bytes`` each.

    With ``lower``, the letters A to Z are lower-cased first. ``separator`` marks the bytes between
    words. Null and empty texts have no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    at, buffer = _buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + slice_bytes, "right")) - 1)
        yield _hashed(first, at[first : last + 1] - at[first], buffer[at[first] : at[last]], lower, separator)
        first = last


def _hashed(first: int, at: np.ndarray, data: np.ndarray, lower: bool, separator: np.ndarray) -> Words:
    if lower:
        data = _LOWER[data]
    letter = ~separator[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    ends = letter.copy()
    ends[:-1] &= ~letter[1:]
    edges = at[1:-1][at[1:-1] < len(data)]
    begins[edges] = letter[edges]
    inner = edges[edges > 0]
    ends[inner - 1] = letter[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):  # a very long text is hashed piece by piece
        high = max(low + 1, int(np.searchsorted(end, start[low] + SLICE_BYTES, "right")))
        codes[low:high] = _word_codes(data, start[low:high], end[low:high])
        low = high
    return Words(first, data, start, end, codes, np.searchsorted(start, at), at)


def _word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    data, start, end = data[start[0] : end[-1]], start - start[0], end - start[0]
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
