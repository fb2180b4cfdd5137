"""Word hashes of whole Arrow text columns, computed without a Python loop over words.

A word is a run of letters, digits, underscores and non-ASCII bytes. Letters
A-Z count as a-z. Texts are taken in slices, so memory stays near a fixed size
however large a batch is; only a single longer text makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (_BYTES >= 128) | (_BYTES == 95) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122))
# Keeps the first 0 to 8 bytes of a little-endian 64-bit word.
_FIRST = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more offset ends the last).

    A null text counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, offsets) of runs of texts of about ``SLICE_BYTES``."""
    data, at = text_bytes(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _ODD
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of a run of texts: ``start`` and ``end`` byte of each, and the ``text`` it belongs to."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        inside = _IN_WORD[data]
        border = np.zeros(len(data) + 1, bool)
        border[at] = True
        joined = inside[1:] & inside[:-1] & ~border[1:-1]  # byte k+1 goes on with the word of byte k
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~joined
        ends[:-1] &= ~joined
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(at, self.start, side="right") - 1
        padded = np.zeros(len(data) + 8, np.uint8)
        padded[: len(data)] = _LOWER[data]
        self._eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``most`` bytes."""
        size = self.end - self.start
        if most is not None:
            size = np.minimum(size, most)
        h = mix((self._eight[self.start] & _FIRST[np.minimum(size, 8)]) + size.astype(np.uint64) * _ODD)
        rest, done = np.flatnonzero(size > 8), 8
        while len(rest):
            part = self._eight[self.start[rest] + done] & _FIRST[np.minimum(size[rest] - done, 8)]
            h[rest] = mix(h[rest] * _ODD + part)
            done += 8
            rest = rest[size[rest] > done]
        return h
