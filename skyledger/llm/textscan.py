"""Words, word hashes and shingles of whole Arrow batches of texts, computed as arrays.

A word is a run of digits, letters a-z (A-Z count as their lower case) and non-ASCII
characters; everything else separates words.  Texts are read as UTF-8 bytes where Arrow
keeps them, in slices of half a megabyte, so that memory follows the slice and not the
batch; one text is never divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_random = np.random.RandomState(20)
_BYTE_CODE = _random.randint(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that any of their bits may be used alone."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


def hash_run(hashes: np.ndarray) -> int:
    """One hash of a whole run of word hashes; equals `windows(len(hashes))` of that run."""
    rolled = 0
    for value in hashes.tolist():
        rolled = (rolled * int(_STEP) + value) % 2**64
    return int(mix(np.array([(rolled + len(hashes)) % 2**64], np.uint64))[0])


@dataclass
class Words:
    """The words of consecutive texts: byte positions, hashes, and each text's first word (one entry more)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first `size` bytes of all words that are longer, and the text of each."""
        long = np.flatnonzero(self.ends - self.starts > size)
        starts = self.starts[long]
        hashes = mix((self.sums[starts + size] - self.sums[starts]) * _POWERS[1][starts])
        return hashes, self.text_of()[long]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words inside a text, and the first word of each."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        rolled = self.hashes[:n].copy()
        for k in range(1, size):
            rolled *= _STEP
            rolled += self.hashes[k : k + n]
        at = np.flatnonzero(np.arange(size, n + size) <= np.repeat(self.first[1:], self.counts)[:n])
        return mix(rolled[at] + np.uint64(size)), at

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Window hashes with the text of each; a text shorter than `size`, but not empty, is one shingle."""
        hashes, at = self.windows(size)
        texts = self.text_of()[at] if len(at) else at
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        if not len(short):
            return hashes, texts
        whole = [hash_run(self.hashes[self.first[k] : self.first[k + 1]]) for k in short]
        order = np.argsort(np.concatenate([texts, short]), kind="stable")
        return np.concatenate([hashes, np.array(whole, np.uint64)])[order], np.concatenate([texts, short])[order]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about `limit` bytes; NULL reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(texts), row + SLICE_ROWS)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts that lie at `offsets` in `data`."""
    data = _LOWER[data]
    inside = _IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    opens[offsets[full]] = inside[offsets[full]]
    closes[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets), sums)
