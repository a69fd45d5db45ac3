"""Word hashing over whole Arrow batches of text, without a loop per word.

A word is a maximal run of characters other than the space and the ASCII
control characters tab to carriage return.  Every word, shingle and window
gets a 64-bit hash from running polynomial sums, so the cost is a few passes
over the bytes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 4_000_000
SEPARATORS = b" \t\n\v\f\r"

_codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_folded = _codes.copy()
_folded[ord("A") : ord("Z") + 1] = _codes[ord("a") : ord("z") + 1]
_is_word = np.ones(256, dtype=bool)
_is_word[list(SEPARATORS)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i below `size`."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    with np.errstate(over="ignore"):
        up, down = np.full(size, BASE), np.full(size, inverse)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _room(n: int) -> int:
    return 1 << max(16, int(n).bit_length())


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the slices values[start:end]."""
    up, down = powers(_room(len(values)))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts, in order: `hashes[bounds[i]:bounds[i+1]]`
    are those of text i; `starts` and `ends` are byte positions in `data`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of `size` consecutive words of one text, and the
        bounds of each text's runs."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], counts)
        return rolling(self.hashes, starts, starts + size), bounds

    def whole(self) -> np.ndarray:
        """Hash of each text's whole word sequence."""
        return rolling(self.hashes, self.bounds[:-1], self.bounds[1:])


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES, max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about `max_bytes` of text and at most
    `max_rows` rows, so that the arrays made from it stay small; a longer
    single text is a range alone."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // max_bytes + np.arange(batch.num_rows) // max_rows
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the bounds of each; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash the words of each text; `fold_case` reads A-Z as a-z."""
    data, bounds = text_bytes(texts)
    inside = _is_word[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    same = inside[1:] & inside[:-1]
    same[edges - 1] = False
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~same
    last[:-1] &= ~same
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = rolling((_folded if fold_case else _codes)[data], starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, bounds), hashes)
