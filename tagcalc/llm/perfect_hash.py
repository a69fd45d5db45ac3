"""A minimal perfect hash from 64-bit keys to 0 ... n-1, for whole arrays."""

from __future__ import annotations

import numpy as np

from tagcalc.llm.words import mix

ROOM = 2


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Levels of bits: a key that is alone at its place in a level sets the
    bit there, the others go on to the next level.  A key's number is the
    count of bits set before its own, about 4 bits a key in all."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.concatenate([[0], np.cumsum(level)]) for level in levels]
        self.first = np.cumsum([0, *(b[-1] for b in self.before)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct keys."""
        levels = []
        while len(keys):
            place = _place(keys, len(levels), ROOM * len(keys))
            alone = np.bincount(place, minlength=ROOM * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number.  A key that was not built in gets any number, or
        -1; only a stored fingerprint can tell."""
        found = np.full(len(keys), -1)
        for i, level in enumerate(self.levels):
            place = _place(keys, i, len(level))
            hit = (found < 0) & level[place]
            found[hit] = self.first[i] + self.before[i][place[hit]]
        return found

    def to_arrays(self) -> dict[str, np.ndarray]:
        return {f"level{i}": np.packbits(level) for i, level in enumerate(self.levels)} | {"sizes": np.array([len(x) for x in self.levels], np.int64)}

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> PerfectHash:
        return cls([np.unpackbits(arrays[f"level{i}"], count=size).astype(bool) for i, size in enumerate(arrays["sizes"])])
