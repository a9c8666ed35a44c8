"""Words and word shingles of many texts at once, as numpy arrays of hashes.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D); A-Z
are folded to lower case and nothing else is. Words are told apart by 64-bit
hashes: with n distinct words, some two of them share a hash with a chance of
about n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
SHINGLE_STEP = np.uint64(0xD6E8FEB86659FD93)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and its inverse modulo 2^64 for i below ``size``."""
    def run(step: int) -> np.ndarray:
        steps = np.full(size, step, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(BASE), run(pow(BASE, -1, 1 << 64))


class Words:
    """The words of some texts; null counts as an empty text.

    Text k has the words ``first[k]`` up to ``first[k + 1]``; ``last[k]`` is the
    position of the line feed after it.
    """

    def __init__(self, texts: Sequence[str | None]):
        parts = [t.encode("utf-8", "replace").lower() if t else b"" for t in texts]
        self.text = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        space = IS_SPACE[self.text]
        edges = np.flatnonzero(space != np.concatenate(([True], space[:-1])))
        self.starts, self.ends = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        self.first = np.searchsorted(self.starts, begins)
        self.last = begins[1:] - 1
        self._sums: np.ndarray | None = None

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of every word, or of its first ``prefix`` bytes."""
        size = 1 << (max(CHUNK_BYTES, len(self.text)) - 1).bit_length()
        up, down = powers(size)
        if self._sums is None:
            terms = (self.text.astype(np.uint64) + np.uint64(1)) * up[: len(self.text)]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        return mixed((self._sums[ends] - self._sums[self.starts]) * down[self.starts])

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Each text's distinct hashes of ``size`` consecutive words, sorted.

        A text with fewer words has one shingle, its whole sequence; a text
        without words has none.
        """
        words = self.hashes()
        total = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            total = total * SHINGLE_STEP + words[k : k + len(total)]
        total = mixed(total)
        sets = []
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist()):
            if b - a >= size:
                sets.append(np.unique(total[a : b - size + 1]))
            else:
                whole = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    whole = whole * SHINGLE_STEP + word
                sets.append(mixed(whole[: b - a]))
        return sets


def chunks(texts: Sequence[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about ``size`` characters together."""
    start, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= size:
            yield start, k + 1
            start, held = k + 1, 0
    if start < len(texts):
        yield start, len(texts)
