"""A compact n-gram trie: Elias-Fano levels in memory-mapped files.

The first level holds the contexts, in ascending order, and where the
successors of each begin; both sequences only ever rise. The second level
holds the successors of all contexts one after the other. Each context's are
shifted past those of the one before, so the whole level rises too, and a
successor is searched relative to its context. Every rising sequence is kept
as Elias-Fano code: the low bits of each number as they are, the high bits as
gaps in a bit string. Probabilities are rounded to 255 steps of their logarithm.
"""

from __future__ import annotations

import tempfile

import numpy as np

STEPS = 255


def _mapped(data: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that has no name, so it goes when the array does."""
    if not data.nbytes:
        return data
    with tempfile.TemporaryFile() as f:
        data.tofile(f)
        f.flush()
        return np.memmap(f, data.dtype, "r", shape=data.shape)


class Rising:
    """Rising unsigned numbers in Elias-Fano code."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.n = len(values)
        top = int(values[-1]) + 1 if self.n else 1
        self.bits = max(0, (top // max(self.n, 1)).bit_length() - 1)
        one = np.uint64(1)
        self.low = [_mapped(np.packbits((values >> np.uint64(i) & one).astype(bool))) for i in range(self.bits)]
        ones = (values >> np.uint64(self.bits)) + np.arange(self.n, dtype=np.uint64)
        string = np.zeros(int(ones[-1]) + 1 if self.n else 0, bool)
        string[ones.astype(np.int64)] = True
        self.high = _mapped(np.packbits(string))

    def values(self) -> np.ndarray:
        """All numbers, decoded."""
        ones = np.flatnonzero(np.unpackbits(self.high))[:self.n].astype(np.uint64)
        out = (ones - np.arange(self.n, dtype=np.uint64)) << np.uint64(self.bits)
        for i, plane in enumerate(self.low):
            out |= np.unpackbits(plane, count=self.n).astype(np.uint64) << np.uint64(i)
        return out


class Trie:
    """Joint probabilities of context and successor, both given as 32-bit numbers."""

    def __init__(self, context: np.ndarray, successor: np.ndarray, probability: np.ndarray):
        """Takes distinct pairs in ascending order."""
        contexts, begin = np.unique(context, return_index=True)
        self.contexts, self.begin = Rising(contexts), Rising(np.append(begin, len(context)))
        rank = np.repeat(np.arange(len(contexts)), np.diff(np.append(begin, len(context))))
        self.successors = Rising((rank.astype(np.uint64) << np.uint64(32)) + successor)
        logs = np.log(probability) if len(probability) else np.zeros(1)
        self.least, self.step = float(logs.min()), max(float(np.ptp(logs)), 1e-9) / (STEPS - 1)
        codes = np.rint((logs - self.least) / self.step) + 1 if len(probability) else np.zeros(0)
        self.codes = _mapped(codes.astype(np.uint8))

    def find(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Code of each pair's probability, 0 where the trie does not have the pair."""
        out = np.zeros(len(context), np.uint8)
        contexts = self.contexts.values()
        if not len(contexts):
            return out
        rank = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        wanted = (rank.astype(np.uint64) << np.uint64(32)) + successor
        level = self.successors.values()
        place = np.minimum(np.searchsorted(level, wanted), len(level) - 1)
        found = (contexts[rank] == context) & (level[place] == wanted)
        out[found] = self.codes[place[found]]
        return out

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes > 0, np.exp(self.least + (codes.astype(float) - 1) * self.step), 0.0)
