"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Size of the hash space that shingles are mapped into, and the length of both permutations.
NUM_POSITIONS = 2**22

_SHINGLE_BATCH_SIZE = 512


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct shingles, after ASCII lowercasing.

    A text shorter than ``words_per_shingle`` yields one shingle. A text without words yields none.
    """
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(words_per_shingle, len(words)))]
    hashes = map(xxh3_64_intdigest, set(map(b" ".join, zip(*shifted))))
    return np.sort(np.fromiter(hashes, np.uint64).view(np.int64))


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of ``bands * band_rows`` coordinates using only two permutations.

    The first permutes a set's positions. Coordinate ``k`` is the minimum of those positions under
    the second permutation, circularly shifted by ``k``.
    """

    bands: int
    band_rows: int
    seed: int = 0

    @classmethod
    def for_similarity(
        cls, threshold: float, miss_rate: float, band_rows: int = 6, seed: int = 0
    ) -> "CirculantMinHash":
        """Choose enough bands to cap the false negative rate at ``threshold`` to ``miss_rate``."""
        band_miss_rate = max(1 - threshold**band_rows, miss_rate)
        return cls(math.ceil(math.log(miss_rate, band_miss_rate)), band_rows, seed)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial_permutation, shifts = permutations(
            self.bands * self.band_rows, self.seed
        )
        positions = initial_permutation[shingles % NUM_POSITIONS]
        min_hashes = np.full(shifts.shape[1], NUM_POSITIONS, shifts.dtype)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            batch_hashes = shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, batch_hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band, hashed from its index and coordinates."""
        bands = self.signature(shingles).reshape(self.bands, self.band_rows)
        keys = [xxh3_64_intdigest(band, seed=index) for index, band in enumerate(bands)]
        return np.array(keys, np.uint64).view(np.int64)


@lru_cache(maxsize=1)
def permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a circular sliding window view of the second."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(np.arange(NUM_POSITIONS, dtype=np.int32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.append(second, second[: coordinates - 1]), coordinates
    )
