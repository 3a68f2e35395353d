"""Min-max hash signatures of shingle sets, and parity bitmaps that lower-bound set differences."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loamline.llm import arrays

PARITY_BITS_PER_SHINGLE = 3


def permute_shingles(shingles: np.ndarray, n_permutations: int) -> Iterator[np.ndarray]:
    """Truncate 64-bit ``shingles`` to 32 bits and yield them under each fixed permutation."""
    values = shingles.astype(np.uint32)
    for seed in arrays.mix64(np.arange(1, n_permutations + 1)).tolist():
        permuted = values * np.uint32(seed >> 32 | 1)
        permuted += np.uint32(seed & 0xFFFFFFFF)
        yield permuted


@dataclass(frozen=True)
class MinMaxBands:
    """LSH banding for min-max hashing (Ji et al., 2013).

    Under a permutation, two sets have the same minimum with probability equal to their Jaccard
    similarity, and the same holds for the maximum. Each permutation therefore yields two unbiased
    values where MinHash yields one. Each group of ``rows`` permutations produces one band of minima
    and one of maxima, so the values within a band are independent, and the two bands are less
    likely to both miss than independent bands would be.
    """

    rows: int
    n_permutations: int

    @classmethod
    def finding(
        cls, similarity: float, miss_probability: float, rows: int
    ) -> MinMaxBands:
        """Use enough bands to miss a pair at ``similarity`` with at most ``miss_probability``."""
        n_bands = (
            math.log(miss_probability) / math.log1p(-(similarity**rows))
            if similarity < 1
            else 1
        )
        return cls(rows, rows * math.ceil(n_bands / 2))

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the minima and maxima, by permutation and set, of the sets at ``starts``."""
        extrema = np.empty((2, self.n_permutations, len(starts)), np.uint32)
        for i, permuted in enumerate(permute_shingles(shingles, self.n_permutations)):
            extrema[0, i] = np.minimum.reduceat(permuted, starts)
            extrema[1, i] = np.maximum.reduceat(permuted, starts)
        return extrema

    def buckets(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys, with one row per set and one column per band."""
        n_bands = 2 * self.n_permutations // self.rows
        bands = self.signatures(shingles, starts).reshape(
            n_bands, self.rows, len(starts)
        )
        keys = np.arange(n_bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in range(self.rows):
            keys = arrays.mix64(keys + bands[:, row])
        return keys.T.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with one bit per hash bucket, set if the bucket's shingle count is odd.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, 2017). The length is a power of two, so that a longer
    bitmap can be XOR-folded to match a shorter one.
    """
    n_bits = max(64, 1 << (PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(counts & 1).tobytes()


def fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold parity bitmaps to the shortest length, returning one row of 64-bit words each."""
    n_bytes = min(map(len, bitmaps))
    chunks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, n_bytes // 8)
    starts = arrays.sizes_to_offsets(
        np.array([len(bitmap) // n_bytes for bitmap in bitmaps])
    )[:-1]
    return (
        chunks
        if len(chunks) == len(bitmaps)
        else np.bitwise_xor.reduceat(chunks, starts)
    )
