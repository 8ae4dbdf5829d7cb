"""Shingle sets and their circulant MinHash signatures.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022).
"""

import math
import string
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from griya.llm.texts import TextBatch, counts_to_offsets, mix64, concat_ranges

# Shingles are folded onto 2 ** 20 places for the signature only, which keeps both permutations in the CPU's cache.
POSITION_BITS = 20

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class CirculantMinHash:
    """Two texts are similar if the Jaccard index of their shingle sets is at least `threshold`.

    There are as many bands of `band_rows` coordinates as it takes for a pair exactly at the threshold to share
    none with a chance of `miss_rate` at most. For more similar pairs that chance falls steeply.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        """The number of bands."""
        agree = self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-agree)) if agree < 1 else 1
        )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that it can be applied in whole numbers."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches(self, shared, union):
        """Whether `shared / union` reaches the threshold, for arrays and columns alike."""
        return shared * self.ratio.denominator >= union * self.ratio.numerator

    def shingle_sets(self, strings: pa.Array) -> list[np.ndarray]:
        """Per text, the sorted 64-bit hashes of its distinct shingles, with A to Z in lower case.

        A text shorter than a shingle is one shingle, and a text without words has none.
        """
        texts = TextBatch(strings, _LOWER_CASE)
        widths = texts.word_counts.clip(1, self.shingle_words)
        counts = texts.word_counts - widths + 1
        firsts = concat_ranges(texts.word_bounds[:-1], counts)
        hashes = texts.phrase_hashes(firsts, firsts + np.repeat(widths, counts)).view(
            np.int64
        )
        ordered = map(np.sort, np.split(hashes, counts_to_offsets(counts)[1:-1]))
        return [
            np.concatenate((each[:1], each[1:][each[1:] != each[:-1]]))
            for each in ordered
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Coordinate k is the least value, over the set, of the second permutation shifted by k after the first."""
        first, shifts = _generate_permutations(self.seed, self.bands * self.band_rows)
        places = first[shingles & ((1 << POSITION_BITS) - 1)]
        least = np.full(shifts.shape[1], 1 << POSITION_BITS, np.int32)
        for start in range(0, len(places), 256):
            np.minimum(
                least, shifts[places[start : start + 256]].min(axis=0), out=least
            )
        return least

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Per set and band, a hash of the band's number and its coordinates."""
        signatures = np.array([self.signature(each) for each in sets], np.uint64)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for coordinates in signatures.reshape(
            len(sets), self.bands, self.band_rows
        ).transpose(2, 0, 1):
            keys = mix64(keys + coordinates)
        return keys.view(np.int64)


@lru_cache(maxsize=2)
def _generate_permutations(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and a view of the second whose row p holds its value at p under every shift."""
    random = np.random.RandomState(seed)
    first, second = (
        random.permutation(1 << POSITION_BITS).astype(np.int32) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate((second, second[: length - 1])), length
    )
