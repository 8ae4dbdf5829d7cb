"""Vectorized word splitting and 64-bit hashing for batches of text, using NumPy with no per-word Python overhead."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Arrow batches are processed in slices of about this size to keep the per-word arrays small.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def slice_by_bytes(strings: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about `SLICE_BYTES`. Each row counts as at least 256 bytes."""
    sizes = np.maximum(pc.binary_length(strings).fill_null(0).to_numpy(), 256)
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(strings)])


class TextBatch:
    """A batch of texts stored in one UTF-8 byte array, each followed by a newline. Nulls are treated as empty.

    `translation` is a `bytes.translate` table, e.g. for lowercasing. It must map whitespace to whitespace.
    """

    def __init__(self, strings: pa.Array, translation: bytes | None = None):
        self.strings = strings
        encoded = strings.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.bounds = counts_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
        self.raw = b"\n".join([*encoded, bytes(8)])
        if translation:
            self.raw = self.raw.translate(translation)
        self.data = np.frombuffer(self.raw, np.uint8)[:-8]

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def is_space(self) -> np.ndarray:
        """Boolean mask of the whitespace bytes that separate words."""
        return (self.data == 32) | (self.data - np.uint8(9) <= 4)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and exclusive end byte offsets of each word."""
        edges = np.flatnonzero(np.diff(self.is_space, prepend=True))
        return edges[0::2].copy(), edges[1::2].copy()

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Word offsets of each text: text i contains words [`word_bounds[i]`, `word_bounds[i + 1]`)."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def word_counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.word_bounds)

    @cached_property
    def word_owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self)), self.word_counts)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """Hash of each word's bytes."""
        return self.byte_hashes(*self.words)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) + 1, "<u8", self.raw, strides=(1,))
        lengths = ends - starts
        hashes = (
            mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) >> 3
        offsets = 8 * concat_ranges(1, tail_counts)
        block_sizes = np.minimum(
            np.repeat(lengths[long_indices], tail_counts) - offsets, 8
        )
        tail_hashes = mix64(
            blocks[np.repeat(starts[long_indices], tail_counts) + offsets]
            & _LOW_BYTE_MASKS[block_sizes]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(tail_hashes + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)

    def phrase_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each word range, ignoring the whitespace between words."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        word_count = len(self.word_hashes)
        prefix_sums = np.zeros(word_count + 1, np.uint64)
        np.cumsum(
            self.word_hashes * np.cumprod(np.full(word_count, GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(word_count, _GOLDEN_RATIO_64_INVERSE))

    def excerpt(self, text_index: int, start: int, end: int) -> bytes:
        """Return words [`start`, `end`) of a text with trailing whitespace. Adjacent excerpts concatenate losslessly."""
        return self.raw[
            self._boundary(text_index, start) : self._boundary(text_index, end)
        ]

    def _boundary(self, text_index: int, word_index: int) -> int:
        if word_index == 0:
            return self.bounds[text_index]
        if word_index >= self.word_counts[text_index]:
            return self.bounds[text_index + 1] - 1
        return self.words[0][self.word_bounds[text_index] + word_index]
