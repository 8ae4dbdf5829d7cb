"""Word-level content-defined chunking, with boundaries at local minima of a gear rolling hash.

The hash is from Xia et al., "FastCDC" (USENIX ATC 2016). Boundary selection follows Schleimer et al., "Winnowing"
(SIGMOD 2003): unlike a bit mask, it bounds chunk length without making a boundary depend on earlier boundaries.
"""

from dataclasses import dataclass

import numpy as np

from griya.llm.texts import GOLDEN_RATIO_64, TextBatch, mix64, concat_ranges

GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64) >> 48).astype(
    np.uint16
)

# A 16-bit gear hash depends only on the last 16 bytes, which hold at most 8 words including their spaces.
CONTEXT_WORDS = 8


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << 1) + GEAR_TABLE[byte]` at every byte, in four doubling passes."""
    hashes = GEAR_TABLE[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


@dataclass(frozen=True)
class GearChunker:
    """Splits text so that all occurrences of a `min_words`-word passage share a full chunk, regardless of offset."""

    min_words: int = 50

    def __post_init__(self):
        if self.max_words < 2:
            raise ValueError(f"passages must have at least {CONTEXT_WORDS + 3} words")

    @property
    def max_words(self) -> int:
        """Maximum chunk length in words.

        The mean length is about half of this. A passage's prefix and suffix outside shared chunks are shorter than it.
        """
        return (self.min_words - CONTEXT_WORDS + 1) // 2

    def chunks(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's start (inclusive) and end (exclusive) word index, relative to the whole batch.

        A chunk includes the `CONTEXT_WORDS` words before its start boundary, to avoid false matches on short chunks.
        """
        starts, ends = texts.words
        keep_mask = ~texts.is_space
        keep_mask[ends] = True
        normalized_bytes = np.where(texts.is_space, np.uint8(32), texts.data)[keep_mask]
        word_end_hashes = gear_hashes(normalized_bytes)[
            np.cumsum(ends - starts + 1) - 1
        ]

        # Pack the word index into the low bits, so a window's minimum key identifies its leftmost minimum hash.
        min_keys = word_end_hashes.astype(np.int64) << 32 | np.arange(len(starts))
        window_size = 1
        while window_size < self.max_words:
            step = min(window_size, self.max_words - window_size)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            window_size = window_size + step
        window_counts = (texts.word_counts - CONTEXT_WORDS - self.max_words + 2) * (
            texts.word_counts >= self.min_words
        )
        boundaries = (
            min_keys[
                concat_ranges(texts.word_bounds[:-1] + CONTEXT_WORDS - 1, window_counts)
            ]
            & 0xFFFFFFFF
        )
        boundaries = boundaries[np.diff(boundaries, prepend=-1) > 0]
        is_same_text = np.diff(texts.word_owners[boundaries]) == 0
        return (
            boundaries[:-1][is_same_text] + 1 - CONTEXT_WORDS,
            boundaries[1:][is_same_text] + 1,
        )
