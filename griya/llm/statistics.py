"""Per-text statistics, each computed lazily for a whole batch on first access."""

import string
from functools import cached_property

import numpy as np

from griya.llm.texts import GOLDEN_RATIO_64, TextBatch, concat_ranges

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?\"'"
REPEAT_WINDOW = 8

# In UTF-8, every non-ASCII character starts with exactly one of these bytes.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))


class Statistics:
    """Statistics for a batch of texts. Each property has one entry per text. Characters are counted as code points."""

    def __init__(self, texts: TextBatch):
        self.texts = texts

    def subset(self, mask: np.ndarray) -> "Statistics":
        """Return the statistics of the texts selected by `mask`, reusing any cached values."""
        filtered = Statistics(TextBatch(self.texts.strings.filter(mask)))
        vars(filtered).update(
            {
                name: values[mask]
                for name, values in vars(self).items()
                if name != "texts"
            }
        )
        return filtered

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        return self.texts.word_counts

    @cached_property
    def n_chars(self) -> np.ndarray:
        """Number of characters."""
        return self._count(bytes(range(128)) + _UTF8_LEAD_BYTES)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of characters, excluding ASCII whitespace."""
        return self.n_chars - self._count(string.whitespace.encode())

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters that are in `SYMBOLS`."""
        return self._count(SYMBOLS)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Number of ASCII letters plus all non-ASCII characters."""
        return self._count(string.ascii_letters.encode() + _UTF8_LEAD_BYTES)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """Number of uppercase ASCII letters."""
        return self._count(string.ascii_uppercase.encode())

    @cached_property
    def n_digits(self) -> np.ndarray:
        """Number of ASCII digits."""
        return self._count(string.digits.encode())

    @cached_property
    def n_punctuation(self) -> np.ndarray:
        """Number of ASCII punctuation characters."""
        return self._count(string.punctuation.encode())

    @cached_property
    def n_stops(self) -> np.ndarray:
        """Number of periods and commas."""
        return self._count(b".,")

    @cached_property
    def n_short_words(self) -> np.ndarray:
        """Number of words of up to three bytes, a proxy for function words in most languages."""
        starts, ends = self.texts.words
        return self._per_text(self.texts.word_owners[ends - starts <= 3])

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Number of words identical to the preceding word."""
        text_indices = self.texts.word_owners
        return self._per_text(
            text_indices[1:][
                np.diff(_make_per_text_keys(self.texts.word_hashes, text_indices)) == 0
            ]
        )

    @property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines. Only a line feed ends a line."""
        return self._line_counts[:, 0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self._line_counts[:, 1]

    @property
    def n_sentence_lines(self) -> np.ndarray:
        """Number of lines whose last word ends in one of `SENTENCE_ENDS`."""
        return self._line_counts[:, 2]

    @property
    def n_dup_line_words(self) -> np.ndarray:
        """Number of words in lines that duplicate an earlier line."""
        return self._line_counts[:, 3]

    @property
    def n_distinct_words(self) -> np.ndarray:
        """Number of distinct words."""
        return self._vocabulary[:, 0]

    @property
    def n_top_word(self) -> np.ndarray:
        """Number of occurrences of the most frequent word."""
        return self._vocabulary[:, 1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a duplicated n-gram of `REPEAT_WINDOW` words, including its first occurrence."""
        texts = self.texts
        ngram_starts = concat_ranges(
            texts.word_bounds[:-1], np.maximum(texts.word_counts - REPEAT_WINDOW + 1, 0)
        )
        keys = _make_per_text_keys(
            texts.phrase_hashes(ngram_starts, ngram_starts + REPEAT_WINDOW),
            texts.word_owners[ngram_starts],
        )
        order = np.argsort(keys)
        duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
        duplicate_starts = ngram_starts[
            order[np.concatenate((duplicate_positions, duplicate_positions + 1))]
        ]
        is_covered = np.zeros(len(texts.word_owners), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[duplicate_starts + offset] = True
        return self._per_text(texts.word_owners[is_covered])

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        data = self.texts.data
        bounds = self.texts.bounds.tolist()
        counts = [
            np.bincount(data[start : end - 1], minlength=256)
            for start, end in zip(bounds, bounds[1:])
        ]
        return np.array(counts, np.int64).reshape(-1, 256)

    @cached_property
    def _line_counts(self) -> np.ndarray:
        texts = self.texts
        ends = np.flatnonzero(texts.data == 10)
        starts = ends - np.diff(ends, prepend=-1) + 1
        cumulative_words = np.searchsorted(texts.words[0], ends)
        words_per_line = np.diff(cumulative_words, prepend=0)
        has_words = words_per_line > 0
        last_word_indices = cumulative_words[has_words] - 1
        text_indices = texts.word_owners[last_word_indices]
        keys = _make_per_text_keys(
            texts.byte_hashes(starts[has_words], ends[has_words]), text_indices
        )
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        ends_sentence = np.isin(
            texts.data[texts.words[1][last_word_indices] - 1], list(SENTENCE_ENDS)
        )
        indices_per_metric = (
            text_indices,
            text_indices[is_duplicate],
            text_indices[ends_sentence],
            np.repeat(
                text_indices[is_duplicate], words_per_line[has_words][is_duplicate]
            ),
        )
        return np.column_stack(
            [self._per_text(indices) for indices in indices_per_metric]
        )

    @cached_property
    def _vocabulary(self) -> np.ndarray:
        keys = _make_per_text_keys(self.texts.word_hashes, self.texts.word_owners)
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        text_indices = self.texts.word_owners[order[group_starts]]
        top_word_counts = np.zeros(len(self.texts), np.int64)
        np.maximum.at(
            top_word_counts, text_indices, np.diff(group_starts, append=len(keys))
        )
        return np.column_stack((self._per_text(text_indices), top_word_counts))

    def _count(self, byte_values: bytes) -> np.ndarray:
        return self._byte_counts[:, list(byte_values)].sum(axis=1)

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.texts))


def _make_per_text_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index, so keys match only within a text and one sort covers the whole batch."""
    return hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
