"""Encode batches of text as token ids using a `tokenizers` definition file."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import AddedToken, Tokenizer

from griya.llm.texts import TextBatch, counts_to_offsets, concat_ranges

# Capacity of each worker's word cache, which uses about 60 MB when full.
WORD_SLOTS = 1 << 21
REMEMBERED_IDS = 1 << 23

# Synthetic text used to detect tokenizers that are sensitive to whitespace or neighbouring words.
_PROBE_TEXT = (
    " It's  a\ttest:\n\nΟΔΟΣ Σ e ́ 12 345 - - 's\r\nNew York of the\x0b\x0cend. "
)


class Encoder:
    """Encodes texts as token ids, without adding start and end tokens.

    If the tokenizer handles words independently, each distinct word is tokenized once and cached by its 64-bit
    hash, which is many times faster. Otherwise, texts are tokenized in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = _load_tokenizer(definition)
        self.by_word = self._treats_words_alone(
            json.loads(definition).get("added_tokens", [])
        )
        if self.by_word:
            # Words never contain a newline, so it is a safe separator for joining them into one string.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._parting = self._tokenizer.token_to_id("\n")
            self._keys = np.zeros(WORD_SLOTS, np.uint64)
            self._spans = np.zeros((WORD_SLOTS, 2), np.int32)
            self._ids = np.zeros(REMEMBERED_IDS, np.uint32)
            self._used = 0

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            bounds = texts.bounds.tolist()
            token_ids = self._tokenize(
                [texts.raw[start : end - 1] for start, end in zip(bounds, bounds[1:])]
            )
            return np.fromiter(chain.from_iterable(token_ids), np.uint32), np.fromiter(
                map(len, token_ids), np.int64
            )

        if self._used > 0.9 * REMEMBERED_IDS:
            self._keys[:], self._used = 0, 0
        hashes = texts.word_hashes
        slots = (hashes % WORD_SLOTS).view(np.int64)
        spans = self._spans.take(slots, axis=0)
        cache_misses = np.flatnonzero(self._keys[slots] != hashes)
        if len(cache_misses):
            _, unique_indices, inverse = np.unique(
                hashes[cache_misses], return_index=True, return_inverse=True
            )
            new_words = cache_misses[unique_indices]
            new_spans = self._learn(texts, new_words)
            spans[cache_misses] = new_spans[inverse]
            target_slots, insert_indices = np.unique(
                slots[new_words], return_index=True
            )
            self._keys[target_slots], self._spans[target_slots] = (
                hashes[new_words[insert_indices]],
                new_spans[insert_indices],
            )
        return self._ids[concat_ranges(spans[:, 0], spans[:, 1])], np.diff(
            counts_to_offsets(spans[:, 1])[texts.word_bounds]
        )

    def _learn(self, texts: TextBatch, words: np.ndarray) -> np.ndarray:
        """Tokenize the words at the given indices and cache their ids. Return each word's offset and token count."""
        starts, ends = (offsets[words] for offsets in texts.words)
        joined = texts.data[concat_ranges(starts, ends - starts + 1)]
        joined[np.cumsum(ends - starts + 1) - 1] = 10
        chunks = np.split(joined, counts_to_offsets(ends - starts + 1)[256:-1:256])
        token_ids = np.fromiter(
            chain.from_iterable(self._tokenize([chunk.tobytes() for chunk in chunks])),
            np.uint32,
        )
        cache_offset, self._used = self._used, self._used + len(token_ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[cache_offset : self._used] = token_ids
        separator_positions = np.flatnonzero(token_ids == self._parting)
        counts = np.diff(separator_positions, prepend=-1) - 1
        return np.column_stack((cache_offset + separator_positions - counts, counts))

    def _tokenize(self, utf8_texts: list[bytes]) -> list[list[int]]:
        strings = [text.decode(errors="replace") for text in utf8_texts]
        # Encode one string per call so that the library does not parallelize beyond the task's core.
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]

    def _treats_words_alone(self, added_tokens: list[dict]) -> bool:
        full_text_ids, *per_word_ids = self._tokenize(
            [_PROBE_TEXT.encode(), *_PROBE_TEXT.encode().split()]
        )
        has_whitespace_token = any(
            token["content"].split() != [token["content"]] for token in added_tokens
        )
        return (
            full_text_ids == list(chain.from_iterable(per_word_ids))
            and not has_whitespace_token
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder for a JSON tokenizer definition."""
    return Encoder(definition)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
