"""Split batches of text into words, stored as flat arrays to avoid per-word Python overhead."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tieout.llm.batches import sizes_to_offsets, pack_binary, unpack_binary

WHITESPACE = string.whitespace
WHITESPACE_AND_PUNCTUATION = string.whitespace + string.punctuation

# SplitMix64 constants: the state increment, and the shifts and multipliers of the output function.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    mask = np.zeros(256, bool)
    mask[list(characters.encode("ascii"))] = True
    return mask


class WordSpans:
    """Spans of the words delimited by ASCII ``separators``, flattened across all ``texts``.

    Attributes:
        content: Concatenated UTF-8 bytes of the texts, delimited by the offsets in ``text_bounds``.
        starts, ends: Byte offsets of each word in ``content``.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Word count of each text.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: str = WHITESPACE
    ) -> None:
        self.content, self.text_bounds = unpack_binary(texts)
        self._in_word = (~build_byte_mask(separators))[self.content]
        continues_word = np.zeros(len(self.content) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.starts)) - self.bounds[self.owners]

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return pack_binary(
            self.content[self._in_word], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        distinct_words = self.coded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.coded.indices.to_numpy()
        ]

    def begins_run(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return self.places + ngram_size <= self.counts[self.owners]

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word, truncating n-grams at the end of the text."""
        padded_indices = np.arange(len(self.starts)) + self.owners * ngram_size
        padded_size = len(self.starts) + len(self.counts) * ngram_size
        padded_hashes = np.zeros(padded_size + ngram_size, np.uint64)
        padded_hashes[padded_indices] = self.hashes
        ngram_hashes = np.zeros(padded_size, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded_hashes[offset : offset + padded_size]
        return mix64(ngram_hashes[padded_indices])

    def code_points(
        self, word_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert the given words' ``byte_offsets`` (``starts`` or ``ends``) to code point offsets within their texts."""
        offsets = byte_offsets[word_indices]
        text_starts = self.text_bounds[self.owners[word_indices]]
        continuations = np.flatnonzero(self.content & 0xC0 == 0x80)
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )
