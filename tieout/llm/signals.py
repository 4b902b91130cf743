"""Language-agnostic, document-level text quality signals, each between 0 and 1."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.words import WordSpans, build_byte_mask

SENTENCE_MARKS = ".,;:'\"()-"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": SENTENCE_MARKS,
    "symbols": "".join(
        char for char in string.punctuation if char not in SENTENCE_MARKS
    ),
    "white_space": string.whitespace,
}
SIGNALS = (
    *BYTE_CLASSES,
    "words_ending_in_symbols",
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
    "length",
)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 24

# Added to the denominator of every fraction so that very short texts do not produce extreme values.
SMOOTHING = 8


def text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text. All signals are 0 for empty text."""
    words = WordSpans(texts)
    lines = WordSpans(pc.utf8_trim_whitespace(texts), "\r\n")
    word_lengths = words.ends - words.starts
    repeats_previous_word = (words.hashes == np.roll(words.hashes, 1)) & (
        words.places > 0
    )
    signals = {
        name: _marked_fraction(build_byte_mask(chars)[words.content], words.text_bounds)
        for name, chars in BYTE_CLASSES.items()
    }
    signals |= {
        "words_ending_in_symbols": _marked_fraction(
            _ends_with(words, BYTE_CLASSES["symbols"]), words.bounds
        ),
        "short_words": _marked_fraction(word_lengths <= SHORT_WORD_BYTES, words.bounds),
        "long_words": _marked_fraction(word_lengths >= LONG_WORD_BYTES, words.bounds),
        "stuttered_words": _marked_fraction(repeats_previous_word, words.bounds),
        "repeated_words": _repeated_fraction(words.hashes, words.bounds),
        "repeated_trigrams": _repeated_fraction(words.run_hashes(3), words.bounds),
        "repeated_lines": _repeated_fraction(lines.hashes, lines.bounds),
        "unfinished_lines": _marked_fraction(~_ends_with(lines, '.?!"'), lines.bounds),
        "length": 1 - 1 / (1 + np.log1p(words.counts) / SMOOTHING),
    }
    return np.column_stack([signals[name] for name in SIGNALS]).astype(np.float32)


def _ends_with(words: WordSpans, characters: str) -> np.ndarray:
    return build_byte_mask(characters)[words.content[words.ends - 1]]


def _marked_fraction(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / (
        np.diff(offsets) + SMOOTHING
    )


def _repeated_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    duplicate_counts = [
        np.count_nonzero(np.diff(np.sort(doc_hashes)) == 0)
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    return duplicate_counts / (np.diff(offsets) + SMOOTHING)
