"""Vectorised operations for a word-level sparse suffix array: suffix sampling, sorting and match extension."""

from typing import NamedTuple

import numpy as np

from tieout.llm.batches import sizes_to_offsets
from tieout.llm.words import WordSpans


class Anchors(NamedTuple):
    """Sampled suffixes, identified by ``WordSpans`` word indices.

    Each suffix starts at index ``word``, and ``seed`` is the hash of its leading n-gram. It is the minimiser of every
    window within the half-open range ``[first, end)``.
    """

    word: np.ndarray
    seed: np.ndarray
    first: np.ndarray
    end: np.ndarray


def minimisers(words: WordSpans, window_size: int, seed_length: int) -> Anchors:
    """Select the leftmost minimum-hash n-gram of ``seed_length`` words in each window of ``window_size`` words.

    Selection depends only on the window's content, so identical windows sample the same suffix at any position.
    """
    seed_hashes = words.run_hashes(seed_length).view(np.int64)
    min_indices = np.arange(len(seed_hashes))
    min_hashes = seed_hashes
    num_covered = 1
    num_candidates = window_size - seed_length + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        min_indices = np.where(
            min_hashes[:-step] <= min_hashes[step:],
            min_indices[:-step],
            min_indices[step:],
        )
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    window_starts = np.flatnonzero(words.begins_run(window_size))
    anchors = min_indices[window_starts]
    is_first = np.diff(anchors, prepend=-1) != 0
    is_last = np.diff(anchors, append=-1) != 0
    return Anchors(
        anchors[is_first],
        seed_hashes[anchors[is_first]],
        window_starts[is_first],
        window_starts[is_last] + window_size,
    )


class SuffixArray:
    """An index of suffixes starting ``anchor_offsets`` words into their contexts, sorted by right and by left context."""

    def __init__(
        self, contexts: WordSpans, anchor_offsets: np.ndarray, window_size: int
    ) -> None:
        self._leads = anchor_offsets
        self._rests = contexts.counts - anchor_offsets
        self._window = window_size
        max_offset = int(anchor_offsets.max())
        aligned = np.full(
            (len(anchor_offsets), max_offset + 1 + window_size), -1, np.int32
        )
        columns = contexts.places - anchor_offsets[contexts.owners] + max_offset + 1
        aligned[contexts.owners, columns] = contexts.coded.indices.to_numpy()
        self._right = _SortedLcpIndex(aligned[:, max_offset + 1 :])
        self._left = _SortedLcpIndex(aligned[:, max_offset::-1])

    def matches(self, left_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Extend matches left by ``left_length`` words, and right to fill the window.

        Returns the indices of suffixes with enough context, and group ids shared by those whose windows match.
        """
        right_length = self._window - left_length
        candidates = np.flatnonzero(
            (self._leads >= left_length) & (self._rests >= right_length)
        )
        composite_keys = (
            self._right.classes(right_length)[candidates] * (len(self._leads) + 1)
            + self._left.classes(left_length)[candidates]
        )
        return candidates, np.unique(composite_keys, return_inverse=True)[1]


class _SortedLcpIndex:
    """Sort ranks for rows of word ids, with the longest common prefix (LCP) length of adjacent sorted rows."""

    def __init__(self, rows: np.ndarray) -> None:
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel())
        matches_previous = rows[order[1:]] == rows[order[:-1]]
        self._common = np.where(
            matches_previous.all(axis=1), rows.shape[1], matches_previous.argmin(axis=1)
        )
        self._ranks = np.argsort(order)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a group id per row, shared by rows whose first ``prefix_length`` words match."""
        return sizes_to_offsets(self._common < prefix_length)[self._ranks]
