"""Weighted word shingles, their probability Jaccard similarity, and the ProbMinHash sketch that estimates it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018), and
Ertl, "ProbMinHash" (2020). If no shingle repeats within a text, the similarity equals the standard Jaccard index.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tieout.llm.batches import sizes_to_offsets
from tieout.llm.words import GOLDEN_GAMMA, WHITESPACE_AND_PUNCTUATION, WordSpans, mix64

_SLOT_BITS = np.uint64(24)


class Shingles(NamedTuple):
    """The sorted hashes of a text's distinct shingles and their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray


def compute_shingles(texts: pa.Array | pa.ChunkedArray, length: int) -> list[Shingles]:
    """Compute the shingles of ``length`` words for each text, ignoring case and ASCII punctuation.

    A shorter text produces a single shingle. So does a text with no words, which matches only texts with the same
    punctuation.
    """
    words = WordSpans(pc.utf8_lower(texts), WHITESPACE_AND_PUNCTUATION)
    hashes_by_text = [
        hashes[: max(len(hashes) - length + 1, 1)]
        for hashes in np.split(words.run_hashes(length), words.bounds[1:-1])
    ]
    for i in np.flatnonzero(words.counts == 0):
        hashes_by_text[i] = np.array(
            [xxhash.xxh3_64_intdigest("".join(texts[i].as_py().split()).encode())],
            np.uint64,
        )
    return [
        Shingles(*np.unique(hashes, return_counts=True)) for hashes in hashes_by_text
    ]


def probability_jaccard_similarity(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard index: sum over shared i of 1 / sum over j of max(x_j / x_i, y_j / y_i)."""
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_indices] / right.weights[right_indices])
    x = left.weights[left_indices][order]
    y = right.weights[right_indices][order]
    # When sorted by x / y, the maximum is the y term for j <= i and the x term for j > i.
    x_suffix_sum = left.weights.sum() - np.cumsum(x)
    y_prefix_sum = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


class SimilarityBounds:
    """Upper bounds on the similarity between one text and many others. The bounds are exact if no shingle repeats."""

    def __init__(self, shingle_sets: Sequence[Shingles]) -> None:
        unique_hashes, shingle_ids = np.unique(
            np.concatenate([shingles.hashes for shingles in shingle_sets]),
            return_inverse=True,
        )
        self._sizes = np.array([len(shingles.hashes) for shingles in shingle_sets])
        self._numbers = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._shares = [
            shingles.weights / shingles.weights.sum() for shingles in shingle_sets
        ]
        self._share_by_number = np.zeros(len(unique_hashes))

    def between(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the upper bound 1 / (1 / a + 1 / b - 1) for each index in ``candidates``.

        a and b are the fractions of the query's and the candidate's total weight that fall on shared shingles.
        """
        if not len(candidates):
            return np.zeros(0)
        self._share_by_number[self._numbers[query_index]] = self._shares[query_index]
        query_weights = self._share_by_number[
            np.concatenate([self._numbers[i] for i in candidates])
        ]
        self._share_by_number[self._numbers[query_index]] = 0
        candidate_weights = np.concatenate([self._shares[i] for i in candidates]) * (
            query_weights > 0
        )
        a, b = (
            np.add.reduceat(weights, sizes_to_offsets(self._sizes[candidates])[:-1])
            for weights in (query_weights, candidate_weights)
        )
        return np.divide(
            a * b, a + b - a * b, out=np.zeros(len(candidates)), where=a > 0
        )


def compute_signatures(shingle_sets: Sequence[Shingles], slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature for each text, with one shingle hash per slot.

    The probability that two signatures match in a slot equals the similarity of their texts.

    Each shingle is a Poisson process, seeded by its hash, with its weight as the rate. Each arrival is assigned to a
    random slot, and each slot keeps the shingle that arrives first. Sampling stops for a shingle once its latest
    arrival time reaches the largest slot minimum for its text.
    """
    hashes, weights = (np.concatenate(column) for column in zip(*shingle_sets))
    text_ids = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    min_times = np.full(len(shingle_sets) * slots, np.inf)
    signatures = np.zeros(len(shingle_sets) * slots, np.uint64)
    last_times, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        arrival_indices = np.arange(
            n_draws, n_draws + n_draws // 2 + 1, dtype=np.uint64
        )
        bits = mix64(hashes + GOLDEN_GAMMA * arrival_indices[:, None])
        gaps = -np.log(((bits >> _SLOT_BITS) + 0.5) / 2.0 ** (64 - int(_SLOT_BITS)))
        times = last_times + np.cumsum(gaps, axis=0) / weights
        slot_indices = text_ids * slots + (
            bits % 2**_SLOT_BITS * np.uint64(slots) >> _SLOT_BITS
        ).astype(np.int64)
        np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
        is_min = times == min_times[slot_indices]
        signatures[slot_indices[is_min]] = np.broadcast_to(hashes, slot_indices.shape)[
            is_min
        ]

        is_active = times[-1] < min_times.reshape(-1, slots).max(axis=1)[text_ids]
        hashes = hashes[is_active]
        weights = weights[is_active]
        text_ids = text_ids[is_active]
        last_times = times[-1][is_active]
        n_draws += len(arrival_indices)
    return signatures.reshape(-1, slots)


def compute_lsh_buckets(
    shingle_sets: Sequence[Shingles], bands: int, band_slots: int
) -> np.ndarray:
    """Hash each band of each text's signature to a 64-bit LSH bucket, seeded per band to keep bands separate."""
    signature_bands = compute_signatures(shingle_sets, bands * band_slots).reshape(
        len(shingle_sets), bands, band_slots
    )
    buckets = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for slot in range(band_slots):
        buckets = mix64(buckets + signature_bands[:, :, slot])
    return buckets.view(np.int64)
