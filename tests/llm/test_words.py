"""Test word splitting on Arrow buffers against Python regex matches."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.llm.batches import pack_binary, iter_chunk_ranges, unpack_binary
from tieout.llm.words import WordSpans

quick_settings = settings(deadline=None, database=None)


@quick_settings
@given(st.lists(st.text("ab é\n\t\U0001d11e ", max_size=12), min_size=1, max_size=6))
def test_words_and_offsets_match_regex_on_sliced_array(texts):
    words = WordSpans(pa.array(["skipped", *texts])[1:])
    indices = np.arange(len(words.starts))
    spans = zip(
        words.owners,
        words.code_points(indices, words.starts),
        words.code_points(indices, words.ends),
    )
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in re.finditer(r"\S+", text, re.ASCII)
    ]
    assert list(spans) == [(row, *match.span()) for row, match in matches]
    assert words.coded.to_pylist() == [match[0].encode() for _, match in matches]


def test_ngram_hashes_are_position_independent_and_stop_at_text_boundaries():
    hashes = WordSpans(pa.array(["a b c", "x a  b c d", "b c", "a"])).run_hashes(3)
    assert hashes[0] == hashes[4] and hashes[1] == hashes[8]
    assert len(set(hashes[[0, 1, 5, 10]])) == 4


def test_binary_packing_round_trips():
    values = pa.array([b"ab", b"", b"cde"])
    assert pack_binary(*unpack_binary(values[1:])) == values[1:]


def test_chunk_ranges_cover_all_items_without_splitting_any():
    assert list(iter_chunk_ranges(np.array([4, 4, 4, 100, 1, 0]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert not list(iter_chunk_ranges(np.array([], int), 10))
