"""Test that token files round-trip to exactly the tokenizer's output for each full text."""

import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import records
from tests.llm.building import (
    Doc,
    documents,
    id_rank,
    make_edge_case_docs,
    generate_text,
)
from tieout.llm import stream_vbyte, tokenizing
from tieout.llm.corpus import get_tokenizer_path
from tieout.llm.token_files import (
    RANKS_FILE,
    read_shard,
    read_token_files,
    write_token_files,
)
from tieout.llm.tokenizing import Encoder

DOCS = [
    *(Doc(i * 37 % 101 - 50, generate_text(i, i)) for i in range(101)),
    *make_edge_case_docs(),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    assert encoder.goes_by_words == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


def assert_encodings_match(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\x0b ́Σ'1", "'s", "<|endoftext|>"])
            | st.text(max_size=3)
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, fragment_lists):
    assert_encodings_match(
        *encoders, ["".join(fragments) for fragments in fragment_lists] + [""]
    )


def test_word_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 3000)
    for seed in range(5):
        assert_encodings_match(
            *encoders, [generate_text(seed, 300), generate_text(0, 50)]
        )


def test_stream_vbyte_matches_known_encoding_and_round_trips():
    numbers = np.array([1, 0x0302, 0x060504, 0x0A090807, 0, 255, 256, 2**32 - 1])
    control, data = stream_vbyte.encode(numbers)
    assert control.tolist() == [0b11_10_01_00, 0b11_01_00_00]
    assert data.tolist() == [*range(1, 11), 0, 255, 0, 1, 255, 255, 255, 255]
    assert stream_vbyte.decode(control, data).tolist() == numbers.tolist()


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_files_contain_all_rows_ordered_by_doc_id(
    spark, fixed_partitions, tmp_path, end_id
):
    output_dir = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    manifest = records(
        write_token_files(
            documents(spark, DOCS), str(output_dir), get_tokenizer_path(), end_id, 2000
        )
    )
    rows = records(read_token_files(spark, str(output_dir)).orderBy("start"))

    expected = [
        (
            doc.doc_id,
            *tokenizer.encode(doc.text or "", add_special_tokens=False).ids,
            end_id,
        )
        for doc in DOCS
    ]
    assert Counter(
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist()) for row in rows
    ) == Counter(expected)
    assert [row["doc_id"] for row in rows] == sorted(
        (doc.doc_id for doc in DOCS), key=id_rank
    )
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(len(row["ids"]) // 4 for row in rows[:-1]),
    ]

    assert len(manifest) > 8 and {shard["file"] for shard in manifest} == {
        file.name for file in output_dir.glob("shard*")
    }
    token_counts = Counter(token for row in expected for token in row[1:])
    counts_by_rank = [
        token_counts[token]
        for token in np.fromfile(output_dir / RANKS_FILE, "<u4").tolist()
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    assert (
        sum(file.stat().st_size for file in output_dir.glob("shard*"))
        < 1.6 * token_counts.total()
    )


def test_rejects_overwrite_and_invalid_shard(spark, tmp_path):
    (tmp_path / RANKS_FILE).write_bytes(bytes(8))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_path(), 1)
    with pytest.raises(ValueError, match="not a token shard"):
        next(read_shard(str(tmp_path), RANKS_FILE))
