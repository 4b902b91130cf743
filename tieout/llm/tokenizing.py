"""Encode documents as token ids using a Hugging Face ``tokenizers`` file."""

import os
import uuid
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tieout.llm.batches import Columns, map_chunks, pack_binary, iter_chunk_ranges
from tieout.llm.documents import select_texts
from tieout.llm.words import WHITESPACE, WordSpans

# Size limit of each worker process's cache of encoded words.
MEMO_BYTES = 64 * 2**20

# Chunks are large because the cache is scanned once per chunk. Tokenizer batches are small to limit output memory.
CHUNK_BYTES = 6 * 2**20
TOKENIZER_BATCH_BYTES = 2**16

# This worker process's most recently used encoder, keyed by the id of the tokenize() call.
_encoder_cache: dict[str, "Encoder"] = {}


class Encoder:
    """Encode texts without special tokens, padding or truncation.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenation of its words' ids. Most
    words recur, so each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self._lists = pa.list_(pa.uint16() if self.id_count <= 2**16 else pa.uint32())
        self._memo = pa.schema({"word": pa.binary(), "ids": self._lists}).empty_table()
        self._uses = np.zeros(0, np.int32)
        self.goes_by_words = self._ignores_spacing()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.goes_by_words:
            ids_by_text = self._by_library(texts)
            return ids_by_text.values.to_numpy(), ids_by_text.offsets.to_numpy()
        words = WordSpans(texts)
        ids_by_word = self._remembered(words.coded.dictionary).take(words.coded.indices)
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[words.bounds],
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], self._lists)]
        for start, stop in iter_chunk_ranges(
            pc.binary_length(texts).to_numpy(), TOKENIZER_BATCH_BYTES
        ):
            strings = (
                texts[start:stop]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._lists)
            )
        return pa.concat_arrays(encoded_batches)

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._memo["word"], words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo) + np.arange(len(misses))

        self._memo = pa.concat_tables(
            [self._memo, pa.table({"word": misses, "ids": self._by_library(misses)})]
        )
        self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
        self._uses[cache_indices] += 1
        ids_by_word = self._memo["ids"].combine_chunks().take(cache_indices)
        while self._memo.nbytes > MEMO_BYTES:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._memo, self._uses = (
                self._memo.take(most_used),
                self._uses[most_used] // 2,
            )
        return ids_by_word

    def _ignores_spacing(self) -> bool:
        """Check whether words are pre-tokenized independently, regardless of the surrounding whitespace."""
        tokenizer = self._tokenizer
        words = ["It's", "of", "the", "42,", "Été."]
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if tokenizer.pre_tokenizer is None or set(added_token_chars) & set(WHITESPACE):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalised = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                token
                for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            ]

        expected_tokens = [token for word in words for token in pre_tokenize(word)]
        return all(
            pre_tokenize(sep.join(["", *words, ""])) == expected_tokens
            for sep in [*WHITESPACE, WHITESPACE]
        )


class TokenizedDocuments(NamedTuple):
    """Tokenizer output. ``rows`` holds each document's key and ``ids``, packed as ``id_type`` values below ``id_count``."""

    rows: DataFrame
    id_type: str
    id_count: int


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> TokenizedDocuments:
    """Tokenize each row's full text and append ``end_id``. The tokenizer file is only needed on the driver."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    call_id = uuid.uuid4().hex
    vocab_size = max(Encoder(tokenizer_json).id_count, end_id + 1)
    id_type = "<u2" if vocab_size <= 2**16 else "<u4"
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _get_encoder(call_id, tokenizer_broadcast).encode(batch["text"])
        return {
            "ids": pack_binary(
                np.insert(ids.astype(id_type), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
        }

    tokenized = map_chunks(
        select_texts(docs),
        encode_batch,
        "doc_id bigint, variant bigint, ids binary",
        piece_bytes=CHUNK_BYTES,
    )
    return TokenizedDocuments(tokenized, id_type, vocab_size)


def _get_encoder(call_id: str, tokenizer_broadcast: Broadcast) -> Encoder:
    if call_id not in _encoder_cache:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoder_cache.clear()
        _encoder_cache[call_id] = Encoder(tokenizer_broadcast.value)
    return _encoder_cache[call_id]
