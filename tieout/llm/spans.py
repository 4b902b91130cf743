"""Find and redact text spans. Offsets are zero-based and end-exclusive."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.batches import Columns, map_chunks
from tieout.llm.documents import select_texts

FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


class Finding(NamedTuple):
    """A detected span with its ``kind``, code point offsets and a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


Finder = Callable[[str], Sequence[Finding]]


def scan(docs: DataFrame, finder: Finder) -> DataFrame:
    """Apply ``finder`` to each row's text and return ``doc_id`` and ``findings``."""

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return {"findings": [finder(text) for text in batch["text"].to_pylist()]}

    return map_chunks(
        select_texts(docs).drop("variant"),
        scan_batch,
        f"doc_id bigint, findings {FINDINGS_TYPE}",
    )


def redact(docs: DataFrame, finder: Finder) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each row, replacing findings with tags such as ``<EMAIL>``."""

    def redact_text(text: str) -> str:
        return replace_spans(
            text,
            (
                (finding.start, finding.end, f"<{finding.kind.upper()}>")
                for finding in finder(text)
            ),
        )

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        return {"text": [redact_text(text) for text in batch["text"].to_pylist()]}

    return map_chunks(
        select_texts(docs).drop("variant"), redact_batch, "doc_id bigint, text string"
    )


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) spans, already sorted by start. Overlaps merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
