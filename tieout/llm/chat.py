"""Format conversations as training text and validate the result with a parser round trip.

The grammar, with the default template::

    conversation = { "### " role ": " text "</turn>" newline }

Within a role or text, a backslash escapes the next character, and an unescaped delimiter is an error. Each turn is
first rendered without escaping and parsed back. Conflicting delimiters are then escaped incrementally until the parser
recovers the input. Content therefore cannot terminate its own turn or inject another one.

Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts become empty strings, a null
``conv_id`` is a valid grouping key, and duplicate rows produce duplicate turns. Other columns are ignored, and empty
input returns no rows. Long conversations are split into segments at turn boundaries to bound memory use per task.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    map_partitions,
    prepare_workers,
)
from tieout.llm.documents import select_with_original_row
from tieout.plans.groups import Groups, sum_of

SEGMENT_CHARS = 2**20
AUDIT_BATCH_ROWS = 4096

_RENDERED_TYPE = (
    "struct<text: string, loss_spans: array<struct<start: bigint, end: bigint>>>"
)
_AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class GrammarError(ValueError):
    """Raised when text does not match the template grammar or a turn cannot be rendered with it."""


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the offsets of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: its delimiters, the roles to capitalize, and the roles included in the loss mask."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"
    titled_roles: tuple[str, ...] = ("system", "user", "assistant", "tool")
    loss_roles: tuple[str, ...] = ("assistant",)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs and return the text with the loss mask spans found by the parser."""
        turns = list(turns)
        rendered = "".join(self._render_turn(role, text) for role, text in turns)
        parsed = self.parse(rendered)
        if [turn[:2] for turn in parsed] != turns:
            raise GrammarError(
                "The template lets neighbouring turns run into each other"
            )
        return rendered, [
            (turn.start, turn.end) for turn in parsed if turn.role in self.loss_roles
        ]

    def parse(self, rendered: str) -> list[Turn]:
        """Parse turns from left to right without backtracking."""
        turns, pos = [], 0
        while pos < len(rendered):
            role_start = self._past(self.opening, rendered, pos)
            role_end = self._field_end(self._role_tokens, rendered, role_start)
            start = self._past(self.after_role, rendered, role_end)
            end = self._field_end(self._text_tokens, rendered, start)
            pos = self._past(self.closing + "\n", rendered, end)
            label = rendered[role_start:role_end]
            role = self._roles_by_title.get(label) or self.unescape(label)
            turns.append(Turn(role, self.unescape(rendered[start:end]), start, end))
        return turns

    def unescape(self, field: str) -> str:
        """Remove escaping from a rendered role or text."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", field)

    def _render_turn(self, role: str, text: str) -> str:
        for label, body in self._spellings(role, text):
            rendered = f"{self.opening}{label}{self.after_role}{body}{self.closing}\n"
            with suppress(GrammarError):
                if [turn[:2] for turn in self.parse(rendered)] == [(role, text)]:
                    return rendered
        raise GrammarError(f"The template cannot express a turn of the role {role!r}")

    def _spellings(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """Yield candidate encodings of a turn with progressively more escaping.

        The last level escapes single characters, which can form a delimiter when combined with an adjacent one.
        """
        delimiters = [self.escape, self.closing, self.opening]
        escape_levels = [
            (delimiters[:count], delimiters[:count])
            for count in range(len(delimiters) + 1)
        ]
        role_tokens = [*delimiters, self.after_role, *self._roles_by_title]
        escape_levels += [
            (role_tokens, delimiters),
            ([token[0] for token in role_tokens], [token[0] for token in delimiters]),
        ]
        for role_conflicts, text_conflicts in escape_levels:
            label = (
                role.capitalize()
                if role in self.titled_roles
                else self._escaped(role, role_conflicts)
            )
            yield label, self._escaped(text, text_conflicts)

    def _escaped(self, field: str, conflicts: list[str]) -> str:
        if not conflicts:
            return field
        return re.sub(
            f"(?={'|'.join(map(re.escape, conflicts))})", lambda _: self.escape, field
        )

    @cached_property
    def _roles_by_title(self) -> dict[str, str]:
        return {role.capitalize(): role for role in self.titled_roles}

    @cached_property
    def _text_tokens(self) -> re.Pattern:
        return re.compile(
            f"(?s){re.escape(self.escape)}(.)|{re.escape(self.opening)}|{re.escape(self.closing)}"
        )

    @cached_property
    def _role_tokens(self) -> re.Pattern:
        return re.compile(f"{self._text_tokens.pattern}|{re.escape(self.after_role)}")

    @staticmethod
    def _field_end(pattern: re.Pattern, rendered: str, start: int) -> int:
        return next(
            (
                match.start()
                for match in pattern.finditer(rendered, start)
                if match[1] is None
            ),
            len(rendered),
        )

    @staticmethod
    def _past(delimiter: str, rendered: str, pos: int) -> int:
        if not rendered.startswith(delimiter, pos):
            raise GrammarError(f"Expected {delimiter!r} at {pos}")
        return pos + len(delimiter)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, segment, is_whole, text, loss_spans)`` rows.

    A segment contains the turns that start within the same range of ``segment_chars`` characters. Most conversations
    have only segment 0, which is flagged ``is_whole`` if it is below that limit. Concatenating the segments in order
    gives the full conversation. Span offsets are in code points, relative to the segment.
    """
    prepare_workers(turns.sparkSession)
    rendered_type = ddl_to_arrow_schema(f"rendered {_RENDERED_TYPE}").field(0).type

    @F.arrow_udf(_RENDERED_TYPE)
    def render(segments: pa.Array) -> pa.Array:
        pairs = (
            map(itemgetter("role", "text"), segment.as_py()) for segment in segments
        )
        return pa.array(map(template.render, pairs), rendered_type, size=len(segments))

    df = (
        select_with_original_row(
            turns, conv_id="bigint", turn="bigint", role="string", text="string"
        )
        .drop("row")
        .fillna("")
    )
    df = df.withColumn("is_unnumbered", F.isnull("turn"))
    sort_cols = ["is_unnumbered", "turn", "role", "text"]
    turn_chars = (
        F.length("role")
        + F.length("text")
        + len(template.opening + template.after_role + template.closing)
    )
    return (
        Groups.of(df, ["conv_id"])
        .with_preceding(df, sort_cols, offset=sum_of(turn_chars))
        .groupBy("conv_id", F.expr(f"offset DIV {segment_chars} AS segment"))
        .agg(
            F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns"),
            F.max(F.col("offset") + turn_chars).alias("end"),
        )
        .withColumns(
            {"rendered": render("turns"), "is_whole": F.col("end") < segment_chars}
        )
        .select("conv_id", "segment", "is_whole", "rendered.*")
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute metrics to reconcile against the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over each newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss mask; and ``formatted_chars``. Partial
    digests cannot be merged, so all segments of a long conversation are streamed through one task in batches.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        audits = (
            _audit_conversation(template, conv_id, group)
            for conv_id, group in groupby(segments, itemgetter("conv_id"))
        )
        while rows := list(islice(audits, AUDIT_BATCH_ROWS)):
            yield {name: [row[name] for row in rows] for name in rows[0]}

    segmented_df = (
        formatted_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return map_partitions(
        formatted_df.filter("is_whole").union(segmented_df),
        audit_partition,
        _AUDIT_SCHEMA,
    )


def _audit_conversation(
    template: ChatTemplate, conv_id: int | None, segments: Iterable[dict]
) -> dict:
    metrics = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    for segment in segments:
        text = segment["text"]
        turns = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in segment["loss_spans"]
        )
        turns_hasher.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hasher.update(loss_text.encode())
        metrics["n_turns"] += len(turns)
        metrics["loss_chars"] += len(loss_text)
        metrics["formatted_chars"] += len(text)
    return {
        **metrics,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
