"""Detect secrets in text with an Aho-Corasick keyword prefilter, regex matching at each hit, and checksum validation.

Rows are scanned independently, without a shuffle. Null or empty text produces no findings, and duplicate rows each get
their own result.
"""

import base64
import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from tieout.llm import spans
from tieout.llm.spans import Finding

BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
CHECKSUM_CHARS = 6

# Lowercase text and keywords and map every hex digit to 0, so that long hex strings can also be
# matched by a keyword.
_NORMALISATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code for code in range(256)
).lower()


def token_checksum(payload: str) -> str:
    """Return the payload's base62-encoded CRC-32, the checksum suffix of GitHub and npm tokens."""
    crc = zlib.crc32(payload.encode())
    return "".join(
        BASE_62[crc // 62**exponent % 62]
        for exponent in reversed(range(CHECKSUM_CHARS))
    )


def _has_checksum(match: re.Match) -> bool:
    return token_checksum(match["payload"]) == match["checksum"]


def _has_token_header(match: re.Match) -> bool:
    try:
        return bool(match["rest"]) and "alg" in json.loads(
            base64.urlsafe_b64decode(match["header"] + "==")
        )
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. ``pattern`` is matched at the start of each keyword hit and checked by ``is_valid``.

    Matches of the same rule never overlap. A match that fails validation still consumes its span.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    score: float
    is_valid: Callable[[re.Match], bool] = bool


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        score=0.6,
        is_valid=lambda match: len(match[2]) >= 8,
    ),
    Rule(
        "access",
        ("AKIA",),
        re.compile(r"AKIA[A-Z0-9]+"),
        score=0.9,
        is_valid=lambda match: len(match[0]) >= 16,
    ),
    Rule("hex", ("0" * 32,), re.compile(r"[0-9a-f]{32,}"), score=0.4),
    Rule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(
            r"gh[pousr]_(?P<payload>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
        ),
        score=1.0,
        is_valid=_has_checksum,
    ),
    Rule(
        "npm_token",
        ("npm_",),
        re.compile(
            r"npm_(?P<payload>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
        ),
        score=1.0,
        is_valid=_has_checksum,
    ),
    Rule(
        "web_token",
        ("eyJ",),
        re.compile(r"(?P<header>eyJ[\w-]+)(?P<rest>\.[\w-]+\.[\w-]+)?", re.A),
        score=0.9,
        is_valid=_has_token_header,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        re.compile(
            r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]+-----END \1-----"
        ),
        score=1.0,
    ),
)


class SecretScanner:
    """Scan a text for secrets, returning findings sorted by start offset and then by rule order."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self._rules = rules
        rule_indices_by_keyword = defaultdict(set)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_indices_by_keyword[_normalise_text(keyword)].add(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rule_indices_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def __call__(self, text: str) -> list[Finding]:
        findings = []
        resume_offsets = [0] * len(self._rules)
        for end_index, (length, rule_indices) in self._keywords.iter(
            _normalise_text(text)
        ):
            start = end_index + 1 - length
            for rule_index in rule_indices:
                rule = self._rules[rule_index]
                if start >= resume_offsets[rule_index] and (
                    match := rule.pattern.match(text, start)
                ):
                    resume_offsets[rule_index] = match.end()
                    if rule.is_valid(match):
                        findings.append(
                            (
                                start,
                                rule_index,
                                Finding(rule.kind, start, match.end(), rule.score),
                            )
                        )
        return [finding for *_, finding in sorted(findings)]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row. Findings of different kinds may overlap."""
    return spans.scan(docs, SecretScanner(rules))


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each row, replacing the spans reported by ``find_secrets`` with tags."""
    return spans.redact(docs, SecretScanner(rules))


def _normalise_text(text: str) -> str:
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )
