"""PII detection and redaction. Regexes find candidate spans, validators check them, and context words adjust scores.

Each row is scanned independently, without a shuffle and in time linear in its length. Null and empty texts have no
findings, and duplicate rows each get their own result.
"""

import ipaddress
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import regex
from pyspark.sql import DataFrame

from tieout.llm import spans
from tieout.llm.spans import Finding

MIN_SCORE = 0.5

# Context words within this many characters of a span raise or lower its score by CONTEXT_WEIGHT.
CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.25

# Words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku version".split()
)

_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum (ISO 7064)."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _validate_ip(found: str) -> str | None:
    octets = (octet.lstrip("0").zfill(3) for octet in found.split("."))
    return (
        found if all(len(octet) == 3 and octet <= "255" for octet in octets) else None
    )


def _validate_card(found: str) -> str | None:
    digits = _NOT_DIGITS.sub("", found)
    return found if 12 <= len(digits) <= 19 and passes_luhn(digits) else None


def _validate_phone(found: str) -> str | None:
    return found if 9 <= len(_NOT_DIGITS.sub("", found)) <= 15 else None


def _validate_iban(found: str) -> str | None:
    """Return the longest valid prefix of IBAN groups, since the regex can also match a short trailing uppercase word."""
    while len(iban := found.replace(" ", "")) >= 15:
        if len(iban) <= 34 and passes_mod_97(iban):
            return found
        found = found.rpartition(" ")[0]
    return None


def _validate_ssn(found: str) -> str | None:
    area, group, serial = found.split("-")
    return (
        found
        if area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
        else None
    )


def _validate_ipv6(found: str) -> str | None:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return None
    return found if sum(map(bool, found.split(":"))) >= 3 else None


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Attributes:
        pattern: Regex that finds leftmost, non-overlapping candidate spans.
        needs: Prefilter characters. Every match contains at least one, so texts with none are skipped.
        confirm: Validator that returns the valid prefix of a match (usually the whole match), or None to reject it.
        score: Base confidence of a validated span, before the context adjustment.
        context: Space-separated context words that raise the score.
    """

    kind: str
    pattern: regex.Pattern
    needs: str
    confirm: Callable[[str], str | None]
    score: float
    context: str


# (*SKIP) prevents the regex engine from retrying inside a failed run, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        needs="@",
        confirm=str,
        score=0.85,
        context="contact correo courriel email mail mailto write",
    ),
    Recognizer(
        "ip",
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        needs="0123456789",
        confirm=_validate_ip,
        score=0.75,
        context="address client host ip login server",
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        needs="0123456789",
        confirm=_validate_card,
        score=0.8,
        context="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        needs="+",
        confirm=_validate_phone,
        score=0.75,
        context="call fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        needs="0123456789",
        confirm=_validate_iban,
        score=0.85,
        context="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        needs="-",
        confirm=_validate_ssn,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        regex.compile(
            r"(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        needs="0123456789",
        confirm=str,
        score=0.4,
        context="call fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        needs=":",
        confirm=_validate_ipv6,
        score=0.6,
        context="address client host ip ipv login server",
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings`` scoring at least ``min_score``, ordered by start, then recognizer.

    By default, a validated email, ip, card, phone or iban is reported in any context, while an ssn or local_phone
    requires a supporting context word. Findings of different kinds may overlap.
    """
    return spans.scan(
        docs, partial(findings_in, min_score=min_score, recognizers=recognizers)
    )


def redact_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, replacing the ``find_personal_data`` spans with placeholder tags."""
    return spans.redact(
        docs, partial(findings_in, min_score=min_score, recognizers=recognizers)
    )


def findings_in(
    text: str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> list[Finding]:
    """Return the PII findings in ``text`` that score at least ``min_score``, sorted by start offset."""
    findings = []
    for recognizer in recognizers:
        if not any(character in text for character in recognizer.needs):
            continue
        for match in recognizer.pattern.finditer(text):
            if validated := recognizer.confirm(match[0]):
                start = match.start()
                end = match.start() + len(validated)
                findings.append(
                    Finding(
                        recognizer.kind,
                        start,
                        end,
                        _score(recognizer, text, start, end),
                    )
                )
    return sorted(
        (found for found in findings if found.score >= min_score),
        key=lambda found: found.start,
    )


def _score(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(_LETTERS.findall(context_text.lower()))
    context_sign = bool(context_words.intersection(recognizer.context.split())) - bool(
        context_words & NEGATIVE_CONTEXT_WORDS
    )
    return min(max(recognizer.score + context_sign * CONTEXT_WEIGHT, 0.0), 1.0)
