"""Test PII and secret detection against reference regexes. All addresses, numbers and keys are synthetic."""

import base64
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import records, values
from tests.llm.building import Doc, documents, make_edge_case_docs
from tieout.llm.personal_data import (
    find_personal_data,
    findings_in,
    redact_personal_data,
)
from tieout.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    token_checksum,
)

thorough_settings = settings(deadline=None, database=None, max_examples=600)
secret_scanner = SecretScanner()


def extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match: re.Match) -> bool:
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
    )


PII_REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def reference_scan(rules: dict, text: str) -> list[tuple]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]
    return sorted(spans, key=lambda span: span[1])


def text_strategy(*fragments: str) -> st.SearchStrategy:
    return st.lists(st.sampled_from(fragments), max_size=14).map("".join)


@thorough_settings
@given(
    text_strategy(
        *"@.-+ (é0a",
        "b.co",
        "a@b.c",
        "255",
        "256",
        "1.2",
        ".3.4",
        "4111111111111111",
        "+44 20",
        " order ",
    )
)
def test_detects_common_pii_types_in_any_context(text):
    assert [
        finding[:3]
        for finding in findings_in(text)
        if finding.kind in PII_REFERENCE_RULES
    ] == reference_scan(PII_REFERENCE_RULES, text)


@thorough_settings
@given(
    text_strategy(
        *" =:\"'é\U0001d11eſKF",
        "toKen",
        "secre",
        "API_key",
        "passwd",
        "AKIA",
        "0123456789abcdef",
        "Q7" * 6,
    )
)
def test_keyword_prefilter_has_no_false_negatives(text):
    assert [
        finding[:3]
        for finding in secret_scanner(text)
        if finding.kind in SECRET_REFERENCE_RULES
    ] == reference_scan(SECRET_REFERENCE_RULES, text)


@pytest.mark.parametrize(
    "text, due",
    [
        (
            "pay to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay to BE68 5390 0754 7034 THEN go", [("iban", "BE68 5390 0754 7034")]),
        ("pay to GB83 WEST 1234 5698 7654 32", []),
        ("my SSN is 123-45-6789", [("ssn", "123-45-6789")]),
        ("the part 123-45-6789", []),
        ("SSN 666-45-6789", []),
        ("call (212) 555-0100", [("local_phone", "(212) 555-0100")]),
        ("call +1 (212) 555-0100", [("phone", "+1 (212) 555-0100")]),
        (
            "from 2001:db8::8a2e:370:7334 at 12:30:45",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
    ],
)
def test_detects_additional_pii_types_using_validators_and_context(text, due):
    assert [
        (finding.kind, text[finding.start : finding.end])
        for finding in findings_in(text)
    ] == due


def test_context_words_adjust_score():
    scores = [
        findings_in(f"{word} 10.1.2.3")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == [0.5, 0.75, 1.0]
    assert not findings_in("version 10.1.2.3", min_score=0.6)


def test_token_detection_requires_valid_checksum():
    payload = "madeUpForThisTestOnly123456789"
    assert token_checksum("123456789") == "3jZRME"
    for prefix, kind in (("ghp_", "github_token"), ("npm_", "npm_token")):
        token = prefix + payload + token_checksum(payload)
        assert [finding[:3] for finding in secret_scanner(f"é {token}.")] == [
            (kind, 2, 42)
        ]
        assert not secret_scanner(token.replace("Only", "Onlx"))


def test_detects_jwts_and_private_keys_by_format():
    def make_jwt(header: bytes) -> str:
        return base64.urlsafe_b64encode(header).decode().rstrip("=") + ".e30.c2ln"

    key = "-----BEGIN EC PRIVATE KEY-----\nbm90IGEga2V5\n-----END EC PRIVATE KEY-----"
    text = " ".join(
        [make_jwt(b'{"alg":"none"}'), make_jwt(b'{"other":1}'), "eyJunk.a.b", key]
    )
    assert [finding.kind for finding in secret_scanner(text)] == [
        "web_token",
        "private_key",
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "1 ", "a@", "+1", "0:", "eyJ", "token ", "AKIA", "-----BEGIN "],
)
def test_scans_repetitive_input_in_linear_time(unit):
    text = unit * (200_000 // len(unit)) + " @ + : -"
    start_time = time.process_time()
    findings_in(text)
    secret_scanner(text)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "find, redact, kinds, redacted",
    [
        (
            find_personal_data,
            redact_personal_data,
            ["email", "ip"],
            f"É <EMAIL>, token={'ab' * 16}!",
        ),
        (find_secrets, redact_secrets, ["assign", "hex"], "É jo@10.0.0.1, <ASSIGN>!"),
    ],
)
def test_find_and_redact_return_one_row_per_input_row(
    spark, find, redact, kinds, redacted
):
    docs_df = documents(
        spark, [Doc(1, f"É jo@10.0.0.1, token={'ab' * 16}!"), *make_edge_case_docs()]
    )
    actual = Counter(
        (row["doc_id"], *(span["kind"] for span in row["findings"]))
        for row in records(find(docs_df))
    )
    assert actual == Counter(
        [(1, *kinds), *((doc.doc_id,) for doc in make_edge_case_docs())]
    )
    unchanged_rows = ((doc.doc_id, doc.text or "") for doc in make_edge_case_docs())
    assert Counter(values(redact(docs_df))) == Counter([(1, redacted), *unchanged_rows])
