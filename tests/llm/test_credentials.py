"""Test high-confidence secrets against Python regexes, low-confidence linking, and redaction."""

import re

from commerce_lake.llm.credentials import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    collect_by_id,
    corpus,
    generate_text,
)

# All credentials in this file are fake test values and grant no access.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp/ForTheTests+0123456789MadeUpAgain"
HEX = "0123456789abcdef" * 2
URL = "postgres://db.example.org:5432/shop"

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_high_confidence_secrets(text):
    yield from (
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    )
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        )


def test_high_confidence_findings_match_reference_regex_scan(spark, sample_rows):
    texts = [
        f'😀é API_Key\' : "{HEX}" and {ACCESS_KEY}',
        f"{HEX[:23]} {HEX[:24]} {ACCESS_KEY[:19]} AKIA{ACCESS_KEY}",
        "token=12345 token=123456 secret=token: abcdefgh paſſword=abcdefgh toKen=abcdefgh",
        f"{generate_text(1, 30_000)} " + f"passwd={HEX} é " * 2000,
    ]
    rows = [*EDGE_CASE_ROWS, *sample_rows, *enumerate(texts, 1000), (1000, texts[0])]
    findings = find_secrets(corpus(spark, rows)).filter("NOT weak")
    assert sorted(
        map(tuple, findings.select("doc_id", "kind", "start", "end").collect())
    ) == sorted(
        (doc_id, *finding)
        for doc_id, text in expected_texts_by_id(rows).items()
        for finding in find_high_confidence_secrets(text)
    )


def test_low_confidence_findings_require_nearby_complementary_finding(spark):
    cases = {
        RANDOM_KEY: set(),
        f"see {URL}, user=somebody": set(),
        f"{RANDOM_KEY} pwd=abcd": set(),
        f"https://example.org/{RANDOM_KEY}": set(),
        f"{ACCESS_KEY}\n{RANDOM_KEY}": {"access", "random_key"},
        f"{ACCESS_KEY}\n \n{RANDOM_KEY}": {"access"},
        ACCESS_KEY + " " * 299 + RANDOM_KEY: {"access", "random_key"},
        ACCESS_KEY + " " * 300 + RANDOM_KEY: {"access"},
        "host: db.example.org login=somebody pwd=abcd": {
            "endpoint",
            "account",
            "passphrase",
        },
        f"{URL} password=abcdefgh": {"endpoint", "assign"},
    }
    findings = find_secrets(corpus(spark, list(enumerate(cases)))).collect()
    kinds = [
        {row.kind for row in findings if row.doc_id == doc_id}
        for doc_id in range(len(cases))
    ]
    assert kinds == list(cases.values())


def test_redaction_replaces_only_detected_secrets(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f'é😀 token = "{HEX}" then {URL} end'),
        (2, ACCESS_KEY),
    ]
    docs = corpus(spark, rows)
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert collect_by_id(redacted, "text") == expected_texts_by_id(rows) | {
        -(2**63): None,
        1: 'é😀 [REDACTED]" then [REDACTED] end',
        2: "[REDACTED]",
    }


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(corpus(spark, [])).isEmpty()
