"""Test PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.llm.pii import BASE_KINDS, find_spans, redact_personal_data
from tests.helpers import as_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

CARD_NUMBER = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "😀 Write to Ann.Lee+x@Mail.example.com.": "😀 Write to [EMAIL].",
    "from 10.0.0.255, not 10.0.0.256": "from [IP], not 10.0.0.256",
    "4111-1111-1111-1111 but 4111111111111112": "[CARD] but 4111111111111112",
    "call +1 (555) 555-0100.": "call [PHONE].",
    "+1 (555) 555-0100 192.168.100.200 x": "[PHONE] [IP] x",
    f"{CARD_NUMBER} {CARD_NUMBER}": "[CARD] [CARD]",
    "4111 1111 1111 1111 12 2030": "[CARD] 12 2030",
    f"{CARD_NUMBER}@example.com": "[EMAIL]",
    "ann [at] example [dot] org": "[EMAIL]",
    "ask ann at mail dot example dot com, look at the dot": "ask [EMAIL], look at the dot",
    "an jürgen.müller@example.org und info@bücher.example.": "an [EMAIL] und [EMAIL].",
    "'o'brien@example.org', mailto:ann%40example.org": "'[EMAIL]', mailto:[EMAIL]",
    "请写信给ann&#64;example.org谢谢, up 3%40.5": "请写信给[EMAIL]谢谢, up 3%40.5",
    "at 350 99th Avenue or 22 Nowhere St. today": "at [ADDRESS] or [ADDRESS] today",
    "Nirgendwo-Straße 12a, auf der Straße 3 Autos": "[ADDRESS], auf der Straße 3 Autos",
    "Musterstr. 5 oder Erfundener Allee 7.": "[ADDRESS] oder [ADDRESS].",
    "au 12 bis, rue de l'Exemple, dans la rue de Paul": "au [ADDRESS], dans la rue de Paul",
    "en Calle del Ejemplo, 5, por la calle mayor": "en [ADDRESS], por la calle mayor",
    "P.O. Box 1234, sms:+5550100": "P.O. Box [ADDRESS], sms:[PHONE]",
    "Bearer abc123def456ghi789, the bearer of news": "Bearer [SECRET], the bearer of news",
    "password is madeup1234, a secret is forever": "password is [SECRET], a secret is forever",
    "221b Nowhere Hill Street, 2 down the road": "[ADDRESS], 2 down the road",
    "(555) 555-0100 or 123-45-6789 or 1234-56-7890": "[PHONE] or [ACCOUNT] or 1234-56-7890",
    "host 2001:db8::8a2e:370 at 12:30:45": "host [IP] at 12:30:45",
    "ftp://ann:opensesame@host/x": "ftp://[SECRET]@host/x",
    "Tel: 555-0100-22, hotel 5550100": "Tel: [PHONE], hotel 5550100",
    "IBAN GB82 WEST 1234 5698 7654 32 is mine": "IBAN [ACCOUNT] is mine",
    "to NO9386011117947 or DE89 3704 0044 0532 0130 00 x": "to [ACCOUNT] or [ACCOUNT] x",
    "IBAN GB83 WEST 1234 5698 7654 33": "IBAN GB83 WEST 1234 5698 7654 33",
    "SSN 123-45-6789, SSN 666-45-6789": "SSN [ACCOUNT], SSN 666-45-6789",
    "account no. 00123456": "account no. [ACCOUNT]",
    'token = "abc123def456", secret: ingredients': 'token = "[SECRET]", secret: ingredients',
    "version 3.1.4 costs +5 at std::vector": "version 3.1.4 costs +5 at std::vector",
}


def is_valid(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    luhn_digits = "".join(
        str(digit * (1 + index % 2)) for index, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_regex_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], BASE_KINDS.index(span[0])))


FUZZ_FRAGMENTS = [
    *"@.+- ()_:é٣\n0",
    "a",
    "1.",
    "25",
    "300",
    "b.c",
    "0000",
    "+1",
    "4111",
    CARD_NUMBER,
]
FUZZ_FRAGMENTS += ["tel", "iban"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_regex_reference(text):
    assert [span[:3] for span in find_spans(text) if span.base] == find_regex_spans(
        text
    )


ADVERSARIAL_FRAGMENTS = (
    "1|1 |1.|a@|a:|+1|token=|://|a.|(at)|a at b dot |é%40| rue |de12 |bearer ".split(
        "|"
    )
)


@pytest.mark.parametrize("piece", ADVERSARIAL_FRAGMENTS)
def test_adversarial_input_avoids_catastrophic_backtracking(piece):
    assert len(find_spans(piece * 50_000)) <= 50_000


def test_hex_dump_has_no_account_false_positives():
    hex_chunks = (
        f"{'abcf'[n % 4]}c{n * 7 % 100:02} {n % 9973:04} {n % 997:03}e"
        for n in range(5000)
    )
    assert [
        span for span in find_spans(" ".join(hex_chunks)) if span.kind == "account"
    ] == []


def test_redacts_text_and_preserves_other_columns(spark):
    long_text = generate_text(1, 400_000)
    expected = REDACTION_CASES | {text: text or "" for text in EDGE_CASE_TEXTS}
    expected[f"{long_text} a@b.co"] = f"{long_text} [EMAIL]"
    documents_df = create_documents_df(spark, [(None, text) for text in expected] * 2)
    result = redact_personal_data(documents_df)
    assert result.columns == documents_df.columns
    assert as_multiset(result.select("text", "redacted")) == as_multiset(
        [*expected.items()] * 2
    )
    emoji_row = result.filter("startswith(text, '😀')").first()
    assert (emoji_row.spans, emoji_row.node) == ([("email", 11, 37, True)], "extra")


def test_handles_invalid_utf8_and_empty_input(spark):
    malformed_df = spark.sql("SELECT string(x'FF20') || 'a@b.co' AS text")
    assert redact_personal_data(malformed_df).first().redacted == "\ufffd [EMAIL]"
    assert redact_personal_data(create_documents_df(spark, [])).collect() == []
