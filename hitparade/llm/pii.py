"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. A small
parser expands each anchor to the boundaries of the value and validates it. Parsers either resume
where they stopped or use a bounded lookback, so the runtime is linear in the text length.

*Base* spans are standalone values in their standard format. For each kind, they are the leftmost
non-overlapping matches. Substrings of a match that fails validation are not retried.

- ``email``: a local part, ``@`` and a domain of two or more labels.
- ``ip``: four dot-separated numbers up to 255.
- ``card``: 12 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn
  check.
- ``phone``: ``+`` and 9 to 15 digits, optionally separated by spaces, parentheses, dots or hyphens.

Extended spans cover spelled-out, escaped and accented emails, IPv6 addresses, street addresses in
English, German, French and Spanish, IBANs, social security and national phone numbers, card and
phone numbers adjacent to other digits, URL credentials, and phone numbers, PO boxes, accounts and
secrets that follow a keyword.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hitparade.llm.batches import with_text_fields

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account", "secret")

_REDACTION_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, base: BOOLEAN>>, redacted STRING"

_LOOKBACK_CHARS = 70
# Street keywords, grouped by address format. The German ones are suffixes of the street name.
_ENGLISH_STREETS = (
    " street",
    " avenue",
    " road",
    " lane",
    " boulevard",
    " st.",
    " ave.",
    " rd.",
)
_GERMAN_STREETS = ("straße ", "strasse ", "str. ", "allee ", "gasse ")
_FRENCH_STREETS = (" rue ", " avenue ", " boulevard ", " impasse ", " chemin ")
_SPANISH_STREETS = ("calle ", "avenida ", "paseo ")
# Each entry is a country code followed by that country's IBAN length.
_IBAN_FORMATS = """
    ad24 ae23 al28 at20 az28 ba20 be16 bg22 bh22 bi27 br29 by28 ch21 cr22 cy28 cz24 de22 dj27 dk18
    do28 ee20 eg29 es24 fi18 fk18 fo18 fr27 gb22 ge22 gi23 gl18 gr27 gt28 hn28 hr21 hu28 ie22 il23
    iq23 is26 it27 jo30 kw30 kz20 lb28 lc32 li21 lt20 lu20 lv21 ly25 mc27 md24 me22 mk19 mn20 mr27
    mt31 mu30 ni28 nl18 no15 om23 pk24 pl28 ps29 pt25 qa29 ro24 rs22 ru33 sa24 sc31 sd18 se24 si19
    sk24 sm27 so23 st25 sv28 tl23 tn24 tr26 ua29 va22 vg24 xk20 ye30
"""
_IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in _IBAN_FORMATS.split()}
_IBAN_LETTER_VALUES = str.maketrans(
    {char: str(int(char, 36)) for char in string.ascii_lowercase}
)

# Parsers receive ASCII-lowercased text and only match patterns next to their anchor.
_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
# Latin, Greek and Cyrillic only: in scripts without spaces, an email would match the whole sentence.
_ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x530))))
_EXTENDED_LOCAL_PART_CHARS = _LOCAL_PART_CHARS | frozenset(_ACCENTED + "'")
_EXTENDED_DOMAIN = re.compile(rf"(?:[a-z0-9{_ACCENTED}-]++\.)+[a-z{_ACCENTED}]{{2,}}+")
_HEX_DIGITS = frozenset("0123456789abcdef")
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_SPELLED_OUT_EMAIL = re.compile(
    r" at [a-z0-9-]++(?: dot [a-z0-9-]++)* dot (?:com|net|org|edu|gov)\b"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_COLON_GROUPS = re.compile(r"[0-9a-f:]++")
_GROUPED_DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_EMBEDDED_CARD = re.compile(r"\b[0-9]{15,16}\b|^[3-6][0-9]{3}(?:[ -][0-9]{4}){3}\b")
_PHONE_CANDIDATE = re.compile(r"[0-9][ ().0-9-]*+")
_LEADING_PHONE = re.compile(r"(?:[^0-9]*+[0-9]){10,15}?(?=\.? )")
_NATIONAL_PHONE = re.compile(
    r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b"
)
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-[0-9]{4}\b")
_IBAN_PATTERNS = {
    country: re.compile(rf"[a-z]{{2}}[0-9]{{2}}(?: ?[a-z0-9]){{{length - 4}}}\b")
    for country, length in _IBAN_LENGTHS.items()
}
_NAME = r"[^\W\d_]{2,20}+(?:-[^\W\d_]{2,20}+){0,3}"
_HOUSE_NUMBER = r"(?<![\w.-])[0-9]{1,5}+[a-z]?(?![.,-]?\w)"
_ORDINAL = r"[0-9]{1,3}(?:st|nd|rd|th)"
_URL_CREDENTIALS = re.compile(r"([^\s/:@]++:[^\s/@]++)@")
_KEYWORD_SUFFIX = r"(?: ?(?:number|no|nr|id))?(?: is)?[ .:=#]{0,4}"
_PHONE_AFTER_KEYWORD = re.compile(
    _KEYWORD_SUFFIX + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})\b"
)
_ACCOUNT_AFTER_KEYWORD = re.compile(
    _KEYWORD_SUFFIX + r"([a-z]{0,3}[0-9](?:[ -]?[0-9]){6,19})\b"
)
_SSN_AFTER_KEYWORD = re.compile(
    _KEYWORD_SUFFIX + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?[0-9]{4})\b"
)
_SECRET_AFTER_KEYWORD = re.compile(
    r"""(?:["']? {0,3}[:=]| is ) {0,3}["']?([^\s"',;&]{8,}+)"""
)
_BEARER_TOKEN = re.compile(r" ([a-z0-9._~+/-]{16,}+=*+)")
_PHONE_LINK = re.compile(r"(\+[0-9](?:-?[0-9]){6,14})\b")
_PO_BOX_NUMBER = re.compile(r" #?([0-9]{1,6})\b")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool = False


def redact_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the PII ``spans`` and the ``redacted`` text, with placeholders such as ``[EMAIL]``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in ``KINDS``
    order, and overlapping spans share one placeholder. Null text is treated as empty, and rows are
    processed independently. Existing ``spans`` and ``redacted`` columns are overwritten; all others
    are preserved.
    """
    return with_text_fields(documents, text_column, _redact_batch, _REDACTION_SCHEMA)


def find_spans(lowercase_text: str) -> list[Span]:
    """Find the PII spans in text that is already ASCII-lowercased."""
    spans, parser_offsets = [], {}
    for last_index, (length, parsers) in _build_anchor_automaton().iter(lowercase_text):
        start = last_index + 1 - length
        for parse in parsers:
            floor = parser_offsets.get(parse, 0)
            if start >= floor:
                parser_offsets[parse], new_spans = parse(
                    lowercase_text, start, last_index + 1, floor
                )
                spans += new_spans
    base_starts = {(span.kind, span.end): span.start for span in spans if span.base}
    unique_spans = {
        span
        for span in spans
        if span.base or span.start < base_starts.get((span.kind, span.end), span.end)
    }
    return sorted(
        unique_spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _redact_batch(texts: pa.Array) -> Iterator[list]:
    spans = [
        find_spans(lowercase_text)
        for lowercase_text in pc.ascii_lower(texts).to_pylist()
    ]
    redacted = [
        _redact(text.as_py(), text_spans)
        for text, text_spans in zip(texts, spans)
        if text_spans
    ]
    yield spans
    yield pc.replace_with_mask(
        texts, list(map(bool, spans)), pa.array(redacted, texts.type)
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


# Each parser takes the anchor's start and end offsets and ``floor``, the offset up to which it has
# already consumed the text. It returns the updated floor and any matched spans.


def _parse_email(text, start, end, floor):
    span_start = _scan_backward(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    if span_start == start or not domain:
        return floor, []
    return domain.end(), [Span("email", span_start, domain.end(), base=True)]


def _parse_extended_email(text, start, end, floor):
    """Parse an email with accents, apostrophes or an escaped at-sign, excluding leading quotes."""
    lookback_start = max(floor, start - _LOOKBACK_CHARS)
    local_part = text[
        _scan_backward(text, start, lookback_start, _EXTENDED_LOCAL_PART_CHARS) : start
    ].lstrip("'")
    if domain := local_part and _EXTENDED_DOMAIN.match(text, end):
        return domain.end(), [Span("email", start - len(local_part), domain.end())]
    return end, []


def _parse_obfuscated_email(text, start, end, floor):
    local_end = start - text.endswith(" ", floor, start)
    span_start = _scan_backward(text, local_end, floor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    if span_start == local_end or not domain:
        return floor, []
    return domain.end(), [Span("email", span_start, domain.end())]


def _parse_spelled_out_email(text, start, end, floor):
    """Search backward from the first "dot" for "at", which is too common to use as an anchor."""
    at_index = text.rfind(" at ", max(floor, start - _LOOKBACK_CHARS), start)
    span_start = _scan_backward(text, at_index, floor, _LOCAL_PART_CHARS)
    match = span_start < at_index and _SPELLED_OUT_EMAIL.match(text, at_index)
    return (
        (match.end(), [Span("email", span_start, match.end())])
        if match
        else (start, [])
    )


def _parse_ipv4(text, start, end, floor):
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    is_address = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return match.end(), (
        [Span("ip", start, match.end(), base=True)] if is_address else []
    )


def _parse_ipv6(text, start, end, floor):
    span_start = _scan_backward(text, start, floor, _HEX_DIGITS)
    match = _COLON_GROUPS.match(text, span_start)
    n_groups = sum(map(bool, match[0].split(":")))
    if (
        n_groups < 3
        or not _is_word_start(text, span_start)
        or text[match.end() : match.end() + 1].isalnum()
    ):
        return match.end(), []
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return match.end(), []
    return match.end(), [Span("ip", span_start, match.end())]


def _parse_card(text, start, end, floor):
    match = _GROUPED_DIGITS.match(text, start)
    if _is_valid_card_number(match[0]):
        return match.end(), [Span("card", start, match.end(), base=True)]
    cards = (
        candidate
        for candidate in _EMBEDDED_CARD.finditer(match[0])
        if _is_valid_card_number(candidate[0])
    )
    return match.end(), [
        Span("card", start + card.start(), start + card.end()) for card in cards
    ]


def _parse_phone(text, start, end, floor):
    match = _PHONE_CANDIDATE.match(text, end)
    number = match[0].rstrip(" ().-") if match else ""
    span_end = end + len(number)
    if 9 <= sum(map(str.isdigit, number)) <= 15:
        return span_end, [Span("phone", start, span_end, base=True)]
    prefix = _LEADING_PHONE.match(number)
    return span_end, [Span("phone", start, end + prefix.end())] if prefix else []


def _parse_formatted_number(text, start, end, floor):
    span_start = start - text.endswith("(", 0, start)
    for kind, pattern in (("phone", _NATIONAL_PHONE), ("account", _SSN)):
        if match := _is_word_start(text, span_start) and pattern.match(
            text, span_start
        ):
            return match.end(), [Span(kind, *match.span())]
    return _DOTTED_NUMBERS.match(text, start).end(), []


def _parse_iban(text, start, end, floor):
    """Parse an IBAN, using the preceding country code for its length, and run the mod-97 check."""
    span_start = start - 2
    pattern = (
        span_start >= floor
        and _is_word_start(text, span_start)
        and _IBAN_PATTERNS.get(text[span_start:start])
    )
    if match := pattern and pattern.match(text, span_start):
        iban = match[0].replace(" ", "")
        remainder = int((iban[4:] + iban[:4]).translate(_IBAN_LETTER_VALUES)) % 97
        if remainder == 1 and 2 * sum(map(str.isdigit, iban)) > len(iban):
            return match.end(), [Span("account", *match.span())]
    return floor, []


def _make_address_parser(prefix_pattern: str, suffix_pattern: str):
    """Build an address parser from the patterns before and after the street keyword."""
    prefix_regex = re.compile(rf"{prefix_pattern}\Z")
    suffix_regex = re.compile(suffix_pattern)

    def parse(text, start, end, floor):
        suffix = suffix_regex.match(text, end)
        prefix = suffix and prefix_regex.search(
            text, max(floor, start - _LOOKBACK_CHARS), start
        )
        return (
            (suffix.end(), [Span("address", prefix.start(), suffix.end())])
            if prefix
            else (floor, [])
        )

    return parse


def _make_keyword_parser(kind, pattern, is_valid=bool):
    """Build a parser that matches ``pattern`` after the anchor and extracts its first group."""

    def parse(text, start, end, floor):
        match = (text[start] == ":" or _is_word_start(text, start)) and pattern.match(
            text, end
        )
        if not match:
            return floor, []
        return match.end(), [Span(kind, *match.span(1))] if is_valid(match[1]) else []

    return parse


def _scan_backward(
    text: str, position: int, floor: int, allowed_chars: frozenset
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _is_word_start(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _is_valid_card_number(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_secret(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    secret_keywords = (
        "password",
        "passwd",
        "token",
        "secret",
        "api_key",
        "apikey",
        "access_key",
    )
    english_name = rf"(?!the\b|a\b)(?:{_NAME}|{_ORDINAL})"
    french_name = rf"(?:(?:de|du|des|la) |[dl]['’]){{0,2}}{_NAME}"
    automaton = ahocorasick.Automaton()
    for anchors, *parsers in (
        (["@"], _parse_email, _parse_extended_email),
        (
            ["%40", "&#64;", "&#x40;", "\N{FULLWIDTH COMMERCIAL AT}"],
            _parse_extended_email,
        ),
        (["[at]", "(at)"], _parse_obfuscated_email),
        ([" dot "], _parse_spelled_out_email),
        (
            _ENGLISH_STREETS,
            _make_address_parser(
                rf"{_HOUSE_NUMBER}(?: {english_name}){{1,3}}", r"(?!\w)"
            ),
        ),
        (
            _GERMAN_STREETS,
            _make_address_parser(rf"\b(?:{_NAME}-?|\w{{3,20}}er )", _HOUSE_NUMBER),
        ),
        (
            _FRENCH_STREETS,
            _make_address_parser(rf"{_HOUSE_NUMBER}(?: bis| ter)?,?", french_name),
        ),
        (
            _SPANISH_STREETS,
            _make_address_parser(
                r"(?<!\w)", rf"{_NAME}(?: {_NAME}){{0,3}},? {_HOUSE_NUMBER}"
            ),
        ),
        (
            ["p.o. box", "po box", "postfach"],
            _make_keyword_parser("address", _PO_BOX_NUMBER),
        ),
        (string.digits, _parse_ipv4, _parse_card, _parse_formatted_number, _parse_iban),
        ([":"], _parse_ipv6),
        (["+"], _parse_phone),
        (["://"], _make_keyword_parser("secret", _URL_CREDENTIALS)),
        (
            ["tel", "telephone", "phone", "mobile", "fax"],
            _make_keyword_parser("phone", _PHONE_AFTER_KEYWORD),
        ),
        (["tel:", "sms:"], _make_keyword_parser("phone", _PHONE_LINK)),
        (
            ["account", "acct", "passport"],
            _make_keyword_parser("account", _ACCOUNT_AFTER_KEYWORD),
        ),
        (
            ["ssn", "social security"],
            _make_keyword_parser("account", _SSN_AFTER_KEYWORD),
        ),
        (
            secret_keywords,
            _make_keyword_parser("secret", _SECRET_AFTER_KEYWORD, _is_secret),
        ),
        (["bearer"], _make_keyword_parser("secret", _BEARER_TOKEN, _is_secret)),
    ):
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton
