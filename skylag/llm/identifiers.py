"""Parsers that expand an anchor match into a validated span of personally identifiable information (PII).

Each parser takes the text, the anchor's offsets and ``floor``, the end offset of its previous match. It only scans
around the anchor and never before ``floor``, so parsing time is linear in the length of the text.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Collection
from typing import NamedTuple


class ParseResult(NamedTuple):
    """The range consumed by a parser. An invalid range is neither reported as a span nor scanned again."""

    start: int
    end: int
    is_valid: bool = True


class DetectionRule(NamedTuple):
    """A PII type, its parser and the lowercase anchors that trigger the parser."""

    kind: str
    anchors: Collection[str]
    parse: Callable[[str, int, int, int], ParseResult | None]


_DIGITS = frozenset(string.digits)
_MAILBOX_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")

# Patterns matched from the first character of a candidate value.
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++", re.IGNORECASE | re.ASCII
)
_IPV4_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_IPV6_PATTERN = re.compile(r"[0-9A-Fa-f:]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CREDENTIALS_PATTERN = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++(?=@)")

# The separator between a keyword and its value, such as " no.: ", and the value patterns that can follow it.
_KEYWORD_SEPARATOR_PATTERN = (
    r"(?![a-z])(?: (?:number|num|no|nr|id))?[\"'.]? ?(?:is |[:=#]){0,2} ?[\"']?"
)
_VALUE_PATTERNS = {
    "number": r"\(?[0-9][ ()./0-9-]{5,22}[0-9]",
    "iban": r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}",
    "ssn": r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}",
    "account": r"[0-9](?:[ -]?[0-9]){5,19}",
    "secret": r"[^\s\"',;&]{8,}+",
}
_AFTER_KEYWORD_PATTERNS = {
    name: re.compile(
        rf"{_KEYWORD_SEPARATOR_PATTERN}({value})", re.IGNORECASE | re.ASCII
    )
    for name, value in _VALUE_PATTERNS.items()
}
_STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z0-9][\w.'-]{0,24} ){1,3}\Z"
)
_MAX_STREET_PREFIX_CHARS = 86


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address around a literal, URL-encoded or obfuscated at-sign."""
    domain_match = (
        _DOMAIN_PATTERN if end - start == 1 else _OBFUSCATED_DOMAIN_PATTERN
    ).match(text, end)
    if (
        domain_match
        and (mailbox_start := _find_run_start(text, start, floor, _MAILBOX_CHARS))
        < start
    ):
        return ParseResult(mailbox_start, domain_match.end())
    return None


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _IPV4_PATTERN.match(text, _find_run_start(text, start, floor, _DIGITS))
    if not match:
        return None
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return ParseResult(
        *match.span(),
        all(len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets),
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address. At least three groups are required, since ``a::b`` is usually source code."""
    span_start, span_end = _IPV6_PATTERN.match(
        text, _find_run_start(text, start, floor, _IPV6_CHARS)
    ).span()
    address = text[span_start:span_end]
    if sum(map(bool, address.split(":"))) < 3 or not _has_word_boundaries(
        text, span_start, span_end
    ):
        return ParseResult(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(span_start, span_end, False)
    return ParseResult(span_start, span_end)


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _CARD_PATTERN.match(text, start)
    if not match:
        return None
    digits = match[0].replace(" ", "").replace("-", "")
    return ParseResult(*match.span(), 13 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _PHONE_PATTERN.match(text, start)
    return (
        ParseResult(*match.span(), 9 <= _count_digits(match[0]) <= 15)
        if match
        else None
    )


def _parse_credentials(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse ``user:password`` between a URL's scheme and host."""
    match = _CREDENTIALS_PATTERN.match(text, end)
    return ParseResult(*match.span()) if match else None


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse a house number and a capitalised street name followed by a street suffix."""
    match = _STREET_PREFIX_PATTERN.search(
        text, max(floor, start - _MAX_STREET_PREFIX_CHARS), start + 1
    )
    is_address = (
        match and text[start + 1].isupper() and not text[end : end + 1].isalnum()
    )
    return ParseResult(match.start(), end) if is_address else None


def _parse_local_phone(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _match_after_keyword("number", text, start, end)
    return (
        ParseResult(*match.span(1), 7 <= _count_digits(match[1]) <= 15)
        if match
        else None
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the longest IBAN that passes the mod-97 check and ends at a word boundary.

    Shorter prefixes are tried because the pattern can also match words that follow the IBAN.
    """
    if match := _match_after_keyword("iban", text, start, end):
        for span_end in range(match.end(), match.start(1) + 14, -1):
            iban = text[match.start(1) : span_end].replace(" ", "")
            number = int(
                "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
            )
            if (
                number % 97 == 1
                and text[span_end - 1] != " "
                and _has_word_boundaries(text, match.start(1), span_end)
            ):
                return ParseResult(match.start(1), span_end)
    return None


def _make_value_parser(
    value_type: str,
) -> Callable[[str, int, int, int], ParseResult | None]:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = _match_after_keyword(value_type, text, start, end)
        return (
            ParseResult(*match.span(1), _has_word_boundaries(text, *match.span(1)))
            if match
            else None
        )

    return parse


def _parse_secret(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an assigned secret. It must mix letters and digits, to filter out prose and variable names."""
    match = _match_after_keyword("secret", text, start, end)
    if not match:
        return None
    is_assigned = not {":", "="}.isdisjoint(text[end : match.start(1)])
    looks_like_secret = (
        _count_digits(match[1]) > 0
        and any(map(str.isalpha, match[1]))
        and "(" not in match[1]
    )
    return ParseResult(*match.span(1), is_assigned and looks_like_secret)


def _match_after_keyword(
    value_type: str, text: str, start: int, end: int
) -> re.Match | None:
    """Match the value after a keyword, unless the keyword is part of a longer word."""
    return (
        None
        if text[max(start - 1, 0) : start].isalpha()
        else _AFTER_KEYWORD_PATTERNS[value_type].match(text, end)
    )


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _count_digits(text: str) -> int:
    return sum(map(text.count, string.digits))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


# PII types identified by format alone. Each is detected independently of the others.
BASIC_RULES = (
    DetectionRule("email", ["@"], _parse_email),
    DetectionRule(
        "ip",
        [f"{left}.{right}" for left in string.digits for right in string.digits],
        _parse_ipv4,
    ),
    DetectionRule("card", list(string.digits), _parse_card),
    DetectionRule("phone", [f"+{digit}" for digit in string.digits], _parse_phone),
)
# PII types identified by context: a URL scheme, a separator or a keyword.
CONTEXT_RULES = (
    DetectionRule(
        "spelled_email", ["%40", "[at]", "(at)", " [at] ", " (at) "], _parse_email
    ),
    DetectionRule(
        "ipv6",
        [
            "::",
            *(
                f"{digit}:{hex_digit}"
                for digit in string.digits
                for hex_digit in "0123456789abcdef"
            ),
        ],
        _parse_ipv6,
    ),
    DetectionRule("login", ["://"], _parse_credentials),
    DetectionRule(
        "street",
        [
            " street",
            " avenue",
            " road",
            " boulevard",
            " lane",
            " drive",
            " blvd",
            " ave",
        ],
        _parse_street_address,
    ),
    DetectionRule(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax", "sms", "callto"],
        _parse_local_phone,
    ),
    DetectionRule("iban", ["iban"], _parse_iban),
    DetectionRule("ssn", ["ssn", "social security"], _make_value_parser("ssn")),
    DetectionRule(
        "account",
        ["account", "acct", "routing", "passport"],
        _make_value_parser("account"),
    ),
    DetectionRule(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "api key",
            "apikey",
        ],
        _parse_secret,
    ),
)
