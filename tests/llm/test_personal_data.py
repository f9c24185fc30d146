"""Tests for PII detection and redaction. All addresses, numbers and passwords in this file are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skylag.llm import queries
from skylag.llm.personal_data import (
    BASIC_PII_KINDS,
    find_personal_data,
    redact_personal_data,
    scan_text,
)
from skylag.sources.tables import read_table
from tests.llm.corpus import collect_by_id, documents


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        digit if i % 2 == 0 else sum(extract_digits(str(2 * digit)))
        for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_pii(text):
    return [(kind, text[start:end]) for kind, start, end in scan_text(text.encode())]


FRAGMENTS = [
    *"@@..--++  ()0019aZ_%é😀İ:\n",
    "255",
    "256",
    "0000",
    "4111 1111 1111 1111",
    "1.2",
    "a.b",
    "+1 555 010",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_basic_pii_spans_equal_leftmost_regex_matches(text):
    assert [
        span for span in scan_text(text.encode()) if span.kind in BASIC_PII_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a@b.org@c.org, x@y", [("email", "a@b.org")]),
        ("1.2.3.4.5.6.7.8 but 300.1.1.1.1", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        (
            "4111-1111-1111-1111, not 4111 1111 1111 1111 7",
            [("card", "4111-1111-1111-1111")],
        ),
        ("+1 (555) 010-9999. Or +1 555", [("phone", "+1 (555) 010-9999")]),
        (
            "Ann.Lee [AT] example [dot] org",
            [("spelled_email", "Ann.Lee [AT] example [dot] org")],
        ),
        ("/?to=ann%40example.org&x", [("spelled_email", "ann%40example.org")]),
        ("from 2001:DB8::8a2e:370:7334.", [("ipv6", "2001:DB8::8a2e:370:7334")]),
        ("ftp://ann:made-up@localhost/a", [("login", "ann:made-up")]),
        ("at 221b Made Up Street, upstairs", [("street", "221b Made Up Street")]),
        (
            "Tel.: (030) 555-0199 or tel:5550123",
            [("local_phone", "(030) 555-0199"), ("local_phone", "5550123")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 was used",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("social security number is 123-45-6789.", [("ssn", "123-45-6789")]),
        ("Account no. 0012-345678", [("account", "0012-345678")]),
        ('{"db_password": "madeup123"}', [("secret", "madeup123")]),
    ],
)
def test_expands_anchors_to_full_pii_spans(text, expected):
    assert find_pii(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "See https://example.org:8080/a, std::cafe::add and version 1.2.3 at 12:30:45.",
        "The hotel 5550123 took 3 more street cars into account in 2024.",
        "IBAN GB00 WEST 1234 5698 7654 32 and SSN 000-12-3456 do not check out.",
        "token = tokenizer.next(1); a password: forgotten; the secret ingredient9",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii(text) == []


@pytest.mark.parametrize(
    "piece",
    [
        "a",
        "a@",
        "@a",
        "1",
        "1.",
        "1 ",
        "+1",
        "+1 (",
        "1:",
        "://a",
        "token=",
        "a%40",
        "iban ",
    ],
)
def test_scans_adversarial_input_in_linear_time(piece):
    start_time = time.process_time()
    scan_text((piece * 200_000).encode())
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_text = "é " * 2_000_000 + "a@b.org"
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "0" * 9000 + ".1.1.1"),
        (3, long_text),
    ]
    actual = find_personal_data(documents(spark, rows)).collect()
    expected = [
        (1, []),
        (1, []),
        (None, []),
        (2, [("ip", 0, 9006)]),
        (3, [("email", len(long_text) - 7, len(long_text))]),
    ]
    assert [(row.doc_id, list(map(tuple, row.spans))) for row in actual] == expected
    assert find_personal_data(documents(spark, [])).count() == 0


def test_redaction_preserves_columns_and_removes_all_pii(spark):
    docs = documents(
        spark,
        [(1, "😀 ftp://ann:made-up@example.org, 192.0.2.1"), (2, None), (3, "clean")],
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert collect_by_id(redacted_df, "text") == {
        1: "😀 ftp://[LOGIN], [IP]",
        2: None,
        3: "clean",
    }
    assert not any(collect_by_id(find_personal_data(redacted_df), "spans").values())
    assert collect_by_id(redact_personal_data(docs, ["ip"]), "text")[1].endswith(
        "example.org, [IP]"
    )
    with pytest.raises(ValueError, match="kinds"):
        find_personal_data(docs, ["shoe_size"])


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    count_columns = [f"n_{kind}" for kind in BASIC_PII_KINDS]
    actual = collect_by_id(
        queries.personal_data(spark, sample_dir), *count_columns, "base_sha256", "spans"
    )
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    assert actual.keys() == texts.keys() and any(row[-1] for row in actual.values())
    for doc_id, text in texts.items():
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected = [sum(span[0] == kind for span in spans) for kind in BASIC_PII_KINDS]
        assert list(actual[doc_id][:-1]) == [
            *expected,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert actual[doc_id][-1].startswith(serialized_spans)
