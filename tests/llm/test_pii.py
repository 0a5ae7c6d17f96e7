"""Tests for PII detection. All addresses, numbers and secrets here are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_rows, read_stored_records
from tests.support import assert_same_rows, rows
from tillwise.llm import pii
from tillwise.llm.queries import personal_data_spans


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = {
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


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "1.2.3",
    "007",
    "4111 1111 1111 1111",
    "é",
    "٣",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_mentions_match_reference_regexes(text):
    assert [
        mention[:3]
        for mention in pii.find_mentions(text)
        if mention[0] in pii.BASE_KINDS
    ] == brute_force_pii_spans(text)


def test_very_long_runs_are_searched_in_linear_time():
    text = " ; ".join(
        [
            "a" * 300_000,
            "1" * 300_000,
            "+1" + " " * 300_000,
            "0" * 5_000 + "1.2.3.4",
            "x@y.org",
        ]
    )
    assert [kind for kind, *_ in pii.find_mentions(text) if kind in pii.BASE_KINDS] == [
        "email",
        "ip",
    ]


def test_corpus_pii_spans_match_brute_force(spark, small_corpus):
    def summarize_spans(text):
        spans = brute_force_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(kind == target_kind for kind, *_ in spans)
            for target_kind in REFERENCE_FORMATS
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual = rows(personal_data_spans(spark, small_corpus).drop("spans"))
    assert_same_rows(
        actual,
        [
            (doc_id, *summarize_spans(text))
            for doc_id, text in read_stored_records(small_corpus)
        ],
    )


def test_confidence_propagates_from_seeds_through_only_two_patterns(spark):
    badges = [f"QX-{i}7731" for i in range(12)]
    texts = [
        *(f"😀 reach me at user{i}@example.org" for i in range(60)),
        *(f"reach me at {badge}" for badge in badges),
        *(f"staff badge {badge}" for badge in badges),
        "staff badge ZZ-90210",
        *(f"part number PN-{i}0042" for i in range(20)),
        *(f"part number {badge}" for badge in badges[:3]),
        *["weather code 10.0.0.1"] * 50,
        "weather code WX-55555",
        'my token = "0f3a9c0f3a9c0f3a9c", member AB-123456 AKIA' + "X" * 16,
    ]
    known_values_df = spark.createDataFrame([("ab-123456",), (None,)], "value string")
    findings = pii.find_personal_data(
        documents(spark, list(enumerate(texts))), known_values_df
    )
    redacted = dict(
        zip(texts, (text for _, text in sorted(rows(pii.redact(findings)))))
    )
    assert redacted[texts[0]] == "😀 reach me at <email>"
    assert redacted["staff badge ZZ-90210"] == "staff badge <identifier>"
    assert redacted["part number QX-07731"] == "part number <identifier>"
    assert redacted[texts[-1]] == 'my token = "<secret>", member <identifier> <secret>'
    assert all(
        redacted[text] == text
        for text in ("part number PN-10042", "weather code WX-55555")
    )
    assert {"reach me at _", "staff badge _"} <= {
        pattern for (pattern,) in rows(findings.patterns, "pattern")
    }


def test_scoring_continues_while_confidence_increases_without_new_matches(spark):
    # The second pattern initially scores 0.54, then 0.72 once the badges raise the first pattern's confidence.
    texts = [
        "staff badge ZZ-90210",
        *(f"reach me at user{i}@example.org" for i in range(22)),
        *(
            f"{context} QX-{i}7731"
            for context in ("reach me at", "staff badge")
            for i in range(12)
        ),
    ]
    result_df = pii.find_personal_data(
        documents(spark, list(enumerate(texts)))
    ).documents
    assert rows(result_df.filter("doc_id = 0"), "spans.kind") == [([pii.DISCOVERED],)]


def test_pattern_reaching_threshold_in_late_iteration_still_detects_identifiers(spark):
    # The second pattern scores 0.596 in the third iteration, and 0.648 in the fourth.
    texts = [
        *(f"staff badge ZZ-9021{i}" for i in range(4)),
        *(f"reach me at user{i}@example.org" for i in range(22)),
        *(
            f"{context} QX-{i}7731"
            for context in ("reach me at", "staff badge")
            for i in range(12)
        ),
    ]
    result_df = pii.find_personal_data(
        documents(spark, list(enumerate(texts)))
    ).documents
    assert (
        rows(result_df.filter("doc_id < 4"), "spans.kind") == [([pii.DISCOVERED],)] * 4
    )


def test_returns_spans_for_each_edge_case_row(spark):
    records = [
        *edge_case_rows(),
        (1, "a@b.c"),
        (1, "a@b.c"),
        (1, "x 1.2.3.4@b.c"),
        (None, "+1 (555) 555-0100"),
    ]
    span_rows = rows(
        pii.find_personal_data(documents(spark, records)).documents, "doc_id", "spans"
    )
    actual = [
        (doc_id, [(span["kind"], span["start"], span["end"]) for span in spans])
        for doc_id, spans in span_rows
    ]
    assert_same_rows(
        actual, [(doc_id, brute_force_pii_spans(text)) for doc_id, text in records]
    )


def test_empty_input_returns_no_findings(spark):
    findings = pii.find_personal_data(documents(spark, []))
    assert rows(findings.documents) == rows(findings.patterns) == []
