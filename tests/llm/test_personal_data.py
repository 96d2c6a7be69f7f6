# All addresses, numbers and accounts in this file are synthetic test data.
import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    spans_in,
)
from platewise.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_key,
    documents,
    make_documents_with_ids,
    read_sample_column,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(map(int, str(digit << pos % 2)))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text: str) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(
        st.sampled_from(
            [
                *"@@...+- ()aZé😀17",
                "256",
                "00",
                "1.2",
                "b.c",
                "4111111111111111",
                "5550100123",
            ]
        )
    )
)
@settings(max_examples=3000, deadline=None, database=None)
def test_anchor_expansion_matches_regex_reference(fragments):
    text = "".join(fragments) * 2
    assert [
        span for span in spans_in(ascii_lower(text)) if span[0] in PATTERNS
    ] == brute_force_pii_spans(text)


def test_query_matches_brute_force(spark, sample_data):
    def summarize_spans(spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS)
        return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    expected = [
        summarize_spans(brute_force_pii_spans(text))
        for text in read_sample_column(sample_data, "documents", "text")
    ]
    result_df = personal_data_spans(spark, str(sample_data / "sf0.01"))
    assert (
        collect_sorted_by_key(
            result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (
            "Mail jo.b [at] example [dot] org now",
            [("masked_email", "jo.b [at] example [dot] org")],
        ),
        ("Tel: (030) 555-0100.", [("local_phone", "(030) 555-0100")]),
        ("ftp://jo:pw@host/file", [("login", "jo:pw")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 12-345678, thanks", [("account", "12-345678")]),
        ("I live at 12a Old Mill Road.", [("address", "12a Old Mill Road")]),
        ("A hotel: 5550100, 3 wide roads and an account of 1999", []),
    ],
)
def test_context_cues_detect_additional_pii_types(text, wanted):
    assert [
        (pii_type, text[start:end])
        for pii_type, start, end in spans_in(ascii_lower(text))
    ] == wanted


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark):
    docs = documents(spark, ["😀 A@b.cd é 10.0.0.1!", "jo@10.0.0.1 x", None])
    assert collect_sorted_by_key(redact_personal_data(docs), "text") == [
        "😀 [EMAIL] é [IP]!",
        "[EMAIL] x",
        None,
    ]


def test_handles_edge_case_rows_and_adversarial_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "1" * 200_000 + ".1.1.1",
        "a" * 200_000 + "@",
        "@" * 100_000,
        "+1" + " " * 100_000,
    ]
    assert collect_sorted_by_key(
        find_personal_data(with_conflicting_columns(documents(spark, texts))), "spans"
    ) == [[]] * len(texts)
    rows = [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")]
    assert (
        collect_sorted_by_key(
            find_personal_data(make_documents_with_ids(spark, rows)), "spans"
        )
        == [[("email", 0, 5)]] * 3
    )
    assert find_personal_data(documents(spark, [])).isEmpty()
