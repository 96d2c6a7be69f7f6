# All credentials in this file are fake test values.
import hashlib
import random
import re

from platewise.llm.queries import secret_spans
from platewise.llm.secrets import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    make_documents_with_ids,
    read_sample_column,
    with_conflicting_columns,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0ForThisTest1MadeUp2ForThisTest3xy"


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_detections_match_brute_force(spark):
    rng = random.Random(8)
    fragments = [
        *" :=\"'\né😀x",
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "AKIA",
        "MADEUP00",
        "0123456789ab",
        "\n\n",
        ": ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        f"😀 {FAKE_ACCESS_KEY_ID} " * 5000,
        "f" * 300_000,
    ]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(400)]
    actual = collect_sorted_by_key(
        find_secrets(with_conflicting_columns(documents(spark, texts))), "spans"
    )
    assert [
        [span for span in spans if span.kind in PATTERNS] for spans in actual
    ] == list(map(brute_force, texts))


def test_query_matches_brute_force(spark, sample_data):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    expected = [
        summarize_spans(brute_force(text))
        for text in read_sample_column(sample_data, "documents", "text")
    ]
    actual_df = secret_spans(spark, str(sample_data / "sf0.01"))
    assert (
        collect_sorted_by_key(actual_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def test_weak_candidates_require_complementary_match_in_scope(spark):
    cases = {
        f"see {FAKE_SECRET_KEY}": [],
        f"{FAKE_SECRET_KEY} {FAKE_SECRET_KEY}": [],
        "user=jo host=db.example.org": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            FAKE_ACCESS_KEY_ID,
            FAKE_SECRET_KEY,
        ],
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": [
            FAKE_SECRET_KEY,
            FAKE_ACCESS_KEY_ID,
        ],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}": [
            FAKE_SECRET_KEY,
            FAKE_ACCESS_KEY_ID,
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY_ID],
        f"{FAKE_ACCESS_KEY_ID}\n[staging]\n{FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY_ID],
        "Server=db.example.org;Uid=jo;Pwd=1234;": [
            "Server=db.example.org",
            "Uid=jo",
            "Pwd=1234",
        ],
        "login: jo, password: letmein": ["login: jo", "password: letmein"],
        "at pg://jo:pw@db:5432/x": ["pg://jo:pw@db:5432", "//jo:pw@"],
        f"https://example.org/files/{FAKE_SECRET_KEY}": [],
    }
    actual = collect_sorted_by_key(find_secrets(documents(spark, cases)), "spans")
    assert {
        text: [text[span.start : span.end] for span in spans]
        for text, spans in zip(cases, actual)
    } == cases


def test_credential_parts_pair_at_any_distance_within_scope(spark):
    filler = "and so on\n" * 10_000
    texts = [
        f"{FAKE_ACCESS_KEY_ID} {filler}{FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY_ID} {filler}\n{FAKE_SECRET_KEY}",
        f"Pwd=1234 {filler}Uid=jo",
    ]
    texts.append(f"{FAKE_SECRET_KEY} " * 2000 + FAKE_ACCESS_KEY_ID)
    kinds = [
        [span.kind for span in spans]
        for spans in collect_sorted_by_key(
            find_secrets(documents(spark, texts)), "spans"
        )
    ]
    assert kinds == [
        ["access", "key"],
        ["access"],
        ["passphrase", "user"],
        ["key"] * 2000 + ["access"],
    ]


def test_handles_duplicates_null_ids_and_empty_input(spark):
    rows = [
        (None, f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}"),
        (1, f" {FAKE_ACCESS_KEY_ID}"),
        (1, f" {FAKE_ACCESS_KEY_ID}"),
        (1, FAKE_SECRET_KEY),
    ]
    expected = [[("access", 0, 20), ("key", 21, 61)], [], [("access", 1, 21)]]
    assert (
        collect_sorted_by_key(
            find_secrets(make_documents_with_ids(spark, rows)), "spans"
        )
        == expected
    )
    assert find_secrets(documents(spark, [])).isEmpty()
