"""PII detection by anchor expansion.

A single Aho-Corasick pass finds the anchors that may indicate PII: at-signs, digits, URL schemes and context keywords.
At each anchor, a small parser expands to the boundaries of the candidate, which is then validated. No regex is
evaluated at every position, so runtime stays linear even on a single very long token.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platewise.llm.batches import Columns, map_text_batches
from platewise.llm.corpus import select_texts

Span = tuple[int, int]
# A parser takes the ASCII-lowercased text, the anchor's start and end, and the first unconsumed offset (`free`).
Parser = Callable[[str, int, int, int], Span | None]

DIGITS = frozenset(string.digits)
MAILBOX = frozenset(string.ascii_lowercase + string.digits + "._%+-")

DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
MASKED_DOMAIN = re.compile(r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++")
THREE_OCTETS = re.compile(r"[0-9]*+\.[0-9]++\.[0-9]++")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIALLED_NUMBER = re.compile(r" ?(\(?[0-9][ ().0-9-]{5,20}[0-9])(?![0-9])")
USER_INFO = re.compile(r"([^\s/?#@]{1,256})@")
IBAN_START = re.compile(r"[ :#.]{0,4}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
LABELLED_NUMBER = re.compile(
    r"(?: (?:number|no|nr|id))?[ :#.]{1,4}([a-z]{0,3}[0-9](?:[ -]?[0-9]){5,19}+)(?![a-z0-9])"
)
HOUSE_AND_NAME = re.compile(r"(?<![\w.-])[0-9]{1,5}[a-z]?,?(?: [^\W\d][\w'-]*){1,3}\Z")
MAX_ADDRESS_LENGTH = 80

# Keywords that precede an account or identity number, and street suffixes that end an address.
ACCOUNT_CUES = (
    "account",
    "acct",
    "konto",
    "compte",
    "cuenta",
    "passport",
    "ssn",
    "social security",
)
STREET_CUES = ("street", "avenue", "road", "boulevard", "lane", "drive")


def _make_around_anchor_parser(
    left_chars: frozenset[str], right_pattern: re.Pattern
) -> Parser:
    """Build a parser that matches one or more `left_chars` before the anchor and `right_pattern` after it."""

    def parse(text: str, start: int, end: int, free: int) -> Span | None:
        span_start = start
        while span_start > free and text[span_start - 1] in left_chars:
            span_start -= 1
        match = right_pattern.match(text, end) if span_start < start else None
        return match and (span_start, match.end())

    return parse


def _make_from_anchor_parser(pattern: re.Pattern) -> Parser:
    """Build a parser that matches `pattern` from the start of the anchor."""

    def parse(text: str, start: int, end: int, free: int) -> Span | None:
        match = pattern.match(text, start)
        return match and match.span()

    return parse


def _make_after_cue_parser(pattern: re.Pattern) -> Parser:
    """Build a parser that captures group 1 of `pattern` after an anchor that starts at a word boundary."""

    def parse(text: str, start: int, end: int, free: int) -> Span | None:
        match = None if text[start - 1 : start].isalnum() else pattern.match(text, end)
        return match and match.span(1)

    return parse


def _parse_iban(text: str, start: int, end: int, free: int) -> Span | None:
    """Parse an IBAN up to the last word boundary with a valid checksum, as the match may include trailing words."""
    match = IBAN_START.match(text, end)
    if not match:
        return None
    span_start, max_end = match.span(1)
    stops = (
        stop
        for stop in range(max_end, span_start, -1)
        if text[stop - 1] != " " and not text[stop : stop + 1].isalnum()
    )
    return next(
        ((span_start, stop) for stop in stops if _is_iban(text[span_start:stop])), None
    )


def _parse_address(text: str, start: int, end: int, free: int) -> Span | None:
    """Parse a street address: a house number and up to three words before the street suffix."""
    if text[end : end + 1].isalnum():
        return None
    match = HOUSE_AND_NAME.search(text, max(free, start - MAX_ADDRESS_LENGTH), start)
    return match and (match.start(), end)


def _has_digit_count_between(fewest: int, most: int, item: str) -> bool:
    return fewest <= sum(char in DIGITS for char in item) <= most


def _is_ip_address(item: str) -> bool:
    octets = (octet.lstrip("0") for octet in item.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(item: str) -> bool:
    """Return whether `item` has 14 to 19 digits and passes the Luhn check."""
    digits = [int(char) for char in reversed(item) if char in DIGITS]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_iban(item: str) -> bool:
    compact = item.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(digits) % 97 == 1


@dataclass(frozen=True)
class PiiType:
    """A PII type, defined by its anchors, span parser and validator."""

    name: str
    anchors: tuple[str, ...]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


PII_TYPES = (
    PiiType("email", ("@",), _make_around_anchor_parser(MAILBOX, DOMAIN)),
    PiiType(
        "ip",
        tuple(f".{digit}" for digit in string.digits),
        _make_around_anchor_parser(DIGITS, THREE_OCTETS),
        _is_ip_address,
    ),
    PiiType(
        "card",
        tuple(string.digits),
        _make_from_anchor_parser(DIGIT_GROUPS),
        _is_card_number,
    ),
    PiiType(
        "phone",
        ("+",),
        _make_from_anchor_parser(INTERNATIONAL_NUMBER),
        partial(_has_digit_count_between, 10, 15),
    ),
    PiiType(
        "masked_email",
        ("[at]", "(at)", " [at]", " (at)"),
        _make_around_anchor_parser(MAILBOX, MASKED_DOMAIN),
    ),
    PiiType(
        "local_phone",
        ("tel:", "fax:", "phone:"),
        _make_after_cue_parser(DIALLED_NUMBER),
        partial(_has_digit_count_between, 7, 15),
    ),
    PiiType(
        "login",
        ("http://", "https://", "ftp://", "sftp://", "ssh://"),
        _make_after_cue_parser(USER_INFO),
    ),
    PiiType("iban", ("iban", *ACCOUNT_CUES), _parse_iban),
    PiiType("account", ACCOUNT_CUES, _make_after_cue_parser(LABELLED_NUMBER)),
    PiiType("address", tuple(f" {suffix}" for suffix in STREET_CUES), _parse_address),
)

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` in its full text, sorted by start and then `PII_TYPES` order.

    A span has a `kind`, and a `start` and exclusive `end` in code points. Spans of the same kind are leftmost and
    non-overlapping. A candidate that fails validation is discarded entirely; its substrings are not retried.

    Null or empty text has no spans. Every row is scanned, including rows with null or duplicate ids. Other
    columns are ignored, and empty input produces empty output.
    """
    return map_text_batches(select_texts(docs), _search, f"doc_id long, {SPANS_SCHEMA}")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Like `find_personal_data`, but also return `text` with spans replaced by `[KIND]`, merging overlapping spans."""

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        detections = _search(batch)
        return {
            **detections,
            "text": list(
                map(_redact_spans, batch["text"].to_pylist(), detections["spans"])
            ),
        }

    return map_text_batches(
        select_texts(docs), redact_batch, f"doc_id long, {SPANS_SCHEMA}, text string"
    )


@cache
def _build_automaton() -> ahocorasick.Automaton:
    type_ids_by_anchor = defaultdict(list)
    for type_id, pii_type in enumerate(PII_TYPES):
        for anchor in pii_type.anchors:
            type_ids_by_anchor[anchor].append(type_id)
    automaton = ahocorasick.Automaton()
    for anchor, type_ids in type_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), type_ids))
    automaton.make_automaton()
    return automaton


def spans_in(lowered: str) -> list[tuple[str, int, int]]:
    """Return `(kind, start, end)` for each PII span in an ASCII-lowercased text."""
    cursors = [0] * len(PII_TYPES)
    matches = []
    for last_index, (anchor_length, type_ids) in _build_automaton().iter(lowered):
        start = last_index + 1 - anchor_length
        for type_id in type_ids:
            pii_type = PII_TYPES[type_id]
            if start >= cursors[type_id] and (
                span := pii_type.parse(lowered, start, last_index + 1, cursors[type_id])
            ):
                span_start, cursors[type_id] = span
                if pii_type.is_valid(lowered[span_start : cursors[type_id]]):
                    matches.append((span_start, type_id, cursors[type_id]))
    return [
        (PII_TYPES[type_id].name, start, end) for start, type_id, end in sorted(matches)
    ]


def _search(batch: pa.RecordBatch) -> Columns:
    lowered = pc.ascii_lower(batch["text"].fill_null("")).to_pylist()
    return {"doc_id": batch["doc_id"], "spans": list(map(spans_in, lowered))}


def _redact_spans(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    segments, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
