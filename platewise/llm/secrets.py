"""Secret detection, including multi-part credentials, using only built-in Spark functions.

Some matches are secrets on their own. Others, such as a username, a random-looking token or a server address,
are harmless in isolation. These weak candidates are reported only if a join finds a complementary match anywhere
in the same paragraph: an identifier or endpoint requires a secret, and a secret requires either of those.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.corpus import checksum, select_texts
from platewise.operators.keyed import skew_safe_join
from platewise.sources.storage import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"
DOCUMENT_KEYS = ["doc_id", "checksum"]


@dataclass(frozen=True)
class Detector:
    """A Java regex, the `role` of its matches, and a validator for them. The regex must not match the empty string.

    Matches from a `strong` detector are reported without a complementary match.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    is_valid: Callable[[Column], Column] = F.isnotnull


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KEY_VALUE_SEPARATOR = r"""["']? *+[:=] *+["']?"""


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2)) >= 6


def _has_mixed_case_and_digit(token: Column) -> Column:
    return token.rlike("[a-z]") & token.rlike("[A-Z]") & token.rlike("[0-9]")


DETECTORS = (
    Detector(
        "assign", SECRET, ASSIGNMENT_PATTERN, strong=True, is_valid=_has_long_value
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    Detector(
        "key",
        SECRET,
        "(?<![A-Za-z0-9+/_.:-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        is_valid=_has_mixed_case_and_digit,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass|passphrase|pwd|pin){KEY_VALUE_SEPARATOR}[^\s"';,]{{4,}}+""",
    ),
    Detector("url_login", SECRET, r"//[^\s/:@]++:[^\s/@]++@"),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|uid|login|client_?id){KEY_VALUE_SEPARATOR}[\w.@-]{{2,}}+",
    ),
    Detector(
        "url",
        ENDPOINT,
        r"(?<![a-z0-9+])[a-z][a-z0-9+]*+://(?:[^\s/@]++@)?[\w.-]++(?::[0-9]++)?",
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){KEY_VALUE_SEPARATOR}[\w.-]{{3,}}+(?!://)",
    ),
)

# A scope ends at a blank line or at a section header line such as `[staging]`.
SCOPE_END = Detector(
    "scope_end", BOUNDARY, r"\n(?:[ \t\r]*+(?=\n)|\[[\w .-]++\]\r?(?=\n))"
)


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return each document's `doc_id` and the secret `spans` in its full text, sorted by start and then by detector.

    A span has a `kind`, and a `start` and exclusive `end` in code points. Each detector's matches are leftmost
    and non-overlapping, and those that fail validation are discarded entirely. Matches can form a credential at any
    distance, provided that no blank line or section header separates them.

    Null or empty text has no spans. Rows are deduplicated by id and text; the id may be null. Other columns
    are ignored, and empty input produces empty output.
    """
    matches_df = checkpoint(
        _find_scoped_matches(
            select_texts(docs, checksum("text")), [*detectors, SCOPE_END]
        )
    )
    is_weak = F.equal_null("strong", F.lit(False))
    findings_df = matches_df.filter(~is_weak).unionByName(
        _filter_complete_credentials(matches_df.filter(is_weak), matches_df)
    )

    span = F.when(F.isnotnull("kind"), F.struct("start", "detector", "kind", "end"))
    sorted_spans = F.array_sort(F.collect_set(span))
    spans = F.transform(
        sorted_spans,
        lambda x: F.struct(*(x[name].alias(name) for name in ("kind", "start", "end"))),
    )
    return findings_df.groupBy(DOCUMENT_KEYS).agg(spans.alias("spans")).drop("checksum")


def _describe_matches(found: Column, detector: Detector, number: int) -> Column:
    """Return the detector index, length, end offset delta (`advance`) and validity of each match in `found`."""
    gaps = F.slice(F.split("text", detector.pattern), 1, F.size(found))

    def build_match_struct(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(number).alias("detector"),
            F.length(match).alias("length"),
            (F.length(gap) + F.length(match)).alias("advance"),
            detector.is_valid(match).alias("valid"),
        )

    return F.when(
        F.size(found) > 0, F.zip_with(found, gaps, build_match_struct)
    ).otherwise(F.array())


def _find_scoped_matches(
    texts_df: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return every valid match with its offsets and `scope` index, plus a null placeholder row per document."""
    text = F.coalesce("text", F.lit(""))
    match_cols = [f"found_{i}" for i in range(len(detectors))]
    extracted_df = texts_df.withColumns(
        {
            name: F.regexp_extract_all(text, F.lit(detector.pattern), 0)
            for name, detector in zip(match_cols, detectors)
        }
    )
    # Only weak candidates need scopes, so most documents can skip emitting scope boundaries.
    weak_cols = [
        name
        for name, detector in zip(match_cols, detectors)
        if not detector.strong and detector.role != BOUNDARY
    ]
    needs_scopes = sum(map(F.size, weak_cols), F.lit(0)) > 0
    *candidates, boundaries = map(
        _describe_matches, map(F.col, match_cols), detectors, range(len(detectors))
    )
    matches = F.concat(
        F.array(F.lit(None)),
        *candidates,
        F.when(needs_scopes, boundaries).otherwise(F.array()),
    )
    exploded_df = extracted_df.select(
        *DOCUMENT_KEYS, F.posexplode(matches).alias("number", "match")
    )
    deduplicated_df = exploded_df.select(*DOCUMENT_KEYS, "number", "match.*").distinct()

    def get_detector_field(name: str) -> Column:
        return F.get(
            F.lit([getattr(detector, name) for detector in detectors]), "detector"
        )

    doc_window = Window.partitionBy(DOCUMENT_KEYS)
    end = F.sum("advance").over(
        Window.partitionBy(*DOCUMENT_KEYS, "detector").orderBy("number")
    )
    scoped_df = (
        deduplicated_df.repartition(*DOCUMENT_KEYS)
        .withColumns(
            {
                "end": end,
                **{
                    name: get_detector_field(name)
                    for name in ("kind", "role", "strong")
                },
            }
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope",
            F.count_if(F.col("role") == BOUNDARY).over(doc_window.orderBy("start")),
        )
    )
    is_output_row = F.isnull("detector") | (
        F.col("valid") & (F.col("role") != BOUNDARY)
    )
    return scoped_df.filter(is_output_row).drop("number", "length", "advance", "valid")


def _filter_complete_credentials(
    candidates_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return the candidates whose scope contains both a secret and an identifier or endpoint.

    Each scope is aggregated to one row first, which avoids a many-to-many join between its matches.
    """
    scope_keys = [*DOCUMENT_KEYS, "scope"]
    is_secret = F.col("role") == SECRET
    scopes_df = matches_df.groupBy(scope_keys).agg(
        (F.bool_or(is_secret) & F.bool_or(~is_secret)).alias("is_complete")
    )
    return skew_safe_join(
        candidates_df,
        scopes_df.filter("is_complete"),
        scope_keys,
        "left_semi",
        nulls_match=True,
    )
