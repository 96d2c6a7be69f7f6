"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Heuristic rules vote for or against a document, or abstain. No labels are needed: expectation-maximisation estimates
each rule's accuracy from the agreement between rules across the corpus. Documents are then filtered on their posterior
probability of being good, so a single noisy rule cannot override all the others.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import combine, ranges_to_mask, duplicate_run_mask, run_starts
from platewise.llm.batches import Columns, map_text_batches
from platewise.llm.corpus import select_texts
from platewise.llm.words import Words
from platewise.sources.storage import checkpoint

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS + CAPITALS.lower() + bytes(range(0x80, 0x100))

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echoes",
    "n_capitals",
    "n_exclamations",
    "n_full_stops",
    "n_plain_words",
    "n_lower_case_words",
)

# Distinct vote patterns are collected to the driver, and there are at most 3 ** MAX_RULES of them.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling function on the signal ratio `part / whole`: votes -1 if `bad`, 1 if `good`, or else abstains."""

    name: str
    part: str
    whole: str
    bad: Callable[[Column], Column] | None = None
    good: Callable[[Column], Column] | None = None

    def vote(self) -> Column:
        """Return -1 (bad), 1 (good) or 0 (abstain). Abstain if the denominator is zero or null."""
        ratio = F.try_divide(self.part, self.whole)
        is_bad, is_good = (
            predicate(ratio) if predicate else F.lit(False)
            for predicate in (self.bad, self.good)
        )
        return F.when(is_bad, -1).when(is_good, 1).otherwise(0)


RULES = (
    Rule("word_length", "word_chars", "n_words", bad=lambda mean: ~mean.between(3, 12)),
    Rule("symbols", "n_symbols", "n_words", bad=lambda ratio: ratio > 0.1),
    Rule("capitals", "n_capitals", "word_chars", bad=lambda ratio: ratio > 0.25),
    Rule("exclamations", "n_exclamations", "n_words", bad=lambda ratio: ratio > 0.2),
    Rule("echoes", "n_echoes", "n_words", bad=lambda ratio: ratio > 0.15),
    Rule("repeated_lines", "n_dup_lines", "n_lines", bad=lambda ratio: ratio > 0.3),
    Rule(
        "repeated_phrases", "n_repeat_words", "n_words", bad=lambda ratio: ratio > 0.3
    ),
    Rule(
        "plain_words",
        "n_plain_words",
        "n_words",
        bad=lambda ratio: ratio < 0.75,
        good=lambda ratio: ratio > 0.9,
    ),
    Rule(
        "lower_case",
        "n_lower_case_words",
        "n_words",
        bad=lambda ratio: ratio < 0.5,
        good=lambda ratio: ratio > 0.75,
    ),
    Rule(
        "sentences",
        "n_full_stops",
        "n_words",
        lambda ratio: ratio < 0.005,
        lambda ratio: ratio.between(0.03, 0.25),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy when it does not abstain."""

    prior: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        weighted_votes = (
            votes[i] * _log_odds(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(_log_odds(self.prior)))))


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules, one row per row of `docs`. Words are split on ASCII whitespace.

    `word_chars` counts code points in words and `n_symbols` counts `SYMBOLS`. `n_lines` counts non-blank lines, of
    which `n_dup_lines` duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs more
    than once in the text, and `n_echoes` counts words equal to the previous word. Plain words start with a letter and
    end with a letter, comma or full stop.
    """
    return map_text_batches(
        select_texts(docs),
        _compute_batch_signals,
        ", ".join(f"{name} long" for name in ("doc_id", *SIGNALS)),
    )


def fit_label_model(
    votes_df: DataFrame,
    initial_accuracy: float = 0.8,
    prior_strength: float = 10.0,
    iterations: int = 200,
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation over all rows of the `votes` array column.

    Each estimate is smoothed with `prior_strength` pseudo-counts at `initial_accuracy`, so a rule that always
    abstains keeps that accuracy. Accuracies are clipped to at least 0.5 (chance level).
    """
    pattern_counts = votes_df.groupBy("votes").count().collect()
    if not pattern_counts:
        return LabelModel(initial_accuracy, ())
    patterns, counts = map(np.array, zip(*sorted(pattern_counts)))

    def estimate_smoothed_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + prior_strength * initial_accuracy) / (
            trials + prior_strength
        )

    prior = initial_accuracy
    accuracies = np.full(patterns.shape[1], initial_accuracy)
    for _ in range(iterations):
        expected_good = counts / (
            1
            + np.exp(
                -_log_odds(prior) - patterns @ np.log(accuracies / (1 - accuracies))
            )
        )
        expected_correct = expected_good @ (patterns > 0) + (counts - expected_good) @ (
            patterns < 0
        )
        prior = estimate_smoothed_rate(expected_good.sum(), counts.sum())
        accuracies = estimate_smoothed_rate(
            expected_correct, counts @ (patterns != 0)
        ).clip(min=0.5)
    return LabelModel(float(prior), tuple(accuracies.tolist()))


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each document's signals, rule `votes`, `probability` of being good, and `kept` flag.

    A document is flagged `base_failed` and rejected regardless of votes if it has fewer than `min_words` words or more
    than `max_repeat_percent` of them are in repeated trigrams. Null or empty text has all-zero counts and is rejected.

    Every row is scored on its full text, including rows with null or duplicate ids. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    votes_df = checkpoint(compute_text_signals(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    probability = fit_label_model(votes_df).probability(F.col("votes"))
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (probability >= min_probability)
    return votes_df.withColumns(
        {"base_failed": base_failed, "probability": probability, "kept": passes_filter}
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


def _repeated_ngram_mask(words: Words, ngram_size: int = 3) -> np.ndarray:
    starts, hashes = words.windows(ngram_size)
    keys = combine(words.owners[starts].view(np.uint64), hashes)
    order = np.argsort(keys)
    repeated_starts = starts[order[duplicate_run_mask(run_starts(keys[order]))]]
    return ranges_to_mask(repeated_starts, repeated_starts + ngram_size, len(words))


def _count_lines(text: bytes | None) -> tuple[int, int]:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _compute_batch_signals(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"])
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    is_plain = _byte_mask(first_bytes, LETTERS) & _byte_mask(
        last_bytes, LETTERS + b",."
    )
    n_lines, n_dup_lines = zip(
        *map(_count_lines, batch["text"].cast(pa.large_binary()).to_pylist())
    )

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(_byte_mask(words.data, byte_values)), words.text_offsets
            )
        )

    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": words.per_text(words.sizes)
        - count_bytes(bytes(range(0x80, 0xC0))),
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": words.per_text(_repeated_ngram_mask(words)),
        "n_lines": n_lines,
        "n_echoes": words.per_text(~run_starts(words.hashes, words.owners)),
        "n_capitals": count_bytes(CAPITALS),
        "n_exclamations": count_bytes(b"!"),
        "n_full_stops": words.per_text(last_bytes == ord(".")),
        "n_plain_words": words.per_text(is_plain),
        "n_lower_case_words": words.per_text(
            is_plain & ~_byte_mask(first_bytes, CAPITALS)
        ),
    }
