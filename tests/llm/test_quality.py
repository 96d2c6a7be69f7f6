import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platewise.llm.corpus import read_corpus_table
from platewise.llm.quality import RULES, fit_label_model, score_quality
from platewise.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    make_documents_with_ids,
    read_sample_column,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_brute_force(spark, sample_data):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b\n \n \na b\na b \n#<>",
        "a b c " * 60_000,
        "x y z",
        "x y z",
    ]
    texts += read_sample_column(sample_data, "documents", "text")
    scored_df = score_quality(with_conflicting_columns(documents(spark, texts)))
    assert collect_sorted_by_key(scored_df, *BASE_COLUMNS) == list(
        map(brute_force, texts)
    )
    assert scored_df.filter("base_failed and kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.7, 0.55)

    def sample_votes(true_label: int) -> list[int]:
        return [
            (
                0
                if rng.random() < 0.3
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]

    rows = [(sample_votes(1 if rng.random() < 0.7 else -1),) for _ in range(20_000)]
    model = fit_label_model(table(spark, rows, "votes array<int>"))
    assert (model.prior, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.025
    )


def test_predictions_agree_with_unseen_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scored_df = document_quality(spark, data_dir).filter("not base_failed")
    labelled_df = scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.25


def test_single_negative_vote_does_not_force_rejection(spark, sample_data):
    scored_df = score_quality(
        read_corpus_table(spark, str(sample_data / "sf0.01"), "documents")
    )
    assert not scored_df.filter(F.col("kept") & F.array_contains("votes", -1)).isEmpty()


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, "a b"), (1, None), (1, None)]
    assert collect_sorted_by_key(
        score_quality(make_documents_with_ids(spark, rows)), "n_words", "kept"
    ) == [(2, False), *[(0, False)] * 2]
    assert score_quality(documents(spark, [])).isEmpty()


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        score_quality(documents(spark, []), RULES * 2)
