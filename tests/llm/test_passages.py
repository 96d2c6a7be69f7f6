import hashlib
import random
from collections import Counter

import pytest

from platewise.llm.passages import DIFFERENCE_COVERS, remove_repeated_passages
from platewise.llm.queries import repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    make_documents_with_ids,
    generate_words,
    read_sample_column,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import get_executed_plan


def brute_force_passage_removal(texts: list, window: int = 35) -> list[tuple]:
    tokenized_docs = [split_on_whitespace(text) for text in texts]
    passages_per_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized_docs
    ]
    passage_counts = Counter(
        passage for passages in passages_per_doc for passage in passages
    )

    def remove_repeats(words, passages):
        removed_positions = {
            start + offset
            for start, passage in enumerate(passages)
            if passage_counts[passage] > 1
            for offset in range(window)
        }
        return (
            len(words),
            len(removed_positions),
            " ".join(
                word for pos, word in enumerate(words) if pos not in removed_positions
            ),
        )

    return list(map(remove_repeats, tokenized_docs, passages_per_doc))


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_query_matches_brute_force_with_single_file_scan(spark, sample_data):
    expected = [
        (n_words, n_removed, hashlib.sha256(remaining_text.encode()).hexdigest())
        for n_words, n_removed, remaining_text in brute_force_passage_removal(
            read_sample_column(sample_data, "documents", "text")
        )
    ]
    result_df = repeated_passages(spark, str(sample_data / "sf0.01"))
    assert (
        collect_sorted_by_key(result_df, "n_words", "n_removed", "kept_sha256")
        == expected
    )
    assert get_executed_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize("window", [1, 4, 18, 35, 50])
def test_passages_near_window_length_match_brute_force_at_any_offset(spark, window):
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * window,
        "lo " * (window + 1),
        "tick tock " * 40_000,
    ]
    for _ in range(150):
        passage = generate_words(rng, window + rng.randint(-2, 2))
        padded_passages = [
            generate_words(rng, rng.randrange(45))
            + passage
            + generate_words(rng, rng.randrange(3))
            for _ in range(2)
        ]
        texts += map(
            " ".join,
            (
                padded_passages
                if rng.random() < 0.8
                else [padded_passages[0] + padded_passages[1]]
            ),
        )
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, texts)), window
    )
    assert collect_sorted_by_key(
        result_df, "n_words", "n_removed", "text"
    ) == brute_force_passage_removal(texts, window)


def test_reports_removed_ranges_and_ignores_duplicate_rows(spark):
    rows = [
        (1, "a b c x a b"),
        (2, "b c\nd"),
        (3, "p q r"),
        (3, "p q r"),
        (None, "p q r"),
    ]
    actual = collect_sorted_by_key(
        remove_repeated_passages(make_documents_with_ids(spark, rows), window=2),
        "removed",
        "text",
    )
    assert actual == [([(0, 3), (4, 6)], "x"), ([(0, 2)], "d"), ([], "p q r")]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
