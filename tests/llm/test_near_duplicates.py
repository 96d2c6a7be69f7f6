import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from platewise.llm.queries import near_duplicate_groups
from platewise.llm.shingles import ShingleSets
from platewise.operators import keyed
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_key,
    documents,
    make_documents_with_ids,
    generate_words,
    read_sample_column,
    with_conflicting_columns,
    split_on_whitespace,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set[tuple]:
    words = tuple(split_on_whitespace(ascii_lower(text)))
    return {
        words[start : start + 5]
        for start in range(max(len(words) - 5, 0) + bool(words))
    }


def brute_force_near_duplicates(texts: list) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    component_ids = np.arange(len(texts))
    for i, j in combinations(range(len(shingle_sets)), 2):
        small, large = sorted((shingle_sets[i], shingle_sets[j]), key=len)
        if (
            small
            and 4 * len(small) >= 3 * len(large)
            and 7 * len(small & large) >= 3 * (len(small) + len(large))
        ):
            component_ids[component_ids == max(component_ids[i], component_ids[j])] = (
                min(component_ids[i], component_ids[j])
            )
    return [
        (len(shingle_set), component_id, component_id == doc_id)
        for doc_id, (shingle_set, component_id) in enumerate(
            zip(shingle_sets, component_ids)
        )
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = generate_words(rng, 1, vocabulary=3)[0]
    return words


def make_near_duplicate_texts() -> list[str]:
    """Generate variants near the similarity threshold, a chain of successive edits, and texts sharing a long prefix."""
    rng = random.Random(10)
    original = generate_words(rng, 90)
    passage = generate_words(rng, 60)
    edit_chain = [generate_words(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(200)
    ]
    shared_prefix_docs = [
        passage + generate_words(rng, rng.randint(4, 40)) for _ in range(100)
    ]
    texts = [" ".join(words) for words in (*edit_chain, *variants, *shared_prefix_docs)]
    return rng.sample(texts, len(texts))


def test_query_matches_brute_force(spark, sample_data):
    expected = brute_force_near_duplicates(
        read_sample_column(sample_data, "documents", "text")
    )
    assert (
        collect_sorted_by_key(
            near_duplicate_groups(spark, str(sample_data / "sf0.01")), *RESULT_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize(
    ("block_size", "broadcast_rows"), [(800, keyed.BROADCAST_ROWS), (15, 0)]
)
def test_skewed_buckets_and_edge_case_texts_match_brute_force_for_any_plan(
    spark, monkeypatch, block_size, broadcast_rows
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", broadcast_rows)
    boundary_texts = [
        "a b c d e f g",
        "A b c d e f g\th",
        "a b c d e f",
        "One",
        "É",
        "é",
    ]
    long_text = " ".join(generate_words(random.Random(11), 60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        long_text,
        long_text + " more",
        *make_near_duplicate_texts(),
    ]
    result_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), block_size=block_size
    )
    assert collect_sorted_by_key(
        result_df, *RESULT_COLUMNS
    ) == brute_force_near_duplicates(texts)


def test_min_and_max_hashes_estimate_jaccard_with_lower_combined_variance():
    rng = random.Random(12)
    word_lists = [generate_words(rng, 14) for _ in range(3000)]
    left_signatures, right_signatures = (
        ShingleSets.of(
            pa.array([" ".join(words[word_range]) for words in word_lists]), 5
        ).signatures(32)
        for word_range in (slice(0, 12), slice(2, 14))
    )
    matches = left_signatures == right_signatures
    assert [matches[:32].mean(), matches[32:].mean()] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert matches.mean(axis=0).var() < 0.6 * 0.4 / 64


def test_overlaps_match_intersection_sizes():
    texts = make_near_duplicate_texts()
    shingle_sets = list(map(shingles, texts))
    overlaps = ShingleSets.of(pa.array(texts), 5).overlaps()
    assert all(
        overlaps[i, j] == len(shingle_sets[i] & shingle_sets[j])
        for i, j in combinations(range(len(shingle_sets)), 2)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "lost"),
        (7, "a b"),
        (7, "a b"),
        (9, "A  B"),
        (3, None),
        (4, None),
        (5, "this"),
        (5, "that"),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_by_key(
        deduplicated_df, "doc_id"
    ) == [3, 4, 5, 7]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
