import hashlib
import random
import re
from collections import defaultdict

import pytest

from platewise.llm.decontamination import drop_contaminated, find_contamination
from platewise.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_key,
    documents,
    make_documents_with_ids,
    generate_words,
    read_sample_column,
    table,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def brute_force_contamination(
    texts: list, items: list[tuple], window: int = 13
) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))

    def score_document(words):
        hit_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        return (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids)),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )

    return [score_document(tokenize(text)) for text in texts]


def make_benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def test_query_matches_brute_force(spark, sample_data):
    items = list(
        zip(
            *(
                read_sample_column(sample_data, "benchmark", name)
                for name in ("item_id", "text")
            )
        )
    )
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for n_words, n_hit, ids, contaminated in brute_force_contamination(
            read_sample_column(sample_data, "documents", "text"), items
        )
    ]
    result_df = benchmark_contamination(spark, str(sample_data / "sf0.01"))
    assert (
        collect_sorted_by_key(
            result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_short_duplicate_and_edge_case_items_match_brute_force_for_any_block_size(
    spark, block_bytes
):
    rng = random.Random(2)
    items = [
        (item_id, " ".join(generate_words(rng, rng.randint(3, 12), vocabulary=4)))
        for item_id in range(14)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (None, "é 日本語"),
        (23, "日本語, 😀"),
        items[0],
        (100, items[1][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "é 日本語",
        *(
            ", ".join(generate_words(rng, rng.randint(1, 60), vocabulary=5))
            for _ in range(80)
        ),
    ]
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(make_benchmark(spark, items)),
        window=5,
        block_bytes=block_bytes,
    )
    assert collect_sorted_by_key(
        result_df, *RESULT_COLUMNS
    ) == brute_force_contamination(texts, items, window=5)


def test_ngrams_do_not_cross_document_boundaries(spark):
    result_df = find_contamination(
        documents(spark, ["a b c", "d e f"]).coalesce(1),
        make_benchmark(spark, [(1, "a b c d e f")]),
    )
    assert collect_sorted_by_key(result_df, "n_hit") == [0, 0]


def test_lower_containment_tolerates_a_changed_word(spark):
    words = generate_words(random.Random(3), 13)
    docs = documents(
        spark,
        [" ".join([*words[:pos], "other", *words[pos + 1 :]]) for pos in range(13)],
    )
    items = make_benchmark(spark, [(1, " ".join(words))])
    assert collect_sorted_by_key(find_contamination(docs, items), "n_hit") == [0] * 13
    assert (
        collect_sorted_by_key(find_contamination(docs, items, containment=0.7), "n_hit")
        == [13] * 13
    )


def test_drop_contaminated_uses_per_row_contamination_ratio(spark):
    rows = [
        (1, "leak" + " w" * 19),
        (2, "leak" + " w" * 20),
        (3, "leak"),
        (3, "fine"),
        (3, "fine"),
        (None, "leak"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [*rows, (None, None)])
    )
    decontaminated_df = drop_contaminated(docs, make_benchmark(spark, [(1, "leak")]))
    assert decontaminated_df.columns == docs.columns
    assert collect_sorted_by_key(decontaminated_df, "doc_id", "text") == [
        (None, None),
        rows[1],
        rows[3],
        rows[4],
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_by_key(
        find_contamination(documents(spark, ["a b"]), make_benchmark(spark, [])),
        *RESULT_COLUMNS
    ) == [(2, 0, [], False)]
    assert find_contamination(
        documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
