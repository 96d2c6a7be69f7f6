import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.llm.mixing import (
    fit_budget,
    mix_sources,
    nearest_subset_sum,
    plan_mix,
    assign_cyclic_weights,
)
from platewise.llm.queries import source_mix
from platewise.operators import keyed
from platewise.sources.storage import checkpoint
from tests.llm.support import (
    collect_sorted_by_key,
    get_shuffled_columns,
    table,
    with_conflicting_columns,
)


def documents(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, source string, text string")
    )


def get_totals_by_source(plan) -> dict:
    totals = plan.groupBy("source", "target").agg(F.sum("taken")).collect()
    return {source: (target, taken) for source, target, taken in totals}


@given(
    st.dictionaries(st.integers(0, 30), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
@settings(max_examples=300, deadline=None, database=None)
def test_nearest_subset_sum_is_optimal(counts_by_length, target):
    lengths, counts = map(np.array, zip(*counts_by_length.items()))
    selected_counts = nearest_subset_sum(
        lengths, counts, target, np.random.default_rng(0)
    )
    min_error = min(
        abs(lengths @ candidate - target)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(lengths @ selected_counts - target) == min_error
        and (0 <= selected_counts).all()
        and (selected_counts <= counts).all()
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 20_000)
    counts = 1 + 5_000_000 // lengths**2
    budget = int(lengths @ counts * 0.3)
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget and (selected_counts <= counts).all()
    for length_range in (slice(0, 100), slice(100, 5000), slice(5000, None)):
        assert selected_counts[length_range].sum() / counts[
            length_range
        ].sum() == pytest.approx(0.3, abs=0.02)


def test_targets_are_capped_and_excess_is_redistributed(spark, monkeypatch):
    rng = random.Random(13)
    lengths_by_source = {
        "B": [4, 6],
        "a": [40] * 5,
        "é": [rng.randint(1, 30) for _ in range(150)],
        None: [0, 7, 7, 9],
    }
    rows = [
        (source, "w " * length)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == {"B": 5, "a": 2, "é": 1, None: 5}

    plan = plan_mix(docs, weights)
    remaining_budget = sum(lengths_by_source["é"]) - 2 * (10 + 200 + 23)
    assert get_totals_by_source(plan) == {
        "B": (30, 30),
        "a": (600, 600),
        None: (69, 69),
        "é": (remaining_budget, remaining_budget),
    }
    assert collect_sorted_by_key(
        plan_mix(docs, weights, seed=1), "copies"
    ) != collect_sorted_by_key(plan, "copies")
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    assert collect_sorted_by_key(
        plan_mix(docs.repartition(7), weights), "copies"
    ) == collect_sorted_by_key(plan, "copies")


def test_query_meets_every_target(spark, sample_data):
    plan = source_mix(spark, str(sample_data / "sf0.01"))
    assert (
        plan.count() == 1000
        and plan.filter("taken > 3 * size or taken != copies * size").isEmpty()
    )
    assert all(
        taken == pytest.approx(target, rel=0.001)
        for target, taken in get_totals_by_source(plan).values()
    )


def test_mix_matches_plan_without_shuffling_documents(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (i - 600, ["hot", "hot", "b", None][i % 4], "w " * (1 + i % 3))
        for i in range(1200)
    ]
    docs = checkpoint(documents(spark, rows))
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights)
    mixed_df = mix_sources(docs, weights)
    assert get_totals_by_source(plan) == {
        "b": (1500, 1500),
        "hot": (600, 600),
        None: (300, 300),
    }
    expected_ids = [
        doc_id
        for doc_id, copies in collect_sorted_by_key(plan, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert collect_sorted_by_key(
        mixed_df, "doc_id"
    ) == expected_ids and not get_shuffled_columns(mixed_df)


def test_mix_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "x"),
        (2, "a", None),
        (3, "unweighted", "x " * 100_000),
    ]
    docs = documents(spark, rows)
    mixed_df = mix_sources(
        docs,
        table(spark, [("a", 1.0), ("absent", 9.0)], "source string, weight double"),
    )
    assert (
        mixed_df.columns == docs.columns
        and collect_sorted_by_key(mixed_df, "doc_id", "copies") == [(1, "other")] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_plan_handles_empty_input_and_null_text(spark, rows):
    docs = documents(spark, rows)
    assert collect_sorted_by_key(
        plan_mix(docs, assign_cyclic_weights(docs, [1])), "target", "taken"
    ) == [(0.0, 0)] * len(rows)
