from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platewise.llm.corpus import read_corpus_table
from platewise.llm.mixing import word_count
from platewise.llm.token_store import read_token_store
from platewise.sources.storage import checkpoint
from tests.llm import test_decontamination, test_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir: str) -> list:
    stages = (stage for _, stage in corpus_pipeline.STAGES)
    return list(
        accumulate(
            stages,
            lambda df, stage: checkpoint(stage(spark, df, data_dir)),
            initial=docs,
        )
    )[1:]


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents")
    *stage_outputs, tokens = run_stages(spark, docs, data_dir)
    non_toxic_df, deduplicated_df, decontaminated_df, mixed_df = stage_outputs
    assert all(
        df.schema == docs.schema and df.subtract(docs).isEmpty() for df in stage_outputs
    )

    labels = read_corpus_table(spark, data_dir, "labels").join(
        non_toxic_df, "doc_id", "left"
    )
    retention_by_label = dict(
        labels.groupBy("toxic").agg(F.avg(F.isnotnull("text").cast("int"))).collect()
    )
    assert retention_by_label[0] > 0.98 and retention_by_label[1] < 0.1

    ids, texts = zip(*collect_sorted_by_key(non_toxic_df, "doc_id", "text"))
    duplicate_groups = test_near_duplicates.brute_force_near_duplicates(texts)
    assert collect_sorted_by_key(deduplicated_df, "doc_id") == [
        doc_id for doc_id, (*_, is_kept) in zip(ids, duplicate_groups) if is_kept
    ]

    ids, texts = zip(*collect_sorted_by_key(deduplicated_df, "doc_id", "text"))
    contamination_results = test_decontamination.brute_force_contamination(
        texts, read_corpus_table(spark, data_dir, "benchmark").collect()
    )
    assert collect_sorted_by_key(decontaminated_df, "doc_id") == [
        doc_id
        for doc_id, (*_, is_contaminated) in zip(ids, contamination_results)
        if not is_contaminated
    ]

    words_before, words_after = (
        dict(df.groupBy("source").agg(F.sum(word_count())).collect())
        for df in (decontaminated_df, mixed_df)
    )
    weights = dict(zip(sorted(words_before), cycle((5, 2, 1))))
    words_per_weight = sum(words_before.values()) / sum(weights.values())
    assert words_after == pytest.approx(
        {source: weight * words_per_weight for source, weight in weights.items()},
        rel=0.001,
    )
    assert (
        mixed_df.groupBy("doc_id").count().filter("count > 3").isEmpty()
        and mixed_df.subtract(decontaminated_df).isEmpty()
    )
    assert collect_sorted_by_key(
        tokens, "doc_id", key="start"
    ) == collect_sorted_by_key(mixed_df, "doc_id")
    store_path = str(tmp_path / "tokens")
    assert collect_sorted_by_key(
        corpus_pipeline.run(spark, data_dir, store_path), *tokens.columns
    ) == collect_sorted_by_key(tokens, *tokens.columns)
    assert collect_sorted_by_key(
        read_token_store(spark, store_path), "start"
    ) == collect_sorted_by_key(tokens, "start")


@pytest.mark.parametrize("texts", [(), EDGE_CASE_TEXTS], ids=["no rows", "odd rows"])
def test_each_stage_handles_edge_case_input_in_isolation(spark, sample_data, texts):
    rows = [
        (doc_id, text, None, None, None)
        for i, text in enumerate(texts)
        for doc_id in (i, i, None)
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    *stage_outputs, tokens = (
        stage(spark, docs, str(sample_data / "sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == docs.columns for df in stage_outputs)
    assert [df.count() for df in (*stage_outputs, tokens)] == (
        [18, 6, 18, 3, 18] if texts else [0] * 5
    )
