import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewise.llm import toxicity
from platewise.llm.arrays import HashIndex
from platewise.llm.corpus import read_corpus_table
from platewise.llm.queries import toxicity_scores
from platewise.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from platewise.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    make_documents_with_ids,
    generate_words,
    table,
    with_conflicting_columns,
)

# Insults made up for the tests.
INSULTS = ("zorgwit", "quaxhead", "vuggler")


def generate_non_toxic_text(rng: random.Random, n_sentences: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, 8)).capitalize() + "." for _ in range(n_sentences)
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    doc_labels = [int(i % 6 == 0) for i in range(400)]
    texts = [
        f"{generate_non_toxic_text(rng, 5)} {rng.choice(INSULTS) * label} {generate_non_toxic_text(rng, rng.randint(1, 20))}"
        for label in doc_labels
    ]
    labels_df = labels(
        spark, [*enumerate(doc_labels), (None, 1), (1, None), (0, 1), (999, 1)]
    )
    return train_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(labels_df),
    )


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    text = f"É😀. {generate_non_toxic_text(random.Random(5), 30)}\nSuch a Zorgwit, déjà! {generate_non_toxic_text(random.Random(6), 30)}"
    (_, _), (score, toxic_spans) = collect_sorted_by_key(
        score_toxicity(documents(spark, ["é", text]), model), "score", "offending"
    )
    assert score > 0.9
    assert [text[sentence.start : sentence.end] for sentence in toxic_spans] == [
        "Such a Zorgwit, déjà"
    ]


def test_long_text_causes_no_false_negative_or_false_positive(spark, model):
    long_text = generate_non_toxic_text(random.Random(7), 5000)
    clean_score, toxic_score = collect_sorted_by_key(
        score_toxicity(documents(spark, [long_text, f"{long_text} Vuggler."]), model),
        "score",
    )
    assert clean_score < 0.5 <= toxic_score


def test_label_noise_does_not_cause_false_positives_on_long_texts(spark):
    rng = random.Random(8)
    texts = [
        f"{generate_non_toxic_text(rng, 10)} {rng.choice(INSULTS) * (i % 6 == 0)}"
        for i in range(600)
    ]
    doc_labels = [int(i % 6 == 0 or i % 30 == 1) for i in range(600)]
    trained_model = train_toxicity(
        documents(spark, texts), labels(spark, enumerate(doc_labels))
    )
    clean_score, toxic_score = trained_model.scores(
        pa.array(["Quite a pleasant day. " * 50_000, "Vuggler."])
    )
    assert clean_score < 0.1 and toxic_score > 0.5


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic(spark):
    rng = random.Random(9)
    texts = [
        f"{generate_non_toxic_text(rng, 10)} {rng.choice(INSULTS) * (i % 6 == 0)}"
        for i in range(300)
    ]
    words = [f"{i}th" for i in range(600)]
    texts += [f"{' '.join(words)}. Vuggler. Copy {i}." for i in range(100)]
    doc_labels = [int(i % 6 == 0 or i >= 300) for i in range(400)]
    trained_model = train_toxicity(
        documents(spark, texts), labels(spark, enumerate(doc_labels))
    )
    clean_score, toxic_score = trained_model.scores(
        pa.array([" ".join(words[::6]), "Vuggler."])
    )
    assert clean_score < 0.5 <= toxic_score


def test_many_near_duplicates_of_long_toxic_text_do_not_reduce_recall(spark):
    rng = random.Random(10)
    doc_labels = [int(i % 6 == 0) for i in range(420)]
    texts = [
        f"{generate_non_toxic_text(rng, 10)} {rng.choice(INSULTS) * label}"
        for label in doc_labels
    ]
    rare_words = " ".join(f"{i}th" for i in range(5000))
    near_duplicates = [f"{rare_words}. Vuggler. Copy {i}." for i in range(200)]
    labels_df = labels(spark, enumerate(doc_labels[:300] + [1] * len(near_duplicates)))
    trained_model = train_toxicity(
        documents(spark, texts[:300] + near_duplicates), labels_df
    )
    assert (trained_model.scores(pa.array(texts[300:])) >= 0.5).tolist() == doc_labels[
        300:
    ]
    assert trained_model.scores(pa.array([rare_words]))[0] == 0


def test_large_toxic_vocabulary_is_not_truncated(spark):
    rng = random.Random(11)
    words = [f"{i}th" for i in range(5000)]
    texts = [
        (
            " ".join(rng.sample(words, len(words)))
            if i < 3
            else generate_non_toxic_text(rng, 50)
        )
        for i in range(60)
    ]
    labels_df = labels(spark, ((i, int(i < 3)) for i in range(60)))
    assert (
        train_toxicity(documents(spark, texts), labels_df).scores(pa.array(words)).min()
        > 0
    )


def test_distributed_fit_matches_driver_fit(spark, monkeypatch):
    rng = random.Random(12)
    rows = [
        (i, i % 3 == 0, 0.5 ** (i % 2), rng.sample(range(6), 3), [1, 2, 5])
        for i in range(60)
    ]
    schema = "doc_id long, toxic boolean, weight double, cues array<int>, n_sentences array<int>"
    bags_df = table(spark, [*rows, (60, True, 1.0, [], [])], schema)
    evidence = np.arange(6.0) * 4
    monkeypatch.setattr(toxicity, "ITERATIONS", 3)
    driver_probabilities = toxicity._fit_cue_probabilities(
        bags_df, evidence, evidence >= 10
    )
    monkeypatch.setattr(toxicity, "LOCAL_PAIRS", 0)
    assert toxicity._fit_cue_probabilities(
        bags_df, evidence, evidence >= 10
    ) == pytest.approx(driver_probabilities, rel=1e-9)


def test_sentence_scores_accumulate_and_minimal_subset_is_flagged(spark):
    weak_cue_model = ToxicityModel(
        HashIndex(Words.split(pa.array(["meh"])).hashes), np.array([0.25])
    )
    texts = ["Meh. Fine. Meh.", "Meh. Fine. Meh. Meh, meh. Oh meh. Fine."]
    clean_result, toxic_result = collect_sorted_by_key(
        score_toxicity(documents(spark, texts), weak_cue_model), "score", "offending"
    )
    assert clean_result == (pytest.approx(1 - 0.75**2), []) and toxic_result[
        0
    ] == pytest.approx(1 - 0.75**4)
    assert [
        texts[1][sentence.start : sentence.end] for sentence in toxic_result[1]
    ] == ["Meh, meh", "Oh meh"]


def test_handles_edge_case_rows(spark, model):
    scores = collect_sorted_by_key(
        score_toxicity(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), model
        ),
        "score",
    )
    assert scores[:3] == [0.0] * 3 and all(0 <= score < 0.5 for score in scores)
    docs_df = with_conflicting_columns(
        make_documents_with_ids(
            spark, [(None, None), (1, "a"), (1, "a"), (1, "quaxhead")]
        )
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_by_key(
        filtered_df, "text"
    ) == [None, "a", "a"]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(1, 1)]])
def test_flags_nothing_when_training_data_has_no_toxic_words(spark, marks):
    docs_df = documents(spark, ["Some words.", None])
    assert (
        max(
            collect_sorted_by_key(
                score_toxicity(docs_df, train_toxicity(docs_df, labels(spark, marks))),
                "score",
            )
        )
        < 0.5
    )


def test_larger_training_set_gives_high_recall_and_low_false_positive_rate(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_data, tmp_path
):
    data_dir = sample_data / "sf0.01"
    labels_df = read_corpus_table(spark, str(data_dir), "labels")
    scored_df = toxicity_scores(spark, str(data_dir))
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.75 and positive_rate_by_label[0] <= 0.02

    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels_df.join(scored_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert collect_sorted_by_key(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_sorted_by_key(scored_df, "score")
