"""The corpus operators with their production settings, as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`. Each query returns one row per
document or page, and reduces long outputs to digests so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.corpus import read_corpus_table
from platewise.llm.decontamination import find_contamination
from platewise.llm.mixing import plan_mix, assign_cyclic_weights
from platewise.llm.near_duplicates import group_near_duplicates
from platewise.llm.passages import remove_repeated_passages
from platewise.llm.personal_data import find_personal_data
from platewise.llm.quality import score_quality
from platewise.llm.secrets import find_secrets
from platewise.llm.token_store import read_token_store, write_token_store
from platewise.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from platewise.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from platewise.sources.storage import scratch_folder

END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the weighted-vote quality filter."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "probability"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched benchmark items."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_sha256 = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    contamination_df = find_contamination(docs, benchmark_df)
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    spans_df = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, ("email", "ip", "card", "phone"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    n_offending = F.size("offending").cast("long").alias("n_offending_sentences")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, n_offending
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    return write_and_summarize_tokens(
        read_corpus_table(spark, data_dir, "documents"), scratch_folder(spark, "tokens")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    return _build_span_report(
        find_secrets(read_corpus_table(spark, data_dir, "documents")),
        ("assign", "access", "hex"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained representative."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


QUERIES = (
    document_quality,
    benchmark_contamination,
    personal_data_spans,
    toxicity_scores,
    stored_tokens,
    secret_spans,
    url_verdicts,
    near_duplicate_groups,
    repeated_passages,
    source_mix,
)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    docs, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(docs, labels_df.filter(~_is_held_out()))


def write_and_summarize_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write a token store and read back each document's start offset, token count and token id checksum."""
    write_token_store(docs, path, END_OF_DOCUMENT_ID)
    tokens_df = read_token_store(docs.sparkSession, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Format all spans as `kind:start:end`, with a count for each of `base_kinds` and a digest of their spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    count_cols = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *count_cols, digest, format_spans(F.col("spans")).alias("spans")
    )
