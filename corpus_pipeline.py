"""Corpus pipeline: filter toxic, near-duplicate and contaminated documents, mix the sources, and tokenize the result.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the `benchmark` and labelled
`documents` tables. All stages except the last return rows of `docs` with the schema unchanged, for any column names.
Null text is treated as empty, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.corpus import read_corpus_table
from platewise.llm.decontamination import drop_contaminated
from platewise.llm.mixing import mix_sources, assign_cyclic_weights
from platewise.llm.near_duplicates import drop_near_duplicates
from platewise.llm.queries import (
    SOURCE_WEIGHTS,
    write_and_summarize_tokens,
    train_toxicity_model,
)
from platewise.llm.toxicity import drop_toxic
from platewise.sources.storage import checkpoint, scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags. Empty texts and duplicates are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Empty texts are never clustered and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Each row is evaluated independently."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each id up to three times to match the source weights. Null counts as a source; empty texts are dropped."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encoded(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_store: str | None = None
) -> DataFrame:
    """Tokenize every row, including duplicates, into a new token store and return a summary of each stored row."""
    return write_and_summarize_tokens(
        docs, token_store or scratch_folder(spark, "tokens")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("mixing", mixed),
    ("token_store", encoded),
]


def run(spark: SparkSession, sf_dir: str, token_store: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet.

    Tokens are written to the new directory `token_store`, or to shared scratch space if it is not set.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, encode_stage = (stage for _, stage in STAGES)
    for stage in (*filter_stages, partial(encode_stage, token_store=token_store)):
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
