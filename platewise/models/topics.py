"""Review topic modelling with the biterm topic model (Yan, Guo, Lan and Cheng, WWW 2013).

Reviews are too short for reliable per-document topic distributions, so pairs of nearby words are modelled instead:
a topic is drawn for each pair, and both words are drawn from that topic. Words are hashed, so no vocabulary is built
or pruned, and model size is independent of the corpus. Training runs on the executors using iterative parameter mixing
(McDonald, Hall and Mann, 2010): the model is updated on each shard of the reviews, and Spark sums the results.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.language import NEGATION_FILLERS, affirmed, stop_words, terms
from platewise.operators.keyed import top_n_per_key, ensure_min_partitions
from platewise.operators.mart import MATCH_KEY
from platewise.session import add_package_to_worker_path
from platewise.sources.storage import checkpoint

HASH_BUCKETS = 1 << 15
PAIR_WINDOW = 5
LABEL_WORDS = 8
SMOOTHING = 1e-3

# Target words per shard: large enough to be representative of the corpus, and small enough for one task.
WORDS_PER_SHARE = 100_000
SHARDS_PER_TASK = 4
STEPS_PER_PASS = 20
BUCKET_COUNTS_SCHEMA = "bucket int, counts array<double>"


def extract_content_words(reviews: DataFrame) -> DataFrame:
    """Return each review's match key and distinct `words`, in order, with stop words and negations removed."""
    remover = StopWordsRemover(
        inputCol="terms",
        outputCol="words",
        stopWords=[*stop_words(), *NEGATION_FILLERS],
    )
    normalized_terms = F.array_distinct(F.transform(terms(F.lower("text")), affirmed))
    tokenized = ensure_min_partitions(reviews.select(*MATCH_KEY, "text")).withColumn(
        "terms", normalized_terms
    )
    return (
        remover.setCaseSensitive(True).transform(tokenized).select(*MATCH_KEY, "words")
    )


def _hash_words(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "buckets", F.transform("words", lambda word: F.pmod(F.hash(word), HASH_BUCKETS))
    )


def _run_em_steps(pairs: pa.Table, model: np.ndarray) -> pa.Table:
    """Run expectation-maximization on one shard's pair counts and return the expected counts per bucket."""
    buckets, pair_indices = np.unique(
        [pairs["one"], pairs["other"]], return_inverse=True
    )
    counts = model[:, buckets]
    pair_counts = pairs["count"].to_numpy()
    for _ in range(STEPS_PER_PASS):
        weights = counts / np.sqrt(counts.sum(axis=1, keepdims=True))
        scores = weights.take(pair_indices[0], axis=1) * weights.take(
            pair_indices[1], axis=1
        )
        scores *= pair_counts / scores.sum(axis=0)
        counts = SMOOTHING + np.array(
            [
                sum(
                    np.bincount(indices, topic, len(buckets))
                    for indices in pair_indices
                )
                for topic in scores
            ]
        )
    return pa.table({"bucket": buckets, "counts": counts.T.tolist()})


def _count_pairs_by_shard(documents: DataFrame) -> DataFrame:
    """Count bucket pairs per shard (`share`), scaling the partition count to keep a few shards per partition.

    Reviews are shuffled by shard before pairing. Otherwise, every scan task would hold partial counts for all shards.
    """
    num_shards = math.ceil(
        (documents.agg(F.sum(F.size("words"))).first()[0] or 1) / WORDS_PER_SHARE
    )
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(num_shards / SHARDS_PER_TASK))
    left, right = F.col("one"), F.col("other")
    pairs = (
        _hash_words(documents)
        .groupBy(F.pmod(F.xxhash64("words"), num_shards).alias("share"), "buckets")
        .agg(F.count("*").alias("copies"))
        .repartition(num_partitions, "share")
        .select("*", F.posexplode("buckets").alias("offset", "one"))
        .select(
            "share",
            "copies",
            left,
            F.explode(F.slice("buckets", F.col("offset") + 2, PAIR_WINDOW)).alias(
                "other"
            ),
        )
        .groupBy(
            "share",
            F.least(left, right).alias("one"),
            F.greatest(left, right).alias("other"),
        )
        .agg(F.sum("copies").alias("count"))
    )
    return checkpoint(pairs).repartition(num_partitions, "share")


def fit_topics(
    documents: DataFrame, topics: int = 16, iterations: int = 6, seed: int = 0
) -> np.ndarray:
    """Fit the model and return expected word counts by topic (row) and hash bucket (column), largest topic first."""
    add_package_to_worker_path(documents.sparkSession)
    pairs_by_shard = _count_pairs_by_shard(documents).groupBy("share")
    summed_counts = F.array(
        *(F.sum(F.col("counts")[topic]) for topic in range(topics))
    ).alias("counts")

    def update_model(model: np.ndarray) -> np.ndarray:
        shard_counts = pairs_by_shard.applyInArrow(
            lambda shard: _run_em_steps(shard, model), BUCKET_COUNTS_SCHEMA
        )
        totals = shard_counts.groupBy("bucket").agg(summed_counts).toArrow()
        counts = np.full_like(model, SMOOTHING)
        counts[:, totals["bucket"].to_numpy()] = np.reshape(
            totals["counts"].to_pylist(), (-1, topics)
        ).T
        return counts

    model = np.random.default_rng(seed).random((topics, HASH_BUCKETS)) + SMOOTHING
    for _ in range(iterations):
        model = update_model(model)
    return model[np.argsort(-model.sum(axis=1), kind="stable")]


def _assign_topics(
    batches: Iterator[pa.RecordBatch], model: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Append per-topic `amounts` to each batch. Each word is also paired with itself, so single-word reviews count."""
    weights = model / np.sqrt(model.sum(axis=1, keepdims=True))
    for batch in batches:
        bucket_lists = batch["buckets"]
        doc_indices, buckets = (
            bucket_lists.value_parent_indices().to_numpy(),
            bucket_lists.flatten().to_numpy(),
        )
        topic_counts = np.zeros((len(model), len(batch)))
        for distance in range(PAIR_WINDOW + 1):
            pair_starts = np.flatnonzero(
                doc_indices[distance:]
                == doc_indices[: max(len(doc_indices) - distance, 0)]
            )
            scores = (
                weights[:, buckets[pair_starts]]
                * weights[:, buckets[pair_starts + distance]]
            )
            topic_counts += [
                np.bincount(doc_indices[pair_starts], topic, len(batch))
                for topic in scores / scores.sum(axis=0)
            ]
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(model)
        yield batch.append_column(
            "amounts", pa.ListArray.from_arrays(offsets, topic_counts.T.ravel())
        )


def with_topics(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Add each document's expected number of word pairs per topic as `amounts`."""
    add_package_to_worker_path(documents.sparkSession)
    hashed = _hash_words(documents)
    schema = hashed.withColumn("amounts", F.lit(None).cast("array<double>")).schema
    return hashed.mapInArrow(partial(_assign_topics, model=model), schema).drop(
        "buckets"
    )


def topic_words(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Return a `weight` per `word` and `topic`: the estimated number of occurrences attributed to that topic."""
    topic_given_bucket = (model / model.sum(axis=0)).T

    @F.arrow_udf("array<double>")
    def get_topic_probs(buckets: pa.Array) -> pa.Array:
        return pa.array(
            topic_given_bucket[buckets.to_numpy()].tolist(), pa.list_(pa.float64())
        )

    occurrences = (
        _hash_words(documents)
        .select(F.inline(F.arrays_zip("words", "buckets")))
        .toDF("word", "bucket")
    )
    word_topics = (
        occurrences.groupBy("word", "bucket")
        .count()
        .select("*", F.posexplode(get_topic_probs("bucket")).alias("topic", "share"))
    )
    return word_topics.select(
        "word", "topic", (F.col("count") * F.col("share")).alias("weight")
    )


def compute_topic_distributions(
    document_topics: DataFrame, word_weights: DataFrame, topics: int
) -> DataFrame:
    """Return each restaurant's `share` of each `topic`, with the topic's `top_words`. Shares sum to 1 per restaurant.

    Topics are labelled with words that are both frequent in the topic and specific to it. A restaurant whose reviews
    have no usable words falls back to the corpus-wide distribution.
    """
    scored = word_weights.withColumn(
        "relevance",
        F.pow("weight", 2) / F.sum("weight").over(Window.partitionBy("word")),
    )
    top_words = (
        top_n_per_key(
            scored, ["topic"], [F.desc("relevance"), "word"], LABEL_WORDS, "rank"
        )
        .orderBy("rank")
        .collect()
    )
    labels = [
        ", ".join(row.word for row in top_words if row.topic == topic)
        for topic in range(topics)
    ]

    summed_counts = F.array(
        *(F.sum(F.col("amounts")[topic]) for topic in range(topics))
    ).alias("amounts")
    corpus_counts = document_topics.agg(summed_counts).first().amounts
    fallback = F.lit(corpus_counts if any(corpus_counts) else [1.0] * topics)
    return (
        document_topics.groupBy(*MATCH_KEY)
        .agg(summed_counts)
        .withColumn(
            "amounts",
            F.when(F.array_max("amounts") > 0, F.col("amounts")).otherwise(fallback),
        )
        .withColumn("total", F.aggregate("amounts", F.lit(0.0), lambda acc, x: acc + x))
        .select(*MATCH_KEY, "total", F.posexplode("amounts").alias("topic", "amount"))
        .withColumns(
            {
                "top_words": F.get(F.lit(labels), "topic"),
                "share": F.col("amount") / F.col("total"),
            }
        )
        .select(*MATCH_KEY, "topic", "top_words", "share")
    )
