"""Toxicity classification using noisy-OR multiple-instance learning (Viola, Platt and Zhang, 2005).

A document is toxic if any of its sentences is. Each sentence is scored from its words and their stems, and the
document's score is the probability that at least one sentence is toxic. Labels exist only at document level, so
expectation-maximisation (EM) infers which sentences are responsible. The fitted model can locate the offending
sentences, and a single toxic sentence is not diluted by a long surrounding text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import HashIndex, combine
from platewise.llm.batches import (
    Columns,
    to_list_array,
    flatten_list_array,
    map_text_batches,
    prepare_workers,
    slice_text_batches,
)
from platewise.llm.corpus import checksum, join_materialized, select_texts
from platewise.llm.near_duplicates import group_near_duplicates
from platewise.llm.words import ALPHANUMERIC, Words
from platewise.operators.keyed import skew_safe_join
from platewise.sources.storage import checkpoint

STEM_BYTES = (4, 6)

# A feature is a candidate cue if it is at least this many times as frequent in toxic as in non-toxic documents.
MIN_LIFT = 2.0

# Pseudo-count of non-toxic sentences for each cue. It grows sharply when the cue's evidence is weak.
NON_TOXIC_PRIOR = 3.0
WEAK_EVIDENCE_THRESHOLD = 3.0

# Discount toxic documents with more significant cues than this, so shared passages don't mark rare words as toxic.
MAX_TRUSTED_CUES = 16

ITERATIONS = 100

# Weights are multiples of this power of two, so floating-point sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-22

# Maximum number of (document, cue) pairs to aggregate on the driver. Larger inputs are aggregated on the executors.
LOCAL_PAIRS = 4_000_000


@dataclass(frozen=True)
class Sentences:
    """The sentences in a batch of texts. A sentence ends at a newline, or at `.`, `!` or `?` followed by a space."""

    words: Words
    first_words: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences, skipping sentences with no words."""
        words = Words.split(texts, ALPHANUMERIC, lower=True)
        data, next_bytes = words.data[:-1], words.data[1:]
        is_terminator = (
            (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        ) & (next_bytes == ord(" "))
        words_after_breaks = np.searchsorted(
            words.starts, np.flatnonzero(is_terminator | (data == ord("\n")))
        )
        is_sentence_start = np.zeros(len(words) + 1, bool)
        is_sentence_start[words_after_breaks] = is_sentence_start[words.bounds] = True
        return cls(words, np.flatnonzero(is_sentence_start[:-1]))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each sentence."""
        return self.words.owners[self.first_words]

    def spans(self, indices: np.ndarray) -> list[np.ndarray]:
        """Return each selected sentence's start and end within its text, first word to last, in code points."""
        words = self.words
        first_words = self.first_words[indices]
        last_words = np.append(self.first_words, len(words))[indices + 1] - 1
        text_starts = words.characters_before(words.text_offsets[self.owners[indices]])
        return [
            words.characters_before(offsets) - text_starts
            for offsets in (words.starts[first_words], words.ends[last_words])
        ]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature hash of every word and stem."""
        words = self.words
        word_indices = [np.arange(len(words))]
        hashes = [words.hashes]
        for size in STEM_BYTES:
            word_indices.append(np.flatnonzero(words.sizes > size))
            hashes.append(
                combine(
                    words.bytes_at(words.starts[word_indices[-1]], size),
                    np.uint64(size),
                )
            )
        return np.concatenate(word_indices), np.concatenate(hashes)

    def cues(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, cue) index pairs for features found in `index`, sorted by sentence."""
        word_indices, hashes = self.features()
        positions, cues = index.find(hashes)
        sentence_indices = (
            np.searchsorted(self.first_words, word_indices[positions], side="right") - 1
        )
        return np.divmod(np.unique((sentence_indices << 32) + cues), 1 << 32)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with no leak term. `chances` holds each cue's probability of making a sentence toxic."""

    cues: HashIndex
    chances: np.ndarray

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's hazard, -log P(non-toxic). Hazards are additive under noisy-OR."""
        sentence_indices, cues = sentences.cues(self.cues)
        return np.bincount(
            sentence_indices, -np.log1p(-self.chances[cues]), len(sentences.first_words)
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sentences = Sentences.split(texts)
        return _noisy_or(self.hazards(sentences), sentences)


@dataclass(frozen=True)
class _Bags:
    """Sparse cue counts for weighted documents: `documents[i]` contains `cues[i]` in `counts[i]` sentences."""

    weights: np.ndarray
    documents: np.ndarray
    cues: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Bags":
        """Unpack rows produced by `_build_feature_bags`."""
        return cls(
            rows["weight"].to_numpy(),
            *flatten_list_array(rows["cues"]),
            flatten_list_array(rows["n_sentences"])[1],
        )


BagAggregator = Callable[[_Bags], np.ndarray]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    evidence_threshold: float = 10.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents listed in `labels`, a table of `doc_id` and `toxic` (0 or 1).

    Training uses a seeded sample of at most `max_documents`. Identical texts are deduplicated, and near-duplicates
    with the same label share a total weight of one. Spark counts features, selects all those associated with toxicity
    as cues, and reduces each document to one count per cue regardless of its length. A cue whose evidence (a
    log-likelihood ratio) reaches `evidence_threshold` is significant and keeps a substantial probability even if other
    cues could explain all its documents. Weaker cues can be explained away, as they may occur in a few toxic
    documents by chance.

    Rows with a null id or label are ignored, and an id with conflicting labels is treated as toxic. With no toxic
    examples, the model classifies nothing as toxic.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    shuffled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
    )
    labelled = join_materialized(
        select_texts(docs, checksum("text")),
        checkpoint(shuffled_labels.limit(max_documents)),
        ["doc_id"],
    )
    deduplicated = labelled.groupBy("checksum").agg(
        F.max("text").alias("text"), F.max("toxic").alias("toxic")
    )
    examples = _add_sample_weights(
        checkpoint(deduplicated.withColumnRenamed("checksum", "doc_id"))
    )

    cues, evidence = _select_features(examples)
    schema = "doc_id long, toxic boolean, weight double, cues array<int>, n_sentences array<int>"
    bags = checkpoint(
        map_text_batches(examples, partial(_build_feature_bags, index=cues), schema)
    )
    return ToxicityModel(
        cues,
        _fit_cue_probabilities(
            bags, evidence, is_proven=evidence >= evidence_threshold
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, document-level `score`, and `offending` sentences in text order.

    The offending sentences are the smallest set whose removal brings the score below the threshold. Each has its own
    `score`, and a `start` and exclusive `end` in code points, spanning its first word to its last.

    Null texts and texts with no words score 0. Every row is scored, including those with a null or duplicate id. On
    tied scores, the later sentence is flagged first. Other columns are ignored, and empty input produces no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        sentences = Sentences.split(batch["text"])
        hazards = model.hazards(sentences)
        offending_indices = _find_offending_sentences(hazards, sentences, threshold)
        fields = [
            *sentences.spans(offending_indices),
            _hazard_to_probability(hazards[offending_indices]),
        ]
        offending = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return {
            "doc_id": batch["doc_id"],
            "score": _noisy_or(hazards, sentences),
            "offending": to_list_array(
                sentences.owners[offending_indices], offending, len(batch)
            ),
        }

    schema = "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"
    return map_text_batches(select_texts(docs), score_batch, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that score below the threshold, preserving all columns."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = (
            model.scores(batch["text"])
            for batch in slice_text_batches([pa.record_batch({"text": texts})])
        )
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.filter(score(F.col("text").cast("string")) < threshold)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return np.abs(np.expm1(-hazards))


def _noisy_or(hazards: np.ndarray, sentences: Sentences) -> np.ndarray:
    return _hazard_to_probability(
        np.bincount(sentences.owners, hazards, len(sentences.words.counts))
    )


def _find_offending_sentences(
    hazards: np.ndarray, sentences: Sentences, threshold: float
) -> np.ndarray:
    """Return the indices of sentences whose cumulative score per text, lowest hazard first, reaches the threshold."""
    order = np.lexsort((hazards, sentences.owners))
    cumulative = np.cumulative_sum(hazards[order], include_initial=True)
    cumulative_per_text = (
        cumulative[1:] - cumulative[np.searchsorted(sentences.owners, sentences.owners)]
    )
    return np.sort(order[_hazard_to_probability(cumulative_per_text) >= threshold])


def _add_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a `weight` column that sums to one per near-duplicate group and label."""
    keys = ["component_id", "toxic"]
    grouped = group_near_duplicates(examples).join(
        examples.select("doc_id", "toxic"), "doc_id"
    )
    members = checkpoint(grouped.select("doc_id", *keys))
    weight = (F.ceil(1 / WEIGHT_UNIT / F.count("*")) * WEIGHT_UNIT).alias("weight")
    weights = skew_safe_join(members, members.groupBy(keys).agg(weight), keys, "inner")
    return join_materialized(
        examples, checkpoint(weights.select("doc_id", "weight")), ["doc_id"]
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> Columns:
    """Compute each feature's weighted frequency in toxic and non-toxic texts, counting each word once per text."""
    sentences = Sentences.split(batch["text"])
    words, (word_indices, hashes) = sentences.words, sentences.features()
    is_first_occurrence = np.zeros(len(words), bool)
    is_first_occurrence[
        np.unique(
            combine(words.owners.view(np.uint64), words.hashes), return_index=True
        )[1]
    ] = True
    mask = is_first_occurrence[word_indices]
    features = pa.array(hashes[mask].view(np.int64)).dictionary_encode()
    feature_indices = features.indices.to_numpy()
    text_indices = words.owners[word_indices[mask]]
    is_toxic, weights = (
        batch[name].to_numpy(zero_copy_only=False)[text_indices]
        for name in ("toxic", "weight")
    )
    toxic, non_toxic = (
        np.bincount(feature_indices, weights * class_mask)
        for class_mask in (is_toxic, ~is_toxic)
    )
    return {"feature": features.dictionary, "toxic": toxic, "other": non_toxic}


def _select_features(examples: DataFrame) -> tuple[HashIndex, np.ndarray]:
    """Return the features over-represented in toxic documents, with their log-likelihood ratios.

    The baseline is the toxic documents' share of all feature counts, which controls for document length.
    """
    batch_counts = map_text_batches(
        examples,
        _count_document_frequencies,
        "feature long, toxic double, other double",
    )
    totals = checkpoint(
        batch_counts.groupBy("feature").agg(
            *(F.sum(name).alias(name) for name in ("toxic", "other"))
        )
    )
    toxic, non_toxic = F.col("toxic"), F.col("other")
    base_rate = (
        totals.agg((F.sum(toxic) + 1) / (F.sum(toxic + non_toxic) + 2)).first()[0]
        or 0.5
    )
    evidence = sum(
        F.coalesce(
            count * F.log(count / ((toxic + non_toxic) * expected_rate)), F.lit(0.0)
        )
        for count, expected_rate in ((toxic, base_rate), (non_toxic, 1 - base_rate))
    )
    candidates = totals.filter(
        (toxic >= 2) & (toxic / base_rate >= MIN_LIFT * non_toxic / (1 - base_rate))
    )
    selected = candidates.select("feature", evidence.alias("evidence")).toArrow()
    hashes = selected["feature"].to_numpy().view(np.uint64)
    return HashIndex(hashes), selected["evidence"].to_numpy()[np.argsort(hashes)]


def _build_feature_bags(batch: pa.RecordBatch, index: HashIndex) -> Columns:
    """Reduce each text to its distinct cues and the number of sentences containing each cue."""
    sentences = Sentences.split(batch["text"])
    sentence_indices, cues = sentences.cues(index)
    pairs, n_sentences = np.unique(
        (sentences.owners[sentence_indices] << 32) + cues, return_counts=True
    )
    text_indices, cues = np.divmod(pairs, 1 << 32)
    return {
        "doc_id": batch["doc_id"],
        "toxic": batch["toxic"],
        "weight": batch["weight"],
        "cues": to_list_array(text_indices, cues.astype(np.int32), len(batch)),
        "n_sentences": to_list_array(
            text_indices, n_sentences.astype(np.int32), len(batch)
        ),
    }


def _make_bag_reducer(bags: DataFrame) -> Callable[[BagAggregator], np.ndarray]:
    """Return a function that sums an aggregator over all bags, on the driver or executors depending on data size."""
    if (bags.agg(F.sum(F.size("cues"))).first()[0] or 0) > LOCAL_PAIRS:
        return partial(_sum_on_executors, bags)
    local_bags = _Bags.of(bags.toArrow().sort_by("doc_id"))
    return lambda tally: tally(local_bags)


def _sum_on_executors(bags: DataFrame, tally: BagAggregator) -> np.ndarray:
    prepare_workers(bags.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.atleast_1d(sum((tally(_Bags.of(batch)) for batch in batches), 0.0))
        yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    totals = (
        bags.mapInArrow(sum_partition, "position long, value double")
        .groupBy("position")
        .agg(F.sum("value").alias("value"))
    )
    return totals.toArrow().sort_by("position")["value"].to_numpy()


def _fit_cue_probabilities(
    bags: DataFrame, evidence: np.ndarray, is_proven: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each cue makes a sentence toxic, using EM.

    The E-step attributes each toxic label to the document's sentences according to their cues. The M-step sets each
    cue's probability to the expected fraction of its sentences that it made toxic. The `leak` term absorbs labels that
    no sentence explains, which would otherwise be attributed to harmless words. A significant cue (`is_proven`) gets a
    pseudo-count of up to one toxic sentence.
    """
    n_cues = len(evidence)

    def sum_by_cue(batch: _Bags, values: np.ndarray | float) -> np.ndarray:
        return np.bincount(batch.cues, batch.weights[batch.documents] * values, n_cues)

    def sum_discounted_support(batch: _Bags) -> np.ndarray:
        n_significant = np.bincount(batch.documents, is_proven[batch.cues]).clip(
            min=MAX_TRUSTED_CUES
        )
        return sum_by_cue(
            batch, (MAX_TRUSTED_CUES / n_significant[batch.documents]) ** 2
        )

    def compute_expected_counts(
        batch: _Bags, cue_probs: np.ndarray, leak: float
    ) -> np.ndarray:
        """Run the E-step, returning the expected count for each cue followed by that of the leak term."""
        hazards = np.bincount(
            batch.documents,
            batch.counts * -np.log1p(-cue_probs)[batch.cues],
            len(batch.weights),
        )
        inverse_doc_probs = 1 / _hazard_to_probability(hazards - np.log1p(-leak))
        leak_count = leak * np.sum(batch.weights * inverse_doc_probs)
        return np.append(
            cue_probs
            * sum_by_cue(batch, batch.counts * inverse_doc_probs[batch.documents]),
            leak_count,
        )

    n_sentences = _make_bag_reducer(bags)(lambda batch: sum_by_cue(batch, batch.counts))
    n_documents = bags.agg(F.sum("weight")).first()[0] or 0
    reduce_toxic_bags = _make_bag_reducer(bags.filter("toxic"))
    discount_factors = reduce_toxic_bags(sum_discounted_support) / reduce_toxic_bags(
        partial(sum_by_cue, values=1.0)
    )
    toxic_prior = discount_factors * is_proven
    non_toxic_prior = NON_TOXIC_PRIOR * (1 + np.exp(WEAK_EVIDENCE_THRESHOLD - evidence))
    trials = n_sentences + toxic_prior + non_toxic_prior

    cue_probs, leak = discount_factors / (1 + non_toxic_prior), 0.01
    for _ in range(ITERATIONS):
        expected_counts = reduce_toxic_bags(
            partial(compute_expected_counts, cue_probs=cue_probs, leak=leak)
        )
        cue_probs, leak = (expected_counts[:-1] + toxic_prior) / trials, (
            expected_counts[-1] + 0.1
        ) / (n_documents + 10)
    return cue_probs
