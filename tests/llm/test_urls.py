import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from platewise.llm import urls
from platewise.llm.queries import URL_RULES, url_verdicts
from platewise.llm.urls import ALLOW, BLOCK, UrlRule, apply_rules, classify_urls
from tests.llm.support import (
    collect_sorted_by_key,
    read_sample_column,
    table,
    with_conflicting_columns,
)


def make_pages(spark, page_urls):
    return table(spark, enumerate(page_urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/en/17?x=/es/": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/en/2#top": ("example.org", "/en/2", "org/", ALLOW),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", BLOCK),
        "https://É.com/FR/\n": ("É.com", "/FR/\n", None, None),
        "https://example.org?/": ("example.org", "", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual_df = apply_rules(make_pages(spark, cases), URL_RULES)
    assert collect_sorted_by_key(
        actual_df, "host", "path", "rule", "rule_verdict", key="page_id"
    ) == list(cases.values())


def test_scores_match_reference_witten_bell_model(spark, sample_data):
    page_urls = read_sample_column(sample_data, "pages", "url")
    train_df = apply_rules(make_pages(spark, page_urls), URL_RULES).filter(
        F.xxhash64("url") % urls.CALIBRATION_FOLDS != 0
    )

    def extract_ngrams(url):
        padded = urls.BEFORE * 3 + re.sub("[^!-~]", urls.OTHER, url) + urls.AFTER
        return [
            ([padded[end - size : end] for size in range(4)], padded[end])
            for end in range(3, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for url, verdict in train_df.select("url", "rule_verdict").distinct().collect():
        for contexts, character in extract_ngrams(url):
            for context in contexts:
                next_char_counts[verdict, context][character] += 1

    def estimate_probability(verdict, contexts, character):
        probability = 1 / urls.ALPHABET_SIZE
        for counts in filter(
            None, (next_char_counts[verdict, context] for context in contexts)
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return probability

    def score_url(url):
        return sum(
            math.log(
                estimate_probability(ALLOW, *ngram)
                / estimate_probability(BLOCK, *ngram)
            )
            for ngram in extract_ngrams(url)
        ) / len(extract_ngrams(url))

    scores = collect_sorted_by_key(
        url_verdicts(spark, str(sample_data / "sf0.01")), "score", key="page_id"
    )
    assert scores == pytest.approx(list(map(score_url, page_urls)), abs=1e-8)


def test_urls_without_matching_rule_are_classified_by_similarity(spark):
    rng = random.Random(9)
    benign_words = ("library", "science", "history", "museum")
    spam_words = ("casino", "jackpot", "xxx-pills", "free-bets")

    def generate_urls(words, domain, count):
        return [
            f"https://{rng.choice(words)}.{domain}/{rng.choice(words)}/{rng.randrange(999)}"
            for _ in range(count)
        ]

    page_urls = (
        generate_urls(benign_words, "net", 20)
        + generate_urls(spam_words, "net", 20)
        + generate_urls(spam_words, "org", 1)
    )
    page_urls += generate_urls(benign_words, "org", 150) + generate_urls(
        spam_words, "com", 150
    )
    classified_df = classify_urls(
        make_pages(spark, page_urls), [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "com")]
    )
    assert collect_sorted_by_key(classified_df, "verdict", key="page_id")[:41] == [
        ALLOW
    ] * 20 + [BLOCK] * 20 + [ALLOW]


def test_handles_edge_case_rows_and_insufficient_training_data(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "http://a.net/" + "é😀x" * 30_000),
        (3, "http://a.com/de/"),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, rows, "page_id long, url string")),
        URL_RULES,
    )
    assert collect_sorted_by_key(
        classified_df, "verdict", "probability", key="page_id"
    ) == [(ALLOW, 0.5)] * 4 + [(BLOCK, 0.5)]
    assert classify_urls(make_pages(spark, []), []).isEmpty()
