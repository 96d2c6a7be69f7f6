"""Rule-based URL filtering, with a character n-gram classifier as the fallback for unmatched URLs.

One Markov model is trained on the URLs the rules allow and another on those they block. Each predicts a character
from the preceding few, backing off to shorter contexts with Witten-Bell interpolation. A URL's score is its
per-character log-likelihood ratio, which is calibrated into a probability on held-out, rule-labelled URLs.
Only built-in Spark functions are used.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.corpus import join_materialized
from platewise.operators.keyed import skew_safe_join
from platewise.sources.storage import checkpoint

ALLOW, BLOCK = "allow", "block"

# The vocabulary is visible ASCII, an out-of-vocabulary placeholder, and start and end markers.
OTHER, BEFORE, AFTER = "\x1a", "\x02", "\x03"
ALPHABET_SIZE = len(range(0x21, 0x7F)) + 2

# One in this many rule-labelled URLs is held out from training for calibration.
CALIBRATION_FOLDS = 5
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, such as `example.org/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse each page's `host` and `path`, and add the name and verdict of the longest matching `rule`.

    Ties go to the rule listed first. The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters
    lowercased. The path continues to the next `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    url = F.col("url").cast("string")
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matches = (
        F.when(rule.fits(parsed.host, parsed.path), F.lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    )
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "rule_verdict": best_match[1]})


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 3,
    min_probability: float = 0.5,
) -> DataFrame:
    """Assign a `verdict` to each row of `pages` (`page_id`, `url`) using the rules, falling back to the models.

    Also returns `host`, `path` and `rule` as in `apply_rules`, the `score` in nats per character, and the
    `probability` that the rules would allow such a URL. The models use up to `order` characters of context.

    A null URL is scored as an empty string. If there are too few rule-labelled URLs to separate the two classes, every
    probability is 0.5. Every row gets a verdict, including those with a null or duplicate id, but URLs are
    deduplicated for training. Other columns are ignored, and empty input produces no rows.
    """
    labelled = apply_rules(pages, rules).withColumn("url", F.coalesce("url", F.lit("")))
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    urls = checkpoint(
        labelled.select("url", "rule_verdict", is_held_out.alias("held_out")).distinct()
    )

    # Key by digest from here on, to avoid copying a long URL into each of its n-gram rows.
    digest = F.unhex(F.md5("url")).alias("digest")
    ngrams = urls.select("*", digest).select(
        "digest", "rule_verdict", "held_out", _explode_ngrams(order).alias("gram")
    )
    scores = checkpoint(
        join_materialized(
            ngrams, checkpoint(_compute_log_likelihood_ratios(ngrams, order)), ["gram"]
        )
        .groupBy("digest", "rule_verdict", "held_out")
        .agg(F.round(F.avg("log_ratio"), 9).alias("score"))
    )
    slope, intercept = _fit_calibration(scores)
    probability = 1 / (1 + F.exp(-(slope * F.col("score") + intercept)))
    verdict = F.coalesce(
        "rule_verdict", F.when(probability >= min_probability, ALLOW).otherwise(BLOCK)
    )
    scored = skew_safe_join(
        labelled.select("*", digest), scores.select("digest", "score"), ["digest"]
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "score",
        probability.alias("probability"),
    )


def _explode_ngrams(order: int) -> Column:
    """Explode the URL into one n-gram per character and end marker, each with `order` characters of context."""
    padded_url = F.concat(
        F.lit(BEFORE * order), F.regexp_replace("url", "[^!-~]", OTHER), F.lit(AFTER)
    )
    return F.explode(
        F.regexp_extract_all(padded_url, F.lit(f"(?=(.{{{order + 1}}}))"), 1)
    )


def _compute_log_likelihood_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the allow/block log-likelihood ratio of each distinct n-gram's last character given its context."""
    verdicts = (ALLOW, BLOCK)
    train_counts = (
        F.count_if(~F.col("held_out") & (F.col("rule_verdict") == name)).alias(name)
        for name in verdicts
    )
    suffixes = F.explode(
        F.array(*(F.right("gram", F.lit(length)) for length in range(1, order + 2)))
    )
    ngram_suffixes = checkpoint(ngrams.groupBy("gram").agg(*train_counts)).withColumn(
        "suffix", suffixes
    )
    counts = ngram_suffixes.groupBy("suffix").agg(
        *(F.sum(name).alias(name) for name in verdicts)
    )

    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy(F.left("suffix", F.length("suffix") - 1))

    def build_context_stats(name: str) -> Column:
        total = F.sum(name).over(context_window)
        n_distinct = F.count_if(F.col(name) > 0).over(context_window)
        return F.struct(
            F.col(name).alias("count"), total.alias("total"), n_distinct.alias("kinds")
        ).alias(name)

    def interpolate(backoff: Column, stats: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                stats["count"] + stats["kinds"] * backoff,
                stats["total"] + stats["kinds"],
            ),
            backoff,
        )

    suffix_stats = counts.select(
        "suffix",
        F.struct(F.length("suffix"), *map(build_context_stats, verdicts)).alias(
            "level"
        ),
    )
    grouped = skew_safe_join(
        ngram_suffixes.select("gram", "suffix"), suffix_stats, ["suffix"], "inner"
    ).groupBy("gram")
    ngram_stats = grouped.agg(F.array_sort(F.collect_list("level")).alias("levels"))
    allow_prob, block_prob = (
        F.aggregate(F.col("levels")[name], F.lit(1 / ALPHABET_SIZE), interpolate)
        for name in verdicts
    )
    return ngram_stats.select("gram", F.log(allow_prob / block_prob).alias("log_ratio"))


def _fit_calibration(scores: DataFrame) -> tuple[float, float]:
    """Fit a linear discriminant to held-out scores. Return the slope and intercept of the log-odds of `ALLOW`."""
    held_out = scores.filter(F.col("held_out") & F.isnotnull("rule_verdict"))
    class_stats = held_out.groupBy("rule_verdict").agg(
        F.count("*").alias("urls"),
        F.avg("score").alias("mean"),
        F.var_pop("score").alias("variance"),
    )
    stats_by_verdict = {row.rule_verdict: row for row in class_stats.collect()}
    if stats_by_verdict.keys() != {ALLOW, BLOCK}:
        return 0.0, 0.0
    allowed = stats_by_verdict[ALLOW]
    blocked = stats_by_verdict[BLOCK]
    pooled_variance = (
        allowed.urls * allowed.variance + blocked.urls * blocked.variance
    ) / (allowed.urls + blocked.urls)
    slope = max(allowed.mean - blocked.mean, 0.0) / max(pooled_variance, MIN_VARIANCE)
    return (
        slope,
        math.log(allowed.urls / blocked.urls)
        - slope * (allowed.mean + blocked.mean) / 2,
    )
