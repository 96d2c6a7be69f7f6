"""Aspect-based sentiment analysis (food, service, etc.) per restaurant, computed from individual review statements.

The statements are unlabelled, so training uses two weak labels. A phrase containing seed words of exactly one aspect
is labelled with that aspect, which lets the model learn related terms. A statement in a clearly positive or negative
review inherits that polarity. This is often wrong for a single statement, but correct on average for a term.
"""

import json
from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import language
from platewise.functions.labels import sentiment_simple
from platewise.functions.text import or_default
from platewise.models.text_classifier import TextClassifier
from platewise.operators.keyed import ensure_min_partitions, union_batches
from platewise.operators.mart import MATCH_KEY
from platewise.sources.storage import checkpoint

Seeds = Mapping[str, Mapping[str, str]]

# Seed words for each aspect, by language. Japanese seeds follow the tokenization of `language.terms`.
ASPECT_SEEDS = {
    "en": {
        "food": "food dish dishes meal cuisine taste dessert starter",
        "drinks": "drink drinks wine beer cocktail coffee tea",
        "service": "service staff waiter waitress server manager",
        "price": "price prices bill cost value",
        "ambience": "atmosphere ambience ambiance decor music view terrace",
        "waiting": "wait queue reservation booking",
        "cleanliness": "hygiene clean dirty washroom toilet",
        "delivery": "delivery takeaway courier packaging",
    },
    "fr": {
        "food": "cuisine dessert plat plats repas goût entrée nourriture",
        "drinks": "boisson vin bière thé cocktail",
        "service": "service serveur serveuse personnel",
        "price": "prix tarif addition montant",
        "ambience": "ambiance décor cadre terrasse",
        "waiting": "attente délai réservation",
        "cleanliness": "propreté hygiène propre sale",
        "delivery": "livraison livreur emporter",
    },
    "de": {
        "food": "essen gericht suppe dessert menü",
        "drinks": "wein bier getränke",
        "service": "service bedienung personal kellner",
        "price": "preis preise rechnung",
        "ambience": "ambiente terrasse",
        "waiting": "warten wartezeit",
        "cleanliness": "hygiene sauber",
        "delivery": "lieferung",
    },
    "ja": {
        "food": "料理 食事 味 ープ",
        "drinks": "酒 お酒 飲 飲み",
        "service": "店員 接客 ビス タッ",
        "price": "値段 価格",
        "ambience": "雰囲 店内 席",
        "waiting": "待 待ち 予約",
        "cleanliness": "清潔 衛生",
        "delivery": "配達 出前",
    },
}
# Seeds that also carry sentiment. All other seeds only identify the aspect.
OPINION_SEEDS = "clean dirty propre sale sauber 清潔".split()
NO_ASPECT = "general"
POLARITIES = ("Negative", "Positive")

# Thresholds for assigning an aspect to a statement without seed words, and for counting one as positive or negative.
ASPECT_CONFIDENCE = 0.7
OPINION_THRESHOLD = 0.2


def _detect_language(words: Column, seeds: Seeds) -> Column:
    """Return the space-delimited language with the most stop word and seed matches in `words`."""

    def count_matches(code: str) -> Column:
        vocabulary = {
            *language.stop_words(code),
            *" ".join(seeds.get(code, {}).values()).split(),
        }
        return F.size(F.filter(words, lambda word: word.isin(*vocabulary)))

    candidates = (
        F.struct(count_matches(code), F.lit(-rank), F.lit(code))
        for rank, code in enumerate(language.STOP_WORD_LANGUAGES)
    )
    return F.greatest(*candidates)["col3"]


def _extract_phrases(reviews: DataFrame, seeds: Seeds) -> DataFrame:
    """Split reviews into phrases with `terms`, features (`signs`), seed aspects (`named`) and opinion terms (`remarks`)."""
    # Japanese terms cannot collide with words of other languages, so Japanese seeds apply to every text.
    aspect_by_seed = {
        f"{code}:{word}": aspect
        for code in language.STOP_WORD_LANGUAGES
        for aspect, words in (
            *seeds.get(code, {}).items(),
            *seeds.get("ja", {}).items(),
        )
        for word in words.split()
    }
    aspect_lookup = F.from_json(
        F.lit(json.dumps(aspect_by_seed)), "map<string, string>"
    )
    neutral_seeds = [
        feature
        for feature in aspect_by_seed
        if feature.partition(":")[2] not in OPINION_SEEDS
    ]
    review_sentiment = sentiment_simple(F.col("rating")).alias("tone")
    tokenized = (
        ensure_min_partitions(reviews.select(*MATCH_KEY, review_sentiment, "text"))
        .withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
        .withColumn("language", _detect_language(F.col("words"), seeds))
        .withColumn("clause", F.explode(language.clauses(F.col("text"))))
        .withColumn("clause_id", F.monotonically_increasing_id())
        .withColumn("phrases", language.phrases(F.col("clause")))
        .withColumn("is_whole_clause", F.size("phrases") == 1)
        .select("*", F.posexplode_outer("phrases").alias("position", "phrase"))
        .filter(F.col("phrase").rlike(r"\p{L}"))
        .withColumns(
            {
                "all_terms": language.terms(F.col("phrase")),
                "after_comma": F.col("phrase").rlike("^[,、]"),
            }
        )
        .withColumn("opens", language.starts_with_subject(F.col("phrase")))
    )
    stop_words = [*language.stop_words(), *language.NEGATION_FILLERS]
    remover = StopWordsRemover(
        inputCol="all_terms",
        outputCol="terms",
        stopWords=stop_words,
        caseSensitive=True,
    )
    matched_seeds = F.filter("signs", lambda feature: feature.isin(*aspect_by_seed))
    seed_aspects = F.array_distinct(
        F.transform(matched_seeds, lambda feature: aspect_lookup[feature])
    )
    opinion_terms = F.filter(
        "terms", lambda _, index: ~F.col("signs")[index].isin(*neutral_seeds)
    )
    base_columns = (
        *MATCH_KEY,
        "tone",
        "language",
        "clause_id",
        "is_whole_clause",
        "position",
        "after_comma",
        "opens",
        "terms",
    )
    featurized = _with_aspect_features(remover.transform(tokenized))
    return checkpoint(
        featurized.select(
            *base_columns,
            "signs",
            seed_aspects.alias("named"),
            opinion_terms.alias("remarks"),
        )
    )


def _with_aspect_features(df: DataFrame) -> DataFrame:
    """Add aspect features (`signs`): terms without negation, prefixed by language to avoid cross-language collisions."""
    features = F.transform(
        "terms", lambda term: F.concat("language", F.lit(":"), language.affirmed(term))
    )
    return df.withColumn("signs", features)


def _predict_aspects(df: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add the predicted aspect as `guess`, which is null if the row has a seed match or confidence is too low."""
    is_unlabelled = F.size("named") == 0
    predictions = classifier.predict(
        df, F.when(is_unlabelled, F.col("signs")).otherwise(F.array())
    )
    predicted_aspect = F.when(
        is_unlabelled & (F.col("confidence") >= ASPECT_CONFIDENCE), F.col("predicted")
    )
    return predictions.select(*df.columns, predicted_aspect.alias("guess"))


def _fit_aspects(phrases: DataFrame, seeds: Seeds, iterations: int) -> TextClassifier:
    """Fit the aspect classifier by self-training: each iteration also uses the previous one's pseudo-labels.

    For example, "duck" may never co-occur with a seed word, but is learned from phrases pseudo-labelled via "sauce".
    """
    aspects = list(
        dict.fromkeys(aspect for by_aspect in seeds.values() for aspect in by_aspect)
    )
    features = F.col("signs").alias("terms")
    seed_examples = phrases.filter(F.size("named") == 1).select(
        F.col("named")[0].alias("label"), features
    )
    examples = seed_examples
    for _ in range(iterations):
        classifier = TextClassifier.fit(examples, aspects)
        examples = seed_examples.union(
            _predict_aspects(phrases.filter(F.size("named") == 0), classifier).select(
                "guess", features
            )
        )
    return classifier


def _merge_into_statements(phrases: DataFrame) -> DataFrame:
    """Merge each clause's phrases into statements, starting a new one where a phrase introduces its own aspect.

    A phrase that only names an aspect, as in "food and service were great", shares its neighbour's opinion terms.
    """
    clause_window = Window.partitionBy("clause_id").orderBy("position")
    preceding_window = clause_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = Window.partitionBy("clause_id")
    has_subject = (F.size("named") > 0) | (
        (F.col("opens") | F.isnotnull("guess")) & (F.size("terms") > 1)
    )
    is_aspect_only = (F.size("named") > 0) & (F.size("remarks") == 0)
    has_later_opinion = F.max(F.when(F.size("remarks") > 0, F.col("position"))).over(
        full_window
    ) > F.col("position")
    ends_list = ~F.col("after_comma") & or_default(
        F.lead("after_comma").over(clause_window), True
    )
    merges_backward = (
        is_aspect_only
        & (F.row_number().over(clause_window) > 1)
        & (ends_list | ~or_default(has_later_opinion, False))
    )
    previous_merges_forward = or_default(
        F.lag(is_aspect_only & ~F.col("looks_back")).over(clause_window), False
    )
    starts_statement = (
        has_subject
        & (F.count_if(has_subject).over(preceding_window) > 0)
        & ~F.col("looks_back")
        & ~previous_merges_forward
    )
    return (
        phrases.withColumn("looks_back", merges_backward)
        .withColumn("starts", starts_statement)
        .withColumn("statement", F.count_if("starts").over(clause_window))
        .groupBy("clause_id", "statement", *MATCH_KEY, "tone", "language")
        .agg(
            *(
                F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
                for name in ("terms", "named", "remarks")
            )
        )
    )


def _fit_polarity(phrases: DataFrame) -> TextClassifier:
    """Fit the polarity classifier, also adding each term with its negation and label flipped to cover unseen negations."""
    polar_phrases = phrases.filter(F.col("tone").isin(*POLARITIES))
    term_counts = checkpoint(
        polar_phrases.select("tone", F.explode("remarks").alias("remark"))
        .groupBy("tone", "remark")
        .count()
    )
    class_sizes = dict(term_counts.groupBy("tone").sum("count").collect())
    label_index = (
        F.array_position(F.lit(list(POLARITIES)), F.col("tone")).cast("int") - 1
    )
    class_weight = F.lit(
        [
            sum(class_sizes.values()) / max(class_sizes.get(label, 0), 1) / 2
            for label in POLARITIES
        ]
    )[label_index]
    weight = (class_weight * F.col("count")).alias("weight")
    original = F.struct(
        F.array("remark").alias("terms"), F.col("tone").alias("label"), weight
    )
    negated = F.array(language.toggle_negation(F.col("remark"))).alias("terms"), F.lit(
        list(POLARITIES)
    )[1 - label_index].alias("label")
    return TextClassifier.fit(
        term_counts.select(F.inline(F.array(original, F.struct(*negated, weight)))),
        POLARITIES,
    )


def extract_clause_opinions(
    reviews: DataFrame, seeds: Seeds = ASPECT_SEEDS, iterations: int = 2
) -> DataFrame:
    """Return one row per review statement and `aspect`, with its `terms` and an `opinion` score from -1 to 1."""
    phrases = _extract_phrases(reviews, seeds)
    classifier = _fit_aspects(phrases, seeds, iterations)
    # A single-phrase clause is already a statement, so only multi-phrase clauses are shuffled.
    merged = _with_aspect_features(
        _merge_into_statements(
            _predict_aspects(phrases.filter(~F.col("is_whole_clause")), classifier)
        )
    ).drop("statement")
    single_phrase_clauses = phrases.filter("is_whole_clause").select(merged.columns)
    classified = _predict_aspects(
        merged.union(single_phrase_clauses.filter(F.size("named") == 0)), classifier
    )
    statements = union_batches(
        [classified, single_phrase_clauses.filter(F.size("named") > 0)]
    )
    scored = _fit_polarity(phrases).predict(statements, "remarks")
    aspects = F.when(F.size("named") > 0, F.col("named")).otherwise(
        F.array(or_default("guess", NO_ASPECT))
    )
    opinion = (F.col("confidence") * 2 - 1) * F.when(
        F.col("predicted") == "Positive", 1
    ).otherwise(-1)
    return scored.select(
        *MATCH_KEY,
        "terms",
        F.explode(aspects).alias("aspect"),
        opinion.alias("opinion"),
    )


def aggregate_aspect_sentiment(opinions: DataFrame) -> DataFrame:
    """Aggregate total, positive and negative mentions, mean `sentiment` and a `verdict` per restaurant and aspect."""
    opinion = F.col("opinion")
    sentiment = F.avg(opinion)
    sentiment_label = F.when(sentiment > OPINION_THRESHOLD, "Positive").when(
        sentiment < -OPINION_THRESHOLD, "Negative"
    )
    return opinions.groupBy(*MATCH_KEY, "aspect").agg(
        F.count("*").alias("mentions"),
        F.count_if(opinion > OPINION_THRESHOLD).alias("positive_mentions"),
        F.count_if(opinion < -OPINION_THRESHOLD).alias("negative_mentions"),
        sentiment.alias("sentiment"),
        sentiment_label.otherwise("Neutral").alias("verdict"),
    )
