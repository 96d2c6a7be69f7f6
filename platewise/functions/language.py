"""Segmentation and tokenization of English, French, German and Japanese review text for feature extraction."""

from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATION_PREFIX = "not_"

# Negation cues, and filler words allowed between a cue and the word it negates.
NEGATIONS = "not no never hardly without pas jamais guère sans nicht nie kein keine keinen ohne".split()
NEGATION_FILLERS = (
    "a an the at all so too very really quite that always du tout très trop si vraiment toujours "
    "sehr wirklich besonders immer"
).split()

# Contrastive conjunctions, additive conjunctions, and determiners that introduce a subject.
CONTRASTS = (
    "but however although though while whereas yet mais cependant aber jedoch".split()
)
CONJUNCTIONS = "and et und".split()
DETERMINERS = "the our my their le la les notre der die das unser".split()

# Japanese: suffixes that negate a whole phrase, false positives for those suffixes, contrastive and additive
# conjunctions, and particles and endings treated as stop words.
JAPANESE_NEGATIONS = "ありません ません なかった なくて ない".split()
JAPANESE_AFFIRMATIVES = (
    "少な 危な もったいな 申し分な 間違いな たまらな たまりませ すみませ".split()
)
JAPANESE_CONTRASTS = (
    "けれども けれど けど しかし (?<=[すたんだ])が(?!り) (?<=い)が(?=、)".split()
)
JAPANESE_CONJUNCTIONS = "くて".split()
JAPANESE_STOP_WORDS = (
    "ありません ません なかった なくて でした ました かった だった あまり とても 本当に 全然 全く 少し "
    "です ます ない じゃ さん てい は が を に の も と で"
).split()

STOP_WORD_LANGUAGES = {"en": "english", "fr": "french", "de": "german"}

_KANA, _HAN = r"\u3040-\u30ff", r"\u3400-\u9fff"
_JAPANESE_CHAR = f"[{_KANA}{_HAN}]"
_NEGATION = rf"(?:[\s\p{{Punct}}](?:{'|'.join(NEGATIONS)})|n['’]t)"
_NEGATION_SCOPE = (
    rf"{_NEGATION}\s+(?:(?:{'|'.join(NEGATION_FILLERS)})\s+){{0,3}}(?=\p{{L}})"
)
_JAPANESE_CONTRAST = f"(?={_JAPANESE_CHAR})(?:{'|'.join(JAPANESE_CONTRASTS)})"
_CLAUSE_END = (
    rf"(?![a-z])(?:[.!?;\n。！？]+|\s(?:{'|'.join(CONTRASTS)})\s|{_JAPANESE_CONTRAST})"
)
_PHRASE_START = rf"(?=[,、])(?!\A)|\s(?<!,\s)(?:{'|'.join(CONJUNCTIONS)})\s|(?<={'|'.join(JAPANESE_CONJUNCTIONS)})"
_JAPANESE_TERMS = (
    f"(?=({_JAPANESE_CHAR}{{2}}))",
    f"(?<![{_HAN}])([{_HAN}])(?![{_HAN}])",
)


def _split_on_pattern(text: Column, pattern: str) -> Column:
    """Split on a regex and on semicolons. Using `split` alone would recompile the regex for every row."""
    return F.split(F.regexp_replace(text, pattern, ";"), ";")


def clauses(text: Column) -> Column:
    """Lowercase text and split it into clauses at sentence boundaries and contrastive conjunctions like "but"."""
    return _split_on_pattern(F.lower(text), _CLAUSE_END)


def phrases(clause: Column) -> Column:
    """Split a clause into phrases at conjunctions like "and" and before commas. Phrases keep their leading comma."""
    return _split_on_pattern(clause, _PHRASE_START)


def starts_with_subject(phrase: Column) -> Column:
    """Check whether a phrase introduces a subject, as in "the duck was...", instead of continuing the previous one."""
    return phrase.rlike(
        rf"^[,\s]*(?:(?:{'|'.join(CONJUNCTIONS)})\s+)?(?:(?:{'|'.join(DETERMINERS)})\s|l['’])"
    )


def _extract_japanese_terms(phrase: Column) -> Column:
    content = F.regexp_replace(phrase, "|".join(JAPANESE_STOP_WORDS), " ")
    tokens = F.concat(
        *(
            F.regexp_extract_all(content, F.lit(pattern), 1)
            for pattern in _JAPANESE_TERMS
        )
    )
    is_negated = F.regexp_replace(phrase, "|".join(JAPANESE_AFFIRMATIVES), " ").rlike(
        "|".join(JAPANESE_NEGATIONS)
    )
    return F.when(
        is_negated,
        F.transform(tokens, lambda term: F.concat(F.lit(NEGATION_PREFIX), term)),
    ).otherwise(tokens)


def terms(lower_text: Column) -> Column:
    """Tokenize lowercased text into distinct terms. Negated words become separate terms, such as `not_bad`.

    Japanese has no word delimiters, so after stop word removal it is tokenized into character bigrams and isolated
    Han characters. Japanese negation comes at the end of a phrase, so it applies to every term in that phrase.
    """

    def tokenize_words(text: Column) -> Column:
        negation_marked = F.regexp_replace(
            F.concat(F.lit(" "), text), _NEGATION_SCOPE, f" {NEGATION_PREFIX}"
        )
        return F.regexp_extract_all(
            negation_marked,
            F.lit(rf"(?:{NEGATION_PREFIX})?\p{{L}}++(?:\p{{M}}\p{{L}}*+)*+"),
            0,
        )

    japanese_terms = F.flatten(
        F.transform(
            F.regexp_extract_all(lower_text, F.lit(f"{_JAPANESE_CHAR}+"), 0),
            _extract_japanese_terms,
        )
    )
    all_terms = F.concat(
        tokenize_words(F.regexp_replace(lower_text, f"{_JAPANESE_CHAR}+", " ")),
        japanese_terms,
    )
    return F.array_distinct(
        F.when(lower_text.rlike(_JAPANESE_CHAR), all_terms).otherwise(
            tokenize_words(lower_text)
        )
    )


def affirmed(term: Column) -> Column:
    """Strip the negation prefix from a term."""
    return F.substring_index(term, "_", -1)


def toggle_negation(term: Column) -> Column:
    """Remove the negation prefix if present, otherwise add it."""
    return F.when(term.startswith(NEGATION_PREFIX), affirmed(term)).otherwise(
        F.concat(F.lit(NEGATION_PREFIX), term)
    )


@cache
def stop_words(*languages: str) -> tuple[str, ...]:
    """Return Spark's stop words for the given languages, defaulting to all supported space-delimited languages."""
    word_lists = (
        StopWordsRemover.loadDefaultStopWords(STOP_WORD_LANGUAGES[code])
        for code in languages or STOP_WORD_LANGUAGES
    )
    return tuple(word for words in word_lists for word in words)
