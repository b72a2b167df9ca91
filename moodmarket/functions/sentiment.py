"""Lexicon-based sentiment scoring for titles, and sentiment label counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmarket.functions.text import MatchMode, contains_any_term
from moodmarket.settings import BEARISH, BULLISH, Lexicon

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
MIXED = "mixed"
LEXICON_LABELS = (POSITIVE, NEGATIVE, NEUTRAL)
RATED_LABELS = (POSITIVE, NEGATIVE, NEUTRAL, MIXED)

MENTION_COLUMNS = (
    "positive_mentions",
    "negative_mentions",
    "neutral_mentions",
    "total_mentions",
)


def get_terms_by_polarity(lexicon: Lexicon, polarity: str) -> list[str]:
    """Return the lexicon terms with the given polarity."""
    return [
        term for term, term_polarity in lexicon.items() if term_polarity == polarity
    ]


def lexicon_score(
    text_col: str, lexicon: Lexicon, match: MatchMode = MatchMode.SUBSTRING
) -> Column:
    """Return 1 if `text_col` contains a bullish term, else -1 if it contains a bearish term, else 0. Null scores 0."""
    bullish = get_terms_by_polarity(lexicon, BULLISH)
    bearish = get_terms_by_polarity(lexicon, BEARISH)
    if MatchMode(match) is MatchMode.SUBSTRING:
        bullish, bearish = _drop_redundant_terms(
            bullish, bullish
        ), _drop_redundant_terms(bearish, bullish + bearish)
    return (
        F.when(contains_any_term(text_col, bullish, match), 1)
        .when(contains_any_term(text_col, bearish, match), -1)
        .otherwise(0)
    )


def score_to_label(score: Column, has_text: Column) -> Column:
    """Map a lexicon score to a sentiment label, or to null if the post has no text."""
    return (
        F.when(~has_text, None)
        .when(score > 0, POSITIVE)
        .when(score < 0, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def label_counts() -> list[Column]:
    """Return aggregates that count rows by case-insensitive `sentiment_label`. Only `LEXICON_LABELS` are counted."""
    label = F.lower("sentiment_label")
    return [
        F.count_if(label == name).alias(f"{name}_mentions") for name in LEXICON_LABELS
    ]


def mention_counts() -> list[Column]:
    """Return aggregates for the four `MENTION_COLUMNS`."""
    return [*label_counts(), F.count("*").alias("total_mentions")]


def net_mentions() -> Column:
    """Return positive mentions minus negative mentions."""
    return F.col("positive_mentions") - F.col("negative_mentions")


def net_sentiment() -> Column:
    """Return net mentions as a share of total mentions, from -1 to 1, or null if there are no mentions."""
    return F.try_divide(net_mentions(), "total_mentions")


def _drop_redundant_terms(terms: list[str], other_terms: list[str]) -> list[str]:
    """Drop terms that contain a shorter term from `other_terms`: 'moon' already determines the score for 'moonshot'."""
    return [
        term
        for term in terms
        if not any(other != term and other in term for other in other_terms)
    ]
