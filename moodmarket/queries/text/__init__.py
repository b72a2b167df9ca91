"""Text analysis of post titles, and evaluation of the asset keywords and sentiment lexicon."""

from pyspark.sql import DataFrame, SparkSession

from moodmarket.analytics import lexicon, vocabulary
from moodmarket.functions.text import MatchMode
from moodmarket.operators.refine import score_posts
from moodmarket.plans.snapshot import Snapshot
from moodmarket.sources.inputs import Inputs


def resolve_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each keyword variant in the posts with its ticker, to show which mentions map to 'UNKNOWN' and why."""
    snapshot = Snapshot(spark, data_dir)
    return lexicon.count_keyword_variants(snapshot.bronze_posts, snapshot.keywords)


def tag_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's current asset tag with its whole-word match, where 'sold' no longer matches SOL."""
    snapshot = Snapshot(spark, data_dir)
    return lexicon.retag_by_whole_words(snapshot.tagged_posts, snapshot.keywords)


def score_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score post sentiment using whole-word matching, so 'HODL' counts and 'prediction' no longer matches 'red'."""
    snapshot = Snapshot(spark, data_dir)
    scored = score_posts(snapshot.bronze_posts, snapshot.lexicon, MatchMode.WORD)
    return scored.select("post_id", "sentiment_score", "sentiment_label")


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset keywords that co-occur in titles, with their lift over chance."""
    snapshot = Snapshot(spark, data_dir)
    return vocabulary.keyword_cooccurrence(snapshot.bronze_posts, snapshot.keywords)


def word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top 50 words by post count, excluding asset keywords."""
    snapshot = Snapshot(spark, data_dir)
    return vocabulary.word_cloud(snapshot.tagged_posts, ignored=snapshot.keywords)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words with the largest increase in usage each week, excluding asset keywords."""
    snapshot = Snapshot(spark, data_dir)
    return vocabulary.trending_words(snapshot.bronze_posts, ignored=snapshot.keywords)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in positive, negative and neutral posts, with approximate counts."""
    snapshot = Snapshot(spark, data_dir)
    return vocabulary.find_frequent_words(
        score_posts(snapshot.bronze_posts, snapshot.lexicon)
    )


def lexicon_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lexicon matches to find unused terms, matches inside other words, and overridden bearish terms."""
    snapshot = Snapshot(spark, data_dir)
    return lexicon.count_term_matches(snapshot.bronze_posts, snapshot.lexicon)


def lexicon_against_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of lexicon labels against human ratings."""
    inputs = Inputs(spark, data_dir)
    return lexicon.build_confusion_matrix(inputs.table("rated_posts"), inputs.lexicon)


def suggest_lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate lexicon terms by how strongly they separate posts rated positive from those rated negative."""
    inputs = Inputs(spark, data_dir)
    return lexicon.suggest_terms(inputs.table("rated_posts"), inputs.lexicon)
