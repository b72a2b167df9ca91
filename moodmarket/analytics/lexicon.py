"""Evaluation and tuning reports for the keyword list and the sentiment lexicon."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.literals import (
    create_literal_df,
    string_array_literal,
    string_map_literal,
)
from moodmarket.functions.sentiment import (
    LEXICON_LABELS,
    NEGATIVE,
    POSITIVE,
    RATED_LABELS,
    get_terms_by_polarity,
)
from moodmarket.functions.text import (
    MatchMode,
    find_first_keyword,
    resolve_symbol,
    whole_word_pattern,
    words,
)
from moodmarket.operators.listings import tag_keyword
from moodmarket.operators.refine import score_posts, tag_symbol
from moodmarket.settings import BEARISH, BULLISH, UNKNOWN_KEYWORD, Keywords, Lexicon


def filter_valid_ratings(rated_posts: DataFrame) -> DataFrame:
    """Keep rated posts with non-null text and one of the four labels (case-insensitive), returned as `rated_label`."""
    normalized = rated_posts.withColumn("rated_label", F.lower("sentiment_label")).drop(
        "sentiment_label"
    )
    return normalized.filter(
        F.isnotnull("text") & F.col("rated_label").isin(*RATED_LABELS)
    )


def count_keyword_variants(posts: DataFrame, keywords: Keywords) -> DataFrame:
    """Count posts per keyword spelling, and resolve each spelling to a symbol with and without trimming."""
    variants = posts.groupBy("keyword").agg(F.count("*").alias("post_count"))
    return variants.withColumns(
        {
            "symbol": resolve_symbol("keyword", keywords),
            "trimmed_symbol": resolve_symbol(F.trim("keyword"), keywords),
        }
    )


def label_by_whole_words(
    posts: DataFrame, keywords: Keywords, lexicon: Lexicon
) -> DataFrame:
    """Set `keyword`, `symbol`, `sentiment_score` and `sentiment_label` using whole-word matching on the title."""
    return score_posts(
        tag_symbol(tag_keyword(posts, keywords, MatchMode.WORD), keywords),
        lexicon,
        MatchMode.WORD,
    )


def retag_by_whole_words(posts: DataFrame, keywords: Keywords) -> DataFrame:
    """Compare each post's `symbol` with the one found by whole-word matching on its title, and flag differences."""
    matches = posts.select(
        "post_id",
        "symbol",
        find_first_keyword("text", keywords, MatchMode.WORD).alias("found"),
    )
    retagged = matches.select(
        "post_id",
        "symbol",
        F.coalesce("found", F.lit(UNKNOWN_KEYWORD)).alias("word_keyword"),
        resolve_symbol("found", keywords).alias("word_symbol"),
    )
    return retagged.withColumn("changed", F.col("word_symbol") != F.col("symbol"))


def count_term_matches(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count posts containing each term as a substring, as a whole word and, if bearish, alongside a bullish term.

    A case-insensitive prefilter finds each title's few candidate terms, so the stricter checks run only on those.
    """
    title, term = F.col("title"), F.col("term")
    lowercase_terms = string_map_literal({term: term.lower() for term in lexicon})
    patterns = string_map_literal(
        {term: whole_word_pattern([term]) for term in lexicon}
    )
    bullish_terms = get_terms_by_polarity(lexicon, BULLISH)
    is_substring_match = F.contains(title, term)
    counts = (
        posts.select(F.lower("text").alias("title"))
        .withColumn(
            "held",
            F.map_keys(
                F.map_filter(
                    lowercase_terms,
                    lambda _, lowercase_term: F.contains(title, lowercase_term),
                )
            ),
        )
        .withColumn(
            "scored_bullish",
            F.exists(
                "held",
                lambda candidate: candidate.isin(bullish_terms)
                & F.contains(title, candidate),
            ),
        )
        .withColumn("term", F.explode_outer("held"))
        .groupBy("term")
        .agg(
            F.count_if(is_substring_match).alias("substring_posts"),
            F.count_if(F.rlike(F.concat(F.lit(" "), title), patterns[term])).alias(
                "word_posts"
            ),
            F.count_if(is_substring_match & F.col("scored_bullish")).alias(
                "overruled_posts"
            ),
        )
    )
    terms = create_literal_df(
        posts.sparkSession, lexicon.items(), "term string, polarity string"
    )
    overruled_count = F.when(F.col("polarity") == BEARISH, F.col("overruled_posts"))
    return (
        terms.join(counts, "term", "left")
        .withColumn("overruled_posts", overruled_count)
        .fillna(0)
    )


def build_confusion_matrix(rated_posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count posts for every pair of human and lexicon labels, with each cell's share of its row and column totals."""
    label_columns = ["rated_label", "lexicon_label"]
    scored = score_posts(filter_valid_ratings(rated_posts), lexicon).withColumnRenamed(
        "sentiment_label", "lexicon_label"
    )
    label_pairs = create_literal_df(
        rated_posts.sparkSession,
        product(RATED_LABELS, LEXICON_LABELS, [0]),
        "rated_label string, lexicon_label string, posts int",
    )
    counts = (
        label_pairs.union(scored.select(*label_columns, F.lit(1)))
        .groupBy(*label_columns)
        .agg(F.sum("posts").alias("post_count"))
    )
    share_of_rated, share_of_predicted = (
        F.try_divide("post_count", F.sum("post_count").over(Window.partitionBy(column)))
        for column in label_columns
    )
    return counts.withColumns(
        {"share_of_rated": share_of_rated, "share_of_predicted": share_of_predicted}
    )


def suggest_terms(
    rated_posts: DataFrame, lexicon: Lexicon, min_posts: int = 5
) -> DataFrame:
    """Score each word by its smoothed log frequency ratio in positive vs. negative rated posts; above 0 is bullish."""
    labels = (POSITIVE, NEGATIVE)
    rated = filter_valid_ratings(rated_posts).filter(F.col("rated_label").isin(*labels))
    label_counts = [
        F.count_if(F.col("rated_label") == label).alias(f"{label}_posts")
        for label in labels
    ]
    totals = rated.agg(F.struct(*label_counts)).scalar()
    bullish_odds = (F.col("positive_posts") + 1.0) * (totals["negative_posts"] + 2)
    bearish_odds = (F.col("negative_posts") + 1.0) * (totals["positive_posts"] + 2)
    return (
        rated.select(
            "rated_label", F.explode(F.array_distinct(words("text"))).alias("word")
        )
        .groupBy("word")
        .agg(*label_counts)
        .filter(F.col("positive_posts") + F.col("negative_posts") >= min_posts)
        .withColumn("log_ratio", F.log(bullish_odds / bearish_odds))
        .withColumn(
            "in_lexicon",
            F.array_contains(
                string_array_literal(term.lower() for term in lexicon), F.col("word")
            ),
        )
    )
