"""Vocabulary analytics for post titles: word frequency, trending words and keyword co-occurrence."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.text import extract_content_words, extract_keywords, words
from moodmarket.functions.time import week_start
from moodmarket.operators.pairs import explode_ordered_pairs
from moodmarket.operators.ranking import top_per_group


def word_cloud(posts: DataFrame, ignored: Iterable[str], size: int = 50) -> DataFrame:
    """Return each symbol's top words by post count, with the share of its posts that contain each word."""
    word_counts = _count_posts_per_word(posts, F.col("symbol"), ignored)
    top_words = _select_top_words(
        word_counts, "symbol", "post_count", size, all_posts=F.col("post_count")
    )
    share = F.col("post_count") / F.col("all_posts")
    return top_words.select(
        "symbol", "position", "word", "post_count", share.alias("share")
    )


def trending_words(
    posts: DataFrame, ignored: Iterable[str], size: int = 20, min_posts: int = 5
) -> DataFrame:
    """Return the top words by week-over-week post count growth (add-one smoothed), excluding the first week."""
    word_window = Window.partitionBy("word").orderBy(F.unix_date("week_start"))
    history_cols = {
        "previous_count": F.coalesce(
            F.sum("post_count").over(word_window.rangeBetween(-7, -7)), F.lit(0)
        ),
        "first_used": F.min("week_start").over(word_window),
    }
    candidates = (
        _count_posts_per_word(
            posts, week_start("event_date_reddit").alias("week_start"), ignored
        )
        .withColumns(history_cols)
        .withColumn("growth", (F.col("post_count") + 1) / (F.col("previous_count") + 1))
        .filter(F.isnull("word") | (F.col("post_count") >= min_posts))
    )
    top_words = _select_top_words(
        candidates, "week_start", "growth", size, first_week=F.col("first_used")
    )
    return top_words.filter(F.col("week_start") > F.col("first_week")).select(
        "week_start", "position", "word", "post_count", "previous_count", "growth"
    )


def find_frequent_words(
    labeled_posts: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find each label's words with a relative frequency of roughly `min_share` or more, with estimated counts.

    Each task emits one fixed-size frequent-items sketch per label, regardless of vocabulary size. The error is below
    `0.1 * min_share`, so every word at or above `min_share` is returned, and none below `0.8 * min_share`.
    """
    threshold = 0.9 * min_share
    top_words = F.expr(
        f"approx_top_k(word, {int(2 / min_share)}, {int(50 / min_share)})"
    )
    return (
        labeled_posts.select("sentiment_label", F.explode(words("text")).alias("word"))
        .groupBy("sentiment_label")
        .agg(top_words.alias("leaders"), F.count("*").alias("total_words"))
        .select(
            "sentiment_label",
            F.inline("leaders").alias("word", "estimated_count"),
            "total_words",
        )
        .filter(F.col("estimated_count") >= threshold * F.col("total_words"))
    )


def keyword_cooccurrence(posts: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Compute joint and individual post counts and `lift` for each pair of keywords that co-occur in a title.

    Posts are pre-aggregated by keyword set, so only the distinct sets are exploded.
    """
    itemsets = posts.groupBy(
        F.sort_array(extract_keywords("text", keywords)).alias("held")
    ).agg(F.count("*").alias("posts"))
    keyword_counts = (
        itemsets.select(F.explode_outer("held").alias("keyword"), "posts")
        .groupBy("keyword")
        .sum("posts")
    )
    pairs = (
        explode_ordered_pairs(itemsets, "held")
        .groupBy("a", "b")
        .sum("posts")
        .toDF("keyword_a", "keyword_b", "pair_posts")
    )
    total_posts = itemsets.agg(F.sum("posts").cast("double")).scalar()
    lift = (
        F.col("pair_posts")
        * total_posts
        / (F.col("posts_a").cast("double") * F.col("posts_b"))
    )
    return (
        pairs.join(keyword_counts.toDF("keyword_a", "posts_a"), "keyword_a")
        .join(keyword_counts.toDF("keyword_b", "posts_b"), "keyword_b")
        .select(*pairs.columns, "posts_a", "posts_b", lift.alias("lift"))
    )


def _count_posts_per_word(
    posts: DataFrame, group_col: Column, ignored: Iterable[str]
) -> DataFrame:
    """Count posts per group and word. A null sentinel word is added to every post, so its row holds the group total."""
    exploded = posts.select(
        group_col,
        F.explode(F.array_append(extract_content_words("text", ignored), None)).alias(
            "word"
        ),
    )
    return exploded.groupBy(*exploded.columns).agg(F.count("*").alias("post_count"))


def _select_top_words(
    counts: DataFrame,
    group_col: str,
    metric_col: str,
    size: int,
    **sentinel_cols: Column,
) -> DataFrame:
    """Return each group's top `size` words by `metric_col`, adding `sentinel_cols` from the group's null-word row.

    Reading group totals from this sentinel row instead of joining them avoids a second scan of the titles.
    """
    ranked = top_per_group(
        counts,
        [group_col],
        [F.isnotnull("word"), F.desc(metric_col), F.asc("word")],
        size + 1,
    )
    group_window = Window.partitionBy(group_col)
    totals = {
        name: F.max(F.when(F.isnull("word"), value)).over(group_window)
        for name, value in sentinel_cols.items()
    }
    return ranked.withColumns({**totals, "position": F.col("position") - 1}).filter(
        F.isnotnull("word")
    )
