"""Transform stored forum listings into keyword-tagged post records."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.text import MatchMode, find_first_keyword
from moodmarket.functions.time import from_epoch_seconds
from moodmarket.operators.ranking import top_per_group

POSTS_PER_CHANNEL = 500


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Map listings to the post schema, keeping `fetched_at`. The post body is not used."""
    return listings.select(
        "fetched_at",
        F.col("id").alias("post_id"),
        F.col("title").alias("text"),
        from_epoch_seconds(F.col("created_utc")).alias("created_utc"),
        "subreddit",
    )


def filter_channels(posts: DataFrame, channels: Iterable[str]) -> DataFrame:
    """Return posts from the given channels. Names must match exactly."""
    return posts.filter(F.col("subreddit").isin(list(channels)))


def newest_per_channel(
    posts: DataFrame, limit: int = POSTS_PER_CHANNEL, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest `limit` posts for each combination of channel and `per` columns, ranked in `position`."""
    order_by = [
        F.desc_nulls_last("created_utc"),
        F.asc_nulls_last("post_id"),
        F.asc_nulls_last("text"),
    ]
    return top_per_group(posts, [*per, "subreddit"], order_by, limit)


def tag_keyword(
    posts: DataFrame, keywords: Iterable[str], match: MatchMode = MatchMode.SUBSTRING
) -> DataFrame:
    """Set `keyword` to the first entry in `keywords` that matches the title (case-insensitive), or null."""
    return posts.withColumn(
        "keyword",
        find_first_keyword("text", [keyword.lower() for keyword in keywords], match),
    )


def filter_keywords(
    posts: DataFrame, keywords: Iterable[str], match: MatchMode = MatchMode.SUBSTRING
) -> DataFrame:
    """Return posts whose title contains a keyword, tagged with that keyword."""
    # The explode blocks predicate pushdown, so the title is searched once instead of in both filter and projection.
    tagged = tag_keyword(posts, keywords, match).withColumn(
        "keyword", F.explode(F.array("keyword"))
    )
    return tagged.filter(F.isnotnull("keyword"))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name without deduplicating. Missing columns are filled with null."""
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), feeds
    )
