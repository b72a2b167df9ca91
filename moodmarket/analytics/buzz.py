"""Discussion activity per asset: mention surges, sentiment swings and reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.market import sentiment_direction
from moodmarket.functions.sentiment import mention_counts, net_mentions
from moodmarket.functions.stats import calendar_day_window
from moodmarket.functions.text import extract_symbols
from moodmarket.functions.time import utc_date, week_start
from moodmarket.operators.gold import DAY_KEY
from moodmarket.operators.refine import filter_known_symbols
from moodmarket.settings import Keywords


def surges(
    daily_sentiment: DataFrame, days: int = 7, factor: float = 3, min_mentions: int = 10
) -> DataFrame:
    """Find days with at least `factor` times the mean daily mentions of the prior `days`, given that much history."""
    mentions = F.col("total_mentions")
    prior_mentions = F.col("prior_mentions")
    with_baseline = filter_known_symbols(daily_sentiment).withColumns(
        {
            "prior_mentions": F.coalesce(
                F.sum(mentions).over(calendar_day_window(-days, -1)), F.lit(0)
            ),
            "has_history": F.count("*").over(
                calendar_day_window(Window.unboundedPreceding, -days)
            )
            > 0,
        }
    )
    direction = sentiment_direction(
        F.col("positive_mentions"), F.col("negative_mentions")
    )
    is_surge = (
        F.col("has_history")
        & (mentions >= min_mentions)
        & (days * mentions >= factor * prior_mentions)
    )
    return with_baseline.filter(is_surge).select(
        *DAY_KEY, mentions, prior_mentions, direction.alias("sentiment_direction")
    )


def mood_swings(
    daily_sentiment: DataFrame, days: int = 14, min_days: int = 7, min_z: float = 3
) -> DataFrame:
    """Find days whose net mentions have an absolute z-score of at least `min_z` relative to the prior `days`."""
    baseline_window = calendar_day_window(-days, -1)
    net = F.col("net_mentions")
    has_valid_baseline = (F.count("*").over(baseline_window) >= min_days) & (
        F.min(net).over(baseline_window) < F.max(net).over(baseline_window)
    )
    baseline = {
        "baseline_mean": F.avg(net).over(baseline_window),
        "baseline_stddev": F.when(
            has_valid_baseline, F.stddev_samp(net).over(baseline_window)
        ),
    }
    return (
        filter_known_symbols(daily_sentiment)
        .select(*DAY_KEY, net_mentions().alias("net_mentions"))
        .withColumns(baseline)
        .withColumn(
            "z_score", (net - F.col("baseline_mean")) / F.col("baseline_stddev")
        )
        .filter(F.abs(F.round("z_score", 6)) >= min_z)
    )


def asset_mentions(labeled_posts: DataFrame, keywords: Keywords) -> DataFrame:
    """Count daily mentions, attributing each post to every asset in its title. Also count multi-asset posts."""
    tagged_posts = labeled_posts.select(
        extract_symbols("text", keywords).alias("symbols"),
        F.col("event_date_reddit").alias("event_date"),
        "sentiment_label",
    )
    return (
        tagged_posts.withColumn("symbol", F.explode_outer("symbols"))
        .filter(F.isnotnull("symbol"))
        .groupBy(*DAY_KEY)
        .agg(
            *mention_counts(),
            F.count_if(F.size("symbols") > 1).alias("shared_mentions")
        )
    )


def post_sketches(landed_posts: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of post ids per channel and week. No deduplication is needed.

    The standard error is about `1.04 / sqrt(2 ** precision)`. Ids are hashed first, as sketches skip empty strings.
    """
    return (
        landed_posts.dropna(subset=["post_id", "created_utc", "subreddit"])
        .groupBy("subreddit", week_start(utc_date("created_utc")).alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("post_id"), precision).alias("sketch"),
        )
    )


def distinct_posts(sketches: DataFrame) -> DataFrame:
    """Merge `post_sketches` to estimate distinct posts per channel and week, per channel, per week and overall."""
    level = F.get(
        F.lit(["channel_week", "channel", "week", "all"]), F.grouping_id().cast("int")
    )
    totals = sketches.cube("subreddit", "week_start").agg(
        level.alias("level"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_posts"),
    )
    return totals.select(
        "level", "subreddit", "week_start", "row_count", "distinct_posts"
    )
