"""Executive report covering daily alignment, mention surges and sentiment-price divergences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.analytics.alignment import alignment_rate, daily_summary, divergences
from moodmarket.analytics.buzz import surges
from moodmarket.functions.market import sentiment_direction
from moodmarket.operators.gold import DAY_KEY


def executive_report(
    fact: DataFrame,
    daily_sentiment: DataFrame,
    daily_prices: DataFrame,
    symbols: DataFrame,
    directions: DataFrame,
) -> DataFrame:
    """Return an 'alignment' row per day and a 'surge' or 'divergence' row per symbol-day event, labeled by `section`.

    On 'alignment' rows, `alignment_pct` covers all symbols that day; on event rows it covers the symbol over all days.
    """

    def build_section(name: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(F.lit(name).alias("section"), *columns)

    direction = sentiment_direction(
        F.col("positive_mentions"), F.col("negative_mentions")
    )
    events = (
        build_section("surge", surges(daily_sentiment), *DAY_KEY)
        .union(build_section("divergence", divergences(fact), *DAY_KEY))
        .join(daily_sentiment, list(DAY_KEY), "left")
        .join(daily_prices, list(DAY_KEY), "left")
        .join(alignment_rate(fact), "symbol", "left")
        .join(symbols, "symbol", "left")
        .withColumn("sentiment_direction", direction)
        .join(directions, "sentiment_direction", "left")
    )
    detail_columns = [
        "coin_name",
        "total_mentions",
        "sentiment_label",
        "price_change_pct",
        "alignment_pct",
    ]
    daily_alignment = build_section(
        "alignment",
        daily_summary(fact),
        "event_date",
        "total_mentions",
        "alignment_pct",
    )
    return events.select(
        "section", "event_date", "symbol", *detail_columns
    ).unionByName(daily_alignment, allowMissingColumns=True)
