"""Build the star schema dimensions and join them to the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df
from moodmarket.functions.market import NEGATIVE_DAY, NEUTRAL_DAY, POSITIVE_DAY
from moodmarket.functions.time import calendar_attributes

# The label and chart colour of each sentiment direction.
DIRECTIONS = (
    (POSITIVE_DAY, "Positive", "#2ecc71"),
    (NEGATIVE_DAY, "Negative", "#e74c3c"),
    (NEUTRAL_DAY, "Neutral", "#95a5a6"),
)


def dim_symbol(assets: DataFrame) -> DataFrame:
    """Build the symbol dimension with the name and category of each tracked ticker."""
    return assets.select("symbol", "coin_name", "category")


def dim_date(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension with one row of calendar attributes per day in the inclusive range."""
    if end_date < start_date:
        raise ValueError(
            f"the calendar ends on {end_date}, before it starts on {start_date}"
        )
    event_date = F.date_add(
        F.lit(start_date.isoformat()).cast("date"), F.col("id").cast("int")
    )
    dates = spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        event_date.alias("event_date")
    )
    return dates.withColumns(calendar_attributes("event_date"))


def dim_sentiment_direction(spark: SparkSession) -> DataFrame:
    """Build the sentiment direction dimension from `DIRECTIONS`."""
    return create_literal_df(
        spark,
        DIRECTIONS,
        "sentiment_direction string, sentiment_label string, color_code string",
    )


def star_join(
    fact: DataFrame, symbols: DataFrame, dates: DataFrame, directions: DataFrame
) -> DataFrame:
    """Left join the fact table to its dimensions. Unmatched fact rows are kept with null attributes."""
    joined = (
        fact.join(symbols, "symbol", "left")
        .join(dates, "event_date", "left")
        .join(directions, "sentiment_direction", "left")
    )
    return joined.select(
        *fact.columns,
        *[column for column in joined.columns if column not in fact.columns],
    )
