"""All layers as one lazy batch plan over the landed records, for analyses that do not need a stored warehouse."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.feeds import POSTS, PRICES
from moodmarket.functions.time import DAY, utc_midnight
from moodmarket.operators import gold
from moodmarket.operators.refine import (
    enrich_posts,
    deduplicate_by_arrival,
    deduplicate_mentions,
    project_posts,
    project_prices,
    tag_symbol,
)
from moodmarket.settings import FACT_CUTOFF
from moodmarket.sources.inputs import Inputs


class Snapshot(Inputs):
    """Layers derived lazily from the input tables. A query computes only the layers and columns that it uses."""

    def __init__(
        self, spark: SparkSession, folder: str, cutoff: date | None = FACT_CUTOFF
    ) -> None:
        super().__init__(spark, folder)
        self.cutoff = cutoff

    @cached_property
    def bronze_posts(self) -> DataFrame:
        """Deduplicated posts, keeping the earliest arrival of each."""
        return project_posts(deduplicate_by_arrival(self.records(POSTS), POSTS))

    @cached_property
    def tagged_posts(self) -> DataFrame:
        """Bronze posts tagged with their `symbol`, for queries that do not need sentiment."""
        return tag_symbol(self.bronze_posts, self.keywords)

    @cached_property
    def silver_posts(self) -> DataFrame:
        """Bronze posts enriched with their symbol and lexicon sentiment."""
        return enrich_posts(self.bronze_posts, self.keywords, self.lexicon)

    @cached_property
    def mentions(self) -> DataFrame:
        """Silver posts without the text column, which makes them much cheaper to deduplicate."""
        return deduplicate_mentions(self.records(POSTS), self.keywords, self.lexicon)

    @cached_property
    def silver_prices(self) -> DataFrame:
        """Deduplicated candles, keeping the earliest arrival of each."""
        return project_prices(deduplicate_by_arrival(self.records(PRICES), PRICES))

    @cached_property
    def daily_sentiment(self) -> DataFrame:
        """Mention counts per symbol and day, over all dates."""
        return gold.daily_sentiment(self.mentions)

    @cached_property
    def daily_prices(self) -> DataFrame:
        """Prices per symbol and day, over all dates."""
        return gold.daily_prices(self.silver_prices)

    @cached_property
    def recent_prices(self) -> DataFrame:
        """Prices per symbol and day after the cutoff. Filters directly on `timestamp` to allow predicate pushdown."""
        if self.cutoff is None:
            return self.daily_prices
        return gold.daily_prices(
            self.silver_prices.filter(
                F.col("timestamp") >= utc_midnight(self.cutoff + DAY)
            )
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The sentiment-price fact table, with one row per symbol and day with price data after the cutoff."""
        return gold.sentiment_price_fact(
            self.recent_prices, self.daily_sentiment, self.cutoff
        )
