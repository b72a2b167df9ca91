"""SCD Type 2 history of the fact table, tracking changes caused by late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.functions.sentiment import MENTION_COLUMNS, mention_counts
from moodmarket.functions.time import utc_date
from moodmarket.operators import gold


def fact_history(
    posts: DataFrame, candles: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Build versioned fact rows with `valid_from` and `valid_to` from silver rows that include `landed_at`.

    A version is valid from the UTC date its values first appeared until the next version; the current version has
    a null `valid_to`. Each feed is read once and aggregated per symbol, event date and landing date, so only these
    increments are sorted.
    """
    valid_from = utc_date("landed_at").alias("valid_from")
    mentions = posts.groupBy(
        "symbol", F.col("event_date_reddit").alias("event_date"), valid_from
    ).agg(*mention_counts())
    prices = candles.groupBy(
        "symbol", utc_date("timestamp").alias("event_date"), valid_from
    ).agg(
        *gold.open_close_aggregates(),
        F.min(F.when(F.isnotnull("open"), F.col("timestamp"))).alias("open_ts"),
        F.max(F.when(F.isnotnull("close"), F.col("timestamp"))).alias("close_ts"),
        F.count("*").alias("candles"),
    )
    window = Window.partitionBy(*gold.DAY_KEY).orderBy("valid_from")
    running_aggs = {
        **{
            column: F.coalesce(F.sum(column).over(window), F.lit(0))
            for column in (*MENTION_COLUMNS, "candles")
        },
        "open_price": F.min_by("open_price", "open_ts").over(window),
        "close_price": F.max_by("close_price", "close_ts").over(window),
    }
    tracked_values = F.struct(*MENTION_COLUMNS, "open_price", "close_price")
    # If both feeds update a key on the same landing date, the two rows get equal values and `is_new` deduplicates them.
    versions = (
        gold.filter_after_date(
            mentions.unionByName(prices, allowMissingColumns=True), cutoff
        )
        .withColumns(running_aggs)
        .filter(F.col("candles") > 0)
        .withColumn(
            "is_new", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("is_new")
        .withColumn("valid_to", F.lead("valid_from").over(window))
    )
    return gold.to_fact(
        gold.with_price_change(versions), also=["valid_from", "valid_to"]
    )
