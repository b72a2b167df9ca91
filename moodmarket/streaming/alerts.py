"""Alerts that fire when an asset's daily sentiment becomes predominantly positive or negative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmarket.feeds import ARRIVAL_ID_COLUMN
from moodmarket.functions.sentiment import NEGATIVE, POSITIVE
from moodmarket.operators.dedup import keep_first
from moodmarket.operators.gold import DAY_KEY
from moodmarket.operators.refine import filter_known_symbols
from moodmarket.operators.running import with_running_aggregates
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.job import StreamJob, foreach_batch_job, cached

VOTE_COLUMNS = (
    "post_id",
    ARRIVAL_ID_COLUMN,
    "symbol",
    "event_date_reddit",
    "sentiment_label",
)
"""The post columns that `alerts_job` reads."""

_ALERT_SCHEMA = (
    "symbol string, event_date date, post_id string, direction string,"
    " positive_mentions bigint, negative_mentions bigint"
)
_SIDES = (POSITIVE, NEGATIVE)


def alerts_job(
    warehouse: Warehouse,
    posts: DataFrame,
    min_posts: int = 5,
    ratio: float = 3,
    chunk_width: int = 1_000_000,
) -> StreamJob:
    """Append to `sentiment_alerts`, at most once per symbol and day, from silver posts with their `arrival_id`.

    An alert fires on the first post where one sentiment's count reaches both `min_posts` and `ratio` times the other's.

    The streaming state holds the two daily totals. Each batch subtracts its own votes to get the starting counts, then
    computes running counts per post. It uses chunks of `chunk_width` arrival ids to spread skewed days across tasks.
    """
    label = F.lower("sentiment_label")
    votes = filter_known_symbols(posts.filter(label.isin(*_SIDES))).select(
        "symbol",
        F.col("event_date_reddit").alias("event_date"),
        ARRIVAL_ID_COLUMN,
        "post_id",
        *[(label == sentiment).cast("bigint").alias(sentiment) for sentiment in _SIDES],
    )
    totals = votes.groupBy(*DAY_KEY).agg(
        *[F.sum(sentiment).alias(sentiment) for sentiment in _SIDES]
    )
    table = warehouse.append_table(
        "sentiment_alerts", StructType.fromDDL(_ALERT_SCHEMA)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            alerts = _select_first_alerts(
                _running_vote_counts(batch, chunk_width), min_posts, ratio
            )
            table.append_batch(
                alerts.join(table.read(), list(DAY_KEY), "left_anti"), batch_id
            )

    stream = votes.unionByName(totals, allowMissingColumns=True)
    return foreach_batch_job(warehouse, "sentiment_alerts", stream, write_batch, table)


def _running_vote_counts(batch: DataFrame, chunk_width: int) -> DataFrame:
    """Return each vote with its inclusive running daily counts. Input rows with a null arrival id hold the totals."""
    is_vote = F.isnotnull(ARRIVAL_ID_COLUMN)
    starting_counts = batch.groupBy(*DAY_KEY).agg(
        F.min(ARRIVAL_ID_COLUMN).alias(ARRIVAL_ID_COLUMN),
        *[
            F.sum(F.when(is_vote, -F.col(sentiment)).otherwise(F.col(sentiment))).alias(
                sentiment
            )
            for sentiment in _SIDES
        ],
    )
    deltas = batch.filter(is_vote).unionByName(
        starting_counts, allowMissingColumns=True
    )
    chunk = F.floor(F.col(ARRIVAL_ID_COLUMN) / chunk_width)
    return with_running_aggregates(
        deltas, DAY_KEY, ARRIVAL_ID_COLUMN, chunk, dict.fromkeys(_SIDES, F.sum)
    ).filter(F.isnotnull("post_id"))


def _select_first_alerts(
    running_counts: DataFrame, min_posts: int, ratio: float
) -> DataFrame:
    majority = F.greatest(*_SIDES)
    minority = F.least(*_SIDES)
    alerts = keep_first(
        running_counts.filter((majority >= min_posts) & (majority >= ratio * minority)),
        DAY_KEY,
    )
    return alerts.select(
        *DAY_KEY,
        "post_id",
        F.when(F.col(POSITIVE) > F.col(NEGATIVE), POSITIVE)
        .otherwise(NEGATIVE)
        .alias("direction"),
        *[F.col(sentiment).alias(f"{sentiment}_mentions") for sentiment in _SIDES],
    )
