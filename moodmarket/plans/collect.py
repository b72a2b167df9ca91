"""Collectors that load stored forum and price-feed responses into JSON landing areas.

Each run is identified by its `fetched_at`. A single Spark job writes any number of runs.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from moodmarket.feeds import POSTS, PRICES
from moodmarket.functions.text import MatchMode
from moodmarket.operators.listings import (
    POSTS_PER_CHANNEL,
    filter_channels,
    filter_keywords,
    newest_per_channel,
    normalize_listings,
)
from moodmarket.operators.responses import (
    DEFAULT_LOOKBACK,
    FAILURE_OUTCOMES,
    attach_ticker,
    expand_entries,
    lookback,
    parse_responses,
)
from moodmarket.settings import CHANNELS, KEYWORDS
from moodmarket.sources.landing import land_json

log = logging.getLogger(__name__)


def collect_posts(
    listings: DataFrame,
    landing_root: str,
    channels: Iterable[str] = CHANNELS,
    keywords: Iterable[str] = tuple(KEYWORDS),
    limit: int = POSTS_PER_CHANNEL,
    match: MatchMode = MatchMode.SUBSTRING,
) -> None:
    """Take the latest `limit` posts per run and tracked channel, and land those whose title mentions an asset.

    A run with no matching posts writes an empty directory to record that it ran.
    """
    latest_posts = newest_per_channel(
        filter_channels(normalize_listings(listings), channels),
        limit,
        per=["fetched_at"],
    )
    records = filter_keywords(latest_posts, keywords, match).select(
        "fetched_at", *POSTS.record.names
    )
    land_json(records, landing_root, "fetched_at", all_runs=listings)


def collect_prices(
    responses: DataFrame,
    landing_root: str,
    assets: DataFrame,
    days: int | str = DEFAULT_LOOKBACK,
) -> dict[str, int]:
    """Land candles for tracked assets within each run's lookback of `days`. A run without candles writes nothing.

    Failed responses do not fail the job. Failure counts by cause are logged and returned.
    """
    observation = Observation()
    parsed = parse_responses(attach_ticker(responses, assets)).observe(
        observation,
        *[
            F.count_if(F.col("outcome") == failure).alias(failure)
            for failure in FAILURE_OUTCOMES
        ]
    )
    candles = lookback(expand_entries(parsed), days, as_of=F.col("fetched_at"))
    land_json(
        candles.select("fetched_at", *PRICES.record.names), landing_root, "fetched_at"
    )
    failure_counts = {cause: count for cause, count in observation.get.items() if count}
    if failure_counts:
        log.warning("price responses without candles, by cause: %s", failure_counts)
    return failure_counts
