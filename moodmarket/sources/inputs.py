"""Input tables, stored as `<name>.parquet` in a single directory."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from moodmarket.feeds import POSTS, PRICES, Feed
from moodmarket.functions.literals import create_literal_df
from moodmarket.operators.bounded import collect_bounded
from moodmarket.session import stream_session
from moodmarket.settings import Asset, Keywords, Lexicon, Settings
from moodmarket.sources.location import Location

MAX_SETTINGS_ROWS = 10_000

_LINES_SCHEMA = "line_id bigint, landed_at timestamp, line string"
_POST_SCHEMA = "post_id string, text string, created_utc timestamp, subreddit string, keyword string"
_CANDLE_SCHEMA = "symbol string, timestamp timestamp, open double, high double, low double, close double"

SCHEMAS = {
    "listings": "id string, title string, created_utc double, subreddit string, selftext string, fetched_at timestamp",
    "payloads": "response_id bigint, fetched_at timestamp, coin_id string, status int, body string",
    "post_lines": _LINES_SCHEMA,
    "candle_lines": _LINES_SCHEMA,
    "posts": f"arrival_id bigint, landed_at timestamp, {_POST_SCHEMA}",
    "candles": f"arrival_id bigint, landed_at timestamp, {_CANDLE_SCHEMA}",
    "rated_posts": f"{_POST_SCHEMA}, sentiment_label string",
    "assets": "symbol string, coin_id string, coin_name string, category string",
    "asset_keywords": "keyword string, symbol string, priority bigint",
    "channels": "subreddit string",
    "lexicon": "term string, polarity string",
}

_RECORD_TABLES = {POSTS.name: "posts", PRICES.name: "candles"}
_LINE_TABLES = {POSTS.name: "post_lines", PRICES.name: "candle_lines"}


class Inputs:
    """Reads a directory's input tables with their declared `SCHEMAS`, collecting settings tables as Python values."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's landed records, including `arrival_id` and `landed_at`."""
        return self.table(_RECORD_TABLES[feed.name])

    def record_stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's `records` in a single micro-batch, without copying the source files."""
        name = _RECORD_TABLES[feed.name]
        path = f"{self.folder}/{name}.parquet"
        if Location(self.spark, path).is_file():
            # The file stream source accepts a directory or glob pattern, but not a plain file path.
            path = f"{self.folder}/{name}[.]parquet"
        return stream_session(self.spark).readStream.schema(SCHEMAS[name]).parquet(path)

    def size(self, feed: Feed) -> int:
        """Return the size of a feed's landed records in bytes."""
        return (
            Location(self.spark, self.folder) / f"{_RECORD_TABLES[feed.name]}.parquet"
        ).size()

    def lines(self, feed: Feed) -> DataFrame:
        """Read the archived text lines of a feed's landing files."""
        return self.table(_LINE_TABLES[feed.name])

    @cached_property
    def assets(self) -> list[Asset]:
        """The tracked assets."""
        return sorted(Asset(*row) for row in self._settings_rows("assets"))

    @cached_property
    def keywords(self) -> Keywords:
        """The asset keywords, lowest priority number first."""
        rows = sorted(
            self._settings_rows("asset_keywords"),
            key=lambda row: (row.priority, row.keyword),
        )
        return {row.keyword: row.symbol for row in rows}

    @cached_property
    def channels(self) -> list[str]:
        """The tracked channels."""
        return sorted(row.subreddit for row in self._settings_rows("channels"))

    @cached_property
    def lexicon(self) -> Lexicon:
        """The sentiment terms."""
        return dict(sorted(self._settings_rows("lexicon")))

    @property
    def settings(self) -> Settings:
        """The `Settings` built from all four settings tables."""
        return Settings(self.assets, self.keywords, self.channels, self.lexicon)

    def _settings_rows(self, name: str) -> list[Row]:
        return collect_bounded(
            self.table(name), MAX_SETTINGS_ROWS, f"rows in the settings table {name}"
        )


def assets_table(spark: SparkSession, assets: Sequence[Asset]) -> DataFrame:
    """Convert a list of assets to a DataFrame with the `assets` table schema."""
    return create_literal_df(spark, assets, SCHEMAS["assets"])
