"""The shape of each layer: raw as landed, bronze deduplicated and fixed in its columns, silver enriched."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.feeds import POSTS, Feed
from moodmarket.functions.literals import string_array_literal
from moodmarket.functions.sentiment import lexicon_score, score_to_label
from moodmarket.functions.text import MatchMode, resolve_symbol
from moodmarket.functions.time import utc_date
from moodmarket.operators.dedup import keep_first
from moodmarket.operators.quality import drop_invalid, find_violations
from moodmarket.settings import UNKNOWN_SYMBOL, Keywords, Lexicon

Labeler = Callable[[DataFrame], DataFrame]
"""Sets `sentiment_label` from `text` and leaves all else as it is. See `moodmarket.models` for two of them."""


def tag_source(records: DataFrame, source: str) -> DataFrame:
    """Record where the rows came from."""
    return records.withColumn("record_source", F.lit(source))


def to_raw(records: DataFrame, feed: Feed) -> DataFrame:
    """The landed records that have a key and a time, tagged with their source."""
    return tag_source(drop_invalid(records, feed.raw_rules), feed.source)


def to_quarantine(raw: DataFrame, feed: Feed) -> DataFrame:
    """A copy of every raw row that breaks a bronze rule. The row itself still goes on to bronze."""
    return find_violations(raw, feed.bronze_rules)


def deduplicate_by_arrival(records: DataFrame, feed: Feed) -> DataFrame:
    """Per key, the raw row that arrived first. A copy without a time never hides a later sound one."""
    return tag_source(
        keep_first(drop_invalid(records, feed.raw_rules), feed.key), feed.source
    )


def project_posts(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The bronze columns of posts, followed by those in `also`. Fields that the feed gained stop here."""
    return raw.select(
        "post_id",
        "text",
        F.col("created_utc").alias("created_ts"),
        "subreddit",
        "keyword",
        "record_source",
        utc_date("created_utc").alias("event_date_reddit"),
        *also,
    )


def project_prices(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The bronze columns of candles, which are their silver columns too, followed by those in `also`."""
    return raw.select(
        "symbol", "open", "high", "low", "close", "timestamp", "record_source", *also
    )


def score_posts(
    posts: DataFrame, lexicon: Lexicon, match: MatchMode = MatchMode.SUBSTRING
) -> DataFrame:
    """Set `sentiment_score` and `sentiment_label` from the lexicon."""
    scored = posts.withColumn("sentiment_score", lexicon_score("text", lexicon, match))
    return scored.withColumn(
        "sentiment_label", score_to_label(F.col("sentiment_score"), F.isnotnull("text"))
    )


def tag_symbol(posts: DataFrame, keywords: Keywords) -> DataFrame:
    """Set `symbol` from the keyword that the collector tagged the post with."""
    return posts.withColumn("symbol", resolve_symbol("keyword", keywords))


def filter_known_symbols(rows: DataFrame) -> DataFrame:
    """The rows that are about a known asset."""
    return rows.filter(F.col("symbol") != UNKNOWN_SYMBOL)


def enrich_posts(
    bronze: DataFrame,
    keywords: Keywords,
    lexicon: Lexicon,
    labeler: Labeler | None = None,
) -> DataFrame:
    """Silver posts: bronze with the lexicon's score, the ticker, and the label of `labeler` or else of the lexicon."""
    silver = tag_symbol(score_posts(bronze, lexicon), keywords)
    if labeler:
        silver = labeler(silver)
    return silver.select(
        *bronze.columns, "sentiment_score", "symbol", "sentiment_label"
    )


def deduplicate_mentions(
    records: DataFrame, keywords: Keywords, lexicon: Lexicon, also: Sequence[str] = ()
) -> DataFrame:
    """The silver posts of the landed records without their title and keyword, for work that only counts them.

    Both are reduced to small numbers before the deduplication, so its shuffle carries no text and it picks the
    first copies by hashing rather than by sorting.
    """
    null_without_text = F.when(F.isnotnull("text"), 0)
    codes = {
        "sentiment_score": lexicon_score("text", lexicon) + null_without_text,
        "keyword_number": F.array_position(
            string_array_literal(keywords), F.lower("keyword")
        ).cast("int"),
    }
    kept = project_posts(
        deduplicate_by_arrival(records.withColumns(codes), POSTS), also=[*codes, *also]
    )
    symbol = F.get(
        string_array_literal([UNKNOWN_SYMBOL, *keywords.values()]),
        F.coalesce("keyword_number", F.lit(0)),
    )
    label = score_to_label(
        F.col("sentiment_score"), has_text=F.isnotnull("sentiment_score")
    )
    return kept.withColumns({"symbol": symbol, "sentiment_label": label}).drop(
        "text", "keyword", *codes
    )
