"""Table descriptions shown to SQL users in the catalog. Jobs register each of these tables when they write it."""

FACT_TABLE = "sentiment_price_fact"

_LAYER_DESCRIPTIONS = {
    "raw_{}": "Landed {} that have a key and a time, copies included",
    "overflow_{}": "Landing lines of {} with fields that the raw table has no column for, and why",
    "quarantine_{}": "Raw {} that break a content rule, for investigation",
    "bronze_{}": "Deduplicated {}: the first copy of each",
    "silver_{}": "Checked {}, ready for analysis",
    "silver_{}_by_day": "The earliest arrival of each of the {}, merged from loads in any order",
    "daily_{}_by_day": "The merged {}, summarized per symbol and UTC day",
}

TABLE_DESCRIPTIONS = {
    **{
        name.format(feed): text.format(feed)
        for feed in ("posts", "prices")
        for name, text in _LAYER_DESCRIPTIONS.items()
    },
    "daily_prices": "Opening price, closing price and percent change of each symbol on each UTC day",
    "daily_sentiment": "Positive, negative, neutral and total forum mentions of each symbol on each UTC day",
    FACT_TABLE: "For each symbol and price day, whether forum sentiment agreed with the price move",
    "dim_symbol": "Name and category of each tracked ticker",
    "dim_date": "Calendar attributes of each day",
    "dim_sentiment_direction": "Label and chart colour of each sentiment direction",
    "live_fact": "The fact as a stream over both feeds keeps it current",
    "fact_by_day": "The fact over the merged loads",
    "fact_history": "Every version of each fact row, with the dates between which it was shown",
    "corrected_prices": "The latest complete copy of each candle",
    "landed_prices": "Every record of the prices' landing area, in the declared columns",
    "sentiment_alerts": "The post with which an asset's day turned one-sided",
    "mention_bursts": "Stretches of continuous discussion of an asset",
    "sliding_mentions": "Total and net mentions of each asset over overlapping windows",
    "prices_at_posts": "Each post with the latest opening price of its asset",
    "post_labels": "Each post's label from the caller's own model",
    "labeled_posts": "Each streamed post's label from the trained model",
    "run_metrics": "Passes and failures of each rule per landing run",
    "erased_posts": "The ids of the posts that were erased because the forum removed them",
    "unlanded_rows": "Collection runs that gained stored responses after they had landed",
}
