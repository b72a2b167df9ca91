"""End-to-end tests of all fourteen tables against hand-computed results, using two loads separated by a restart.

All posts and prices are synthetic.
"""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodmarket.analytics.alignment import alignment_rate
from moodmarket.operators import gold
from moodmarket.plans import end_to_end
from moodmarket.plans.publish import publish_dimensions, publish_gold
from moodmarket.settings import ASSETS, Settings
from moodmarket.sources.inputs import assets_table
from moodmarket.sources.warehouse import Warehouse
from moodmarket.streaming.checked import rule_totals
from moodmarket.streaming.daily import DailyTableSpec
from tests.compare import rows_of
from tests.helpers import (
    at,
    day,
    make_input_table,
    write_landing_file,
    naive_timestamp,
    stopped_after,
)

EXPECTED_FACT_ROWS = [
    ("BTC", day("06-02"), 2, 1, 0, 3, 100, 110, 10, "positive_day", "positive_day", 1),
    ("BTC", day("06-03"), 0, 0, 2, 2, 110, 110.001, 0, "neutral_day", "price_flat", 0),
    ("DOT", day("06-02"), 0, 0, 0, 0, 0, 1, None, "neutral_day", "price_flat", 0),
    ("ETH", day("06-02"), 0, 0, 1, 1, 50, 45, -10, "neutral_day", "negative_day", 0),
    ("SOL", day("06-02"), 0, 1, 0, 1, 20, 19, -5, "negative_day", "negative_day", 1),
]
EXPECTED_ROW_COUNTS = {
    "raw_posts": 9,
    "quarantine_posts": 2,
    "bronze_posts": 8,
    "silver_posts": 8,
    "raw_prices": 9,
    "quarantine_prices": 1,
    "bronze_prices": 8,
    "silver_prices": 8,
    "daily_sentiment": 5,
    "daily_prices": 6,
    "sentiment_price_fact": 5,
    "dim_symbol": 8,
    "dim_date": 365,
    "dim_sentiment_direction": 3,
}


def make_post(post_id, text, created_utc, keyword, **extra_fields):
    created_utc = created_utc and at(created_utc)
    return {
        "post_id": post_id,
        "text": text,
        "created_utc": created_utc,
        "subreddit": "DeFi",
        "keyword": keyword,
        **extra_fields,
    }


def priced(symbol, time, open_price, close_price):
    return {
        "symbol": symbol,
        "timestamp": at(time),
        "open": open_price,
        "high": 200,
        "low": 0,
        "close": close_price,
    }


def sizes(warehouse):
    return {name: warehouse.table(name).count() for name in EXPECTED_ROW_COUNTS}


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    # Use relative paths containing a space, since users may pass such paths on the command line.
    root = Path(os.path.relpath(tmp_path_factory.mktemp("story") / "my data"))
    warehouse = Warehouse(
        spark, str(root / "warehouse"), namespace="story", prefix="crypto_"
    )

    def update():
        end_to_end.update_warehouse(
            warehouse, str(root / "posts"), str(root / "prices"), Settings()
        )

    initial_posts = [
        make_post("a1", "Bitcoin rally continues", "06-02 01:00", "bitcoin"),
        make_post("a2", "BTC fake pump", "06-02 02:00", "btc"),
        make_post("a4", "HODL your ETH", "06-02 04:00", "eth"),
        make_post("a5", "I sold in a panic", "06-02 23:59", "sol"),
        make_post("a6", "ETH or bitcoin?", "06-03 00:00", "bitcoin"),
        make_post("a7", "  ", "06-03 01:00", "btc"),
        make_post(None, "BTC moon", "06-03 03:00", "btc"),
        make_post("a9", "BTC moon", None, "btc"),
    ]
    initial_prices = [
        priced("BTC", "06-01 20:00", 99, 100),
        priced("BTC", "06-02 00:00", 100, 98),
        priced("BTC", "06-02 20:00", 98, 110),
        priced("ETH", "06-02 00:00", None, 50),
        priced("ETH", "06-02 04:00", 50, 45),
        priced("SOL", "06-02 00:00", 20, 19),
        priced("DOT", "06-02 00:00", 0, 1),
        priced(None, "06-02 00:00", 1, 1),
    ]
    incremental_posts = [
        make_post("a1", "Bitcoin crash, edited", "06-02 01:00", "bitcoin", upvotes=4),
        make_post("a3", "BTC crash ahead", "06-02 03:00", "btc", upvotes=5),
        make_post("a8", "Time to buy", "06-03 02:00", None, upvotes=6),
    ]
    incremental_prices = [
        priced("BTC", "06-02 20:00", 98, 111),
        priced("BTC", "06-03 00:00", 110, 110.001),
    ]
    for run_date, posts, prices in (
        ("06-04", initial_posts, initial_prices),
        ("06-05", incremental_posts, incremental_prices),
    ):
        write_landing_file(root / "posts", run_date, posts)
        write_landing_file(root / "prices", run_date, prices)
        update()
        sizes(warehouse)
    return warehouse, update


def test_fact_table_matches_expected_rows(story):
    warehouse, _ = story
    fact = warehouse.table("sentiment_price_fact")
    assert rows_of(fact) == EXPECTED_FACT_ROWS
    assert rows_of(alignment_rate(fact)) == [
        ("BTC", 2, 1, 50),
        ("DOT", 1, 0, 0),
        ("ETH", 1, 0, 0),
        ("SOL", 1, 1, 100),
    ]


def test_all_tables_are_registered_with_descriptions_and_up_to_date(spark, story):
    warehouse, _ = story
    described_tables = {
        table.name for table in spark.catalog.listTables("story") if table.description
    }
    assert described_tables == {f"crypto_{name}" for name in EXPECTED_ROW_COUNTS}
    assert sizes(warehouse) == EXPECTED_ROW_COUNTS


def test_silver_posts_include_symbol_and_sentiment_score(story):
    warehouse, _ = story
    assert rows_of(
        warehouse.table("silver_posts").select("post_id", "symbol", "sentiment_score")
    ) == [
        ("a1", "BTC", 1),
        ("a2", "BTC", 1),
        ("a3", "BTC", -1),
        ("a4", "ETH", 0),
        ("a5", "SOL", -1),
        ("a6", "BTC", 0),
        ("a7", "BTC", 0),
        ("a8", "UNKNOWN", 1),
    ]


def test_schema_evolution_applies_to_raw_and_quarantine_but_not_bronze(story):
    warehouse, _ = story
    assert rows_of(warehouse.table("raw_posts").select("upvotes")) == [
        (4,),
        (5,),
        (6,),
        *[(None,)] * 6,
    ]
    assert rows_of(
        warehouse.table("quarantine_posts").select("post_id", "upvotes")
    ) == [("a7", None), ("a8", 6)]
    assert "upvotes" not in warehouse.table("bronze_posts").columns


def test_rule_totals_include_every_rule(story):
    warehouse, _ = story
    totals = rule_totals(warehouse)
    assert totals.count() == 18
    assert rows_of(totals.filter("failed > 0")) == [
        ("bronze_posts", "non_empty_text", "keep", 7, 1),
        ("bronze_posts", "non_null_keyword", "keep", 7, 1),
        ("bronze_prices", "non_null_open", "keep", 7, 1),
        ("raw_posts", "non_null_post_id", "drop", 10, 1),
        ("raw_posts", "valid_created_utc", "drop", 10, 1),
        ("raw_prices", "non_null_symbol", "drop", 9, 1),
    ]


def test_update_without_new_files_restores_catalog_and_preserves_data(spark, story):
    warehouse, update = story
    for name in EXPECTED_ROW_COUNTS:
        spark.sql(f"DROP TABLE {warehouse.qualified(name)}")
    update()
    assert sizes(warehouse) == EXPECTED_ROW_COUNTS
    assert rows_of(warehouse.table("sentiment_price_fact")) == EXPECTED_FACT_ROWS


def test_first_candle_only_changes_daily_prices(story):
    warehouse, _ = story
    prices = gold.daily_prices(warehouse.table("silver_prices"), first_candle_only=True)
    assert rows_of(prices.subtract(warehouse.table("daily_prices"))) == [
        ("BTC", day("06-02"), 100, 98, -2),
        ("ETH", day("06-02"), None, 50, None),
    ]


def test_republishing_overwrites_gold_tables(story, warehouse):
    silver_tables = story[0].table("silver_posts"), story[0].table("silver_prices")
    assert publish_gold(warehouse, *silver_tables, cutoff=None).count() == 6
    assert (
        rows_of(publish_gold(warehouse, *silver_tables, cutoff=day("06-01")))
        == EXPECTED_FACT_ROWS
    )


def test_publish_rejects_tables_owned_by_stream_or_other_warehouse(
    spark, story, tmp_path
):
    warehouse, _ = story
    with pytest.raises(ValueError, match="maintained by a stream"):
        warehouse.publish("daily_prices", spark.range(1), "something else")
    with pytest.raises(ValueError, match="outside this warehouse"):
        Warehouse(spark, str(tmp_path), "story", "crypto_").publish(
            "dim_date", spark.range(1), "something else"
        )
    assert sizes(warehouse) == EXPECTED_ROW_COUNTS


def test_failed_publish_preserves_existing_table(spark, warehouse):
    warehouse.publish("numbers", spark.range(2), "Some numbers")
    failing_df = spark.range(0, 9, 1, 3).filter(
        F.assert_true(F.col("id") < 8, "stopped by the test").isNull()
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        warehouse.publish("numbers", failing_df, "Other numbers")
    assert rows_of(spark.table(warehouse.qualified("numbers"))) == [(0,), (1,)]
    assert rows_of(
        warehouse.publish("numbers", spark.sql("SELECT 'two' AS word"), "Words")
    ) == [("two",)]
    assert warehouse.descriptions() == {"numbers": "Words"}


def test_dimensions_are_overwritten_with_given_assets_and_date_range(spark, warehouse):
    publish_dimensions(
        warehouse, assets_table(spark, ASSETS), day("01-01"), day("12-31")
    )
    publish_dimensions(
        warehouse, assets_table(spark, ASSETS[:1]), date(2024, 2, 29), date(2024, 3, 2)
    )
    assert rows_of(warehouse.table("dim_symbol")) == [("BTC", "Bitcoin", "Layer 1")]
    assert rows_of(warehouse.table("dim_date")) == [
        (date(2024, 2, 29), 2024, 2, 29, "February", "Thursday", False),
        (date(2024, 3, 1), 2024, 3, 1, "March", "Friday", False),
        (date(2024, 3, 2), 2024, 3, 2, "March", "Saturday", True),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        publish_dimensions(
            warehouse, assets_table(spark, ASSETS), day("01-02"), day("01-01")
        )


def test_pipeline_recovers_from_failure_between_stages(spark, warehouse):
    noon = at("06-02 12:00").timestamp()
    listings = make_input_table(
        spark, "listings", [("a", "BTC rally", noon, "Bitcoin", "", at("06-03"))]
    )
    responses = make_input_table(
        spark,
        "payloads",
        [(1, at("06-03"), "bitcoin", 200, f"[[{noon * 1000:.0f},10,12,9,11]]")],
    )
    with stopped_after(DailyTableSpec, "job"):
        end_to_end.collect_and_update(warehouse, listings, responses, Settings())
    fact = end_to_end.collect_and_update(warehouse, listings, responses, Settings())
    assert rows_of(fact) == [
        ("BTC", day("06-02"), 1, 0, 0, 1, 10, 11, 10, "positive_day", "positive_day", 1)
    ]
    assert (
        warehouse.table("raw_posts").count()
        == warehouse.table("raw_prices").count()
        == 1
    )
    end_to_end.collect_and_update(
        warehouse, listings.union(listings), responses, Settings()
    )
    assert rows_of(warehouse.table("unlanded_rows")) == [
        ("posts", naive_timestamp("06-03"), 1)
    ]
