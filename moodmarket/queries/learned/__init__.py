"""Queries that use custom or trained models. Data before August is used for training, and the rest is held out."""

from pyspark.sql import DataFrame, SparkSession

from moodmarket.analytics.evidence import build_daily_factors
from moodmarket.feeds import POSTS
from moodmarket.models import clusters, topics
from moodmarket.models.plugin import make_python_labeler, make_term_vote_model
from moodmarket.plans import learning
from moodmarket.plans.backfill import Backfill
from moodmarket.plans.publish import publish_gold
from moodmarket.plans.snapshot import Snapshot
from moodmarket.queries.periods import AUGUST
from moodmarket.sources.inputs import Inputs
from moodmarket.sources.replay import RecordReplay
from moodmarket.sources.warehouse import Warehouse


def label_with_caller_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and store every post using a custom Python model, in this case a vote over the lexicon terms."""
    snapshot = Snapshot(spark, data_dir)
    labeler = make_python_labeler(make_term_vote_model(snapshot.lexicon))
    return learning.label_new_posts(
        Warehouse.scratch(spark), snapshot.bronze_posts, labeler
    )


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the four-class sentiment model, and return its predictions for the held-out rated posts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return learning.validate_sentiment_model(
        warehouse, inputs.table("rated_posts"), inputs.lexicon, AUGUST.date()
    )


def stream_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the trained sentiment model to the post stream, and return the stored labels, one per post."""
    inputs = Inputs(spark, data_dir)
    backfill = Backfill(Warehouse.scratch(spark))
    model = learning.load_or_train_sentiment_model(
        backfill.warehouse, inputs.table("rated_posts"), AUGUST.date()
    )
    replay = RecordReplay.in_arrival_order(inputs.records(POSTS))
    labels_table = backfill.add(
        POSTS,
        replay,
        lambda df: model.label(df.select("post_id", "text")),
        layer="labeled",
    )
    backfill.run()
    return labels_table.read()


def model_labeled_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the fact table built from the trained model's labels instead of the lexicon's."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    model = learning.load_or_train_sentiment_model(
        warehouse, snapshot.table("rated_posts"), AUGUST.date()
    )
    silver_df = warehouse.publish(
        "silver_posts",
        model.label(snapshot.tagged_posts),
        "Posts with ticker and model label",
    )
    return publish_gold(warehouse, silver_df, snapshot.silver_prices, snapshot.cutoff)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-day price direction model on recent sentiment and volume, and forecast the held-out days."""
    return learning.validate_forecast(
        Warehouse.scratch(spark), Snapshot(spark, data_dir).fact, AUGUST.date()
    )


def cluster_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tracked assets into two clusters: sentiment-sensitive and market-driven."""
    snapshot = Snapshot(spark, data_dir)
    return clusters.cluster_assets(
        clusters.compute_asset_correlations(
            build_daily_factors(snapshot.fact, snapshot.table("assets"))
        )
    )


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from post titles, with their top terms and their weekly share of each asset's posts."""
    snapshot = Snapshot(spark, data_dir)
    return topics.title_topics(snapshot.tagged_posts, ignored=snapshot.keywords)
