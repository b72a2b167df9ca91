"""Train, persist, evaluate and apply models. Models are stored in the warehouse alongside its tables."""

import logging
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmarket.analytics.lexicon import filter_valid_ratings
from moodmarket.functions.time import utc_midnight
from moodmarket.models import forecast
from moodmarket.models.sentiment import SentimentModel
from moodmarket.operators.refine import Labeler, score_posts
from moodmarket.settings import Lexicon
from moodmarket.sources.location import Location, JsonStateLog, cut_lineage
from moodmarket.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_or_train_sentiment_model(
    warehouse: Warehouse, rated_posts: DataFrame, cutoff: date
) -> SentimentModel:
    """Load the model for rated posts created before `cutoff`, training and saving it on the first call."""
    train_df = filter_valid_ratings(rated_posts).filter(
        F.col("created_utc") < utc_midnight(cutoff)
    )
    model_dir = warehouse.folder("models", f"sentiment_before_{cutoff}")
    return SentimentModel.load(
        _ensure_model_saved(
            model_dir, lambda path: SentimentModel.train(train_df).save(path)
        )
    )


def validate_sentiment_model(
    warehouse: Warehouse, rated_posts: DataFrame, lexicon: Lexicon, split_date: date
) -> DataFrame:
    """Train on posts before `split_date` and return `predicted_label` for the held-out posts.

    The holdout accuracy of both the model and the lexicon is logged and saved alongside the model.
    """
    holdout_df = filter_valid_ratings(rated_posts).filter(
        F.col("created_utc") >= utc_midnight(split_date)
    )
    labeled = load_or_train_sentiment_model(warehouse, rated_posts, split_date).label(
        holdout_df
    )
    predictions = labeled.withColumnRenamed("sentiment_label", "predicted_label")
    metrics = score_posts(predictions, lexicon).agg(
        F.count("*").alias("held_out_posts"),
        F.avg((F.col("predicted_label") == F.col("rated_label")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("sentiment_label") == F.col("rated_label")).cast("int")).alias(
            "lexicon_accuracy"
        ),
    )
    _record_metrics(
        warehouse, f"sentiment_before_{split_date}", metrics.first().asDict()
    )
    return predictions.select("post_id", "rated_label", "predicted_label")


def validate_forecast(
    warehouse: Warehouse, fact: DataFrame, split_date: date
) -> DataFrame:
    """Train on examples with a target date before `split_date` and return forecasts for the held-out examples.

    Evaluation metrics are logged and saved alongside the model.
    """
    name = f"forecast_before_{split_date}"
    examples = cut_lineage(forecast.examples(fact))
    is_train = F.col("target_date") < split_date
    model_path = _ensure_model_saved(
        warehouse.folder("models", name),
        lambda path: forecast.train(examples.filter(is_train)).save(path),
    )
    forecasts = forecast.predict(
        PipelineModel.load(model_path), examples.filter(~is_train)
    )
    _record_metrics(warehouse, name, forecast.quality(forecasts))
    return forecasts.drop(*forecast.FEATURES)


def label_new_posts(
    warehouse: Warehouse, posts: DataFrame, labeler: Labeler
) -> DataFrame:
    """Append labels for posts not yet in `post_labels` and return the full table. Expects deduplicated posts."""
    table = warehouse.append_table(
        "post_labels", StructType.fromDDL("post_id string, sentiment_label string")
    )
    unlabeled = posts.join(table.read(), "post_id", "left_anti")
    table.append(labeler(unlabeled).select(*table.schema.names))
    warehouse.register("post_labels", table)
    return table.read()


def reports(warehouse: Warehouse, model_name: str) -> JsonStateLog:
    """Return the log of validation metrics for a model, such as 'sentiment_before_2025-08-01'."""
    return JsonStateLog(warehouse.folder("models", model_name) / "reports")


def _ensure_model_saved(
    model_dir: Location, train_and_save: Callable[[str], None]
) -> str:
    """Return the model path, training if needed. Saves are staged and renamed so a crash never exposes a partial model."""
    model_location = model_dir / "model"
    if not model_location.exists():
        staging_dir = model_dir / f"draft-{uuid.uuid4().hex}"
        train_and_save(staging_dir.path)
        staging_dir.move_to(model_location)
    return model_location.path


def _record_metrics(
    warehouse: Warehouse, model_name: str, metrics: dict[str, float | None]
) -> None:
    log.info("held-out quality of %s: %s", model_name, metrics)
    reports(warehouse, model_name).add(metrics)
