"""Forecast next-day price direction from recent post sentiment and volume."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.analytics.alignment import rolling_signals
from moodmarket.functions.sentiment import net_sentiment
from moodmarket.functions.stats import calendar_day_window
from moodmarket.operators.gold import DAY_KEY

FEATURES = ("net", "net_7d", "buzz")


def examples(fact: DataFrame) -> DataFrame:
    """Build `FEATURES` and the `went_up` label for days with posts and a known next-day price change.

    The features are daily net sentiment, trailing 7-day net sentiment, and daily post volume relative to the
    7-day mean. None of them uses future data.
    """
    next_day_change = F.first("price_change_pct").over(calendar_day_window(1, 1))
    features_df = rolling_signals(fact).select(
        *DAY_KEY,
        F.date_add("event_date", 1).alias("target_date"),
        (next_day_change > 0).cast("int").alias("went_up"),
        net_sentiment().alias("net"),
        "net_7d",
        (
            F.log1p("total_mentions") - F.log1p(F.col("mentions_7d") / F.col("days_7d"))
        ).alias("buzz"),
    )
    return features_df.dropna(subset=["went_up", "net"])


def train(train_df: DataFrame, regularization: float = 0.05) -> PipelineModel:
    """Fit a logistic regression, or return an empty pipeline if the data has fewer than two classes."""
    if train_df.select("went_up").distinct().count() < 2:
        return PipelineModel([])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="went_up", regParam=regularization, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add `probability_up`, defaulting to 0.5 if the model has no stages."""
    probability = (
        vector_to_array(F.col("probability"))[1] if model.stages else F.lit(0.5)
    )
    return model.transform(features_df).select(
        *features_df.columns, probability.alias("probability_up")
    )


def quality(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the forecast count, mean squared error and ROC AUC (None unless both classes are present)."""
    count, positive_count, mse = forecasts.agg(
        F.count("*"),
        F.count_if(F.col("went_up") == 1),
        F.avg((F.col("probability_up") - F.col("went_up")) ** 2),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability_up", labelCol="went_up"
    )
    auc = evaluator.evaluate(forecasts) if 0 < positive_count < count else None
    return {"forecasts": count, "mean_squared_error": mse, "area_under_roc": auc}
