"""A four-class sentiment classifier trained on human-labeled posts.

Uses naive Bayes over title unigrams and bigrams. Bigrams capture phrases that the lexicon misclassifies, such as
'fake pump' and 'survived the crash'. Training takes a fixed number of passes regardless of data size, and feature
hashing bounds the model size without dropping any terms.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.literals import string_array_literal
from moodmarket.functions.sentiment import NEUTRAL
from moodmarket.functions.text import words_sql

_TERMS_SQL = """
SELECT * EXCEPT (_words),
       transform(
           concat(_words, transform(_words, (word, i) -> concat_ws(' ', word, get(_words, i + 1))), array('')),
           term -> string(pmod(xxhash64(term), {features:d}))
       ) AS _terms
FROM (SELECT *, coalesce({words}, array()) AS _words FROM __THIS__)
"""


@dataclass(frozen=True)
class SentimentModel:
    """A trained sentiment model. Its `label` method is a `Labeler` and can replace the lexicon in any job."""

    stages: PipelineModel

    @classmethod
    def train(cls, ratings: DataFrame, num_features: int = 1 << 20) -> "SentimentModel":
        """Fit a model that predicts `rated_label` from `text`. If `ratings` is empty, it always predicts neutral."""
        labels, post_count = ratings.agg(
            F.sort_array(F.collect_set("rated_label")), F.count("*")
        ).first()
        if not post_count:
            return cls(
                PipelineModel(
                    [
                        SQLTransformer(
                            statement=f"SELECT *, '{NEUTRAL}' AS _label FROM __THIS__"
                        )
                    ]
                )
            )
        # CountVectorizer only indexes the hashes seen in training, so unseen terms do not affect predictions.
        # Every title includes the empty term, so the vocabulary is never empty.
        stages = [
            SQLTransformer(
                statement=_TERMS_SQL.format(
                    features=num_features, words=words_sql("text")
                )
            ),
            CountVectorizer(
                inputCol="_terms",
                outputCol="_counts",
                binary=True,
                vocabSize=num_features,
            ),
            NaiveBayes(
                featuresCol="_counts",
                labelCol="_rated",
                predictionCol="_predicted",
                probabilityCol="",
                rawPredictionCol="",
                smoothing=0.5,
            ),
            IndexToString(inputCol="_predicted", outputCol="_label", labels=labels),
        ]
        label_index = (
            F.array_position(string_array_literal(labels), F.col("rated_label")) - 1
        )
        return cls(
            Pipeline(stages=stages).fit(
                ratings.select("text", label_index.alias("_rated"))
            )
        )

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self.stages.save(path)

    def label(self, posts: DataFrame) -> DataFrame:
        """Set `sentiment_label` on a batch or streaming DataFrame. Null text gets a null label."""
        label = F.when(F.isnotnull("text"), F.col("_label"))
        labeled = self.stages.transform(posts).withColumn("sentiment_label", label)
        return labeled.drop("_terms", "_counts", "_predicted", "_label")
