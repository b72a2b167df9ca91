"""Label posts with a user-supplied Python model."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.functions.sentiment import (
    MIXED,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    get_terms_by_polarity,
)
from moodmarket.operators.refine import Labeler
from moodmarket.settings import BEARISH, BULLISH, Lexicon

TextModel = Callable[[pd.Series], Iterable[str | None]]
"""Maps a non-empty batch of texts, none of them null, to as many labels."""


def make_python_labeler(model: TextModel) -> Labeler:
    """Build a labeler that runs `model` on executors in Arrow batches. Null text is skipped and gets a null label."""
    return make_lazy_labeler(lambda: model)


def make_lazy_labeler(load_model: Callable[[], TextModel]) -> Labeler:
    """Like `make_python_labeler`, but load the model once per task. Use for large or unpicklable models."""

    @F.pandas_udf("string")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            labels = np.full(len(texts), None, dtype=object)
            not_null = texts.notna().to_numpy()
            if not_null.any():
                predictions = list(model(texts[not_null].reset_index(drop=True)))
                if len(predictions) != not_null.sum():
                    raise ValueError(
                        f"the model gave {len(predictions)} labels for {not_null.sum()} texts"
                    )
                labels[not_null] = predictions
            yield pd.Series(labels)

    def labeler(posts: DataFrame) -> DataFrame:
        return posts.withColumn("sentiment_label", label("text"))

    return labeler


def make_term_vote_model(lexicon: Lexicon) -> TextModel:
    """Build a `TextModel` that takes a majority vote of distinct matching terms, ignoring case. Ties are mixed."""
    term_sets = [
        {term.lower() for term in get_terms_by_polarity(lexicon, polarity)}
        for polarity in (BULLISH, BEARISH)
    ]

    def classify(text: str) -> str:
        bullish, bearish = (
            len([term for term in terms if term in text]) for terms in term_sets
        )
        if bullish == bearish:
            return MIXED if bullish else NEUTRAL
        return POSITIVE if bullish > bearish else NEGATIVE

    return lambda texts: texts.str.lower().map(classify)
