"""Tests for literal lookups embedded in the query plan."""

import pytest
from pyspark.sql import functions as F

from moodmarket.functions.literals import create_literal_df, lookup_string


@pytest.mark.parametrize("size", [0, 1, 5, 500])
def test_lookup_string_returns_mapped_value_or_null(spark, size):
    names = [
        "",
        "it's",
        "${a}\\",
        "ünï🚀",
        " btc",
        *(f"coin{number}" for number in range(600)),
    ]
    mapping = {name: f"value of {name}" for name in names[:size]}
    keys = create_literal_df(spark, zip([*names, None]), "key string").repartition(2)
    actual = dict(keys.select("key", lookup_string(mapping, F.col("key"))).collect())
    assert actual == {name: mapping.get(name) for name in [*names, None]}
