"""Test prefix token counts against encoding each prefix separately with the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodmarket.llm.token_counts import (
    DEFAULT_TOKENIZER,
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from moodmarket.llm.vocabularies import get_tokenizer_path
from moodmarket.sources.location import materialize_to_parquet
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns

FRAGMENTS = [
    *"aetr l'vsI1.=-\n\t\x1c\x85 é漢😀՘²",
    *(
        "the",
        " unbelievable",
        "'re",
        "'ll",
        "   ",
        "\n\n",
        "====",
        "aaaa",
        "2024",
        "<|endoftext|>",
        "<|end",
        "|>",
    ),
]


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def prefix_counts():
    counter = PrefixCounter(get_tokenizer_path(DEFAULT_TOKENIZER))
    return lambda text: counter.prefix_counts(text).tolist()


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=30)
)
def test_prefix_counts_match_reference_tokenizer(prefix_counts, encoded_length, text):
    assert prefix_counts(text) == [
        encoded_length(text[:end]) for end in range(len(text) + 1)
    ]


def test_document_token_counts_match_reference_tokenizer(spark, encoded_length):
    rows = [*edge_case_rows(), (1, " a" * 512), (2, " a" * 513)]
    counts_df = count_tokens(with_clashing_columns(documents(spark, rows)))
    totals = [
        (doc_id, len((text or "").encode()), encoded_length(text))
        for doc_id, text, *_ in rows
    ]
    expected = sort_rows((*row, row[2] > 512) for row in totals)
    assert (
        rows_of(counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"))
        == expected
    )
    assert all(
        encoded_length(text) == n_tokens <= 512
        for text, n_tokens in rows_of(counts_df.select("fit_text", "fit_tokens"))
    )


def test_materialized_non_monotonic_prefix_counts_support_any_token_budget(
    spark, encoded_length
):
    text = "An unbelievable internationalization  story"
    counts = [encoded_length(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    materialized_df = materialize_to_parquet(
        count_tokens(documents(spark, [(1, text)]))
    ).withColumn("n", F.expr("explode(sequence(-1, 50))"))
    prefix_tokens = F.col("prefix_tokens")
    n = F.col("n")
    prefix_length_by_budget = {
        n: max((end for end, count in enumerate(counts) if count <= n), default=None)
        for n in range(-1, 51)
    }
    expected = [
        (n, end, encoded_length(text[:n]) if n >= 0 else None)
        for n, end in prefix_length_by_budget.items()
    ]
    assert (
        rows_of(
            materialized_df.select(
                n,
                longest_prefix_within(prefix_tokens, n),
                tokens_in_prefix(prefix_tokens, n),
            )
        )
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(get_tokenizer_path("word_bpe_49k.json"))
