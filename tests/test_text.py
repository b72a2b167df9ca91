"""Tests for word, keyword and term matching against pure Python reference implementations. All titles are synthetic."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmarket.functions.literals import create_literal_df, string_array_literal
from moodmarket.functions.sentiment import lexicon_score
from moodmarket.functions.text import (
    MatchMode,
    extract_content_words,
    find_first_keyword,
    resolve_symbol,
    words,
)
from moodmarket.settings import BEARISH, BULLISH, KEYWORDS, LEXICON

ALPHABET = "abAB1 .*\\'$é𝐀🚀\n"
TERMS = st.text(ALPHABET, min_size=1, max_size=4)
TITLES = st.lists(st.text(ALPHABET, max_size=12), min_size=20, max_size=40)


def evaluate(spark, titles, column):
    return [
        value
        for (value,) in create_literal_df(spark, zip(titles), "text string")
        .select(column)
        .collect()
    ]


def contains_term(title, term, match):
    title = title.lower()
    if match is MatchMode.SUBSTRING:
        return term in title
    padded, term = f" {title} ", term.lower()
    starts = [start for start in range(len(title)) if title.startswith(term, start)]
    return any(
        not padded[start].isalnum() and not padded[start + len(term) + 1].isalnum()
        for start in starts
    )


@pytest.mark.parametrize("match", MatchMode)
@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    titles=TITLES,
    lexicon=st.dictionaries(TERMS, st.sampled_from([BULLISH, BEARISH]), max_size=10),
)
def test_scores_and_keywords_match_reference_implementation(
    spark, match, titles, lexicon
):
    titles = [
        *titles,
        *lexicon,
        *[
            f"{title} {term}{title}"
            for title, term in zip(titles, lexicon, strict=False)
        ],
    ]
    matched_terms = [
        [term for term in lexicon if contains_term(title, term, match)]
        for title in titles
    ]
    expected_scores = [
        1 if BULLISH in map(lexicon.get, terms) else -1 if terms else 0
        for terms in matched_terms
    ]
    assert (
        evaluate(spark, titles, lexicon_score("text", lexicon, match))
        == expected_scores
    )
    assert evaluate(spark, titles, find_first_keyword("text", lexicon, match)) == [
        next(iter(terms), None) for terms in matched_terms
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(titles=TITLES)
def test_words_returns_alphanumeric_tokens(spark, titles):
    expected = [
        [
            "".join(chars)
            for is_word, chars in groupby(title.lower(), str.isalnum)
            if is_word
        ]
        for title in titles
    ]
    assert evaluate(spark, titles, words("text")) == expected


@pytest.mark.parametrize(
    ("title", "by_substring", "by_word"),
    [
        ("BTC fake pump", 1, 1),
        ("HODL", 0, 1),
        ("a prediction", -1, 0),
        ("what a bloodbath", -1, -1),
        ("rug  pull", 0, 0),
        ("x " * 50_000 + "rally", 1, 1),
        (None, 0, 0),
    ],
    ids=[
        "bullish first",
        "upper-case term",
        "inside a word",
        "no ATH inside",
        "exact spaces",
        "whole text",
        "null",
    ],
)
def test_default_lexicon(spark, title, by_substring, by_word):
    assert evaluate(spark, [title], lexicon_score("text", LEXICON)) == [by_substring]
    assert evaluate(spark, [title], lexicon_score("text", LEXICON, MatchMode.WORD)) == [
        by_word
    ]


def test_keyword_precedence_follows_list_order(spark):
    titles = ["ETH or bitcoin?", "I sold", "sol/usd", "nothing", None]
    assert evaluate(spark, titles, find_first_keyword("text", KEYWORDS)) == [
        "bitcoin",
        "sol",
        "sol",
        None,
        None,
    ]
    assert evaluate(
        spark, titles, find_first_keyword("text", KEYWORDS, MatchMode.WORD)
    ) == ["bitcoin", None, "sol", None, None]


def test_large_keyword_list_compiles(spark):
    keywords = [f"coin{number}x" for number in range(3000)]
    titles = spark.range(2998, 3002).selectExpr("concat('Coin', id, 'X up') AS text")
    result = titles.select(
        find_first_keyword("text", keywords),
        lexicon_score("text", dict.fromkeys(keywords, BULLISH)),
    )
    assert list(map(tuple, result.collect())) == [
        ("coin2998x", 1),
        ("coin2999x", 1),
        (None, 0),
        (None, 0),
    ]


def test_resolve_symbol_is_case_insensitive_and_does_not_trim(spark):
    symbols = evaluate(
        spark, ["Bitcoin", "DOT", " btc", "", None], resolve_symbol("text", KEYWORDS)
    )
    assert symbols == ["BTC", "DOT", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_content_words_count_characters_not_bytes(spark):
    assert evaluate(
        spark,
        ["éé 今日の BTC Café café", None],
        extract_content_words("text", KEYWORDS),
    ) == [["今日の", "café"], []]


def test_sql_literals_preserve_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "100%_",
        "line\nbreak",
        "\\u0041",
        "''",
        "",
    ]
    assert evaluate(spark, ["any"], string_array_literal(texts)) == [texts]


def test_rejects_unknown_match_mode():
    with pytest.raises(ValueError, match="fuzzy"):
        lexicon_score("text", LEXICON, "fuzzy")
