"""Tokenization, keyword matching and lexicon term matching for titles.

Functions that match a list of terms take the name of the text column and build a single SQL expression.
Substring matching uses `contains`, which is several times faster than an unanchored regex alternation.

Project these expressions as columns so that Spark lowercases the text only once. Inside a filter or a `when`
branch, it lowercases the text for every term.
"""

import re
from collections import Counter
from collections.abc import Iterable
from enum import StrEnum
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmarket.functions.literals import (
    sql_name,
    sql_text,
    string_array_literal,
    lookup_string,
    string_map_literal,
)
from moodmarket.settings import UNKNOWN_SYMBOL, Keywords

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


class MatchMode(StrEnum):
    """How terms are matched against the lowercased text."""

    SUBSTRING = "substring"
    """Match the term as written, anywhere in the text: 'sol' matches 'sold', and 'HODL' never matches."""

    WORD = "word"
    """Match case-insensitively, with no adjacent letter or digit: 'sol' matches '$SOL' but not 'sold'."""


def contains_any_term_sql(text_col: str, terms: Iterable[str], match: MatchMode) -> str:
    """Build the SQL expression for `contains_any_term`."""
    return _match_lowercased_sql(f"lower({sql_name(text_col)})", list(terms), match)


def contains_any_term(
    text_col: str, terms: Iterable[str], match: MatchMode = MatchMode.SUBSTRING
) -> Column:
    """Check whether `text_col` contains at least one of the terms."""
    return F.expr(contains_any_term_sql(text_col, terms, match))


def whole_word_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches any term as a whole word. The text must be lowercased and prefixed with a space."""
    alternatives = "|".join(re.escape(term.lower()) for term in terms)
    return f"[^{_LETTER_OR_DIGIT}](?:{alternatives})(?![{_LETTER_OR_DIGIT}])"


def words_sql(text_col: str) -> str:
    """Build the SQL expression for `words`."""
    return f"regexp_extract_all(lower({sql_name(text_col)}), {sql_text(f'[{_LETTER_OR_DIGIT}]+')}, 0)"


def words(text_col: str) -> Column:
    """Tokenize `text_col` into lowercased runs of Unicode letters or digits, in order. Null yields an empty array."""
    return F.expr(f"coalesce({words_sql(text_col)}, array())")


def extract_keywords(text_col: str, keywords: Iterable[str]) -> Column:
    """Return the distinct words in `text_col` that exactly match a keyword."""
    return _distinct_words(text_col, _in_list_sql(keywords))


def extract_content_words(
    text_col: str, stop_words: Iterable[str], min_length: int = 3
) -> Column:
    """Return the distinct words in `text_col` with at least `min_length` characters, excluding `stop_words`."""
    return _distinct_words(
        text_col, f"char_length(w) >= {min_length:d} AND NOT {_in_list_sql(stop_words)}"
    )


def filter_words(array_col: str, vocabulary: Iterable[str]) -> Column:
    """Filter `array_col` to the words in `vocabulary`."""
    return F.expr(f"filter({sql_name(array_col)}, w -> {_in_list_sql(vocabulary)})")


def find_first_keyword(
    text_col: str, keywords: Iterable[str], match: MatchMode = MatchMode.SUBSTRING
) -> Column:
    """Return the first keyword found in `text_col`, by list order rather than text position, or null if none match."""
    keywords = list(keywords)
    if MatchMode(match) is MatchMode.WORD and all(map(_is_plain_word, keywords)):
        # Titles are short, so looking up each word is faster than scanning the title once per keyword.
        keyword_array = string_array_literal(keywords)
        positions = F.transform(
            extract_keywords(text_col, keywords),
            lambda word: F.array_position(keyword_array, word),
        )
        return F.try_element_at(keyword_array, F.array_min(positions).cast("int"))
    if not keywords:
        return F.lit(None).cast("string")
    # A lambda lowercases the text only once and keeps hundreds of branches from exceeding codegen method size limits.
    branches = " ".join(
        f"WHEN {_match_lowercased_sql('t', [word], match)} THEN {sql_text(word)}"
        for word in keywords
    )
    return F.expr(
        f"transform(array(lower({sql_name(text_col)})), t -> CASE {branches} END)[0]"
    )


def resolve_symbol(keyword: Column | str, keywords: Keywords) -> Column:
    """Map a keyword to its ticker, ignoring case. Null and unrecognized keywords map to `UNKNOWN_SYMBOL`."""
    return F.coalesce(lookup_string(keywords, F.lower(keyword)), F.lit(UNKNOWN_SYMBOL))


def extract_symbols(text_col: str, keywords: Keywords) -> Column:
    """Return the distinct tickers whose keywords appear as whole words in `text_col`."""
    return F.array_distinct(
        F.transform(
            extract_keywords(text_col, keywords),
            lambda word: string_map_literal(keywords)[word],
        )
    )


def _match_lowercased_sql(
    lowercased_sql: str, terms: list[str], match: MatchMode
) -> str:
    if not terms:
        return "false"
    if MatchMode(match) is MatchMode.SUBSTRING:
        return _contains_any_substring_sql(lowercased_sql, terms)
    return (
        f"rlike(concat(' ', {lowercased_sql}), {sql_text(whole_word_pattern(terms))})"
    )


def _contains_any_substring_sql(lowercased_sql: str, terms: list[str]) -> str:
    """Build a substring predicate that checks shared character bigrams first, short-circuiting most per-term scans."""

    def contains_sql(substrings: Iterable[str]) -> str:
        return " OR ".join(
            f"contains({lowercased_sql}, {sql_text(substring)})"
            for substring in substrings
        )

    predicates = []
    while terms:
        bigram_counts = Counter(
            bigram
            for term in terms
            for bigram in dict.fromkeys(map("".join, pairwise(term)))
        )
        bigram, term_count = max(
            bigram_counts.items(), key=lambda item: item[1], default=("", 0)
        )
        if term_count < 2:
            predicates.append(contains_sql(terms))
            break
        predicates.append(
            f"{contains_sql([bigram])} AND ({contains_sql(term for term in terms if bigram in term)})"
        )
        terms = [term for term in terms if bigram not in term]
    return f"({' OR '.join(predicates)})"


def _distinct_words(text_col: str, condition: str) -> Column:
    return F.expr(
        f"array_distinct(filter(coalesce({words_sql(text_col)}, array()), w -> {condition}))"
    )


def _in_list_sql(values: Iterable[str]) -> str:
    values_sql = ", ".join(map(sql_text, values))
    return f"w IN ({values_sql})" if values_sql else "false"


def _is_plain_word(term: str) -> bool:
    return term == term.lower() and all(
        character.isalpha() or character.isdecimal() for character in term
    )
