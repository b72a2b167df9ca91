"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules reject documents that are too short or too repetitive to measure. For the rest, the ratios of symbols,
capitals and repetition are transformed towards normality, and a robust center and covariance are estimated per
language and source. A document is rejected if its Mahalanobis distance is too large. Symbol-heavy text can therefore
pass in a source of program code and be an outlier in a source of prose.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmarket.llm.arrays import (
    lengths_to_parent_indices,
    ranges,
    sliding_reduce,
    sums,
)
from moodmarket.llm.batches import byte_lengths, make_struct_array, make_text_udf
from moodmarket.llm.frames import skew_join_groups, materialize, row_struct
from moodmarket.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from moodmarket.llm.words import count_characters, factorize, split_words

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_upper",
)

# Each feature's SQL expression and standard deviation floor. Differences below the floor are not meaningful.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.03),
    "capitals": ("asin(sqrt(n_upper / word_chars))", 0.06),
    "non_letters": ("acos(sqrt(n_letters / word_chars))", 0.08),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.15),
    "repeated_words": ("asin(sqrt(n_repeat_words / n_words))", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_pct` percent of
    them are in repeated windows. `tail` is the fraction of a normal population that would exceed the outlier distance
    threshold. `support` is passed to `fit_mcd`. A (language, source) group with fewer than `min_group` documents
    passing the base rules falls back to the language-level estimate, or to the corpus-level estimate if the language
    is also too small.
    """

    min_words: int = 10
    max_repeat_pct: int = 20
    tail: float = 1e-6
    support: float = 0.6
    min_group: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, `STATISTICS` columns, `base_failed`, `kept` and Mahalanobis `distance`.

    A null or empty text has zero counts, fails the base rules and gets a null distance. A null language or source is
    grouped like any other value. Every row counts once, including duplicates, regardless of `doc_id`. Texts are not
    truncated, identical rows get identical results, and empty input returns an empty result.
    """
    stats = materialize(_add_quality_statistics(docs, F.col("doc_id"), rules))
    flagged = _flag_inliers(stats, _fit_group_estimates(stats, rules), rules)
    return flagged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def keep_inliers(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the full rows that pass `evaluate_quality`. Statistics are computed twice to avoid a join to the texts."""
    estimates = _fit_group_estimates(
        materialize(_add_quality_statistics(docs, F.col("doc_id"), rules)), rules
    )
    return (
        _flag_inliers(
            _add_quality_statistics(docs, row_struct(), rules), estimates, rules
        )
        .filter("kept")
        .select("row.*")
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct column with the `STATISTICS` fields.

    `word_chars` counts code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate
    an earlier line. `n_repeat_words` counts words covered by five-word windows that occur more than once in the text.
    """
    return make_text_udf(
        _compute_text_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(text)


def _add_quality_statistics(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    """Add the statistics, the `base_failed` flag and two group keys: `own` (language and source) and `language`."""
    language_key = F.xxhash64(F.lit("language"), F.isnull("lang"), "lang")
    language_source_key = F.xxhash64(language_key, F.isnull("source"), "source")
    group_keys = language_source_key.alias("own"), language_key.alias("language")
    stats = docs.select(
        passthrough_col, *group_keys, text_statistics("text").alias("counts")
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col(
        "n_words"
    )
    return (
        stats.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", too_short | too_repetitive)
    )


def _feature_columns() -> dict[str, Column]:
    return {
        name: F.expr(f"if(base_failed, NULL, {formula})")
        for name, (formula, _) in FEATURES.items()
    }


def _fit_group_estimates(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `n_rows` and the applicable MCD estimate, if any, for each (language, source) key `own`."""
    corpus_key = F.lit(0).cast("bigint")
    passes_base_rules = ~F.col("base_failed")
    group_sizes = stats.groupBy("own", "language").agg(
        F.count("*").alias("n_rows"), F.count_if(passes_base_rules).alias("n_own")
    )
    language_sizes = group_sizes.groupBy("language").agg(
        F.sum("n_own").alias("n_language")
    )
    group_key = (
        F.when(F.col("n_own") >= rules.min_group, F.col("own"))
        .when(F.col("n_language") >= rules.min_group, F.col("language"))
        .otherwise(corpus_key)
    )
    group_mapping = materialize(
        group_sizes.join(language_sizes, "language").select(
            "own", "n_rows", group_key.alias("group")
        )
    )
    groups_to_fit = group_mapping.groupBy("group").agg(
        F.max(F.expr("if(group = own, n_rows, 1e18)")).alias("size")
    )
    memberships = stats.filter(passes_base_rules).withColumns(_feature_columns())
    memberships = memberships.select(
        F.explode(F.array("own", "language", corpus_key)).alias("group"), *FEATURES
    )
    points = materialize(
        skew_join_groups(memberships, groups_to_fit, "group", "size").drop("size")
    )
    estimates = fit_mcd(
        points,
        {name: std_floor for name, (_, std_floor) in FEATURES.items()},
        rules.support,
    )
    return materialize(
        group_mapping.join(estimates, "group", "left").select(
            "own", "n_rows", "center", "whitener"
        )
    )


def _flag_inliers(
    stats: DataFrame, estimates: DataFrame, rules: QualityRules
) -> DataFrame:
    max_distance = chi_square_quantile(1 - rules.tail, len(FEATURES)) ** 0.5
    return (
        skew_join_groups(
            stats.withColumns(_feature_columns()), estimates, "own", "n_rows"
        )
        .withColumn("distance", F.sqrt(squared_distance(list(FEATURES))))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
    )


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words, offsets = split_words(texts)
    word_chars, n_symbols, n_letters, n_upper = count_characters(
        texts,
        lambda char: char not in WHITE_SPACE,
        SYMBOLS.__contains__,
        str.isalpha,
        str.isupper,
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return make_struct_array(
        n_words=np.diff(offsets),
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words, offsets),
        n_lines=n_lines,
        n_letters=n_letters,
        n_upper=n_upper,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = byte_lengths(pc.ascii_trim_whitespace(lines.values)) > 0
    text_indices = lengths_to_parent_indices(np.diff(lines.offsets))[is_non_blank]
    distinct_keys = np.unique(
        text_indices << 32 | factorize(lines.values)[1][is_non_blank]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    n_windows = np.maximum(np.diff(offsets) - REPEAT_WINDOW + 1, 0)
    starts = ranges(offsets[:-1], n_windows)
    window_codes = sliding_reduce(factorize(words)[1], REPEAT_WINDOW, _factorize_pairs)[
        starts
    ]
    window_codes = _factorize_pairs(lengths_to_parent_indices(n_windows), window_codes)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(window_codes)[window_codes] > 1, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return sums(is_repeated, offsets)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair as a unique small integer."""
    return factorize(pa.array(left << 32 | right))[1]
