"""License detection using the Dice coefficient over word bigrams, implemented entirely with Spark SQL functions.

A license can appear anywhere in a document, so each template is compared with every word window at least as long as
the template. A truncated license is also detected if it forms a passage: the full text, a paragraph, a line or a
sentence. Two filters prune nearly all comparisons without false negatives:

- Size filter: bigram sets of sizes a and b reach a Dice coefficient t only if a * t / (2 - t) <= b <= a * (2 - t) / t.
- Word prefilter: a match shares at least t / (2 - t) of the template's bigrams, so it must contain a word from any
  subset of those bigrams larger than the remaining fraction.

Templates are embedded in the query plan as literals, and the scan requires no shuffle.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodmarket.llm.license_templates import TEMPLATES

MAX_TEMPLATE_CHARS = 1 << 24

# Paragraph, line and sentence delimiters. The last pattern allows sentences to span multiple lines.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
# Copyright statements vary between uses of a license. Match up to the end of the sentence or the first license keyword.
_LICENSE_KEYWORD_PATTERN = (
    r"\b(?:all rights|licensed?|released|under|spdx|this|permission|redistribution)\b"
)
_COPYRIGHT_PATTERN = (
    rf"(?:copyright|©)[ (c)©]*\d{{4}}[^.\n]*?(?={_LICENSE_KEYWORD_PATTERN}|[.\n]|\z)"
)

_MATCHES_SCHEMA = "array<struct<rank: double, license: string, dice: double>>"
_WINDOWS_SCHEMA = (
    "array<struct<rank: double, license: string, first: int, last: int, dice: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best-matching `license` with its `dice` coefficient, and all detected `licenses`.

    `templates` contains (license name, text) pairs. Each passage matches its most similar template if it meets the
    threshold. Among overlapping windows that meet it, the one with the highest shared bigram count times Dice
    coefficient is kept, so a license is not also reported as one it resembles or contains. Ties are broken
    alphabetically by name. If nothing matches, as with null or empty text, `license` and `dice` are null and `licenses`
    is empty. Texts are scanned in full. Rows are processed independently, so null or duplicate IDs pass through, and
    empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    template_rows = _prepare_templates(docs.sparkSession, templates)
    # Subtract an epsilon so that floating-point rounding cannot prune a match exactly at the threshold.
    min_overlap_ratio = threshold / (2 - threshold) - 1e-9
    prefilter_words = _select_prefilter_words(template_rows, min_overlap_ratio)
    templates_col = _typed_literal(
        [row.asDict() for row in template_rows],
        "array<struct<license: string, bigrams: array<string>>>",
    )
    vocabulary = sorted({bigram for row in template_rows for bigram in row.bigrams})

    def passes_prefilter(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(prefilter_words))

    def find_candidate_templates(words: Column) -> Column:
        def filter_by_overlap(doc_bigrams: Column) -> Column:
            return F.filter(
                templates_col,
                lambda template: _count_shared_bigrams(template.bigrams, doc_bigrams)
                >= min_overlap_ratio * F.size(template.bigrams),
            )

        known_bigrams = F.filter(
            _all_bigrams(words), lambda bigram: bigram.isin(vocabulary)
        )
        return F.when(
            passes_prefilter(words),
            _evaluate_once(F.array_distinct(known_bigrams), filter_by_overlap),
        )

    def find_matches(candidates: Column) -> Column:
        passages = F.array_distinct(
            F.concat(
                F.array("bare"),
                *(F.split("bare", delimiter) for delimiter in _PASSAGE_DELIMITERS),
            )
        )
        passage_bigrams = F.transform(
            F.filter(F.transform(passages, _extract_words), passes_prefilter),
            _distinct_bigrams,
        )
        passage_matches = F.transform(
            passage_bigrams,
            lambda bigrams: _find_best_template(bigrams, candidates, min_overlap_ratio),
        )
        windows = _evaluate_once(
            _all_bigrams(_extract_words(F.col("text"))),
            lambda bigrams: F.flatten(
                F.transform(
                    candidates,
                    lambda template: _find_matching_windows(
                        bigrams, template, threshold, min_overlap_ratio
                    ),
                )
            ),
        )
        matches = F.concat(
            F.filter(passage_matches, lambda match: match.dice >= threshold),
            _suppress_overlaps(windows),
        )
        return F.when(F.size(candidates) > 0, F.sort_array(matches)).otherwise(
            F.array()
        )

    # Window matching keeps copyright statements, since stripping them could also remove license wording.
    normalized_df = docs.select(
        "doc_id", _normalize(F.col("text")).alias("text")
    ).withColumn("bare", _strip_copyright(F.col("text")))
    combined_text = F.concat_ws(
        " ", "text", F.when(F.col("bare") != F.col("text"), F.col("bare"))
    )
    matches_df = normalized_df.select(
        "doc_id",
        _evaluate_once(
            _evaluate_once(_extract_words(combined_text), find_candidate_templates),
            find_matches,
        ).alias("found"),
    )
    best_match = F.get("found", 0)
    license_names = F.sort_array(F.array_distinct("found.license"))
    return matches_df.select(
        "doc_id",
        best_match.license.alias("license"),
        best_match.dice.alias("dice"),
        license_names.alias("licenses"),
    )


def _find_best_template(
    bigrams: Column, templates: Column, min_overlap_ratio: float
) -> Column:
    def passes_size_filter(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template.bigrams)
        return F.least(*sizes) >= min_overlap_ratio * F.greatest(*sizes)

    def score_template(template: Column) -> Column:
        dice = (
            2
            * _count_shared_bigrams(bigrams, template.bigrams)
            / (F.size(bigrams) + F.size(template.bigrams))
        )
        return _struct(rank=-dice, license=template.license, dice=dice)

    return F.array_min(
        F.transform(F.filter(templates, passes_size_filter), score_template)
    )


def _find_matching_windows(
    doc_bigrams: Column, template: Column, threshold: float, min_overlap_ratio: float
) -> Column:
    """Return the best matching window from the start of each run of template bigrams in the text.

    Starting or ending on a non-template bigram cannot improve a window's score, and its bigrams are a prefix of the
    distinct bigrams from its start onward. Windows smaller than the template are scored as if padded with non-template
    bigrams.
    """
    template_size = F.size(template.bigrams)
    max_window_size = F.least(
        F.ceil(template_size / min_overlap_ratio), F.size(doc_bigrams)
    ).cast("int")

    def find_shared_positions(bigrams: Column) -> Column:
        positions = F.transform(
            bigrams,
            lambda bigram, i: F.when(F.array_contains(template.bigrams, bigram), i + 1),
        )
        return F.filter(positions, lambda position: position.isNotNull())

    def is_run_start(position: Column) -> Column:
        return (position == 1) | ~F.array_contains(
            template.bigrams, F.get(doc_bigrams, position - 2)
        )

    def get_lookahead(start: Column, n_shared: Column) -> Column:
        def extend_if_needed(lookahead: Column) -> Column:
            # A window within the size limit can only extend past this slice if the text has duplicate bigrams.
            is_sufficient = (F.size(F.array_distinct(lookahead)) >= max_window_size) | (
                _count_shared_bigrams(lookahead, template.bigrams) == n_shared
            )
            return F.when(is_sufficient, lookahead).otherwise(
                F.slice(doc_bigrams, start, F.size(doc_bigrams))
            )

        return _evaluate_once(
            F.slice(doc_bigrams, start, 2 * max_window_size), extend_if_needed
        )

    def find_best_window(start: Column, lookahead: Column) -> Column:
        def score_prefix(position: Column, match_index: Column) -> Column:
            dice = (
                2
                * (match_index + 1)
                / (template_size + F.greatest(template_size, position))
            )
            return F.when(
                dice >= threshold,
                _struct(rank=-(match_index + 1) * dice, place=position, dice=dice),
            )

        def select_best_prefix(unique_bigrams: Column) -> Column:
            def build_window(prefix: Column) -> Column:
                end = (
                    start
                    - 1
                    + F.array_position(
                        lookahead, F.get(unique_bigrams, prefix.place - 1)
                    ).cast("int")
                )
                window = _struct(
                    rank=prefix.rank,
                    license=template.license,
                    first=start,
                    last=end,
                    dice=prefix.dice,
                )
                return F.when(prefix.isNotNull(), window)

            best_prefix = F.array_min(
                F.transform(find_shared_positions(unique_bigrams), score_prefix)
            )
            return F.when(
                _count_shared_bigrams(unique_bigrams, template.bigrams)
                >= min_overlap_ratio * template_size,
                _evaluate_once(best_prefix, build_window),
            )

        return _evaluate_once(
            F.slice(F.array_distinct(lookahead), 1, max_window_size), select_best_prefix
        )

    def scan_windows(n_shared: Column) -> Column:
        starts = F.filter(find_shared_positions(doc_bigrams), is_run_start)
        return F.transform(
            starts,
            lambda start: _evaluate_once(
                get_lookahead(start, n_shared),
                lambda lookahead: find_best_window(start, lookahead),
            ),
        )

    return F.filter(
        _evaluate_once(
            _count_shared_bigrams(doc_bigrams, template.bigrams), scan_windows
        ),
        lambda window: window.isNotNull(),
    )


def _suppress_overlaps(windows: Column) -> Column:
    """Return matches after non-maximum suppression: keep windows best first, dropping any that overlap a kept one."""
    empty_windows = F.array().cast(_WINDOWS_SCHEMA)

    def append_if_disjoint(selected: Column, window: Column) -> Column:
        has_overlap = F.exists(
            selected,
            lambda other: (other.first <= window.last) & (window.first <= other.last),
        )
        return F.when(has_overlap, selected).otherwise(
            F.concat(selected, F.array(window))
        )

    def resolve_group(state: Column) -> Column:
        selected = F.aggregate(
            F.sort_array(state.rivals), empty_windows, append_if_disjoint
        )
        matches = F.transform(
            selected,
            lambda window: _struct(
                rank=-window.dice, license=window.license, dice=window.dice
            ),
        )
        return F.array_union(state.matches, matches)

    # Resolve each connected group of overlapping windows separately to avoid comparing all of a text's notices pairwise.
    def accumulate_window(state: Column, entry: Column) -> Column:
        singleton = F.array(entry.window)
        group_end = F.greatest(state.last, entry.window.last)
        extended_group = _struct(
            rivals=F.concat(state.rivals, singleton),
            last=group_end,
            matches=state.matches,
        )
        new_group = _struct(
            rivals=singleton, last=group_end, matches=resolve_group(state)
        )
        return F.when(entry.first <= state.last, extended_group).otherwise(new_group)

    sorted_windows = F.sort_array(
        F.transform(windows, lambda window: _struct(first=window.first, window=window))
    )
    initial_state = _struct(
        rivals=empty_windows, last=F.lit(0), matches=F.array().cast(_MATCHES_SCHEMA)
    )
    return F.aggregate(sorted_windows, initial_state, accumulate_window, resolve_group)


def _normalize(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _strip_copyright(text: Column) -> Column:
    return F.regexp_replace(text, _COPYRIGHT_PATTERN, "")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _all_bigrams(words: Column) -> Column:
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_all_bigrams(words))


def _count_shared_bigrams(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[Row]:
    """Return each template's `license` and `bigrams`, using the same preprocessing expressions as for documents."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates may hold at most {MAX_TEMPLATE_CHARS:,} characters"
        )
    templates_df = spark.range(1).select(
        F.explode(_typed_literal(list(templates), "array<array<string>>")).alias("pair")
    )
    text = _strip_copyright(_normalize(F.get("pair", 1)))
    words_df = templates_df.select(
        F.get("pair", 0).alias("license"), _extract_words(text).alias("words")
    )
    return (
        words_df.filter(F.size("words") > 1)
        .select("license", _distinct_bigrams(F.col("words")).alias("bigrams"))
        .collect()
    )


def _select_prefilter_words(
    templates: list[Row], min_overlap_ratio: float
) -> list[str]:
    """Select words so that every matching passage contains at least one. Prefer long words, which are rare elsewhere."""
    prefilter_words = set()
    for template in templates:
        uncovered = [
            pair
            for pair in (bigram.split(" ") for bigram in template.bigrams)
            if prefilter_words.isdisjoint(pair)
        ]
        while len(uncovered) >= min_overlap_ratio * len(template.bigrams):
            word_counts = Counter(word for pair in uncovered for word in pair)
            prefilter_words.add(
                max(word_counts, key=lambda word: (len(word), word_counts[word], word))
            )
            uncovered = [pair for pair in uncovered if prefilter_words.isdisjoint(pair)]
    return sorted(prefilter_words)


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it for every reference."""
    return F.get(F.transform(F.array(value), func), 0)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
