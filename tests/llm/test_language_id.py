"""Test the lattice against brute-force segmentation and the language classifier on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from moodmarket.llm.language_id import identify_languages, train_language_models
from moodmarket.llm.lattice import Lattice, Vocabulary
from tests.compare import rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages. The first two share an alphabet and differ only in their letter combinations.
SYLLABLES = {
    "aa": "th er on an re".split(),
    "bb": "ht ro ne na er".split(),
    "cc": "ción ñu os la".split(),
    "dd": "да ни ко во".split(),
    "ee": "漢 字 語 文".split(),
}


def segmentations(data, pieces):
    if not data:
        return [[]]
    prefixes = [data[:end] for end in range(1, len(data) + 1) if data[:end] in pieces]
    return [
        [pieces.index(prefix), *rest]
        for prefix in prefixes
        for rest in segmentations(data[len(prefix) :], pieces)
    ]


def test_lattice_marginalizes_over_all_segmentations():
    vocabulary = Vocabulary(
        [b"ab", b"ba", b"aba", b"aa", b"abab", "é".encode(), b"b\xc3", b"aaab"]
    )
    words = ["ababab", "a", "aaaaaab", "abé", "x\0y"]
    frequencies = np.array([2, 1, 5, 3, 1])
    probabilities = (
        np.random.default_rng(1).dirichlet(np.ones(len(vocabulary.pieces)), 2).T
    )
    lattice = Lattice(pa.array(words), vocabulary)
    counts = np.zeros(len(vocabulary.pieces))
    likelihoods = []
    for word, frequency in zip(words, frequencies, strict=True):
        paths = segmentations(word.encode(), vocabulary.pieces)
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                counts,
                path,
                frequency * math.prod(probabilities[path, 0]) / likelihoods[-1][0],
            )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), frequencies
    ) == pytest.approx(counts)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, generate_text(n, 50, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    invalid_rows = [(None, None, "aa"), (1, "", "bb"), (2, "never learned", None)]
    return train_language_models(
        with_clashing_columns(documents(spark, rows + invalid_rows))
    )


def test_identifies_held_out_texts_regardless_of_label(spark, models):
    rows = [
        (n, generate_text((n, k), 8, syllables), "zz")
        for n, syllables in enumerate(SYLLABLES.values())
        for k in range(30)
    ]
    predictions_df = identify_languages(documents(spark, rows), models)
    assert rows_of(predictions_df.select("doc_id", "lang_pred").distinct()) == list(
        enumerate(SYLLABLES)
    )
    assert np.exp(models.log_probs.astype(float)).sum(axis=0) == pytest.approx(1)


def test_ambiguous_text_has_lower_confidence(models):
    ambiguous_score, unambiguous_score = (
        models.classify(pa.array(["er", "ción ñuos"])).field("score").to_pylist()
    )
    assert 0.2 < ambiguous_score < 0.9 < unambiguous_score <= 1


def test_only_texts_without_letters_are_undetermined(spark, models):
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, [*edge_case_rows(), (1, "́ ½")])), models
    )
    assert predictions_df.count() == len(edge_case_rows()) + 1
    undetermined_df = predictions_df.filter(
        ~predictions_df.lang_pred.isin(*SYLLABLES)
        | ~predictions_df.score.between(0.2, 1)
    )
    assert rows_of(undetermined_df) == [
        (doc_id, "und", 0) for doc_id in (1, 9000, 9001, 9002, 9008, None)
    ]
