"""Test text statistics against a reference implementation and the robust covariance estimator on known outliers."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from moodmarket.llm.quality_rules import evaluate_quality, keep_inliers
from moodmarket.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_and_base_rules_match_reference(spark, many_groups):
    def make_unique_words(count):
        return " ".join(f"w{i}" for i in range(count))

    boundary_texts = [
        make_unique_words(9),
        make_unique_words(10),
        *(f"a b c d e {make_unique_words(n)} a b c d e" for n in (39, 40)),
        "x " * 6,
    ]
    rows = [*edge_case_rows(), *enumerate(boundary_texts)]
    evaluated_df = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    assert rows_of(evaluated_df.select(BASE_COLUMNS)) == sort_rows(
        reference_statistics(*row[:2]) for row in rows
    )
    assert [reference_statistics(0, text)[-1] for text in boundary_texts] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert evaluated_df.where(
        "kept IS NULL OR (base_failed AND (kept OR distance IS NOT NULL))"
    ).isEmpty()


def test_filters_outliers_per_source_with_25_percent_contamination(spark):
    def make_tabular_text(seed):
        return generate_text(seed, 120).replace(" ", " | ")

    web_rows = [
        (n, make_tabular_text(n) if n < 80 else generate_text(n, 120), "en", "web")
        for n in range(320)
    ]
    tabular_rows = [
        (n, generate_text(n, 120) if n < 403 else make_tabular_text(n), "en", "tables")
        for n in range(400, 440)
    ]
    small_group_rows = [
        (500, generate_text(500, 120), "en", "tiny"),
        (501, make_tabular_text(501), "en", "tiny"),
        (502, generate_text(2, 99), "xx"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, web_rows + tabular_rows + small_group_rows)
    )
    inliers_df = keep_inliers(docs_df)
    expected_ids = [*range(80, 320), *range(403, 440), 500, 502]
    assert inliers_df.columns == docs_df.columns
    assert rows_of(inliers_df.select("doc_id", "kept")) == [
        (doc_id, "theirs") for doc_id in expected_ids
    ]


def test_mcd_is_robust_to_clustered_correlation_outliers(spark, many_groups):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    contaminated = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 3000),
            rng.normal([1.5, -1.5], 0.3, (1000, 2)),
        ]
    )
    points_pdf = pd.DataFrame(
        np.vstack([contaminated, rng.normal(5, 2, (2000, 2))]), columns=["x", "y"]
    )
    points_df = spark.createDataFrame(
        points_pdf.assign(
            group=(points_pdf.index >= 4000) * 1, planted=points_pdf.index // 1000 == 3
        )
    )
    estimates_df = fit_mcd(points_df, {"x": 0.001, "y": 0.001}, tolerance=0.05)
    true_params = [(4000, [0, 0], covariance), (2000, [5, 5], 4 * np.eye(2))]
    for estimate, (n_points, center, true_covariance) in zip(
        sorted(estimates_df.collect()), true_params, strict=True
    ):
        whitener = np.reshape(estimate.whitener, (2, 2))
        assert estimate.n_points == n_points and estimate.center == pytest.approx(
            center, abs=0.15
        )
        assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(
            true_covariance, abs=0.1 * true_covariance.max()
        )
    outliers_df = points_df.join(estimates_df, "group").where(
        squared_distance(["x", "y"]) > chi_square_quantile(0.999, 2)
    )
    outlier_counts = dict(outliers_df.groupBy("planted").count().collect())
    assert outlier_counts[True] >= 990 and outlier_counts.get(False, 0) < 25


def test_chi_square_quantiles_match_tabulated_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.5, 5),
    ] == pytest.approx([7.3778, 4.3515], abs=1e-4)
