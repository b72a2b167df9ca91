"""Test suffix arrays against naive sorting and substring deduplication against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmarket.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from moodmarket.llm.suffix_dedup import SHARD_BYTES, remove_repeats, strip_repeats
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def reference_substring_dedup(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        data[start : start + length]
        for _, data in encoded_docs
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        yield doc_id, len(data), sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask)
        ), bytes(np.frombuffer(data, "B")[~duplicate_mask])


def assert_dedup_matches_reference(spark, rows, length, shard_bytes):
    deduped_df = remove_repeats(
        with_clashing_columns(documents(spark, rows)), length, shard_bytes
    )
    summary_df = deduped_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    assert rows_of(summary_df) == sort_rows(reference_substring_dedup(rows, length))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=60)
    | st.lists(st.integers(1, 257), min_size=1),
    st.integers(1, 5),
)
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = symbols * repeats + [0]
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text, np.int16)).tolist() == suffix_order
    expected_lcp = [
        len(commonprefix([text[suffix_order[rank - 1] :], text[start:]]))
        for rank, start in enumerate(suffix_order)
    ]
    assert (
        compute_permuted_lcp(np.array(text), np.array(suffix_order))[
            suffix_order
        ].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 8000])
def test_removes_duplicate_substrings_of_at_least_200_bytes(
    spark, many_groups, shard_bytes
):
    passage = generate_text("passage", 120)
    long_text = generate_text("very long", 30_000)
    texts = [
        *(
            f"{delimiter}{generate_text(size, 60)[:size]}{delimiter}"
            for size in (199, 200, 201)
            for delimiter in "<>"
        ),
        *(
            f"{generate_text(('before', n), 30)} {passage} {generate_text(('after', n), 30)}"
            for n in range(40)
        ),
        f"{generate_text('within', 50)} and {generate_text('within', 50)}",
        long_text[32_600:32_900],
        "x" * 200,
        "y" * 201,
        "ab" * 150,
        # These two halves form a duplicate passage only if matching crosses a document boundary.
        generate_text("across", 60)[:150],
        generate_text("across", 60)[150:300],
        generate_text("across", 60),
    ]
    assert_dedup_matches_reference(
        spark, [*edge_case_rows(), *enumerate(texts)], 200, shard_bytes
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(12, 4000), (40, SHARD_BYTES), (40, 3000)]
)
def test_deduplicates_texts_with_overlapping_fragments(spark, length, shard_bytes):
    rng = random.Random(length)
    source_text = "".join(rng.choices("aab\0é", k=900))
    fragment_starts = (
        [rng.randrange(900) for _ in range(rng.randint(0, 5))] for _ in range(150)
    )
    texts = [
        "".join(
            source_text[start : start + rng.randint(1, length * 3 // 2)]
            for start in starts
        )
        for starts in fragment_starts
    ]
    assert_dedup_matches_reference(
        spark, [*enumerate(texts), *[(7, source_text[:99])] * 80], length, shard_bytes
    )


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text("passage", 60)
    rows = [
        (1, f"one é{passage}é"),
        (2, f"two ©{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "short"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = strip_repeats(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df.select("doc_id", "text")) == [
        (1, "one "),
        (2, "two  end"),
        (4, None),
        (5, ""),
        (6, "short"),
    ]
