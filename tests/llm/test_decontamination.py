"""Test indexed contamination search against a brute-force reference that compares every window with every item."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from moodmarket.llm.decontamination import (
    MatchConfig,
    MultiIndex,
    drop_contaminated,
    find_contamination,
)
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    *(
        (n, generate_text(("item", n), size))
        for n, size in enumerate([6, 15, 15, 40, 70, 90])
    ),
    (6, "Just three words"),
]
BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [
        " ".join(words[start : start + 5]).encode()
        for start in range(max(len(words) - 4, bool(words)))
    ]


def simhash_bits(window):
    votes = [
        [
            (2 * (xxh64_intdigest(shingle, 42) >> bit & 1) - 1) * len(shingle)
            for bit in range(64)
        ]
        for shingle in window
    ]
    return np.sum(votes, axis=0) > 0


def reference_matches(rows, config):
    radius = 64 if config.radius is None else config.radius
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item in (
            (item_id, shingles(item)) for item_id, item in BENCHMARK_ITEMS
        ):
            matches = []
            for start in range(max(len(doc_shingles) - len(item), 0) + 1):
                window = doc_shingles[start : start + len(item)]
                intersection = Counter(window) & Counter(item)
                union = Counter(window) | Counter(item)
                similarity = sum(map(len, intersection.elements())) / sum(
                    map(len, union.elements())
                )
                if (
                    similarity >= config.threshold
                    and (distance := sum(simhash_bits(window) != simhash_bits(item)))
                    <= radius
                ):
                    matches.append((doc_id, item_id, start, distance, similarity))
            if matches:
                yield max(matches, key=lambda match: match[-1])


@pytest.mark.parametrize("radius", [0, 3, 4, 10, 15])
def test_multi_index_finds_all_values_within_hamming_radius(radius):
    rng = random.Random(radius)
    values = np.array(
        [
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 12)))
            for _ in range(400)
        ],
        np.uint64,
    )
    index = MultiIndex(values, radius)
    for query in values:
        expected = np.flatnonzero(np.bitwise_count(values ^ query) <= radius)
        assert index.within_radius(query).tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("matching", "block_bytes"),
    [
        (MatchConfig(), 1 << 20),
        (MatchConfig(radius=15), 1 << 20),
        (MatchConfig(threshold=0.5), 1 << 20),
        (MatchConfig(threshold=0.5, radius=12), 500),
    ],
)
def test_find_contamination_matches_brute_force_reference(spark, matching, block_bytes):
    rng, rows = random.Random(1), []
    for doc_id in range(90):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 1, 8]) :]
        for _ in range(rng.choice([0, 0, 1, 2])):
            words.insert(rng.randint(0, len(words)), "changed")
        padding = [
            generate_text((doc_id, side), rng.choice([0, 0, 3, 30]))
            for side in range(2)
        ]
        rows.append(
            (
                doc_id,
                f"{padding[0]} {rng.choice([' ', ', ', ' -- ']).join(words).upper()} {padding[1]}",
            )
        )
    rows.append((100, " ".join(text for _, text in BENCHMARK_ITEMS) * 2))
    result_df = find_contamination(
        documents(spark, rows),
        spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        matching,
        block_bytes,
    )
    expected = sort_rows(reference_matches(rows, matching))
    assert rows_of(result_df.selectExpr("doc_id", "inline(matches)")) == expected
    assert (
        sum(match[-1] < 1 for match in expected) > 10
        and sum(match[-1] == 1 for match in expected) > 10
    )


def test_finds_all_near_duplicates_meeting_similarity_threshold(spark):
    rng, rows, expected = random.Random(1), [], []
    # Synthetic items, each with one word deliberately changed in its document.
    items = [
        (n, " ".join(f"w{rng.randrange(5000)}" for _ in range(52))) for n in range(6000)
    ]
    for n, item in items:
        words = item.split()
        words[rng.randrange(len(words))] = "other"
        rows.append((n, " ".join(words)))
        original = Counter(shingles(item))
        edited = Counter(shingles(rows[-1][1]))
        if (
            sum(map(len, (original & edited).elements()))
            / sum(map(len, (original | edited).elements()))
            >= 0.8
        ):
            expected.append((n, n))
    result_df = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    matches = rows_of(
        result_df.selectExpr("doc_id", "inline(matches)").select(
            "doc_id", "item_id", "distance"
        )
    )
    assert [match[:2] for match in matches] == sort_rows(expected)
    assert max(match[2] for match in matches) > 19


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text("no id", 70)),
        *[(4, generate_text("twice", 60)[:200])] * 2,
        (5, "ONE"),
    ]
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result_df = find_contamination(docs, benchmark)
    expected = [(9003, [5]), (9005, [4]), (9005, [4]), (None, [None])]
    assert (
        rows_of(result_df.filter("contaminated").select("doc_id", "item_ids"))
        == expected
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert (
        clean_df.columns == docs.columns
        and clean_df.count() == len(edge_case_rows()) - 4
    )
    for empty_items in ([], items[:3]):
        assert drop_contaminated(
            docs, spark.createDataFrame(empty_items, BENCHMARK_SCHEMA)
        ).count() == len(edge_case_rows())
