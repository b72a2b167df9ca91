"""Test SimHash fingerprints, bit-sliced search and near-duplicate groups against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from moodmarket.llm.components import label_components
from moodmarket.llm.hamming import find_pairs_within_radius
from moodmarket.llm.simhash_dedup import (
    _bucket_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_mutated_fingerprints(count):
    """Flip up to seven bits of earlier fingerprints to generate chains, dense clusters and near misses."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_search_matches_brute_force(radius):
    fingerprints = np.tile(generate_mutated_fingerprints(150), 2)
    starts, ends = np.sort(
        np.random.default_rng(radius).integers(
            0, len(fingerprints) + 1, (2, len(fingerprints))
        ),
        axis=0,
    )
    pairs = [
        pair
        for batch in find_pairs_within_radius(fingerprints, starts, ends, radius)
        for pair in zip(*batch, strict=True)
    ]
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert sorted(pairs) == [
        (i, j)
        for i in range(len(fingerprints))
        for j in range(starts[i], ends[i])
        if within_radius[i, j]
    ]


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**10, 10**12])
def test_fingerprints_within_radius_share_a_bucket_at_any_scale(n_fingerprints):
    masks = _bucket_masks(4, n_fingerprints)
    rng = random.Random(1)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize("tile_rows", [16, 4096])
def test_fingerprint_edges_yield_same_components_as_brute_force(spark, tile_rows):
    fingerprints = generate_mutated_fingerprints(600).view(np.int64).tolist()
    edges_df = link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), 4, tile_rows
    )
    assert reference_components(
        fingerprints, rows_of(edges_df)
    ) == reference_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 4)
    )


def test_labels_connected_components_of_path_and_star_graphs(spark, many_groups):
    edges = [
        *((n, n + 1) for n in range(100)),
        *((500, n) for n in range(300, 400)),
        (-1, -2),
    ]
    labels = dict(
        label_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    )
    assert reference_components(labels, labels.items()) == reference_components(
        labels, edges
    )
    assert len(set(labels.values())) == 3


@pytest.fixture(scope="module")
def rows():
    base = generate_text("base", 500)
    near_duplicates = [
        base,
        base.upper(),
        f"{base} more",
        f"new {base}",
        base.replace(" ", "\n\t"),
        "two words",
        "Two  WORDS",
    ]
    return [
        *edge_case_rows(),
        *enumerate(near_duplicates, 10),
        *((n, generate_text(n, 80)) for n in range(100, 130)),
        (None, base),
        (5, base),
    ]


def test_near_duplicate_groups_match_brute_force(spark, many_groups, rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 4)
    )
    members = {
        fp: [
            doc_id
            for doc_id, other_fp in doc_fingerprints
            if other_fp in components[fp]
        ]
        for fp in fingerprints
    }
    expected = [
        (
            doc_id,
            (fp + 2**63) % 2**64 - 2**63,
            min({*members[fp]} - {None}, default=None),
            len(members[fp]),
        )
        for doc_id, fp in doc_fingerprints
    ]
    assert rows_of(
        find_near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    ) == sort_rows(expected)


def test_dedup_keeps_exactly_one_row_per_group(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [
        -7,
        5,
        15,
        *range(100, 130),
        9000,
        9003,
        9004,
        9005,
        9005,
        9006,
        9007,
        9008,
        None,
    ]
    assert rows_of(deduped_df.select("doc_id")) == list(zip(expected_ids))


def test_dedup_shuffles_texts_only_once(spark, rows):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = (
        drop_near_duplicates(documents(no_broadcast_session, rows))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for the texts and one for the leaders"
