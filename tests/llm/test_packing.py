"""Test the best-fit successor search against a linear scan of all bins, and validate the packing constraints."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodmarket.llm.packing import (
    PackingConfig,
    pack_best_fit,
    pack_items,
    pack_documents,
)
from moodmarket.llm.simhash_dedup import find_near_duplicate_groups
from moodmarket.llm.vocabularies import get_tokenizer_path
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "doc_id bigint, n_tokens int, source string, cluster bigint"


def reference_best_fit(pieces, config):
    bins, placements = [], []
    for length, source, cluster in pieces:
        loads = {
            bin_id: sum(piece[0] for piece in contents)
            for bin_id, contents in enumerate(bins)
            if (
                source is None
                or sum(piece[1] == source for piece in contents) < config.per_source
            )
            and (cluster is None or all(piece[2] != cluster for piece in contents))
        }
        candidate_bins = [
            bin_id for bin_id, load in loads.items() if load + length <= config.capacity
        ]
        # Break ties between equally full bins by choosing the least recently updated.
        best_bin = max(
            candidate_bins,
            key=lambda bin_id: (loads[bin_id], -bins[bin_id][-1][3]),
            default=len(bins),
        )
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append((length, source, cluster, len(placements)))
        placements.append((best_bin, loads.get(best_bin, 0)))
    return placements


@pytest.mark.parametrize("seed", range(12))
def test_assigns_each_piece_to_best_fitting_compatible_bin(seed):
    rng = random.Random(seed)
    config = PackingConfig(capacity=50, per_source=1 + seed % 3)
    pieces = [
        (
            rng.randint(1, 50),
            rng.choice([None, *"aaabcd"]),
            rng.choice([None, *range(15)]),
        )
        for _ in range(200)
    ]
    assert list(
        zip(*pack_best_fit(*zip(*pieces, strict=True), config), strict=True)
    ) == reference_best_fit(pieces, config)


def test_packing_is_dense_conflict_free_and_order_independent(spark, many_groups):
    rng = random.Random(1)
    config = PackingConfig(capacity=100, pool_pieces=500)
    items = [
        (
            n,
            rng.randint(1, 260),
            "hot" if n % 3 == 0 else f"s{n % 20}",
            n % 700 * (n % 3 != 1),
        )
        for n in range(2000)
    ]
    items_df = spark.createDataFrame(
        [*items, (-1, 0, "s1", 1), (-2, None, "s1", 1)], ITEMS_SCHEMA
    )
    packed_pdf = (
        pack_items(items_df, config).toPandas().sort_values(["bin_id", "offset"])
    )
    assert packed_pdf.groupby("doc_id")["n_tokens"].sum().to_dict() == {
        item[0]: item[1] for item in items
    }
    assert (packed_pdf["token_start"] == packed_pdf["piece"] * 100).all()
    end_offsets = packed_pdf.groupby("bin_id")["n_tokens"].cumsum()
    assert (
        end_offsets == packed_pdf["offset"] + packed_pdf["n_tokens"]
    ).all() and end_offsets.max() == 100
    assert (
        not packed_pdf.duplicated(["bin_id", "source"]).any()
        and not packed_pdf.duplicated(["bin_id", "cluster"]).any()
    )
    assert packed_pdf["n_tokens"].sum() > 0.97 * 100 * packed_pdf["bin_id"].nunique()
    assert rows_of(pack_items(items_df.repartition(5), config)) == sort_rows(
        packed_pdf.itertuples(index=False, name=None)
    )


def test_duplicate_rows_do_not_skew_pools(spark):
    packed_df = pack_items(
        spark.createDataFrame([(None, 10, None, None)] * 1000, ITEMS_SCHEMA),
        PackingConfig(capacity=100, pool_pieces=100),
    )
    pool_sizes = [
        row["count"]
        for row in packed_df.groupBy(F.shiftright("bin_id", 32)).count().collect()
    ]
    assert sum(pool_sizes) == 1000 and max(pool_sizes) < 150


def test_packs_every_token_of_every_document(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    token_counts = [
        (doc_id, len(tokenizer.encode(text or "")) + 1)
        for doc_id, text, *_ in edge_case_rows()
    ]
    expected = [
        (doc_id, start, min(2048, n_tokens - start))
        for doc_id, n_tokens in token_counts
        for start in range(0, n_tokens, 2048)
    ]
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, edge_case_rows())),
        PackingConfig(per_source=99),
    )
    assert rows_of(packed_df.select("doc_id", "token_start", "n_tokens")) == sort_rows(
        expected
    )
    assert (
        packed_df.where("cluster IS NOT NULL")
        .groupBy("bin_id", "cluster")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_near_duplicates_use_separate_bins_regardless_of_doc_id(spark):
    # Synthetic near-duplicates: two base texts, each with four variants that differ in the last word.
    texts = [f"{generate_text(n // 4, 3000)} {n}" for n in range(8)]
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert rows_of(groups_df.select("doc_id", "component_id")) == [
        (n, n // 4 * 4) for n in range(8)
    ]
    docs_df = documents(
        spark, [(None, text, "en", str(n)) for n, text in enumerate(texts)]
    )
    bins = (
        pack_documents(docs_df, PackingConfig(capacity=100_000))
        .groupBy("bin_id")
        .agg(F.collect_list("source"))
        .collect()
    )
    assert [sorted(int(source) // 4 for source in sources) for _, sources in bins] == [
        [0, 1]
    ] * 4


def test_token_count_is_exact_for_long_whitespace_run(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "It's" + " " * 1_200_000 + "over")])
    )
    assert packed_df.agg(F.sum("n_tokens")).first()[0] == 2 + 1_199_999 + 1 + 1
