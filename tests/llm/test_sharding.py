"""Test that shards are complete, balanced and independent of range partition boundaries."""

import random

import pytest

from moodmarket.llm import sharding
from moodmarket.llm.sharding import assign_shards, write_shards
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: duplicates of one text make up a third of the bytes, and half of them are identical rows."""
    rng = random.Random(1)
    base_rows = [
        (n, f"{n // 2 if n < 200 else n} " * (20 if n < 200 else rng.randint(1, 40)))
        for n in range(3000)
    ]
    return [
        *base_rows,
        *((n, "h" * 100) for n in range(5000, 5700)),
        *[(None, "h" * 100)] * 700,
    ]


def assert_contiguous_slots(assignments_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments_pdf.groupby("shard")["slot"]
    )


def test_shards_are_balanced_and_colocate_small_duplicate_groups(spark, rows):
    assignments_pdf = assign_shards(
        documents(spark, rows), 16, ["doc_id", "text"]
    ).toPandas()
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert len(assignments_pdf) == len(rows) and shard_sizes.index.tolist() == list(
        range(16)
    )
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= 0.02 * shard_sizes.mean()
    shards_per_text = assignments_pdf.groupby("text")["shard"].nunique()
    assert shards_per_text.pop("h" * 100) == 16 and shards_per_text.max() == 1
    assert_contiguous_slots(assignments_pdf)


def test_splitting_oversized_ranges_preserves_assignments(spark, rows, monkeypatch):
    expected = rows_of(assign_shards(documents(spark, rows[:3700]), 5))
    original_find_ranges = sharding._find_ranges
    captured_results = []
    monkeypatch.setattr(sharding, "_FAN_OUT", 8)
    monkeypatch.setattr(
        sharding,
        "_find_ranges",
        lambda *args: captured_results.append(original_find_ranges(*args))
        or captured_results[0],
    )
    assert (
        rows_of(
            assign_shards(
                documents(spark, rows[:3700], partitions=7), 5, max_range_bytes=2000
            )
        )
        == expected
    )
    assert max(row.bytes for row in captured_results[0][1]) <= 2000


def test_assigns_one_slot_per_edge_case_row(spark):
    assignments_df = assign_shards(
        with_clashing_columns(documents(spark, edge_case_rows()))
    )
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert rows_of(assignments_df.select("doc_id", "size")) == sort_rows(expected_sizes)
    assert_contiguous_slots(assignments_df.toPandas())


def test_write_shards_round_trips_documents(spark, rows, tmp_path):
    docs_df = with_clashing_columns(
        documents(spark, rows[:300] + edge_case_rows()[:10])
    )
    path = str(tmp_path / "shards")
    write_shards(docs_df, path, 4)
    shards_df = spark.read.parquet(path)
    assert rows_of(shards_df.select("row.*")) == rows_of(docs_df)
    assert rows_of(shards_df.select("shard").distinct()) == [(0,), (1,), (2,), (3,)]
