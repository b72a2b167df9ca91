"""Near-duplicate document detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before any comparison. The 64 bits are split into bands; fingerprints within the radius
differ in at most `radius` bands, so they share a bucket for some combination of the remaining bands (Manku, Jain and
Das Sarma, 2007). Buckets are searched with bit-sliced comparisons, and oversized buckets are split into tiles that
run in separate tasks. Each task emits only a spanning forest of the edges it finds, which preserves connectivity.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmarket.llm.arrays import run_offsets, sums
from moodmarket.llm.batches import make_text_udf, rebatch_by_key
from moodmarket.llm.components import label_components, union_sets
from moodmarket.llm.frames import skew_join_groups, materialize, row_struct
from moodmarket.llm.hamming import FINGERPRINT_BITS, find_pairs_within_radius, pack_bits
from moodmarket.llm.words import build_shingles

TILE_ROWS = 4096

# Key bands are added, giving more but smaller buckets, while the expected size for random fingerprints exceeds this.
_EXPECTED_BUCKET_SIZE = 512
_MAX_KEY_BANDS = 4


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, with the `component_id` and `component_size` of its group.

    A group is a connected component in which edges join fingerprints at most `radius` bits apart. Its id is its
    smallest `doc_id`. Null, empty and blank texts have fingerprint zero and are matched normally. Rows with a null id
    still connect other rows, and a group containing only such rows has a null id. Duplicate rows count as separate
    members. Texts are not truncated, and empty input gives an empty result. `tile_rows` limits the work per task and
    does not affect the result.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    grouped = skew_join_groups(
        fingerprinted.drop("identity"),
        _build_duplicate_groups(fingerprinted, radius, tile_rows),
        "fingerprint",
        "n_rows",
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by a hash of the text, then by
    the remaining columns.
    """
    # Flatten the key into top-level columns so the window and the join share one shuffle of the texts.
    key_exprs = {
        "named": "identity.doc_id IS NOT NULL",
        "id": "coalesce(identity.doc_id, 0)",
        "digest": "identity.text",
    }
    key_columns = [f"{expr} AS {name}" for name, expr in key_exprs.items()]
    representatives = (
        _build_duplicate_groups(
            _fingerprint_documents(docs, shingle_words), radius, TILE_ROWS
        )
        .filter("identity = leader")
        .selectExpr(*key_columns)
    )
    keyed_rows = docs.select(_row_identity(), row_struct()).selectExpr(
        *key_columns, "row"
    )
    dedup_window = Window.partitionBy(*key_exprs).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = keyed_rows.withColumn(
        "copy", F.row_number().over(dedup_window)
    ).filter("copy = 1")
    return deduplicated.join(representatives, list(key_exprs), "left_semi").select(
        "row.*"
    )


def with_clusters(fingerprinted: DataFrame, radius: int = 4) -> DataFrame:
    """Replace `fingerprint` with a `cluster` label on materialized rows, grouped as in `find_near_duplicate_groups`.

    Each cluster is labeled with one of its fingerprints, so null or duplicate ids cannot split or merge clusters.
    """
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.count("*").alias("n_rows"))
    )
    labeled = skew_join_groups(
        fingerprinted,
        _label_fingerprints(distinct, radius, TILE_ROWS),
        "fingerprint",
        "n_rows",
    )
    return labeled.drop("fingerprint", "n_rows").withColumnRenamed("label", "cluster")


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a bigint: the bits set in over half of the shingle hashes, after lowercasing A-Z."""
    return make_text_udf(partial(_compute_fingerprints, width=shingle_words), "bigint")(
        text
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints, with the same connectivity as all pairs within `radius`."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS - 1}, not {radius}"
        )
    masks = _bucket_masks(radius, fingerprints.count())
    buckets = F.expr(
        f"array({', '.join(f'xxhash64({mask}L, fingerprint & {mask}L)' for mask in masks)})"
    )
    bucketed = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    bucket_sizes = materialize(bucketed.groupBy("bucket").count().filter("count > 1"))
    # Split each bucket into parts, with one tile per pair of parts, including self-pairs. Most buckets need one tile.
    n_parts = F.ceil(F.col("count") / tile_rows)
    part_pairs = skew_join_groups(bucketed, bucket_sizes, "bucket", "count").select(
        "bucket",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), n_parts).alias("own"),
        F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other"),
    )
    tile_id = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    tiles = (
        part_pairs.select(tile_id.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(partial(_link_tiles, radius=radius), "a bigint, b bigint")


def _row_identity() -> Column:
    """Build a sortable struct that identifies a row. The smallest value in a group marks its representative."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")
    ).alias("identity")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id",
            _row_identity(),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )


def _build_duplicate_groups(
    fingerprinted: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return each fingerprint's `n_rows` and minimum `identity`, with its group's `leader` and `component_size`."""
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.count("*").alias("n_rows"), F.min("identity").alias("identity")
    )
    labeled = _label_fingerprints(materialize(distinct), radius, tile_rows)
    groups = labeled.groupBy("label").agg(
        F.min("identity").alias("leader"), F.sum("n_rows").alias("component_size")
    )
    return materialize(
        skew_join_groups(labeled, materialize(groups), "label", "component_size").drop(
            "label"
        )
    )


def _label_fingerprints(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Add the connected component `label` to each distinct `fingerprint`."""
    labels = label_components(link_fingerprints(fingerprints, radius, tile_rows)).toDF(
        "fingerprint", "label"
    )
    labeled = fingerprints.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    return materialize(labeled)


def _bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius are equal under at least one."""
    target_bits = math.log2(max(n_fingerprints / _EXPECTED_BUCKET_SIZE, 1))
    band_counts = (
        n
        for n in range(1, _MAX_KEY_BANDS)
        if FINGERPRINT_BITS * n / (n + radius) >= target_bits
    )
    key_bands = next(band_counts, _MAX_KEY_BANDS)
    # Interleave the bands so the first bit planes compared can distinguish the members of any bucket.
    band_of_bit = np.arange(FINGERPRINT_BITS) % (key_bands + radius)
    mask_bits = [
        np.isin(band_of_bit, bands)
        for bands in combinations(range(key_bands + radius), key_bands)
    ]
    return pack_bits(np.array(mask_bits)).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes, _, offsets = build_shingles(pc.ascii_lower(texts), width)
    hashes = hashes.view(np.int64)
    bit_counts = np.column_stack(
        [sums(hashes >> bit & 1, offsets) for bit in range(FINGERPRINT_BITS)]
    )
    return pa.array(
        pack_bits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        offsets = run_offsets(batch["tile"].to_numpy())
        next_row = np.arange(len(batch)) + 1
        tile_end = np.repeat(offsets[1:], np.diff(offsets))
        roots = np.arange(len(nodes))
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), next_row, tile_end, radius
        ):
            roots = union_sets(roots, node_ids[left], node_ids[right])
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})
