"""Pack documents into training sequences by best-fit decreasing, keeping related documents in separate sequences.

Only documents longer than a sequence are split, into full-length chunks and a remainder (Ding et al., 2024).
Chunks are hash-partitioned into bounded pools, so each pool reflects the corpus's distribution of sources and lengths
even when a source or cluster is skewed. One task packs each pool, in descending order of chunk length.
"""

from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmarket.llm.batches import share, make_text_udf
from moodmarket.llm.frames import skew_join_groups, materialize
from moodmarket.llm.simhash_dedup import simhash, with_clusters
from moodmarket.llm.tables import conform_to_schema
from moodmarket.llm.vocabularies import PIECE_PATTERN, read_ranks, get_tokenizer_path

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenize texts longer than this, because the encoder's own splitting overflows its stack on a million spaces.
_LONG_TEXT_THRESHOLD = 1 << 19
_PACKED_SCHEMA = "doc_id bigint, piece int, token_start bigint, n_tokens int, source string, cluster bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Bin limits: at most `capacity` tokens, one chunk per cluster and `per_source` chunks per source.

    Each pool holds about `pool_pieces` chunks. Larger pools pack slightly more densely but take longer.
    """

    capacity: int = 2048
    per_source: int = 1
    pool_pieces: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.per_source, self.pool_pieces) < 1:
            raise ValueError(f"all limits must be positive: {self}")


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    ranks_path: str | None = None,
) -> DataFrame:
    """Count tokens using the `.tiktoken` file at `ranks_path`, add one end-of-text token, and call `pack_items`.

    Each near-duplicate group is a cluster. A null or empty text has only the end-of-text token and no cluster.
    """
    n_tokens = (
        _token_count(
            docs.sparkSession, "text", ranks_path or get_tokenizer_path(DEFAULT_RANKS)
        )
        + 1
    )
    metric_cols = n_tokens.alias("n_tokens"), simhash("text").alias("fingerprint")
    items = with_clusters(materialize(docs.select("doc_id", "source", *metric_cols)))
    return pack_items(
        items.withColumn("cluster", F.when(F.col("n_tokens") > 1, F.col("cluster"))),
        config,
    )


def pack_items(items: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Assign items (`doc_id`, `n_tokens`, `source`, bigint duplicate `cluster`) to bins, returning one row per chunk.

    Chunk number `piece` covers `n_tokens` tokens of its item, starting at `token_start`, and is placed at `offset` in
    bin `bin_id`. Bin IDs are unique but not consecutive. A null source or cluster never conflicts. Items with a zero
    or null token count produce no chunks. Duplicate rows and null IDs are all packed. Length ties are broken by
    ascending ID, so the result is independent of input order. Empty input returns an empty result.
    """
    total_tokens = F.col("n_tokens").cast("bigint")
    capacity = config.capacity
    chunk_starts = F.posexplode(
        F.when(
            total_tokens > 0, F.sequence(F.lit(0), total_tokens - 1, F.lit(capacity))
        )
    )
    exploded = items.select(
        "doc_id",
        "n_tokens",
        "source",
        "cluster",
        chunk_starts.alias("piece", "token_start"),
    )
    chunks = exploded.withColumn(
        "n_tokens", F.least(total_tokens - F.col("token_start"), F.lit(capacity))
    )
    key_cols = {
        "key": F.xxhash64("doc_id", "piece", "cluster"),
        "serial": F.monotonically_increasing_id(),
    }
    chunks = materialize(
        conform_to_schema(chunks, _PACKED_SCHEMA).withColumns(key_cols)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
        ]
        pool = pool.sort_by([("n_tokens", "descending"), *tiebreakers])
        bins, offsets = pack_best_fit(
            *(pool[name].to_pylist() for name in ("n_tokens", "source", "cluster")),
            config,
        )
        base_bin_id = pool["pool"][0].as_py() << 32
        pool = pool.append_column(
            "bin_id",
            pa.array([base_bin_id + bin_index for bin_index in bins], pa.int64()),
        )
        return pool.append_column("offset", pa.array(offsets, pa.int32())).drop_columns(
            "pool"
        )

    pools = _assign_pools(chunks, config.pool_pieces).groupBy("pool")
    return pools.applyInArrow(pack_pool, f"{_PACKED_SCHEMA}, bin_id bigint, offset int")


@dataclass(slots=True)
class _Bin:
    """State of one bin. `barred` is a bitmask of its clusters and of the sources that have reached their limit."""

    number: int
    barred: int = 0
    sources: Counter = field(default_factory=Counter)


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    config: PackingConfig,
) -> tuple[list[int], list[int]]:
    """Place each chunk, in the given order, in the fullest eligible bin and return the bin indices and offsets.

    Bins are bucketed by free space, and a bitmap tracks the non-empty buckets. The search starts at the chunk's
    length and advances to the next non-empty bucket until it finds a bin with no source or cluster conflict.
    """
    tag_counts = Counter(
        tag
        for values in zip(sources, clusters, strict=True)
        for tag in enumerate(values)
    )
    repeated_tags = (
        tag for tag, count in tag_counts.items() if count > 1 and tag[1] is not None
    )
    tag_bits = {tag: 1 << index for index, tag in enumerate(repeated_tags)}
    bins_by_free_space: dict[int, list[_Bin]] = {}
    bucket_bitmap, n_bins, bins, offsets = 0, 0, [], []

    def pop_best_fit_bin(free_space: int, conflict_mask: int) -> tuple[int, _Bin]:
        while remaining_bits := bucket_bitmap >> free_space:
            free_space += (remaining_bits & -remaining_bits).bit_length() - 1
            for index, candidate in enumerate(bins_by_free_space[free_space]):
                if not candidate.barred & conflict_mask:
                    return free_space, bins_by_free_space[free_space].pop(index)
            free_space += 1
        return config.capacity, _Bin(n_bins)

    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        source_bit = tag_bits.get((0, source), 0)
        cluster_bit = tag_bits.get((1, cluster), 0)
        free_space, best_bin = pop_best_fit_bin(length, source_bit | cluster_bit)
        if not bins_by_free_space.get(free_space):
            bucket_bitmap &= ~(1 << free_space)
        best_bin.sources[source] += 1
        best_bin.barred |= cluster_bit | source_bit * (
            best_bin.sources[source] >= config.per_source
        )
        bins_by_free_space.setdefault(free_space - length, []).append(best_bin)
        bucket_bitmap |= 1 << free_space - length
        n_bins = max(n_bins, best_bin.number + 1)
        bins.append(best_bin.number)
        offsets.append(config.capacity - free_space)
    return bins, offsets


def _assign_pools(chunks: DataFrame, pool_size: int) -> DataFrame:
    """Add a hash-based `pool` column. Only keys with more rows than fit in a pool are salted by input position."""
    key_counts = materialize(chunks.groupBy("key").count())
    salt = F.when(F.col("count") > pool_size, F.col("serial"))
    pool = F.pmod(F.xxhash64("key", salt), F.lit(chunks.count() // pool_size + 1))
    return (
        skew_join_groups(chunks, key_counts, "key", "count")
        .withColumn("pool", pool)
        .drop("key", "serial", "count")
    )


def _token_count(spark: SparkSession, text_col: str, ranks_path: str) -> Column:
    vocabulary = {"mergeable_ranks": read_ranks(ranks_path), "special_tokens": {}}
    encodings = share(
        spark,
        [
            tiktoken.Encoding(ranks_path, pat_str=pattern, **vocabulary)
            for pattern in (PIECE_PATTERN, "(?s).+")
        ],
    )

    def count_tokens(text: str) -> int:
        encode_text, encode_piece = (
            encoding.encode_ordinary for encoding in encodings.value
        )
        if len(text) <= _LONG_TEXT_THRESHOLD:
            return len(encode_text(text))
        return sum(
            len(encode_piece(piece[0])) for piece in regex.finditer(PIECE_PATTERN, text)
        )

    return make_text_udf(
        lambda texts: pa.array(map(count_tokens, texts.to_pylist()), pa.int64()),
        "bigint",
    )(text_col)
